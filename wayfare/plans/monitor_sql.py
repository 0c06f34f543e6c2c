"""SQL statements of the run-history, cleaning and export results (DuckDB)."""

from wayfare.plans.trip_sql import ENRICHED_TRIPS_SQL

# Data columns of the expense sheet in table order (row_no identifies rows).
EXPENSE_COLUMNS = ["expense_date", "description", "category", "amount", "paid_by", "trip_ref",
                   "reimbursed", "odometer_km", "receipt_no", "notes", "approval_code"]

_RUNS = """
WITH s AS (SELECT DISTINCT * FROM run_snapshots),
r AS (SELECT dataset, run_id, run_ts, row_count, quality_score,
             CAST(count(DISTINCT column_name) AS INTEGER) AS column_count
      FROM s GROUP BY dataset, run_id, run_ts, row_count, quality_score),
h AS (SELECT *, CAST(row_number() OVER (PARTITION BY dataset ORDER BY run_ts, run_id) AS INTEGER)
                  AS run_no,
             lag(run_id) OVER (PARTITION BY dataset ORDER BY run_ts, run_id) AS prev_run_id,
             row_number() OVER (PARTITION BY dataset ORDER BY run_ts DESC, run_id DESC) <= 50
               AS retained
      FROM r)
"""

RUN_HISTORY_SQL = _RUNS + "SELECT * FROM h"

SNAPSHOT_CHANGES_SQL = _RUNS + """
SELECT h.dataset, h.run_id, p.row_count AS prev_row_count,
       CASE WHEN p.run_id IS NULL THEN NULL WHEN p.row_count = 0 THEN 0.0
            ELSE 100.0 * (h.row_count - p.row_count) / p.row_count END AS row_change_pct,
       CASE WHEN p.run_id IS NULL THEN NULL
            ELSE abs(CASE WHEN p.row_count = 0 THEN 0.0
                          ELSE 100.0 * (h.row_count - p.row_count) / p.row_count END) > 10 END
         AS volume_flag,
       CASE WHEN p.run_id IS NULL THEN NULL ELSE h.quality_score < p.quality_score END
         AS quality_drop,
       CASE WHEN p.run_id IS NULL THEN 'baseline'
            WHEN abs(CASE WHEN p.row_count = 0 THEN 0.0
                          ELSE 100.0 * (h.row_count - p.row_count) / p.row_count END) > 10
                 OR h.quality_score < p.quality_score THEN 'changed'
            ELSE 'stable' END AS status
FROM h LEFT JOIN h p ON p.run_id = h.prev_run_id
"""

MEAN_DRIFT_SQL = _RUNS + """,
m AS (SELECT DISTINCT dataset, run_id, column_name, mean FROM run_snapshots)
SELECT m.dataset, m.run_id, m.column_name, m.mean, pm.mean AS prev_mean,
       100.0 * abs(m.mean - pm.mean) / abs(pm.mean) AS drift_pct,
       100.0 * abs(m.mean - pm.mean) / abs(pm.mean) > 15 AS drifted
FROM m JOIN h ON h.run_id = m.run_id
JOIN m pm ON pm.run_id = h.prev_run_id AND pm.column_name = m.column_name
WHERE m.mean IS NOT NULL AND pm.mean IS NOT NULL AND pm.mean <> 0
"""

ALERTS_SQL = """
WITH t AS (SELECT avg(miles) AS m, quantile_cont(miles, 0.5) AS med FROM trip_records),
l AS (SELECT (SELECT mean FROM run_snapshots
              WHERE dataset = 'trip_records.csv' AND column_name = 'miles'
              ORDER BY run_ts DESC, run_id DESC LIMIT 1) AS last)
SELECT 'HIGH' AS priority, 'anomalies' AS rule, 6.0::DOUBLE AS value
UNION ALL
SELECT 'CRITICAL', 'drift', abs(m - last) / abs(last) * 100 FROM t, l
WHERE last IS NOT NULL AND last <> 0 AND abs(m - last) / abs(last) > 0.15
UNION ALL
SELECT 'MEDIUM', 'low_mean', m FROM t WHERE m < 0.8 * med
"""

_ALL_NULL = " AND ".join(f"{c} IS NULL" for c in EXPENSE_COLUMNS)

DROP_EMPTY_SQL = f"""
WITH kept AS (SELECT * FROM expense_sheet WHERE NOT ({_ALL_NULL}))
SELECT 'row' AS kind, row_no, CAST(NULL AS VARCHAR) AS column_name FROM expense_sheet
WHERE {_ALL_NULL}
UNION ALL
SELECT 'column', NULL, c FROM (
  """ + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS c, count({c}) AS n FROM kept" for c in EXPENSE_COLUMNS) + """)
WHERE n = 0
"""

_KEY = ", ".join(EXPENSE_COLUMNS)

DROP_DUPLICATES_SQL = f"""
WITH kept AS (SELECT * FROM expense_sheet WHERE NOT ({_ALL_NULL})),
g AS (SELECT row_no, min(row_no) OVER (PARTITION BY {_KEY}) AS kept_row_no FROM kept)
SELECT row_no, kept_row_no FROM g WHERE row_no <> kept_row_no
"""

TRIP_EXPORT_SQL = f"""
SELECT trip_id, start_ts, end_ts, category, start_loc, stop_loc, miles, purpose, duration_min
FROM ({ENRICHED_TRIPS_SQL})
WHERE start_ts >= TIMESTAMP '2025-03-01 00:00:00' AND end_ts <= TIMESTAMP '2025-04-01 00:00:00'
  AND miles >= 2.0 AND category = 'Business'
"""
