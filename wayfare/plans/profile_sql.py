"""SQL statements of the profiling results for the fleet log (DuckDB)."""

# Data columns of the fleet log, in table order, and their numeric subset.
FLEET_COLUMNS = ["vehicle_id", "log_date", "depot", "shift", "odometer_km", "distance_km",
                 "distance_mi", "fuel_l", "trips_done", "idle_min", "engine_temp_c", "electric",
                 "fuel_price"]
FLEET_NUMERIC = ["vehicle_id", "odometer_km", "distance_km", "distance_mi", "fuel_l",
                 "trips_done", "idle_min", "engine_temp_c", "electric", "fuel_price"]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TABLE_OVERVIEW_SQL = """
SELECT 'fleet_daily' AS table_name, count(*) AS n_rows, 13 AS n_columns, 10 AS numeric_columns,
       2 AS text_columns, 1 AS date_columns FROM fleet_daily
UNION ALL
SELECT 'expense_sheet', count(*), 11, 0, 11, 0 FROM expense_sheet
"""

MISSING_PROFILE_SQL = "WITH m AS (" + _union([
    f"SELECT '{c}' AS column_name, {i} AS ci, count(*) - count({c}) AS nulls, count(*) AS n "
    f"FROM fleet_daily" for i, c in enumerate(FLEET_COLUMNS)]) + f""")
SELECT column_name, CAST(nulls AS BIGINT) AS nulls, 100.0 * nulls / n AS null_pct,
       100.0 * sum(nulls) OVER () / (n * {len(FLEET_COLUMNS)}) AS table_null_pct,
       row_number() OVER (ORDER BY nulls DESC, ci) = 1 AS is_worst
FROM m
"""

NUMERIC_SUMMARY_SQL = "WITH s AS (" + _union([
    f"SELECT '{c}' AS column_name, count({c}) AS n, CAST(min({c}) AS DOUBLE) AS min, "
    f"CAST(max({c}) AS DOUBLE) AS max, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN min({c}) = max({c}) THEN 0.0 "
    f"ELSE skewness({c}) END AS skew FROM fleet_daily" for c in FLEET_NUMERIC[:5]]) + """)
SELECT column_name, n, min, max, mean, std, skew,
       CASE WHEN abs(skew) > 1 THEN 'heavy' WHEN abs(skew) > 0.5 THEN 'moderate'
            ELSE 'symmetric' END AS shape,
       CASE WHEN skew > 0 THEN 'right' WHEN skew < 0 THEN 'left' END AS side
FROM s WHERE n > 0
"""

CORRELATION_MATRIX_SQL = _union([
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, regr_count({b}, {a}) AS n, "
    f"CASE WHEN regr_count({b}, {a}) >= 2 AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
    f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS r "
    f"FROM fleet_daily"
    for i, a in enumerate(FLEET_NUMERIC) for b in FLEET_NUMERIC[i + 1:]])

CATEGORICAL_SUMMARY_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, {i} AS ci, {c} AS value FROM fleet_daily"
    for i, c in enumerate(["depot", "shift"])]) + """),
c AS (SELECT column_name, ci, value, count(*) AS freq FROM v WHERE value IS NOT NULL GROUP BY 1, 2, 3),
t AS (SELECT column_name, count(*) AS n_distinct,
             arg_min(value, (-freq, value)) AS top_value, max(freq) AS top_freq FROM c GROUP BY 1)
SELECT column_name, n_distinct, top_value, top_freq / (SELECT count(*) FROM fleet_daily) AS top_share
FROM t
"""

TOP_VALUES_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, {c} AS value FROM fleet_daily WHERE {c} IS NOT NULL"
    for c in ["depot", "shift"]]) + """),
c AS (SELECT column_name, value, count(*) AS freq FROM v GROUP BY 1, 2),
s AS (SELECT column_name, count(*) AS d, sum(freq) AS nn FROM c GROUP BY 1)
SELECT column_name, rank, value, freq, share FROM (
  SELECT c.column_name,
         CAST(row_number() OVER (PARTITION BY c.column_name ORDER BY freq DESC, value) AS INTEGER)
           AS rank,
         value, freq, freq / nn AS share
  FROM c JOIN s USING (column_name) WHERE d <= 30)
WHERE rank <= 15
"""

DATE_RANGES_SQL = """
SELECT 'log_date' AS column_name, CAST(min(log_date) AS TIMESTAMP) AS min_value,
       CAST(max(log_date) AS TIMESTAMP) AS max_value,
       CAST(date_diff('day', min(log_date), max(log_date)) AS BIGINT) AS days
FROM fleet_daily HAVING count(log_date) > 0
"""

IQR_OUTLIERS_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM fleet_daily "
    f"WHERE {c} IS NOT NULL" for c in FLEET_NUMERIC[:3]]) + """),
q AS (SELECT column_name, count(*) AS n, quantile_cont(value, 0.25) AS q1,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1 HAVING count(*) > 10),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT column_name, n, q1, q3, lower, upper, outliers, 100.0 * outliers / n AS outlier_pct
FROM (SELECT f.column_name, f.n, q1, q3, lower, upper,
             count(*) FILTER (WHERE value < lower OR value > upper) AS outliers
      FROM f JOIN v USING (column_name) GROUP BY ALL)
"""

HISTOGRAM_SQL = "WITH v AS (" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS value FROM fleet_daily "
    f"WHERE {c} IS NOT NULL" for c in FLEET_NUMERIC[:4]]) + """),
e AS (SELECT column_name, min(value) AS lo, max(value) AS hi, (max(value) - min(value)) / 20.0 AS w
      FROM v GROUP BY 1),
b AS (SELECT v.column_name,
             CAST(CASE WHEN w > 0 THEN least(floor((value - lo) / w), 19) ELSE 0 END AS INTEGER)
               AS bin FROM v JOIN e USING (column_name))
SELECT e.column_name, CAST(g.range AS INTEGER) AS bin, lo + g.range * w AS low,
       lo + (g.range + 1) * w AS high,
       (SELECT count(*) FROM b WHERE b.column_name = e.column_name AND b.bin = g.range) AS n
FROM e, range(20) g
"""

BOX_STATS_SQL = """
WITH v AS (SELECT depot AS group_value, idle_min AS v FROM fleet_daily
           WHERE depot IS NOT NULL AND idle_min IS NOT NULL),
q AS (SELECT group_value, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS uf FROM q)
SELECT f.group_value, f.n, q1, median, q3,
       min(v) FILTER (WHERE v >= lf) AS lower_whisker, max(v) FILTER (WHERE v <= uf) AS upper_whisker,
       count(*) FILTER (WHERE v < lf OR v > uf) AS outliers
FROM f JOIN v USING (group_value) GROUP BY ALL
"""

TIME_SERIES_SQL = """
SELECT log_date AS ts, distance_km AS value FROM fleet_daily
WHERE log_date IS NOT NULL AND distance_km IS NOT NULL
"""
