"""SQL statements of the trip reports, for DuckDB over the input tables.

``PARSED_TRIPS_SQL`` is the enriched trip table; the report statements
build on it. They serve as independent statements of the expected results.
"""

PARSED_TRIPS_SQL = r"""
SELECT trip_id, start_ts, end_ts, category, start_loc, stop_loc, miles, purpose, lat, lon,
       date_diff('microsecond', start_ts, end_ts) / 60000000.0 AS duration_min,
       CAST(hour(start_ts) AS INTEGER) AS hour,
       CAST(isodow(start_ts) - 1 AS INTEGER) AS weekday,
       CAST(month(start_ts) AS INTEGER) AS month,
       CAST(day(start_ts) AS INTEGER) AS day_of_month
FROM (
  SELECT trip_id,
         CASE WHEN regexp_full_match(start_date, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
              THEN try_strptime(start_date, '%m-%d-%Y %H:%M') END AS start_ts,
         CASE WHEN regexp_full_match(end_date, '\d{2}-\d{2}-\d{4} \d{2}:\d{2}')
              THEN try_strptime(end_date, '%m-%d-%Y %H:%M') END AS end_ts,
         category, start_loc, stop_loc, miles, purpose, lat, lon
  FROM trip_records)
"""

ENRICHED_TRIPS_SQL = f"""
SELECT *, COALESCE(start_ts IS NOT NULL AND end_ts IS NOT NULL AND miles IS NOT NULL
                   AND duration_min > 0 AND duration_min < 300, false) AS is_valid
FROM ({PARSED_TRIPS_SQL})
"""

_WITH_TRIPS = f"WITH trips AS ({ENRICHED_TRIPS_SQL})"


def mean_cents_sql(total: str, count: str) -> str:
    """SQL for total / count rounded half away from zero to cents, in exact integer math."""
    cents = f"CAST(round({total} * 100) AS HUGEINT)"
    return (f"CAST(sign({cents}) * ((abs({cents}) * 2 + {count}) // (2 * {count})) "
            f"AS DOUBLE) / 100")

TRIPS_BY_HOUR_SQL = _WITH_TRIPS + """
SELECT hour, count(*) AS trips FROM trips WHERE start_ts IS NOT NULL GROUP BY hour
"""

TRIPS_BY_DAY_SQL = _WITH_TRIPS + """
SELECT CAST(start_ts AS DATE) AS day, count(*) AS trips FROM trips
WHERE start_ts IS NOT NULL GROUP BY 1
"""

TRIPS_BY_WEEKDAY_SQL = _WITH_TRIPS + """
SELECT dayname(start_ts) AS day_name, weekday, count(*) AS trips FROM trips
WHERE start_ts IS NOT NULL GROUP BY 1, 2 ORDER BY trips DESC, weekday
"""

TRIPS_BY_MONTH_SQL = _WITH_TRIPS + """
SELECT m.month, monthname(make_date(2000, m.month, 1)) AS month_name,
       CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips
FROM (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)) m
LEFT JOIN (SELECT month, count(*) AS trips FROM trips WHERE start_ts IS NOT NULL GROUP BY 1) c
  ON m.month = c.month
"""

PURPOSE_COUNTS_SQL = """
SELECT purpose, count(*) AS trips,
       count(*) / sum(count(*)) OVER () AS share
FROM trip_records WHERE purpose IS NOT NULL GROUP BY purpose
"""

VALID_TRIPS_SQL = _WITH_TRIPS + """
SELECT 'full' AS rule, trip_id FROM trips WHERE is_valid
UNION ALL
SELECT 'basic', trip_id FROM trips
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND miles IS NOT NULL AND duration_min < 300
UNION ALL
SELECT 'chart', trip_id FROM trips WHERE duration_min < 300
UNION ALL
SELECT 'strict', trip_id FROM trip_records
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND category IS NOT NULL
  AND start_loc IS NOT NULL AND stop_loc IS NOT NULL AND miles IS NOT NULL AND purpose IS NOT NULL
"""

_AVG_FARE = mean_cents_sql("sum(fare)", "count(*)")
_AVG_SURGE = mean_cents_sql("sum(surge)", "count(*)")

_FARES = _WITH_TRIPS + """,
fares AS (
  SELECT trip_id, start_ts, start_loc, purpose, hour, weekday, dayname(start_ts) AS day_name,
         monthname(start_ts) AS month_name, miles, surge,
         round((2.50 + 1.75 * CAST(miles AS DECIMAL(20,6))) * surge, 2) AS fare
  FROM (SELECT *, CAST(COALESCE(
          [1.5, 1.6, 1.4, 1.1, 1.0, 1.0, 1.1, 1.6, 1.8, 1.5, 1.1, 1.0,
           1.2, 1.1, 1.0, 1.1, 1.3, 1.7, 1.9, 1.8, 1.5, 1.3, 1.4, 1.5][hour + 1], 1.0)
          AS DECIMAL(2,1)) AS surge
        FROM trips WHERE miles IS NOT NULL AND start_ts IS NOT NULL))
"""

TRIP_FARES_SQL = _FARES + """
SELECT trip_id, start_loc, hour, weekday, day_name, month_name, miles,
       CAST(surge AS DOUBLE) AS surge, CAST(fare AS DOUBLE) AS fare FROM fares
"""

REVENUE_BY_CITY_SQL = _FARES + f"""
SELECT start_loc, CAST(sum(fare) AS DOUBLE) AS total_revenue, count(*) AS trips,
       {_AVG_FARE} AS avg_fare,
       CAST(round(CAST(avg(miles) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_miles
FROM fares WHERE start_loc IS NOT NULL GROUP BY start_loc
ORDER BY total_revenue DESC, start_loc
"""

SURGE_TRENDS_SQL = _FARES + f"""
SELECT hour,
       {_AVG_SURGE} AS avg_surge,
       count(*) AS trips,
       {_AVG_FARE} AS avg_fare,
       CAST(sum(fare) AS DOUBLE) AS total_revenue
FROM fares GROUP BY hour
"""

PEAK_HOURS_SQL = _FARES + f""",
hourly AS (
  SELECT hour, count(*) AS trips, CAST(sum(fare) AS DOUBLE) AS total_revenue,
         {_AVG_FARE} AS avg_fare,
         CAST(round(CAST(avg(miles) AS DECIMAL(38,12)), 2) AS DOUBLE) AS avg_miles,
         {_AVG_SURGE} AS avg_surge
  FROM fares GROUP BY hour)
SELECT h.*, t.threshold,
       CASE WHEN h.trips >= t.threshold THEN 'Peak' ELSE 'Off-Peak' END AS period
FROM hourly h, (SELECT quantile_cont(trips, 0.67) AS threshold FROM hourly) t
"""

DASHBOARD_KPIS_SQL = _WITH_TRIPS + """,
k AS (
  SELECT count(*) AS total_trips, avg(duration_min) AS avg_d,
         COALESCE(sum(miles), 0) AS total_miles,
         COALESCE(sum(CAST(miles AS DECIMAL(20,4))), 0) AS miles_exact,
         CAST(round(CAST(COALESCE(sum(duration_min), 0) / 60 AS DECIMAL(38,12)), 1) AS DOUBLE)
           AS total_hours
  FROM trips),
b AS (SELECT hour FROM trips WHERE hour IS NOT NULL GROUP BY hour
      ORDER BY count(*) DESC, hour LIMIT 1)
SELECT total_trips,
       COALESCE(CAST(round(CAST(avg_d AS DECIMAL(38,12)), 1) AS DOUBLE), 0.0) AS avg_duration,
       COALESCE((SELECT hour FROM b), 0) AS busiest_hour,
       total_miles, total_hours,
       CASE WHEN total_hours > 0
            THEN CAST(round(CAST(total_miles / total_hours AS DECIMAL(38,12)), 1) AS DOUBLE)
            ELSE 0.0 END AS avg_speed,
       CAST(round(CAST(miles_exact AS DECIMAL(38,12)) / 25 * 3.50, 2) AS DOUBLE) AS fuel_cost,
       CAST(round(CAST(miles_exact AS DECIMAL(38,12)) * 0.67, 2) AS DOUBLE) AS tax_deduction
FROM k
"""

DISTINCT_VALUES_SQL = """
SELECT DISTINCT 'purpose' AS column_name, purpose AS value FROM trip_records WHERE purpose IS NOT NULL
UNION ALL SELECT DISTINCT 'category', category FROM trip_records WHERE category IS NOT NULL
UNION ALL SELECT DISTINCT 'start_loc', start_loc FROM trip_records WHERE start_loc IS NOT NULL
"""

DEMAND_HEATMAP_SQL = _FARES + """
SELECT g.weekday, g.hour, CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips
FROM (SELECT CAST(w.range AS INTEGER) AS weekday, CAST(h.range AS INTEGER) AS hour
      FROM range(7) w, range(24) h) g
LEFT JOIN (SELECT weekday, hour, count(*) AS trips FROM fares GROUP BY 1, 2) c
  ON g.weekday = c.weekday AND g.hour = c.hour
"""

CALENDAR_HEATMAP_SQL = _WITH_TRIPS + """,
c AS (SELECT dayname(start_ts) AS day_name, CAST(strftime(start_ts, '%W') AS INTEGER) AS week,
             count(*) AS trips
      FROM trips WHERE start_ts IS NOT NULL GROUP BY 1, 2)
SELECT d.day_name, w.week, CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips
FROM (SELECT DISTINCT day_name FROM c) d CROSS JOIN (SELECT DISTINCT week FROM c) w
LEFT JOIN c ON c.day_name = d.day_name AND c.week = w.week
"""

SURGE_INTENSITY_SQL = _WITH_TRIPS + """
SELECT weekday, hour,
       CASE WHEN count(miles) >= 2 THEN stddev_samp(miles) ELSE 0.0 END AS miles_std
FROM trips WHERE start_ts IS NOT NULL GROUP BY weekday, hour
"""

PURPOSE_HOUR_MATRIX_SQL = _WITH_TRIPS + """,
c AS (SELECT hour, purpose, count(*) AS trips FROM trips
      WHERE start_ts IS NOT NULL AND purpose IS NOT NULL GROUP BY 1, 2)
SELECT h.hour, p.purpose, CAST(COALESCE(c.trips, 0) AS BIGINT) AS trips
FROM (SELECT DISTINCT hour FROM c) h
CROSS JOIN (SELECT DISTINCT purpose FROM trip_records WHERE purpose IS NOT NULL) p
LEFT JOIN c ON c.hour = h.hour AND c.purpose = p.purpose
"""

DEMAND_CELLS_SQL = _WITH_TRIPS + """
SELECT hour, weekday, month, count(*) AS trips, avg(miles) AS avg_miles,
       avg(duration_min) AS avg_duration
FROM trips WHERE is_valid GROUP BY 1, 2, 3
"""

_HOTSPOTS_BODY = """
SELECT hour, weekday, start_loc, trips FROM (
  SELECT hour, weekday, start_loc, count(*) AS trips,
         row_number() OVER (PARTITION BY hour, weekday ORDER BY count(*) DESC, start_loc) AS rn
  FROM trips WHERE is_valid AND start_loc IS NOT NULL GROUP BY 1, 2, 3)
WHERE rn = 1
"""

HOTSPOTS_SQL = _WITH_TRIPS + _HOTSPOTS_BODY

HOTSPOT_LOOKUP_SQL = _WITH_TRIPS + f""",
spots AS ({_HOTSPOTS_BODY}),
by_hour AS (
  SELECT hour, start_loc, trips FROM (
    SELECT *, row_number() OVER (PARTITION BY hour ORDER BY trips DESC, weekday) AS rn FROM spots)
  WHERE rn = 1)
SELECT r.request_id, r.hour, r.weekday,
       COALESCE(s.start_loc, b.start_loc, 'Unknown') AS start_loc,
       CAST(COALESCE(s.trips, b.trips, 0) AS BIGINT) AS trips,
       CASE WHEN s.start_loc IS NOT NULL THEN 'hour_weekday'
            WHEN b.start_loc IS NOT NULL THEN 'hour' ELSE 'none' END AS match
FROM fare_requests r
LEFT JOIN spots s ON r.hour = s.hour AND r.weekday = s.weekday
LEFT JOIN by_hour b ON r.hour = b.hour
"""

TOP_ROUTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY trips DESC, start_loc, stop_loc) AS INTEGER) AS rank,
       start_loc, stop_loc, trips
FROM (SELECT start_loc, stop_loc, count(*) AS trips FROM trip_records
      WHERE start_loc IS NOT NULL AND stop_loc IS NOT NULL GROUP BY 1, 2)
ORDER BY trips DESC, start_loc, stop_loc LIMIT 50
"""

ROLLING_MILES_SQL = _WITH_TRIPS + """
SELECT trip_id, start_ts,
       CASE WHEN count(*) OVER w = 100 AND count(miles) OVER w = 100 THEN avg(miles) OVER w END
         AS rolling_miles,
       (SELECT avg(miles) FROM trips) AS global_mean_miles
FROM trips
WINDOW w AS (ORDER BY start_ts ASC NULLS LAST, trip_id ROWS BETWEEN 99 PRECEDING AND CURRENT ROW)
"""

REVENUE_ROLLUP_SQL = _FARES + """
SELECT day_name, hour, 'day_hour' AS level, CAST(sum(fare) AS DOUBLE) AS revenue, count(*) AS trips
FROM fares GROUP BY 1, 2
UNION ALL
SELECT day_name, NULL, 'day', CAST(sum(fare) AS DOUBLE), count(*) FROM fares GROUP BY 1
"""

WAREHOUSE_KPIS_SQL = _FARES + f""",
c AS (SELECT start_loc, sum(fare) AS rev FROM fares WHERE start_loc IS NOT NULL
      GROUP BY 1 ORDER BY rev DESC, start_loc LIMIT 1),
h AS (SELECT hour, sum(fare) AS rev FROM fares GROUP BY 1 ORDER BY rev DESC, hour LIMIT 1)
SELECT CAST(COALESCE(sum(fare), 0) AS DOUBLE) AS total_revenue, count(*) AS total_trips,
       COALESCE({_AVG_FARE}, 0.0)
         AS avg_fare,
       COALESCE({_AVG_SURGE}, 0.0)
         AS avg_surge,
       COALESCE((SELECT start_loc FROM c), 'N/A') AS top_city,
       COALESCE((SELECT CAST(rev AS DOUBLE) FROM c), 0.0) AS top_city_revenue,
       COALESCE((SELECT hour FROM h), 0) AS peak_hour,
       COALESCE((SELECT CAST(rev AS DOUBLE) FROM h), 0.0) AS peak_hour_revenue
FROM fares
"""

STAR_PURPOSE_DIMENSION_SQL = _FARES + """
SELECT purpose, CAST(row_number() OVER (ORDER BY min(trip_id)) - 1 AS INTEGER) AS purpose_id
FROM fares GROUP BY purpose
"""

WAREHOUSE_AUDIT_SQL = _FARES + """,
a AS (SELECT (SELECT count(*) FROM trip_records WHERE miles IS NULL) > 0 AS null_miles,
             COALESCE((SELECT max(CASE WHEN fare <= 0 THEN 1 ELSE 0 END) FROM fares) = 1, false)
               AS nonpositive_fares,
             (SELECT count(*) - count(DISTINCT start_ts) FROM fares) AS repeated_starts),
b AS (SELECT *, repeated_starts > 50 AS crowded,
             CAST(null_miles AS INTEGER) + CAST(nonpositive_fares AS INTEGER)
               + CAST(repeated_starts > 50 AS INTEGER) AS issues FROM a)
SELECT CASE WHEN issues = 0 THEN 'Healthy' ELSE 'Warning' END AS status,
       CAST(issues AS INTEGER) AS issue_count, 100.0 - 5.0 * issues AS integrity_score,
       null_miles, nonpositive_fares, CAST(repeated_starts AS BIGINT) AS repeated_starts, crowded
FROM b
"""

PRICE_WHAT_IF_SQL = """
WITH seg AS (
  SELECT 'ALL' AS segment, count(*) AS rows, sum(CAST(miles AS DECIMAL(20,4))) AS ms,
         count(miles) AS mn FROM trip_records
  UNION ALL
  SELECT category, count(*), sum(CAST(miles AS DECIMAL(20,4))), count(miles) FROM trip_records
  WHERE category IS NOT NULL GROUP BY category),
g AS (SELECT s.*, CAST(p.range AS INTEGER) AS price_increase_pct,
             CAST(CAST(p.range AS DECIMAL(38,12)) * CAST(-1.2 AS DECIMAL(38,12)) AS DECIMAL(38,12))
               AS change,
             CAST(2.15 * COALESCE(s.ms, 0) AS DECIMAL(38,12)) AS br,
             CAST(s.ms / s.mn AS DECIMAL(38,12)) AS mm
      FROM seg s, range(0, 51) p),
t AS (SELECT *, CAST(rows * (1 + change * 0.01) AS DECIMAL(38,12)) AS nt FROM g),
r AS (SELECT *, CAST(CAST(nt * mm AS DECIMAL(38,12)) * 2.15
                     * (1 + CAST(price_increase_pct AS DECIMAL(38,12)) * 0.01) AS DECIMAL(38,12))
               AS nr FROM t)
SELECT segment, price_increase_pct, rows AS base_trips, CAST(trunc(nt) AS BIGINT) AS new_trips,
       CAST(round(change, 2) AS DOUBLE) AS demand_change_pct,
       CAST(round(br, 2) AS DOUBLE) AS base_revenue,
       CAST(round(nr, 2) AS DOUBLE) AS new_revenue,
       CAST(round(nr - br, 2) AS DOUBLE) AS revenue_impact,
       nr - br > 0 AS is_positive
FROM r
"""

BEST_PRICE_SQL = f"""
WITH w AS ({PRICE_WHAT_IF_SQL})
SELECT segment, price_increase_pct AS optimal_increase_pct, new_revenue AS max_revenue,
       base_revenue AS baseline_revenue,
       CAST(round(CAST(new_revenue - base_revenue AS DECIMAL(38,12)), 2) AS DOUBLE)
         AS potential_upside
FROM (SELECT *, row_number() OVER (PARTITION BY segment
                                   ORDER BY new_revenue DESC, price_increase_pct) AS rn FROM w)
WHERE rn = 1
"""

TRIP_FEATURES_SQL = _WITH_TRIPS + """
SELECT trip_id,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
       sin(2 * pi() * month / 12) AS month_sin, cos(2 * pi() * month / 12) AS month_cos,
       miles * hour AS miles_x_hour, miles * weekday AS miles_x_weekday,
       CAST(hour * hour AS DOUBLE) AS hour_sq, miles * miles AS miles_sq,
       CASE WHEN miles > -1 THEN ln(1 + miles) END AS log_miles,
       CASE WHEN hour BETWEEN 7 AND 9 OR hour BETWEEN 16 AND 19 THEN 1 ELSE 0 END AS is_rush,
       CASE WHEN weekday >= 5 THEN 1 ELSE 0 END AS is_weekend,
       CASE WHEN hour <= 6 THEN 0 WHEN hour <= 12 THEN 1 WHEN hour <= 18 THEN 2 ELSE 3 END
         AS time_bucket
FROM trips WHERE is_valid
"""

LABEL_CODES_SQL = _WITH_TRIPS + """,
v AS (SELECT DISTINCT 'category' AS column_name, category AS value FROM trips WHERE is_valid
      UNION SELECT DISTINCT 'purpose', purpose FROM trips WHERE is_valid
      UNION SELECT DISTINCT 'start_loc', start_loc FROM trips WHERE is_valid
      UNION SELECT DISTINCT 'stop_loc', stop_loc FROM trips WHERE is_valid)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value COLLATE "binary") - 1
            AS INTEGER) AS code
FROM v WHERE value IS NOT NULL
"""

STANDARDIZE_COLUMNS_SQL = _WITH_TRIPS + """,
v AS (SELECT * FROM trips WHERE is_valid),
s AS (SELECT avg(miles) am, stddev_pop(miles) sm, avg(duration_min) ad, stddev_pop(duration_min) sd,
             avg(hour) ah, stddev_pop(hour) sh, avg(weekday) aw, stddev_pop(weekday) sw FROM v)
SELECT trip_id,
       CASE WHEN miles IS NULL THEN NULL WHEN sm = 0 THEN 0.0 ELSE (miles - am) / sm END AS miles_z,
       CASE WHEN sd = 0 THEN 0.0 ELSE (duration_min - ad) / sd END AS duration_z,
       CASE WHEN sh = 0 THEN 0.0 ELSE (hour - ah) / sh END AS hour_z,
       CASE WHEN sw = 0 THEN 0.0 ELSE (weekday - aw) / sw END AS weekday_z
FROM v, s
"""

TRIP_EXPENSES_SQL = f"""
WITH kept AS (
  SELECT * FROM expense_sheet
  WHERE coalesce(expense_date, description, category, amount, paid_by, trip_ref, reimbursed, odometer_km,
                 receipt_no, notes, approval_code) IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY expense_date, description, category, amount, paid_by, trip_ref, reimbursed,
                             odometer_km, receipt_no, notes, approval_code ORDER BY row_no) = 1),
e AS (SELECT regexp_replace(trip_ref, '^\\s+|\\s+$', '', 'g') AS ref,
             replace(regexp_replace(amount, '^\\s+|\\s+$', '', 'g'), ',', '') AS amount FROM kept),
m AS (SELECT TRY_CAST(ref AS BIGINT) AS trip_id, CAST(amount AS DECIMAL(28, 8)) AS amount FROM e
      WHERE regexp_full_match(ref, '[0-9]+') AND regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')),
per_trip AS (SELECT trip_id, count(*) AS n, sum(amount) AS spent FROM m GROUP BY trip_id),
f AS (SELECT DISTINCT trip_id, CAST(fare AS DECIMAL(20, 2)) AS fare FROM ({TRIP_FARES_SQL})),
s AS (SELECT r.purpose, count(*) AS trips, CAST(sum(n) AS BIGINT) AS expenses, sum(spent) AS spent,
             coalesce(sum(fare), 0) AS revenue
      FROM per_trip JOIN (SELECT DISTINCT trip_id, purpose FROM trip_records) r USING (trip_id)
      LEFT JOIN f USING (trip_id) GROUP BY r.purpose)
SELECT purpose, trips, expenses, CAST(round(spent, 2) AS DOUBLE) AS spent, CAST(round(revenue, 2) AS DOUBLE) AS revenue,
       CAST(round(revenue - spent, 2) AS DOUBLE) AS net
FROM s
"""

LEAKAGE_REPORT_SQL = f"""
{_WITH_TRIPS},
r AS (SELECT CAST(round(miles * 1000) AS HUGEINT) AS mi, CAST(duration_min AS HUGEINT) AS du, miles, duration_min,
             duration_min / miles AS pace
      FROM trips WHERE duration_min IS NOT NULL AND miles <> 0 AND isfinite(miles)),
a AS (SELECT quantile_cont(pace, 0.5) AS m, count(*) AS n, min(mi) AS m0, max(mi) AS m1, min(du) AS d0, max(du) AS d1,
             min(miles) AS ml, max(miles) AS mh, min(duration_min) AS dl, max(duration_min) AS dh FROM r),
c AS (SELECT CASE WHEN m1 = m0 THEN 0 ELSE least(19, 20 * (mi - m0) // (m1 - m0)) END AS mb,
             CASE WHEN d1 = d0 THEN 0 ELSE least(19, 20 * (du - d0) // (d1 - d0)) END AS db,
             greatest(0, pace - m) AS leak FROM r, a),
i AS (SELECT unnest(range(20)) AS i)
SELECT 'median' AS part, NULL::INTEGER AS miles_bin, NULL::INTEGER AS duration_bin, NULL::DOUBLE AS low,
       NULL::DOUBLE AS high, round(m, 6) AS value, n AS trips FROM a WHERE n > 0
UNION ALL
SELECT 'miles', i, NULL, round(ml + i * (mh - ml) / 20, 6), round(ml + (i + 1) * (mh - ml) / 20, 6),
       round(coalesce(sum(leak), 0), 6), count(leak) FROM i CROSS JOIN a LEFT JOIN c ON mb = i GROUP BY i, ml, mh
UNION ALL
SELECT 'duration', NULL, i, round(dl + i * (dh - dl) / 20, 6), round(dl + (i + 1) * (dh - dl) / 20, 6),
       round(coalesce(sum(leak), 0), 6), count(leak) FROM i CROSS JOIN a LEFT JOIN c ON db = i GROUP BY i, dl, dh
UNION ALL
SELECT 'cell', mb, db, NULL, NULL, round(sum(leak), 6), count(*) FROM c GROUP BY mb, db
"""

_PLAIN = "trim({0}, E' \\t\\n\\x0b\\x0c\\r')"

TRIP_POSITIONS_SQL = f"""
WITH trips AS (
  SELECT trip_id, lat, lon, lower({_PLAIN.format('start_loc')}) AS place,
         COALESCE(isfinite(lat) AND isfinite(lon), false) AS own FROM trip_records),
places AS (SELECT place, median(lat) AS lat, median(lon) AS lon FROM trips WHERE own AND place IS NOT NULL GROUP BY place)
SELECT trip_id, CASE WHEN own THEN t.lat ELSE p.lat END AS lat, CASE WHEN own THEN t.lon ELSE p.lon END AS lon,
       CASE WHEN own THEN 'gps' WHEN p.lat IS NOT NULL THEN 'place' ELSE 'none' END AS source
FROM trips t LEFT JOIN places p USING (place)
"""

_FEED_TIME = r"CASE WHEN regexp_full_match({0}, '\d{{2}}-\d{{2}}-\d{{4}} \d{{2}}:\d{{2}}') THEN try_strptime({0}, '%m-%d-%Y %H:%M') END"
_FORM_TIME = (r"CASE WHEN regexp_full_match({0}, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}') "
              r"THEN try_strptime({0}, '%Y-%m-%dT%H:%M') END")
_TEXTS = ["category", "start_loc", "stop_loc", "purpose"]

UNIFIED_TRIPS_SQL = f"""
WITH arrived AS (
  SELECT 1 AS place, 'stored' AS source, trip_id AS source_id, {_FEED_TIME.format('start_date')} AS start_ts,
         {_FEED_TIME.format('end_date')} AS end_ts, miles, {', '.join(_TEXTS)} FROM trip_records
  UNION ALL
  SELECT * FROM (SELECT 2, 'form', submission_id, {_FORM_TIME.format('start_text')} AS s, {_FORM_TIME.format('end_text')} AS e,
         CASE WHEN regexp_full_match({_PLAIN.format('miles_text')}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)')
              THEN CAST({_PLAIN.format('miles_text')} AS DOUBLE) END, {', '.join(_TEXTS)} FROM trip_submissions)
  WHERE s IS NOT NULL AND e IS NOT NULL
  UNION ALL
  SELECT 3, 'feed', feed_id, {_FEED_TIME.format('start_date')}, {_FEED_TIME.format('end_date')}, miles, {', '.join(_TEXTS)}
  FROM trip_feed),
trips AS (SELECT place, source, source_id, start_ts, end_ts, CASE WHEN NOT isnan(miles) THEN miles END AS miles,
                 {', '.join(f"{_PLAIN.format(c)} AS {c}" for c in _TEXTS)} FROM arrived)
SELECT source, source_id, copies, start_ts, end_ts, category, start_loc, stop_loc, miles, purpose FROM (
  SELECT *, count(*) OVER same AS copies, row_number() OVER (same ORDER BY place, source_id) AS nth FROM trips
  WINDOW same AS (PARTITION BY start_ts, end_ts, miles, {', '.join(f'lower({c})' for c in _TEXTS)}))
WHERE nth = 1
"""
