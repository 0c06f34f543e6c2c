"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema avoids a schema-inference pass and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.session import table_path

SCHEMAS = {
    "trip_records": (
        "trip_id BIGINT, start_date STRING, end_date STRING, category STRING, "
        "start_loc STRING, stop_loc STRING, miles DOUBLE, purpose STRING, "
        "lat DOUBLE, lon DOUBLE"),
    "ride_events": (
        "ride_id STRING, event_ts TIMESTAMP, location STRING, miles DOUBLE, "
        "category STRING, purpose STRING, status STRING, received_at TIMESTAMP"),
    "trip_feed": (
        "feed_id BIGINT, batch_id BIGINT, start_date STRING, end_date STRING, category STRING, "
        "start_loc STRING, stop_loc STRING, miles DOUBLE, purpose STRING"),
    "trip_submissions": (
        "submission_id BIGINT, submitted_at TIMESTAMP_NTZ, start_text STRING, "
        "end_text STRING, category STRING, start_loc STRING, stop_loc STRING, "
        "miles_text STRING, purpose STRING"),
    "fare_requests": (
        "request_id BIGINT, requested_at TIMESTAMP_NTZ, miles DOUBLE, hour INT, "
        "weekday INT, month INT, category STRING, purpose STRING"),
    "run_snapshots": (
        "dataset STRING, run_id BIGINT, run_ts TIMESTAMP_NTZ, row_count BIGINT, "
        "quality_score INT, column_name STRING, mean DOUBLE"),
    "expense_sheet": (
        "row_no BIGINT, expense_date STRING, description STRING, category STRING, "
        "amount STRING, paid_by STRING, trip_ref STRING, reimbursed STRING, "
        "odometer_km STRING, receipt_no STRING, notes STRING, approval_code STRING"),
    "fleet_daily": (
        "vehicle_id BIGINT, log_date DATE, depot STRING, shift STRING, "
        "odometer_km DOUBLE, distance_km DOUBLE, distance_mi DOUBLE, fuel_l DOUBLE, "
        "trips_done INT, idle_min DOUBLE, engine_temp_c DOUBLE, electric INT, "
        "fuel_price DOUBLE"),
    "upload_files": "upload_id BIGINT, file_name STRING, content BINARY",
}


#: Tasks that share the rows of one split when a scan is spread.
TASKS_PER_SPLIT = 8


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the cluster has cores.

    A table stored as one file with one or two row groups is read by one or
    two tasks, and every narrow step after the scan (parsing, pricing) would
    run there. Such a scan gets a round-robin repartition to the default
    parallelism, or to more tasks where the splits are several, since a split of
    compressed columns unpacks to many times its size. A large table already has many splits and
    is left as it is, so no shuffle is added at scale. Filters and column pruning still reach
    the Parquet scan below the repartition.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the scan as it is
        return df
    return df.repartition(max(target, TASKS_PER_SPLIT * splits)) if splits < target else df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir``; known tables use their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return spread(reader.parquet(table_path(tables_dir, name)))
