"""Trip analytics jobs: distributions, dashboard figures, hotspots and features.

Every job reads ``trip_records`` (and ``fare_requests`` where noted) from a
folder of tables and returns one DataFrame. The SQL statements of the same
results live in :mod:`wayfare.plans.trip_sql`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import features as feat
from wayfare.operators import trip_stats as ts
from wayfare.operators.ordering import rolling_mean
from wayfare.session import new_work_dir
from wayfare.sources.tables import read_table
from wayfare.sources.trips import (ENRICHED_COLUMNS, load_trips, parse_trip_records,
                                   quarantine_reason)
from wayfare.sources.trips import valid_trips as valid_only
from wayfare.storage import input_fingerprint, write_once


def trip_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw trips, write the enriched table and a quarantine of invalid rows.

    Both tables are written once per input version, so a rerun on the same
    input leaves them as they are. Returns the enriched table as written.
    """
    raw = read_table(spark, tables_dir, "trip_records")
    out_dir = out_dir or new_work_dir(spark, "trip_ingest")
    version = input_fingerprint(raw)
    enriched = parse_trip_records(raw).select(*ENRICHED_COLUMNS)
    enriched_path = write_once(enriched, out_dir, "trips_enriched", version)
    stored = spark.read.parquet(enriched_path)
    quarantine = (stored.filter(~F.col("is_valid"))
                  .select("trip_id", quarantine_reason().alias("reason")))
    write_once(quarantine, out_dir, "trips_quarantine", version)
    return stored


def trips_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.trips_by_hour(load_trips(spark, tables_dir))


def trips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.trips_by_day(load_trips(spark, tables_dir))


def trips_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.trips_by_weekday(load_trips(spark, tables_dir))


def trips_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.trips_by_month(load_trips(spark, tables_dir))


def purpose_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.purpose_counts(read_table(spark, tables_dir, "trip_records"))


def valid_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "trip_records")
    return ts.valid_trip_ids(raw, parse_trip_records(raw))


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.dashboard_kpis(load_trips(spark, tables_dir))


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.distinct_values(read_table(spark, tables_dir, "trip_records"))


def calendar_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.calendar_heatmap(load_trips(spark, tables_dir))


def surge_intensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.surge_intensity(load_trips(spark, tables_dir))


def purpose_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.purpose_hour_matrix(load_trips(spark, tables_dir))


def demand_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.demand_cells(valid_only(load_trips(spark, tables_dir)))


def hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.hotspots(valid_only(load_trips(spark, tables_dir)))


def hotspot_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    spots = ts.hotspots(valid_only(load_trips(spark, tables_dir)))
    return ts.hotspot_lookup(read_table(spark, tables_dir, "fare_requests"), spots)


def top_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.top_routes(read_table(spark, tables_dir, "trip_records"))


def rolling_miles(spark: SparkSession, tables_dir: str, window: int = 100) -> DataFrame:
    """100-trip rolling mean of miles in start-time order, against the overall mean."""
    trips = load_trips(spark, tables_dir).select("trip_id", "start_ts", "miles")
    rolled = rolling_mean(trips, [F.col("start_ts").asc_nulls_last(), F.col("trip_id").asc()],
                          "miles", window, out_col="rolling_miles")
    overall = trips.agg(F.avg("miles").alias("global_mean_miles"))
    return (rolled.crossJoin(F.broadcast(overall))
            .select("trip_id", "start_ts", "rolling_miles", "global_mean_miles"))


def trip_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.trip_features(valid_only(load_trips(spark, tables_dir)))


def label_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.label_codes(valid_only(load_trips(spark, tables_dir)))


def standardize_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.standardize_columns(valid_only(load_trips(spark, tables_dir)))


def holdout_split(spark: SparkSession, tables_dir: str, test_share: float = 0.2,
                  seed: int = 42) -> DataFrame:
    valid = (valid_only(load_trips(spark, tables_dir))
             .filter(F.col("category").isNotNull()).select("trip_id", "category"))
    return feat.holdout_split(valid, test_share, seed, strata="category")
