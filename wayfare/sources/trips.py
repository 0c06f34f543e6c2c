"""The enriched trip table: parsed times, duration, time parts and validity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.time import minutes_between, parse_trip_timestamp, weekday
from wayfare.sources.tables import read_table

ENRICHED_COLUMNS = [
    "trip_id", "start_ts", "end_ts", "category", "start_loc", "stop_loc", "miles",
    "purpose", "lat", "lon", "duration_min", "hour", "weekday", "month",
    "day_of_month", "is_valid",
]


def full_rule(start_ts: Column, end_ts: Column, miles: Column, duration: Column) -> Column:
    """The strict validity rule: times and miles present and 0 < duration < 300."""
    return F.coalesce(
        start_ts.isNotNull() & end_ts.isNotNull() & miles.isNotNull()
        & (duration > 0) & (duration < 300),
        F.lit(False))


def parse_trip_records(raw: DataFrame) -> DataFrame:
    """Parse raw trip records into the enriched trip table.

    One row per input row; text columns pass through untouched. The projection
    is a single narrow stage, so it fuses with the scan and any later filter.
    """
    start = parse_trip_timestamp("start_date")
    end = parse_trip_timestamp("end_date")
    parsed = raw.select(
        "trip_id", start.alias("start_ts"), end.alias("end_ts"), "category",
        "start_loc", "stop_loc", "miles", "purpose", "lat", "lon")
    duration = minutes_between("start_ts", "end_ts")
    return parsed.select(
        "*",
        duration.alias("duration_min"),
        F.hour("start_ts").alias("hour"),
        weekday("start_ts").alias("weekday"),
        F.month("start_ts").alias("month"),
        F.dayofmonth("start_ts").alias("day_of_month"),
    ).withColumn("is_valid", full_rule(F.col("start_ts"), F.col("end_ts"),
                                       F.col("miles"), F.col("duration_min")))


def quarantine_reason() -> Column:
    """Name of the first failing validity check, in the order start, end, miles, duration."""
    return (F.when(F.col("start_ts").isNull(), "start")
            .when(F.col("end_ts").isNull(), "end")
            .when(F.col("miles").isNull(), "miles")
            .otherwise("duration"))


def load_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read ``trip_records`` from ``tables_dir`` and parse it."""
    return parse_trip_records(read_table(spark, tables_dir, "trip_records"))


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trips accepted by the strict (full) validity rule.

    The rule is written as a plain conjunction (not the coalesced flag) so
    that Catalyst can push ``miles IS NOT NULL`` into the Parquet scan. It names the
    duration once, for the text of both times is parsed again wherever a filter names
    it; a duration between 0 and 300 is less than 150 from 150, and implies both times.
    """
    return trips.filter(F.col("miles").isNotNull() & (F.abs(F.col("duration_min") - 150) < 150))
