"""Profiling jobs over the uploaded-table examples (fleet log, expense sheet, trips)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators import profiling as prof
from wayfare.operators import stats
from wayfare.sources.tables import read_table
from wayfare.sources.trips import load_trips, valid_trips

FLEET = "fleet_daily"
EXPENSES = "expense_sheet"


def _fleet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FLEET)


def table_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.table_overview(_fleet(spark, tables_dir), FLEET).unionByName(
        prof.table_overview(read_table(spark, tables_dir, EXPENSES), EXPENSES))


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.missing_profile(_fleet(spark, tables_dir))


def numeric_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.numeric_summary(_fleet(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.correlation_matrix(_fleet(spark, tables_dir))


def top_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_correlation(_fleet(spark, tables_dir))


def categorical_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.categorical_summary(_fleet(spark, tables_dir))


def top_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.top_values(_fleet(spark, tables_dir))


def date_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.date_ranges(_fleet(spark, tables_dir))


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.iqr_outliers(_fleet(spark, tables_dir))


def histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return prof.histogram(_fleet(spark, tables_dir), bins=bins)


def duration_histogram(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    """Histogram of trip durations under the chart rule (non-null and < 300 minutes)."""
    trips = load_trips(spark, tables_dir).filter(F.col("duration_min") < 300)
    return prof.histogram(trips, ["duration_min"], bins=bins)


def box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.box_stats(_fleet(spark, tables_dir), "idle_min", "depot")


def group_density(spark: SparkSession, tables_dir: str, points: int = 50) -> DataFrame:
    valid = valid_trips(load_trips(spark, tables_dir))
    return prof.group_density(valid, "duration_min", "purpose", points)


def data_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.data_dictionary(_fleet(spark, tables_dir))


def time_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.time_series(_fleet(spark, tables_dir), "log_date", "distance_km")


def time_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.time_trend(_fleet(spark, tables_dir))


def index_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = read_table(spark, tables_dir, "trip_records")
    return stats.index_trend(trips, "trip_id", ["miles", "lat", "lon"])


def approx_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_quantiles(_fleet(spark, tables_dir))


def approx_distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prof.approx_distinct_counts(read_table(spark, tables_dir, "trip_records"))


def welch_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.welch_tests(_fleet(spark, tables_dir))
