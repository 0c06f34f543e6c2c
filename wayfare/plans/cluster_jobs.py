"""Clustering jobs over trips and over a cleaned upload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.models import anomalies as anom
from wayfare.models import clustering as cl
from wayfare.operators import trip_stats as ts
from wayfare.operators.cleaning import auto_clean
from wayfare.operators.ordering import exact_quantiles
from wayfare.operators.trip_merge import fill_positions, known_positions
from wayfare.session import new_work_dir
from wayfare.sources.tables import read_table
from wayfare.sources.trips import load_trips
from wayfare.storage import input_fingerprint, write_once


def cluster_rides(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ride clusters; the centres are written in scaled and original units."""
    raw = read_table(spark, tables_dir, "trip_records")
    labels, centres = cl.cluster_rides(load_trips(spark, tables_dir))
    write_once(centres, out_dir or new_work_dir(spark, "cluster_rides"), "centres",
               input_fingerprint(raw))
    return labels


def place_positions(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The trips with their place's median position where GPS is missing; written once, with the medians."""
    raw = read_table(spark, tables_dir, "trip_records")
    known, version = known_positions(raw), input_fingerprint(raw)
    lat, lon = (exact_quantiles(known, c, [0.5], ["place"]).select("place", F.col("q0").alias(f"place_{c}"))
                for c in ("lat", "lon"))
    # Read back from a table, the medians have a known size, so Spark broadcasts them only if they are small.
    places = spark.read.parquet(write_once(lat.join(lon, "place"), out_dir, "places", version))
    filled = fill_positions(load_trips(spark, tables_dir), places)
    return spark.read.parquet(write_once(filled, out_dir, "trips", version))


def trip_positions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A start position for every trip; the ride clusters of these positions are written too."""
    out_dir = out_dir or new_work_dir(spark, "trip_positions")
    trips = place_positions(spark, tables_dir, out_dir)
    labels, centres = cl.cluster_rides(trips)
    write_once(labels, out_dir, "ride_clusters", input_fingerprint(trips))
    write_once(centres, out_dir, "centres", input_fingerprint(trips))
    return trips.select("trip_id", "lat", "lon", "source")


def cluster_temporal(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Trips per time-of-week cluster and weekday; each trip's label is written."""
    raw = read_table(spark, tables_dir, "trip_records")
    per_day, labels = cl.cluster_temporal(load_trips(spark, tables_dir))
    write_once(labels, out_dir or new_work_dir(spark, "cluster_temporal"), "trip_clusters",
               input_fingerprint(raw))
    return per_day


def cluster_purpose_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_purpose_duration(load_trips(spark, tables_dir))


def cluster_time_duration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_time_duration(load_trips(spark, tables_dir))


def cluster_durations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Duration clusters; the statistics are also written as CSV with a header."""
    raw = read_table(spark, tables_dir, "trip_records")
    stats = cl.cluster_durations(load_trips(spark, tables_dir))
    path = write_once(stats.coalesce(1), out_dir or new_work_dir(spark, "cluster_durations"),
                      "duration_cluster_stats", input_fingerprint(raw), fmt="csv", header="true")
    return spark.read.option("header", "true").schema(
        "cluster int, mean_duration double, median_duration double, trip_count bigint, "
        "duration_std double").csv(path)


def cluster_purpose_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.cluster_purpose_profiles(ts.purpose_hour_matrix(load_trips(spark, tables_dir)))


def auto_segments(spark: SparkSession, tables_dir: str, table: str = "fleet_daily") -> DataFrame:
    return cl.auto_segments(auto_clean(read_table(spark, tables_dir, table)).table)


def pca_projection(spark: SparkSession, tables_dir: str, table: str = "fleet_daily",
                   out_dir: str | None = None) -> DataFrame:
    """Principal-component scatter of a table's rows.

    The written table ``scatter`` also holds each row's segment, anomaly score and
    anomaly flag.
    """
    raw = read_table(spark, tables_dir, table)
    matrix, names = cl.scaled_numeric(auto_clean(raw).table)
    matrix = matrix.checkpoint(eager=True)
    if len(names) < 2 or matrix.count() < 10:
        return spark.createDataFrame([], "pc1 double, pc2 double, explained1 double, explained2 double")
    forest = anom.fit_isolation_forest(matrix, names, trees=100, share=0.05)
    scatter = forest.flag(cl.with_projection(cl.with_segments(matrix, names), names)).select(
        "pc1", "pc2", "explained1", "explained2", "segment", "score", "is_anomaly")
    path = write_once(scatter, out_dir or new_work_dir(spark, "pca"), "scatter", input_fingerprint(raw))
    return spark.read.parquet(path).select("pc1", "pc2", "explained1", "explained2")


# Fleet log columns for the leaderboard; the last one is predicted from the others.
FLEET_LEADERBOARD_COLUMNS = ["distance_km", "trips_done", "idle_min", "electric", "fuel_l"]


def model_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wayfare.models.leaderboard import model_leaderboard as board

    cleaned = auto_clean(read_table(spark, tables_dir, "fleet_daily")).table
    return board(cleaned, FLEET_LEADERBOARD_COLUMNS).table


def feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    from wayfare.models.leaderboard import feature_importance as importance
    from wayfare.models.leaderboard import model_leaderboard as board

    cleaned = auto_clean(read_table(spark, tables_dir, "fleet_daily")).table
    return importance(board(cleaned, FLEET_LEADERBOARD_COLUMNS))
