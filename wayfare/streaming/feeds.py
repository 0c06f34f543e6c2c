"""Streaming jobs over the ride status feed and over arriving trip records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.storage import write_batch_once

from wayfare.functions.money import estimate_fare, surge_multiplier
from wayfare.functions.time import minutes_between, parse_trip_timestamp
from wayfare.models.isolation_forest import IsolationForestModel
from wayfare.operators.columns import number
from wayfare.sources.tables import SCHEMAS
from wayfare.sources.trips import parse_trip_records

# Defaults for missing ride event fields.
MISSING_TEXT = "N/A"
MISSING_MILES = 0.0


def read_feed(spark: SparkSession, feed_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream the Parquet files arriving in ``feed_dir`` with the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_dir)


def with_event_defaults(events: DataFrame) -> DataFrame:
    """Fill missing location, category, purpose and status with 'N/A' and missing miles with 0."""
    return events.select(
        "ride_id", "event_ts",
        F.coalesce("location", F.lit(MISSING_TEXT)).alias("location"),
        F.coalesce("miles", F.lit(MISSING_MILES)).alias("miles"),
        F.coalesce("category", F.lit(MISSING_TEXT)).alias("category"),
        F.coalesce("purpose", F.lit(MISSING_TEXT)).alias("purpose"),
        F.coalesce("status", F.lit(MISSING_TEXT)).alias("status"),
        "received_at")


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ride_event_log(events: DataFrame, log_dir: str, checkpoint_dir: str,
                   available_now: bool = True) -> StreamingQuery:
    """Append the feed, with defaults filled, to a Parquet event log (exactly-once file sink)."""
    writer = (with_event_defaults(events).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", log_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_count_partials(events: DataFrame, partials_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Per batch, events per (status, ride) written to ``partials_dir/batch=<id>``.

    The running totals are the sum over all batch folders; a replayed batch
    rewrites its own folder, so totals never count a row twice. Partials are
    keyed by ride, so a status holding a third of all events is still spread
    over many tasks.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.groupBy("status", "ride_id").agg(F.count(F.lit(1)).alias("events")),
                         f"{partials_dir}/batch={batch_id}")

    writer = (with_event_defaults(events).writeStream.foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def event_counts(spark: SparkSession, partials_dir: str) -> DataFrame:
    """Current events and distinct rides per status from the batch partials."""
    parts = spark.read.parquet(partials_dir)
    per_ride = parts.groupBy("status", "ride_id").agg(F.sum("events").alias("events"))
    return per_ride.groupBy("status").agg(F.sum("events").cast("bigint").alias("events"),
                                          F.count(F.lit(1)).cast("bigint").alias("rides"))


def write_updates(updates: DataFrame, folder: str, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    """Write what each batch changes in a running aggregate to ``folder/batch=<id>``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("_written_in", F.lit(batch_id).cast("long")), f"{folder}/batch={batch_id}")

    writer = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def current_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The latest state of every row of a running aggregate."""
    updates = spark.read.parquet(folder).drop("batch")
    values = [c for c in updates.columns if c not in (*keys, "_written_in")]
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "_written_in").alias("_row"))
            .select(*keys, "_row.*"))


def kpi_updates(trips: DataFrame, updates_dir: str, checkpoint_dir: str, lateness: str = "45 days",
                available_now: bool = True) -> StreamingQuery:
    """Keep trips, fare and surge sums per (start day, hour) current as trips arrive.

    The watermark drops trips starting more than ``lateness`` before the
    latest start seen in earlier batches, and bounds the state to the open
    days. Trip times are read as UTC, so days don't depend on the session's time
    zone. Updated cells of each batch go to ``updates_dir/batch=<id>``.
    """
    parsed = parse_trip_records(trips).filter(F.col("start_ts").isNotNull())
    seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col("start_ts"))
    timed = parsed.select(
        F.timestamp_seconds(seconds).alias("event_time"), F.to_date("start_ts").alias("day"), "hour",
        F.when(F.col("miles").isNotNull(), surge_multiplier("hour")).alias("surge"),
        F.when(F.col("miles").isNotNull(), estimate_fare("miles", "hour")).alias("fare"))
    cells = (timed.withWatermark("event_time", lateness)
             .groupBy(F.window("event_time", "1 day").alias("w"), "hour")
             .agg(F.min("day").alias("day"), F.count(F.lit(1)).alias("trips"), F.count("fare").alias("fare_trips"),
                  F.sum("fare").alias("fare_sum"), F.sum("surge").alias("surge_sum")))
    return write_updates(cells.drop("w"), updates_dir, checkpoint_dir, available_now)


def current_cells(spark: SparkSession, updates_dir: str) -> DataFrame:
    """The latest state of every (day, hour) cell across the batch updates."""
    return current_rows(spark, updates_dir, ["day", "hour"])


#: The stages of a ride, in order.
RIDE_STAGES = ("REQUESTED", "IN_PROGRESS", "COMPLETED")


def ride_status_updates(events: DataFrame, updates_dir: str, checkpoint_dir: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep one row per ride current: when each stage began and what is known about the ride.

    Each figure is a minimum or maximum, so late and repeated events change
    nothing that they shouldn't. The state holds every ride, as events may be late
    without limit.
    """
    stage = F.array_position(F.array(*map(F.lit, RIDE_STAGES)), F.col("status"))

    def began(name: str) -> Column:
        return F.min(F.when(F.col("status") == name, F.col("event_ts")))

    def latest(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("received_at", name)))[name].alias(name)

    rides = (events.withColumn("miles", F.nanvl("miles", F.lit(None).cast("double"))).groupBy("ride_id")
             .agg(F.max(stage).alias("stage"), *[began(s).alias(c) for s, c in zip(
                 RIDE_STAGES, ("requested_at", "started_at", "completed_at"))],
                  *map(latest, ("location", "category", "purpose", "miles"))))
    return write_updates(rides, updates_dir, checkpoint_dir, available_now)


def ride_status(spark: SparkSession, updates_dir: str) -> DataFrame:
    """One row per ride: its furthest stage, stage times, minutes under way, and latest known details."""
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("completed_at")) / 60_000_000.0
    return current_rows(spark, updates_dir, ["ride_id"]).select(
        "ride_id", F.try_element_at(F.array(*map(F.lit, RIDE_STAGES)), F.nullif("stage", F.lit(0)).cast("int")).alias("status"),
        "requested_at", "started_at", "completed_at", minutes.alias("ride_min"),
        "location", "category", "purpose", "miles")


def trip_scores(feed: DataFrame, model: IsolationForestModel, scores_dir: str, checkpoint_dir: str,
                available_now: bool = True) -> StreamingQuery:
    """Score arriving trips with a stored anomaly model; the file sink takes each trip once, also after a stop.

    Trips without finite miles or a duration aren't scored.
    """
    timed = feed.select("feed_id", number("miles").alias("miles"), minutes_between(
        parse_trip_timestamp("start_date"), parse_trip_timestamp("end_date")).alias("duration_min"))
    scored = model.flag(timed.filter("abs(miles) < double('Infinity') AND duration_min IS NOT NULL"))
    writer = (scored.select("feed_id", "miles", "duration_min", "score", "is_anomaly").writeStream.format("parquet")
              .outputMode("append").option("checkpointLocation", checkpoint_dir).option("path", scores_dir))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def daily_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("day").agg(F.sum("trips").cast("bigint").alias("trips"))


def hourly_counts(cells: DataFrame) -> DataFrame:
    return cells.groupBy("hour").agg(F.sum("trips").cast("bigint").alias("trips"))


def hourly_surge(cells: DataFrame) -> DataFrame:
    """Surge trends per hour from the summed cells (money rounded half-up)."""
    g = cells.filter(F.col("fare_trips") > 0).groupBy("hour").agg(
        F.sum("fare_trips").alias("n"), F.sum("fare_sum").alias("rev"), F.sum("surge_sum").alias("s"))
    return g.select("hour", F.round(F.col("s") / F.col("n"), 2).cast("double").alias("avg_surge"),
                    F.col("n").cast("bigint").alias("trips"),
                    F.round(F.col("rev") / F.col("n"), 2).cast("double").alias("avg_fare"),
                    F.round(F.col("rev"), 2).cast("double").alias("total_revenue"))


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    _run(query)
