"""Per-batch quality monitoring of arriving trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayfare.functions.time import minutes_between, parse_trip_timestamp
from wayfare.operators.columns import number
from wayfare.operators.many_tables import clean_tables
from wayfare.operators.monitor import latest_run_value
from wayfare.operators.ordering import INDEX, with_global_index
from wayfare.operators.trip_merge import finite
from wayfare.sources.trips import parse_trip_records
from wayfare.storage import write_batch_once
from wayfare.streaming.feeds import write_updates, current_rows


def batch_profile(batch: DataFrame, batch_id: int, dataset: str) -> DataFrame:
    """One history row for a batch: rows, quality score, mean miles and anomaly share.

    Quality here is 100 minus the missing-cell penalty (capped at 30) and the
    share of rows failing the validity rule (capped at 20); anomalies are
    trips of 400 miles or more, or 300 minutes or more.
    """
    parsed = parse_trip_records(batch)
    cols = ["start_ts", "end_ts", "category", "start_loc", "stop_loc", "miles", "purpose"]
    s = parsed.agg(F.count(F.lit(1)).alias("rows"),
                   sum(F.count_if(F.col(c).isNull()) for c in cols).alias("null_cells"),
                   F.count_if(~F.col("is_valid")).alias("invalid"),
                   F.avg("miles").alias("mean_miles"),
                   F.count_if((F.col("miles") >= 400) | (F.col("duration_min") >= 300)).alias("odd"))
    missing = F.least(F.lit(30.0), 200.0 * F.col("null_cells") / (F.col("rows") * len(cols)))
    invalid = F.least(F.lit(20.0), 100.0 * F.col("invalid") / F.col("rows"))
    return s.select(F.lit(dataset).alias("dataset"), F.lit(batch_id).cast("long").alias("run_id"),
                    F.localtimestamp().alias("run_ts"), F.col("rows").alias("row_count"),
                    F.floor(F.lit(100.0) - missing - invalid).cast("int").alias("quality_score"),
                    F.lit("miles").alias("column_name"), F.col("mean_miles").alias("mean"),
                    (100.0 * F.col("odd") / F.col("rows")).alias("anomaly_pct"))


def monitor_batches(trips: DataFrame, history_dir: str, checkpoint_dir: str,
                    dataset: str = "trip_records.csv", available_now: bool = True) -> StreamingQuery:
    """Record every non-empty batch in ``history_dir/batch=<id>`` (replays overwrite)."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        write_batch_once(batch_profile(batch, batch_id, dataset), f"{history_dir}/batch={batch_id}")

    writer = trips.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def batch_alerts(spark: SparkSession, history_dir: str, volume_pct: float = 10.0,
                 drift_pct: float = 15.0, anomaly_limit: float = 5.0) -> DataFrame:
    """Change, drift and anomaly flags of every recorded batch against the batch before it."""
    from pyspark.sql.window import Window

    h = spark.read.parquet(history_dir).drop("batch")
    w = Window.partitionBy("dataset").orderBy("run_id")
    prev_rows, prev_mean = F.lag("row_count").over(w), F.lag("mean").over(w)
    change = 100.0 * (F.col("row_count") - F.col("prev_rows")) / F.col("prev_rows")
    drift = 100.0 * F.abs(F.col("mean") - F.col("prev_mean")) / F.abs(F.col("prev_mean"))
    return (h.withColumn("prev_rows", prev_rows).withColumn("prev_mean", prev_mean)
            .select("dataset", "run_id", "row_count", "quality_score", "mean", "anomaly_pct",
                    F.when(F.col("prev_rows") > 0, change).alias("row_change_pct"),
                    F.coalesce(F.abs(change) > volume_pct, F.lit(False)).alias("volume_alert"),
                    F.when(F.col("prev_mean") != 0, drift).alias("drift_pct"),
                    F.coalesce((F.col("prev_mean") != 0) & (drift > drift_pct), F.lit(False))
                    .alias("drift_alert"),
                    (F.col("anomaly_pct") > anomaly_limit).alias("anomaly_alert")))


def delivery_updates(feed: DataFrame, history_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Keep rows, miles and extreme durations of each delivery batch current, in any order of arrival.

    A duration is extreme at zero minutes or less and at 300 minutes or more.
    """
    timed = feed.select("batch_id", F.col("miles").cast("string").try_cast("decimal(28,10)").alias("miles"),
                        parse_trip_timestamp("start_date").alias("start_ts"),
                        parse_trip_timestamp("end_date").alias("end_ts"))
    minutes = minutes_between("start_ts", "end_ts")
    figures = timed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("row_count"), F.count("miles").alias("miles_count"), F.sum("miles").alias("miles_sum"),
        F.count_if((minutes <= 0) | (minutes >= 300)).alias("extreme"))
    return write_updates(figures, history_dir, checkpoint_dir, available_now)


def delivery_alerts(spark: SparkSession, history_dir: str, change_pct: float = 10.0, drift_pct: float = 15.0,
                    extreme_pct: float = 5.0) -> DataFrame:
    """Alerts of each delivery batch against the one before: row change, drift of mean miles, extreme trips."""
    batches = with_global_index(current_rows(spark, history_dir, ["batch_id"]), ["batch_id"]).withColumn(
        "mean", F.try_divide(F.col("miles_sum").cast("double"), F.col("miles_count")))
    before = batches.select((F.col(INDEX) + 1).alias(INDEX), F.col("row_count").alias("rows_before"),
                            F.col("mean").alias("mean_before"))
    j = batches.join(before, INDEX, "left")
    change = 100 * (F.col("row_count") - F.col("rows_before")) / F.col("rows_before")
    drift = F.try_divide(100 * F.abs(F.col("mean") - F.col("mean_before")), F.abs(F.col("mean_before")))
    extreme = 100 * F.col("extreme") / F.col("row_count")
    rules = [("row_change", change, F.abs(change) > change_pct), ("mean_drift", drift, F.round(drift, 9) > drift_pct),
             ("extreme_trips", extreme, extreme > extreme_pct)]
    found = F.array(*[F.struct(F.lit(name).alias("rule"), value.cast("double").alias("value"),
                               F.coalesce(fires, F.lit(False)).alias("fires")) for name, value, fires in rules])
    return (j.select("batch_id", F.explode(found).alias("a")).filter("a.fires")
            .select("batch_id", "a.rule", "a.value"))


FEED_COLUMNS = ["start_date", "end_date", "category", "start_loc", "stop_loc", "miles", "purpose"]
#: Run ids of delivery batches begin here, far from those of other runs.
FIRST_BATCH_RUN = -(1 << 62)


def delivery_runs(rows: DataFrame, dataset: str) -> DataFrame:
    """Each delivery batch cleaned and profiled as a table of its own: history rows, one per numeric column."""
    def cell(name: str) -> Column:
        text, value = (F.lit(None), F.when(finite(name), number(name))) if name == "miles" else (F.col(name), F.lit(None))
        return F.struct(text.cast("string").alias("text"), value.cast("double").alias("number"))

    tables = rows.groupBy(F.col("batch_id").alias("table_id")).agg(F.count(F.lit(1)).alias("rows_in")).withColumn(
        "columns_in", F.lit(len(FEED_COLUMNS)))
    cleaned = clean_tables(tables, rows.select(F.col("batch_id").alias("table_id"), F.col("feed_id").alias("row_no"),
                                               F.array(*map(cell, FEED_COLUMNS)).alias("cells")))
    name = F.concat_ws("_", F.array(*map(F.lit, FEED_COLUMNS))[F.col("column_no") - 1], F.nullif("part", F.lit("")))
    means = cleaned.columns.filter("kind = 'number'").select("table_id", name.alias("column_name"), "mean")
    return cleaned.reports.join(means, "table_id", "left").select(
        F.lit(dataset).alias("dataset"), (F.col("table_id") + FIRST_BATCH_RUN).alias("run_id"),
        F.localtimestamp().alias("run_ts"), F.col("rows_out").alias("row_count"), "quality_score", "column_name", "mean",
        F.col("table_id").alias("batch_id"))


def record_deliveries(feed: DataFrame, rows_dir: str, history_dir: str, checkpoint_dir: str,
                      dataset: str = "trip_records.csv", available_now: bool = True) -> StreamingQuery:
    """Add a run for every delivery batch to the shared run history, in any order of arrival.

    Arrived rows are kept in ``rows_dir``. If more rows of a batch arrive, its run is
    replaced, so a stop or a replay neither loses nor repeats one.
    """
    def write_batch(arrived: DataFrame, number: int) -> None:
        spark = arrived.sparkSession
        write_batch_once(arrived, f"{rows_dir}/arrival={number}")
        rows = spark.read.parquet(rows_dir).join(
            spark.read.parquet(f"{rows_dir}/arrival={number}").select("batch_id").distinct(), "batch_id", "left_semi")
        (delivery_runs(rows, dataset).repartition("batch_id").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(history_dir))

    writer = feed.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def delivery_changes(runs: DataFrame, snapshots: DataFrame, dataset: str = "trip_records.csv",
                     volume_pct: float = 10.0) -> DataFrame:
    """Each recorded delivery batch against the one before; the first against the dataset's latest run in ``snapshots``."""
    own = runs.filter((F.col("dataset") == dataset) & (F.col("run_id") < FIRST_BATCH_RUN // 2)).groupBy(
        (F.col("run_id") - FIRST_BATCH_RUN).alias("batch_id"), "row_count", "quality_score").agg(
        F.max(F.when(F.col("column_name") == "miles", F.col("mean"))).alias("mean_miles"))
    batches = with_global_index(own, ["batch_id"])

    def before(df: DataFrame, place: Column, mean: str) -> DataFrame:
        return df.select(place.cast("bigint").alias(INDEX), F.col("row_count").alias("rows_before"),
                         F.col("quality_score").alias("quality_before"), F.col(mean).alias("mean_before"))

    earlier = before(batches, F.col(INDEX) + 1, "mean_miles").unionByName(
        before(latest_run_value(snapshots, dataset, "miles").filter("run_id IS NOT NULL"), F.lit(0), "mean"))
    change = F.when(F.col("rows_before") == 0, 0.0).otherwise(
        100.0 * (F.col("row_count") - F.col("rows_before")) / F.col("rows_before"))
    drift = 100.0 * F.abs(F.col("mean_miles") - F.col("mean_before")) / F.abs(F.nullif("mean_before", F.lit(0.0)))
    return batches.join(earlier, INDEX, "left").select(
        "batch_id", "row_count", "quality_score", "mean_miles", change.alias("row_change_pct"),
        (F.col("quality_score") < F.col("quality_before")).alias("quality_drop"), drift.alias("drift_pct"),
        F.when(F.col("rows_before").isNull(), "baseline")
        .when((F.abs(change) > volume_pct) | (F.col("quality_score") < F.col("quality_before")), "changed")
        .otherwise("stable").alias("status"))
