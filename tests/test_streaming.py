"""Streaming jobs equal their batch counterparts, also across a stop and a restart."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from wayfare.operators import trip_stats as ts
from wayfare.sources.tables import read_table
from wayfare.sources.trips import parse_trip_records
from wayfare.streaming import feeds


def _deliver(df, order_col, feed_dir, parts, lo, hi):
    """Append arrival files ``lo``..``hi - 1`` of ``parts`` contiguous ranges of ``order_col``."""
    top = df.agg(F.max(order_col)).first()[0] + 1
    ranked = df.withColumn("_p", F.floor(F.col(order_col) * parts / F.lit(top)))
    for i in range(lo, hi):
        ranked.filter(F.col("_p") == i).drop("_p").coalesce(1).write.mode("append").parquet(feed_dir)


def test_daily_counts_stream_equals_batch_after_restart(spark, small):
    root = tempfile.mkdtemp(prefix="wayfare-stream-")
    raw = read_table(spark, small, "trip_records")
    for lo, hi in ((0, 2), (2, 4)):
        _deliver(raw, "trip_id", f"{root}/feed", 4, lo, hi)
        stream = feeds.read_feed(spark, f"{root}/feed", "trip_records", max_files=1)
        feeds.run_to_end(feeds.kpi_updates(stream, f"{root}/updates", f"{root}/ckpt"))
    cells = feeds.current_cells(spark, f"{root}/updates")
    got = sorted(map(tuple, feeds.daily_counts(cells).collect()))
    want = sorted(map(tuple, ts.trips_by_day(parse_trip_records(raw)).collect()))
    assert got == want
    hourly = sorted(map(tuple, feeds.hourly_counts(cells).collect()))
    assert hourly == sorted(map(tuple, ts.trips_by_hour(parse_trip_records(raw)).collect()))


def test_event_log_holds_every_row_once(spark, small):
    root = tempfile.mkdtemp(prefix="wayfare-stream-")
    events = read_table(spark, small, "ride_events").withColumn("_k", F.monotonically_increasing_id())
    events = events.checkpoint(eager=True)
    for lo, hi in ((0, 1), (1, 3)):
        _deliver(events, "_k", f"{root}/feed", 3, lo, hi)
        stream = feeds.read_feed(spark, f"{root}/feed", "ride_events", max_files=1)
        feeds.run_to_end(feeds.ride_event_log(stream, f"{root}/log", f"{root}/ckpt"))
        feeds.run_to_end(feeds.ride_event_log(stream, f"{root}/log", f"{root}/ckpt"))
    log = spark.read.parquet(f"{root}/log")
    assert log.count() == events.count()
    assert log.filter("status IS NULL OR location IS NULL OR miles IS NULL").count() == 0


def test_days_do_not_depend_on_the_session_time_zone(spark, small):
    root = tempfile.mkdtemp(prefix="wayfare-stream-")
    raw = read_table(spark, small, "trip_records")
    want = sorted(map(tuple, ts.trips_by_day(parse_trip_records(raw)).collect()))
    _deliver(raw, "trip_id", f"{root}/feed", 1, 0, 1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        feeds.run_to_end(feeds.kpi_updates(feeds.read_feed(spark, f"{root}/feed", "trip_records"),
                                           f"{root}/updates", f"{root}/ckpt"))
        got = sorted(map(tuple, feeds.daily_counts(feeds.current_cells(spark, f"{root}/updates")).collect()))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == want
