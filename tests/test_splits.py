"""Holdout splits: stratified shares and reproducibility."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.operators.features import holdout_split
from wayfare.plans import trip_reports


def test_stratified_share_and_repeatability(spark, small):
    first = trip_reports.holdout_split(spark, small)
    shares = first.groupBy("category").agg(F.count(F.lit(1)).alias("n"),
                                           F.avg(F.col("is_test").cast("double")).alias("s")).collect()
    for r in shares:
        if r["n"] >= 100:
            assert abs(r["s"] - 0.2) <= 0.01
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    again = trip_reports.holdout_split(spark, small)
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    a = sorted((r["trip_id"], r["is_test"]) for r in first.collect())
    b = sorted((r["trip_id"], r["is_test"]) for r in again.collect())
    assert a == b


def test_copies_of_a_row_keep_the_test_share_exact_and_rows_are_not_stored(spark):
    rows = spark.range(101).select((F.col("id") % 7).alias("trip_id"), F.when(F.col("id") > 0, F.lit("x")).alias("kind"))
    split = holdout_split(rows, 0.2, strata="kind")
    assert split.groupBy("is_test").count().orderBy("is_test").collect() == [(False, 80), (True, 20)]
    unique = holdout_split(spark.range(1000).withColumnRenamed("id", "trip_id"), 0.2, strata=None)
    assert unique.filter("is_test").count() == 200
    plan = unique._jdf.queryExecution().optimizedPlan().toString()
    assert "Range (0, 1000" in plan and "Repartition" not in plan
