"""Trips of one common text are spread over tasks when codes are attached or a test part is drawn."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.models import trip_models as tm
from wayfare.operators.features import holdout_split
from wayfare.sources.tables import spread


def test_a_common_text_is_not_gathered_in_one_task(spark):
    trips = spark.range(4000, numPartitions=4).select(F.col("id").alias("trip_id"), F.lit("Business").alias("category"))
    codes = spark.createDataFrame([("category", "Business", 1)], "column_name string, value string, code int")
    for out in (tm.attach_codes(trips, codes, "category", "category_code"), holdout_split(trips)):
        tasks = out.groupBy(F.spark_partition_id().alias("task")).count().collect()
        assert len(tasks) == 4 and sum(t["count"] for t in tasks) == 4000


def test_a_scan_of_few_splits_is_dealt_to_several_tasks_for_each(spark):
    scan = spark.range(4000, numPartitions=3)
    assert spread(scan).rdd.getNumPartitions() == 24
    assert spread(spark.range(4000, numPartitions=4)).rdd.getNumPartitions() == 4
