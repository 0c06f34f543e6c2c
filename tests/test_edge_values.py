"""Values at the edge of what the rules accept."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.functions.time import parse_trip_timestamp
from wayfare.operators.cleaning import parse_number_text
from wayfare.operators.features import standardize
from wayfare.operators.profiling import approx_distinct_counts
from wayfare.operators.warehouse import revenue_by_city
from wayfare.sources.uploads import read_messy_csv

SNAPSHOTS = ("dataset STRING, run_id BIGINT, run_ts TIMESTAMP_NTZ, row_count BIGINT, quality_score INT, "
             "column_name STRING, mean DOUBLE")


def test_a_trailing_line_end_is_not_the_exact_time_form(spark):
    df = spark.createDataFrame([("03-01-2025 10:00",), ("03-01-2025 10:00\n",)], "t STRING")
    assert [r[0] is None for r in df.select(parse_trip_timestamp("t")).collect()] == [False, True]


def test_tabs_around_a_number_are_white_space(spark):
    df = spark.createDataFrame([("\t1,200.5\n",)], "t STRING")
    assert df.select(parse_number_text(F.col("t"))).first()[0] == 1200.5


def test_a_constant_column_is_zero_when_standardised(spark):
    df = spark.createDataFrame([(1.64,)] * 1001, "x DOUBLE").repartition(7)
    assert {r[0] for r in standardize(df, ["x"]).select("x_z").collect()} == {0.0}


def test_empty_text_is_a_value_of_its_own(spark):
    df = spark.createDataFrame([("",), ("a",), ("b",), (None,)], "x STRING")
    assert approx_distinct_counts(df).first()["approx_distinct"] == 3


def test_mean_fare_is_rounded_once(spark):
    # The mean is 4.4349999: rounded to six decimals first it would become 4.435, then 4.44.
    df = spark.range(10_000_000).select(
        F.lit("x").alias("start_loc"), F.lit(1.0).alias("miles"),
        F.when(F.col("id") == 0, "3.43").when(F.col("id") % 2 == 0, "4.43").otherwise("4.44")
        .cast("decimal(12,2)").alias("fare"))
    assert revenue_by_city(df).first()["avg_fare"] == 4.43


def test_a_latin_1_letter_far_down_decides_the_encoding(spark, tmp_path):
    path = tmp_path / "late.csv"
    path.write_bytes(b"name;n\n" + b"ann;1\n" * 500 + "José;2\n".encode("latin-1"))
    assert "José" in {r["name"] for r in read_messy_csv(spark, str(path)).collect()}
