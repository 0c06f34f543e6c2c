"""Global index, exact quantiles and rolling means against pandas on the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayfare.operators.ordering import INDEX, exact_quantiles, rolling_mean, with_global_index


def test_global_index_is_a_permutation_in_order(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame({"k": rng.integers(0, 50, 500), "id": np.arange(500)})
    df = spark.createDataFrame(pdf)
    got = with_global_index(df, ["k", "id"], num_partitions=7).toPandas().sort_values(INDEX)
    assert got[INDEX].tolist() == list(range(500))
    assert got["id"].tolist() == pdf.sort_values(["k", "id"])["id"].tolist()


@pytest.mark.parametrize("n", [1, 2, 5, 10, 101])
def test_exact_quantiles_match_pandas(spark, n):
    rng = np.random.default_rng(n)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, n).astype(str), "v": rng.normal(size=n).round(2)})
    got = exact_quantiles(spark.createDataFrame(pdf), "v", [0.25, 0.5, 0.75], ["g"]).toPandas()
    for _, row in got.iterrows():
        vals = pdf[pdf["g"] == row["g"]]["v"]
        assert row["n"] == len(vals)
        for i, p in enumerate([0.25, 0.5, 0.75]):
            assert row[f"q{i}"] == pytest.approx(vals.quantile(p), abs=1e-12)


def test_even_count_median_is_the_mean_of_the_middle_pair(spark):
    df = spark.createDataFrame([(34.77,), (34.78,)], "v double")
    assert exact_quantiles(df, "v", [0.5]).first()["q0"] == (34.77 + 34.78) / 2


def test_quantiles_with_a_value_that_most_rows_share_and_a_null_group(spark):
    pdf = pd.DataFrame({"v": [3.0] * 700 + list(range(300)), "g": (["a"] * 5 + [None] * 5) * 100})
    df = spark.createDataFrame(pdf.values.tolist(), "v double, g string")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.0, 0.29, 0.9, 1.0], ["g"]).collect()}
    assert set(got) == {"a", None}
    for g, r in got.items():
        values = pdf[pdf["g"].isna() if g is None else pdf["g"] == g]["v"]
        assert r["n"] == len(values)
        assert [r[f"q{i}"] for i in range(4)] == pytest.approx([values.quantile(p) for p in (0.0, 0.29, 0.9, 1.0)])
    assert exact_quantiles(df.filter("v < 0"), "v", [0.5]).count() == 0


@pytest.mark.parametrize("n", [99, 100, 101, 260])
def test_rolling_mean_matches_pandas_across_blocks(spark, n):
    rng = np.random.default_rng(n)
    miles = rng.uniform(0, 20, n).round(1)
    if n == 260:
        miles[150] = np.nan
    ts = pd.to_datetime("2025-01-01") + pd.to_timedelta(rng.integers(0, 50, n), unit="h")
    pdf = pd.DataFrame({"trip_id": np.arange(n), "start_ts": ts, "miles": miles})
    df = spark.createDataFrame(pdf).withColumn("start_ts", F.col("start_ts").cast("timestamp_ntz"))
    got = rolling_mean(df, ["start_ts", "trip_id"], "miles", 100, out_col="r",
                       block_rows=120).toPandas().set_index("trip_id")["r"]
    ordered = pdf.sort_values(["start_ts", "trip_id"])
    want = ordered["miles"].rolling(100, min_periods=100).mean()
    want.index = ordered["trip_id"]
    for tid in pdf["trip_id"]:
        a, b = got[tid], want[tid]
        assert (pd.isna(a) and pd.isna(b)) or a == pytest.approx(b, rel=1e-9)


def test_results_do_not_depend_on_partitioning(spark, small):
    from wayfare.plans import trip_reports

    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = sorted(map(tuple, trip_reports.hotspots(spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "9")
    nine = sorted(map(tuple, trip_reports.hotspots(spark, small).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert one == nine
