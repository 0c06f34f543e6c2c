"""Profiling statistics against pandas on made-up tables, including degenerate ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from wayfare.functions.distributions import t_two_sided_p
from wayfare.operators import profiling as prof
from wayfare.operators import stats


def test_skew_matches_pandas_and_constant_columns_give_zero(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"a": rng.exponential(size=40), "b": np.full(40, 2.0),
                        "c": np.r_[rng.normal(size=38), [np.nan, np.nan]]})
    got = prof.numeric_summary(spark.createDataFrame(pdf)).toPandas().set_index("column_name")
    assert got.loc["a", "skew"] == pytest.approx(pdf["a"].skew(), rel=1e-9)
    assert got.loc["c", "skew"] == pytest.approx(pdf["c"].skew(), rel=1e-9)
    assert got.loc["b", "skew"] == 0.0 and got.loc["b", "shape"] == "symmetric"
    assert got.loc["a", "std"] == pytest.approx(pdf["a"].std(), rel=1e-12)


def test_correlation_of_a_constant_column_is_null_not_an_error(spark):
    pdf = pd.DataFrame({"x": [1.0, 2.0, 3.0, 4.0], "y": [2.0, 4.0, 6.0, 8.5], "z": [1.0] * 4})
    got = prof.correlation_matrix(spark.createDataFrame(pdf)).toPandas()
    r = {(a, b): v for a, b, v in zip(got["col_a"], got["col_b"], got["r"])}
    assert r[("x", "y")] == pytest.approx(pdf["x"].corr(pdf["y"]))
    assert pd.isna(r[("x", "z")]) and pd.isna(r[("y", "z")])
    top = prof.top_correlation(spark.createDataFrame(pdf)).first()
    assert (top["col_a"], top["col_b"], top["strength"]) == ("x", "y", "strong")


def test_categorical_summary_ties_and_empty_columns(spark):
    df = spark.createDataFrame([("b", None), ("a", None), ("b ", None), ("a", None), ("b", None)],
                               "t string, e string")
    got = {r["column_name"]: r for r in prof.categorical_summary(df, ["t", "e"]).collect()}
    assert (got["t"]["n_distinct"], got["t"]["top_value"], got["t"]["top_share"]) == (3, "a", 0.4)
    assert (got["e"]["n_distinct"], got["e"]["top_value"], got["e"]["top_share"]) == (0, "N/A", 0.0)


def test_histogram_puts_the_maximum_in_the_last_bin(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,), (10.0,)], "v double")
    got = prof.histogram(df, ["v"], bins=5).orderBy("bin").collect()
    assert [r["n"] for r in got] == [1, 0, 1, 0, 2]
    const = prof.histogram(spark.createDataFrame([(3.0,)] * 3, "v double"), ["v"], bins=4).collect()
    assert sorted(r["n"] for r in const) == [0, 0, 0, 3]


def test_welch_p_value_known_answer():
    assert t_two_sided_p(2.0, 10.0) == pytest.approx(0.073388, abs=1e-6)
    assert t_two_sided_p(0.0, 5.0) == pytest.approx(1.0)


def test_welch_test_against_a_direct_computation(spark):
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame({"row_no": np.arange(60), "grp": np.where(np.arange(60) % 3 == 0, "x", "y"),
                        "val": rng.normal(size=60)})
    pdf.loc[pdf["grp"] == "x", "val"] += 1.0
    got = stats.welch_tests(spark.createDataFrame(pdf), target="val").first()
    a, b = pdf[pdf.grp == "x"]["val"], pdf[pdf.grp == "y"]["val"]
    se2 = a.var() / len(a) + b.var() / len(b)
    t = (a.mean() - b.mean()) / np.sqrt(se2)
    dof = se2 ** 2 / ((a.var() / len(a)) ** 2 / (len(a) - 1) + (b.var() / len(b)) ** 2 / (len(b) - 1))
    assert got["group1"] == "x" and got["t_stat"] == pytest.approx(t) and got["dof"] == pytest.approx(dof)
    assert got["p_value"] == pytest.approx(t_two_sided_p(t, dof))


def test_index_trend_recovers_an_exact_line(spark):
    pdf = pd.DataFrame({"row_no": np.arange(50), "v": 3.0 + 0.5 * np.arange(50)})
    pdf.loc[7, "v"] = np.nan
    got = stats.index_trend(spark.createDataFrame(pdf), "row_no", ["v"]).first()
    vals = pdf["v"].dropna().to_numpy()
    slope, intercept = np.polyfit(np.arange(len(vals)), vals, 1)
    assert got["n"] == 49 and got["slope"] == pytest.approx(slope)
    assert got["current_mean"] == pytest.approx(vals[-10:].mean())
    m = max(10, int(0.2 * 49))
    assert got["predicted_mean"] == pytest.approx(intercept + slope * (49 + (m - 1) / 2))


def test_missing_profile_flags_the_first_worst_column(spark):
    df = spark.createDataFrame([(None, None, 1), (1, None, None), (None, 2, 3)], "a int, b int, c int")
    got = {r["column_name"]: r for r in prof.missing_profile(df).collect()}
    assert got["a"]["is_worst"] and not got["b"]["is_worst"]
    assert got["a"]["table_null_pct"] == pytest.approx(100 * 5 / 9)


def test_approx_distinct_is_within_five_percent(spark):
    df = spark.range(20000).selectExpr("cast(id % 7919 as string) as k", "id")
    got = {r["column_name"]: r["approx_distinct"] for r in prof.approx_distinct_counts(df).collect()}
    assert abs(got["k"] - 7919) <= 0.05 * 7919 and abs(got["id"] - 20000) <= 0.05 * 20000


def test_whole_number_groups_are_ordered_as_numbers(spark):
    """Without row numbers, group 9 comes before group 10; the values are made up for the test."""
    df = spark.createDataFrame([(n, float(n + i % 3)) for n in (10, 9) for i in range(12)], "size int, val double")
    row = stats.welch_tests(df, target="val").first()
    assert (row["group1"], row["group2"]) == ("9", "10")
