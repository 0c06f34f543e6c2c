"""Model invariants: planted structure is recovered and exact solutions are exact."""

from __future__ import annotations

import itertools
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from wayfare.models import clustering as cl
from wayfare.models import linear
from wayfare.models.clustering import best_partition
from wayfare.models import forecast
from wayfare.models.forecast import fit_and_forecast, forecast_daily
from wayfare.plans import monitoring_jobs
from wayfare.sources.tables import SCHEMAS


def test_kmeans_centres_are_member_means_and_rows_sit_at_the_nearest(spark):
    rng = np.random.default_rng(2)
    blobs = np.vstack([rng.normal(c, 0.3, size=(100, 2)) for c in ((0, 0), (5, 5), (0, 6))])
    df = spark.createDataFrame(pd.DataFrame(blobs, columns=["x", "y"]))
    model = cl.best_kmeans(df, ["x", "y"], 3, seeds=range(3))
    out = cl.renumbered(model, df, ["x", "y"], [0, 1], "c").toPandas()
    centres = out.groupby("c")[["x", "y"]].mean().sort_index().to_numpy()
    d = ((out[["x", "y"]].to_numpy()[:, None, :] - centres[None]) ** 2).sum(axis=2)
    assert (d[np.arange(len(out)), out["c"]] <= d.min(axis=1) + 1e-9).all()
    assert sorted(out["c"].value_counts().tolist()) == [100, 100, 100]


def test_one_dimensional_split_is_the_best_contiguous_split():
    rng = np.random.default_rng(4)
    values = np.sort(rng.normal(size=12).round(2))
    weights = rng.integers(1, 5, size=12).astype(float)
    labels = cl.optimal_1d_groups(values, weights, 3)

    def cost(lab):
        return sum(np.sum(weights[lab == g] * (values[lab == g]
                                               - np.average(values[lab == g], weights=weights[lab == g])) ** 2)
                   for g in range(3))
    best = min(cost(np.repeat([0, 1, 2], [i, j - i, 12 - j]))
               for i, j in itertools.combinations(range(1, 12), 2))
    assert cost(labels) == pytest.approx(best)


def test_duration_groups_are_exact_for_many_distinct_durations(spark):
    values = np.concatenate([np.arange(3000) / 100, 100 + np.arange(2000) / 100, 200 + np.arange(1000) / 100])
    groups = cl.duration_groups(spark.createDataFrame(pd.DataFrame({"duration_min": values}))).collect()
    assert [(r["low"], r["high"]) for r in groups] == [(0.0, 29.99), (100.0, 119.99), (200.0, 209.99)]


def test_forecast_of_a_constant_series_is_the_constant():
    values, order = fit_and_forecast(np.full(40, 7.0), 7)
    assert np.allclose(values, 7.0)


def test_forecast_follows_an_autoregressive_series():
    rng = np.random.default_rng(8)
    y = np.zeros(400)
    for t in range(1, 400):
        y[t] = 10 + 0.8 * (y[t - 1] - 10) + rng.normal(scale=0.5)
    y[-1] = 14.0
    values, order = fit_and_forecast(y, 7)
    assert np.all(np.isfinite(values))
    assert order[1] == 0
    expected = 10 + 0.8 ** np.arange(1, 8) * (y[-1] - 10)
    assert np.max(np.abs(values - expected)) < 0.5
    assert values[0] < y[-1] - 0.4


def test_ridge_matches_the_closed_form(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=(200, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.5]) + rng.normal(scale=0.1, size=200)
    pdf = pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y)
    model = linear.fit_ridge(spark.createDataFrame(pdf), ["a", "b", "c"], "y", alpha=1.0)
    xc = np.column_stack([np.ones(200), x])
    pen = np.eye(4)
    pen[0, 0] = 0
    want = np.linalg.solve(xc.T @ xc + pen, xc.T @ y)
    assert model.intercept == pytest.approx(want[0]) and np.allclose(model.coefficients, want[1:])


def test_classification_metrics_by_hand(spark):
    df = spark.createDataFrame([("a", "a"), ("a", "b"), ("b", "b"), ("c", "b")], "actual string, predicted string")
    got = {r["label"]: r for r in linear.classification_metrics(df).collect()}
    assert got["a"]["precision"] == 1.0 and got["a"]["recall"] == 0.5
    assert got["b"]["precision"] == pytest.approx(1 / 3) and got["c"]["f1"] == 0.0
    assert got["macro avg"]["recall"] == pytest.approx(0.5) and got["a"]["accuracy"] == 0.5


def test_regression_metrics_by_hand(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (3.0, 2.0), (None, 1.0)], "actual double, predicted double")
    got = linear.regression_metrics(df).first()
    assert got["n"] == 3 and got["mae"] == pytest.approx(0.5)
    assert got["r2"] == pytest.approx(1 - 1.25 / 2.0)


def test_few_points_are_split_at_the_least_cost():
    rng = np.random.default_rng(3)
    cost = lambda x, own: sum(((x[own == g] - x[own == g].mean(axis=0)) ** 2).sum() for g in set(own.tolist()))
    for n in (1, 2, 3, 6, 8):
        x, k = rng.normal(size=(n, 4)), min(3, n)
        x[:n // 3] = x[0]  # equal points
        every = (np.array(own) for own in itertools.product(range(k), repeat=n) if len(set(own)) == k)
        found = best_partition(x, 3)
        assert len(set(found.tolist())) == k
        assert abs(cost(x, found) - min(cost(x, own) for own in every)) < 1e-9


def test_two_analyses_are_two_runs_of_one_history(spark, tmp_path):
    tables, history = str(tmp_path), f"{tmp_path}/history"
    none = spark.createDataFrame([], SCHEMAS["run_snapshots"])
    none.write.parquet(f"{tables}/run_snapshots.parquet")
    for factor in (1.0, 2.0):
        sheet = spark.range(40).select(F.col("id").alias("row_no"), (F.col("id") * factor).alias("x"))
        sheet.write.parquet(f"{tables}/sheet{factor}.parquet")
        monitoring_jobs.analyze_table(spark, spark.read.parquet(f"{tables}/sheet{factor}.parquet"), "sheet",
                                      monitoring_jobs.recorded_runs(spark, tables, history), f"{tables}/out{factor}", history)
    runs = monitoring_jobs.run_history(spark, tables, history_dir=history).orderBy("run_no").collect()
    assert [(r["run_id"], r["run_no"], r["prev_run_id"]) for r in runs] == [(1, 1, None), (2, 2, 1)]
    alerts = spark.read.parquet(f"{tables}/out2.0/alerts").filter("rule = 'drift'").collect()
    assert [(r["column_name"], r["value"]) for r in alerts] == [("x", 100.0)]


def test_forecasts_of_short_series_are_finite():
    for n in range(10, 28):
        values, _ = fit_and_forecast(np.random.default_rng(n).poisson(4, n), 7)
        assert np.isfinite(values).all()


def test_the_back_test_knows_nothing_of_the_held_back_days(spark):
    days = spark.range(60).select(F.lit("a").alias("k"), F.expr("DATE'2025-01-01' + CAST(id AS INT)").cast("timestamp_ntz").alias("t"))
    busy = days.unionByName(days.filter("t > '2025-02-22'"))
    until = date(2025, 2, 22)
    first, second = (forecast_daily(d, "k", "t", until=until).orderBy("day").collect() for d in (days, busy))
    assert first == second and [r["forecast"] for r in first] == [1.0] * 7


def test_the_fallback_order_is_fitted_and_stays_bounded(monkeypatch):
    rnd = np.random.default_rng(1)
    for n in (2, 5, 10, 40):
        for series in (rnd.normal(size=n), np.arange(n) % 2, np.exp(np.arange(n) / 3)):
            _, phi = forecast.autoregression(np.asarray(series, dtype=float), 5)
            assert np.all(np.abs(np.roots(np.concatenate(([1.0], -phi)))) < 1 + 1e-9)
    x = np.zeros(4000)
    for i in range(1, 4000):
        x[i] = 0.7 * x[i - 1] + rnd.normal()
    assert abs(forecast.autoregression(x, 5)[1][0] - 0.7) < 0.08
    monkeypatch.setattr(forecast, "_fit_arma", lambda *_: None)
    line, order = forecast.fit_and_forecast(np.arange(12) * 2.0, 3)
    assert order == (5, 1, 0) and np.allclose(line, [24, 26, 28])


def test_kmeans_on_many_rows_ends_at_the_means_of_all_rows(spark):
    """Four clouds of numbers made up for the test, on more rows than the starts run on."""
    r = np.random.default_rng(5)
    x = r.normal(size=(4000, 2)) * 0.4 + r.choice([-2.0, 2.0], (4000, 2))
    df = spark.createDataFrame([(float(a), float(b)) for a, b in x], "x double, y double")
    centres = cl.best_kmeans(df, ["x", "y"], 4, few_rows=300)
    own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    means = np.array([x[own == i].mean(axis=0) for i in range(4)])
    assert np.allclose(centres, means, atol=1e-8)
    assert ((x - means[own]) ** 2).sum() < 2 * 0.17 * len(x)


def test_centres_move_on_by_the_rows_between_them(spark):
    """Numbers made up for the test: one pass over all rows and one over the border take bad starts to the end."""
    r = np.random.default_rng(6)
    x = np.concatenate([r.normal(size=(3000, 2)) * 0.5, r.normal(size=(2000, 2)) * 0.5 + 4])
    points = spark.createDataFrame([(float(a), float(b), 1.0) for a, b in x], "p0 double, p1 double, w double").cache()
    first = np.array([[0.3, 0.0], [3.5, 4.0]])
    moved, = cl.moved_by_border(points, [first], [2.0])
    (cost, centres), = cl.settled(points, [first], border_rows=500)
    own = ((x[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
    means = np.array([x[own == i].mean(axis=0) for i in range(2)])
    assert np.allclose(moved, means, atol=1e-8) and np.allclose(centres, means, atol=1e-8)
    assert cost == pytest.approx(((x - means[own]) ** 2).sum())
    points.unpersist()


def test_equal_points_are_one_centre(spark):
    points = spark.createDataFrame([(1.0, 1.0)] * 20 + [(2.0, 1.0)] * 5, "p0 double, w double")
    found = cl.settled_starts(points, 4, range(3))
    assert [(cost, sorted(centres.ravel().tolist())) for cost, centres in found] == [(0.0, [1.0, 2.0])] * 3
