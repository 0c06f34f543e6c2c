"""The trip models are trained on all labelled trips and stored with what they need."""

from __future__ import annotations

import inspect

import pytest
from pyspark.sql import functions as F

from wayfare.plans import model_jobs as jobs

@pytest.fixture(scope="module")
def metrics(spark, small):
    return {r["model"]: r for r in jobs.train_trip_models(spark, small).collect()}


def test_each_model_counts_every_labelled_trip(spark, small, metrics):
    valid = jobs.trip_data(spark, small).valid
    for kind, (label, _) in jobs.CLASSIFIERS.items():
        labelled = valid.filter(F.col(label).isNotNull()).count()
        assert metrics[kind]["n_train"] + metrics[kind]["n_test"] == labelled
        assert metrics[kind]["accuracy"] is not None and metrics[kind]["r2"] is None
    assert metrics["duration"]["r2"] > 0 and metrics["duration"]["accuracy"] is None


def test_hotspots_codes_and_metrics_are_stored_with_the_models(spark, small, metrics):
    store = jobs.trip_data(spark, small).store
    assert spark.read.parquet(store.path("demand", "hotspots")).count() > 0
    codes = spark.read.parquet(store.path("destination", "input_codes"))
    assert {r[0] for r in codes.select("column_name").distinct().collect()} == {"category", "purpose"}
    assert store.meta("purpose")["accuracy"] == metrics["purpose"]["accuracy"]


def test_overriding_an_input_with_its_own_value_changes_nothing(spark, small, metrics):
    trips = jobs.trip_data(spark, small).valid.filter("hour = 18").select("trip_id")
    same = jobs.counterfactual(spark, small, "hour", 18).join(trips, "trip_id")
    assert same.count() > 0 and same.filter("abs(delta) > 1e-9").count() == 0


def test_predicted_labels_occur_in_the_data(spark, small, metrics):
    out = jobs.destination_model(spark, small)
    places = jobs.trip_data(spark, small).valid.select(F.col("stop_loc").alias("predicted"))
    assert out.count() > 0 and out.join(places, "predicted", "left_anti").count() == 0


def test_model_jobs_train_the_full_size_unless_told_otherwise():
    for job in (jobs.train_trip_models, jobs.duration_model, jobs.demand_model, jobs.category_model, jobs.purpose_model,
                jobs.destination_model, jobs.cross_validate, jobs.batch_predict, jobs.trip_data):
        defaults = {k: v.default for k, v in inspect.signature(job).parameters.items()}
        assert defaults.get("preset", "standard") == "standard", job.__name__


def test_every_training_trip_is_scored_in_one_fold(spark, small):
    out = jobs.cross_validate(spark, small, preset="fast").collect()
    folds = [r["n"] for r in out if r["fold"] is not None]
    assert len(folds) == 5 and max(folds) - min(folds) <= 1
    assert [r["n"] for r in out if r["fold"] is None] == [sum(folds)]
    assert all(r["r2"] > 0.3 for r in out if r["fold"] is not None)
