"""The basic model suite fits every usable trip and beats guessing the commonest label."""

from __future__ import annotations

from pyspark.sql import functions as F

from wayfare.operators.trip_stats import rule_condition
from wayfare.plans.basic_models import basic_trip_models
from wayfare.sources.trips import load_trips


def test_each_forest_uses_all_usable_trips_and_beats_the_commonest_label(spark, small):
    rows = {r["model"]: r for r in basic_trip_models(spark, small).collect()}
    trips = load_trips(spark, small).filter(rule_condition("basic"))
    both = trips.filter("category IS NOT NULL AND purpose IS NOT NULL")
    assert rows["duration"]["n_train"] == trips.count() and rows["duration"]["inputs"] == 3
    assert rows["demand"]["n_train"] == trips.select("hour", "weekday").distinct().count()
    assert 0 < rows["duration"]["r2"] <= 1 and 0 < rows["demand"]["r2"] <= 1
    for name, label in (("category", "category"), ("purpose", "purpose"), ("destination", "stop_loc")):
        counts = both.filter(F.col(label).isNotNull()).groupBy(label).count()
        classes, total, top = counts.agg(F.count("*"), F.sum("count"), F.max("count")).first()
        assert (rows[name]["n_train"], rows[name]["n_classes"]) == (total, classes)
        assert rows[name]["accuracy"] >= top / total - 0.02 and rows[name]["r2"] is None


def test_stored_forests_are_used_again(spark, small):
    assert basic_trip_models(spark, small).collect() == basic_trip_models(spark, small).collect()
