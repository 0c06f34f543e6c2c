"""The basic model suite: five random forests on a few plain inputs, fitted on all usable trips."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.models import histogram_trees as ht
from wayfare.models import linear
from wayfare.models import trip_models as tm
from wayfare.models.store import ModelStore
from wayfare.models.trees import Growth
from wayfare.operators import features as feat
from wayfare.operators import trip_stats as ts
from wayfare.session import shared_root
from wayfare.sources.tables import read_table
from wayfare.sources.trips import parse_trip_records
from wayfare.storage import input_fingerprint, write_once

#: Per model: label, inputs, and how deep its trees are. Leaves hold a share for every class, so those
#: that choose among all places are shallower.
MODELS = {
    "duration": ("duration_min", ["miles", "hour", "weekday"], 12),
    "demand": ("trips", ["hour", "weekday"], 12),
    "category": ("category", ["miles", "hour", "weekday"], 12),
    "purpose": ("purpose", ["miles", "hour", "weekday"], 12),
    "destination": ("stop_loc", ["miles", "hour", "weekday", "category_code", "purpose_code"], 8),
}
NUMBERS = ("duration", "demand")
SCHEMA = "model string, task string, inputs int, n_train bigint, n_classes int, r2 double, accuracy double"


def _fit_basic(store: ModelStore, rows: DataFrame, name: str, trees: int) -> None:
    """Fit one forest on all of ``rows``, measure it on them and store it with its scaler and labels."""
    label, inputs, depth = MODELS[name]
    numeric = name in NUMBERS
    scaler = tm.Scaler.fit(rows, inputs)
    scaled, scaled_inputs = scaler.apply(rows), [c + "_z" for c in inputs]
    labels = None if numeric else tm.class_labels(rows, label)
    fit = tm.fit_ensemble(scaled, scaled_inputs, label, tm.Recipe(forest=Growth(trees, depth)), labels)
    store.save_table(name, "trees", fit.rows, rows_per_file=1)
    model = ht.load(store.table(name, "trees"), scaled_inputs, fit.edges, 0.0, not numeric)
    if numeric:
        quality = linear.regression_metrics(scaled.withColumn("predicted", model.predict()), label, "predicted").first()
        found = {"n_train": quality["n"], "r2": quality["r2"]}
    else:
        right: Column = F.col(label) == F.array(*map(F.lit, labels))[model.predict_class()["place"]]
        n, hits = scaled.select(right.alias("hit")).agg(F.count("hit"), F.count_if("hit")).first()
        found = {"n_train": n, "n_classes": len(labels), "accuracy": hits / n}
    store.save_meta(name, {"scaler": scaler.to_json(), "labels": labels, **fit.meta(), **found})


def basic_trip_models(spark: SparkSession, tables_dir: str, trees: int = 100) -> DataFrame:
    """One row per model with its fit on the rows it was trained on; trains those that aren't stored.

    Usable trips have both times, a distance and less than 300 minutes. Without any, all measures are null.
    """
    raw = read_table(spark, tables_dir, "trip_records")
    version = input_fingerprint(raw, trees, "basic trees in pieces")
    store = ModelStore(spark, f"{shared_root(spark)}/wayfare/models/basic/v={version}")
    missing = [name for name in MODELS if not store.has(name)]
    usable = parse_trip_records(raw).filter(ts.rule_condition("basic"))
    if missing and usable.isEmpty():
        return spark.createDataFrame([(name, "regression" if name in NUMBERS else "classification", len(inputs), 0,
                                       None if name in NUMBERS else 0, None, None)
                                      for name, (_, inputs, _) in MODELS.items()], SCHEMA)
    if missing:
        codes = feat.label_codes(usable, ("category", "purpose"))
        coded = tm.attach_codes(tm.attach_codes(usable, codes, "category", "category_code"), codes, "purpose", "purpose_code")
        trips = coded.checkpoint(eager=True)
        both = trips.filter("category IS NOT NULL AND purpose IS NOT NULL")
        rows = {"duration": trips, "demand": trips.groupBy("hour", "weekday").agg(F.count(F.lit(1)).alias("trips")),
                "category": both, "purpose": both, "destination": both.filter("stop_loc IS NOT NULL")}
        for name in missing:
            if name in ("category", "purpose", "destination"):
                store.save_table(name, "codes", codes)
        if "demand" in missing:
            store.save_table("demand", "hotspots", ts.hotspots(trips))
        ht.together(spark, [partial(_fit_basic, store, rows[name], name, trees) for name in reversed(missing)])
    metas = {name: store.meta(name) for name in MODELS}
    out = spark.createDataFrame(
        [(name, "regression" if name in NUMBERS else "classification", len(MODELS[name][1]), m["n_train"],
          m.get("n_classes"), m.get("r2"), m.get("accuracy")) for name, m in metas.items()], SCHEMA)
    return spark.read.parquet(write_once(out, store.folder, "metrics", "all"))
