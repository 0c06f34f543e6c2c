"""Histogram trees: fitted on cells, scored by flat arrays, explained without full re-scoring."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from wayfare.models import histogram_trees as ht
from wayfare.models.trees import Growth, Trees, forest


@pytest.fixture(scope="module")
def rows(spark):
    """Numbers made up for the test: ``y`` follows from ``a`` and ``b``, ``kind`` from ``b`` alone."""
    r = np.random.default_rng(3)
    a, b, c = r.normal(size=2000), r.integers(0, 9, 2000), r.random(2000)
    return spark.createDataFrame([(float(x), float(y), float(z), 3 * float(x) + float(y % 4), "low" if y < 5 else "high")
                                  for x, y, z in zip(a, b, c)], "a double, b double, c double, y double, kind string").cache()


def fitted(spark, rows, label, labels=None, **recipe):
    cells = ht.gather_cells(rows, ["a", "b", "c"], label, labels)
    trees = ht.fit(cells, spark, recipe.get("boosting"), recipe.get("forest"), bool(labels)).cache()
    return ht.load(trees, ["a", "b", "c"], cells.edges, 0.6, bool(labels))


def test_cells_count_every_row_and_merge_when_there_are_many(rows):
    whole = ht.gather_cells(rows, ["a", "b", "c"], "y")
    merged = ht.gather_cells(rows, ["a", "b", "c"], "y", max_cells=100)
    total = rows.agg(F.sum("y")).first()[0]
    for cells in (whole, merged):
        assert cells.weight.sum() == 2000 and cells.sums.sum() == pytest.approx(total)
        assert all(codes.max() < bins for codes, bins in zip(cells.codes, cells.bins))
    assert len(merged.weight) <= 100 < len(whole.weight)


@pytest.mark.parametrize("recipe", [{"boosting": Growth(60, 4, 0.1, 0.8)}, {"forest": Growth(40, 10)},
                                    {"boosting": Growth(60, 4, 0.1), "forest": Growth(40, 10)}])
def test_predictions_follow_the_numbers(spark, rows, recipe):
    model = fitted(spark, rows, "y", **recipe)
    error = rows.agg(F.avg((F.col("y") - model.predict()) ** 2) / F.var_pop("y")).first()[0]
    assert error < 0.1


def test_likeliest_classes_follow_the_labels(spark, rows):
    model = fitted(spark, rows, "kind", ["high", "low"], boosting=Growth(30, 3, 0.1), forest=Growth(20, 5))
    out = rows.select("kind", model.predict_class().alias("p")).select(
        (F.col("kind") == F.array(F.lit("high"), F.lit("low"))[F.col("p.place")]).cast("int").alias("hit"), "p.probability")
    hit, least, most = out.agg(F.avg("hit"), F.min("probability"), F.max("probability")).first()
    assert hit > 0.99 and 0.5 <= least <= most <= 1


def test_many_classes_are_told_apart(spark, rows):
    many = rows.withColumn("cell", F.concat(F.lit("k"), F.col("b").cast("int").cast("string")))
    labels = [f"k{i}" for i in range(9)]
    model = fitted(spark, many, "cell", labels, boosting=Growth(30, 5, 0.2))
    hit = F.array(*map(F.lit, labels))[model.predict_class()["place"]] == F.col("cell")
    assert many.select(hit.cast("int").alias("hit")).agg(F.avg("hit")).first()[0] > 0.98


def test_changes_equal_scoring_everything_again(spark, rows):
    model = fitted(spark, rows, "y", boosting=Growth(30, 4, 0.1), forest=Growth(20, 8))
    before = rows.withColumn("before", model.predict()).withColumn("moved", model.changes(1.1))
    for i, name in enumerate("abc"):
        again = before.withColumn(name, F.col(name) * 1.1).withColumn("after", model.predict())
        worst = again.agg(F.max(F.abs(F.col("after") - F.col("before") - F.col("moved")[i]))).first()[0]
        assert worst < 1e-9


def test_jobs_run_together_keep_their_order_and_report_errors(spark):
    assert ht.together(spark, [lambda i=i: spark.range(i).count() for i in range(4)]) == [0, 1, 2, 3]
    with pytest.raises(ZeroDivisionError):
        ht.together(spark, [lambda: 1 // 0, lambda: 1])


def test_changes_of_single_inputs_equal_scoring_again():
    rnd = np.random.default_rng(3)
    codes, weight = rnd.integers(0, 12, (5, 1200)).astype(np.uint8), np.ones(1200, dtype=np.int64)
    sums = (codes[0] * 2.0 + codes[1] * codes[2])[:, None]
    grown = forest(codes, [12] * 5, weight, sums, Growth(20, 9), 1)
    moved = np.minimum(codes + rnd.integers(0, 3, codes.shape), 11).astype(np.uint8)
    found, base = grown.changes(codes, moved), grown.total(codes)
    for i in range(5):
        after = codes.copy()
        after[i] = moved[i]
        assert np.allclose(found[:, i], (grown.total(after) - base)[:, 0], atol=1e-5)


def test_large_ensembles_are_stored_in_pieces_that_give_the_same_totals():
    rnd = np.random.default_rng(4)
    codes = rnd.integers(0, 20, (4, 2000)).astype(np.uint8)
    grown = forest(codes, [20] * 4, np.ones(2000, dtype=np.int64), rnd.random((2000, 3)).astype(np.float32), Growth(20, 8), 1)
    pieces = [piece.to_bytes() for piece in grown.pieces(1000)]
    assert len(pieces) > 5 and max(map(len, pieces)) < len(grown.to_bytes()) / 3
    assert np.array_equal(Trees.joined([Trees.from_bytes(p) for p in pieces]).total(codes), grown.total(codes))


def test_importances_name_the_inputs_that_matter(spark, rows):
    cells = ht.gather_cells(rows, ["a", "b", "c"], "y")
    grown = ht.fit(cells, spark, Growth(30, 4, 0.1), Growth(30, 6)).cache()
    for family in ("boosted", "forest"):
        a, b, c = ht.importances(grown, family)
        assert a + b + c == pytest.approx(1) and a > b > c >= 0


def test_a_loaded_ensemble_leaves_its_trees_to_spark(spark, rows):
    model = fitted(spark, rows, "y", boosting=Growth(20, 4, 0.1), forest=Growth(40, 10))
    rows.select(model.predict()).collect()
    pieces = [piece for family in model.stored.values() for piece in family]
    assert len(pieces) == 17 and not any(hasattr(piece, "_value") for piece in pieces)
