"""Nearest vectors against distances to all others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from wayfare.llm.nearest_vectors import nearest_vectors

SCHEMA = "vec_id bigint, embedding array<float>, list int, key string"


def table(spark, pairs):
    """Further columns are named like internal ones."""
    return spark.createDataFrame([(i, v if v is None else [None if x is None else float(x) for x in v], 0, "x")
                                  for i, v in pairs], SCHEMA)


def exact(pairs, query, k):
    vectors = {i: np.asarray(np.float32(v), dtype=float) for i, v in pairs}
    own = vectors[query]
    return sorted((float(np.sqrt(((v - own) ** 2).sum())), i) for i, v in vectors.items() if i != query)[:k]


def results(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r["query_id"], []).append((r["score"], r["vec_id"]))
        assert r["rank"] == len(out[r["query_id"]])
    return out


def test_most_of_the_nearest_are_found_in_a_small_share_of_the_lists(spark):
    rnd = np.random.default_rng(8)
    middles = rnd.normal(size=(60, 16))
    pairs = [(i, (middles[i % 60] + 0.4 * rnd.normal(size=16)).tolist()) for i in range(6000)]
    found = results(nearest_vectors(table(spark, pairs), F.col("vec_id") % 100 == 0, list_size=50, most_lists=16, sample=3000))
    hits = [len(set(found[q]) & set(exact(pairs, q, 10))) for q in range(0, 6000, 100)]
    assert len(found) == 60 and sum(hits) >= 0.9 * 600


def test_large_groups_of_equal_vectors_are_exact(spark):
    pairs = [(i, [1.0, 2.0]) for i in range(400)] + [(i, [i / 100.0, 0.0]) for i in range(400, 600)]
    found = results(nearest_vectors(table(spark, pairs), F.col("vec_id") % 100 == 0, k=5, list_size=20, part_rows=10))
    assert found == {q: exact(pairs, q, 5) for q in range(0, 600, 100)}


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, [1, 1]), (1, [1, 1]), (2, [0, 0]), (3, None), (4, []), (5, [1, None]), (6, [float("nan"), 1]),
           (7, [float("inf"), 1]), (None, [1, 1]), (8, [1, 1, 1]), (9, [2, 1]), (100, None), (1, [1, 1])]
    found = results(nearest_vectors(table(spark, odd), F.col("vec_id") % 100 == 0))
    assert found == {0: [(0.0, 1), (1.0, 9)]}
    for none in ([], [(1, None)], [(0, [1, 2])]):
        assert nearest_vectors(table(spark, none), F.col("vec_id") % 100 == 0).count() == 0
