"""Approximate nearest neighbours by balanced posting lists.

A bounded sample is halved again and again into lists of equal size. Every
vector of the table goes to its nearest list, and near a boundary to several. A
search reads the lists whose centres are not much farther than the nearest one.
Centres are found through a graph that links each to those around it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import settled, stored

travels_with_tasks(__name__)


def _rows(column: pa.Array) -> np.ndarray:
    """An array column of equal lengths as a matrix of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def _halves(vectors: np.ndarray, size: int, rnd: np.random.Generator) -> Iterator[np.ndarray]:
    """Centres of lists of at most ``size`` vectors: two-means directions, cut at the median."""
    stack = [vectors]
    while stack:
        own = stack.pop()
        if len(own) <= size:
            yield own.mean(axis=0)
            continue
        pair = own[rnd.choice(len(own), 2, replace=False)]
        for _ in range(5):
            side = own @ (pair[1] - pair[0]) > (pair[1] ** 2 - pair[0] ** 2).sum() / 2
            if side.all() or not side.any():
                break
            pair = np.stack([own[~side].mean(axis=0), own[side].mean(axis=0)])
        order = np.argsort(own @ (pair[1] - pair[0]), kind="stable")
        stack += [own[order[len(own) // 2:]], own[order[:len(own) // 2]]]


@dataclass
class Centres:
    """List centres and, for each, the others around it. Neighbours in number are mostly neighbours in space."""
    points: np.ndarray
    links: np.ndarray
    width: int = 64

    @staticmethod
    def fit(sample: np.ndarray, size: int, links: int = 16, seed: int = 42) -> "Centres":
        points = np.stack(list(_halves(np.unique(sample, axis=0), size, np.random.default_rng(seed))))
        near = [np.argsort(_distances(points[at:at + 500], points), axis=1, kind="stable")[:, 1:links + 1]
                for at in range(0, len(points), 500)]
        return Centres(points, np.concatenate(near))

    def search(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``width`` nearest centres found for each vector and their distances, nearest first.

        Starts from centres spread over all, then follows links until nothing nearer turns up.
        """
        width, n = min(self.width, len(self.points)), len(vectors)
        entries = np.unique(np.linspace(0, len(self.points) - 1, max(width, int(4 * len(self.points) ** 0.5))).astype(int))
        far = _distances(vectors, self.points[entries])
        order = np.argsort(far, axis=1, kind="stable")[:, :width]
        found, distance = entries[order], np.take_along_axis(far, order, axis=1)
        open_rows = np.arange(n)
        while len(open_rows) and self.links.shape[1]:
            best = found[open_rows]
            more = np.sort(np.concatenate([best, self.links[best[:, :8]].reshape(len(best), -1)], axis=1), axis=1)
            far = np.sqrt(((self.points[more] - vectors[open_rows, None]) ** 2).sum(axis=2))
            far[:, 1:][more[:, 1:] == more[:, :-1]] = np.inf
            order = np.argsort(far, axis=1, kind="stable")[:, :width]
            new = np.take_along_axis(more, order, axis=1)
            found[open_rows], distance[open_rows] = new, np.take_along_axis(far, order, axis=1)
            open_rows = open_rows[(np.sort(new, axis=1) != np.sort(best, axis=1)).any(axis=1)]
        return found, distance


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T, 0))


def _lists(centres: Centres, ratio: float, least: int, most: int) -> Column:
    """The ``least`` nearest lists, and up to ``most`` whose centres are at most ``ratio`` times as far as the nearest."""
    points, links, width = centres.points, centres.links, centres.width

    def run(vectors: pa.Array) -> pa.Array:
        out, rows, graph = [], _rows(vectors), Centres(points, links, width)
        for at in range(0, len(rows), 500):
            found, distance = graph.search(rows[at:at + 500])
            near = (distance <= distance[:, :1] * ratio + 1e-12)[:, :most]
            near[:, :least] = True
            out += [f[:most][k].tolist() for f, k in zip(found, near)]
        return pa.array(out, pa.list_(pa.int32()))

    return F.arrow_udf(run, "array<int>")("vector")


def _best_in_list(k: int):
    """For each wanted vector, the ``k`` nearest of one part of a list: exact distances, ties by smallest id."""
    schema = pa.schema([("key", pa.string()), ("score", pa.float64()), ("ids", pa.list_(pa.int64()))])

    def run(held: pa.Table, wanted: pa.Table) -> pa.Table:
        if not held.num_rows or not wanted.num_rows:
            return schema.empty_table()
        points, ids, out = _rows(held["vector"]), held["ids"].combine_chunks(), []
        first = np.array([i[0].as_py() for i in ids])
        asked, names = _rows(wanted["vector"]), wanted["key"].to_pylist()
        for at in range(0, len(asked), 100):
            rough = _distances(asked[at:at + 100], points)
            if len(points) > 3 * k:
                # All within rounding of the k-th distance are measured exactly.
                limit = np.partition(rough, k - 1, axis=1)[:, k - 1:k]
                rough = rough <= limit + 1e-6 * (1 + np.abs(points).max())
            else:
                rough = np.ones_like(rough, dtype=bool)
            for name, vector, near in zip(names[at:at + 100], asked[at:at + 100], rough):
                near = np.nonzero(near)[0]
                exact = np.sqrt(((points[near] - vector) ** 2).sum(axis=1))
                best = np.lexsort((first[near], exact))[:k]
                out.append(pa.table({"key": [name] * len(best), "score": exact[best],
                                     "ids": ids.take(pa.array(near[best]))}, schema=schema))
        return pa.concat_tables(out)

    return run


def nearest_vectors(vectors: DataFrame, wanted: Column, k: int = 10, list_size: int = 400, sample: int = 100_000,
                    replicas: int = 4, boundary: float = 1.1, reach: float = 1.3, most_lists: int = 64,
                    part_rows: int = 50_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each row that ``wanted`` selects: ``query_id, rank, vec_id, score``.

    ``score`` is the Euclidean distance in double precision; equal ones go by smaller id. Lists are
    fitted on at most ``sample`` vectors, but every vector is held: by its nearest list and up to ``replicas``
    in all whose centres are within ``boundary`` times that distance. A search reads four
    lists or more, up to ``most_lists`` within ``reach``. Long lists are split over tasks.

    Rows without an id, and vectors that are null, empty or zero or hold a null, NaN or infinity take no
    part, nor do those of another length than most (the longer on a tie). Equal vectors are held
    once with their smallest ids, which suffices for exact results. An id whose rows hold
    different vectors is a candidate with each of them.
    """
    spark = vectors.sparkSession
    v = F.col("vector")
    usable = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"),
                            wanted.alias("wanted")).filter(
        F.col("id").isNotNull() & F.exists(v, lambda x: x != 0)
        & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if sizes is None:
        return empty
    usable = usable.filter(F.size("vector") == sizes["n"])
    # Negative zeros equal zeros, also in the hashes that name a vector.
    name = [F.xxhash64(F.lit(i), F.transform("vector", lambda x: x + 0.0)) for i in (0, 1)]
    keyed = usable.select("id", "vector", "wanted", F.concat_ws(" ", *name).alias("key"))
    each = Window.partitionBy("key").orderBy("id")
    # Sorted ids of a hot vector are cut to the first ones before and after the shuffle.
    first = keyed.dropDuplicates(["key", "id"]).withColumn("place", F.row_number().over(each)).filter(F.col("place") <= k + 1)
    groups = stored(first.groupBy("key").agg(F.any_value("vector").alias("vector"), F.sort_array(F.collect_list("id")).alias("ids")), "vectors")
    asked_ids = keyed.filter(F.coalesce("wanted", F.lit(False))).select(F.col("id").alias("query_id"), "key").distinct()
    count = groups.count()
    chosen = groups.filter(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 0.95 * sample / count)))
    points = _rows(chosen.select("vector").limit(sample).toArrow()["vector"])
    if not len(points):
        points = _rows(groups.select("vector").limit(1).toArrow()["vector"])
    centres = Centres.fit(points, max(8, round(list_size * len(points) / count)))
    held = stored(groups.select("ids", "vector", F.explode(_lists(centres, boundary, 1, replicas)).alias("list")), "vector-lists")
    parts = settled(held.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / part_rows).cast("int").alias("parts")))  # a row a list
    held = held.join(F.broadcast(parts), "list").withColumn("part", F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int"))
    asked = groups.join(asked_ids, "key", "left_semi").select(
        "key", "vector", F.explode(_lists(centres, reach, 4, most_lists)).alias("list"))
    asked = asked.join(F.broadcast(parts), "list").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    found = (held.select("list", "part", "ids", "vector").groupBy("list", "part")
             .cogroup(asked.select("list", "part", "key", "vector").groupBy("list", "part"))
             .applyInArrow(_best_in_list(k + 1), "key string, score double, ids array<bigint>"))
    # At most k + 1 vectors for each part of a list that a search reads.
    best = found.groupBy("key").agg(F.sort_array(F.array_distinct(F.flatten(F.collect_list(
        F.transform("ids", lambda i: F.struct(F.col("score").alias("score"), i.alias("vec_id"))))))).alias("near"))
    best = settled(best)
    return (asked_ids.join(best, "key")
            .select("query_id", F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, k).alias("near"))
            .select("query_id", F.posexplode("near").alias("place", "of"))
            .select("query_id", (F.col("place") + 1).cast("int").alias("rank"), "of.vec_id", "of.score"))
