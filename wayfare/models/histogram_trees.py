"""Boosted trees and forests fitted on all rows of a table through their binned inputs.

A histogram tree sees only the bin of each input, so rows with the same bins are
alike to it. One Spark aggregation turns the table into such cells with their
row counts and label sums. There are at most ``max_cells`` of them: bins are
merged in pairs until that holds, whatever the number of rows. Tasks get the
cells from Spark and grow the ensembles; a forest's trees are spread
over tasks, and the boosted trees beside them take one.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.models.trees import Growth, Trees, boosted, forest

travels_with_tasks(__name__)

#: Most values (cells x classes) that one fitting task holds in each of its few tables.
MAX_VALUES = 40_000_000
FOREST_TASKS = 16
#: About as many leaf values are in one stored row, so that a large ensemble is never sent in one go.
PIECE_VALUES = 2_000_000


@dataclass
class Cells:
    """A table as its binned inputs: the bin edges, and a row for each cell with its labels.

    The arrays (codes of inputs x cells, row counts and label sums) are made where they are asked for.
    """
    edges: list
    table: DataFrame
    classes: int

    @property
    def bins(self) -> list[int]:
        return [len(e) + 1 for e in self.edges]

    @cached_property
    def arrays(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return _cell_arrays(self.table.toArrow(), len(self.edges), self.classes)

    @property
    def codes(self) -> np.ndarray:
        return self.arrays[0]

    @property
    def weight(self) -> np.ndarray:
        return self.arrays[1]

    @property
    def sums(self) -> np.ndarray:
        return self.arrays[2]


def _cell_arrays(rows: pa.Table, inputs: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes, row counts and label sums (cells x classes, or x 1 for a number), ordered by the cells' bytes."""
    cells = np.array(rows["cell"].to_pylist(), dtype=f"V{inputs}")
    order = np.argsort(cells)
    codes = np.frombuffer(cells[order].tobytes(), dtype=np.uint8).reshape(len(cells), inputs).T
    place = np.empty(len(cells), dtype=np.int64)
    place[order] = np.arange(len(cells))
    if classes:
        sums, at = np.zeros((len(cells), classes), dtype=np.float32), 0
        for part in rows["held"].chunks:
            own = np.repeat(place[at:at + len(part)], part.value_lengths().to_numpy())
            held, at = part.flatten(), at + len(part)
            sums[own, held.field("label").to_numpy()] = held.field("n").to_numpy()
    else:
        sums = rows["amount"].to_numpy()[order][:, None]
    return np.ascontiguousarray(codes), rows["n"].to_numpy().astype(np.int64)[order], sums


def _codes(edges: list, values: list) -> np.ndarray:
    return np.stack([np.searchsorted(e, v, side="left") for e, v in zip(edges, values)]).astype(np.uint8)


def _numbers(columns) -> list[np.ndarray]:
    return [np.nan_to_num(c.to_numpy(zero_copy_only=False).astype(np.float64)) for c in columns]


def _code_column(edges: list, inputs: list[str]) -> Column:
    """The bins of all inputs, one byte each."""
    width = len(edges)

    def run(*columns: pa.Array) -> pa.Array:
        codes = _codes(edges, _numbers(columns)).T.tobytes()
        return pa.array([codes[i:i + width] for i in range(0, len(codes), width)], pa.binary())

    return F.arrow_udf(run, "binary")(*inputs)


def _halved(codes: pa.Array) -> pa.Array:
    return pa.array([(np.frombuffer(c, dtype=np.uint8) >> 1).tobytes() for c in codes.to_pylist()], pa.binary())


def bin_edges(df: DataFrame, inputs: list[str], bins: int = 64) -> list[np.ndarray]:
    """Upper edges of up to ``bins`` bins of about equally many rows per input, in one scan."""
    ranks = [i / bins for i in range(1, bins)]
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), ranks, 10_000).alias(f"q{i}") for i, c in enumerate(inputs)],
                 *[F.max(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(inputs)]).first()
    return [np.array([x for x in np.unique(row[f"q{i}"] or []) if x < row[f"m{i}"]]) for i in range(len(inputs))]


def gather_cells(df: DataFrame, inputs: list[str], label: str, labels: list[str] | None = None,
                 bins: int = 64, max_cells: int = 400_000) -> Cells:
    """Aggregate all rows of ``df`` to cells. ``labels`` are the classes, or None for a number."""
    max_cells = min(max_cells, max(1, MAX_VALUES // max(1, len(labels or []))))
    edges = bin_edges(df, inputs, bins)
    what = _label_place(label, labels) if labels else F.lit(0)
    amount = F.lit(0.0) if labels else F.col(label).cast("double")
    table = (df.select(_code_column(edges, inputs).alias("cell"), what.alias("label"), amount.alias("amount"))
             .groupBy("cell", "label").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))).cache()
    held = [table]
    while table.select("cell").distinct().count() > max_cells:
        edges = [e[1::2] for e in edges]
        table = (table.withColumn("cell", F.arrow_udf(_halved, "binary")("cell")).groupBy("cell", "label")
                 .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"))).cache()
        held.append(table)
    counted = F.collect_list(F.struct("label", "n")) if labels else F.lit(None).cast("array<struct<label:int,n:bigint>>")
    cells = (table.groupBy("cell").agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"), counted.alias("held"))
             .checkpoint(eager=True))
    for t in held:
        t.unpersist()
    return Cells(edges, cells, len(labels or []))


def _label_place(label: str, labels: list[str]) -> Column:
    """The place of each row's label in ``labels``."""
    return F.arrow_udf(lambda values: pc.index_in(values, pa.array(labels, values.type)), "int")(label)


#: Most results that :func:`remembered` keeps.
KEPT_RESULTS = 1_000_000


def remembered(known: dict, keys: np.ndarray, compute: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``compute`` of the columns of ``keys`` (bytes), called only for those that aren't in ``known`` yet.

    Rows in the same bins have the same result, and a task meets far fewer bins than rows.
    ``compute`` gets places in ``keys``; its results are one row each.
    """
    width, flat = len(keys), np.ascontiguousarray(keys.T)
    distinct, first, place = np.unique(flat.view(f"V{width}")[:, 0], return_index=True, return_inverse=True)
    names = distinct.tolist()
    new = [i for i, name in enumerate(names) if name not in known]
    if new:
        if len(known) + len(new) > KEPT_RESULTS:
            known.clear()
            new = range(len(names))
        known.update(zip([names[i] for i in new], compute(first[new]).tolist()))
    return np.array([known[name] for name in names])[place]


@dataclass
class Ensemble:
    """Fitted trees with the bin edges of their inputs and the scores that boosting starts from.

    ``stored`` holds the trees of each family in pieces that Spark has sent to its tasks. The session itself keeps
    none of them, and a task's process unpacks each piece once.
    """
    inputs: list[str]
    edges: list
    start: np.ndarray
    stored: dict[str, list[Broadcast]]
    boosted_share: float = 1.0
    classes: bool = False

    def trees(self, family: str) -> Iterator[Trees]:
        """The trees of a family, a piece at a time."""
        for piece in self.stored[family]:
            held = piece.value
            if "packed" in held:
                held["trees"] = Trees.from_bytes(held.pop("packed"))
            yield held["trees"]

    def _total(self, family: str, codes: np.ndarray) -> np.ndarray | None:
        total = None
        for trees in self.trees(family):
            total = trees.total(codes, out=total)
        return total

    def score(self, codes: np.ndarray) -> np.ndarray:
        """Predicted numbers, or class probabilities (rows x classes), of coded rows."""
        out, raw, part = 0.0, self._total("boosted", codes), self._total("forest", codes)
        if raw is not None:
            raw = self.start + raw
            if self.classes:
                raw = np.exp(raw - raw.max(axis=1, keepdims=True))
                raw /= raw.sum(axis=1, keepdims=True)
            out = self.boosted_share * raw
        if part is not None:
            out = out + (1 - self.boosted_share) * (part / part.sum(axis=1, keepdims=True) if self.classes else part)
        return out

    def predict(self, *columns: str) -> Column:
        """The predicted number, from columns in the order of ``inputs`` (those names by default)."""
        model, known = self, {}

        def run(*values: pa.Array) -> pa.Array:
            codes = _codes(model.edges, _numbers(values))
            return pa.array(remembered(known, codes, lambda rows: model.score(codes[:, rows])[:, 0]) if len(values[0]) else [],
                            pa.float64())

        return F.arrow_udf(run, "double")(*(columns or self.inputs))

    def predict_class(self) -> Column:
        """The likeliest class (the first of equal ones) and its probability, as ``place`` and ``probability``."""
        model, known = self, {}

        def run(*values: pa.Array) -> pa.Array:
            codes = _codes(model.edges, _numbers(values))

            def likeliest(rows: np.ndarray) -> np.ndarray:
                p = model.score(codes[:, rows])
                best = p.argmax(axis=1)
                return np.stack([best, np.minimum(p[np.arange(len(p)), best], 1.0)], axis=1)

            found = remembered(known, codes, likeliest) if len(values[0]) else np.zeros((0, 2))
            return pa.StructArray.from_arrays([pa.array(found[:, 0].astype(np.int32)), pa.array(found[:, 1])],
                                              ["place", "probability"])

        return F.arrow_udf(run, "place int, probability double")(*self.inputs)

    def alike_together(self, df: DataFrame) -> DataFrame:
        """The rows of ``df`` dealt over tasks by their calendar inputs, so that each task meets few different bins."""
        calendar = [c for c in self.inputs if c.removesuffix("_z") in ("hour", "weekday", "month")]
        # With the number given, small rows that take long to score aren't joined into a few tasks.
        return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *calendar)

    def change(self, before: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """How the prediction of coded rows moves when one input at a time takes its bin in ``moved`` (rows x inputs)."""
        return sum(share * trees.changes(before, moved) for family, share in (
            ("boosted", self.boosted_share), ("forest", 1 - self.boosted_share)) for trees in self.trees(family))

    def changes(self, factor: float) -> Column:
        """How the prediction moves when one input at a time is multiplied by ``factor``: one number per input."""
        model, known = self, {}

        def run(*values: pa.Array) -> pa.Array:
            numbers = _numbers(values)
            width = len(numbers)
            both = np.vstack([_codes(model.edges, numbers), _codes(model.edges, [x * factor for x in numbers])])
            moves = remembered(known, both, lambda at: model.change(both[:width, at], both[width:, at])) if len(values[0]) else []
            return pa.array(list(moves), pa.list_(pa.float64()))

        return F.arrow_udf(run, "array<double>")(*self.inputs)


TREES_SCHEMA = "family string, part int, piece int, trees binary, start array<double>, gains array<double>"


def fit(cells: Cells, spark: SparkSession, boosting: Growth | None = None, trees: Growth | None = None,
        classes: bool = False, seed: int = 42) -> DataFrame:
    """Grow boosted trees, a forest or both at once; a few rows for each task's trees."""
    parts = min(FOREST_TASKS, trees.trees) if trees else 0
    shares = [trees.trees // parts + (i < trees.trees % parts) for i in range(parts)]
    first = 1 if boosting else 0
    inputs, bins, width = len(cells.edges), cells.bins, cells.classes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        task = held[0].column("task")[0].as_py()
        codes, weight, sums = _cell_arrays(pa.Table.from_batches(held), inputs, width)
        held.clear()
        if task < first:
            grown, start = boosted(codes, bins, weight, sums, boosting, seed, classes)
            family = "boosted"
        else:
            part = Growth(shares[task - first], trees.depth, 0.0, trees.share, trees.min_leaf)
            grown, family, start = forest(codes, bins, weight, sums, part, seed + task), "forest", None
            grown.values *= part.trees / trees.trees
        for i, piece in enumerate(grown.pieces(PIECE_VALUES)):
            yield pa.RecordBatch.from_pydict({
                "family": pa.array([family]), "part": pa.array([task], pa.int32()), "piece": pa.array([i], pa.int32()),
                "trees": pa.array([piece.to_bytes()], pa.binary()),
                "start": pa.array([None if start is None else start.tolist()], pa.list_(pa.float64())),
                "gains": pa.array([None if i else grown.gains.tolist()], pa.list_(pa.float64()))})

    tasks = first + parts
    each = cells.table.withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    return each.repartitionById(tasks, "task").mapInArrow(run, TREES_SCHEMA)


def load(rows: DataFrame, inputs: list[str], edges: list, boosted_share: float, classes: bool) -> Ensemble:
    """The ensemble whose trees ``rows`` hold. Spark gets them piece by piece, so the session never holds many."""
    context, start = rows.sparkSession.sparkContext, np.zeros(1)
    found: dict[str, list[tuple]] = {"boosted": [], "forest": []}
    # Trees that aren't stored yet are grown by all tasks at once here, not one after another as they are read.
    settled = rows if rows.inputFiles() else rows.checkpoint(eager=True)
    for r in settled.select("family", "part", "piece", "trees", "start").toLocalIterator():
        found[r["family"]].append((r["part"], r["piece"], context.broadcast({"packed": bytes(r["trees"])})))
        start = start if r["start"] is None else np.array(r["start"])
    stored = {family: [piece for _, _, piece in sorted(pieces, key=lambda p: p[:2])] for family, pieces in found.items()}
    share = boosted_share if all(stored.values()) else float(bool(stored["boosted"]))
    return Ensemble(inputs, [np.array(e) for e in edges], start, stored, share, classes)


def importances(rows: DataFrame, family: str) -> np.ndarray:
    """The share of each input in what the splits of a family's trees won."""
    gains = np.sum([r[0] for r in rows.filter((F.col("family") == family) & F.col("gains").isNotNull())
                    .select("gains").collect()], axis=0)
    return gains / gains.sum() if gains.sum() > 0 else gains


def together(spark: SparkSession, jobs: list[Callable[[], object]]) -> list:
    """Run independent jobs at once, each with the calling thread's Spark settings; results in order."""
    results: list = [None] * len(jobs)
    errors: list = []

    def keep(place: int, job: Callable[[], object]) -> None:
        try:
            results[place] = job()
        except Exception as error:  # raised again by the caller's thread
            errors.append(error)

    threads = [threading.Thread(target=inheritable_thread_target(spark)(partial(keep, i, job))) for i, job in enumerate(jobs)]
    for t in threads:
        t.start()
    for t in threads:
        t.join()
    if errors:
        raise errors[0]
    return results
