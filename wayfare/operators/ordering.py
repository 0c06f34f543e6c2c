"""Global order without a single-task window.

A window with no partition key sends every row to one task. These helpers
range-partition the rows on the order key instead, sort inside each
partition, and add each partition's starting offset (from a table with one
row per partition) to the local position. The result is an exact 0-based
global index computed by all tasks in parallel. Exact order statistics and
bounded rolling windows are built on it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

INDEX = "_gidx"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def with_global_index(df: DataFrame, order: list, index_col: str = INDEX,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``index_col``: the row's 0-based position in the order ``order``.

    ``order`` holds column names or sort-order columns such as
    ``F.col("t").asc_nulls_last()``; ties must be broken by the caller for the
    index to be reproducible. Cost: one range shuffle plus a per-partition
    count; the offsets table has one row per partition and is broadcast.

    Range bounds are sampled anew each time a range shuffle runs, so the
    tagged rows are checkpointed (to the session's reliable checkpoint
    folder) before they are counted: the counts and the rows then come from
    the same partitioning, also after a lost executor forces a re-read.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = (ranged.withColumn("_pid", F.spark_partition_id())
              .withColumn("_local", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_pid").cast("long"), 33))
              .checkpoint(eager=True))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_cnt").over(before), F.lit(0))
                            .cast("long").alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def exact_quantiles(df: DataFrame, value: str, probs: list[float],
                    group_cols: list[str] | None = None, prefix: str = "q") -> DataFrame:
    """Interpolated quantiles of ``value`` per group, exact, without buffering a group.

    Position ``p * (n - 1)`` between order statistics, as pandas and DuckDB's
    ``quantile_cont`` do. Equal values are counted first, so a value that half
    of the rows share is one row from then on. The counted values are ranged by
    (group, value) into chunks; the chunks' totals tell which of them hold a
    wanted position, and only those are searched. Returns the group columns,
    ``n`` and one column ``{prefix}{i}`` per probability.
    """
    groups = list(group_cols or [])
    chunk = groups + ["_pid"]
    counted = (df.select(*groups, F.col(value).cast("double").alias("_v"))
               .filter(F.col("_v").isNotNull() & ~F.isnan(F.col("_v")))
               .groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_copies")))
    # Range bounds are sampled on each run, so the chunks are settled before they are totalled.
    chunks = (counted.repartitionByRange(_partitions(df, None), *groups, "_v")
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))

    in_group = Window.partitionBy(*groups)
    totals = (chunks.groupBy(*chunk).agg(F.sum("_copies").alias("_held"))
              .withColumn("n", F.sum("_held").over(in_group))
              .withColumn("_before", F.sum("_held").over(in_group.orderBy("_pid")) - F.col("_held")))
    position = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    places = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(side).alias("side"),
                                (edge(pos).cast("long") - F.col("_before")).alias("at"))
                       for i, pos in enumerate(position) for side, edge in (("lo", F.floor), ("hi", F.ceil))])
    wanted = (totals.withColumn("_wanted", F.filter(places, lambda w: (w["at"] >= 0) & (w["at"] < F.col("_held"))))
              .filter(F.size("_wanted") > 0)
              .select("n", "_wanted", *[F.col(c).alias(f"_w{k}") for k, c in enumerate(chunk)]))

    same_chunk = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_w{k}")) for k, c in enumerate(chunk)])
    end = F.sum("_copies").over(Window.partitionBy(*chunk).orderBy("_v"))
    picked = (chunks.join(wanted, same_chunk).withColumn("_end", end)
              .withColumn("_w", F.explode(F.filter("_wanted", lambda w: (w["at"] < F.col("_end"))
                                                   & (w["at"] >= F.col("_end") - F.col("_copies"))))))

    def value_at(i: int, side: str) -> Column:
        return F.max(F.when((F.col("_w.i") == i) & (F.col("_w.side") == side), F.col("_v")))

    edges = picked.groupBy(*groups, "n").agg(*[value_at(i, side).alias(f"_{side}{i}")
                                               for i in range(len(probs)) for side in ("lo", "hi")])
    result = []
    for i, pos in enumerate(position):
        lo, hi, frac = F.col(f"_lo{i}"), F.col(f"_hi{i}"), pos - F.floor(pos)
        result.append(F.when(frac == 0.5, (lo + hi) / 2.0).otherwise(lo + (hi - lo) * frac).alias(f"{prefix}{i}"))
    return edges.select(*groups, "n", *result)


def rolling_mean(df: DataFrame, order: list, value: str, window: int,
                 out_col: str = "rolling", block_rows: int = 100_000) -> DataFrame:
    """Mean of ``value`` over each row and the ``window - 1`` rows before it in ``order``.

    Null unless all ``window`` rows exist and hold a non-null value. Rows are
    cut into blocks of ``block_rows`` consecutive global positions, and the
    last ``window - 1`` rows of each block are copied into the next, so each
    window partition is bounded by ``block_rows + window`` rows however large
    the table grows.
    """
    if window < 1 or block_rows < window:
        raise ValueError("need 1 <= window <= block_rows")
    indexed = with_global_index(df, order)
    block = F.floor(F.col(INDEX) / F.lit(block_rows)).cast("long")
    in_block = F.col(INDEX) % F.lit(block_rows)
    own = indexed.withColumn("_block", block).withColumn("_halo", F.lit(False))
    halo = (indexed.filter(in_block >= block_rows - (window - 1))
            .withColumn("_block", block + 1).withColumn("_halo", F.lit(True)))
    w = (Window.partitionBy("_block").orderBy(INDEX)
         .rowsBetween(-(window - 1), Window.currentRow))
    stacked = own.unionByName(halo)
    result = (stacked
              .withColumn("_n_rows", F.count(F.lit(1)).over(w))
              .withColumn("_n_vals", F.count(F.col(value)).over(w))
              .withColumn("_mean", F.avg(F.col(value)).over(w))
              .filter(~F.col("_halo")))
    full = (F.col("_n_rows") == window) & (F.col("_n_vals") == window)
    return (result.withColumn(out_col, F.when(full, F.col("_mean")))
            .drop("_block", "_halo", "_n_rows", "_n_vals", "_mean"))
