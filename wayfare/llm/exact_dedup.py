"""Exact duplicates by merging sorted runs of digests in a tree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import plain, settled

FAN_IN = 16
RUNS = FAN_IN ** 2


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """Group identical texts and mark the one row of each group that stays.

    Each task reduces its rows to a sorted run with one entry per digest. The
    runs then merge ``FAN_IN`` at a time, each merge keeping per digest the
    best id and the number of rows, so however many copies a text has, a merge
    sees at most ``FAN_IN`` entries of it from each task. Two texts merge only if
    SHA-256, length and a second, independent hash all agree.

    ``keep`` is ``"smallest"`` or ``"largest"`` id. A null text is an empty one.
    A null id stays only where no row of the group has an id. Of rows that
    repeat both id and text exactly one stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, a row per input row.
    """
    best = {"smallest": F.min, "largest": F.max}[keep]
    same = ["digest", "length", "second_hash"]
    rows = settled(docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(plain(text_col), 256)).alias("digest"),
        F.octet_length(plain(text_col)).alias("length"),
        F.xxhash64(plain(text_col)).alias("second_hash"),
        F.monotonically_increasing_id().alias("row")))

    # Nulls sort first, so the flag keeps them from being the smallest id.
    entry = F.struct((F.col("doc_id").isNull() if keep == "smallest" else F.col("doc_id").isNotNull())
                     .alias("rank"), "doc_id", "row")
    # The upper bits of a row's number tell the partition that it was read in.
    runs = rows.select(*same, (F.shiftright("row", 33) % RUNS).alias("run"),
                       entry.alias("best"), F.lit(1).cast("long").alias("size"))
    width = RUNS
    while width > 1:
        width //= FAN_IN
        runs = (runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
                .groupBy(*same, "run").agg(best("best").alias("best"), F.sum("size").alias("size")))

    kept = runs.select(*same, F.col("best.doc_id").alias("keep_id"),
                       F.col("best.row").alias("keep_row"), F.col("size").alias("group_size"))
    return rows.join(kept, same).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
