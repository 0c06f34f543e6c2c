"""Helpers shared by the corpus operators."""

from __future__ import annotations

import string
import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import new_work_dir


def plain(text: str | Column) -> Column:
    """The text, with null as the empty string."""
    return F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; ``lower`` would change other alphabets too."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def text_keys(text: str) -> list[Column]:
    """Two 64-bit hashes that together stand for a text in joins.

    Findings depend on the text alone, so joining them back by these keys
    works for repeated and missing document ids, and copies share one finding.
    """
    return [F.xxhash64(plain(text)).alias("text_key1"),
            F.xxhash64(F.lit(1), plain(text)).alias("text_key2")]


TEXT_KEYS = ["text_key1", "text_key2"]


def use_checkpoints(spark: SparkSession) -> None:
    """Make sure that the session has a checkpoint folder.

    ``spark.checkpoint.dir`` names a folder that all executors share. Only a
    local master, which has no other machines, may fall back to a temporary one.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and not context.master.startswith("local["):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(folder or tempfile.mkdtemp(prefix="wayfare-corpus-"))


def settled(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there.

    A lost executor then costs a read, not a recomputation, and every use of
    the result sees the same rows.
    """
    use_checkpoints(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """As ``settled``, but as a compressed Parquet table, for the larger intermediate results.

    Spark doesn't remove the table. It lies below ``wayfare/`` in the checkpoint
    folder and may go once the job's result has been written.
    """
    use_checkpoints(df.sparkSession)
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def broadcast_if_small(df: DataFrame, max_rows: int = 500_000) -> DataFrame:
    """Mark a settled table of narrow rows for broadcast if it has few rows.

    A larger one is joined by shuffling, as Spark sees fit.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
