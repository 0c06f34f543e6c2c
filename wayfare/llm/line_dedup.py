"""Removal of lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.llm.common import TEXT_KEYS, ascii_lower, plain, text_keys

WHITE_SPACE = " \t\n\x0b\x0c\r"


def _line_keys(text_col: str) -> Column:
    lines = F.split(ascii_lower(plain(text_col)), "\n")
    return F.transform(lines, lambda line: F.btrim(line, F.lit(WHITE_SPACE)))


def drop_common_lines(docs: DataFrame, text_col: str = "text", min_documents: int = 10,
                      min_chars: int = 1) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_documents`` documents.

    A line's key is the line without outer white space and with A-Z in lower
    case; keys shorter than ``min_chars`` are never dropped. Each input row
    counts as a document, repeated rows too. The keys are exploded and hashed
    to count their documents; the common ones are looked up again by position,
    and each text is put together from the stretches between dropped positions.

    Returns the input with ``text_col`` replaced and with ``n_lines`` (before
    dropping) and ``n_dropped``, which replace input columns of these names. An
    empty or null text is one empty line.
    """
    long_enough = lambda key: F.char_length(key) >= max(min_chars, 1)
    common = (docs.select(F.explode(F.array_distinct(_line_keys(text_col))).alias("key"))
              .filter(long_enough(F.col("key")))
              .groupBy(F.unhex(F.md5("key")).alias("line")).count()
              .filter(F.col("count") >= min_documents).select("line"))
    dropped = (docs.select(*text_keys(text_col), F.posexplode(_line_keys(text_col)).alias("at", "key"))
               .filter(long_enough(F.col("key")))
               .select(*TEXT_KEYS, "at", F.unhex(F.md5("key")).alias("line"))
               .join(common, "line", "left_semi")
               .groupBy(*TEXT_KEYS).agg(F.array_sort(F.collect_set("at")).alias("dropped_at")))

    lines = F.split(plain(text_col), "\n")
    # A gap runs from one dropped position to the next; the text's ends count as dropped.
    gaps = F.arrays_zip(
        F.concat(F.array(F.lit(-1)), "dropped_at").alias("after"),
        F.concat("dropped_at", F.array(F.col("n_lines").cast("int"))).alias("before"))
    kept = F.flatten(F.transform(gaps, lambda gap: F.slice(
        "all_lines", gap["after"] + 2, gap["before"] - gap["after"] - 1)))
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")]
    found = (docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("d"),
                         *text_keys(text_col))
             .join(dropped, TEXT_KEYS, "left")
             .select("d", "dropped_at", F.split(plain(f"d.{text_col}"), "\n").alias("all_lines"))
             .withColumn("n_lines", F.size("all_lines").cast("long")))
    return found.select(
        *others,
        F.when(F.col("dropped_at").isNull(), plain(f"d.{text_col}"))
        .otherwise(F.array_join(kept, "\n")).alias(text_col),
        "n_lines",
        F.coalesce(F.array_size("dropped_at"), F.lit(0)).cast("long").alias("n_dropped"))
