"""Reading uploaded CSV files: a clean reader with type inference and a tolerant one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.operators.columns import q

# Field texts read as missing values.
NA_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A"]
INTEGER_TEXT = r"^[+-]?\d+$"
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# Delimiters tried by the tolerant reader, in order of preference on a tie.
DELIMITERS = [",", ";", "\t", "|"]


def _null_tokens(df: DataFrame) -> DataFrame:
    return df.select(*[F.when(q(c).isin(NA_TOKENS), None).otherwise(q(c)).alias(c) for c in df.columns])


def infer_text_types(df: DataFrame) -> DataFrame:
    """Cast each all-text column to bigint or double when every non-null value allows it.

    One aggregation counts, per column, the values that are not integers and
    not plain decimals; columns with no non-null value stay text, and so do whole
    numbers if one is too long for a bigint, since a double would change its digits.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        aggs += [F.count(q(c)).alias(f"n{i}"),
                 F.count_if(q(c).isNotNull() & ~q(c).rlike(INTEGER_TEXT)).alias(f"i{i}"),
                 F.count_if(q(c).isNotNull() & ~q(c).rlike(DECIMAL_TEXT)).alias(f"d{i}"),
                 F.count_if(q(c).rlike(INTEGER_TEXT) & q(c).try_cast("bigint").isNull()).alias(f"l{i}")]
    row = df.agg(*aggs).first()
    cols = []
    for i, c in enumerate(df.columns):
        if row[f"l{i}"]:
            cols.append(q(c))
        elif row[f"n{i}"] and row[f"i{i}"] == 0:
            cols.append(q(c).cast("bigint").alias(c))
        elif row[f"n{i}"] and row[f"d{i}"] == 0:
            cols.append(q(c).cast("double").alias(c))
        else:
            cols.append(q(c))
    return df.select(*cols)


def read_upload_csv(spark: SparkSession, path: str) -> DataFrame:
    """Header CSV (UTF-8, quoted fields may hold newlines) with NA tokens as null and inferred types."""
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("escape", '"').option("inferSchema", "false").csv(path))
    return infer_text_types(_null_tokens(raw))


def detect_delimiter(lines: list[str]) -> str:
    """The delimiter whose count per line is most often the same as the header's."""
    if not lines:
        return ","
    header = lines[0]
    best, best_score = ",", -1
    for d in DELIMITERS:
        n = header.count(d)
        if n == 0:
            continue
        score = sum(1 for ln in lines[1:] if ln.count(d) == n)
        if score > best_score:
            best, best_score = d, score
    return best


def read_messy_csv(spark: SparkSession, path: str, sample_lines: int = 200,
                   overflow: int = 8) -> DataFrame:
    """Read a messy upload: detect the delimiter, pad short lines, skip over-long ones.

    The delimiter is chosen from the first lines. All lines are searched for
    bytes that aren't UTF-8; text with any is read again as Latin-1. Lines are
    then parsed with the header's columns plus ``overflow`` spare columns:
    short lines leave trailing columns null, and lines that spill into a
    spare column are dropped.
    """
    lines = spark.read.text(path)
    sample = [r[0] for r in lines.limit(sample_lines).collect()]
    encoding = "UTF-8" if lines.filter(~F.is_valid_utf8("value")).isEmpty() else "ISO-8859-1"
    if encoding != "UTF-8":
        sample = [r[0] for r in spark.read.option("encoding", encoding).option("lineSep", "\n")
                  .text(path).limit(sample_lines).collect()]
    delim = detect_delimiter(sample)
    header = (spark.read.option("sep", delim).option("encoding", encoding).option("header", "true")
              .csv(path).columns)
    spare = [f"_spare{i}" for i in range(overflow)]
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header + spare])
    rows = (spark.read.option("sep", delim).option("encoding", encoding).option("header", "true")
            .option("mode", "PERMISSIVE").option("enforceSchema", "true").schema(schema).csv(path))
    fits = F.lit(True)
    for c in spare:
        fits = fits & F.col(c).isNull()
    return infer_text_types(_null_tokens(rows.filter(fits).select(*[q(c) for c in header])))
