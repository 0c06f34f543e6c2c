"""Automatic cleaning of an uploaded table, with an audit log of every action.

The steps run in a fixed order: drop empty rows and columns, drop duplicate
rows (keeping the first in file order), convert text columns that are mostly
dates or numbers, add date parts, fill partly missing columns, and strip
outer white space from text. Deciding the schema needs a few eager
aggregations (one per step, each a single scan); the row work stays lazy.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wayfare.functions.time import trim_space
from wayfare.operators.columns import ID_COLUMNS, data_fields, q, role
from wayfare.operators.ordering import exact_quantiles

# Date formats tried on text columns, in list order; True marks day-first forms.
DATE_FORMATS = [
    ("yyyy-MM-dd", False), ("yyyy-MM-dd HH:mm:ss", False), ("yyyy-MM-ddTHH:mm", False),
    ("MM/dd/yyyy", False), ("dd/MM/yyyy", True), ("MM-dd-yyyy", False), ("dd-MM-yyyy", True),
    ("MM-dd-yyyy HH:mm", False), ("dd-MMM-yy", True),
]

# Month abbreviations for dd-MMM-yy, matched case-insensitively.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT",
                       "NOV", "DEC"]

# (regex, then (start, length) of year, month, day, hour, minute, second; None when absent)
_DATE_PATTERNS = {
    "yyyy-MM-dd": (r"^\d{4}-\d{2}-\d{2}$", (1, 4), (6, 2), (9, 2), None, None, None),
    "yyyy-MM-dd HH:mm:ss": (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$",
                            (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2)),
    "yyyy-MM-ddTHH:mm": (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$",
                         (1, 4), (6, 2), (9, 2), (12, 2), (15, 2), None),
    "MM/dd/yyyy": (r"^\d{2}/\d{2}/\d{4}$", (7, 4), (1, 2), (4, 2), None, None, None),
    "dd/MM/yyyy": (r"^\d{2}/\d{2}/\d{4}$", (7, 4), (4, 2), (1, 2), None, None, None),
    "MM-dd-yyyy": (r"^\d{2}-\d{2}-\d{4}$", (7, 4), (1, 2), (4, 2), None, None, None),
    "dd-MM-yyyy": (r"^\d{2}-\d{2}-\d{4}$", (7, 4), (4, 2), (1, 2), None, None, None),
    "MM-dd-yyyy HH:mm": (r"^\d{2}-\d{2}-\d{4} \d{2}:\d{2}$",
                         (7, 4), (1, 2), (4, 2), (12, 2), (15, 2), None),
}

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def parse_date_text(c: Column, fmt: str) -> Column:
    """Parse trimmed text in exactly ``fmt`` to TIMESTAMP_NTZ; null when it does not match.

    One anchored regex checks the shape; the fixed-width fields are then read
    by position.
    """
    s = trim_space(c)
    if fmt == "dd-MMM-yy":
        pattern = r"^\d{2}-[A-Za-z]{3}-\d{2}$"
        months = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
        month = F.array_position(months, F.upper(F.substring(s, 4, 3))).cast("int")
        yy = F.substring(s, 8, 2).cast("int")
        year = F.when(yy <= 68, yy + 2000).otherwise(yy + 1900)
        day = F.substring(s, 1, 2).cast("int")
        return F.when(s.rlike(pattern) & (month > 0),
                      F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)))
    pattern, y, m, d, hh, mi, ss = _DATE_PATTERNS[fmt]

    def g(pos):
        return F.lit(0) if pos is None else F.substring(s, pos[0], pos[1]).cast("int")
    return F.when(s.rlike(pattern), F.try_make_timestamp_ntz(g(y), g(m), g(d), g(hh), g(mi), g(ss)))


def parse_number_text(c: Column) -> Column:
    """Text with thousands commas removed and trimmed to double, when it is a plain number."""
    s = trim_space(F.regexp_replace(c, ",", ""))
    return F.when(s.rlike(PLAIN_NUMBER), s.cast("double"))


@dataclass
class CleaningResult:
    """The cleaned table, its audit log and the decisions taken on the way."""
    table: DataFrame
    log: DataFrame
    empty_rows: DataFrame
    duplicates: DataFrame
    types: DataFrame
    fills: DataFrame
    date_columns: list[str] = field(default_factory=list)


def _id_cols(df: DataFrame, exclude) -> list[str]:
    return [c for c in df.columns if c in exclude]


def empty_items(df: DataFrame, exclude=ID_COLUMNS) -> tuple[DataFrame, DataFrame, list[str]]:
    """Empty rows (all data columns null), the table without them, and all-null columns."""
    cols = [f.name for f in data_fields(df, exclude)]
    ids = _id_cols(df, exclude)
    all_null = F.lit(True)
    for c in cols:
        all_null = all_null & q(c).isNull()
    empty_rows = df.filter(all_null)
    kept = df.filter(~all_null)
    counts = kept.agg(*[F.count(q(c)).alias(f"c{i}") for i, c in enumerate(cols)]).first()
    empty_cols = [c for i, c in enumerate(cols) if counts[f"c{i}"] == 0]
    row_no = q(ids[0]).cast("bigint") if ids else F.lit(None).cast("bigint")
    report_rows = empty_rows.select(F.lit("row").alias("kind"), row_no.alias("row_no"),
                                    F.lit(None).cast("string").alias("column_name"))
    return report_rows, kept, empty_cols


def drop_empty(df: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """(kind, row_no, column_name) for every empty row and, after those, every empty column."""
    rows, _, empty_cols = empty_items(df, exclude)
    cols = df.sparkSession.createDataFrame(
        [("column", None, c) for c in empty_cols], "kind STRING, row_no BIGINT, column_name STRING")
    return rows.unionByName(cols)


def duplicate_rows(df: DataFrame, exclude=ID_COLUMNS, order_col: str = "row_no") -> DataFrame:
    """(row_no, kept_row_no) for every row repeating an earlier row over all data columns.

    Rows are grouped on a struct of all data columns (struct equality treats
    null as equal to null); the first row number of each group is joined back.
    A huge duplicate group is split by adaptive execution's skew-join handling.
    """
    cols = [f.name for f in data_fields(df, exclude)]
    key = F.struct(*[q(c) for c in cols]).alias("_key")
    keyed = df.select(q(order_col).alias("row_no"), key)
    firsts = keyed.groupBy("_key").agg(F.min("row_no").alias("kept_row_no"),
                                       F.count(F.lit(1)).alias("_copies"))
    return (keyed.join(firsts.filter(F.col("_copies") > 1), "_key")
            .filter(F.col("row_no") != F.col("kept_row_no"))
            .select("row_no", "kept_row_no"))


def drop_duplicate_rows(df: DataFrame, exclude=ID_COLUMNS, order_col: str = "row_no") -> DataFrame:
    """The table without repeated rows; the first copy in file order stays."""
    if order_col in df.columns:
        dups = duplicate_rows(df, exclude, order_col).select(F.col("row_no").alias("_dup"))
        return df.join(dups, q(order_col) == F.col("_dup"), "left_anti")
    return df.dropDuplicates([f.name for f in data_fields(df, exclude)])


def infer_column_types(df: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """Per text column: 'timestamp', 'double' or 'text' by majority of parseable values.

    The text columns are stacked into one long (column_name, value) form, so
    a single grouped aggregation with one small expression per date format
    counts the successes of every format and of the number test for all
    columns; the decision is made on those per-column counts.
    """
    from wayfare.operators.columns import stack

    spark = df.sparkSession
    text_cols = [f.name for f in data_fields(df, exclude) if isinstance(f.dataType, T.StringType)]
    schema = "column_name string, inferred string, date_format string, parsed bigint, nulled bigint"
    if not text_cols:
        return spark.createDataFrame([], schema)
    n = df.count()
    long = stack(df, text_cols).filter(F.col("value").isNotNull())
    aggs = [F.count(F.lit(1)).alias("nn")]
    aggs += [F.count(parse_date_text(F.col("value"), fmt)).alias(f"d{j}")
             for j, (fmt, _) in enumerate(DATE_FORMATS)]
    aggs.append(F.count(parse_number_text(F.col("value"))).alias("x"))
    counts = {r["column_name"]: r for r in long.groupBy("column_name").agg(*aggs).collect()}
    out = []
    for c in text_cols:
        row = counts.get(c)
        if row is None:
            out.append((c, "text", None, 0, 0))
            continue
        ranked = sorted(range(len(DATE_FORMATS)),
                        key=lambda j: (-row[f"d{j}"], DATE_FORMATS[j][1], j))
        best = ranked[0]
        best_count = row[f"d{best}"]
        if best_count > n / 2:
            out.append((c, "timestamp", DATE_FORMATS[best][0], best_count, row["nn"] - best_count))
        elif row["x"] > n / 2:
            out.append((c, "double", None, row["x"], row["nn"] - row["x"]))
        else:
            out.append((c, "text", None, 0, 0))
    return spark.createDataFrame(out, schema)


def convert_types(df: DataFrame, types: list) -> DataFrame:
    """Apply inferred types: dates parsed with their format, numbers with commas removed."""
    out = df
    for r in types:
        if r["inferred"] == "timestamp":
            out = out.withColumn(r["column_name"], parse_date_text(q(r["column_name"]), r["date_format"]))
        elif r["inferred"] == "double":
            out = out.withColumn(r["column_name"], parse_number_text(q(r["column_name"])))
    return out


def add_date_features(df: DataFrame, date_cols: list[str]) -> DataFrame:
    """Append ``<col>_year``, ``_month``, ``_weekday`` (Monday 0) and ``_is_weekend`` per date column."""
    out = df
    for c in date_cols:
        v = q(c)
        out = (out.withColumn(f"{c}_year", F.year(v)).withColumn(f"{c}_month", F.month(v))
               .withColumn(f"{c}_weekday", F.weekday(v))
               .withColumn(f"{c}_is_weekend", F.coalesce(F.weekday(v) >= 5, F.lit(False)).cast("int")))
    return out


def date_features_long(df: DataFrame, date_cols: list[str], order_col: str = "row_no") -> DataFrame:
    """(row_no, column_name, year, month, weekday, is_weekend) for every row and date column."""
    parts = []
    for c in date_cols:
        v = q(c)
        parts.append(df.select(q(order_col).alias("row_no"), F.lit(c).alias("column_name"),
                               F.year(v).alias("year"), F.month(v).alias("month"),
                               F.weekday(v).alias("weekday"),
                               F.coalesce(F.weekday(v) >= 5, F.lit(False)).cast("int").alias("is_weekend")))
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "row_no bigint, column_name string, year int, month int, weekday int, is_weekend int")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def format_number(v: float) -> str:
    """Shortest decimal text of a number: 3.0 -> '3', 12.5 -> '12.5'."""
    f = float(v)
    if f.is_integer() and abs(f) < 1e16:
        return str(int(f))
    return repr(f)


def fill_values(df: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """(column_name, method, fill_value, filled) for columns with 0 < nulls < n/2.

    Medians are exact order statistics from a distributed sort of the
    stacked numeric columns; modes come from grouped counts.
    """
    spark = df.sparkSession
    fields = data_fields(df, exclude)
    stats = df.agg(F.count(F.lit(1)).alias("_n"),
                   *[F.count_if(q(f.name).isNull()).alias(f"nl{i}") for i, f in enumerate(fields)]
                   ).first()
    n = stats["_n"]
    schema = "column_name string, method string, fill_value string, filled bigint"
    todo = [(f, stats[f"nl{i}"]) for i, f in enumerate(fields) if 0 < stats[f"nl{i}"] < n / 2]
    numeric = [(f.name, k) for f, k in todo if role(f.dataType) == "numeric"]
    text = [(f.name, k) for f, k in todo if isinstance(f.dataType, T.StringType)]
    values: dict[str, str] = {}
    if numeric:
        from wayfare.operators.columns import stack
        long = stack(df, [c for c, _ in numeric], "double").filter(F.col("value").isNotNull())
        for r in exact_quantiles(long, "value", [0.5], ["column_name"]).collect():
            values[r["column_name"]] = format_number(r["q0"])
    if text:
        from wayfare.operators.profiling import value_counts
        counts = value_counts(df, [c for c, _ in text])
        modes = counts.groupBy("column_name").agg(
            F.min_by("value", F.struct(-F.col("freq"), F.col("value"))).alias("mode"))
        for r in modes.collect():
            values[r["column_name"]] = r["mode"]
    out = []
    for f, k in todo:
        if f.name in values:
            method = "median" if role(f.dataType) == "numeric" else "mode"
            out.append((f.name, method, values[f.name], k))
    return spark.createDataFrame(out, schema)


def apply_fills(df: DataFrame, fills: list) -> DataFrame:
    """Fill nulls with the chosen values; integer columns filled with a median become double."""
    out = df
    types = dict(df.dtypes)
    for r in fills:
        c = r["column_name"]
        if r["method"] == "median":
            out = out.withColumn(c, F.coalesce(q(c).cast("double"), F.lit(float(r["fill_value"]))))
        else:
            out = out.withColumn(c, F.coalesce(q(c), F.lit(r["fill_value"])))
    return out


# White space stripped from both ends of text values: spaces, tabs, newlines.
OUTER_SPACE = r"^[\s]+|[\s]+$"


def auto_clean(df: DataFrame, exclude=ID_COLUMNS, order_col: str = "row_no") -> CleaningResult:
    """Run the cleaning steps in order and log each action (step, column, affected, fill value)."""
    spark = df.sparkSession
    log: list[tuple] = []
    empty_report, kept, empty_cols = empty_items(df, exclude)
    n_empty = empty_report.count()
    if n_empty:
        log.append(("drop_empty_rows", None, n_empty, None))
    for c in empty_cols:
        log.append(("drop_empty_column", c, 0, None))
    kept = kept.drop(*empty_cols)
    has_order = order_col in kept.columns
    dups = duplicate_rows(kept, exclude, order_col) if has_order else None
    before = kept.count()
    deduped = drop_duplicate_rows(kept, exclude, order_col)
    n_dups = before - deduped.count()
    if n_dups:
        log.append(("drop_duplicates", None, n_dups, None))
    types = infer_column_types(deduped, exclude)
    type_rows = types.collect()
    for r in type_rows:
        if r["inferred"] == "timestamp":
            log.append(("to_timestamp", r["column_name"], r["nulled"], None))
        elif r["inferred"] == "double":
            log.append(("to_double", r["column_name"], r["nulled"], None))
    converted = convert_types(deduped, type_rows)
    date_cols = [r["column_name"] for r in type_rows if r["inferred"] == "timestamp"]
    with_dates = add_date_features(converted, date_cols)
    fills = fill_values(with_dates, exclude)
    fill_rows = fills.collect()
    for r in fill_rows:
        log.append(("impute_" + r["method"], r["column_name"], r["filled"], r["fill_value"]))
    filled = apply_fills(with_dates, fill_rows)
    text_cols = [f.name for f in data_fields(filled, exclude) if isinstance(f.dataType, T.StringType)]
    if text_cols:
        changed = filled.agg(*[F.count_if(q(c) != F.regexp_replace(q(c), OUTER_SPACE, ""))
                               .alias(f"t{i}") for i, c in enumerate(text_cols)]).first()
        for i, c in enumerate(text_cols):
            if changed[f"t{i}"]:
                log.append(("trim", c, changed[f"t{i}"], None))
    cleaned = filled
    for c in text_cols:
        cleaned = cleaned.withColumn(c, F.regexp_replace(q(c), OUTER_SPACE, ""))
    log_df = spark.createDataFrame(
        [(i + 1, *entry) for i, entry in enumerate(log)],
        "seq int, step string, column_name string, affected bigint, fill_value string")
    if dups is None:
        dups = spark.createDataFrame([], "row_no bigint, kept_row_no bigint")
    return CleaningResult(cleaned, log_df, empty_report, dups, types, fills, date_cols)


def quality_score(raw_rows: int, raw_columns: int, cleaned: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """Quality out of 100 from missing cells, repeated rows and highly skewed columns."""
    from wayfare.operators.profiling import numeric_moments

    fields = data_fields(cleaned, exclude)
    cols = [f.name for f in fields]
    numeric = [f.name for f in fields if role(f.dataType) == "numeric"]
    stats = cleaned.agg(F.count(F.lit(1)).alias("_n"),
                        *[F.count_if(q(c).isNull()).alias(f"nl{i}") for i, c in enumerate(cols)]
                        ).first()
    null_cells = sum(stats[f"nl{i}"] for i in range(len(cols)))
    rows = stats["_n"]
    distinct = cleaned.select(*[q(c) for c in cols]).distinct().count() if cols else rows
    repeats = rows - distinct
    skewed = 0
    if numeric:
        skewed = (numeric_moments(cleaned, numeric)
                  .filter(F.abs(F.col("skew")) > 2).count())
    cells = raw_rows * raw_columns
    missing = min(30.0, 200.0 * null_cells / cells) if cells else 0.0
    duplicate = min(20.0, 150.0 * repeats / rows) if rows else 0.0
    skew = min(20.0, 2.0 * skewed)
    score = max(0, int(100 - missing - duplicate - skew))
    return cleaned.sparkSession.createDataFrame(
        [(score, float(missing), float(duplicate), float(skew))],
        "score int, missing_penalty double, duplicate_penalty double, skew_penalty double")
