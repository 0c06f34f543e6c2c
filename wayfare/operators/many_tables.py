"""Clean, profile and score many tables in the same few jobs, whether they are thousands of small ones or one huge one.

The steps are those of :func:`wayfare.operators.cleaning.auto_clean`. Tables are
told apart by ``table_id``, columns by their place. Every step groups by column
or by row content, so a table that holds most rows is still spread over all tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.operators.cleaning import DATE_FORMATS, OUTER_SPACE, parse_date_text, parse_number_text
from wayfare.operators.ordering import exact_quantiles
from wayfare.operators.profiling import skew_adjusted

#: What a date column is followed by, in this order.
DATE_PARTS = ["year", "month", "weekday", "is_weekend"]
COLUMN_KEY = ["table_id", "column_no", "part"]


@dataclass
class CleanedTables:
    """``cells`` hold a value each, ``columns`` a cleaned column each, ``log`` an action each, ``reports`` a table each.

    ``part`` names the date part that a column was derived as, and is empty for a table's own columns.
    """
    cells: DataFrame
    columns: DataFrame
    log: DataFrame
    reports: DataFrame


def _column_kinds(cells: DataFrame) -> DataFrame:
    """Kind and date format of each column, by what more than half of its rows can be read as."""
    value = F.col("text")
    counts = cells.groupBy("table_id", "column_no").agg(
        F.count(F.lit(1)).alias("n"), F.count("text").alias("texts"), F.count("number").alias("numbers"),
        F.count(parse_number_text(value)).alias("as_number"),
        *[F.count(parse_date_text(value, f)).alias(f"as_date{i}") for i, (f, _) in enumerate(DATE_FORMATS)])
    best = F.array_max(F.array(*[F.struct(F.col(f"as_date{i}").alias("parsed"), F.lit(not day_first).alias("month_first"),
                                          F.lit(-i).alias("place")) for i, (_, day_first) in enumerate(DATE_FORMATS)]))
    kind = (F.when(F.col("numbers") > 0, "number").when(F.col("texts") == 0, "empty")
            .when(2 * F.col("best.parsed") > F.col("n"), "date").when(2 * F.col("as_number") > F.col("n"), "number")
            .otherwise("text"))
    nulled = F.col("texts") - F.when(F.col("kind") == "date", F.col("best.parsed")).otherwise(F.col("as_number"))
    return counts.withColumn("best", best).withColumn("kind", kind).select(
        "table_id", "column_no", "kind", (-F.col("best.place")).alias("date_format"),
        F.when(F.col("kind").isin("date", "number") & (F.col("numbers") == 0), nulled).alias("nulled"))


def _typed(cells: DataFrame, kinds: DataFrame) -> DataFrame:
    """The cells as what their column holds, with the parts of dates as further cells."""
    time = reduce(lambda chain, i: chain.when(F.col("date_format") == i, parse_date_text(F.col("text"), DATE_FORMATS[i][0])),
                  range(1, len(DATE_FORMATS)),
                  F.when(F.col("date_format") == 0, parse_date_text(F.col("text"), DATE_FORMATS[0][0])))
    read = (cells.join(kinds.filter("kind != 'empty'").drop("nulled"), ["table_id", "column_no"])
            .withColumn("time", F.when(F.col("kind") == "date", time))
            .withColumn("number", F.when(F.col("kind") == "number", F.coalesce("number", parse_number_text(F.col("text"))))))

    def cell(part: str, kind: Column, text: Column, number: Column, at: Column) -> Column:
        return F.struct(F.lit(part).alias("part"), kind.alias("kind"), text.alias("text"),
                        number.cast("double").alias("number"), at.alias("time"))

    nothing, t = F.lit(None), F.col("time")
    own = cell("", F.col("kind"), F.when(F.col("kind") == "text", F.col("text")), F.col("number"), t)
    values = [F.year(t), F.month(t), F.weekday(t), F.coalesce(F.weekday(t) >= 5, F.lit(False)).cast("int")]
    parts = [cell(name, F.lit("number"), nothing.cast("string"), v, nothing.cast("timestamp_ntz"))
             for name, v in zip(DATE_PARTS, values)]
    return read.select("table_id", "row_key", "row_no", "column_no", F.inline(
        F.when(F.col("kind") == "date", F.array(own, *parts)).otherwise(F.array(own))))


def _fills(typed: DataFrame) -> DataFrame:
    """The median or most frequent value of each column that misses some values, but less than half."""
    present = F.count_if(F.col("text").isNotNull() | F.col("number").isNotNull())
    gaps = (typed.filter("kind != 'date'").groupBy(*COLUMN_KEY, "kind")
            .agg(F.count(F.lit(1)).alias("n"), (F.count(F.lit(1)) - present).alias("filled"))
            .filter("filled > 0 AND 2 * filled < n").drop("n").checkpoint())
    wanted = typed.join(gaps.select(*COLUMN_KEY), COLUMN_KEY, "left_semi")
    medians = exact_quantiles(wanted.filter("kind = 'number'"), "number", [0.5], COLUMN_KEY)
    modes = (wanted.filter("text IS NOT NULL").groupBy(*COLUMN_KEY, "text").agg(F.count(F.lit(1)).alias("copies"))
             .groupBy(*COLUMN_KEY).agg(F.min_by("text", F.struct(-F.col("copies"), "text")).alias("fill_text")))
    return (gaps.join(medians.select(*COLUMN_KEY, F.col("q0").alias("fill_number")), COLUMN_KEY, "left")
            .join(modes, COLUMN_KEY, "left"))


def _number_text(c: str) -> Column:
    whole = (F.col(c) == F.floor(c)) & (F.abs(F.col(c)) < 1e16)
    return F.when(whole, F.col(c).cast("bigint").cast("string")).otherwise(F.col(c).cast("string"))


def _log(tables: DataFrame, rows: DataFrame, kinds: DataFrame, fills: DataFrame, columns: DataFrame) -> DataFrame:
    """What was done to each table, numbered in the order of the steps and then of the columns."""
    def actions(df: DataFrame, place: int, step: Column, affected: Column, column_no: Column = F.lit(None),
                part: Column = F.lit(""), fill: Column = F.lit(None)) -> DataFrame:
        return df.select("table_id", F.lit(place).alias("place"), step.alias("step"), column_no.cast("int").alias("column_no"),
                         part.alias("part"), affected.cast("bigint").alias("affected"), fill.cast("string").alias("fill_value"))

    column, part = F.col("column_no"), F.col("part")
    held = tables.join(rows, "table_id", "left").fillna(0, ["rows", "repeats"])
    done = reduce(DataFrame.unionByName, [
        actions(held, 1, F.lit("drop_empty_rows"), F.col("rows_in") - F.col("rows") - F.col("repeats")).filter("affected > 0"),
        actions(kinds.filter("kind = 'empty'"), 2, F.lit("drop_empty_column"), F.lit(0), column),
        actions(held, 3, F.lit("drop_duplicates"), F.col("repeats")).filter("affected > 0"),
        actions(kinds.filter("nulled IS NOT NULL"), 4,
                F.when(F.col("kind") == "date", "to_timestamp").otherwise("to_double"), F.col("nulled"), column),
        actions(fills, 5, F.when(F.col("kind") == "number", "impute_median").otherwise("impute_mode"), F.col("filled"),
                column, part, F.coalesce("fill_text", _number_text("fill_number"))),
        actions(columns, 6, F.lit("trim"), F.col("trimmed"), column, part).filter("affected > 0")])
    parts = F.array_position(F.array(*map(F.lit, DATE_PARTS)), part)
    order = Window.partitionBy("table_id").orderBy("place", parts > 0, "column_no", parts)  # a few actions a column
    return done.withColumn("seq", F.row_number().over(order)).drop("place")


def _reports(tables: DataFrame, cells: DataFrame, columns: DataFrame) -> DataFrame:
    """Shape and quality of each cleaned table; the score is computed in whole numbers."""
    content = F.sort_array(F.collect_list(F.struct("column_no", "part", "text", "number", "time")))
    rows = (cells.groupBy("table_id", "row_key").agg(content.alias("content"))
            .groupBy("table_id", "content").agg(F.count(F.lit(1)).alias("copies"))
            .groupBy("table_id").agg(F.sum("copies").alias("rows_out"), F.sum(F.col("copies") - 1).alias("duplicate_rows")))
    shape = columns.groupBy("table_id").agg(
        F.count(F.lit(1)).alias("columns_out"),
        *[F.count_if(F.col("kind") == k).alias(f"{name}_columns") for k, name in
          (("number", "numeric"), ("date", "date"), ("text", "text"))],
        F.sum("missing").alias("missing_cells"), F.count_if(F.abs("skew") > 2 + 1e-9).alias("skewed"))
    figures = tables.join(rows, "table_id", "left").join(shape, "table_id", "left").fillna(0)
    exact = lambda c: c.cast("decimal(18,0)")
    raw, left = exact(F.col("rows_in") * F.col("columns_in")), exact(F.col("rows_out"))
    missing = F.least(30 * raw, 200 * exact(F.col("missing_cells"))) * left
    repeated = F.least(20 * left, 150 * exact(F.col("duplicate_rows"))) * raw
    kept = exact(100 - F.least(F.lit(20), 2 * F.col("skewed"))) * raw * left - missing - repeated
    score = F.when(F.col("rows_out") > 0, F.floor(F.try_divide(kept, raw * left))).otherwise(0)
    return figures.withColumn("quality_score", score.cast("int")).drop("skewed")


def clean_tables(tables: DataFrame, rows: DataFrame) -> CleanedTables:
    """Clean every table of ``tables`` (``table_id, rows_in, columns_in``).

    ``rows`` hold ``table_id``, ``row_no`` and ``cells``, an array with a struct of ``text``
    and ``number`` for each column, one of which is null. A table without a value left has
    a report of zeros. Rows that repeat an earlier one go, whatever their numbers.
    """
    filled = F.exists("cells", lambda c: c["text"].isNotNull() | c["number"].isNotNull())
    unique = (rows.filter(filled).groupBy("table_id", "cells").agg(F.min("row_no").alias("row_no"), F.count(F.lit(1)).alias("copies"))
              .withColumn("row_key", F.monotonically_increasing_id()).checkpoint())
    raw_cells = unique.select("table_id", "row_key", "row_no", F.posexplode("cells").alias("at", "cell")).select(
        "table_id", "row_key", "row_no", (F.col("at") + 1).alias("column_no"), "cell.text", "cell.number")
    # The small tables of columns are settled, so that joins with them have shuffles of their own and hot tables are split.
    kinds = _column_kinds(raw_cells).checkpoint()
    typed = _typed(raw_cells, kinds).checkpoint()
    fills = _fills(typed).checkpoint()
    text = F.coalesce("text", "fill_text")
    cells = typed.join(fills.drop("kind", "filled"), COLUMN_KEY, "left").select(
        *COLUMN_KEY, "row_key", "row_no", "kind", F.regexp_replace(text, OUTER_SPACE, "").alias("text"),
        F.coalesce("number", "fill_number").alias("number"), "time", text.rlike(OUTER_SPACE).alias("trimmed")).checkpoint()
    number = F.col("number")
    columns = cells.groupBy(*COLUMN_KEY, "kind").agg(
        (F.count(F.lit(1)) - F.count(F.coalesce("text", number.cast("string"), F.col("time").cast("string")))).alias("missing"),
        F.count_if("trimmed").alias("trimmed"), F.avg(number).alias("mean"),
        skew_adjusted(F.count(number).cast("double"), F.skewness(number), F.min(number) == F.max(number)).alias("skew")).checkpoint()
    held = unique.groupBy("table_id").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.col("copies") - 1).alias("repeats"))
    return CleanedTables(cells.drop("row_key", "trimmed"), columns, _log(tables, held, kinds, fills, columns),
                         _reports(tables, cells, columns))
