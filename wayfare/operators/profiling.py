"""Profiles of any table: shape, gaps, distributions, correlations and a data dictionary.

Statistics over many columns are fused into one wide aggregation (one scan)
and turned into rows afterwards; per-value work goes through a long
(column_name, value) form so that a single shuffle serves every column.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wayfare.operators.columns import (ID_COLUMNS, column_order, columns_of_role, data_fields,
                                       is_floating, is_integer, number, q, role, stack,
                                       string_columns)
from wayfare.operators.ordering import exact_quantiles

from wayfare.executor_code import travels_with_tasks

travels_with_tasks(__name__)


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def table_overview(df: DataFrame, table_name: str, exclude=ID_COLUMNS) -> DataFrame:
    """Rows, data columns and the number of numeric, text and date columns."""
    roles = [role(f.dataType) for f in data_fields(df, exclude)]
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(table_name).alias("table_name"), "n_rows",
        F.lit(len(roles)).alias("n_columns"),
        F.lit(roles.count("numeric")).alias("numeric_columns"),
        F.lit(roles.count("text")).alias("text_columns"),
        F.lit(roles.count("date")).alias("date_columns"))


def missing_profile(df: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """Null cells per data column, their share, the table share and the worst column."""
    cols = [f.name for f in data_fields(df, exclude)]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(q(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_index"),
                 F.col(f"_n{i}").alias("nulls")) for i, c in enumerate(cols)])).alias("m")
    ).select("_rows", "m.*")
    total = F.sum("nulls").over(Window.partitionBy())
    worst = Window.orderBy(F.desc("nulls"), "col_index")
    return long.select(
        "column_name", F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls") * 100.0, F.col("_rows")).alias("null_pct"),
        F.try_divide(total * 100.0, F.col("_rows") * F.lit(len(cols))).alias("table_null_pct"),
        (F.row_number().over(worst) == 1).alias("is_worst"))


def skew_adjusted(n, g1, constant):
    """Sample-adjusted skew from the moment skew ``g1``; 0 when constant, null below 3 values."""
    adj = g1 * F.sqrt(n * (n - 1)) / (n - 2)
    return F.when(n < 3, F.lit(None).cast("double")).when(constant, F.lit(0.0)).otherwise(adj)


def numeric_moments(df: DataFrame, columns: list[str]) -> DataFrame:
    """n, min, max, mean, sample std and adjusted skew per column, from one aggregation."""
    aggs = []
    for i, c in enumerate(columns):
        v = number(c)
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.avg(v).alias(f"av{i}"), F.stddev_samp(v).alias(f"sd{i}"),
                 F.skewness(v).alias(f"sk{i}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("col_index"),
                 F.col(f"n{i}").alias("n"), F.col(f"mn{i}").alias("min"),
                 F.col(f"mx{i}").alias("max"), F.col(f"av{i}").alias("mean"),
                 F.col(f"sd{i}").alias("std"), F.col(f"sk{i}").alias("g1"))
        for i, c in enumerate(columns)])).alias("s")).select("s.*")
    n = F.col("n").cast("double")
    return long.withColumn("skew", skew_adjusted(n, F.col("g1"), F.col("min") == F.col("max"))) \
               .withColumn("std", F.when(F.col("n") >= 2, F.col("std")))


def numeric_summary(df: DataFrame, columns: list[str] | None = None, exclude=ID_COLUMNS) -> DataFrame:
    """Range, mean, deviation and skew per numeric column, with a shape label."""
    columns = columns or columns_of_role(df, "numeric", exclude, limit=5)
    if not columns:
        return _empty(df, "column_name string, n bigint, min double, max double, mean double, "
                          "std double, skew double, shape string, side string")
    m = numeric_moments(df, columns).filter(F.col("n") > 0)
    a = F.abs(F.col("skew"))
    return m.select(
        "column_name", "n", "min", "max", "mean", "std", "skew",
        F.when(a > 1, "heavy").when(a > 0.5, "moderate").otherwise("symmetric").alias("shape"),
        F.when(F.col("skew") > 0, "right").when(F.col("skew") < 0, "left").alias("side"))


def correlation_stats(df: DataFrame, columns: list[str] | None = None, exclude=ID_COLUMNS) -> DataFrame:
    """Pearson r, pair count and least-squares line for every column pair, in one aggregation.

    r = sxy / sqrt(sxx * syy) over pairwise-complete rows; null (not an error)
    for fewer than two rows or a constant column.
    """
    columns = columns or columns_of_role(df, "numeric", exclude)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1, len(columns))]
    if not pairs:
        return _empty(df, "pair_index int, col_a string, col_b string, n bigint, r double, "
                          "slope double, intercept double")
    aggs = []
    for k, (i, j) in enumerate(pairs):
        x, y = number(columns[i]), number(columns[j])
        both = x.isNotNull() & y.isNotNull()
        aggs += [F.regr_count(y, x).alias(f"n{k}"), F.regr_sxx(y, x).alias(f"sxx{k}"),
                 F.regr_syy(y, x).alias(f"syy{k}"), F.regr_sxy(y, x).alias(f"sxy{k}"),
                 F.regr_avgx(y, x).alias(f"ax{k}"), F.regr_avgy(y, x).alias(f"ay{k}"),
                 # Constancy is decided exactly: merged sums of squares of a
                 # constant column can come out as tiny positive numbers.
                 (F.min(F.when(both, x)) < F.max(F.when(both, x))).alias(f"vx{k}"),
                 (F.min(F.when(both, y)) < F.max(F.when(both, y))).alias(f"vy{k}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("pair_index"), F.lit(columns[i]).alias("col_a"),
                 F.lit(columns[j]).alias("col_b"), F.col(f"n{k}").alias("n"),
                 F.col(f"sxx{k}").alias("sxx"), F.col(f"syy{k}").alias("syy"),
                 F.col(f"sxy{k}").alias("sxy"), F.col(f"ax{k}").alias("ax"),
                 F.col(f"ay{k}").alias("ay"), F.col(f"vx{k}").alias("vx"),
                 F.col(f"vy{k}").alias("vy"))
        for k, (i, j) in enumerate(pairs)])).alias("p")).select("p.*")
    varies_x = F.coalesce(F.col("vx"), F.lit(False))
    varies_y = F.coalesce(F.col("vy"), F.lit(False))
    ok = (F.col("n") >= 2) & varies_x & varies_y
    slope = F.when((F.col("n") >= 2) & varies_x, F.col("sxy") / F.col("sxx"))
    return long.select(
        "pair_index", "col_a", "col_b", F.col("n").cast("bigint").alias("n"),
        F.when(ok, F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))).alias("r"),
        slope.alias("slope"), (F.col("ay") - slope * F.col("ax")).alias("intercept"))


def correlation_matrix(df: DataFrame, columns: list[str] | None = None, exclude=ID_COLUMNS) -> DataFrame:
    """(col_a, col_b, n, r) for every unordered pair of numeric columns."""
    return correlation_stats(df, columns, exclude).select("col_a", "col_b", "n", "r")


def top_correlation(df: DataFrame, columns: list[str] | None = None, exclude=ID_COLUMNS) -> DataFrame:
    """The pair with the largest |r| (first pair on a tie), rated, with its fitted line."""
    stats = correlation_stats(df, columns, exclude).filter(F.col("r").isNotNull())
    best = stats.orderBy(F.desc(F.abs("r")), "pair_index").limit(1)
    a = F.abs(F.col("r"))
    return best.select(
        "col_a", "col_b", "r",
        F.when(a > 0.7, "strong").when(a > 0.4, "moderate").otherwise("weak").alias("strength"),
        F.when(F.col("r") > 0, "positive").otherwise("negative").alias("direction"),
        "slope", "intercept")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, freq) for the non-null values of ``columns``, compared as text.

    One shuffle for all columns; the map-side partial count absorbs hot values.
    """
    return (stack(df, columns).filter(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("freq")))


def categorical_summary(df: DataFrame, columns: list[str] | None = None,
                        exclude=ID_COLUMNS) -> DataFrame:
    """Distinct count, most common value (smallest on a tie) and its share of all rows."""
    columns = columns or string_columns(df, exclude, limit=3)
    if not columns:
        return _empty(df, "column_name string, n_distinct bigint, top_value string, top_share double")
    counts = value_counts(df, columns)
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by(F.struct("value", "freq"), F.struct(-F.col("freq"), F.col("value"))).alias("top"))
    rows = df.agg(F.count(F.lit(1)).alias("_rows"))
    names = column_order(df.sparkSession, columns)
    return (names.join(per_col, "column_name", "left").crossJoin(rows)
            .orderBy("col_index")
            .select("column_name",
                    F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"),
                    F.coalesce(F.col("top.value"), F.lit("N/A")).alias("top_value"),
                    F.coalesce(F.try_divide(F.col("top.freq"), F.col("_rows")), F.lit(0.0))
                    .cast("double").alias("top_share")))


def top_values(df: DataFrame, columns: list[str] | None = None, max_distinct: int = 30,
               top: int = 15, exclude=ID_COLUMNS) -> DataFrame:
    """Top ``top`` values of the first three text columns with at most ``max_distinct`` values.

    High-cardinality columns are dropped after the distinct count, so the
    ranking window only sees a few dozen rows per column.
    """
    columns = columns or string_columns(df, exclude, limit=3)
    if not columns:
        return _empty(df, "column_name string, rank int, value string, freq bigint, share double")
    counts = value_counts(df, columns)
    sizes = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("_distinct"),
                                              F.sum("freq").alias("_nonnull"))
    small = counts.join(sizes.filter(F.col("_distinct") <= max_distinct), "column_name")
    w = Window.partitionBy("column_name").orderBy(F.desc("freq"), "value")
    return (small.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= top)
            .select("column_name", "rank", "value", "freq",
                    (F.col("freq") / F.col("_nonnull")).alias("share")))


def date_ranges(df: DataFrame, columns: list[str] | None = None, exclude=ID_COLUMNS) -> DataFrame:
    """First and last value and whole days between them for the first two date columns."""
    columns = columns or columns_of_role(df, "date", exclude, limit=2)
    if not columns:
        return _empty(df, "column_name string, min_value timestamp_ntz, max_value timestamp_ntz, "
                          "days bigint")
    wide = df.agg(*[a for i, c in enumerate(columns) for a in (
        F.min(q(c).cast("timestamp_ntz")).alias(f"mn{i}"),
        F.max(q(c).cast("timestamp_ntz")).alias(f"mx{i}"))])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"mn{i}").alias("min_value"),
                 F.col(f"mx{i}").alias("max_value")) for i, c in enumerate(columns)])).alias("d")
    ).select("d.*")
    return (long.filter(F.col("min_value").isNotNull())
            .withColumn("days", F.timestamp_diff("DAY", F.col("min_value"), F.col("max_value"))
                        .cast("bigint")))


def iqr_outliers(df: DataFrame, columns: list[str] | None = None, min_values: int = 10,
                 exclude=ID_COLUMNS) -> DataFrame:
    """Values outside the quartiles +- 1.5 IQR, per numeric column with > ``min_values`` values."""
    columns = columns or columns_of_role(df, "numeric", exclude, limit=3)
    if not columns:
        return _empty(df, "column_name string, n bigint, q1 double, q3 double, lower double, "
                          "upper double, outliers bigint, outlier_pct double")
    long = stack(df, columns, "double").filter(F.col("value").isNotNull())
    quart = (exact_quantiles(long, "value", [0.25, 0.75], ["column_name"])
             .filter(F.col("n") > min_values)
             .select("column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("q3")))
    fences = quart.select("*", (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("lower"),
                          (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("upper"))
    counted = (long.join(F.broadcast(fences.select("column_name", "lower", "upper")), "column_name")
               .groupBy("column_name")
               .agg(F.count_if((F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper")))
                    .alias("outliers")))
    return fences.join(counted, "column_name").select(
        "column_name", "n", "q1", "q3", "lower", "upper", "outliers",
        (F.col("outliers") * 100.0 / F.col("n")).alias("outlier_pct"))


def histogram(df: DataFrame, columns: list[str] | None = None, bins: int = 20,
              exclude=ID_COLUMNS) -> DataFrame:
    """Equal-width bin counts from min to max per column; the last bin includes the max."""
    columns = columns or columns_of_role(df, "numeric", exclude, limit=4)
    long = stack(df, columns, "double").filter(F.col("value").isNotNull())
    edges = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(float(bins))
    bin_of = F.when(width > 0, F.least(F.floor((F.col("value") - F.col("lo")) / width),
                                       F.lit(bins - 1))).otherwise(F.lit(0)).cast("int")
    counts = (long.join(F.broadcast(edges), "column_name")
              .groupBy("column_name", bin_of.alias("bin")).agg(F.count(F.lit(1)).alias("n")))
    grid = edges.crossJoin(df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin")))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", (F.col("lo") + F.col("bin") * width).alias("low"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("high"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def box_stats(df: DataFrame, value: str, group: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of ``value`` per exact ``group`` value."""
    base = (df.select(q(group).cast("string").alias("group_value"), q(value).cast("double").alias("v"))
            .filter(F.col("group_value").isNotNull() & F.col("v").isNotNull()))
    quart = exact_quantiles(base, "v", [0.25, 0.5, 0.75], ["group_value"]).select(
        "group_value", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"),
        F.col("q2").alias("q3"))
    lf = F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))
    uf = F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    fences = quart.select("group_value", lf.alias("_lf"), uf.alias("_uf"))
    whisk = (base.join(fences, "group_value").groupBy("group_value").agg(
        F.min(F.when(F.col("v") >= F.col("_lf"), F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= F.col("_uf"), F.col("v"))).alias("upper_whisker"),
        F.count_if((F.col("v") < F.col("_lf")) | (F.col("v") > F.col("_uf"))).alias("outliers")))
    return quart.join(whisk, "group_value").select(
        "group_value", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers")


def default_box_columns(df: DataFrame, exclude=ID_COLUMNS) -> tuple[str, str]:
    """First numeric column and first string column with 2-10 distinct values."""
    value = columns_of_role(df, "numeric", exclude, limit=1)[0]
    cands = string_columns(df, exclude)
    sizes = {r["column_name"]: r["d"] for r in value_counts(df, cands).groupBy("column_name")
             .agg(F.count(F.lit(1)).alias("d")).collect()} if cands else {}
    group = next(c for c in cands if 2 <= sizes.get(c, 0) <= 10)
    return value, group


def _density_partials(points: int, bandwidths: pd.DataFrame):
    """A batch function summing Gaussian kernels of each row's value at every grid point."""
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            grid = np.linspace(pdf["lo"].iloc[0], pdf["hi"].iloc[0], points)
            out = []
            for g, part in pdf.groupby("group_value"):
                h = part["h"].iloc[0]
                z = (grid[None, :] - part["v"].to_numpy()[:, None]) / h
                k = np.exp(-0.5 * z * z).sum(axis=0)
                out.append(pd.DataFrame({"group_value": g, "point": np.arange(points, dtype="int32"),
                                         "x": grid, "ksum": k}))
            if out:
                yield pd.concat(out, ignore_index=True)
    return run


def group_density(df: DataFrame, value: str, group: str, points: int = 50) -> DataFrame:
    """Gaussian kernel density of ``value`` per group on a shared grid (violin data).

    Bandwidth per group: 0.9 * min(sd, iqr / 1.34) * n^(-1/5), or 0.9 * sd *
    n^(-1/5) when that is 0. Each task sums kernels for its rows on the grid
    in NumPy and emits one partial row per (group, point); a final grouped
    sum combines them, so no group is ever gathered in one place.
    """
    base = (df.select(q(group).cast("string").alias("group_value"), q(value).cast("double").alias("v"))
            .filter(F.col("group_value").isNotNull() & F.col("v").isNotNull()))
    quart = exact_quantiles(base, "v", [0.25, 0.75], ["group_value"])
    moments = base.groupBy("group_value").agg(F.stddev_samp("v").alias("sd"),
                                              F.min("v").alias("gmin"), F.max("v").alias("gmax"))
    n = F.col("n").cast("double")
    iqr = F.col("q1") - F.col("q0")
    h0 = 0.9 * F.least(F.col("sd"), iqr / 1.34) * F.pow(n, -0.2)
    bw = (quart.join(moments, "group_value")
          .filter((F.col("n") >= 2) & (F.col("gmax") > F.col("gmin")))
          .select("group_value", "n", F.when(h0 > 0, h0)
                  .otherwise(0.9 * F.col("sd") * F.pow(n, -0.2)).alias("h")))
    span = base.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    rows = base.join(bw, "group_value").crossJoin(F.broadcast(span))
    partial = rows.mapInPandas(_density_partials(points, None),
                               "group_value string, point int, x double, ksum double")
    norm = bw.select("group_value", (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)).alias("_norm"))
    return (partial.groupBy("group_value", "point", "x").agg(F.sum("ksum").alias("ksum"))
            .join(norm, "group_value")
            .select("group_value", "point", "x", (F.col("ksum") / F.col("_norm")).alias("density")))


def _type_label(dtype: T.DataType) -> str:
    if is_integer(dtype):
        return "Integer"
    if is_floating(dtype):
        return "Decimal"
    if role(dtype) == "date":
        return "Timestamp"
    if isinstance(dtype, T.BooleanType):
        return "Boolean"
    return "Text/Category"


def data_dictionary(df: DataFrame, exclude=ID_COLUMNS) -> DataFrame:
    """Type label, missing share, distinct count, range or commonest value and a role hint."""
    fields = data_fields(df, exclude)
    names = [f.name for f in fields]
    spark = df.sparkSession
    meta = spark.createDataFrame(
        [(f.name, i, _type_label(f.dataType), role(f.dataType)) for i, f in enumerate(fields)],
        "column_name STRING, col_index INT, type_label STRING, col_role STRING")

    def as_text(f):
        c = q(f.name)
        return F.date_format(c, "yyyy-MM-dd") if role(f.dataType) == "date" else c.cast("string")

    ranged = [f for f in fields if role(f.dataType) in ("numeric", "date")]
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(q(f.name).isNull()).alias(f"nl{i}") for i, f in enumerate(fields)],
                  *[F.min(q(f.name)).alias(f"mn{i}") for i, f in enumerate(ranged)],
                  *[F.max(q(f.name)).alias(f"mx{i}") for i, f in enumerate(ranged)])
    ranged_names = [f.name for f in ranged]
    long = wide.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"nl{i}").alias("nulls"),
                 (as_text(T.StructField(f"mn{ranged_names.index(f.name)}", f.dataType))
                  if f.name in ranged_names else F.lit(None).cast("string")).alias("min_value"),
                 (as_text(T.StructField(f"mx{ranged_names.index(f.name)}", f.dataType))
                  if f.name in ranged_names else F.lit(None).cast("string")).alias("max_value"))
        for i, f in enumerate(fields)])).alias("d")).select("_rows", "d.*")
    counts = value_counts(df, names)
    per_col = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_distinct"),
        F.min_by("value", F.struct(-F.col("freq"), F.col("value"))).alias("mode_value"))
    j = meta.join(long, "column_name").join(per_col, "column_name", "left")
    nd = F.coalesce(F.col("n_distinct"), F.lit(0)).cast("bigint")
    text = F.col("col_role") == "text"
    hint = (F.when((F.col("col_role") == "numeric") & (nd < 10), "coded")
            .when(text & (nd == 2), "binary")
            .when(text & (nd == F.col("_rows")), "key"))
    return j.orderBy("col_index").select(
        "column_name", "type_label",
        F.try_divide(F.col("nulls") * 100.0, F.col("_rows")).alias("missing_pct"),
        nd.alias("n_distinct"),
        F.when(~text, F.col("min_value")).alias("min_value"),
        F.when(~text, F.col("max_value")).alias("max_value"),
        F.when(text, F.col("mode_value")).alias("top_value"),
        hint.alias("hint"))


def time_series(df: DataFrame, ts_col: str | None = None, value_col: str | None = None,
                exclude=ID_COLUMNS) -> DataFrame:
    """(ts, value) of a numeric column ordered by a date column, nulls dropped."""
    ts_col = ts_col or columns_of_role(df, "date", exclude, limit=1)[0]
    value_col = value_col or columns_of_role(df, "numeric", exclude, limit=1)[0]
    return (df.select(q(ts_col).cast("date").alias("ts"), q(value_col).cast("double").alias("value"))
            .filter(F.col("ts").isNotNull() & F.col("value").isNotNull())
            .orderBy("ts"))


def approx_quantiles(df: DataFrame, columns: list[str] | None = None,
                     exclude=("row_no", "trip_id"), accuracy: int = 10_000) -> DataFrame:
    """Quartiles and fences of every numeric column from one pass of bounded-memory sketches.

    ``percentile_approx`` with ``accuracy`` A keeps the rank error under n / A,
    so a column of any size is summarised in a fixed-size buffer per task.
    """
    columns = columns or columns_of_role(df, "numeric", exclude)
    aggs = []
    for i, c in enumerate(columns):
        v = q(c).cast("double")
        aggs += [F.count(v).alias(f"n{i}"), F.min(v).alias(f"mn{i}"), F.max(v).alias(f"mx{i}"),
                 F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"p{i}")]
    wide = df.agg(*aggs)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"),
                 F.col(f"mn{i}").alias("min"), F.col(f"p{i}")[0].alias("q1"),
                 F.col(f"p{i}")[1].alias("median"), F.col(f"p{i}")[2].alias("q3"),
                 F.col(f"mx{i}").alias("max")) for i, c in enumerate(columns)])).alias("s")
    ).select("s.*")
    iqr = F.col("q3") - F.col("q1")
    return long.filter(F.col("n") > 0).select(
        "column_name", "n", "min", "q1", "median", "q3", "max",
        (F.col("q1") - 1.5 * iqr).alias("lower"), (F.col("q3") + 1.5 * iqr).alias("upper"))


def _sketch_input(field: T.StructField):
    """The column in a type the HLL sketch accepts (int, bigint, string or binary)."""
    if isinstance(field.dataType, T.StringType):
        return F.concat(F.lit("="), q(field.name))  # the sketch ignores empty strings
    if isinstance(field.dataType, (T.IntegerType, T.LongType, T.BinaryType)):
        return q(field.name)
    return q(field.name).cast("string")


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """Exact rows and nulls, and an HLL sketch estimate of distinct values, for every column.

    Each column is summarised by a DataSketches HLL sketch of 2^lg_k buckets
    (relative standard error about 1.04 / 2^(lg_k / 2), under 1% for the
    default), a fixed-size, mergeable buffer per task.
    """
    fields = df.schema.fields
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[a for i, f in enumerate(fields) for a in (
                      F.count_if(q(f.name).isNull()).alias(f"nl{i}"),
                      F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_input(f), lg_k)).alias(f"d{i}"))])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("n_rows"),
                 F.col(f"nl{i}").cast("bigint").alias("nulls"),
                 F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("approx_distinct"))
        for i, f in enumerate(fields)])).alias("s")).select("s.*")
