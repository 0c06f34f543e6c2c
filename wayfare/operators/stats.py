"""Significance tests and straight-line trends on any table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wayfare.functions.distributions import t_two_sided_p_udf
from wayfare.operators.columns import (ID_COLUMNS, columns_of_role, data_fields, is_integer, q,
                                       stack)
from wayfare.operators.ordering import INDEX, with_global_index

WELCH_SCHEMA = ("split_column string, target string, group1 string, group2 string, n1 bigint, "
                "n2 bigint, mean1 double, mean2 double, t_stat double, dof double, "
                "p_value double, significant boolean, higher_group string")


def highest_variance_column(df: DataFrame, columns: list[str]) -> str:
    """The numeric column with the largest sample variance (first on a tie)."""
    row = df.agg(*[F.var_samp(q(c).cast("double")).alias(f"v{i}") for i, c in enumerate(columns)]
                 ).first()
    best, best_v = columns[0], None
    for i, c in enumerate(columns):
        v = row[f"v{i}"]
        if v is not None and (best_v is None or v > best_v):
            best, best_v = c, v
    return best


def welch_tests(df: DataFrame, target: str | None = None, max_tests: int = 3,
                min_group: int = 5, order_col: str = "row_no", exclude=ID_COLUMNS) -> DataFrame:
    """Welch's t-test of ``target`` between the two main groups of up to three split columns.

    Split columns are the text and boolean columns, then integer columns with
    at most 10 distinct values. The two groups are a column's only two
    values (in first-seen order) or its two most frequent. Everything is
    computed from grouped counts, means and variances; only the p-value runs
    in an Arrow-batched UDF, on the few aggregated rows.
    """
    fields = data_fields(df, exclude)
    numeric = columns_of_role(df, "numeric", exclude)
    spark = df.sparkSession
    if not numeric:
        return spark.createDataFrame([], WELCH_SCHEMA)
    target = target or highest_variance_column(df, numeric)
    text = [f.name for f in fields if isinstance(f.dataType, (T.StringType, T.BooleanType))
            and f.name != target]
    ints = [f.name for f in fields if is_integer(f.dataType) and f.name != target]
    has_order = order_col in df.columns
    keep = (order_col,) if has_order else ()
    cand = text + ints
    if not cand:
        return spark.createDataFrame([], WELCH_SCHEMA)
    long = (stack(df.withColumn("_target", q(target).cast("double")), cand,
                  keep=keep + ("_target",))
            .filter(F.col("value").isNotNull()))
    first_seen = F.min(order_col) if has_order else F.lit(None).cast("bigint")
    groups = long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("freq"), first_seen.alias("first_seen"),
        F.count("_target").alias("n"), F.avg("_target").alias("mean"),
        F.var_samp("_target").alias("var"))
    sizes = groups.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_values"))
    g = groups.join(sizes, "column_name")
    g = g.filter(~F.col("column_name").isin(ints) | (F.col("n_values") <= 10))
    # Columns with exactly two values keep them in first-seen order; the others
    # take their two most frequent values. Both rankings are filtered on the
    # rank directly, so Spark keeps only the top rows per column before the
    # shuffle even when a column has a distinct value on every row.
    # Whole numbers are ordered as numbers, not as the text that they are stacked as.
    by_value = [F.when(F.col("column_name").isin(ints), F.col("value").try_cast("decimal(20,0)")), F.col("value")]
    order_two = Window.partitionBy("column_name").orderBy(F.col("first_seen").asc_nulls_last(), *by_value)
    order_freq = Window.partitionBy("column_name").orderBy(F.desc("freq"), *by_value)
    two = (g.filter(F.col("n_values") == 2).withColumn("_rank", F.row_number().over(order_two))
           .filter(F.col("_rank") <= 2))
    many = (g.filter(F.col("n_values") > 2).withColumn("_rank", F.row_number().over(order_freq))
            .filter(F.col("_rank") <= 2))
    picked = two.unionByName(many)
    one = picked.filter(F.col("_rank") == 1).select(
        "column_name", F.col("value").alias("group1"), F.col("n").alias("n1"),
        F.col("mean").alias("mean1"), F.col("var").alias("var1"))
    two = picked.filter(F.col("_rank") == 2).select(
        "column_name", F.col("value").alias("group2"), F.col("n").alias("n2"),
        F.col("mean").alias("mean2"), F.col("var").alias("var2"))
    order = spark.createDataFrame([(c, i) for i, c in enumerate(cand)], "column_name STRING, ci INT")
    tests = (one.join(two, "column_name").join(order, "column_name")
             .filter((F.col("n1") > min_group) & (F.col("n2") > min_group))
             .orderBy("ci").limit(max_tests))
    se2 = F.col("var1") / F.col("n1") + F.col("var2") / F.col("n2")
    dof = F.try_divide(se2 * se2, F.pow(F.col("var1") / F.col("n1"), 2) / (F.col("n1") - 1)
                       + F.pow(F.col("var2") / F.col("n2"), 2) / (F.col("n2") - 1))
    t = F.try_divide(F.col("mean1") - F.col("mean2"), F.sqrt(se2))
    out = tests.select("column_name", "ci", "group1", "group2", "n1", "n2", "mean1", "mean2",
                       t.alias("t_stat"), dof.alias("dof"))
    out = out.withColumn("p_value", t_two_sided_p_udf(F.col("t_stat"), F.col("dof")))
    return out.orderBy("ci").select(
        F.col("column_name").alias("split_column"), F.lit(target).alias("target"),
        "group1", "group2", F.col("n1").cast("bigint").alias("n1"),
        F.col("n2").cast("bigint").alias("n2"), "mean1", "mean2", "t_stat", "dof",
        F.when(F.isnan("p_value"), None).otherwise(F.col("p_value")).alias("p_value"),
        F.coalesce(F.col("p_value") < 0.05, F.lit(False)).alias("significant"),
        F.when(F.col("mean1") > F.col("mean2"), F.col("group1")).otherwise(F.col("group2"))
        .alias("higher_group"))


def _strength(r2):
    return F.when(r2 > 0.5, "strong").when(r2 > 0.2, "weak").otherwise("very weak")


def _direction(slope):
    return F.when(slope > 0, "increasing").otherwise("decreasing")


def time_trend(df: DataFrame, date_col: str | None = None, columns: list[str] | None = None,
               min_rows: int = 10, last_k: int = 10, exclude=ID_COLUMNS) -> DataFrame:
    """Least-squares trend of numeric columns against the day number of a date column.

    The fit comes from regression aggregates over one long-form scan. The
    mean of the last ``last_k`` values uses a ranked window whose per-column
    limit Spark applies before the shuffle, so no column is gathered whole.
    """
    date_col = date_col or columns_of_role(df, "date", exclude, limit=1)[0]
    columns = columns or columns_of_role(df, "numeric", exclude, limit=3)
    day = F.unix_date(q(date_col).cast("date")).cast("double")
    long = (stack(df.withColumn("_x", day), columns, "double", keep=("_x",))
            .filter(F.col("_x").isNotNull() & F.col("value").isNotNull()))
    fit = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("value", "_x").alias("slope"),
        F.regr_intercept("value", "_x").alias("intercept"), F.regr_r2("value", "_x").alias("r2"),
        F.max("_x").alias("last_x"))
    w = Window.partitionBy("column_name").orderBy(F.desc("_x"), F.desc("value"))
    recent = (long.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= last_k)
              .groupBy("column_name").agg(F.avg("value").alias("current_mean")))
    return (fit.filter(F.col("n") >= min_rows).join(recent, "column_name").select(
        "column_name", "n", "slope", "r2", _direction(F.col("slope")).alias("direction"),
        _strength(F.col("r2")).alias("strength"), "current_mean",
        (F.col("intercept") + F.col("slope") * (F.col("last_x") + 15.5)).alias("predicted_mean_30d")))


def index_trend(df: DataFrame, order_col: str, columns: list[str] | None = None,
                min_rows: int = 10, last_k: int = 10) -> DataFrame:
    """Least-squares trend of numeric columns against their position among non-null values.

    Positions come from a distributed global index over (column, order
    column), so the file order of a table of any size is respected without
    a single-task window.
    """
    columns = columns or columns_of_role(df, "numeric", (order_col,) + tuple(ID_COLUMNS), limit=3)
    long = (stack(df, columns, "double", keep=(order_col,)).filter(F.col("value").isNotNull()))
    indexed = with_global_index(long, ["column_name", order_col])
    start = indexed.groupBy("column_name").agg(F.min(INDEX).alias("_start"))
    pos = (indexed.join(start, "column_name")
           .withColumn("_x", (F.col(INDEX) - F.col("_start")).cast("double")))
    fit = pos.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n"), F.regr_slope("value", "_x").alias("slope"),
        F.regr_intercept("value", "_x").alias("intercept"), F.regr_r2("value", "_x").alias("r2"))
    recent = (pos.join(fit.select("column_name", "n"), "column_name")
              .filter(F.col("_x") >= F.col("n") - last_k)
              .groupBy("column_name").agg(F.avg("value").alias("current_mean")))
    horizon = F.greatest(F.lit(10.0), F.floor(F.col("n") * 0.2))
    return (fit.filter(F.col("n") >= min_rows).join(recent, "column_name").select(
        "column_name", "n", "slope", "r2", _direction(F.col("slope")).alias("direction"),
        _strength(F.col("r2")).alias("strength"), "current_mean",
        (F.col("intercept") + F.col("slope") * (F.col("n") + (horizon - 1) / 2.0))
        .alias("predicted_mean")))
