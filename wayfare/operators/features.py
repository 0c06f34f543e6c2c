"""Model features of trips: cyclic encodings, interactions, flags, codes, scaling, splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

TWO_PI = 2.0 * math.pi


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_rush(hour) -> Column:
    """1 for start hours 7-9 and 16-19, else 0."""
    h = _c(hour)
    return F.when(h.between(7, 9) | h.between(16, 19), 1).otherwise(0).cast("int")


def is_weekend(weekday) -> Column:
    """1 for Saturday and Sunday (weekday >= 5), else 0."""
    return F.when(_c(weekday) >= 5, 1).otherwise(0).cast("int")


def time_bucket(hour) -> Column:
    """0 for hours 0-6, 1 for 7-12, 2 for 13-18, 3 for 19-23."""
    h = _c(hour)
    return (F.when(h <= 6, 0).when(h <= 12, 1).when(h <= 18, 2).otherwise(3)).cast("int")


def cyclic(value, period: float) -> tuple[Column, Column]:
    """sin and cos of 2*pi*value/period."""
    angle = F.lit(TWO_PI) * _c(value) / F.lit(float(period))
    return F.sin(angle), F.cos(angle)


def feature_columns(miles="miles", hour="hour", weekday="weekday", month="month") -> dict:
    """All derived trip features as named column expressions of the raw inputs."""
    hs, hc = cyclic(hour, 24)
    ws, wc = cyclic(weekday, 7)
    ms, mc = cyclic(month, 12)
    m, h, w = _c(miles), _c(hour), _c(weekday)
    return {
        "hour_sin": hs, "hour_cos": hc, "weekday_sin": ws, "weekday_cos": wc,
        "month_sin": ms, "month_cos": mc,
        "miles_x_hour": m * h, "miles_x_weekday": m * w,
        "hour_sq": F.pow(h, 2), "miles_sq": F.pow(m, 2),
        "log_miles": F.when(m > -1, F.log1p(m)),
        "is_rush": is_rush(h), "is_weekend": is_weekend(w), "time_bucket": time_bucket(h),
    }


TRIP_FEATURES = ["hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "month_sin",
                 "month_cos", "miles_x_hour", "miles_x_weekday", "hour_sq", "miles_sq",
                 "log_miles", "is_rush", "is_weekend", "time_bucket"]


def trip_features(valid: DataFrame) -> DataFrame:
    """One row per valid trip with its derived model features."""
    cols = feature_columns()
    return valid.select("trip_id", *[cols[name].alias(name) for name in TRIP_FEATURES])


LABEL_COLUMNS = ("category", "purpose", "start_loc", "stop_loc")


def label_codes(valid: DataFrame, columns=LABEL_COLUMNS) -> DataFrame:
    """(column_name, value, code): codes 0.. in code-point order of the distinct values.

    Distinct values are found by aggregation first; the numbering window then
    only sees one row per distinct value.
    """
    stacked = (valid.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in columns])).alias("kv")).select("kv.*")
        .filter(F.col("value").isNotNull()).distinct())
    w = Window.partitionBy("column_name").orderBy("value")
    return stacked.select("column_name", "value",
                          (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode_labels(df: DataFrame, codes: DataFrame, column: str, out_col: str) -> DataFrame:
    """Attach the code of ``column``; unseen and null values take code 0.

    The code table has one row per distinct label; adaptive execution
    broadcasts it when its measured size allows.
    """
    table = (codes.filter(F.col("column_name") == column)
             .select(F.col("value").alias("_label_value"), F.col("code").alias(out_col)))
    joined = df.join(table, df[column] == table["_label_value"], "left")
    return joined.drop("_label_value").withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0)))


def standardize(df: DataFrame, columns: list[str], suffix: str = "_z",
                names: dict | None = None) -> DataFrame:
    """(x - mean) / population deviation per column, over its non-null values.

    A constant column gives 0; a null value stays null. The statistics are one
    aggregate row, broadcast back.
    """
    names = names or {}
    stats = df.agg(*[agg for c in columns for agg in (
        F.avg(c).alias(f"_mean_{c}"),
        F.when(F.min(c) < F.max(c), F.stddev_pop(c)).otherwise(0.0).alias(f"_sd_{c}"))])
    out = df.crossJoin(F.broadcast(stats))
    for c in columns:
        sd = F.col(f"_sd_{c}")
        z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            sd == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_mean_{c}")) / sd)
        out = out.withColumn(names.get(c, f"{c}{suffix}"), z)
    return out.drop(*[f"_mean_{c}" for c in columns] + [f"_sd_{c}" for c in columns])


def standardize_columns(valid: DataFrame) -> DataFrame:
    """Standardised miles, duration, hour and weekday of valid trips."""
    names = {"miles": "miles_z", "duration_min": "duration_z", "hour": "hour_z",
             "weekday": "weekday_z"}
    z = standardize(valid.select("trip_id", "miles", "duration_min", "hour", "weekday"),
                    list(names), names=names)
    return z.select("trip_id", *names.values())


def split_hash(id_col: str = "trip_id", seed: int = 42) -> Column:
    """A reproducible uniform value in [0, 1) from the id and the seed."""
    h = F.xxhash64(F.lit(seed), F.col(id_col))
    return (F.pmod(h, F.lit(1 << 30)).cast("double") / float(1 << 30))


#: Slices of the hash range that are counted to find where the test part ends.
SLICES = 4096


def _test_ends(placed: DataFrame, keys: list[str], id_col: str, test_share: float) -> DataFrame:
    """Per stratum, the last (hash, id) of its test part, and how many copies of that row are left for training."""
    stratum = Window.partitionBy(*keys)
    sliced = placed.select(*keys, "_u", F.col(id_col).alias("_end_id"), F.floor(F.col("_u") * SLICES).alias("_slice"))
    counted = sliced.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_held"))
    last = (counted.withColumn("_until", F.sum("_held").over(stratum.orderBy("_slice")))
            .withColumn("_take", F.round(F.sum("_held").over(stratum) * F.lit(float(test_share))))
            .filter("_until >= _take AND _until - _held < _take")
            .select(*keys, "_slice", (F.col("_take") - F.col("_until") + F.col("_held")).alias("_take")))
    return (sliced.join(F.broadcast(last), [*keys, "_slice"])
            .groupBy(*keys, "_u", "_end_id").agg(F.count(F.lit(1)).alias("_held"), F.first("_take").alias("_take"))
            .withColumn("_until", F.sum("_held").over(stratum.orderBy("_u", "_end_id")))
            .filter("_until >= _take AND _until - _held < _take")
            .select(*keys, F.col("_u").alias("_end_u"), "_end_id", (F.col("_until") - F.col("_take")).alias("_spare")))


def holdout_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
                  id_col: str = "trip_id", strata: str | None = "category",
                  out_col: str = "is_test") -> DataFrame:
    """Mark a reproducible ``test_share`` of rows as test, stratified by ``strata``.

    In each stratum the first round(share * n) rows by (hash of id and seed, id)
    are test. Counting finds the row where that part ends; the rows are then
    marked where they are, neither sorted nor stored, so the result never depends on partitioning.
    """
    keys = [strata] if strata else []
    placed = df.withColumn("_u", split_hash(id_col, seed))
    if strata:
        placed = placed.filter(F.col(strata).isNotNull())
    ends = _test_ends(placed, keys, id_col, test_share).checkpoint(eager=True)
    # One row a stratum: shuffling by it would put a common stratum into one task.
    joined = placed.join(F.broadcast(ends), keys or F.lit(True), "left")
    at_end = F.col("_u") == F.col("_end_u")
    until = F.coalesce(F.col(id_col) <= F.col("_end_id"), F.col(id_col).isNull())
    marked = joined.withColumn(out_col, F.coalesce((F.col("_u") < F.col("_end_u")) | (at_end & until), F.lit(False)))
    if not ends.filter("_spare > 0").isEmpty():
        split = F.coalesce(at_end & F.col(id_col).eqNullSafe(F.col("_end_id")) & (F.col("_spare") > 0), F.lit(False))
        copy = F.row_number().over(Window.partitionBy(*keys).orderBy(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])))
        marked = marked.filter(~split).unionByName(marked.filter(split).withColumn(out_col, copy > F.col("_spare")))
    return marked.drop("_u", "_end_u", "_end_id", "_spare")
