"""The fare warehouse: priced trips and the revenue tables built on them.

Fares stay DECIMAL from pricing to the last aggregate, so sums are exact and
every rounding is half-up; values become doubles only on output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.functions.money import estimate_fare, round_half_up, surge_multiplier
from wayfare.functions.time import day_name, month_name

MONEY_OUT = "double"


def priced_trips(trips: DataFrame) -> DataFrame:
    """Trips with a start time and miles, with surge and fare (DECIMAL) attached.

    No duration filter: zero and negative miles stay. ``fare`` is DECIMAL so
    that downstream sums stay exact.
    """
    return (trips.filter(F.col("miles").isNotNull() & F.col("start_ts").isNotNull())
            .select("trip_id", "start_ts", "start_loc", "purpose", "hour", "weekday",
                    day_name("start_ts").alias("day_name"),
                    month_name("start_ts").alias("month_name"), "miles",
                    surge_multiplier("hour").alias("surge"),
                    estimate_fare("miles", "hour").alias("fare")))


def trip_fares(priced: DataFrame) -> DataFrame:
    """Output form of the priced trips: one row per fare row, money as double."""
    return priced.select("trip_id", "start_loc", "hour", "weekday", "day_name", "month_name",
                         "miles", F.col("surge").cast("double").alias("surge"),
                         F.col("fare").cast("double").alias("fare"))


def _money(c) -> F.Column:
    return F.round(c, 2).cast(MONEY_OUT)


def _exact_mean(c: str) -> F.Column:
    """Mean of a decimal column with digits to spare, so that it is rounded only once."""
    return F.sum(c).cast("decimal(30,10)") / F.count(c).cast("decimal(20,0)")


def revenue_by_city(priced: DataFrame, limit: int | None = None) -> DataFrame:
    """Revenue, trips, mean fare and mean miles per exact start place, by revenue."""
    out = (priced.filter(F.col("start_loc").isNotNull())
           .groupBy("start_loc")
           .agg(F.sum("fare").alias("rev"), F.count(F.lit(1)).alias("trips"),
                _exact_mean("fare").alias("avg_fare_raw"), F.avg("miles").alias("avg_miles_raw"))
           .select("start_loc", _money(F.col("rev")).alias("total_revenue"), "trips",
                   _money(F.col("avg_fare_raw")).alias("avg_fare"),
                   round_half_up("avg_miles_raw", 2).alias("avg_miles"))
           .orderBy(F.desc("total_revenue"), F.asc("start_loc")))
    return out.limit(limit) if limit is not None else out


def _hourly(priced: DataFrame) -> DataFrame:
    return (priced.groupBy("hour")
            .agg(F.avg("surge").alias("avg_surge_raw"), F.count(F.lit(1)).alias("trips"),
                 _exact_mean("fare").alias("avg_fare_raw"), F.sum("fare").alias("rev"),
                 F.avg("miles").alias("avg_miles_raw")))


def surge_trends(priced: DataFrame) -> DataFrame:
    """Mean surge, trips, mean fare and revenue per start hour."""
    return _hourly(priced).select(
        "hour", _money(F.col("avg_surge_raw")).alias("avg_surge"), "trips",
        _money(F.col("avg_fare_raw")).alias("avg_fare"), _money(F.col("rev")).alias("total_revenue"))


def peak_hours(priced: DataFrame, quantile: float = 0.67) -> DataFrame:
    """Hourly fare figures with each hour classed Peak or Off-Peak.

    The threshold is the interpolated quantile of the (at most 24) hourly
    counts, so the exact ``percentile`` aggregate buffers at most 24 values.
    """
    hourly = _hourly(priced)
    threshold = hourly.agg(F.percentile(F.col("trips").cast("double"), F.lit(quantile))
                           .alias("threshold"))
    return (hourly.crossJoin(F.broadcast(threshold))
            .select("hour", "trips", _money(F.col("rev")).alias("total_revenue"),
                    _money(F.col("avg_fare_raw")).alias("avg_fare"),
                    round_half_up("avg_miles_raw", 2).alias("avg_miles"),
                    _money(F.col("avg_surge_raw")).alias("avg_surge"),
                    F.col("threshold").cast("double").alias("threshold"),
                    F.when(F.col("trips") >= F.col("threshold"), "Peak")
                    .otherwise("Off-Peak").alias("period")))


def revenue_rollup(priced: DataFrame) -> DataFrame:
    """Revenue and trips per (weekday name, hour) with a subtotal per weekday name."""
    rolled = (priced.rollup("day_name", "hour")
              .agg(F.sum("fare").alias("rev"), F.count(F.lit(1)).alias("trips"),
                   F.grouping_id().alias("gid")))
    return (rolled.filter(F.col("gid") < 3)
            .select("day_name", "hour",
                    F.when(F.col("gid") == 0, "day_hour").otherwise("day").alias("level"),
                    _money(F.col("rev")).alias("revenue"), "trips"))


def demand_heatmap_input(priced: DataFrame) -> DataFrame:
    """Columns of the fare rows the demand heatmap needs."""
    return priced.select("weekday", "hour")


def warehouse_kpis(priced: DataFrame) -> DataFrame:
    """One row of revenue KPIs with the top city and peak hour by revenue.

    Totals, per-city and per-hour sums come from grouping sets over one scan;
    the arg-max picks the smallest key on a tie.
    """
    sets = (priced.groupBy(F.col("start_loc"), F.col("hour"))
            .agg(F.sum("fare").alias("rev"), F.count(F.lit(1)).alias("n"),
                 F.sum("surge").alias("surge_sum")))
    totals = sets.agg(F.sum("rev").alias("rev"), F.sum("n").alias("n"),
                      F.sum("surge_sum").alias("surge_sum"))
    city = (sets.filter(F.col("start_loc").isNotNull()).groupBy("start_loc")
            .agg(F.sum("rev").alias("rev"))
            .agg(F.min_by(F.struct("start_loc", "rev"),
                          F.struct(-F.col("rev"), F.col("start_loc"))).alias("c")))
    hour = (sets.groupBy("hour").agg(F.sum("rev").alias("rev"))
            .agg(F.min_by(F.struct("hour", "rev"), F.struct(-F.col("rev"), F.col("hour"))).alias("h")))
    n = F.coalesce(F.col("n"), F.lit(0))
    return (totals.crossJoin(city).crossJoin(hour).select(
        _money(F.coalesce(F.col("rev"), F.lit(0))).alias("total_revenue"),
        n.cast("bigint").alias("total_trips"),
        F.coalesce(_money(F.col("rev") / F.col("n")), F.lit(0.0)).alias("avg_fare"),
        F.coalesce(_money(F.col("surge_sum") / F.col("n")), F.lit(0.0)).alias("avg_surge"),
        F.coalesce(F.col("c.start_loc"), F.lit("N/A")).alias("top_city"),
        F.coalesce(_money(F.col("c.rev")), F.lit(0.0)).alias("top_city_revenue"),
        F.coalesce(F.col("h.hour"), F.lit(0)).cast("int").alias("peak_hour"),
        F.coalesce(_money(F.col("h.rev")), F.lit(0.0)).alias("peak_hour_revenue")))


def purpose_dimension(priced: DataFrame) -> DataFrame:
    """Distinct purposes of fare rows (null included), numbered by first fare row."""
    firsts = priced.groupBy("purpose").agg(F.min("trip_id").alias("first_trip"))
    return firsts.select(
        "purpose",
        (F.row_number().over(Window.orderBy("first_trip")) - 1).cast("int").alias("purpose_id"))


def time_dimension(priced: DataFrame) -> DataFrame:
    """Distinct start times of fare rows with their calendar parts."""
    return priced.select("start_ts", "hour", "weekday", "day_name", "month_name").distinct()


def fare_fact(priced: DataFrame, purposes: DataFrame) -> DataFrame:
    """The fare fact: one row per fare row with the purpose key.

    The join is null-safe so the null purpose gets its own key; adaptive
    execution broadcasts the dimension when its measured size allows.
    """
    return (priced.join(purposes, priced["purpose"].eqNullSafe(purposes["purpose"]), "left")
            .select("trip_id", "start_ts", "miles", F.col("fare").cast("double").alias("fare"),
                    F.col("surge").cast("double").alias("surge"), "purpose_id"))


def warehouse_audit(raw: DataFrame, priced: DataFrame, crowd_limit: int = 50) -> DataFrame:
    """Integrity flags and score of the fare warehouse (null miles checked on raw rows)."""
    raw_part = raw.agg(F.max(F.col("miles").isNull().cast("int")).alias("null_miles_i"))
    fare_part = priced.agg(F.count(F.lit(1)).alias("n"),
                           F.count_distinct("start_ts").alias("starts"),
                           F.max((F.col("fare") <= 0).cast("int")).alias("nonpos_i"))
    j = raw_part.crossJoin(fare_part).select(
        F.coalesce(F.col("null_miles_i") == 1, F.lit(False)).alias("null_miles"),
        F.coalesce(F.col("nonpos_i") == 1, F.lit(False)).alias("nonpositive_fares"),
        (F.col("n") - F.col("starts")).cast("bigint").alias("repeated_starts"))
    j = j.withColumn("crowded", F.col("repeated_starts") > crowd_limit)
    issues = (F.col("null_miles").cast("int") + F.col("nonpositive_fares").cast("int")
              + F.col("crowded").cast("int"))
    return j.select(
        F.when(issues == 0, "Healthy").otherwise("Warning").alias("status"),
        issues.cast("int").alias("issue_count"),
        (F.lit(100.0) - F.lit(5.0) * issues).alias("integrity_score"),
        "null_miles", "nonpositive_fares", "repeated_starts", "crowded")


def revenue_leakage(trips: DataFrame, bins: int = 20) -> DataFrame:
    """Sum of minutes-per-mile above the median over a miles x duration grid.

    The median is an exact order statistic from a range sort, not a buffered
    percentile, and the bin edges come from one min/max aggregate row.
    """
    from wayfare.operators.ordering import exact_quantiles

    mpm = F.try_divide(F.col("duration_min"), F.col("miles"))
    base = trips.select("miles", "duration_min",
                        F.when(F.col("miles") != 0, mpm).alias("mpm"))
    median = exact_quantiles(base, "mpm", [0.5]).select(F.col("q0").alias("_median"))
    scored = (base.crossJoin(F.broadcast(median))
              .withColumn("leakage", F.greatest(F.col("mpm") - F.col("_median"), F.lit(0.0)))
              .filter(F.col("mpm").isNotNull()))
    edges = scored.agg(F.min("miles").alias("m_lo"), F.max("miles").alias("m_hi"),
                       F.min("duration_min").alias("d_lo"), F.max("duration_min").alias("d_hi"))
    b = F.lit(float(bins))
    m_w = (F.col("m_hi") - F.col("m_lo")) / b
    d_w = (F.col("d_hi") - F.col("d_lo")) / b

    def bin_of(x, lo, w):
        return F.when(w > 0, F.least(F.floor((F.col(x) - F.col(lo)) / w), F.lit(bins - 1))) \
            .otherwise(F.lit(0)).cast("int")

    binned = (scored.crossJoin(F.broadcast(edges))
              .withColumn("miles_bin", bin_of("miles", "m_lo", m_w))
              .withColumn("duration_bin", bin_of("duration_min", "d_lo", d_w)))
    return (binned.groupBy("miles_bin", "duration_bin", "m_lo", "m_hi", "d_lo", "d_hi")
            .agg(F.sum("leakage").alias("leakage_sum"), F.count(F.lit(1)).alias("trips"))
            .select("miles_bin", "duration_bin",
                    (F.col("m_lo") + F.col("miles_bin") * m_w).alias("miles_low"),
                    (F.col("m_lo") + (F.col("miles_bin") + 1) * m_w).alias("miles_high"),
                    (F.col("d_lo") + F.col("duration_bin") * d_w).alias("duration_low"),
                    (F.col("d_lo") + (F.col("duration_bin") + 1) * d_w).alias("duration_high"),
                    "leakage_sum", "trips"))


def leakage_report(trips: DataFrame, bins: int = 20) -> DataFrame:
    """The leakage grid in full: median pace, edges and totals of every bin, and each cell.

    Pace is minutes per mile; leakage is what a trip's pace has above the median.
    Bins are found by whole-number division of decimals, so values on an edge
    always fall in the upper bin.
    """
    from wayfare.operators.ordering import exact_quantiles

    exact = "decimal(18,6)"
    rows = (trips.filter(F.col("duration_min").isNotNull() & (F.col("miles") != 0) & (F.abs("miles") < float("inf")))
            .select(F.col("miles").cast(exact).alias("miles"), F.col("duration_min").cast(exact).alias("duration"),
                    (F.col("duration_min") / F.col("miles")).alias("pace")))
    median = exact_quantiles(rows, "pace", [0.5]).select(F.col("q0").alias("median"), F.col("n").alias("all_trips"))
    limits = rows.agg(*[f(c).alias(f"{c}_{side}") for c in ("miles", "duration") for side, f in (("lo", F.min), ("hi", F.max))])
    facts = median.crossJoin(limits).checkpoint(eager=True)  # one row
    bin_of = lambda c: F.expr(f"CAST(CASE WHEN {c}_hi = {c}_lo THEN 0 ELSE least({bins - 1}, "
                              f"({bins} * ({c} - {c}_lo)) div ({c}_hi - {c}_lo)) END AS INT)").alias(f"{c}_bin")
    cells = (rows.crossJoin(F.broadcast(facts))
             .select(bin_of("miles"), bin_of("duration"), F.greatest(F.col("pace") - F.col("median"), F.lit(0.0)).alias("leakage"))
             .groupBy("miles_bin", "duration_bin").agg(F.sum("leakage").alias("value"), F.count(F.lit(1)).alias("trips"))
             .checkpoint(eager=True))  # at most bins * bins rows
    none = F.lit(None).cast("double")
    shape = lambda part, miles, duration, low, high, value, n: [
        F.lit(part).alias("part"), miles.cast("int").alias("miles_bin"), duration.cast("int").alias("duration_bin"),
        F.round(low, 6).alias("low"), F.round(high, 6).alias("high"), F.round(value, 6).alias("value"), n.cast("bigint").alias("trips")]
    out = facts.filter("all_trips > 0").select(*shape("median", none, none, none, none, F.col("median"), F.col("all_trips")))
    for c in ("miles", "duration"):
        sums = cells.groupBy(F.col(f"{c}_bin").alias("id")).agg(F.sum("value").alias("value"), F.sum("trips").alias("trips"))
        low, high = F.col(f"{c}_lo").cast("double"), F.col(f"{c}_hi").cast("double")
        edge = lambda i: low + (high - low) * i / float(bins)
        own = F.col("id") if c == "miles" else none, F.col("id") if c == "duration" else none
        every = facts.filter("all_trips > 0").crossJoin(facts.sparkSession.range(bins)).join(sums, "id", "left")
        out = out.unionByName(every.select(*shape(c, *own, edge(F.col("id")), edge(F.col("id") + 1),
                                                  F.coalesce("value", F.lit(0.0)), F.coalesce("trips", F.lit(0)))))
    return out.unionByName(cells.select(*shape("cell", F.col("miles_bin"), F.col("duration_bin"), none, none,
                                               F.col("value"), F.col("trips"))))
