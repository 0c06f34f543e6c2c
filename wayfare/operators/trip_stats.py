"""Trip distributions and dashboard figures over the enriched trip table."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.functions.money import round_half_up
from wayfare.functions.time import day_name, monday_week_of_year
from wayfare.sources.trips import full_rule

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July",
               "August", "September", "October", "November", "December"]


def trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per start hour that occurs."""
    return (trips.filter(F.col("start_ts").isNotNull())
            .groupBy("hour").agg(F.count(F.lit(1)).alias("trips")))


def trips_by_day(trips: DataFrame) -> DataFrame:
    """Trips per calendar date of the start."""
    return (trips.filter(F.col("start_ts").isNotNull())
            .groupBy(F.to_date("start_ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("trips")))


def trips_by_weekday(trips: DataFrame) -> DataFrame:
    """Trips per weekday name, busiest first (ties by weekday number)."""
    return (trips.filter(F.col("start_ts").isNotNull())
            .groupBy(day_name("start_ts").alias("day_name"), "weekday")
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy(F.desc("trips"), F.asc("weekday")))


def trips_by_month(trips: DataFrame) -> DataFrame:
    """Trips per month name with years merged; all twelve months, zero filled.

    The twelve-row spine is a fixed-size broadcast side of the join.
    """
    spark = trips.sparkSession
    spine = spark.createDataFrame(
        [(i + 1, name) for i, name in enumerate(MONTH_NAMES)], "month INT, month_name STRING")
    counts = (trips.filter(F.col("start_ts").isNotNull())
              .groupBy("month").agg(F.count(F.lit(1)).alias("trips")))
    return (F.broadcast(spine).join(counts, "month", "left")
            .select("month", "month_name", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def purpose_counts(trips: DataFrame) -> DataFrame:
    """Trips per exact purpose value and its share of trips with a purpose."""
    counts = (trips.filter(F.col("purpose").isNotNull())
              .groupBy("purpose").agg(F.count(F.lit(1)).alias("trips")))
    total = counts.agg(F.sum("trips").alias("total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("purpose", "trips", (F.col("trips") / F.col("total")).alias("share")))


VALIDITY_RULES = ("full", "basic", "chart", "strict")


def rule_condition(rule: str):
    """Boolean column for one validity rule over the enriched trip table."""
    d = F.col("duration_min")
    if rule == "full":
        return full_rule(F.col("start_ts"), F.col("end_ts"), F.col("miles"), d)
    if rule == "basic":
        return F.coalesce(F.col("start_ts").isNotNull() & F.col("end_ts").isNotNull()
                          & F.col("miles").isNotNull() & (d < 300), F.lit(False))
    if rule == "chart":
        return F.coalesce(d.isNotNull() & (d < 300), F.lit(False))
    if rule == "strict":
        return F.lit(True)
    raise ValueError(f"unknown validity rule {rule!r}")


STRICT_COLUMNS = ["start_date", "end_date", "category", "start_loc", "stop_loc",
                  "miles", "purpose"]


def valid_trip_ids(raw: DataFrame, trips: DataFrame) -> DataFrame:
    """(rule, trip_id) for every trip each validity rule keeps.

    ``strict`` looks at the raw text columns (unparseable text counts as
    present); the other rules look at parsed values.
    """
    parts = []
    for rule in ("full", "basic", "chart"):
        parts.append(trips.filter(rule_condition(rule))
                     .select(F.lit(rule).alias("rule"), "trip_id"))
    strict = raw
    for c in STRICT_COLUMNS:
        strict = strict.filter(F.col(c).isNotNull())
    parts.append(strict.select(F.lit("strict").alias("rule"), "trip_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dashboard_kpis(trips: DataFrame) -> DataFrame:
    """Headline figures over all trips in one aggregation pass.

    The busiest hour is the hour count's arg-max, found on the (at most 24)
    per-hour counts rather than by buffering rows.
    """
    totals = trips.agg(
        F.count(F.lit(1)).alias("total_trips"),
        F.avg("duration_min").alias("avg_duration_raw"),
        F.sum(F.col("miles").cast("decimal(20,4)")).alias("miles_sum"),
        F.sum("duration_min").alias("minutes_sum"),
    )
    busiest = (trips.filter(F.col("hour").isNotNull()).groupBy("hour")
               .agg(F.count(F.lit(1)).alias("n"))
               .agg(F.min_by("hour", F.struct(-F.col("n"), F.col("hour"))).alias("busiest_hour")))
    miles = F.coalesce(F.col("miles_sum"), F.lit(0)).cast("double")
    hours = round_half_up(F.coalesce(F.col("minutes_sum"), F.lit(0.0)) / 60.0, 1)
    return (totals.crossJoin(busiest)
            .select(
                "total_trips",
                F.coalesce(round_half_up("avg_duration_raw", 1), F.lit(0.0)).alias("avg_duration"),
                F.coalesce(F.col("busiest_hour"), F.lit(0)).cast("int").alias("busiest_hour"),
                miles.alias("total_miles"),
                F.coalesce(F.col("miles_sum"), F.lit(0)).cast("decimal(38,12)").alias("miles_sum_exact"),
                hours.alias("total_hours"))
            .select(
                "total_trips", "avg_duration", "busiest_hour", "total_miles", "total_hours",
                F.when(F.col("total_hours") > 0,
                       round_half_up(F.col("total_miles") / F.col("total_hours"), 1))
                .otherwise(F.lit(0.0)).alias("avg_speed"),
                F.round(F.col("miles_sum_exact") / 25 * Decimal("3.50"), 2).cast("double")
                .alias("fuel_cost"),
                F.round(F.col("miles_sum_exact") * Decimal("0.67"), 2).cast("double")
                .alias("tax_deduction")))


def distinct_values(trips: DataFrame, columns=("purpose", "category", "start_loc")) -> DataFrame:
    """(column_name, value) for each distinct non-null value of the filter columns."""
    stacked = trips.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns
    ])).alias("kv")).select("kv.column_name", "kv.value")
    return (stacked.filter(F.col("value").isNotNull()).distinct()
            .orderBy("column_name", "value"))


def demand_heatmap(fares: DataFrame) -> DataFrame:
    """Fare rows on the full 7 x 24 weekday-by-hour grid, zero filled."""
    spark = fares.sparkSession
    grid = spark.range(7 * 24).select((F.col("id") / 24).cast("int").alias("weekday"),
                                      (F.col("id") % 24).cast("int").alias("hour"))
    counts = fares.groupBy("weekday", "hour").agg(F.count(F.lit(1)).alias("trips"))
    return (F.broadcast(grid).join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def calendar_heatmap(trips: DataFrame) -> DataFrame:
    """Trips per weekday name and Monday-first week, years merged, zero filled.

    Both axes are small (at most 7 names and 54 weeks), so the zero-fill grid is
    the cross product of two tiny aggregates.
    """
    counted = (trips.filter(F.col("start_ts").isNotNull())
               .groupBy(day_name("start_ts").alias("day_name"),
                        monday_week_of_year("start_ts").alias("week"))
               .agg(F.count(F.lit(1)).alias("trips")))
    names = counted.select("day_name").distinct()
    weeks = counted.select("week").distinct()
    grid = names.crossJoin(weeks)
    return (grid.join(counted, ["day_name", "week"], "left")
            .select("day_name", "week", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def surge_intensity(trips: DataFrame) -> DataFrame:
    """Sample deviation of miles per (weekday, hour) cell; 0 below two values."""
    return (trips.filter(F.col("start_ts").isNotNull())
            .groupBy("weekday", "hour")
            .agg(F.count("miles").alias("n"), F.stddev_samp("miles").alias("sd"))
            .select("weekday", "hour",
                    F.when(F.col("n") >= 2, F.col("sd")).otherwise(F.lit(0.0)).alias("miles_std")))


def purpose_hour_matrix(trips: DataFrame) -> DataFrame:
    """Trips per (hour, purpose) over the observed hours and purposes, zero filled, long form."""
    base = trips.filter(F.col("start_ts").isNotNull() & F.col("purpose").isNotNull())
    counts = base.groupBy("hour", "purpose").agg(F.count(F.lit(1)).alias("trips"))
    hours = counts.select("hour").distinct()
    purposes = trips.filter(F.col("purpose").isNotNull()).select("purpose").distinct()
    return (hours.crossJoin(purposes).join(counts, ["hour", "purpose"], "left")
            .select("hour", "purpose", F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips")))


def demand_cells(valid: DataFrame) -> DataFrame:
    """Valid trips per (hour, weekday, month) with mean miles and duration."""
    return (valid.groupBy("hour", "weekday", "month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg("miles").alias("avg_miles"),
                 F.avg("duration_min").alias("avg_duration")))


def hotspots(valid: DataFrame) -> DataFrame:
    """Most frequent start place per (hour, weekday), smallest name on a tie.

    Two aggregations: counts per (hour, weekday, place), then an arg-max per
    cell. No window and no per-cell row buffering; a hot place is absorbed by
    the map-side partial count.
    """
    counts = (valid.filter(F.col("start_loc").isNotNull())
              .groupBy("hour", "weekday", "start_loc").agg(F.count(F.lit(1)).alias("n")))
    best = F.min_by(F.struct(F.col("start_loc"), F.col("n")),
                    F.struct(-F.col("n"), F.col("start_loc")))
    return (counts.groupBy("hour", "weekday").agg(best.alias("b"))
            .select("hour", "weekday", F.col("b.start_loc").alias("start_loc"),
                    F.col("b.n").alias("trips")))


def hotspot_lookup(requests: DataFrame, spots: DataFrame) -> DataFrame:
    """Answer (hour, weekday) requests from the hotspot table, falling back to the hour's best.

    The hotspot table has at most 168 rows, so both lookups are broadcast joins.
    """
    exact = spots.select("hour", "weekday", F.col("start_loc").alias("exact_loc"),
                         F.col("trips").alias("exact_trips"))
    by_hour = (spots.groupBy("hour")
               .agg(F.min_by(F.struct("start_loc", "trips"),
                             F.struct(-F.col("trips"), F.col("weekday"))).alias("b"))
               .select("hour", F.col("b.start_loc").alias("hour_loc"),
                       F.col("b.trips").alias("hour_trips")))
    r = requests.select("request_id", "hour", "weekday")
    joined = (r.join(F.broadcast(exact), ["hour", "weekday"], "left")
              .join(F.broadcast(by_hour), "hour", "left"))
    return joined.select(
        "request_id", "hour", "weekday",
        F.coalesce("exact_loc", "hour_loc", F.lit("Unknown")).alias("start_loc"),
        F.coalesce("exact_trips", "hour_trips", F.lit(0)).cast("bigint").alias("trips"),
        F.when(F.col("exact_loc").isNotNull(), "hour_weekday")
        .when(F.col("hour_loc").isNotNull(), "hour").otherwise("none").alias("match"))


def top_routes(trips: DataFrame, limit: int = 50) -> DataFrame:
    """The ``limit`` most frequent (start, stop) pairs, ranked, ties by names.

    The sort is a top-k (TakeOrderedAndProject) over aggregated pairs.
    """
    counts = (trips.filter(F.col("start_loc").isNotNull() & F.col("stop_loc").isNotNull())
              .groupBy("start_loc", "stop_loc").agg(F.count(F.lit(1)).alias("trips")))
    top = counts.orderBy(F.desc("trips"), "start_loc", "stop_loc").limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("trips"), "start_loc", "stop_loc"))
        .cast("int").alias("rank"),
        "start_loc", "stop_loc", "trips")
