"""Matching an expense report to the trips that it names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.time import trim_space

AMOUNT_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def match_expenses(expenses: DataFrame, trips: DataFrame) -> DataFrame:
    """Each expense with its trip's ``trip_id, purpose, fare``, its amount, and why it doesn't match.

    ``reason`` is null for a match, or the first failing check: ``no_ref``,
    ``unknown_trip``, ``bad_amount``. Only rows with a usable reference are joined,
    so the many without one don't meet in one task.
    """
    ref, amount = trim_space("trip_ref"), F.replace(trim_space("amount"), F.lit(","), F.lit(""))
    rows = expenses.select(
        "row_no", F.when(ref.rlike(r"^[0-9]+\z"), ref).alias("ref"),
        F.when(amount.rlike(AMOUNT_TEXT), amount.try_cast("decimal(28,8)")).alias("amount"))
    known = trips.select("trip_id", "purpose", "fare").dropDuplicates(["trip_id"])
    joined = (rows.filter("ref IS NOT NULL").withColumn("trip_id", F.col("ref").try_cast("bigint"))
              .join(known.withColumn("known", F.lit(True)), "trip_id", "left"))
    joined = joined.withColumn("reason", F.when(F.col("known").isNull(), "unknown_trip")
                               .when(F.col("amount").isNull(), "bad_amount"))
    unnamed = rows.filter("ref IS NULL").withColumn("reason", F.lit("no_ref"))
    return joined.drop("known").unionByName(unnamed, allowMissingColumns=True)


def spending_by_purpose(matched: DataFrame) -> DataFrame:
    """Trips, expenses, spending and fare revenue per trip purpose; each trip's fare counts once."""
    per_trip = (matched.filter("reason IS NULL").groupBy("trip_id", "purpose", "fare")
                .agg(F.count(F.lit(1)).alias("expenses"), F.sum("amount").alias("spent")))
    sums = per_trip.groupBy("purpose").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("expenses").alias("expenses"), F.sum("spent").alias("spent"),
        F.coalesce(F.sum("fare"), F.lit(0)).alias("revenue"))
    money = lambda c, name: F.round(c, 2).cast("double").alias(name)
    return sums.select("purpose", "trips", "expenses", money(F.col("spent"), "spent"), money(F.col("revenue"), "revenue"),
                       money(F.col("revenue") - F.col("spent"), "net"))
