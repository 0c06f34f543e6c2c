"""One trip table out of several sources, and a start position for every trip."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.functions.time import trim_space
from wayfare.operators.columns import number

TRIP_TIMES = ["start_ts", "end_ts"]
TRIP_TEXTS = ["category", "start_loc", "stop_loc", "purpose"]


def same_text(name: str) -> Column:
    """What texts are compared by: no outer white space, and lower case."""
    return F.lower(trim_space(name))


def merge_trips(sources: list[tuple[str, str, DataFrame]]) -> DataFrame:
    """Every trip once, from (source name, id column, trips) in order of preference.

    Rows are the same trip if times, miles and texts agree; null agrees with null only, and NaN
    miles count as null. The row of the first source with the smallest id stays, and ``copies``
    counts all rows of the trip. Copies are counted before the shuffle, so a trip that many rows repeat is no hot key.
    """
    rows = reduce(DataFrame.unionByName, [
        trips.select(F.lit(place).alias("place"), F.lit(name).alias("source"), F.col(own_id).cast("bigint").alias("source_id"),
                     *TRIP_TIMES, number("miles").alias("miles"), *[trim_space(c).alias(c) for c in TRIP_TEXTS])
        for place, (name, own_id, trips) in enumerate(sources)])
    kept = F.min(F.struct("place", "source_id", "source", *TRIP_TEXTS)).alias("kept")
    return (rows.groupBy(*TRIP_TIMES, "miles", *[F.lower(c).alias(f"same_{c}") for c in TRIP_TEXTS])
            .agg(kept, F.count(F.lit(1)).alias("copies"))
            .select("kept.source", "kept.source_id", "copies", *TRIP_TIMES, "kept.category", "kept.start_loc",
                    "kept.stop_loc", "miles", "kept.purpose"))


def finite(name: str) -> Column:
    """True for a number that is neither missing nor infinite."""
    return F.coalesce(F.abs(number(name)) < float("inf"), F.lit(False))


def known_positions(trips: DataFrame) -> DataFrame:
    """(place, lat, lon) of the trips that have both a start place and a complete position."""
    return (trips.filter(finite("lat") & finite("lon") & F.col("start_loc").isNotNull())
            .select(same_text("start_loc").alias("place"), "lat", "lon"))


def fill_positions(trips: DataFrame, places: DataFrame) -> DataFrame:
    """The trips with ``lat`` and ``lon`` of their place where their own position is incomplete.

    ``places`` holds (place, place_lat, place_lon). ``source`` says where a position comes from: 'gps', 'place' or 'none'.
    """
    own = finite("lat") & finite("lon")
    joined = trips.withColumn("place", same_text("start_loc")).join(places, "place", "left")
    source = F.when(own, "gps").when(F.col("place_lat").isNotNull(), "place").otherwise("none")
    return joined.select(*[c for c in trips.columns if c not in ("lat", "lon")],
                         F.when(own, F.col("lat")).otherwise(F.col("place_lat")).alias("lat"),
                         F.when(own, F.col("lon")).otherwise(F.col("place_lon")).alias("lon"), source.alias("source"))
