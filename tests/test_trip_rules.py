"""Parsing, validity, fare and calendar rules on small hand-made trips."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfare.operators import trip_stats as ts
from wayfare.operators import warehouse as wh
from wayfare.sources.tables import SCHEMAS
from wayfare.sources.trips import parse_trip_records, valid_trips


def trips_of(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["trip_records"])


def test_only_the_exact_stored_format_parses(spark):
    raw = trips_of(spark, [
        (1, "01-31-2025 23:59", "02-01-2025 00:10", "Business", "A", "B", 1.0, "Meal", None, None),
        (2, "02-30-2025 10:00", "1-3-2025 10:00", None, None, None, None, None, None, None),
        (3, "01-01-2025 24:00", "2025-01-03 10:00", None, None, None, None, None, None, None),
        (4, "TBD", "", None, None, None, None, None, None, None),
    ])
    got = {r["trip_id"]: r for r in parse_trip_records(raw).collect()}
    assert got[1]["start_ts"] == dt.datetime(2025, 1, 31, 23, 59)
    assert got[1]["duration_min"] == 11.0
    assert (got[1]["hour"], got[1]["weekday"], got[1]["month"], got[1]["day_of_month"]) == (23, 4, 1, 31)
    for i in (2, 3, 4):
        assert got[i]["start_ts"] is None and got[i]["end_ts"] is None
        assert got[i]["is_valid"] is False


@pytest.mark.parametrize("minutes,full,basic,chart", [
    (-1, False, True, True), (0, False, True, True), (299, True, True, True),
    (300, False, False, False)])
def test_validity_boundaries(spark, minutes, full, basic, chart):
    start = dt.datetime(2025, 3, 1, 10, 0)
    end = start + dt.timedelta(minutes=minutes)
    fmt = "%m-%d-%Y %H:%M"
    raw = trips_of(spark, [(1, start.strftime(fmt), end.strftime(fmt), "Business", "A", "B",
                            3.0, "Meal", None, None)])
    trips = parse_trip_records(raw)
    rules = {r["rule"] for r in ts.valid_trip_ids(raw, trips).collect()}
    assert ("full" in rules, "basic" in rules, "chart" in rules) == (full, basic, chart)
    assert "strict" in rules


def test_fares_round_half_up_per_trip(spark):
    raw = trips_of(spark, [
        (1, "03-03-2025 04:10", "03-03-2025 04:20", "Business", "A", "B", 1.1, None, None, None),
        (2, "03-03-2025 18:10", "03-03-2025 18:20", "Business", "A", "B", 0.0, None, None, None),
        (3, "03-03-2025 18:10", "03-03-2025 18:20", "Business", "A", "B", -2.0, None, None, None),
        (4, "03-03-2025 18:10", "03-03-2025 18:20", "Business", "A", "B", None, None, None, None),
    ])
    fares = {r["trip_id"]: r for r in wh.trip_fares(wh.priced_trips(parse_trip_records(raw))).collect()}
    assert fares[1]["fare"] == 4.43 and fares[1]["surge"] == 1.0
    assert fares[2]["fare"] == 4.75 and fares[2]["surge"] == 1.9
    assert fares[3]["fare"] == pytest.approx(-1.9)
    assert 4 not in fares


def test_monday_first_week_numbers(spark):
    from wayfare.functions.time import monday_week_of_year

    df = spark.createDataFrame([(dt.datetime(2023, 1, 1),), (dt.datetime(2024, 1, 1),),
                                (dt.datetime(2023, 1, 2),)], "t timestamp_ntz")
    weeks = [r[0] for r in df.select(monday_week_of_year("t")).collect()]
    assert weeks == [0, 1, 1]


def test_months_are_zero_filled(spark):
    raw = trips_of(spark, [(1, "03-03-2025 04:10", "03-03-2025 04:20", None, None, None, None,
                            None, None, None)])
    rows = ts.trips_by_month(parse_trip_records(raw)).orderBy("month").collect()
    assert [r["trips"] for r in rows] == [0, 0, 1] + [0] * 9
    assert rows[11]["month_name"] == "December"


def test_hotspot_ties_take_the_smallest_place_and_lookup_falls_back(spark):
    rows = []
    for i, place in enumerate(["B", "A", "B", "A", "C"]):
        rows.append((i, "03-03-2025 08:00", "03-03-2025 08:20", "Business", place, "X", 2.0,
                     None, None, None))
    trips = parse_trip_records(trips_of(spark, rows))
    spots = ts.hotspots(trips.filter("is_valid")).collect()
    assert [(r["start_loc"], r["trips"]) for r in spots] == [("A", 2)]
    req = spark.createDataFrame([(1, 8, 0), (2, 8, 3), (3, 9, 0), (4, None, 0)],
                                "request_id bigint, hour int, weekday int")
    got = {r["request_id"]: (r["start_loc"], r["match"]) for r in
           ts.hotspot_lookup(req, ts.hotspots(trips.filter("is_valid"))).collect()}
    assert got == {1: ("A", "hour_weekday"), 2: ("A", "hour"), 3: ("Unknown", "none"),
                   4: ("Unknown", "none")}


def test_valid_trips_parses_each_time_once_to_filter(spark):
    """Minutes from no time at all to five hours; the filter must not repeat the costly parse."""
    ends = ["01-05-2025 10:00", "01-05-2025 10:01", "01-05-2025 14:59", "01-05-2025 15:00", "01-05-2025 09:59", None]
    raw = trips_of(spark, [(i, "01-05-2025 10:00", end, "Business", "A", "B", 1.0, "Meal", None, None) for i, end in enumerate(ends)])
    valid = valid_trips(parse_trip_records(raw))
    assert sorted(r["trip_id"] for r in valid.select("trip_id").collect()) == [1, 2]
    plan = valid.select("trip_id")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("RLIKE") == 2
