"""Cleaning steps on a made-up dirty table."""

from __future__ import annotations

import pytest

from wayfare.operators import cleaning as cl

# Made-up upload rows: an empty row, an empty column, repeats, padded text, numbers with commas.
ROWS = [
    (1, "01/02/2025", "1,234", " Fuel ", None),
    (2, "13/02/2025", "12.5", "Fuel", None),
    (3, None, None, None, None),
    (4, "01/02/2025", "1,234", " Fuel ", None),
    (5, "oops", "x", "Toll\t", None),
    (6, "20/02/2025", None, None, None),
    (7, "21/02/2025", "7", "Fuel", None),
]
SCHEMA = "row_no bigint, day string, amount string, kind string, unused string"


@pytest.fixture
def dirty(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_empty_rows_and_columns(dirty):
    got = sorted((r["kind"], r["row_no"], r["column_name"]) for r in cl.drop_empty(dirty).collect())
    assert got == [("column", None, "unused"), ("row", 3, None)]


def test_duplicates_keep_the_first_copy(dirty):
    _, kept, empty = cl.empty_items(dirty)
    got = [(r["row_no"], r["kept_row_no"]) for r in cl.duplicate_rows(kept.drop(*empty)).collect()]
    assert got == [(4, 1)]


def test_type_votes_and_day_first_dates(dirty):
    base = cl.drop_duplicate_rows(cl.empty_items(dirty)[1].drop("unused"))
    got = {r["column_name"]: r for r in cl.infer_column_types(base).collect()}
    assert got["day"]["inferred"] == "timestamp" and got["day"]["date_format"] == "dd/MM/yyyy"
    assert got["day"]["nulled"] == 1
    assert got["amount"]["inferred"] == "double" and got["amount"]["nulled"] == 1
    assert got["kind"]["inferred"] == "text"


def test_exactly_half_parseable_stays_text(spark):
    df = spark.createDataFrame([(1, "1"), (2, "2"), (3, "a"), (4, "b")], "row_no bigint, v string")
    assert cl.infer_column_types(df).first()["inferred"] == "text"


def test_auto_clean_log_and_trimmed_values(dirty):
    result = cl.auto_clean(dirty)
    steps = [(r["step"], r["column_name"]) for r in result.log.orderBy("seq").collect()]
    assert steps[:3] == [("drop_empty_rows", None), ("drop_empty_column", "unused"),
                         ("drop_duplicates", None)]
    assert ("to_timestamp", "day") in steps and ("to_double", "amount") in steps
    kinds = {r["kind"] for r in result.table.collect()}
    assert kinds == {"Fuel", "Toll"}
    assert result.table.filter("kind IS NULL").count() == 0


def test_quality_score_penalties(spark):
    df = spark.createDataFrame([(i, float(i % 3), "a" if i % 2 else None) for i in range(10)],
                               "row_no bigint, x double, t string")
    got = cl.quality_score(10, 2, df).first()
    assert got["missing_penalty"] == pytest.approx(min(30.0, 200.0 * 5 / 20))
    assert got["score"] == int(100 - got["missing_penalty"] - got["duplicate_penalty"]
                               - got["skew_penalty"])
