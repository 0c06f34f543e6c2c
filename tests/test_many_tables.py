"""Cleaning many tables at once equals cleaning each on its own; filled positions and batch runs keep their rules."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from wayfare.operators.cleaning import auto_clean, quality_score
from wayfare.operators.columns import data_fields, role
from wayfare.operators.many_tables import clean_tables
from wayfare.plans import trip_sql
from wayfare.plans.cluster_jobs import place_positions
from wayfare.sources.tables import read_table
from wayfare.streaming.monitor import delivery_runs
from wayfare.testing.compare import compare, duckdb_result

# Made up for the test: columns of dates, numbers, padded words, mostly missing and always missing values.
KINDS = [lambda r: f"{r.randint(1, 28):02}/{r.randint(1, 12):02}/2025", lambda r: r.choice(["1,200.5", " 7 ", "3", "1e3", "x"]),
         lambda r: r.choice([" ab", "cd\n", "ef", "EF"]), lambda r: r.choice([None, None, None, "a"]), lambda r: None]


def _made_up(rnd: random.Random) -> list[tuple]:
    kinds = [rnd.choice(KINDS) for _ in range(rnd.randint(1, 5))]
    rows = [tuple(k(rnd) if rnd.random() < 0.8 else None for k in kinds) for _ in range(rnd.randint(1, 40))]
    return rows + rnd.sample(rows, min(3, len(rows)))


def test_tables_cleaned_together_equal_tables_cleaned_alone(spark):
    rnd = random.Random(4)
    made = {i: _made_up(rnd) for i in range(8)} | {8: [(None, None)], 9: []}
    cells = [(i, n, [(v, None) for v in row]) for i, rows in made.items() for n, row in enumerate(rows, 1)]
    tables = spark.createDataFrame([(i, len(rows), len(rows[0]) if rows else 2) for i, rows in made.items()],
                                   "table_id long, rows_in long, columns_in int")
    cleaned = clean_tables(tables, spark.createDataFrame(cells, "table_id long, row_no long, cells array<struct<text:string,number:double>>"))
    reports = {r["table_id"]: r for r in cleaned.reports.collect()}
    log = cleaned.log.orderBy("table_id", "seq").collect()
    for i, rows in made.items():
        got = reports[i]
        if not any(v is not None for row in rows for v in row):
            assert got["rows_out"] == got["columns_out"] == got["missing_cells"] == got["quality_score"] == 0
            continue
        names = [f"c{k}" for k in range(1, len(rows[0]) + 1)]
        alone = auto_clean(spark.createDataFrame([(n, *row) for n, row in enumerate(rows, 1)],
                                                 "row_no long, " + ", ".join(f"{c} string" for c in names)))
        fields = data_fields(alone.table)
        assert (got["rows_out"], got["columns_out"]) == (alone.table.count(), len(fields))
        assert [got[f"{k}_columns"] for k in ("numeric", "date", "text")] == [
            sum(role(f.dataType) == k for f in fields) for k in ("numeric", "date", "text")]
        assert got["quality_score"] == quality_score(len(rows), len(names), alone.table).first()["score"]
        own = [(r["step"], r["column_no"] and "_".join(filter(None, [f"c{r['column_no']}", r["part"]])), r["affected"], r["fill_value"])
               for r in log if r["table_id"] == i]
        assert own == [tuple(r)[1:] for r in alone.log.orderBy("seq").collect()]


def test_runs_of_delivery_batches_hold_their_rows_and_mean_miles(spark, odd):
    feed = read_table(spark, odd, "trip_feed")
    found = delivery_runs(feed, "trips").groupBy("batch_id", "row_count").agg(
        F.max(F.when(F.col("column_name") == "miles", F.col("mean"))).alias("mean"))
    runs = {r["batch_id"]: r for r in found.collect()}
    rows = feed.toPandas().drop(columns="feed_id").replace([float("inf"), float("-inf")], float("nan"))
    for batch, own in rows.groupby("batch_id"):
        own = own.dropna(how="all", subset=own.columns.drop("batch_id")).drop_duplicates()
        missing = own["miles"].isna().sum()
        miles = own["miles"].fillna(own["miles"].median()) if 2 * missing < len(own) else own["miles"]
        assert runs[batch]["row_count"] == len(own)
        assert (runs[batch]["mean"] is None) if miles.isna().all() else abs(runs[batch]["mean"] - miles.mean()) < 1e-9


def test_positions_equal_their_statement(spark, odd, small, tmp_path):
    for i, tables in enumerate((odd, small)):
        got = place_positions(spark, tables, str(tmp_path / str(i))).select("trip_id", "lat", "lon", "source").toPandas()
        assert compare(got, duckdb_result(tables, trip_sql.TRIP_POSITIONS_SQL)) == []
