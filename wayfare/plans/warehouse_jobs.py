"""Fare warehouse jobs: fares, revenue tables, star schema, audit and pricing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.operators import pricing
from wayfare.operators import trip_stats as ts
from wayfare.operators import warehouse as wh
from wayfare.session import new_work_dir
from wayfare.sources.tables import read_table
from wayfare.sources.trips import load_trips, parse_trip_records
from wayfare.storage import input_fingerprint, write_once


def _priced(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.priced_trips(load_trips(spark, tables_dir))


def trip_fares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.trip_fares(_priced(spark, tables_dir))


def revenue_by_city(spark: SparkSession, tables_dir: str, limit: int | None = None) -> DataFrame:
    return wh.revenue_by_city(_priced(spark, tables_dir), limit)


def surge_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.surge_trends(_priced(spark, tables_dir))


def peak_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.peak_hours(_priced(spark, tables_dir))


def demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ts.demand_heatmap(_priced(spark, tables_dir))


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.revenue_rollup(_priced(spark, tables_dir))


def revenue_leakage(spark: SparkSession, tables_dir: str, bins: int = 20) -> DataFrame:
    return wh.revenue_leakage(load_trips(spark, tables_dir), bins)


def star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the fare fact and time dimension; return the purpose dimension."""
    raw = read_table(spark, tables_dir, "trip_records")
    priced = wh.priced_trips(parse_trip_records(raw))
    purposes = wh.purpose_dimension(priced)
    out_dir = out_dir or new_work_dir(spark, "star_schema")
    version = input_fingerprint(raw)
    dim_path = write_once(purposes, out_dir, "dim_purpose", version)
    stored = spark.read.parquet(dim_path)
    write_once(wh.fare_fact(priced, stored), out_dir, "fact_fares", version)
    write_once(wh.time_dimension(priced), out_dir, "dim_time", version)
    return stored


def warehouse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "trip_records")
    return wh.warehouse_audit(raw, wh.priced_trips(parse_trip_records(raw)))


def warehouse_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the fare warehouse and return its KPI row.

    The fare table is written once and every warehouse table is derived from
    the written copy, so the trip text is parsed and priced a single time.
    """
    raw = read_table(spark, tables_dir, "trip_records")
    out_dir = out_dir or new_work_dir(spark, "warehouse")
    version = input_fingerprint(raw)
    fares_path = write_once(wh.priced_trips(parse_trip_records(raw)), out_dir, "fares", version)
    priced = spark.read.parquet(fares_path)
    tables = {
        "revenue_by_city": wh.revenue_by_city(priced),
        "surge_trends": wh.surge_trends(priced),
        "peak_hours": wh.peak_hours(priced),
        "demand_heatmap": ts.demand_heatmap(priced),
        "revenue_rollup": wh.revenue_rollup(priced),
        "warehouse_audit": wh.warehouse_audit(raw, priced),
    }
    for name, df in tables.items():
        write_once(df, out_dir, name, version)
    purposes_path = write_once(wh.purpose_dimension(priced), out_dir, "dim_purpose", version)
    write_once(wh.fare_fact(priced, spark.read.parquet(purposes_path)), out_dir, "fact_fares", version)
    write_once(wh.time_dimension(priced), out_dir, "dim_time", version)
    kpis_path = write_once(wh.warehouse_kpis(priced), out_dir, "warehouse_kpis", version)
    return spark.read.parquet(kpis_path)


def price_what_if(spark: SparkSession, tables_dir: str, elasticity: float = -1.2) -> DataFrame:
    return pricing.price_what_if(read_table(spark, tables_dir, "trip_records"),
                                 elasticity=elasticity)


def best_price(spark: SparkSession, tables_dir: str, elasticity: float = -1.2) -> DataFrame:
    return pricing.best_price(price_what_if(spark, tables_dir, elasticity))


def leakage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wh.leakage_report(load_trips(spark, tables_dir))
