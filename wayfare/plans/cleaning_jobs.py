"""Cleaning jobs over uploaded tables (the expense sheet and the fleet log)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.functions.money import estimate_fare
from wayfare.operators import cleaning as cl
from wayfare.operators.columns import data_fields, q, role
from wayfare.operators.expenses import match_expenses, spending_by_purpose
from wayfare.operators.many_tables import clean_tables
from wayfare.session import new_work_dir
from wayfare.sources.tables import read_table
from wayfare.sources.trips import parse_trip_records
from wayfare.sources.upload_fields import header_widths, upload_fields
from wayfare.sources.uploads import DELIMITERS, NA_TOKENS
from wayfare.storage import input_fingerprint, write_once

EXPENSES = "expense_sheet"
FLEET = "fleet_daily"


def _without_empty_and_repeats(df: DataFrame) -> DataFrame:
    _, kept, empty_cols = cl.empty_items(df)
    return cl.drop_duplicate_rows(kept.drop(*empty_cols))


def scan_csv_tolerant_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of every acceptable line of the uploaded files."""
    return upload_fields(read_table(spark, tables_dir, "upload_files"), DELIMITERS, NA_TOKENS)


def upload_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and score every uploaded file as a table of its own; the cleaned cells and the logs are written."""
    files = read_table(spark, tables_dir, "upload_files")
    out_dir, version = out_dir or new_work_dir(spark, "upload_reports"), input_fingerprint(files)
    fields = spark.read.parquet(write_once(upload_fields(files, DELIMITERS, NA_TOKENS), out_dir, "fields", version))
    in_order = F.array_sort(F.collect_list(F.struct("column_no", "value")))
    rows = fields.groupBy(F.col("upload_id").alias("table_id"), "row_no").agg(F.transform(
        in_order, lambda c: F.struct(c["value"].alias("text"), F.lit(None).cast("double").alias("number"))).alias("cells"))
    named = header_widths(files, DELIMITERS).select("upload_id", "file_name", "columns_in")
    records = fields.filter("column_no = 1").groupBy("upload_id").agg(F.count(F.lit(1)).alias("rows_in"))
    tables = named.join(records, "upload_id", "left").fillna(0, ["rows_in"]).withColumnRenamed("upload_id", "table_id").checkpoint()
    cleaned = clean_tables(tables, rows)
    write_once(cleaned.cells, out_dir, "cells", version)
    write_once(cleaned.log, out_dir, "log", version)
    whole = ["columns_in", "columns_out", "numeric_columns", "date_columns", "text_columns", "quality_score"]
    return cleaned.reports.withColumns({c: F.col(c).cast("int") for c in whole}).select(
        F.col("table_id").alias("upload_id"), "file_name", "rows_in", "columns_in", "rows_out", *whole[1:-1],
        "missing_cells", "duplicate_rows", "quality_score")


def drop_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.drop_empty(read_table(spark, tables_dir, EXPENSES))


def drop_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, kept, empty_cols = cl.empty_items(read_table(spark, tables_dir, EXPENSES))
    return cl.duplicate_rows(kept.drop(*empty_cols))


def infer_column_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cl.infer_column_types(_without_empty_and_repeats(read_table(spark, tables_dir, EXPENSES)))


def date_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = _without_empty_and_repeats(read_table(spark, tables_dir, EXPENSES))
    types = cl.infer_column_types(base).collect()
    converted = cl.convert_types(base, types)
    dates = [r["column_name"] for r in types if r["inferred"] == "timestamp"]
    return cl.date_features_long(converted, dates)


def impute_fill_values(spark: SparkSession, tables_dir: str, table: str = EXPENSES) -> DataFrame:
    base = _without_empty_and_repeats(read_table(spark, tables_dir, table))
    types = cl.infer_column_types(base).collect()
    converted = cl.convert_types(base, types)
    dates = [r["column_name"] for r in types if r["inferred"] == "timestamp"]
    return cl.fill_values(cl.add_date_features(converted, dates))


def clean_table(spark: SparkSession, tables_dir: str, table: str,
                out_dir: str | None = None) -> tuple[cl.CleaningResult, DataFrame, DataFrame]:
    """Clean ``table``; write the cleaned table and the log once; return them as stored."""
    raw = read_table(spark, tables_dir, table)
    result = cl.auto_clean(raw)
    out_dir = out_dir or new_work_dir(spark, f"clean_{table}")
    version = input_fingerprint(raw)
    table_path = write_once(result.table, out_dir, f"{table}_clean", version)
    log_path = write_once(result.log, out_dir, f"{table}_clean_log", version)
    return result, spark.read.parquet(table_path), spark.read.parquet(log_path)


def auto_clean(spark: SparkSession, tables_dir: str, table: str = EXPENSES) -> DataFrame:
    _, _, log = clean_table(spark, tables_dir, table)
    return log.orderBy("seq")


def quality_score(spark: SparkSession, tables_dir: str, table: str = FLEET) -> DataFrame:
    raw = read_table(spark, tables_dir, table)
    _, cleaned, _ = clean_table(spark, tables_dir, table)
    return cl.quality_score(raw.count(), len(data_fields(raw)), cleaned)


def cleaned_rows(spark: SparkSession, tables_dir: str, table: str = EXPENSES, out_dir: str | None = None,
                 preview_rows: int = 10) -> DataFrame:
    """The cleaned upload, a row per cell with its final type and value; its first rows are written as a preview."""
    out_dir = out_dir or new_work_dir(spark, f"clean_{table}")
    _, cleaned, _ = clean_table(spark, tables_dir, table, out_dir)
    write_once(cleaned.orderBy("row_no").limit(preview_rows), out_dir, f"{table}_preview",
               input_fingerprint(read_table(spark, tables_dir, table)))
    kinds = {"date": "timestamp", "numeric": "number"}

    def cell(name: str, dtype) -> Column:
        kind = kinds.get(role(dtype), "text")
        value = lambda own, to: (q(name) if kind == own else F.lit(None)).cast(to)
        return F.struct(F.lit(name).alias("column_name"), F.lit(kind).alias("kind"),
                        value("text", "string").alias("text_value"), value("number", "double").alias("number_value"),
                        value("timestamp", "timestamp_ntz").alias("time_value"))

    return cleaned.select("row_no", F.inline(F.array(*[cell(f.name, f.dataType) for f in data_fields(cleaned)])))


def trip_expenses(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Spending against fare revenue per trip purpose; expenses without a trip are written with the reason."""
    raw = read_table(spark, tables_dir, EXPENSES)
    records = read_table(spark, tables_dir, "trip_records")
    trips = parse_trip_records(records).select("trip_id", "purpose", F.when(
        F.col("miles").isNotNull() & F.col("start_ts").isNotNull(), estimate_fare("miles", "hour")).alias("fare"))
    expenses = _without_empty_and_repeats(raw)
    missing = [c for c in ("trip_ref", "amount") if c not in expenses.columns]
    matched = match_expenses(expenses.withColumns({c: F.lit(None).cast("string") for c in missing}), trips)
    out_dir, version = out_dir or new_work_dir(spark, "trip_expenses"), input_fingerprint(raw, input_fingerprint(records))
    stored = spark.read.parquet(write_once(matched, out_dir, "expenses", version))
    write_once(stored.filter("reason IS NOT NULL").select("row_no", "reason"), out_dir, "quarantined", version)
    return spending_by_purpose(stored)
