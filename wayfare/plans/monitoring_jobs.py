"""Monitoring jobs: run history, change and drift checks, alerts, anomalies and auto-analysis."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.models import anomalies as anom
from wayfare.models.isolation_forest import IsolationForestModel, load_model, save_model
from wayfare.models.leaderboard import feature_importance, model_leaderboard
from wayfare.operators import monitor as mon
from wayfare.operators import pricing
from wayfare.operators import profiling as prof
from wayfare.operators import stats
from wayfare.operators.cleaning import auto_clean as clean
from wayfare.operators.cleaning import quality_score
from wayfare.operators.columns import columns_of_role, data_fields, q
from wayfare.session import new_work_dir, shared_root
from wayfare.sources.tables import SCHEMAS, read_table
from wayfare.sources.trips import load_trips, valid_trips
from wayfare.storage import input_fingerprint, path_exists, write_once

SNAPSHOTS = "run_snapshots"


def recorded_runs(spark: SparkSession, tables_dir: str, history_dir: str | None = None) -> DataFrame:
    """The given snapshots and the runs recorded in ``history_dir``, by :func:`auto_analyze` or by the batch monitor."""
    snaps = read_table(spark, tables_dir, SNAPSHOTS)
    if history_dir and path_exists(spark, history_dir):
        return snaps.unionByName(spark.read.schema(SCHEMAS[SNAPSHOTS]).option("recursiveFileLookup", "true").parquet(history_dir))
    return snaps


def run_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                history_dir: str | None = None) -> DataFrame:
    """Number the runs per dataset; write the full history and the kept (newest 50) history."""
    snaps = recorded_runs(spark, tables_dir, history_dir)
    history = mon.run_history(snaps)
    out_dir = out_dir or new_work_dir(spark, "run_history")
    version = input_fingerprint(snaps)
    path = write_once(history, out_dir, "run_history", version)
    stored = spark.read.parquet(path)
    write_once(stored.filter("retained"), out_dir, "run_history_kept", version)
    return stored


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mon.snapshot_changes(mon.run_history(read_table(spark, tables_dir, SNAPSHOTS)))


def mean_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = read_table(spark, tables_dir, SNAPSHOTS)
    return mon.mean_drift(snaps, mon.run_history(snaps))


def alerts(spark: SparkSession, tables_dir: str, anomaly_pct: float = 6.0) -> DataFrame:
    return mon.trip_alerts(read_table(spark, tables_dir, "trip_records"),
                           read_table(spark, tables_dir, SNAPSHOTS), anomaly_pct)


def recommended_actions(spark: SparkSession, tables_dir: str, anomaly_pct: float = 4.0,
                        top_feature: str | None = "miles") -> DataFrame:
    """Actions from the expense sheet's quality, the given anomaly share and feature, and pricing."""
    raw = read_table(spark, tables_dir, "expense_sheet")
    cleaned = clean(raw).table
    score = quality_score(raw.count(), len(data_fields(raw)), cleaned).first()["score"]
    best = pricing.best_price(pricing.price_what_if(read_table(spark, tables_dir, "trip_records")))
    return mon.recommended_actions(spark, score, anomaly_pct, top_feature,
                                   best.filter(F.col("segment") == "ALL"))


def stored_preset(spark: SparkSession, tables_dir: str, name: str,
                  model_dir: str | None = None) -> IsolationForestModel:
    """The anomaly model of a preset for these trips; trained and stored first when missing."""
    folder = f"{model_dir or shared_root(spark) + '/wayfare/models/anomalies'}/{name}"
    version = input_fingerprint(read_table(spark, tables_dir, "trip_records"))
    model = load_model(spark, folder, version)
    if model is None:
        save_model(anom.fit_preset(load_trips(spark, tables_dir), anom.PRESETS[name]), spark, folder, version)
        model = load_model(spark, folder, version)
    return model


def trip_anomalies(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Every trip's anomaly score and flag under each preset; the models are stored."""
    trips = load_trips(spark, tables_dir)
    return reduce(DataFrame.unionByName, [
        anom.flag_trips(trips, preset, stored_preset(spark, tables_dir, name, model_dir))
        for name, preset in anom.PRESETS.items()])


def anomaly_rate(spark: SparkSession, tables_dir: str, table: str = "fleet_daily") -> DataFrame:
    return anom.anomaly_rate(clean(read_table(spark, tables_dir, table)).table)


def anomalous_trips(spark: SparkSession, tables_dir: str, limit: int = 20,
                    model_dir: str | None = None) -> DataFrame:
    """The first ``limit`` trips (by trip_id) flagged by the stored basic anomaly model.

    It is the model that :func:`trip_anomalies` stores, trained only when missing.
    """
    model = stored_preset(spark, tables_dir, "basic", model_dir)
    trips = load_trips(spark, tables_dir)
    rows = trips.filter(F.col("miles").isNotNull() & F.col("duration_min").isNotNull()).select(
        "trip_id", "start_ts", "start_loc", "miles", "duration_min")
    return (model.flag(rows).filter("is_anomaly").orderBy("trip_id").limit(limit)
            .select("trip_id", "start_ts", "start_loc", "miles", "duration_min", "score"))


# Row-order columns of the analysed tables: file position, not data.
ORDER_COLUMNS = ("row_no", "trip_id")


def analyze_table(spark: SparkSession, raw: DataFrame, dataset: str, snapshots: DataFrame,
                  out_dir: str, history_dir: str) -> DataFrame:
    """Clean, profile, score, compare with the last run, flag anomalies, alert and record the run.

    The cleaned table is written once and every profile section is computed
    from the written copy. Each call appends one run to ``history_dir``, under the
    next free run id of ``snapshots``. Returns the one-row summary.
    """
    order_col = next((c for c in ORDER_COLUMNS if c in raw.columns), None)
    exclude = ORDER_COLUMNS
    version = input_fingerprint(raw, dataset)
    result = clean(raw, exclude=exclude, order_col=order_col or "row_no")
    table_path = write_once(result.table, out_dir, "cleaned", version)
    write_once(result.log, out_dir, "cleaning_log", version)
    cleaned = spark.read.parquet(table_path)
    rows_in, cols_in = raw.count(), len(data_fields(raw, exclude))
    rows_out, cols_out = cleaned.count(), len(data_fields(cleaned, exclude))
    score = quality_score(rows_in, cols_in, cleaned, exclude).first()["score"]
    sections = {
        "overview": prof.table_overview(cleaned, dataset, exclude),
        "missing": prof.missing_profile(cleaned, exclude),
        "numeric": prof.numeric_summary(cleaned, exclude=exclude),
        "correlations": prof.correlation_matrix(cleaned, exclude=exclude),
        "dictionary": prof.data_dictionary(cleaned, exclude),
        "tests": stats.welch_tests(cleaned, order_col=order_col or "row_no", exclude=exclude),
    }
    numeric = columns_of_role(cleaned, "numeric", exclude)
    if numeric and columns_of_role(cleaned, "date", exclude):
        sections["trends"] = stats.time_trend(cleaned, exclude=exclude)
    elif numeric and order_col:
        sections["trends"] = stats.index_trend(cleaned, order_col)
    for name, df in sections.items():
        write_once(df, out_dir, f"profile_{name}", version)
    rate = anom.anomaly_rate(cleaned, exclude=exclude).first()
    latest = mon.latest_run_value(snapshots, dataset).first()
    prev = latest["row_count"] if latest is not None else None
    change = (100.0 * (rows_out - prev) / prev) if prev else None
    actions = mon.recommended_actions(spark, score, rate["anomaly_pct"], None, None)
    write_once(actions, out_dir, "actions", version)
    means = cleaned.agg(*[F.avg(q(c)).alias(c) for c in numeric]).first().asDict() if numeric else {}
    last_means = mon.latest_run_means(snapshots, dataset)
    write_once(mon.table_alerts(spark, rate["anomaly_pct"], means, last_means), out_dir, "alerts",
               input_fingerprint(snapshots, version))
    run_id = (snapshots.agg(F.max("run_id")).first()[0] or 0) + 1
    run = (spark.createDataFrame([(dataset, run_id, rows_out, score, c, means.get(c)) for c in numeric or [None]],
                                 "dataset string, run_id bigint, row_count bigint, quality_score int, "
                                 "column_name string, mean double")
           .withColumn("run_ts", F.lit(datetime.now()).cast("timestamp_ntz")))
    (run.select("dataset", "run_id", "run_ts", "row_count", "quality_score", "column_name", "mean")
     .coalesce(1).write.mode("append").parquet(history_dir))
    return spark.createDataFrame(
        [(dataset, rows_in, cols_in, rows_out, cols_out, score, prev, change,
          float(rate["anomaly_pct"]))],
        "dataset string, rows_in bigint, columns_in int, rows_out bigint, columns_out int, "
        "quality_score int, previous_row_count bigint, row_change_pct double, anomaly_pct double")


# Tables analysed by the registered job, with the file names they were uploaded as.
ANALYSED_TABLES = [("expense_sheet", "expense_sheet.csv"), ("fleet_daily", "fleet_daily.csv"),
                   ("trip_records", "trip_records.csv")]


def auto_analyze(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                 history_dir: str | None = None) -> DataFrame:
    """Analyse each uploaded table and append its run to the history in ``history_dir``.

    Pass the same ``history_dir`` to later calls, and to :func:`run_history`, to
    compare runs with each other.
    """
    out_dir = out_dir or new_work_dir(spark, "analyze")
    history_dir = history_dir or f"{out_dir}/run_snapshots"
    return reduce(DataFrame.unionByName, [
        analyze_table(spark, read_table(spark, tables_dir, table), dataset,
                      recorded_runs(spark, tables_dir, history_dir), f"{out_dir}/{table}", history_dir)
        for table, dataset in ANALYSED_TABLES])


# What a trip's duration is predicted from when looking for the input that matters most.
ACTION_INPUTS = ["miles", "hour", "weekday", "month"]


def trip_actions(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The actions that the trip table's own quality, anomalies, best predictor and best price call for.

    These figures are written as ``findings``, ``leaderboard``, ``importances`` and ``best_price``.
    """
    raw = read_table(spark, tables_dir, "trip_records")
    out_dir, version = out_dir or new_work_dir(spark, "trip_actions"), input_fingerprint(raw)
    result = clean(raw, exclude=ORDER_COLUMNS, order_col="trip_id")
    cleaned = spark.read.parquet(write_once(result.table, out_dir, "cleaned", version))
    score = quality_score(raw.count(), len(data_fields(raw, ORDER_COLUMNS)), cleaned, ORDER_COLUMNS).first()["score"]
    anomaly_pct = anom.anomaly_rate(cleaned, exclude=ORDER_COLUMNS).first()["anomaly_pct"]
    write_once(spark.createDataFrame([(score, float(anomaly_pct))], "score int, anomaly_pct double"),
               out_dir, "findings", version)
    board = model_leaderboard(valid_trips(load_trips(spark, tables_dir)), [*ACTION_INPUTS, "duration_min"])
    write_once(board.table, out_dir, "leaderboard", version)
    importances = spark.read.parquet(write_once(feature_importance(board), out_dir, "importances", version))
    top = importances.filter("rank = 1").first()
    prices = spark.read.parquet(write_once(pricing.best_price(pricing.price_what_if(raw)), out_dir, "best_price", version))
    return mon.recommended_actions(spark, score, anomaly_pct, top and top["feature"],
                                   prices.filter("segment = 'ALL'")).drop("seq")
