"""Trip model jobs: training with holdout metrics, stored models, scoring and explanations."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.models import histogram_trees as ht
from wayfare.models import linear
from wayfare.models import trip_models as tm
from wayfare.models.store import ModelStore
from wayfare.operators import features as feat
from wayfare.operators import trip_stats as ts
from wayfare.operators.ordering import INDEX, with_global_index
from wayfare.session import new_work_dir, shared_root
from wayfare.sources.tables import read_table
from wayfare.sources.trips import load_trips, parse_trip_records, valid_trips
from wayfare.storage import input_fingerprint, write_once

DEFAULT_SIGMA = 3.6
CLASSIFIERS = {
    "category": ("category", tm.LABEL_FEATURES),
    "purpose": ("purpose", tm.LABEL_FEATURES),
    "destination": ("stop_loc", tm.DESTINATION_FEATURES),
}


@dataclass
class TripData:
    """Valid trips, their label codes, the folder of stored models, and those read from it so far."""
    spark: SparkSession
    trips: DataFrame
    codes: DataFrame
    store: ModelStore
    recipes: dict[str, tm.Recipe]
    loaded: dict = field(default_factory=dict)

    @property
    def valid(self) -> DataFrame:
        """The trips with all model inputs, which are derived anew rather than stored."""
        return tm.model_frame(self.trips)


def trip_data(spark: SparkSession, tables_dir: str | None, preset: str = "standard",
              store_dir: str | None = None, raw: DataFrame | None = None) -> TripData:
    """Valid trips with their label codes, written once to the folder of the models.

    The trips come from ``tables_dir`` or, when given, from the raw trip
    table ``raw`` (such as a stored table that received appended trips).
    """
    if raw is None:
        raw = read_table(spark, tables_dir, "trip_records")
    version = input_fingerprint(raw, preset, "trees in pieces")
    store_dir = store_dir or f"{shared_root(spark)}/wayfare/models/trips/v={version}"
    valid = valid_trips(parse_trip_records(raw)).select(
        "trip_id", "miles", "hour", "weekday", "month", "duration_min", "category", "purpose",
        "stop_loc", "start_loc")
    trips = spark.read.parquet(write_once(valid, store_dir, "trips", version))
    codes = feat.label_codes(trips).checkpoint(eager=True)
    coded = tm.attach_codes(tm.attach_codes(trips, codes, "category", "category_code"), codes, "purpose", "purpose_code")
    return TripData(spark, coded, codes, ModelStore(spark, store_dir), tm.RECIPES[preset])


def duration_split(data: TripData) -> DataFrame:
    return tm.model_frame(feat.holdout_split(data.trips, 0.2, 42, strata=None))


def classifier_split(data: TripData, kind: str) -> DataFrame:
    """All rows with the label; 20% test, stratified by the label."""
    label = CLASSIFIERS[kind][0]
    return tm.model_frame(feat.holdout_split(data.trips.filter(F.col(label).isNotNull()), 0.2, 42, strata=label))


def split_sizes(split: DataFrame) -> dict:
    """Rows of the training and the test part, as the metrics tables name them."""
    return split.agg(F.count_if(~F.col("is_test")).alias("n_train"),
                     F.count_if("is_test").alias("n_test")).first().asDict()


def fit_quality(predictions: DataFrame, actual: str) -> dict:
    """Holdout metrics of a regression."""
    m = linear.regression_metrics(predictions, actual, "predicted").first()
    return {name: m[name] for name in ("r2", "mae", "rmse")}


def label_quality(predictions: DataFrame) -> dict:
    """Holdout metrics of a classifier, from its actual and predicted labels."""
    m = linear.classification_metrics(predictions).filter(F.col("label") == "macro avg").first()
    return {"accuracy": m["accuracy"], "macro_f1": m["f1"]}


def demand_split(data: TripData) -> DataFrame:
    cells = ts.demand_cells(data.valid).withColumn(
        "cell_id", (F.col("hour") * 10000 + F.col("weekday") * 100 + F.col("month")).cast("long"))
    return feat.holdout_split(cells, 0.15, 42, id_col="cell_id", strata=None)


def _stored_trees(data: TripData, name: str, fit: tm.Fit) -> DataFrame:
    """Grow a model's trees and store them; returns the stored rows."""
    data.store.save_table(name, "trees", fit.rows, rows_per_file=1)
    return data.store.table(name, "trees")


def load_duration(data: TripData) -> tm.DurationModel:
    """The stored duration model, trained and stored first when missing."""
    s = data.store
    if "duration" in data.loaded:
        return data.loaded["duration"]
    if not s.has("duration"):
        split = duration_split(data)
        scaler, fit = tm.fit_duration(split.filter(~F.col("is_test")), data.recipes["duration"])
        model = tm.load_duration(scaler, _stored_trees(data, "duration", fit), fit.edges)
        test = model.predict_scaled(scaler.apply(split.filter("is_test")))
        s.save_meta("duration", {"scaler": scaler.to_json(), **fit.meta(), **split_sizes(split),
                                 **fit_quality(test, "duration_min")})
    else:
        meta = s.meta("duration")
        model = tm.load_duration(tm.Scaler.from_json(meta["scaler"]), s.table("duration", "trees"), meta["edges"])
    return data.loaded.setdefault("duration", model)


def load_demand(data: TripData) -> ht.Ensemble:
    """The stored demand model; trained first when missing, and stored with the hotspots."""
    s = data.store
    if "demand" in data.loaded:
        return data.loaded["demand"]
    if not s.has("demand"):
        split = demand_split(data).cache()
        fit = tm.fit_ensemble(tm.demand_frame(split.filter(~F.col("is_test"))), tm.DEMAND_FEATURES, "trips",
                              data.recipes["demand"])
        model = ht.load(_stored_trees(data, "demand", fit), tm.DEMAND_FEATURES, fit.edges, 1.0, False)
        whole = [F.col(c).cast("int").alias(c) for c in ("hour", "weekday")]
        s.save_table("demand", "hotspots", ts.hotspots(data.valid).select(*whole, "start_loc", "trips"))
        test = tm.demand_frame(split.filter("is_test")).withColumn("predicted", model.predict())
        s.save_meta("demand", {**fit.meta(), **split_sizes(split), **fit_quality(test, "trips")})
        split.unpersist()
    else:
        model = ht.load(s.table("demand", "trees"), tm.DEMAND_FEATURES, s.meta("demand")["edges"], 1.0, False)
    return data.loaded.setdefault("demand", model)


def load_classifier(data: TripData, kind: str) -> tm.LabelModel:
    """A stored classifier; trained first when missing, and stored with its codes and metrics."""
    label, features = CLASSIFIERS[kind]
    s = data.store
    if kind in data.loaded:
        return data.loaded[kind]
    if not s.has(kind):
        split = classifier_split(data, kind)
        train = split.filter(~F.col("is_test"))
        labels = tm.class_labels(train, label)
        fit = tm.fit_ensemble(train, features, label, data.recipes[kind], labels)
        model = tm.LabelModel(label, labels, ht.load(_stored_trees(data, kind, fit), features, fit.edges,
                                                     tm.BOOSTED_SHARE, True))
        if "category_code" in features:
            s.save_table(kind, "input_codes", data.codes.filter(F.col("column_name").isin("category", "purpose")))
        test = model.predict(split.filter("is_test"), "predicted").select(F.col(label).alias("actual"), "predicted")
        s.save_meta(kind, {"labels": labels, **fit.meta(), **split_sizes(split), **label_quality(test)})
    else:
        meta = s.meta(kind)
        model = tm.LabelModel(label, meta["labels"], ht.load(s.table(kind, "trees"), features, meta["edges"],
                                                             tm.BOOSTED_SHARE, True))
    return data.loaded.setdefault(kind, model)


def duration_model(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    """Holdout predictions of the stored duration model: (trip_id, actual, predicted)."""
    data = trip_data(spark, tables_dir, preset)
    model = load_duration(data)
    test = duration_split(data).filter("is_test")
    return model.predict_scaled(model.scaler.apply(test)).select(
        "trip_id", F.col("duration_min").alias("actual"), "predicted")


def demand_model(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    data = trip_data(spark, tables_dir, preset)
    model = load_demand(data)
    test = demand_split(data).filter("is_test")
    return tm.demand_frame(test).withColumn("predicted", model.predict()).select(
        *[F.col(c).cast("int").alias(c) for c in ("hour", "weekday", "month")], F.col("trips").alias("actual"), "predicted")


def _classifier_output(spark, tables_dir, kind, preset, with_prob=False) -> DataFrame:
    data = trip_data(spark, tables_dir, preset)
    model = load_classifier(data, kind)
    test = classifier_split(data, kind).filter("is_test AND category IS NOT NULL AND purpose IS NOT NULL")
    label = CLASSIFIERS[kind][0]
    out = model.predict(test, "predicted", "probability" if with_prob else None)
    cols = ["trip_id", F.col(label).alias("actual"), "predicted"]
    return out.select(*cols, *(["probability"] if with_prob else []))


def category_model(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    return _classifier_output(spark, tables_dir, "category", preset)


def purpose_model(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    return _classifier_output(spark, tables_dir, "purpose", preset, with_prob=True)


def destination_model(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    return _classifier_output(spark, tables_dir, "destination", preset)


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear.regression_metrics(duration_model(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear.classification_metrics(purpose_model(spark, tables_dir))


def train_trip_models(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    """Holdout metrics of all five trip models, one row per model; trains those that aren't stored.

    The metrics are also written as the table ``metrics`` beside the models.
    """
    data = trip_data(spark, tables_dir, preset)
    train_missing(data)
    rows = []
    for name in ("duration", "demand", *CLASSIFIERS):
        meta = data.store.meta(name)
        rows.append((name, "classification" if name in CLASSIFIERS else "regression",
                     *map(meta.get, ("n_train", "n_test", "r2", "mae", "rmse", "accuracy", "macro_f1"))))
    metrics = spark.createDataFrame(rows, "model string, task string, n_train bigint, n_test bigint, "
                                          "r2 double, mae double, rmse double, accuracy double, "
                                          "macro_f1 double")
    return spark.read.parquet(write_once(metrics, data.store.folder, "metrics", "all"))


def train_missing(data: TripData) -> None:
    """Train and store each trip model that isn't stored yet, all at the same time."""
    # The slowest comes first, so that it doesn't wait for the others' tasks.
    ht.together(data.spark, [*[partial(load_classifier, data, kind) for kind in reversed(CLASSIFIERS)],
                             partial(load_duration, data), partial(load_demand, data)])


def cross_validate(spark: SparkSession, tables_dir: str, folds: int = 5,
                   preset: str = "standard") -> DataFrame:
    """R2 of the duration model kind on each of five folds of its training part."""
    data = trip_data(spark, tables_dir, preset)
    train = duration_split(data).filter(~F.col("is_test")).select("trip_id", *tm.BASE_INPUTS, "duration_min")
    indexed = with_global_index(train.withColumn("_u", feat.split_hash("trip_id", 7)),
                                ["_u", "trip_id"])
    with_fold = indexed.withColumn("fold", (F.col(INDEX) % folds).cast("int")).drop(INDEX, "_u")

    def fold_quality(k: int) -> tuple:
        scaler, fit = tm.fit_duration(with_fold.filter(F.col("fold") != k), data.recipes["duration"])
        model = tm.load_duration(scaler, fit.rows, fit.edges)
        held = model.predict(with_fold.filter(F.col("fold") == k))
        m = linear.regression_metrics(held, "duration_min", "predicted").first()
        return k, m["n"], m["r2"]

    rows = ht.together(spark, [partial(fold_quality, k) for k in range(folds)])
    r2 = np.array([r[2] for r in rows], dtype=float)
    out = [(k, n, r, None, None) for k, n, r in rows]
    out.append((None, sum(r[1] for r in rows), None, float(r2.mean()), float(r2.std())))
    return spark.createDataFrame(out, "fold int, n bigint, r2 double, mean_r2 double, std_r2 double")


def baseline_benchmark(spark: SparkSession, tables_dir: str, alpha: float = 1.0,
                       preset: str = "standard") -> DataFrame:
    """Holdout R2 of the duration model against an exact ridge regression baseline."""
    data = trip_data(spark, tables_dir, preset)
    model = load_duration(data)
    split = model.scaler.apply(duration_split(data))
    inputs = tm.SCALED_INPUTS
    ridge = linear.fit_ridge(split.filter(~F.col("is_test")), inputs, "duration_min", alpha)
    test = split.filter("is_test")
    model_r2 = linear.regression_metrics(model.predict_scaled(test), "duration_min",
                                         "predicted").first()["r2"]
    base_r2 = linear.regression_metrics(ridge.predict(test, "predicted"), "duration_min",
                                        "predicted").first()["r2"]
    return spark.createDataFrame([(model_r2, base_r2, model_r2 - base_r2)],
                                 "model_r2 double, baseline_r2 double, gap double")


def counterfactual(spark: SparkSession, tables_dir: str, feature: str = "hour", value: float = 18,
                   preset: str = "standard") -> DataFrame:
    """Duration before and after overriding one input, with every derived input re-derived."""
    data = trip_data(spark, tables_dir, preset)
    model = load_duration(data)
    base = data.valid.select("trip_id", "miles", "hour", "weekday", "month")
    inputs = ["miles", "hour", "weekday", "month"]
    before = model.predict(base, "before").select("trip_id", *inputs, "before")
    j = model.predict(before.withColumn(feature, F.lit(float(value))), "after")
    delta = F.col("after") - F.col("before")
    return j.select("trip_id", "before", "after", delta.alias("delta"),
                    F.when(F.col("before") != 0, 100.0 * delta / F.col("before")).alias("pct_shift"))


def sensitivity(spark: SparkSession, tables_dir: str, factor: float = 1.1, top: int = 3,
                preset: str = "standard") -> DataFrame:
    """Per trip, the three scaled inputs whose 10% increase moves the prediction most."""
    data = trip_data(spark, tables_dir, preset)
    return largest_changes(load_duration(data), data.valid, factor, top)


def largest_changes(model: tm.DurationModel, trips: DataFrame, factor: float, top: int) -> DataFrame:
    """(trip_id, rank, feature, change, direction) for the ``top`` inputs by absolute change, ties by name."""
    moved = model.trees.alike_together(model.scaler.apply(trips)).select("trip_id", model.trees.changes(factor).alias("moved"))
    each = F.array(*[F.struct((-F.abs(F.col("moved")[i])).alias("order"), F.lit(name).alias("feature"),
                              F.col("moved")[i].alias("change")) for i, name in enumerate(tm.DURATION_FEATURES)])
    ranked = moved.select("trip_id", F.posexplode(F.slice(F.sort_array(each), 1, top)).alias("place", "of"))
    change = F.col("of.change")
    return ranked.select("trip_id", (F.col("place") + 1).cast("int").alias("rank"), "of.feature", change.alias("change"),
                         F.when(change > 0, "up").when(change < 0, "down").otherwise("none").alias("direction"))


def batch_predict(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    """Score fare requests with the stored trip models (trained when missing)."""
    return score_requests(trip_data(spark, tables_dir, preset), read_table(spark, tables_dir, "fare_requests"))


def score_requests(data: TripData, req: DataFrame) -> DataFrame:
    """The five predictions for each request; null for requests without usable distance or time."""
    ok = (F.col("miles").isNotNull() & F.col("hour").between(0, 23)
          & F.col("weekday").between(0, 6) & F.col("month").between(1, 12))
    good = req.filter(ok).select("request_id", "miles", "hour", "weekday", "month", "category",
                                 "purpose")
    framed = tm.attach_codes(tm.attach_codes(tm.model_frame(good), data.codes, "category",
                                             "category_code"), data.codes, "purpose", "purpose_code")
    train_missing(data)
    duration = load_duration(data)
    scored = duration.predict_scaled(duration.scaler.apply(framed), "d").withColumn("n", load_demand(data).predict())
    for kind, out in (("category", "c"), ("purpose", "p"), ("destination", "s")):
        scored = load_classifier(data, kind).predict(scored, out)
    scored = scored.select("request_id", "d", "n", "c", "p", "s")
    return req.select("request_id").join(scored, "request_id", "left").select(
        "request_id", F.round("d", 2).alias("pred_duration_min"),
        F.greatest(F.round("n"), F.lit(0.0)).cast("bigint").alias("pred_demand"),
        F.col("c").alias("pred_category"), F.col("p").alias("pred_purpose"),
        F.col("s").alias("pred_stop"))


def prediction_interval(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    """95% interval around each predicted duration from the stored holdout RMSE."""
    data = trip_data(spark, tables_dir, preset)
    train_missing(data)
    sigma = data.store.meta("duration").get("rmse") or DEFAULT_SIGMA
    preds = score_requests(data, read_table(spark, tables_dir, "fare_requests")).filter(F.col("pred_duration_min").isNotNull())
    p = F.col("pred_duration_min")
    half = 1.959964 * sigma
    return preds.select("request_id", p.alias("pred"), F.lit(float(sigma)).alias("sigma"),
                        F.greatest(p - half, 0.1 * p).alias("lower"),
                        F.greatest(p + half, 0.1 * p).alias("upper"))


def demand_forecast(spark: SparkSession, tables_dir: str, steps: int = 7,
                    out_dir: str | None = None) -> DataFrame:
    """Seven-day forecast of daily trips per start place; the chosen orders are written."""
    from wayfare.models.forecast import forecast_daily

    raw = read_table(spark, tables_dir, "trip_records")
    out_dir = out_dir or new_work_dir(spark, "demand_forecast")
    fc = forecast_daily(load_trips(spark, tables_dir), "start_loc", "start_ts", steps)
    path = write_once(fc, out_dir, "forecast", input_fingerprint(raw, steps))
    stored = spark.read.parquet(path)
    write_once(stored.select("start_loc", "p", "d", "q").distinct(), out_dir, "orders",
               input_fingerprint(raw, steps))
    return stored


def forecast_backtest(spark: SparkSession, tables_dir: str, days: int = 7, out_dir: str | None = None) -> DataFrame:
    """Forecast the last known days from those before, per start place, and compare; mean errors are written."""
    from wayfare.models.forecast import forecast_daily

    raw = read_table(spark, tables_dir, "trip_records")
    trips = load_trips(spark, tables_dir).filter("start_ts IS NOT NULL AND start_loc IS NOT NULL").select(
        "start_loc", "start_ts", F.to_date("start_ts").alias("day"))
    last = trips.agg(F.max("day")).first()[0]
    if last is None:
        return spark.createDataFrame([], "start_loc string, day date, actual bigint, forecast double")
    until = last - timedelta(days=days)
    actual = trips.filter(F.col("day") > F.lit(until)).groupBy("start_loc", "day").agg(F.count(F.lit(1)).alias("actual"))
    compared = (forecast_daily(trips, "start_loc", "start_ts", days, until=until)
                .join(actual, ["start_loc", "day"], "left")
                .select("start_loc", "day", F.coalesce("actual", F.lit(0)).cast("bigint").alias("actual"), "forecast"))
    out_dir, version = out_dir or new_work_dir(spark, "forecast_backtest"), input_fingerprint(raw, days)
    stored = spark.read.parquet(write_once(compared, out_dir, "compared", version))
    write_once(stored.groupBy("start_loc").agg(F.avg(F.abs(F.col("actual") - F.col("forecast"))).alias("mean_error")),
               out_dir, "errors", version)
    return stored


def train_trip_models_from(spark: SparkSession, raw: DataFrame, preset: str = "standard") -> None:
    """Train (or load) every trip model on a raw trip table such as the stored one."""
    train_missing(trip_data(spark, None, preset, raw=raw))


def duration_backtest(spark: SparkSession, tables_dir: str, preset: str = "standard") -> DataFrame:
    """Weekly errors of a duration model on the latest fifth of the valid trips, trained on the trips before them."""
    trips = valid_trips(load_trips(spark, tables_dir)).select("trip_id", "start_ts", *tm.BASE_INPUTS, "duration_min")
    ordered = with_global_index(trips, ["start_ts", "trip_id", "miles", "duration_min"]).checkpoint()
    n = ordered.count()
    first_test = n - n // 5
    if first_test == n:
        return spark.createDataFrame([], "week date, trips bigint, mae double, rmse double, naive_mae double")
    train, test = ordered.filter(F.col(INDEX) < first_test), ordered.filter(F.col(INDEX) >= first_test)
    mean = train.agg(F.avg("duration_min")).first()[0]
    scaler, fit = tm.fit_duration(train, tm.RECIPES[preset]["duration"])
    error = F.abs(F.col("predicted") - F.col("duration_min"))
    return (tm.load_duration(scaler, fit.rows, fit.edges).predict(test)
            .groupBy(F.to_date(F.date_trunc("week", "start_ts")).alias("week"))
            .agg(F.count(F.lit(1)).alias("trips"), F.avg(error).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
                 F.avg(F.abs(F.lit(mean) - F.col("duration_min"))).alias("naive_mae")))


def ride_etas(rides: DataFrame, data: TripData) -> DataFrame:
    """Predicted minutes and expected end of every ride under way, from the stored duration model.

    ``rides`` are those of the live status feed. Rides without a start or a positive, finite distance are left out.
    """
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc = F.timestamp_add("SECOND", F.unix_seconds("started_at"), epoch)
    under_way = rides.filter("started_at IS NOT NULL AND miles > 0 AND miles < double('Infinity')").select(
        "ride_id", "started_at", "miles", "ride_min", F.hour(utc).alias("hour"), F.weekday(utc).alias("weekday"),
        F.month(utc).alias("month"))
    ends = F.timestamp_micros(F.unix_micros("started_at") + F.round(F.col("eta_min") * 60_000_000).cast("bigint"))
    return load_duration(data).predict(under_way, "eta_min").select(
        "ride_id", "started_at", "miles", "eta_min", ends.alias("expected_end"), "ride_min")
