"""Trip models: duration, demand, category, purpose and destination.

One feature definition (:func:`model_frame`) serves fitting and scoring. Each
model is an ensemble of histogram trees fitted on all rows: boosted trees, for
duration and purpose blended with a random forest.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.models import histogram_trees as ht
from wayfare.models.trees import Growth
from wayfare.operators.features import feature_columns

BASE_INPUTS = ["miles", "hour", "weekday", "month"]
DURATION_FEATURES = BASE_INPUTS + [
    "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "month_sin", "month_cos",
    "miles_x_hour", "miles_x_weekday", "hour_sq", "miles_sq", "log_miles", "is_rush",
    "is_weekend", "time_bucket"]
LABEL_FEATURES = [f for f in DURATION_FEATURES if f not in ("miles_x_weekday", "hour_sq", "miles_sq")]
DEMAND_FEATURES = ["hour", "weekday", "month", "hour_sin", "hour_cos", "weekday_sin",
                   "weekday_cos", "is_rush", "is_weekend"]
DESTINATION_FEATURES = ["hour", "weekday", "month", "miles", "category_code", "purpose_code",
                        "hour_sin", "hour_cos", "is_rush", "is_weekend", "log_miles"]


BOOSTED_SHARE = 0.6


@dataclass(frozen=True)
class Recipe:
    """What a model's ensemble consists of."""
    boosting: Growth | None = None
    forest: Growth | None = None


#: ``standard`` is the full size, ``fast`` a smaller one for trials.
RECIPES = {
    "standard": {
        "duration": Recipe(Growth(300, 6, 0.08, 0.8, 5), Growth(300, 15, min_leaf=3)),
        "demand": Recipe(Growth(300, 5, 0.1, 0.85)),
        "category": Recipe(Growth(200, 5, 0.1, 0.85)),
        "purpose": Recipe(Growth(250, 6, 0.08, 0.8), Growth(250, 12, min_leaf=2)),
        "destination": Recipe(Growth(300, 8, 0.08, 0.85, 2)),
    },
    "fast": {
        "duration": Recipe(Growth(40, 5, 0.1, 0.8, 5), Growth(40, 10, min_leaf=3)),
        "demand": Recipe(Growth(40, 5, 0.1, 0.85)),
        "category": Recipe(Growth(20, 4, 0.1, 0.85)),
        "purpose": Recipe(Growth(20, 4, 0.1, 0.8), Growth(40, 10, min_leaf=2)),
        "destination": Recipe(Growth(20, 6, 0.1, 0.85, 2)),
    },
}


def model_frame(df: DataFrame) -> DataFrame:
    """Add every derived model input computed from miles, hour, weekday and month.

    Missing derived values (ln(1 + miles) for miles <= -1) become 0 so the
    vector assembler never sees a null.
    """
    cols = feature_columns()
    out = df
    for name, expr in cols.items():
        out = out.withColumn(name, F.coalesce(expr.cast("double"), F.lit(0.0)))
    for c in BASE_INPUTS:
        if c in df.columns:
            out = out.withColumn(c, F.col(c).cast("double"))
    return out


@dataclass
class Scaler:
    """Population mean and deviation per input, taken on the training part."""
    stats: dict

    @staticmethod
    def fit(df: DataFrame, cols: list[str]) -> "Scaler":
        row = df.agg(*[a for c in cols for a in (F.avg(c).alias(f"m_{c}"),
                                                 F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"s_{c}"))]).first()
        return Scaler({c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 0.0) for c in cols})

    def column(self, c: str) -> Column:
        m, s = self.stats[c]
        return (F.col(c) - F.lit(m)) / F.lit(s) if s else F.lit(0.0)

    def apply(self, df: DataFrame, suffix: str = "_z") -> DataFrame:
        out = df
        for c in self.stats:
            out = out.withColumn(c + suffix, self.column(c))
        return out

    def to_json(self) -> str:
        return json.dumps(self.stats)

    @staticmethod
    def from_json(text: str) -> "Scaler":
        return Scaler({k: tuple(v) for k, v in json.loads(text).items()})


@dataclass
class Fit:
    """The trees of one fit as Spark rows, with what is needed to load them again."""
    rows: DataFrame
    edges: list

    def meta(self) -> dict:
        return {"edges": [e.tolist() for e in self.edges]}


def fit_ensemble(df: DataFrame, inputs: list[str], label: str, recipe: Recipe, labels: list[str] | None = None,
                 seed: int = 42) -> Fit:
    """Fit an ensemble on all rows of ``df``; ``labels`` are the classes, or None for a number."""
    cells = ht.gather_cells(df, inputs, label, labels)
    return Fit(ht.fit(cells, df.sparkSession, recipe.boosting, recipe.forest, bool(labels), seed), cells.edges)


@dataclass
class DurationModel:
    """0.6 x boosted trees + 0.4 x random forest on standardised inputs."""
    scaler: Scaler
    trees: ht.Ensemble

    def predict_scaled(self, scaled: DataFrame, out_col: str = "predicted") -> DataFrame:
        """Predict from rows that already hold the ``*_z`` inputs."""
        return self.trees.alike_together(scaled).withColumn(out_col, self.trees.predict())

    def predict(self, df: DataFrame, out_col: str = "predicted") -> DataFrame:
        return self.predict_scaled(self.scaler.apply(model_frame(df)), out_col)


SCALED_INPUTS = [f + "_z" for f in DURATION_FEATURES]


def fit_duration(train: DataFrame, recipe: Recipe, seed: int = 42) -> tuple[Scaler, Fit]:
    """Fit the duration blend on the training part (label ``duration_min``)."""
    framed = model_frame(train)
    scaler = Scaler.fit(framed, DURATION_FEATURES)
    return scaler, fit_ensemble(scaler.apply(framed), SCALED_INPUTS, "duration_min", recipe, seed=seed)


def load_duration(scaler: Scaler, rows: DataFrame, edges: list) -> DurationModel:
    return DurationModel(scaler, ht.load(rows, SCALED_INPUTS, edges, BOOSTED_SHARE, False))


def demand_frame(cells: DataFrame) -> DataFrame:
    """Calendar inputs of (hour, weekday, month) cells."""
    return model_frame(cells.withColumn("miles", F.lit(0.0)))


def attach_codes(df: DataFrame, codes: DataFrame, column: str, out_col: str) -> DataFrame:
    """Code of ``column`` from the label-code table; unseen and null values get 0."""
    table = (codes.filter(F.col("column_name") == column)
             .select(F.col("value").alias("_cv"), F.col("code").cast("double").alias(out_col)))
    # Shuffling by the text would put the trips of a common one into one task.
    return (df.join(F.broadcast(table), df[column] == table["_cv"], "left").drop("_cv")
            .withColumn(out_col, F.coalesce(F.col(out_col), F.lit(0.0))))


@dataclass
class LabelModel:
    """A classifier of the text column ``label``."""
    label: str
    labels: list
    trees: ht.Ensemble

    def predict(self, framed: DataFrame, out_col: str = "predicted", prob_col: str | None = None) -> DataFrame:
        """Predicted label text (and optionally its blended probability) per row."""
        out = self.trees.alike_together(framed).withColumn("_best", self.trees.predict_class())
        out = out.withColumn(out_col, F.array(*[F.lit(x) for x in self.labels])[F.col("_best.place")])
        return (out.withColumn(prob_col, F.col("_best.probability")) if prob_col else out).drop("_best")


def class_labels(train: DataFrame, label: str) -> list[str]:
    """All values of a label in code-point order; they are names, so few beside the rows."""
    return [r[0] for r in train.select(label).distinct().orderBy(label).collect()]
