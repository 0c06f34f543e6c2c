"""Exact least squares and ridge regression from one distributed aggregation.

The sums X'X, X'y and y'y over all rows (p + 1 columns with the intercept)
come from a single Spark aggregation, so the cost is one scan however many
rows there are; the (p + 1) x (p + 1) system is then solved in NumPy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class LinearModel:
    """Intercept and coefficients of a fitted linear model over named inputs."""
    features: list[str]
    intercept: float
    coefficients: np.ndarray

    def prediction(self) -> Column:
        """The model's prediction as a column expression (no UDF)."""
        expr = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.coefficients):
            expr = expr + F.col(f).cast("double") * F.lit(float(w))
        return expr

    def predict(self, df: DataFrame, out_col: str = "prediction") -> DataFrame:
        return df.withColumn(out_col, self.prediction())


def gram_sums(df: DataFrame, features: list[str], label: str) -> tuple[np.ndarray, np.ndarray, int]:
    """(X'X, X'y, n) with a leading column of ones, over rows where all values are present."""
    cols = ["_one"] + features
    base = df.select(F.lit(1.0).alias("_one"), *[F.col(f).cast("double").alias(f) for f in features],
                     F.col(label).cast("double").alias("_y")).dropna()
    aggs = [F.sum(F.col(a) * F.col(b)).alias(f"g_{i}_{j}")
            for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    aggs += [F.sum(F.col(a) * F.col("_y")).alias(f"b_{i}") for i, a in enumerate(cols)]
    aggs.append(F.count(F.lit(1)).alias("_n"))
    row = base.agg(*aggs).first()
    k = len(cols)
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = row[f"g_{i}_{j}"] or 0.0
    b = np.array([row[f"b_{i}"] or 0.0 for i in range(k)])
    return g, b, int(row["_n"])


def fit_ridge(df: DataFrame, features: list[str], label: str, alpha: float = 0.0) -> LinearModel:
    """Minimise sum (y - b0 - x.w)^2 + alpha * |w|^2 (the intercept is not penalised).

    ``alpha = 0`` gives ordinary least squares (minimum-norm when singular).
    """
    g, b, _ = gram_sums(df, features, label)
    penalty = np.eye(len(features) + 1) * alpha
    penalty[0, 0] = 0.0
    coef = np.linalg.lstsq(g + penalty, b, rcond=None)[0]
    return LinearModel(list(features), float(coef[0]), coef[1:])


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """n, R2, MAE and RMSE of predictions, in one aggregation (R2 null for a constant label)."""
    d = df.select(F.col(actual).cast("double").alias("a"), F.col(predicted).cast("double").alias("p")
                  ).dropna()
    s = d.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("a") - F.col("p")) ** 2).alias("sse"),
              F.sum(F.abs(F.col("a") - F.col("p"))).alias("sae"),
              F.var_pop("a").alias("var_a"))
    sst = F.col("var_a") * F.col("n")
    return s.select("n", F.when(sst > 0, 1.0 - F.col("sse") / sst).alias("r2"),
                    (F.col("sae") / F.col("n")).alias("mae"),
                    F.sqrt(F.col("sse") / F.col("n")).alias("rmse"))


def classification_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class, with macro and weighted averages.

    One grouped count of (actual, predicted) pairs feeds every figure; the
    per-class rows are as many as there are labels.
    """
    # The pair counts (labels x labels rows) feed five aggregates; caching them
    # keeps the upstream predictions from being computed five times.
    pairs = (df.select(F.col(actual).alias("a"), F.col(predicted).alias("p"))
             .groupBy("a", "p").agg(F.count(F.lit(1)).alias("n")).cache())
    actual_n = pairs.groupBy(F.col("a").alias("label")).agg(F.sum("n").alias("support"))
    pred_n = pairs.groupBy(F.col("p").alias("label")).agg(F.sum("n").alias("predicted_n"))
    hits = pairs.filter(F.col("a") == F.col("p")).select(F.col("a").alias("label"),
                                                         F.col("n").alias("tp"))
    labels = actual_n.select("label").union(pred_n.select("label")).distinct()
    per = (labels.join(actual_n, "label", "left").join(pred_n, "label", "left")
           .join(hits, "label", "left").fillna(0, ["support", "predicted_n", "tp"]))
    prec = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).otherwise(0.0)
    rec = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    per = per.select("label", prec.alias("precision"), rec.alias("recall"), "support", "tp")
    per = per.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                      2 * F.col("precision") * F.col("recall")
                                      / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    total = pairs.agg(F.sum("n").alias("rows"),
                      F.sum(F.when(F.col("a") == F.col("p"), F.col("n")).otherwise(0)).alias("hits"))
    macro = per.agg(F.lit("macro avg").alias("label"), F.avg("precision").alias("precision"),
                    F.avg("recall").alias("recall"), F.avg("f1").alias("f1"),
                    F.sum("support").alias("support"))
    weighted = per.agg(F.lit("weighted avg").alias("label"),
                       (F.sum(F.col("precision") * F.col("support")) / F.sum("support")).alias("precision"),
                       (F.sum(F.col("recall") * F.col("support")) / F.sum("support")).alias("recall"),
                       (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("f1"),
                       F.sum("support").alias("support"))
    rows = per.select("label", "precision", "recall", "f1", "support").unionByName(macro).unionByName(weighted)
    return (rows.crossJoin(total.select((F.col("hits") / F.col("rows")).alias("accuracy")))
            .select("label", "precision", "recall", "f1", F.col("support").cast("bigint"), "accuracy"))
