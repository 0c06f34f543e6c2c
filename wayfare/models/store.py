"""Storage of fitted models with their encoders, scalers and metrics.

A model lives in ``<folder>/<name>/``: its trees and other tables in sub-folders and a
one-row ``_meta`` table (JSON text) written last. A model counts as stored
only once ``_meta`` is committed, so a run stopped half-way trains it again.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from wayfare.storage import is_committed


class ModelStore:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str, component: str | None = None) -> str:
        base = f"{self.folder}/{name}"
        return f"{base}/{component}" if component else base

    def has(self, name: str) -> bool:
        return is_committed(self.spark, self.path(name, "_meta"))

    def save_table(self, name: str, component: str, df: DataFrame, rows_per_file: int = 0) -> None:
        """Write a table that belongs to a model; a leftover of an interrupted attempt at this path is replaced.

        Tables with large rows take few ``rows_per_file``, so that no task reads all of them.
        """
        df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(self.path(name, component))

    def table(self, name: str, component: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name, component))

    def save_meta(self, name: str, meta: dict) -> None:
        df = self.spark.createDataFrame([(json.dumps(meta),)], "meta STRING")
        df.coalesce(1).write.mode("overwrite").parquet(self.path(name, "_meta"))

    def meta(self, name: str) -> dict:
        return json.loads(self.spark.read.parquet(self.path(name, "_meta")).first()["meta"])
