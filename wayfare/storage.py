"""Write-once table storage on the shared file system.

Tables are written to ``<folder>/<name>/v=<fingerprint>``: a rerun on the same
input finds the committed version (its ``_SUCCESS`` marker) and leaves it as
it is, and new input gets a new version folder. Nothing is deleted.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def input_fingerprint(df: DataFrame, *extra: object) -> str:
    """A short hash of the files behind ``df`` (path, length, modification time)."""
    spark = df.sparkSession
    parts = []
    for f in sorted(df.inputFiles()):
        fs, p = _fs(spark, f)
        st = fs.getFileStatus(p)
        parts.append(f"{f}|{st.getLen()}|{st.getModificationTime()}")
    parts.extend(str(e) for e in extra)
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def write_once(df: DataFrame, folder: str, name: str, fingerprint: str,
               fmt: str = "parquet", **options) -> str:
    """Write ``df`` as table ``name`` version ``fingerprint`` unless already committed.

    Returns the version's path. An uncommitted leftover of an earlier attempt
    at the same version is replaced, since only this function writes there.
    """
    path = f"{folder.rstrip('/')}/{name}/v={fingerprint}"
    if not is_committed(df.sparkSession, path):
        writer = df.write.mode("overwrite").format(fmt)
        for k, v in options.items():
            writer = writer.option(k, v)
        writer.save(path)
    return path


def write_batch_once(df: DataFrame, path: str) -> None:
    """Write a micro-batch's output to ``path`` unless that batch was already committed.

    A batch replayed after a failure carries the same input, so its committed
    output is kept; an uncommitted leftover of the failed attempt is replaced.
    """
    if not is_committed(df.sparkSession, path):
        df.write.mode("overwrite").parquet(path)
