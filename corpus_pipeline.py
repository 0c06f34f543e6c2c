"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)``. All but the last return the
columns of ``docs``. ``run`` stores each stage's result before the next begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.common import TEXT_KEYS, stored, text_keys
from wayfare.llm.jobs import tokenizer_path, toxicity_model
from wayfare.llm.line_dedup import drop_common_lines
from wayfare.llm.phrase_index import find_passages
from wayfare.llm.simhash import near_duplicate_rows
from wayfare.llm.toxicity import toxicity_score
from wayfare.llm.word_pieces import encode_pieces
from wayfare.session import table_path


def apart(docs: DataFrame) -> DataFrame:
    """The documents as ``text`` and ``others``, so that no column of theirs clashes with one that an operator adds."""
    return docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others"))


def rejoined(found: DataFrame, columns: list[str], **changed: Column) -> DataFrame:
    """The columns of the documents again, some of them ``changed``."""
    kept = {c: F.col("text" if c == "text" else f"others.`{c}`") for c in columns}
    return found.select(*[changed.get(c, kept[c]).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below 0.3; a null text counts as empty."""
    model = toxicity_model(docs, spark.read.parquet(table_path(tables_dir, "labels")))
    return docs.filter(toxicity_score(model) < 0.3)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share; ``n_chars``, if there is one, follows the new text.

    Repeated rows count one by one. A null text becomes an empty one.
    """
    length = F.char_length("text")
    changed = {"n_chars": length.cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {}
    return rejoined(drop_common_lines(apart(docs)), docs.columns, **changed)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, then text key.

    Documents without an id, and different ones that share an id, are told apart by their texts.
    Of rows with the same id and text one stays. Null and empty texts are near duplicates of each other.
    """
    names = ["row_key1", "row_key2"]
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *TEXT_KEYS)).alias("first")
    kept = (near_duplicate_rows(docs.select("doc_id", "text")).groupBy("component").agg(first)
            .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_key1").alias("kept_key1"),
                    F.col("first.text_key2").alias("kept_key2")))
    same = (F.col("row_key1") == F.col("kept_key1")) & (F.col("row_key2") == F.col("kept_key2")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"), "doc_id",
                       *[key.alias(name) for name, key in zip(names, text_keys("text"))])
    return held.join(kept, same, "left_semi").dropDuplicates(["doc_id", *names]).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain ten words in a row of a benchmark item; null and empty texts stay."""
    found = find_passages(apart(docs), spark.read.parquet(table_path(tables_dir, "benchmark")))
    return rejoined(found.filter(~F.col("contaminated")), docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the SentencePiece ids of each text as ``piece_ids``; null and empty texts have none."""
    return docs.withColumn("piece_ids", encode_pieces("text", tokenizer_path("piece_bpe_32k.model")))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("SentencePiece encoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
