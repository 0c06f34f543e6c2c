"""Ready-made jobs of ``(spark, tables_dir)`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.llm.common import use_checkpoints
from wayfare.llm.exact_dedup import exact_duplicates
from wayfare.llm.line_dedup import drop_common_lines
from wayfare.llm.nearest_vectors import nearest_vectors
from wayfare.llm.phrase_index import find_passages
from wayfare.llm.passages import shared_passages
from wayfare.llm.periodic_runs import periodic_runs
from wayfare.llm.personal_data import find_personal_data
from wayfare.llm.secret_scan import find_secrets
from wayfare.llm.simhash import simhash_duplicates
from wayfare.llm.spans import count_kind, span_digest, spans_text
from wayfare.llm.token_files import read_token_files, write_token_files
from wayfare.llm.token_alignment import align_tokenizers
from wayfare.llm.toxicity import ToxicityModel, sample_labelled, toxicity_score, train
from wayfare.llm.word_pieces import decode_pieces, encode_pieces
from wayfare.session import new_work_dir, table_path


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; report what each document keeps."""
    cleaned = drop_common_lines(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical documents; the one with the largest id stays."""
    return exact_duplicates(_read(spark, tables_dir, "documents"), keep="largest")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain ten-word passages of benchmark items, and of which items."""
    found = find_passages(_read(spark, tables_dir, "documents").select("doc_id", "text"),
                          _read(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials: counts by kind, and all spans."""
    found = find_secrets(_read(spark, tables_dir, "documents").select("doc_id", "text"))
    kinds = ("assign", "access", "hex")
    return found.select("doc_id", *[count_kind("secrets", k).alias(f"n_{k}") for k in kinds],
                        span_digest(F.filter("secrets", lambda s: s["kind"].isin(*kinds))).alias("base_sha256"),
                        spans_text("secrets").alias("spans"))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold personal data: counts by kind, and all spans."""
    found = _read(spark, tables_dir, "documents").select("doc_id", find_personal_data("text").alias("found"))
    kinds = ("email", "ip", "card", "phone")
    return found.select("doc_id", *[count_kind("found", k).alias(f"n_{k}") for k in kinds],
                        span_digest(F.filter("found", lambda s: s["kind"].isin(*kinds))).alias("base_sha256"),
                        spans_text("found").alias("spans"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of the documents, whose labels no model sees."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn toxicity from the labelled documents that aren't held out."""
    return train(sample_labelled(docs, labels.filter(~held_out())))


def toxicity(spark: SparkSession, tables_dir: str, threshold: float = 0.3) -> DataFrame:
    """How likely each document is toxic."""
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _read(spark, tables_dir, "labels"))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity_score(model).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within four bits, step by step."""
    found = simhash_duplicates(_read(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as packed token ids, then report what the files hold."""
    use_checkpoints(spark)
    folder = new_work_dir(spark, "tokens")
    write_token_files(_read(spark, tables_dir, "documents"), folder, tokenizer_path("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def word_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode all documents with a SentencePiece model and decode them again.

    Returns the number of ids, a checksum of them, the digest of the decoded
    text, and whether it equals the document.
    """
    model = tokenizer_path("piece_bpe_32k.model")
    docs = _read(spark, tables_dir, "documents").select("doc_id", "text", encode_pieces("text", model).alias("ids"))
    decoded = docs.withColumn("decoded", decode_pieces("ids", model))
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_ids"), F.crc32(F.array_join("ids", " ")).alias("ids_crc32"),
                          F.sha2("decoded", 256).alias("decoded_sha256"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share, four fifths of their words the same."""
    return shared_passages(_read(spark, tables_dir, "documents"))


def tokenizer_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in each document, and how common its id pairs are."""
    aligned = align_tokenizers(_read(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                               tokenizer_path("piece_bpe_32k.model"))
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth one."""
    return nearest_vectors(_read(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Periodic runs of words per document: how many, the one with the most repeats, and digests of the results."""
    found = docs.select("doc_id", periodic_runs("text").alias("found")).select("doc_id", "found.*")
    strongest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"] / r["period"]).alias("order"), r["start"].alias("start"), r["period"].alias("period"),
        r["length"].alias("length"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("top", strongest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("top.start").alias("start"), F.col("top.length").alias("length"),
        F.col("top.period").alias("period"), F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
