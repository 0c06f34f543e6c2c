"""The corpus pipeline from tables to token ids, on documents made up for the test."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

corpus_pipeline = pytest.importorskip("corpus_pipeline")

RANDOM = random.Random(12)
WORDS = [f"{a}{b}" for a in ("lor", "mip", "san", "ter", "vol", "kin") for b in ("em", "sum", "dola", "nire", "que")]
#: Columns named like those that the operators add.
SCHEMA = ("doc_id BIGINT, text STRING, n_chars INT, n_lines INT, n_dropped STRING, n_words INT, contaminated STRING, "
          "text_key1 STRING, row_key1 STRING, others INT")


def prose(n=60):
    return " ".join(RANDOM.choice(WORDS) for _ in range(n))


def row(doc_id, text):
    return (doc_id, text, len(text or ""), 99, "own", 98, "own", "own", "own", 97)


def write(spark, folder, docs, labels, items):
    spark.createDataFrame(docs, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id BIGINT, quality INT, toxic INT").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(items, "item_id STRING, text STRING").write.parquet(f"{folder}/benchmark.parquet")


def test_each_stage_takes_out_what_it_should_and_keeps_own_columns(spark, tmp_path):
    texts = {i: prose() for i in range(200)}
    for i in range(0, 100, 4):
        texts[i] += " nastyword awfulterm" * 4
    for i in range(101, 120):
        texts[i] += "\nShared line."
    passage = prose(12)
    texts[150] += " " + passage
    texts[161] = texts[160]
    docs = [row(i, t) for i, t in texts.items()] + [row(None, prose()), row(None, prose()), row(300, None), row(171, texts[171])]
    write(spark, tmp_path, docs, [(i, 1, int(i < 100 and i % 4 == 0)) for i in range(200)], [("q1", passage), (None, None)])
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r["doc_id"] for r in out]
    assert not {0, 4, 96, 150, 161} & set(kept) and {1, 101, 119, 160, 171, 199, 300} <= set(kept)
    assert kept.count(171) == 1 and kept.count(None) == 2 and len(kept) == 175 - 2 + 3
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in out:
        assert "Shared line" not in r["text"] and r["n_chars"] == len(r["text"])
        assert (r["n_lines"], r["n_dropped"], r["n_words"], r["contaminated"], r["text_key1"], r["row_key1"], r["others"]) == (
            99, "own", 98, "own", "own", "own", 97)
        assert r["piece_ids"] == library.encode(r["text"])


def test_empty_tables_give_an_empty_corpus(spark, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_need_no_length_column(spark):
    docs = spark.createDataFrame([(i, f"own {i}\nshared") for i in range(12)], "doc_id BIGINT, text STRING")
    out = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert out.columns == docs.columns and {r["text"] for r in out.collect()} == {f"own {i}" for i in range(12)}
