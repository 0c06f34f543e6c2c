"""Training data as token ids: encode documents in order, write block files, read them back."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import plain
from wayfare.llm.packed_blocks import pack, unpack

travels_with_tasks(__name__)
travels_with_tasks("wayfare.llm.packed_blocks")

#: Unicode white space.
SPACE = r"\t-\r\x20\x85\xa0  -     　"
#: A word with the space before it, or white space up to the last one before a word.
PIECE = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class WordEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each different word once.

    Such a tokenizer never merges across the pieces of ``PIECE``, so a text's ids
    are those of its pieces. New words are encoded many at a time, one a line.
    """

    def __init__(self, definition: str, remember: int = 1_000_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_end = self._ids("\n")[0]
        self.stops = {c: np.array(self._ids(c), dtype="<u4").tobytes() for c in ".,"}
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        if len(self.known) > self.remember:
            self.known.clear()
        whole = {t for name in self.added for t in texts if name in t}
        split = [() if t in whole else PIECE.findall(t) for t in texts]
        different = set().union(*split)
        new = different.difference(self.known)
        if new:
            spaces = [p for p in new if p.isspace()]
            # A stop or comma behind a letter is always a token of its own, so only what precedes it is new.
            stopped = [p for p in new if p[-1] in ".," and p[-2:-1].isalpha()]
            words = list(new.difference(spaces, stopped).union({p[:-1] for p in stopped}.difference(self.known)))
            for p in spaces:
                self.known[p] = np.array(self._ids(p), dtype="<u4").tobytes()
            lines = [words[i:i + 200] for i in range(0, len(words), 200)]
            for line, coded in zip(lines, self.tokenizer.encode_batch_fast(["\n".join(x) for x in lines],
                                                                           add_special_tokens=False)):
                ids = np.array(coded.ids, dtype="<u4")
                ends = np.append(np.nonzero(ids == self.line_end)[0], len(ids)) * 4
                data, start = ids.tobytes(), 0
                for word, end in zip(line, ends.tolist(), strict=True):
                    self.known[word] = data[start:end]
                    start = end + 4
            for p in stopped:
                self.known[p] = self.known[p[:-1]] + self.stops[p[-1]]
        own = {p: self.known[p] for p in different}.__getitem__  # a small table is faster to look up in
        return [np.array(self._ids(t), dtype="<u4").tobytes() if t in whole else b"".join(map(own, pieces))
                for t, pieces in zip(texts, split)]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode whole texts and write them to a new folder in ascending order of their ids.

    Each row of the files holds one document: its id, its place, and its token
    ids with ``end_id`` behind them, packed in blocks. A null text is empty.
    Documents without an id come first; equal ids are ordered by text.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    end = np.array([end_id], dtype="<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        encoder, part, start = WordEncoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                ids = [np.frombuffer(i + end, dtype="<u4") for i in encoder.encode(rows.column(1).to_pylist())]
                counts = np.array([len(i) for i in ids], dtype=np.int64)
                starts = start + np.cumsum(counts) - counts
                start += int(counts.sum())
                index, data = zip(*pack(ids))
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array([part] * len(ids), pa.int32()), pa.array(starts), pa.array(counts),
                     pa.array(index, pa.binary()), pa.array(data, pa.binary())],
                    ["doc_id", "part", "start_in_part", "n_tokens", "block_index", "blocks"])

    schema = StructType([
        StructField("doc_id", docs.schema[id_col].dataType), StructField("part", IntegerType()),
        StructField("start_in_part", LongType()), StructField("n_tokens", LongType()),
        StructField("block_index", BinaryType()), StructField("blocks", BinaryType())])
    (docs.select(F.col(id_col).alias("doc_id"), plain(text_col).alias("text"))
     .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(run, schema).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before; ``ids`` are little-endian
    32-bit integers.
    """
    def run(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for counts, index, blocks in columns:
            out = []
            for at in range(0, len(counts), 1000):
                part = zip(*(c.slice(at, 1000).to_pylist() for c in (counts, index, blocks)))
                out += [ids.tobytes() for ids in unpack(list(part))]
            yield pa.array(out, pa.binary())

    stored = spark.read.parquet(path)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = parts.select("part", F.coalesce(  # one row a file
        F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    return stored.join(F.broadcast(before), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"), "n_tokens",
        F.arrow_udf(run, "binary")("n_tokens", "block_index", "blocks").alias("ids"))
