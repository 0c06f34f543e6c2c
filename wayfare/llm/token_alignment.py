"""Align the tokens of two tokenizers: which ids of one cover the same bytes as which of the other.

Both id lists of a text are cut wherever tokens of both end at the same byte.
The cuts are the common keys of two dictionaries from end to token index. Within
a slice, tokens whose bytes overlap are linked.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import broadcast_if_small, plain, stored

travels_with_tasks(__name__)

#: How byte-level BPE tokenizers of this family split a text into pieces that never merge.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text length (characters) from which on documents go into a new block.
BLOCK_CHARS = 2_000_000


def byte_level_vocabulary(definition: str) -> dict[bytes, int]:
    """The tokens of a byte-level BPE file as bytes with their ids; added special tokens are left out.

    Such files write printable bytes as themselves and the others as characters from 256 on, in order.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    read = json.loads(definition)
    special = {t["content"] for t in read["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, token)): i for token, i in read["model"]["vocab"].items() if token not in special}


class TokenAligner:
    """Encodes texts with both tokenizers and aligns the ids."""

    def __init__(self, definition: str, model: bytes):
        vocabulary = byte_level_vocabulary(definition)
        self.first = tiktoken.Encoding("first", pat_str=PIECES, mergeable_ranks=vocabulary, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.first_bytes = {i: token for token, i in vocabulary.items()}
        self.second_bytes = [
            bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.second.id_to_piece, range(self.second.get_piece_size())))]

    def ids(self, text: str) -> tuple[list[int], list[int]]:
        """Ids of both tokenizers; none if either doesn't give back the text behind a space."""
        if not text:
            return [], []
        whole = " " + text
        a, b = self.first.encode_ordinary(whole), self.second.encode(text, num_threads=1)
        data = whole.encode()
        same = (b"".join(map(self.first_bytes.__getitem__, a)) == data
                and b"".join(map(self.second_bytes.__getitem__, b)) == data)
        return (a, b) if same else ([], [])

    def align(self, a: list[int], b: list[int]) -> tuple[list[str], list[int]]:
        """The groups as text (``a1,a2|b1``), and each link as first id x 2^32 + second id."""
        size_a, size_b = ([len(known[i]) for i in ids] for known, ids in ((self.first_bytes, a), (self.second_bytes, b)))
        ends_a, ends_b = dict(zip(accumulate(size_a), count(1))), dict(zip(accumulate(size_b), count(1)))
        text_a, text_b = list(map(str, a)), list(map(str, b))
        groups, links, i, j = [], [], 0, 0
        for end in sorted(ends_a.keys() & ends_b.keys()):
            next_i, next_j = ends_a[end], ends_b[end]
            if next_i - i == 1 and next_j - j == 1:
                groups.append(f"{text_a[i]}|{text_b[j]}")
                links.append(a[i] << 32 | b[j])
            else:
                groups.append(f"{','.join(text_a[i:next_i])}|{','.join(text_b[j:next_j])}")
                rest_a, rest_b = size_a[i], size_b[j]
                while i < next_i and j < next_j:  # both slices cover the same bytes
                    links.append(a[i] << 32 | b[j])
                    step = min(rest_a, rest_b)
                    rest_a, rest_b = rest_a - step, rest_b - step
                    if not rest_a:
                        i += 1
                        rest_a = size_a[i] if i < next_i else 0
                    if not rest_b:
                        j += 1
                        rest_b = size_b[j] if j < next_j else 0
            i, j = next_i, next_j
        return groups, links


BLOCK = ("block bigint, docs array<struct<doc_id:bigint,n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,"
         "groups_sha256:string,groups:string>>, different array<bigint>, places binary, repeats binary, "
         "pairs array<bigint>, in_docs array<bigint>")


def _blocks(docs: DataFrame, definition: str, model: bytes, keep_groups: bool) -> DataFrame:
    """One row per block of documents: their figures, their links, and in how many of them each pair occurs.

    Links are positions in the block's list of pairs, each with its number in the document.
    """
    def block_row(number: int, rows: list, links: list) -> pa.RecordBatch:
        places, pairs = [], np.zeros(0, dtype=np.int64)
        if links:
            pairs, places = np.unique(np.concatenate([p for p, _ in links]), return_inverse=True)
        return pa.RecordBatch.from_pylist([{
            "block": (TaskContext.get().partitionId() << 32) + number, "docs": rows,
            "different": [len(p) for p, _ in links], "places": np.asarray(places, dtype="<u4").tobytes(),
            "repeats": np.concatenate([n for _, n in links] or [[]]).astype("<u4").tobytes(),
            "pairs": pairs.tolist(), "in_docs": np.bincount(places, minlength=len(pairs)).tolist() if links else []}], schema)

    doc_type = pa.struct([("doc_id", pa.int64()), *[(c, pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                          ("groups_sha256", pa.string()), ("groups", pa.string())])
    schema = pa.schema([("block", pa.int64()), ("docs", pa.list_(doc_type)), ("different", pa.list_(pa.int64())),
                        ("places", pa.binary()), ("repeats", pa.binary()), ("pairs", pa.list_(pa.int64())),
                        ("in_docs", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, number, size, rows, links = TokenAligner(definition, model), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text = text.as_py()
                a, b = aligner.ids(text)
                groups, found = aligner.align(a, b)
                joined = ";".join(groups)
                rows.append({"doc_id": doc_id, "n_a": len(a), "n_b": len(b), "n_groups": len(groups), "n_links": len(found),
                             "groups_sha256": hashlib.sha256(joined.encode()).hexdigest() if a else "",
                             "groups": joined if keep_groups else None})
                links.append(np.unique(np.array(found, dtype=np.int64), return_counts=True))
                size += len(text)
                if size >= BLOCK_CHARS:
                    yield block_row(number, rows, links)
                    number, size, rows, links = number + 1, 0, [], []
        if rows:
            yield block_row(number, rows, links)

    return docs.mapInArrow(run, BLOCK)


def _link_figures(different: pa.Array, places: pa.Array, repeats: pa.Array, known: pa.Array) -> pa.Array:
    """Per document of each block: its links that are the best of their first id, and the sum of all links' counts."""
    out = []
    for sizes, place, repeat, count_of in zip(different.to_pylist(), places.to_pylist(), repeats.to_pylist(), known):
        of = np.asarray(count_of.values)[np.frombuffer(place, dtype="<u4")] if place else np.zeros(0, dtype=np.int64)
        n = np.frombuffer(repeat, dtype="<u4").astype(np.int64)
        ends = np.cumsum(sizes)
        # Counts are doubled, and odd for the best pairs of an id.
        sums = [np.diff(np.concatenate([[0], np.cumsum(x)])[np.concatenate([[0], ends])]) for x in (n * (of & 1), n * (of >> 1))]
        out.append([{"n_best": int(x), "count_sum": int(y)} for x, y in zip(*sums)])
    return pa.array(out, pa.list_(pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])))


def align_tokenizers(docs: DataFrame, tokenizer_file: str, model_file: str, keep_groups: bool = False,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align a byte-level BPE tokenizer (a) with a SentencePiece model (b) on whole texts.

    Returns one row per row of ``docs``, repeated and missing ids included: ``doc_id``,
    the numbers of tokens, groups and links, the digest of the groups and, if
    ``keep_groups``, the groups themselves. A pair of ids counts in how many rows
    of the whole table it is linked. ``n_best`` is how many of a row's links are pairs with
    the highest count of their first id, and ``count_sum`` the sum of the links'
    counts. Texts that are null or empty, or that a tokenizer doesn't give back
    exactly, have no tokens: zeros and an empty digest. An empty table gives no rows.
    """
    narrow = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), plain(text_col).alias("text"))
    blocks = stored(_blocks(narrow, Path(tokenizer_file).read_text(encoding="utf-8"), Path(model_file).read_bytes(),
                            keep_groups), "token-alignment")
    each = blocks.select("block", F.posexplode(F.arrays_zip("pairs", "in_docs")).alias("place", "of")).select(
        "block", "place", F.col("of.pairs").alias("pair"), F.col("of.in_docs").alias("n"))
    first_id = F.shiftright("pair", 32)
    totals = stored(each.groupBy("pair").agg(F.sum("n").alias("n")), "token-pairs")
    best = totals.groupBy(first_id.alias("first_id")).agg(F.max("n").alias("most"))  # a row for each token of a vocabulary
    scored = totals.join(F.broadcast(best), first_id == F.col("first_id")).select(
        "pair", (F.col("n") * 2 + (F.col("n") == F.col("most")).cast("int")).alias("count"))
    known = (each.join(broadcast_if_small(scored), "pair").groupBy("block")
             .agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "count"))), lambda x: x["count"]).alias("known")))
    figures = F.arrow_udf(_link_figures, "array<struct<n_best:bigint,count_sum:bigint>>")
    none = F.array().cast("array<bigint>")
    out = blocks.join(known, "block", "left").select(
        "docs", figures("different", "places", "repeats", F.coalesce("known", none)).alias("links"))
    row = out.select(F.inline(F.arrays_zip("docs", "links")))
    return row.select("docs.*", "links.*").drop(*([] if keep_groups else ["groups"]))
