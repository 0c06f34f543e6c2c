"""Near duplicates by SimHash, with pivot distance tables to discard pairs early."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import TEXT_KEYS, plain, settled, text_keys
from wayfare.llm.components import connected_components

travels_with_tasks(__name__)

BITS = 64


def simhash_of(text: str, shingle: int) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 if the text has no words.

    Words are separated by ASCII white space, A-Z in lower case. A bit is set if
    it is set in over half of the XXH64 hashes of the shingles, repeats included.
    """
    words = text.encode().lower().split()  # both are ASCII-only on bytes
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle + 1)
    spans = list(zip(starts[:n].tolist(), ends[min(shingle, len(words)) - 1:].tolist()))
    digest, counts = xxhash.xxh64_intdigest, np.zeros(BITS, dtype=np.int64)
    for at in range(0, n, 65536):  # so a very long text needs little memory
        hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at:at + 65536]], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def simhash(text: str | Column, shingle: int = 4) -> Column:
    """SimHash of a text column; see ``simhash_of``."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([simhash_of(t.as_py(), shingle) for t in texts], pa.int64())

    return F.arrow_udf(run, "long")(plain(text))


def pivot_patterns(n: int = 8) -> list[int]:
    """Reference fingerprints: ``n`` patterns of which any two differ in half of the bits."""
    patterns = [sum(1 << i for i in range(BITS) if (i & row).bit_count() % 2) for row in range(1, n + 1)]
    return [p - (1 << BITS) if p >> (BITS - 1) else p for p in patterns]


def pivot_table(fingerprint: Column) -> Column:
    """The Hamming distances to the reference fingerprints, one in each byte."""
    distances = [F.shiftleft(F.bit_count(fingerprint.bitwiseXOR(F.lit(p))).cast("long"), 8 * k)
                 for k, p in enumerate(pivot_patterns())]
    return reduce(Column.bitwiseOR, distances)


def within(a: str, b: str, max_bits: int) -> Column:
    """Whether fingerprints ``a.fp`` and ``b.fp`` differ in at most ``max_bits`` bits.

    By the triangle inequality the distances of two fingerprints to any reference
    differ by no more than their own distance, so the tables discard most pairs.
    """
    at = lambda side, k: F.shiftright(F.col(f"{side}.pivots"), 8 * k).bitwiseAND(F.lit(255))
    near = reduce(Column.__and__, [F.abs(at(a, k) - at(b, k)) <= max_bits for k in range(len(pivot_patterns()))])
    return near & (F.bit_count(F.col(f"{a}.fp").bitwiseXOR(F.col(f"{b}.fp"))) <= max_bits)


def block_masks(max_bits: int) -> list[int]:
    """Masks of which any two fingerprints within ``max_bits`` bits agree under at least one.

    The bits form ``max_bits + 3`` blocks. Differing bits touch at most
    ``max_bits`` of them, so three blocks are the same; each mask covers three.
    """
    blocks = max_bits + 3
    edges = [BITS * k // blocks for k in range(blocks + 1)]
    masks = [sum(((1 << b) - (1 << a)) for a, b in chosen) for chosen in combinations(list(zip(edges, edges[1:])), 3)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def fingerprint_components(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Groups of different fingerprints linked by steps of at most ``max_bits`` bits.

    Takes distinct ``fp``; returns ``fp, component`` for those with any link.
    Fingerprints that agree under a mask share a bucket. First each one is
    compared with the smallest of its bucket, which joins nearly all of a large
    group. Then only pairs from different groups are compared, and only where at
    least one lies outside the bucket's first group.
    """
    masks = F.array(*map(F.lit, block_masks(max_bits)))
    buckets = fingerprints.select("fp", F.posexplode(masks).alias("mask", "bits")).select(
        "mask", F.col("fp").bitwiseAND(F.col("bits")).alias("part"), "fp")
    shared = buckets.groupBy("mask", "part").agg(F.min("fp").alias("hub"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    members = settled(buckets.join(shared, ["mask", "part"])
                      .select("mask", "part", F.struct("fp", pivot_table(F.col("fp")).alias("pivots")).alias("a"),
                              F.struct(F.col("hub").alias("fp"), pivot_table(F.col("hub")).alias("pivots")).alias("b")))
    first = connected_components(members.filter("a.fp <> b.fp").filter(within("a", "b", max_bits))
                                 .select(F.col("a.fp").alias("u"), F.col("b.fp").alias("v")))

    grouped = (members.select("mask", "part", "a", F.col("a.fp").alias("node")).join(first, "node", "left")
               .select("mask", "part", "a", F.coalesce("component", "node").alias("group")))
    mixed = (grouped.groupBy("mask", "part").agg(F.min("group").alias("main"), F.max("group").alias("last"))
             .filter("main <> last").select("mask", "part", "main"))
    grouped = settled(grouped.join(mixed, ["mask", "part"]))
    outside = grouped.filter("group <> main").select("mask", "part", F.col("a").alias("b"), F.col("group").alias("other"))
    links = (grouped.select("mask", "part", "a", "group").join(outside, ["mask", "part"])
             .filter(F.col("group") != F.col("other")).filter(within("a", "b", max_bits))
             .select(F.col("group").alias("u"), F.col("other").alias("v")))
    second = connected_components(links).withColumnsRenamed({"node": "group", "component": "joined"})
    nodes = first.select("node", F.col("component").alias("group")).unionByName(
        second.join(first, F.col("group") == F.col("node"), "left_anti").select(F.col("group").alias("node"), "group"))
    return nodes.join(second, "group", "left").select(
        F.col("node").alias("fp"), F.coalesce("joined", "group").alias("component"))


def near_duplicate_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                        max_bits: int = 4) -> DataFrame:
    """The columns of ``simhash_duplicates``, the keys of each row's text, and ``component``.

    ``component`` tells groups apart whatever their ids are: ids may be missing
    or stand in several groups.
    """
    prints = settled(docs.select(F.col(id_col).alias("doc_id"), *text_keys(text_col), simhash(text_col, shingle).alias("fp")))
    distinct = settled(prints.groupBy("fp").agg(F.min("doc_id").alias("first_id")))
    components = settled(distinct.join(fingerprint_components(distinct.select("fp"), max_bits), "fp", "left")
                         .select("fp", "first_id", F.coalesce("component", "fp").alias("component")))
    firsts = components.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = components.join(firsts, "component").select("fp", "component", "component_id")
    return prints.join(named, "fp").select("doc_id", *TEXT_KEYS, F.col("fp").alias("fingerprint"), "component", "component_id")


def simhash_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                       max_bits: int = 4) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits; groups follow links over any number of steps. Documents without words,
    null ones too, have fingerprint 0 and are linked like any other.

    Returns ``doc_id, fingerprint`` (long) ``, component_id``, a row per input row.
    ``component_id`` is the smallest id of the group, null if it has none.
    """
    return near_duplicate_rows(docs, id_col, text_col, shingle, max_bits).select("doc_id", "fingerprint", "component_id")
