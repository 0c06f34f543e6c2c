"""Passages that documents share, exactly or with small changes.

Documents share seeds, hashes of a few words that stand near each other. Seeds
that stand in the same order in two documents are chained, and chains are
aligned word by word. A seed links each document only to the first one that has
it, and so does each group of shared seeds that spans a passage. A passage that
many documents share so costs few comparisons a document, and documents that
hold only parts of it don't hide those that hold it whole.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import plain, stored

travels_with_tasks(__name__)

SEED = (0, 1, 2, 5, 6, 7)  # the words of a seed; the gap lets it pass over every fifth or sixth word
REACH = SEED[-1] + 1  # words from the first to the last of a seed
ONE_IN = 4  # of all seeds so many are taken, in every text the same
SPREAD = 12  # of so many seeds in a row at least one is taken
NEAR = 50  # a seed that comes again within so many words belongs to a repeated stretch
MAX_GAP = 50  # what is further apart is another passage
SKIP_COST = 0.05  # of each word that a chain skips, in words
MAX_LOSS = 12  # how far the score of an alignment may fall before it ends

SEEDS = "array<struct<seed:bigint,at:int>>"
GROUPS = "array<struct<group:bigint,at:int,last:int>>"
CHAINS = "array<array<struct<at:int,other_at:int>>>"
SPANS = "array<struct<start:int,end:int,other_start:int,other_end:int,same:int>>"


def split_words(text: str) -> list[str]:
    """Lower-case words between white space."""
    return text.lower().split()


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One hash of two."""
    mixed = (a ^ b) * np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ mixed >> np.uint64(29)


def text_seeds(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of a text's seeds, and the words at which they begin.

    Small hashes are taken, and the smallest of any ``SPREAD`` in a row, so the
    same words give the same seeds in every text. In a stretch that repeats
    itself only the first of equal seeds is kept, once as it is and once mixed
    with the distance to the next, which tells the stretch from a single line.
    """
    words = split_words(text)
    n = len(words) - REACH + 1
    if n < 1:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int32)
    code: dict[str, int] = {}
    for w in words:
        if w not in code:
            data = w.encode()
            code[w] = zlib.crc32(data) << 32 | zlib.adler32(data)
    hashes = np.array([code[w] for w in words], dtype=np.uint64)
    seeds = np.zeros(n, dtype=np.uint64)
    for k in SEED:
        seeds = _mixed(seeds, hashes[k:k + n])
    taken = seeds < np.uint64(2 ** 64 // ONE_IN)
    if n > SPREAD:
        windows = np.lib.stride_tricks.sliding_window_view(seeds, SPREAD)
        taken[windows.argmin(axis=1) + np.arange(len(windows))] = True
    else:
        taken[seeds.argmin()] = True
    at = np.flatnonzero(taken)
    at = at[np.argsort(seeds[at], kind="stable")]
    chosen = seeds[at]
    again = np.concatenate(([False], (chosen[1:] == chosen[:-1]) & (np.diff(at) <= NEAR), [False]))
    opens = np.flatnonzero(again[1:] & ~again[:-1])
    stretch = _mixed(chosen[opens], (at[opens + 1] - at[opens]).astype(np.uint64)) if len(opens) else chosen[:0]
    first = ~again[:-1]
    return (np.concatenate((chosen[first], stretch)).view(np.int64),
            np.concatenate((at[first], at[opens])).astype(np.int32))


def seed_groups(at: np.ndarray, seeds: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the seeds that lie in ``width`` words, wherever these begin, with the first and last place.

    Takes the seeds that other texts have too. Words that only one text has
    leave no such seeds, so a passage has the same groups in a changed copy.
    ``firsts`` stands for the first text that has a seed and how far it is moved
    there. Where that is the same for a whole group, the seeds alone lead to the
    first text that has the group, and the group is left out.
    """
    order = np.argsort(at, kind="stable")
    at, seeds, firsts = at[order].astype(np.int64), seeds[order].view(np.uint64), firsts[order]
    changes = np.concatenate(([0], np.cumsum(firsts[1:] != firsts[:-1])))
    starts = np.concatenate((at, at - (width - REACH) - 1))  # the last ones before a seed leaves or enters
    i, j = np.searchsorted(at, starts), np.searchsorted(at, starts + width - REACH, "right") - 1
    i, j = np.unique(np.stack((i, j))[:, j > i], axis=1)
    mixed = (at[i] < at[j]) & (changes[i] < changes[j])
    i, j = i[mixed], j[mixed]
    base = 0x9E3779B97F4A7C15
    sums = np.concatenate(([np.uint64(0)], np.cumsum(seeds * np.power(np.uint64(base), at.astype(np.uint64)))))
    back = np.power(np.uint64(pow(base, -1, 2 ** 64)), at[i].astype(np.uint64))
    keys, first = np.unique((sums[j + 1] - sums[i]) * back, return_index=True)
    return keys.view(np.int64), at[i][first].astype(np.int32), at[j][first].astype(np.int32)


def _gap(a: tuple[int, int], b: tuple[int, int]) -> int:
    """The words between two matches, in the text that has more of them."""
    return max(b[0] - a[0], b[1] - a[1]) - REACH


def chain_seeds(matches: list[tuple[int, int]]) -> list[list[tuple[int, int]]]:
    """Chains of matches that rise in both texts, the best first.

    A match is a position in either text and counts for ``REACH`` words; a chain
    pays for the words that it skips. The best chain that ends before a match is
    found through a Fenwick tree of prefix maxima over the other text's
    positions. Each match belongs to one chain; a single one is a chain too.
    """
    matches = sorted(set(matches))
    rank = {y: i + 1 for i, y in enumerate(sorted({y for _, y in matches}))}
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (len(rank) + 1)
    score, before, first = [0.0] * len(matches), [-1] * len(matches), 0
    for i, (x, y) in enumerate(matches):
        best, r = (-np.inf, -1), rank[y] - 1
        while r:
            best = max(best, tree[r])
            r &= r - 1
        gain = best[0] - SKIP_COST * (x + y)
        score[i], before[i] = (REACH + gain, best[1]) if gain > 0 else (REACH, -1)
        if i + 1 == len(matches) or matches[i + 1][0] != x:  # matches at one position can't follow each other
            for j in range(first, i + 1):
                entry, r = (score[j] + SKIP_COST * sum(matches[j]), j), rank[matches[j][1]]
                while r < len(tree):
                    tree[r] = max(tree[r], entry)
                    r += r & -r
            first = i + 1
    used, chains = [False] * len(matches), []
    for i in sorted(range(len(matches)), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i] and not (chain and _gap(matches[i], chain[-1]) > MAX_GAP):
            used[i] = True
            chain.append(matches[i])
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def _gap_matches(a: list[str], b: list[str]) -> int:
    """The most words that two short stretches have in common in order."""
    row = [0] * (len(b) + 1)
    for x in a:
        corner = 0
        for j, y in enumerate(b, 1):
            corner, row[j] = row[j], corner + 1 if x == y else max(row[j], row[j - 1])
    return row[-1]


def _reach(a: list[str], i: int, b: list[str], j: int, step: int) -> tuple[int, int]:
    """How far two texts go on alike from a position, and how many words are the same on the way.

    Other words are passed as long as twice as many are the same.
    """
    length = same = best = best_length = best_same = 0
    while 0 <= i < len(a) and 0 <= j < len(b) and best - (3 * same - 2 * length) < MAX_LOSS:
        same += a[i] == b[j]
        length += 1
        if 3 * same - 2 * length > best:
            best, best_length, best_same = 3 * same - 2 * length, length, same
        i, j = i + step, j + step
    return best_length, best_same


def align_chain(a: list[str], b: list[str], chain: list[tuple[int, int]], min_words: int,
                min_similarity: float) -> list[tuple[int, int, int, int, int]]:
    """Where the passages of a chain begin and end in both texts, and how many words are the same.

    A chain that is too little alike as a whole is split where most words differ.
    """
    steps = []
    for (x, y), (next_x, next_y) in zip(chain, chain[1:]):
        if next_x - x == next_y - y:
            steps.append(sum(map(str.__eq__, a[x:next_x], b[y:next_y])))
        else:
            steps.append(_gap_matches(a[x:next_x], b[y:next_y]))
    found, parts = [], [(0, len(chain) - 1)]
    while parts:
        i, j = parts.pop()
        (x, y), (last_x, last_y) = chain[i], chain[j]
        before, same_before = _reach(a, x - 1, b, y - 1, -1)
        after, same_after = _reach(a, last_x, b, last_y, 1)
        start, end, other_start, other_end = x - before, last_x + after, y - before, last_y + after
        same = same_before + sum(steps[i:j]) + same_after
        if same >= min_similarity * max(end - start, other_end - other_start):
            if end - start >= min_words:
                found.append((start, end, other_start, other_end, same))
        elif i < j:
            cut = max(range(i, j), key=lambda k: max(chain[k + 1][0] - chain[k][0], chain[k + 1][1] - chain[k][1]) - steps[k])
            parts += [(i, cut), (cut + 1, j)]
    return found


def align_texts(a: list[str], b: list[str], chains: list[list[tuple[int, int]]], min_words: int,
                min_similarity: float) -> list[tuple[int, int, int, int, int]]:
    """The passages of all chains; of those that lie within another only the first is kept."""
    found: list[tuple[int, int, int, int, int]] = []
    inside = lambda start, end: any(f[0] <= start and end <= f[1] for f in found)
    for chain in chains:
        if not inside(chain[0][0], chain[-1][0] + REACH):
            found += [p for p in align_chain(a, b, chain, min_words, min_similarity) if not inside(p[0], p[1])]
    return found


def _lists(parts: list[tuple[np.ndarray, ...]], names: tuple[str, ...]) -> pa.Array:
    """A list of structs for each tuple of equally long columns; the first column is long, the others int."""
    offsets = np.concatenate(([0], np.cumsum([len(p[0]) for p in parts]))).astype(np.int32)
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [[] for _ in names]
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(
        [pa.array(c, pa.int32() if k else pa.int64()) for k, c in enumerate(columns)], list(names)))


def _with_first(placed: DataFrame, key: str, places: list[str]) -> DataFrame:
    """Rows whose key several documents have, with the first document and its places as ``other_...``."""
    first = (placed.groupBy(key).agg(F.min(F.struct("doc_id", *places)).alias("first"), F.max("doc_id").alias("last_id"))
             .filter("first.doc_id <> last_id")
             .select(key, *[F.col(f"first.{c}").alias(f"other_{c}") for c in ("doc_id", *places)]))
    return placed.join(first, key)


def shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50,
                    min_similarity: float = 0.8) -> DataFrame:
    """Passages of at least ``min_words`` words that a document shares with an earlier one.

    Returns a row for each: ``doc_id, start, end`` and, for the document with the
    smaller id, ``other_doc_id, other_start, other_end``, all in words with
    exclusive ends, and ``similarity``, the share of words that are the same in
    order. Each document is compared with the first one that has one of its
    seeds, and with the first that has the same group of them in ``min_words``
    words. Rows without an id are left out, and so are empty and null texts. Rows
    that repeat an id are one document.

    Seeds are a sample, so a few passages near both limits are missed. So is a
    changed passage if earlier documents hold its unchanged parts and others the
    changed words.
    """
    def seeds(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield _lists([text_seeds(t.as_py()) for t in texts], ("seed", "at"))

    def groups(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield _lists([seed_groups(*[r.values.field(c).to_numpy() for c in ("at", "seed", "first")], min_words) for r in rows],
                         ("group", "at", "last"))

    def chains(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.list_(pa.struct([("at", pa.int32()), ("other_at", pa.int32())])))
        for rows in batches:
            yield pa.array([[[dict(at=x, other_at=y) for x, y in chain] for chain in chain_seeds(
                [(m["at"], m["other_at"]) for m in row.as_py()])] for row in rows], kind)

    def spans(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        names = ("start", "end", "other_start", "other_end", "same")
        for texts, others, found in batches:
            yield pa.array([[dict(zip(names, p)) for p in align_texts(
                split_words(t.as_py()), split_words(o.as_py()), [[(m["at"], m["other_at"]) for m in chain] for chain in row.as_py()],
                min_words, min_similarity)] for t, o, row in zip(texts, others, found)],
                           pa.list_(pa.struct([(n, pa.int32()) for n in names])))

    texts = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc_id"), plain(text_col).alias("text"))
    placed = stored(texts.select("doc_id", F.explode(F.arrow_udf(seeds, SEEDS)("text")).alias("s"))
                    .select("doc_id", "s.seed", "s.at"), "seeds")
    linked = stored(_with_first(placed, "seed", ["at"]), "shared-seeds")
    first = F.xxhash64("other_doc_id", F.col("other_at") - F.col("at"))
    grouped = stored(linked.groupBy("doc_id").agg(F.collect_set(F.struct("seed", "at", first.alias("first"))).alias("seeds"))
                     .select("doc_id", F.explode(F.arrow_udf(groups, GROUPS)("seeds")).alias("g"))
                     .select("doc_id", "g.group", "g.at", "g.last"), "seed-groups")
    ends = (_with_first(grouped, "group", ["at", "last"])
            .select("doc_id", "other_doc_id", F.explode(F.array(
                F.struct("at", "other_at"), F.struct(F.col("last").alias("at"), F.col("other_last").alias("other_at")))).alias("m")))
    pairs = (linked.select("doc_id", "other_doc_id", F.struct("at", "other_at").alias("m")).unionByName(ends)
             .filter("doc_id <> other_doc_id").groupBy("doc_id", "other_doc_id").agg(F.collect_set("m").alias("matches"))
             .select("doc_id", "other_doc_id", F.arrow_udf(chains, CHAINS)("matches").alias("chains")))
    own = texts.dropDuplicates(["doc_id"])
    other = own.withColumnsRenamed({"doc_id": "other_doc_id", "text": "other_text"})
    return (pairs.join(own, "doc_id").join(other, "other_doc_id")
            .select("doc_id", "other_doc_id", F.explode(F.arrow_udf(spans, SPANS)("text", "other_text", "chains")).alias("p"))
            .select("doc_id", "p.start", "p.end", "other_doc_id", "p.other_start", "p.other_end",
                    (F.col("p.same") / F.greatest(F.col("p.end") - F.col("p.start"), F.col("p.other_end") - F.col("p.other_start"))).alias("similarity")))
