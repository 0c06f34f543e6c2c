"""Find stretches of words that repeat with a period, and collapse each to its first period.

One pass over the words keeps, for each context length, the distance to the
latest earlier place with the same context. While that distance stays the same,
its match grows; once it changes, a match that is long enough is a run.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import plain

travels_with_tasks(__name__)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _matches(contexts: list[int], size: int, periods: range) -> Iterator[tuple[int, int, int]]:
    """(start, length, period) of each stretch in which contexts of ``size`` words recur at one distance."""
    latest: dict[int, int] = {}
    lag, matched = 0, 0
    for i, context in enumerate(contexts):
        distance = i - latest.get(context, i)
        latest[context] = i
        if distance == lag:
            matched += 1
            continue
        if lag in periods:
            yield i - matched - lag, matched + size - 1 + lag, lag
        lag, matched = distance, 1
    if lag in periods:
        yield len(contexts) - matched - lag, matched + size - 1 + lag, lag


def find_runs(words: list, min_length: int = 24, min_periods: int = 3) -> list[tuple[int, int, int]]:
    """All maximal stretches (start, length, smallest period) of at least ``min_length`` words and ``min_periods`` periods.

    A run of period q matches itself at distance q over at least ``reach`` words. Contexts
    of at least q words recur no nearer than q within it, so the latest earlier
    place gives its period. Contexts double in length until no longer period fits.
    """
    if min_periods < 3:
        raise ValueError("runs need at least three periods")
    reach = min_length - min_length // min_periods
    known: dict = {}
    contexts = [known.setdefault(w, len(known)) for w in words]
    size, shortest, found = 1, 1, []
    while shortest * min_periods <= len(words) and len(contexts) > 0:
        if size * 2 > reach or shortest > 1:
            found += [r for r in _matches(contexts, size, range(shortest, size + 1))
                      if r[1] >= max(min_length, min_periods * r[2])]
            shortest = size + 1
        pairs: dict = {}
        contexts = [pairs.setdefault(pair, len(pairs)) for pair in zip(contexts, contexts[size:])]
        size *= 2
    return sorted((start, length, period) for start, length, period in found)


def collapse_runs(words: list, runs: list[tuple[int, int, int]]) -> list:
    """The words without those that a run contains after its first period."""
    kept, end = [], 0
    for first, last in sorted((start + period, start + length) for start, length, period in runs):
        if first > end:
            kept += words[end:first]
        end = max(end, last)
    return kept + words[end:]


def periodic_runs(text: str | Column, min_length: int = 24, min_periods: int = 3) -> Column:
    """Runs of each whole text and what is left when each is collapsed to its first period.

    Returns a struct of ``n_words``, ``runs`` (start word, length in words and period, by
    start) and ``collapsed``, the kept words joined by single spaces. Words are parted by ASCII
    white space. Null and empty texts have no words and an empty ``collapsed``. Texts are treated
    one by one, so repeated rows get equal results.
    """
    def run(texts: pa.Array) -> pa.Array:
        out = []
        for text in texts:
            words = text.as_py().encode().split()  # bytes are split at ASCII white space alone
            runs = find_runs(words, min_length, min_periods)
            out.append({"n_words": len(words), "runs": [dict(zip(("start", "length", "period"), r)) for r in runs],
                        "collapsed": b" ".join(collapse_runs(words, runs)).decode()})
        return pa.array(out, pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(
            [(c, pa.int64()) for c in ("start", "length", "period")]))), ("collapsed", pa.string())]))

    return F.arrow_udf(run, f"struct<n_words:bigint,runs:{RUNS},collapsed:string>")(plain(text))
