"""Periodic runs against a comparison of all distances."""

from __future__ import annotations

import hashlib
import random

from wayfare.llm.jobs import repeated_stretches
from wayfare.llm.periodic_runs import collapse_runs, find_runs, periodic_runs


def all_runs(words, least, periods):
    """Every distance is tried; of equal stretches the smallest period stays."""
    found = {}
    for q in range(1, len(words) // periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j + q - i >= max(least, periods * q):
                found.setdefault((i, j + q - i), q)
            i = max(j, i + 1)
    return sorted((*place, q) for place, q in found.items())


def made_up(rnd):
    words, kinds = [], rnd.choice([1, 2, 3, 8])
    while len(words) < rnd.randint(0, 150):
        words += [f"w{rnd.randrange(kinds)}" for _ in range(rnd.randint(1, 20))] * rnd.choice([1, 1, 2, 3, 5])
        words = words[:len(words) - rnd.choice([0, 0, 3])]
    return words


def test_runs_equal_a_search_at_every_distance():
    rnd = random.Random(5)
    for _ in range(800):
        words = made_up(rnd)
        for least, periods in ((24, 3), (6, 3), (10, 4), (1, 3)):
            assert find_runs(words, least, periods) == all_runs(words, least, periods)


def test_whole_texts_collapse_to_their_first_periods(spark, documents):
    rnd = random.Random(6)
    texts = [None, "", " \n", "a", "x " * 5000, "a\x85b " * 30, "日 本\t" * 20] + [" ".join(made_up(rnd)) for _ in range(60)]
    docs = documents(texts + texts[:9])
    rows = docs.select("doc_id", periodic_runs("text").alias("r")).select("doc_id", "r.*").collect()
    assert len(rows) == len(texts) + 9
    for r in rows:
        words = ((texts + texts[:9])[r["doc_id"]] or "").encode().split()
        runs = all_runs(words[:400], 24, 3) if len(words) < 400 else [(0, len(words), 1)]
        assert [tuple(x) for x in r["runs"]] == runs and r["n_words"] == len(words)
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        kept = [w for i, w in enumerate(words) if i not in dropped]
        assert collapse_runs(words, runs) == kept and r["collapsed"] == b" ".join(kept).decode()
    assert documents([]).select(periodic_runs("text")).count() == 0


def test_report_names_the_stretch_with_most_repeats(documents):
    """``a b c`` nine times, then ``d`` thirty times; made up for the test."""
    text = "a b c " * 9 + "d " * 30
    row, none = sorted(repeated_stretches(documents([text, None])).collect(), key=lambda r: r["doc_id"])
    assert (row["n_runs"], row["start"], row["length"], row["period"], row["exponent_milli"]) == (2, 27, 30, 1, 30000)
    assert row["runs_sha256"] == hashlib.sha256(b"0,27,3\n27,30,1\n").hexdigest()
    assert row["collapsed_sha256"] == hashlib.sha256(b"a b c d").hexdigest()
    assert (none["n_runs"], none["start"], none["exponent_milli"]) == (0, None, None)
    assert none["runs_sha256"] == none["collapsed_sha256"] == hashlib.sha256(b"").hexdigest()
