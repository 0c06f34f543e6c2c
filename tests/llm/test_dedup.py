"""Exact, line, near-duplicate and passage operators against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

from corpus_pipeline import drop_near_duplicates
from wayfare.llm.components import connected_components
from wayfare.llm.exact_dedup import exact_duplicates
from wayfare.llm.line_dedup import drop_common_lines
from wayfare.llm.passages import shared_passages
from wayfare.llm.simhash import block_masks, simhash_duplicates, simhash_of


def words(rnd: random.Random, n: int) -> list[str]:
    return [f"w{rnd.randrange(30000)}" for _ in range(n)]


def test_one_row_of_each_group_of_copies_stays(documents):
    docs = documents([(3, "a"), (1, "a"), (1, "a"), (None, "a"), (5, None), (4, ""), (9, "b"), (None, "c")])
    for keep, best in (("smallest", 1), ("largest", 3)):
        rows = exact_duplicates(docs, keep=keep).collect()
        groups = defaultdict(list)
        for r in rows:
            groups[r["text_sha256"]].append(r)
        assert sorted(len(g) for g in groups.values()) == [1, 1, 2, 4]
        assert all(sum(r["kept"] for r in g) == 1 and {r["group_size"] for r in g} == {len(g)} for g in groups.values())
        assert {r["keep_id"] for g in groups.values() if len(g) == 4 for r in g} == {best}


def test_lines_of_enough_documents_go_in_every_spelling(documents):
    docs = documents([f"own {i}\n Shared\t\n\nend {i}" for i in range(3)] + ["shared", "SHARED\nshared", None, "É\né"])
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in drop_common_lines(docs, min_documents=5).collect()}
    assert got[1] == ("own 1\n\nend 1", 4, 1)
    assert got[3] == ("", 1, 1) and got[4] == ("", 2, 2) and got[5] == ("", 1, 0) and got[6] == ("É\né", 2, 0)


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "u BIGINT, v BIGINT")).collect()}
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}}
    assert connected_components(spark.createDataFrame([], "u BIGINT, v BIGINT")).count() == 0


def test_every_pair_within_the_distance_shares_a_block():
    rnd = random.Random(3)
    masks = block_masks(4)
    for _ in range(2000):
        flips = sum(1 << b for b in rnd.sample(range(64), 4))
        assert any(flips & m & (1 << 64) - 1 == 0 for m in masks)


def test_near_duplicates_equal_brute_force(documents):
    rnd = random.Random(4)
    texts = [None, "", "one word", "a b c d e"]
    for _ in range(8):
        base = words(rnd, 300)
        for _ in range(6):
            base = list(base)
            base[rnd.randrange(300)] = "changed"
            texts.append(" ".join(base))
    prints = [simhash_of(t or "", 4) & (1 << 64) - 1 for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r["doc_id"]: r["component_id"] for r in simhash_duplicates(documents(texts)).collect()}
    assert got == dict(enumerate(group))
    assert simhash_duplicates(documents([])).count() == 0


def test_near_duplicates_go_whatever_their_ids_are(spark, documents):
    rnd = random.Random(9)
    a, b, c, d = (" ".join(words(rnd, 100)) for _ in range(4))
    docs = documents([(None, a), (None, a), (None, b), (7, c), (7, d), (7, d), (8, c), (None, d)])
    kept = drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in kept.collect()) == sorted([(0, a), (0, b), (7, c), (7, d)])


def test_shared_passages_are_found_with_their_places(documents):
    rnd = random.Random(5)
    exact, fuzzy = words(rnd, 55), words(rnd, 120)
    changed = [w if i % 17 else "other" for i, w in enumerate(fuzzy)]
    docs = [(1, words(rnd, 200) + exact + words(rnd, 100)), (2, words(rnd, 30) + exact + words(rnd, 300)),
            (3, fuzzy + words(rnd, 20)), (4, words(rnd, 60) + changed), (5, words(rnd, 400)),
            (6, exact[:30] + words(rnd, 90))]
    rows = shared_passages(documents([(i, " ".join(t)) for i, t in docs] + [(7, None), (8, ""), (None, "x")])).collect()
    got = {(r["doc_id"], r["other_doc_id"]): r for r in rows}
    assert set(got) == {(2, 1), (4, 3)}
    assert tuple(got[2, 1])[1:3] == (30, 85) and got[2, 1]["similarity"] == 1
    assert 0.9 < got[4, 3]["similarity"] < 1 and got[4, 3]["end"] - got[4, 3]["start"] >= 115


def found_pairs(documents, texts):
    return {(r["doc_id"], r["other_doc_id"]): r for r in shared_passages(documents([" ".join(t) for t in texts])).collect()}


def test_a_shared_passage_is_found_though_earlier_documents_hold_its_parts(documents):
    rnd = random.Random(6)
    parts, whole = [], []
    for _ in range(100):
        passage = words(rnd, 65)
        parts += [words(rnd, 20) + passage[:45], passage[20:] + words(rnd, 20)]
        whole += [words(rnd, 30) + passage + words(rnd, 30), words(rnd, 10) + passage + words(rnd, 50)]
    got = found_pairs(documents, parts + whole)
    assert sum((i + 1, i) in got for i in range(200, 400, 2)) >= 97


def test_changed_passages_are_found_down_to_the_least_similarity(documents):
    rnd = random.Random(7)
    for every, length, least in ((6, 60, 95), (8, 60, 95), (10, 60, 95), (6, 100, 98)):
        texts = []
        for _ in range(100):
            passage = words(rnd, length)
            changed = [w if i % every else "other" for i, w in enumerate(passage)]
            texts += [words(rnd, 30) + passage + words(rnd, 30), words(rnd, 10) + changed + words(rnd, 50)]
        got = found_pairs(documents, texts)
        assert sum((i + 1, i) in got for i in range(0, 200, 2)) >= least, (every, length)


def test_repeated_lines_are_a_shared_passage(documents):
    rnd = random.Random(8)
    line, word = words(rnd, 12), ["again"]
    texts = [line + words(rnd, 200) + line * 100, line * 100, word * 300, words(rnd, 20) + word * 200]
    got = found_pairs(documents, texts)
    assert set(got) == {(1, 0), (3, 2)}
    assert got[1, 0]["end"] - got[1, 0]["start"] >= 1188 and got[3, 2]["end"] - got[3, 2]["start"] == 200
