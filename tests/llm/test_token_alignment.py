"""Token alignment against the tokenizers' own libraries and byte ranges compared one by one."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import sentencepiece
from tokenizers import Tokenizer

from wayfare.llm.token_alignment import align_tokenizers, byte_level_vocabulary

FOLDER = os.environ["TOKENIZER_DIR"]
FIRST, SECOND = (os.path.join(FOLDER, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
RANDOM = random.Random(4)
TEXTS = [None, "", " ", "a", "  two  spaces ", "line\n\n end\t", "日本 🙂 <s>", "a\x85b \x1c c", "<|endoftext|> </s>", "under▁line",
         "ﬁne １２", "aaaa" * 900] + ["".join(RANDOM.choice("ab  \n\t.,'sé日🙂the") for _ in range(RANDOM.randint(0, 60)))
                                       for _ in range(150)]


def ranges(tokens):
    at, out = 0, []
    for t in tokens:
        out.append((at, at + len(t)))
        at += len(t)
    return out


def by_hand(texts):
    """Groups and links of every text, from byte ranges alone."""
    first, second = Tokenizer.from_file(FIRST), sentencepiece.SentencePieceProcessor(model_file=SECOND)
    first.encode_special_tokens = True
    bytes_of = {i: b for b, i in byte_level_vocabulary(Path(FIRST).read_text(encoding="utf-8")).items()}
    out = []
    for text in texts:
        a, b = first.encode(" " + (text or ""), add_special_tokens=False).ids, second.encode(text or "")
        pieces = [second.id_to_piece(i) for i in b]
        in_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, pieces)]
        in_a = [bytes_of[i] for i in a]
        if not text or b"".join(in_a) != (" " + text).encode() or b"".join(in_b) != (" " + text).encode():
            out.append(([], [], "", []))
            continue
        ra, rb = ranges(in_a), ranges(in_b)
        ends, groups, start = sorted({e for _, e in ra} & {e for _, e in rb}), [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, r) if start <= s and e <= end)
                                   for ids, r in ((a, ra), (b, rb))))
            start = end
        links = [(i, j) for i, (s, e) in zip(a, ra) for j, (t, f) in zip(b, rb) if s < f and t < e]
        out.append((a, b, ";".join(groups), links))
    return out


def test_groups_links_and_counts_equal_those_by_hand(documents):
    texts = TEXTS + TEXTS[:20]
    rows = {r["doc_id"]: r for r in align_tokenizers(documents(texts), FIRST, SECOND, keep_groups=True).collect()}
    want = by_hand(TEXTS)
    want += want[:20]
    in_docs = Counter(pair for *_, links in want for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in in_docs.items():
        most[a] = max(most[a], n)
    assert len(rows) == len(texts) and sum(bool(w[0]) for w in want) > 100
    for i, (a, b, groups, links) in enumerate(want):
        r = rows[i]
        assert (r["n_a"], r["n_b"], r["groups"], r["n_links"]) == (len(a), len(b), groups, len(links)), texts[i]
        assert r["n_groups"] == (groups.count(";") + 1 if groups else 0) and bool(r["groups_sha256"]) == bool(groups)
        assert r["count_sum"] == sum(in_docs[x] for x in links)
        assert r["n_best"] == sum(in_docs[x] == most[x[0]] for x in links)


def test_an_empty_table_gives_no_rows(documents):
    assert align_tokenizers(documents([]), FIRST, SECOND).count() == 0
