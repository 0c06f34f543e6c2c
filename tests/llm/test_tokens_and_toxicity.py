"""Tokenizers against their libraries, block files by round trip, toxicity on unseen texts."""

from __future__ import annotations

import os
import random

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from wayfare.llm.packed_blocks import pack, unpack
from wayfare.llm.token_files import read_token_files, write_token_files
from wayfare.llm.toxicity import toxicity_score, train
from wayfare.llm.word_pieces import decode_pieces, encode_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
RANDOM = random.Random(1)
TEXTS = [None, "", " ", "  two  spaces ", "line\n\n end\t", "日本 🙂 <s>", "a\x85b \x1c c", "<|endoftext|>", "a <|endoftext|>b  c", "aaaa" * 900] + [
    "".join(RANDOM.choice("ab  \n\t.,'sé日🙂the") for _ in range(RANDOM.randint(0, 80))) for _ in range(300)]


def test_blocks_of_any_values_come_back():
    rnd = np.random.default_rng(2)
    documents = [np.array(v, dtype="<u4") for v in ([], [0], [2 ** 32 - 1, 0], rnd.integers(0, 50000, 129),
                                                    np.append(rnd.integers(0, 9, 4000), 2 ** 31), [7] * 128)]
    packed = pack(documents)
    for want, got in zip(documents, unpack([(len(d), *p) for d, p in zip(documents, packed)])):
        assert (want == got).all() and len(want) == len(got)


def test_token_files_hold_all_ids_in_order(spark, documents, tmp_path):
    file = os.path.join(FOLDER, "byte_bpe_50k.json")
    write_token_files(documents(TEXTS), str(tmp_path / "tokens"), file)
    rows = {r["doc_id"]: r for r in read_token_files(spark, str(tmp_path / "tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(file), 0
    for i, text in enumerate(TEXTS):
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(rows[i]["ids"], dtype="<u4").tolist() == want and rows[i]["start"] == start
        start += len(want)


def test_word_pieces_equal_the_library_and_decode_exactly(documents):
    file = os.path.join(FOLDER, "piece_bpe_32k.model")
    coded = documents(TEXTS).select("doc_id", encode_pieces("text", file).alias("ids"))
    rows = {r["doc_id"]: r for r in coded.withColumn("decoded", decode_pieces("ids", file)).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    for i, text in enumerate(TEXTS):
        assert rows[i]["ids"] == library.encode(text or "") and rows[i]["decoded"] == (text or "")


def test_toxicity_tells_unseen_texts_apart(documents):
    common = [f"{a}{b}" for a in ("lor", "mip", "san", "ter", "vol") for b in ("em", "sum", "dola", "nire", "que")]
    text = lambda bad: " ".join([RANDOM.choice(common) for _ in range(80)] + [RANDOM.choice(("nastyword", "awfulterm"))] * 3 * bad
                                + [RANDOM.choice(common) for _ in range(40)])
    model = train([(text(i % 4 == 0), int(i % 4 == 0)) for i in range(400)])
    scored = documents([text(i % 2) for i in range(60)] + [None, ""]).select("doc_id", toxicity_score(model).alias("score"))
    scores = [r["score"] for r in scored.orderBy("doc_id").collect()]
    assert all((s >= 0.3) == bool(i % 2) for i, s in enumerate(scores[:60])) and all(0 <= s < 0.3 for s in scores[60:])
    for known, score in (([], 0.0), ([("a", 0)], 0.0), ([("a", 1)], 1.0)):
        assert documents(["x"]).select(toxicity_score(train(known))).first()[0] == score
