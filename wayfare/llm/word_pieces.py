"""SentencePiece encoding and decoding: words share the work on their common prefixes."""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import plain

travels_with_tasks(__name__)

MARK = "▁"  # stands for a space
MARKED_WORD = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")


class PieceLattice:
    """The best segmentation of words into the pieces of a SentencePiece model.

    For each prefix of a word the forward pass keeps the best score and the
    last piece. Words are taken in sorted order, which walks the trie of their
    characters depth-first: what two neighbours have in common stays.

    In a unigram model scores are log probabilities, and the best sum wins. In a
    BPE model they are merge ranks, whose sum means nothing. There two pieces may
    follow each other only if merging their characters gives these two again;
    exactly one segmentation passes, the one that merging the word gives.
    """

    def __init__(self, model: bytes, remember: int = 400_000):
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(processor.vocab_size())
        special = {i for i in ids if processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)}
        self.ids = {processor.id_to_piece(i): i for i in ids if i not in special}
        self.scores = {piece: processor.get_score(i) for piece, i in self.ids.items()}
        self.bytes = {int(processor.id_to_piece(i)[3:-1], 16): i for i in ids if processor.is_byte(i)}
        self.unknown = processor.unk_id()
        self.ranked = all(float(s).is_integer() for s in self.scores.values())
        self.worst = min(self.scores.values()) - 10
        #: The scores of pieces, and minus infinity for what pieces merely end with.
        self.endings = {p[i:]: -np.inf for p in self.ids for i in range(1, len(p))} | self.scores
        self.remember = remember
        self.known: dict[str, bytes] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.whole: dict[str, bool] = {}
        self.texts = [b"" if i in special else processor.id_to_piece(i).replace(MARK, " ").encode() for i in ids]
        for value, i in self.bytes.items():
            self.texts[i] = bytes([value])

    def _merge(self, symbols: list[str]) -> list[str]:
        """Join neighbours whose union is a piece, the best and leftmost first."""
        score, none = self.scores.get, -np.inf
        ranks = [score(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while ranks and (best := max(ranks)) > none:
            at = ranks.index(best)
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del ranks[at]
            if at:
                ranks[at - 1] = score(symbols[at - 1] + symbols[at], none)
            if at < len(ranks):
                ranks[at] = score(symbols[at] + symbols[at + 1], none)
        return symbols

    def _usable(self, piece: str, before: str | None) -> bool:
        """Whether a BPE model can have ``piece``, and have it after ``before``."""
        if piece not in self.whole:
            self.whole[piece] = len(self._merge(list(piece))) == 1
        if before is None or not self.whole[piece]:
            return self.whole[piece]
        if (pair := (before, piece)) not in self.pairs:
            if len(self.pairs) > self.remember:
                self.pairs.clear()
            self.pairs[pair] = self._merge(list(before + piece)) == [before, piece]
        return self.pairs[pair]

    def _encode_words(self, words: list[str]) -> None:
        scores, pieces, previous, endings = [0.0], [None], "", self.endings
        for word in sorted(words):
            shared = 0
            for a, b in zip(word, previous):
                if a != b:
                    break
                shared += 1
            del scores[shared + 1:], pieces[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                best, choice = -np.inf, None
                for start in range(end - 1, -1, -1):
                    piece = word[start:end]
                    score = endings.get(piece, self.worst if start == end - 1 else None)
                    if score is None:
                        break  # no piece ends like this
                    if scores[start] + score > best and (not self.ranked or self._usable(piece, pieces[start])):
                        best, choice = scores[start] + score, piece
                        if self.ranked:
                            break
                scores.append(best)
                pieces.append(choice)
            out, end = [], len(word)
            while end:
                piece = pieces[end]
                end -= len(piece)
                if piece in self.ids:
                    out.append(self.ids[piece])
                else:
                    out += [self.bytes.get(b, self.unknown) for b in reversed(piece.encode())] if self.bytes else [self.unknown]
            self.known[word] = np.array(out[::-1], dtype="<i4").tobytes()
            previous = word

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The piece ids of each text. Texts get a space in front, except empty ones."""
        if len(self.known) > self.remember:
            self.known.clear()
        split = [MARKED_WORD.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts]
        different = set().union(*split)
        self._encode_words(list(different.difference(self.known)))
        own = {w: self.known[w] for w in different}.__getitem__  # a small table is faster to look up in
        return [np.frombuffer(b"".join(map(own, words)), dtype="<i4") for words in split]

    def decode(self, ids: list[int]) -> str:
        """The text of piece ids, without the space in front."""
        return b"".join(map(self.texts.__getitem__, ids)).decode(errors="replace").removeprefix(" ")


def encode_pieces(text: str | Column, model_file: str) -> Column:
    """The SentencePiece ids of a text column, an array of int; empty for null and empty texts."""
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model)
        for texts in batches:
            parts = []
            for at in range(0, len(texts), 1000):
                parts += lattice.encode(texts.slice(at, 1000).to_pylist())
            offsets = np.concatenate(([0], np.cumsum([len(p) for p in parts]))).astype(np.int32)
            yield pa.ListArray.from_arrays(offsets, np.concatenate([*parts, np.zeros(0, dtype=np.int32)]).astype(np.int32))

    return F.arrow_udf(run, "array<int>")(plain(text))


def decode_pieces(ids: str | Column, model_file: str) -> Column:
    """The text of a column of SentencePiece ids; null for null.

    The round trip is exact, but for the character U+2581, which becomes a space.
    """
    model = Path(model_file).read_bytes()

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lattice = PieceLattice(model)
        for rows in batches:
            yield pa.array([None if not r.is_valid else lattice.decode(r.values.to_numpy().tolist()) for r in rows], pa.string())

    return F.arrow_udf(run, "string")(ids)
