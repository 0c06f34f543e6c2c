"""Toxicity by compression distance: which of two dictionaries shortens a text more."""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayfare.executor_code import travels_with_tasks
from wayfare.llm.common import TEXT_KEYS, plain, text_keys

travels_with_tasks(__name__)

WINDOW, STEP = 96, 72  # bytes


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries and the weights that turn window distances into a probability."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]


def sample_labelled(docs: DataFrame, labels: DataFrame, per_class: tuple[int, int] = (6000, 2000),
                    id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> list[tuple[str, int]]:
    """Different labelled texts, at most ``per_class`` ordinary and toxic ones.

    Texts are taken in the order of their hashes, so the sample doesn't depend on
    how the rows are partitioned, and copies count once. Null labels are left out.
    """
    known = (docs.select(F.col(id_col).alias("id"), *text_keys(text_col))
             .join(labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")), "id")
             .groupBy(*TEXT_KEYS).agg(F.max("label").alias("label")))
    chosen = [known.filter(F.col("label") == k).orderBy(*TEXT_KEYS).limit(n) for k, n in enumerate(per_class)]
    rows = (docs.select(plain(text_col).alias("text"), *text_keys(text_col))
            .join(F.broadcast(chosen[0].unionByName(chosen[1])), TEXT_KEYS)  # sum(per_class) rows at most
            .dropDuplicates(TEXT_KEYS).orderBy(*TEXT_KEYS).select("text", "label").collect())
    return [(r["text"], r["label"]) for r in rows]


def _telling_words(texts: list[tuple[str, int]], least_gain: float = 6.0, least_log_ratio: float = 2.5,
                   discount: float = 0.75) -> list[str]:
    """Words that set toxic texts apart, the weakest first.

    Word beginnings are picked by how far they tell the classes apart. Each pick
    lowers the weight of the toxic texts that have it, so words that merely
    occur in several versions of one text gain too little to be picked. Of each
    beginning, its most frequent words in toxic texts are returned.
    """
    count, size = (Counter(), Counter()), Counter(label for _, label in texts)
    full, weight, having = Counter(), [], defaultdict(list)
    for text, label in texts:
        own = set(text.lower().split())
        parts = own | {w[:k] for w in own for k in (4, 5, 6, 7) if len(w) > k}
        count[label].update(parts)
        if label:
            full.update(own)
            for part in parts:
                having[part].append(len(weight))
            weight.append(1.0)
    ratio = {p: math.log((count[1][p] / size[1]) / ((count[0][p] + 0.5) / max(1, size[0]))) for p in having}
    queue = [(-len(at) * ratio[p], -len(p), p) for p, at in having.items()
             if len(at) >= 3 and ratio[p] >= least_log_ratio]
    heapq.heapify(queue)
    picked: dict[str, None] = {}
    while queue:
        _, _, part = heapq.heappop(queue)
        gain = sum(weight[i] for i in having[part]) * ratio[part]
        if gain < least_gain:
            continue
        if queue and gain < -queue[0][0] - 1e-9:
            heapq.heappush(queue, (-gain, -len(part), part))
            continue
        picked[part] = None
        for i in having[part]:
            weight[i] *= discount
    words = defaultdict(list)
    for word, n in sorted(full.items(), key=lambda x: (-x[1], x[0])):
        if n >= 2 and count[0][word] * 20 <= n:
            for part in {word, *(word[:k] for k in (4, 5, 6, 7))} & picked.keys():
                words[part].append(word)
    return list(dict.fromkeys(w for part in picked for w in (words[part][:25] or [part])))[::-1]


def _compressor(words: bytes) -> zstandard.ZstdCompressor:
    parameters = zstandard.ZstdCompressionParameters.from_level(
        3, source_size=WINDOW, dict_size=len(words), min_match=5, strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
    dictionary = zstandard.ZstdCompressionDict(words, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


class _Distances:
    """What the toxic dictionary saves over the ordinary one, window by window."""

    def __init__(self, ordinary: bytes, toxic: bytes):
        self.ordinary, self.toxic = _compressor(ordinary), _compressor(toxic)

    def features(self, text: str) -> list[float]:
        data = text.lower().encode()
        windows = [data[i:i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STEP), STEP)]
        saved = np.array([len(self.ordinary.compress(w)) - len(self.toxic.compress(w)) for w in windows])
        return [saved.mean(), saved.max(), *((saved >= k).mean() for k in (2, 3, 4)), math.log1p((saved >= 3).sum()), 1.0]


def train(texts: list[tuple[str, int]], frequent_words: int = 4000) -> ToxicityModel:
    """Build both dictionaries and calibrate the distances on the same texts.

    The ordinary dictionary holds the most frequent words of ordinary texts; the
    toxic one holds these too, at the same distance from its end, and before them
    the words that tell toxic texts apart. So windows without such words come out
    at a distance of zero. With only one class the score is its share: 0 or 1.
    """
    labels = np.array([label for _, label in texts], dtype=float)
    if not labels.any() or labels.all():
        return ToxicityModel(b"", b"", (math.inf if len(labels) and labels.all() else -math.inf,))
    telling = _telling_words(texts)
    frequent = Counter(w for text, label in texts if not label for w in set(text.lower().split()))
    common = [w for w, _ in sorted(frequent.items(), key=lambda x: (-x[1], x[0]))[:frequent_words] if w not in set(telling)]
    ordinary = f" {' '.join(reversed(common))} ".encode()
    toxic = f" {' '.join(telling)}".encode() + ordinary
    distances = _Distances(ordinary, toxic)
    x = np.array([distances.features(text) for text, _ in texts])
    scale = np.maximum(x.std(axis=0), 1e-6)
    scale[-1] = 1.0
    centre = np.append(x[:, :-1].mean(axis=0), 0.0)
    a, w = (x - centre) / scale, np.zeros(x.shape[1])
    for _ in range(50):  # Newton steps of a lightly penalised logistic regression
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        w += np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + 0.1 * np.eye(len(w)), a.T @ (labels - p) - 0.1 * w)
    raw = w / scale
    raw[-1] -= (raw[:-1] * centre[:-1]).sum()
    return ToxicityModel(ordinary, toxic, tuple(map(float, raw)))


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """The probability, from 0 to 1, that a text is toxic; null counts as empty."""
    if len(model.weights) == 1:
        return F.when(F.lit(model.weights[0] > 0), F.lit(1.0)).otherwise(F.lit(0.0))

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        distances, weights = _Distances(model.ordinary, model.toxic), np.array(model.weights)
        for texts in batches:
            logits = [float(np.dot(distances.features(t.as_py()), weights)) for t in texts]
            yield pa.array(1 / (1 + np.exp(-np.clip(logits, -30, 30))), pa.float64())

    return F.arrow_udf(score, "double")(plain(text))
