"""Histogram decision trees over coded inputs, held as flat arrays.

Every input is a small whole number (the bin of its value), and every row may
stand for many equal ones through its weight. A tree has one value per output
in each leaf, so one tree serves all classes of a classifier.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from wayfare.executor_code import travels_with_tasks

travels_with_tasks(__name__)

#: With more outputs than this, splits are chosen on random combinations of them.
MOST_SPLIT_OUTPUTS = 4
COMBINATIONS = 4
#: Numbers that one step on a block of rows may take, so that they stay in the processor's cache.
BLOCK = 25_000


@dataclass
class Trees:
    """Trees side by side: a node's children are ``left`` and ``left + 1``; a leaf leads to itself.

    ``own`` is the place of a leaf's row in ``values``; None while every node has a row.
    ``gains`` is what the splits on each input won while the trees were grown; it isn't stored with them.
    """
    roots: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    values: np.ndarray
    depth: int
    own: np.ndarray | None = None
    gains: np.ndarray | None = None

    def leaves(self, codes: np.ndarray, trees: np.ndarray | slice = slice(None)) -> np.ndarray:
        """The row of ``values`` of the leaf that each row of ``codes`` (inputs x rows) reaches in each of ``trees``."""
        node = np.repeat(self.roots[trees][:, None], codes.shape[1], axis=1)
        row = np.arange(codes.shape[1])
        for _ in range(self.depth):
            node = self.left[node] + (codes[self.feature[node], row] > self.cut[node])
        return self.own[node]

    def with_leaf_values(self) -> "Trees":
        """The same trees without the values of inner nodes, which no row ends in."""
        ends = self.left == np.arange(len(self.left))
        return replace(self, values=self.values[ends], own=(np.cumsum(ends) - 1).astype(np.int32))

    def total(self, codes: np.ndarray, trees: np.ndarray | slice = slice(None), out: np.ndarray | None = None) -> np.ndarray:
        """Sum of the trees' values per row (rows x outputs), added to ``out`` if given."""
        out = np.zeros((codes.shape[1], self.values.shape[1])) if out is None else out
        for at in range(0, codes.shape[1], 2000):
            for leaf in self.leaves(codes[:, at:at + 2000], trees):
                out[at:at + 2000] += self.values[leaf]
        return out

    def changes(self, codes: np.ndarray, moved: np.ndarray) -> np.ndarray:
        """How each row's total moves when one input at a time takes its code in ``moved`` (rows x inputs).

        A path leaves the row's own at the first node that tells the two codes of its input apart, so only
        the rest of such paths is followed.
        """
        inputs, out = len(codes), np.zeros((codes.shape[1], len(codes)))
        for at in range(0, codes.shape[1], 500):
            own, other = codes[:, at:at + 500], moved[:, at:at + 500]
            rows = own.shape[1]
            node, row = np.repeat(self.roots[:, None], rows, axis=1).ravel(), np.tile(np.arange(rows), len(self.roots))
            left_by, parted = np.zeros(len(node), dtype=np.int64), []
            for _ in range(self.depth):
                feature, cut, child = self.feature[node], self.cut[node], self.left[node]
                right = own[feature, row] > cut
                leaves = np.nonzero(right != (other[feature, row] > cut))[0]
                leaves = leaves[(left_by[leaves] >> feature[leaves]) & 1 == 0]
                left_by[leaves] |= 1 << feature[leaves].astype(np.int64)
                parted.append((leaves, feature[leaves], child[leaves] + ~right[leaves]))
                node = child + right
            path, changed, off = (np.concatenate(x) for x in zip(*parted)) if parted else (np.zeros(0, dtype=np.int64),) * 3
            of = row[path]
            for _ in range(self.depth):
                feature = self.feature[off]
                code = np.where(feature == changed, other[feature, of], own[feature, of])
                off = self.left[off] + (code > self.cut[off])
            moves = self.values[self.own[off], 0].astype(np.float64) - self.values[self.own[node[path]], 0]
            out[at:at + 500] = np.bincount(of * inputs + changed, moves, rows * inputs).reshape(rows, inputs)
        return out

    def to_bytes(self) -> bytes:
        out = io.BytesIO()
        np.savez_compressed(out, roots=self.roots, feature=self.feature, cut=self.cut, left=self.left,
                            values=self.values.astype(np.float32), own=self.own, depth=self.depth)
        return out.getvalue()

    @staticmethod
    def from_bytes(data: bytes) -> "Trees":
        arrays = dict(np.load(io.BytesIO(data)))
        return Trees(**{**arrays, "depth": int(arrays["depth"])})

    def pieces(self, most: int) -> Iterator["Trees"]:
        """The same trees in order, a few at a time: about ``most`` leaf values in each piece."""
        ends = np.append(self.roots[1:], len(self.left))
        leaves = np.cumsum(self.left == np.arange(len(self.left)))[ends - 1]
        group = leaves * self.values.shape[1] // most
        for trees in np.split(np.arange(len(ends)), np.nonzero(np.diff(group))[0] + 1):
            a, b = self.roots[trees[0]], ends[trees[-1]]
            first = leaves[trees[0] - 1] if trees[0] else 0
            yield Trees(self.roots[trees] - a, self.feature[a:b], self.cut[a:b], self.left[a:b] - a,
                        self.values[first:leaves[trees[-1]]], self.depth, self.own[a:b] - first)

    @staticmethod
    def joined(parts: list["Trees"]) -> "Trees":
        if len(parts) == 1:
            return parts[0]
        starts = np.cumsum([0] + [len(p.feature) for p in parts[:-1]])
        rows = np.cumsum([0] + [len(p.values) for p in parts[:-1]])
        join = lambda name: np.concatenate([getattr(p, name) for p in parts])
        return Trees(np.concatenate([p.roots + s for p, s in zip(parts, starts)]), join("feature"), join("cut"),
                     np.concatenate([p.left + s for p, s in zip(parts, starts)]), join("values"),
                     max(p.depth for p in parts),
                     np.concatenate([p.own + s for p, s in zip(parts, rows)]).astype(np.int32),
                     None if parts[0].gains is None else sum(p.gains for p in parts))


@dataclass(frozen=True)
class Growth:
    """How an ensemble is grown. ``step`` 0 is a forest of independent trees, else boosting."""
    trees: int
    depth: int
    step: float = 0.0
    share: float = 1.0
    min_leaf: int = 1


def _grow(codes, bins, weight, target, growth, inputs_per_level, rnd):
    """Grow one tree level by level; returns it and the leaf of each row.

    One table of sums per level holds all bins of the inputs drawn for it, side by
    side. The gain of a split is the drop in squared error of the target's means.
    """
    used, bins = np.nonzero(np.array(bins) > 1)[0], np.array(bins)
    feature, cut, left, gains = [0], [255], [0], np.zeros(len(bins))
    node, level = np.zeros(codes.shape[1], dtype=np.int64), np.array([0])
    for _ in range(growth.depth if len(used) else 0):
        drawn = used if inputs_per_level >= len(used) else np.sort(rnd.choice(used, inputs_per_level, replace=False))
        m, ends = len(level), np.cumsum(bins[drawn])
        starts = ends - bins[drawn]
        of_column = np.repeat(np.arange(len(drawn)), bins[drawn])
        slots = np.full(len(feature), m)  # rows of finished leaves count in a place of their own
        slots[level] = np.arange(m)
        slot = slots[node]
        low, *parts = tables = [np.empty((m, ends[-1])) for _ in range(1 + len(target))]
        for i, start, end in zip(drawn, starts, ends):  # one input at a time stays in the processor's cache
            at = slot * bins[i] + codes[i]
            for table, x in zip(tables, (weight, *target)):
                table[:, start:end] = np.bincount(at, x, (m + 1) * bins[i])[:m * bins[i]].reshape(m, -1)
        all_w = low[:, :ends[0]].sum(axis=1, keepdims=True)
        low = _running(low, ends)
        high = all_w - low
        gain, before = np.zeros_like(low), 0.0
        with np.errstate(divide="ignore", invalid="ignore"):
            for part in parts:
                total = part[:, :ends[0]].sum(axis=1, keepdims=True)
                part = _running(part, ends)
                gain += part * part / low + (total - part) ** 2 / high
                before += (total * total / all_w)[:, 0]
        closed = (low < growth.min_leaf) | (high < growth.min_leaf)
        closed[:, ends - 1] = True
        gain[closed] = -np.inf
        best = gain.argmax(axis=1)
        top = gain[np.arange(m), best]
        split = top > before + 1e-9 * (1 + np.abs(before))
        start, new = len(feature), 2 * int(split.sum())
        best_f, best_cut = drawn[of_column[best]], best - starts[of_column[best]]
        gains += np.bincount(best_f[split], (top - before)[split], len(bins))
        first = start + 2 * (np.cumsum(split) - 1)
        for n, f, c, child in zip(level[split], best_f[split], best_cut[split], first[split]):
            feature[n], cut[n], left[n] = f, c, child
        left += range(start, start + new)
        feature += [0] * new
        cut += [255] * new
        rows = np.nonzero(np.append(split, False)[slot])[0]
        own = slot[rows]
        node[rows] = first[own] + (codes.ravel().take(best_f[own] * codes.shape[1] + rows) > best_cut[own])
        # Nodes too small to split are done; others get further inputs on the next level.
        level = np.append(level[~split] if len(drawn) < len(used) else [], np.arange(start, start + new)).astype(np.int64)
        level = level[np.bincount(node, weight, len(feature))[level] >= 2 * growth.min_leaf]
        if not len(level):
            break
    return Trees(np.array([0]), np.array(feature, dtype=np.int16), np.array(cut, dtype=np.uint8),
                 np.array(left, dtype=np.int32), np.zeros((len(feature), 1)), growth.depth, gains=gains), node


def _running(table, ends):
    """Running sums within each input's columns."""
    out = table.cumsum(axis=1)
    before = np.repeat(np.concatenate([np.zeros((len(out), 1)), out[:, ends[:-1] - 1]], axis=1), np.diff(ends, prepend=0), axis=1)
    return out - before


def _by_leaf(leaf, n_nodes, share, values, squares=False):
    """Per leaf, the sum of ``share`` x ``values`` over its rows, and of ``share`` x ``values`` squared if asked.

    Rows are taken in blocks that fit the processor's cache.
    """
    if values.shape[1] == 1 and not squares:
        return np.bincount(leaf, share * values[:, 0], n_nodes)[:, None]
    order = np.argsort(leaf, kind="stable")
    order = order[share[order] > 0]
    out = np.zeros((2 if squares else 1, n_nodes, values.shape[1]))
    step = min(512, max(16, BLOCK // values.shape[1]))
    for at in range(0, len(order), step):
        rows = order[at:at + step]
        own, part = np.unique(leaf[rows]), values[rows]
        member = (own[:, None] == leaf[rows]) * share[rows].astype(values.dtype)
        out[0, own] += member @ part
        if squares:
            out[1, own] += member @ (part * part)
    return out if squares else out[0]


def _combinations(width, rnd):
    """Few outputs as they are; many as random signed sums, whose squares have the same mean."""
    if width <= MOST_SPLIT_OUTPUTS:
        return np.eye(width, dtype=np.float32)
    return rnd.choice(np.array([-1, 1], dtype=np.float32), (width, COMBINATIONS))


def forest(codes, bins, weight, sums, growth: Growth, seed: int) -> Trees:
    """Independent trees on random draws of the rows; a leaf holds the mean of ``sums`` per row."""
    rnd, out = np.random.default_rng(seed), []
    per_split = max(1, int(len(bins) ** 0.5))
    for _ in range(growth.trees):
        drawn = rnd.poisson(weight).astype(np.float64)
        if not drawn.any():
            drawn = weight.astype(np.float64)
        part = (drawn / weight)[:, None].astype(sums.dtype)
        tree, leaf = _grow(codes, bins, drawn, (sums @ _combinations(sums.shape[1], rnd) * part).T.astype(np.float64),
                           growth, per_split, rnd)
        n = np.maximum(np.bincount(leaf, drawn, len(tree.feature)), 1e-12)
        total = _by_leaf(leaf, len(tree.feature), drawn / weight, sums)
        tree.values = (total / n[:, None] / growth.trees).astype(np.float32)
        tree.gains = tree.gains / max(tree.gains.sum(), 1e-300)  # each tree has the same say
        out.append(tree.with_leaf_values())
    return Trees.joined(out)


def soft_max(scores):
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def boosted(codes, bins, weight, sums, growth: Growth, seed: int, classes: bool) -> tuple[Trees, np.ndarray]:
    """Trees that each correct the sum of those before; returns them and the starting scores.

    Labels (``classes``) use the softmax loss with Newton steps, numbers the squared error.
    """
    rnd, out, (n, k) = np.random.default_rng(seed), [], sums.shape
    start = sums.sum(axis=0) / weight.sum()
    if classes:
        start = np.log(np.maximum(start, 1e-9))
    scores = np.tile(start.astype(sums.dtype), (n, 1))
    now = np.empty_like(scores) if classes else scores
    held, label = np.nonzero(sums)
    step = max(16, BLOCK // k)
    # Inputs whose bins equal an earlier one's can't add a split.
    first = {row.tobytes(): i for i, row in reversed(list(enumerate(codes)))}
    bins = [b if first[row.tobytes()] == i else 1 for i, (b, row) in enumerate(zip(bins, codes))]
    amount = sums[held, label]
    for _ in range(growth.trees):
        mix = _combinations(k, rnd).astype(sums.dtype)
        expected = np.empty((n, mix.shape[1]), dtype=sums.dtype)
        for at in range(0, n, step):
            if classes:
                now[at:at + step] = soft_max(scores[at:at + step])
            expected[at:at + step] = now[at:at + step] @ mix
        drawn = weight.astype(np.float64) if growth.share >= 1 else rnd.binomial(weight, growth.share).astype(np.float64)
        slopes = [(np.bincount(held, amount * m[label], n) - weight * e) * (drawn / weight) for m, e in zip(mix.T, expected.T)]
        tree, leaf = _grow(codes, bins, drawn, slopes, growth, len(bins), rnd)
        share, nodes = drawn / weight, len(tree.feature)
        found = np.bincount(leaf[held] * k + label, amount * share[held], nodes * k).reshape(nodes, k)
        if classes:
            likely, squared = _by_leaf(leaf, nodes, drawn, now, squares=True)
            tree.values = growth.step * (k - 1) / k * (found - likely) / (likely - squared + 1.0)
        else:
            tree.values = growth.step * (found - _by_leaf(leaf, nodes, drawn, now)) / np.maximum(
                np.bincount(leaf, drawn, nodes), 1e-12)[:, None]
        tree.values = tree.values.astype(np.float32)
        for at in range(0, n, step):
            scores[at:at + step] += tree.values[leaf[at:at + step]]
        out.append(tree.with_leaf_values())
    return Trees.joined(out), start
