"""Token ids in patched frame-of-reference blocks.

A document's ids are cut into blocks of 128. A block stores its smallest id and
the differences from it, in as many bits as nine tenths of them need. Larger
differences are exceptions, listed behind the packed bits: their positions (a
byte each), then their values (four bytes each). ``INDEX`` describes a block in
the document's index, so that any block can be read alone.
"""

from __future__ import annotations

import numpy as np

BLOCK = 128
SHARE = 0.9
INDEX = np.dtype([("start", "<u4"), ("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
AT_ONCE = 4096  # blocks worked on together, which bounds the memory for single bits


def pack(documents: list[np.ndarray]) -> list[tuple[bytes, bytes]]:
    """The block index and the block data of each document's ids."""
    sizes = np.array([-(-len(ids) // BLOCK) for ids in documents])
    blocks = np.zeros((int(sizes.sum()), BLOCK), dtype="<u4")
    flat, at = blocks.reshape(-1), 0
    for ids, n in zip(documents, sizes):
        if n:
            flat[at:at + len(ids)] = ids
            flat[at + len(ids):at + n * BLOCK] = ids[-1]
            at += n * BLOCK
    index, data = np.zeros(len(blocks), dtype=INDEX), []
    for first in range(0, len(blocks), AT_ONCE):
        index[first:first + AT_ONCE], part = _pack_blocks(blocks[first:first + AT_ONCE])
        data += part
    lengths, out, at = np.array([len(d) for d in data], dtype=np.int64), [], 0
    for n in sizes:
        own = index[at:at + n]
        own["start"] = np.cumsum(lengths[at:at + n]) - lengths[at:at + n]
        out.append((own.tobytes(), b"".join(data[at:at + n])))
        at += n
    return out


def _pack_blocks(blocks: np.ndarray) -> tuple[np.ndarray, list[bytes]]:
    minimum = blocks.min(axis=1)
    above = blocks - minimum[:, None]
    rank = int(SHARE * BLOCK)
    usual = np.partition(above, rank, axis=1)[:, rank]
    width = np.ceil(np.log2(usual.astype(np.float64) + 1)).astype(np.uint8)
    outside = above >= (np.uint64(1) << width.astype(np.uint64))[:, None]
    row, column = np.nonzero(outside)
    values = above[row, column].astype("<u4")
    above[row, column] = 0
    packed: list[bytes] = [b""] * len(blocks)
    for w in np.unique(width[width > 0]):
        rows = np.nonzero(width == w)[0]
        bits = np.unpackbits(above[rows].view(np.uint8).reshape(len(rows), BLOCK, 4), axis=2, bitorder="little")[:, :, :w]
        for r, x in zip(rows.tolist(), np.packbits(bits.reshape(len(rows), -1), axis=1, bitorder="little")):
            packed[r] = x.tobytes()
    count = np.bincount(row, minlength=len(blocks))
    ends, column = np.cumsum(count), column.astype(np.uint8)
    for r in np.nonzero(count)[0].tolist():
        a, b = ends[r] - count[r], ends[r]
        packed[r] += column[a:b].tobytes() + values[a:b].tobytes()
    index = np.zeros(len(blocks), dtype=INDEX)
    index["minimum"], index["width"], index["exceptions"] = minimum, width, count
    return index, packed


def unpack(documents: list[tuple[int, bytes, bytes]]) -> list[np.ndarray]:
    """The ids of documents given as their number of ids, block index and block data."""
    indexes = [np.frombuffer(i, dtype=INDEX) for _, i, _ in documents]
    sizes = np.array([len(i) for i in indexes], dtype=np.int64)
    index = np.concatenate(indexes) if indexes else np.zeros(0, dtype=INDEX)
    lengths = np.array([len(d) for _, _, d in documents], dtype=np.int64)
    starts = index["start"].astype(np.int64) + np.repeat(np.cumsum(lengths) - lengths, sizes)
    data = np.frombuffer(b"".join(d for _, _, d in documents), dtype=np.uint8)
    blocks = np.concatenate([_unpack_blocks(index[a:a + AT_ONCE], starts[a:a + AT_ONCE], data)
                             for a in range(0, len(index), AT_ONCE)] or [np.zeros((0, BLOCK), dtype="<u4")])
    firsts = np.cumsum(sizes) - sizes
    return [blocks[a:a + n].reshape(-1)[:length] for (length, _, _), a, n in zip(documents, firsts, sizes)]


def _unpack_blocks(index: np.ndarray, starts: np.ndarray, data: np.ndarray) -> np.ndarray:
    above = np.zeros((len(index), BLOCK), dtype="<u4")
    for w in np.unique(index["width"][index["width"] > 0]).tolist():
        rows = np.nonzero(index["width"] == w)[0]
        bits = np.zeros((len(rows), BLOCK, 32), dtype=np.uint8)
        packed = data[starts[rows][:, None] + np.arange(w * BLOCK // 8)]
        bits[:, :, :w] = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, w)
        above[rows] = np.packbits(bits, axis=2, bitorder="little").reshape(len(rows), -1).view("<u4")
    count = index["exceptions"].astype(np.int64)
    row = np.repeat(np.arange(len(index)), count)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
    listed = starts[row] + index["width"][row].astype(np.int64) * (BLOCK // 8)
    value_at = listed + count[row] + 4 * nth
    above[row, data[listed + nth]] = data[value_at[:, None] + np.arange(4)].copy().view("<u4").reshape(-1)
    return above + index["minimum"][:, None]
