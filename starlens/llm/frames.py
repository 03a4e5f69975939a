"""Patched frame-of-reference coding of integer sequences.

Integers are cut into blocks of 256. A block stores its minimum, and each value's distance
from it at one bit width, wide enough for most of the block; the high bits of the few
larger distances go to an exception list. An index gives where each block's bits start,
so a block can be read without the others.

Layout of a coded sequence, little-endian: count (u32), number of exceptions (u32), then for
every block minimum (u32), start of its bits in 8-byte words (u32), exception count (u16)
and width (u8), then all exceptions' places (u8) and high bits (u32), then the packed words.
"""

from __future__ import annotations

import numpy as np

BLOCK = 256
LANES = 64


def _spots(width: int):
    """For each of 64 lanes: word, shift, and whether its value runs on into the next word."""
    for lane in range(LANES):
        word, shift = divmod(lane * width, 64)
        yield lane, word, np.uint64(shift), shift + width > 64


def encode(values: np.ndarray, percentile: int = 95) -> bytes:
    """``values`` (0 .. 2**32 - 1) as bytes; ``percentile`` of each block's distances fit its width."""
    n = len(values)
    blocks = -(-n // BLOCK)
    if not n:
        return np.zeros(2, "<u4").tobytes()
    padded = np.full(blocks * BLOCK, values[-1], np.uint32)
    padded[:n] = values
    grid = padded.reshape(blocks, BLOCK)
    low = grid.min(axis=1)
    apart = grid - low[:, None]
    bits = np.frexp(apart.astype(np.float64))[1].astype(np.uint8)
    width = np.partition(bits, BLOCK * percentile // 100 - 1, axis=1)[:, BLOCK * percentile // 100 - 1]
    rows, places = np.nonzero(bits > width[:, None])
    high = apart[rows, places] >> width[rows]
    counts = np.bincount(rows, minlength=blocks)
    sizes = width.astype(np.int64) * (BLOCK // LANES)
    starts = np.cumsum(sizes) - sizes
    words = np.zeros(int(sizes.sum()), np.uint64)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        lanes = np.ascontiguousarray((apart[own] & np.uint32((1 << w) - 1)).reshape(-1, LANES).T.astype(np.uint64))
        packed = np.zeros((w, lanes.shape[1]), np.uint64)
        for lane, word, shift, over in _spots(w):
            packed[word] |= lanes[lane] << shift
            if over:
                packed[word + 1] |= lanes[lane] >> (np.uint64(64) - shift)
        words[starts[own][:, None] + np.arange(w * (BLOCK // LANES))] = packed.T.reshape(len(own), -1)
    return b"".join([np.array([n, len(rows)], "<u4").tobytes(), low.astype("<u4").tobytes(), starts.astype("<u4").tobytes(),
                     counts.astype("<u2").tobytes(), width.tobytes(), places.astype(np.uint8).tobytes(),
                     high.astype("<u4").tobytes(), words.astype("<u8").tobytes()])


def decode(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """The integers of blocks ``first`` to ``last`` (exclusive; to the end by default)."""
    n, exceptions = np.frombuffer(data, "<u4", 2).tolist()
    blocks, at = -(-n // BLOCK), 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        out = np.frombuffer(data, kind, count, at)
        at += out.nbytes
        return out

    low, starts, counts, width = take("<u4", blocks), take("<u4", blocks), take("<u2", blocks), take("u1", blocks)
    places, high = take("u1", exceptions), take("<u4", exceptions)
    words = np.frombuffer(data, "<u8", offset=at)
    first = min(first, blocks)
    last = blocks if last is None else max(first, min(last, blocks))
    ends = np.cumsum(counts, dtype=np.int64)
    listed = slice(int(ends[first - 1]) if first else 0, int(ends[last - 1]) if last else 0)
    rows = np.repeat(np.arange(last - first), counts[first:last])
    low, starts, width = low[first:last], starts[first:last].astype(np.int64), width[first:last]
    grid = np.zeros((last - first, BLOCK), np.uint32)
    for w in np.unique(width[width > 0]).tolist():
        own = np.flatnonzero(width == w)
        packed = np.ascontiguousarray(words[starts[own][:, None] + np.arange(w * (BLOCK // LANES))].reshape(-1, w).T)
        lanes = np.empty((LANES, packed.shape[1]), np.uint64)
        for lane, word, shift, over in _spots(w):
            lanes[lane] = packed[word] >> shift
            if over:
                lanes[lane] |= packed[word + 1] << (np.uint64(64) - shift)
        grid[own] = (lanes & np.uint64((1 << w) - 1)).T.reshape(len(own), BLOCK)
    grid[rows, places[listed]] |= high[listed] << width[rows]
    grid += low[:, None]
    return grid.reshape(-1)[:max(0, n - first * BLOCK)]
