"""Words and word shingles of whole texts as 64-bit hashes, computed on Arrow batches.

A word is a run of bytes other than space and the control characters 0x09-0x0D; A-Z count
as a-z. Words are hashed in bulk straight from the batch's byte buffer, so no task ever
builds a Python string per word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_LETTER = mix(LOWER.astype(np.uint64) + np.uint64(1))
#: Values for hashes that tell A-Z from a-z.
EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: Letters, digits and every character beyond ASCII: words without their punctuation.
ALPHANUMERIC = np.array([c > 127 or chr(c).isalnum() for c in range(256)])
_SHINGLE = mix(np.arange(101, 111, dtype=np.uint64)) | np.uint64(1)


def _power(name: str, base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64; kept by each worker."""
    if name not in _powers or len(_powers[name]) < n:
        factors = np.full(max(n, SLICE_BYTES), base % 2**64, np.uint64)
        factors[0] = 1
        _powers[name] = np.multiply.accumulate(factors)
    return _powers[name]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of text, or one longer text each."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def in_slices(texts: pa.Array, compute: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """``compute`` of all texts, a bounded part of them at a time."""
    parts = [compute(x.column(0)) for x in slices(iter([pa.record_batch([texts], names=["text"])]))]
    return pa.concat_arrays(parts) if parts else compute(texts)


def hash_words(texts: pa.Array, inside: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin (one more entry than texts).

    Null texts have no words. ``inside`` tells for each byte whether words hold it.
    """
    return words_and_ends(texts, inside)[:2]


def locate_words(texts: pa.Array, inside: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, the first and last byte of each word in them, and where each text's words begin."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1]
    first, n = int(offsets[0]), int(offsets[-1] - offsets[0])
    if not n:
        return np.empty(0, np.uint8), np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + n]
    offsets = offsets.astype(np.int64) - first
    inside = inside[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    at = offsets[:-1][full]
    begins[at] = inside[at]
    at = offsets[1:][full] - 1
    ends[at] = inside[at]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    return data, begins, ends, np.searchsorted(begins, offsets)


def hash_spans(data: np.ndarray, begins: np.ndarray, ends: np.ndarray, letters: np.ndarray = _LETTER) -> np.ndarray:
    """A hash of the bytes from each of ``begins`` to its end, both included; ``letters`` gives each byte's value."""
    if not len(begins):
        return np.empty(0, np.uint64)
    terms = letters[data]
    terms *= _power("up", _BASE, len(data))[:len(data)]
    head = terms[begins]
    sums = np.cumsum(terms, dtype=np.uint64, out=terms)
    return mix((sums[ends] - sums[begins] + head) * _power("down", pow(_BASE, -1, 2**64), len(data))[begins])


def words_and_ends(texts: pa.Array, inside: np.ndarray = _IS_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``hash_words``, and the last byte of each word, A-Z as a-z."""
    data, begins, ends, offsets = locate_words(texts, inside)
    return hash_spans(data, begins, ends), offsets, LOWER[data[ends]]


def shingles(hashes: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's runs of ``width`` words, repeats included, and their offsets.

    A text with fewer words has its whole sequence as its one shingle; one without words has none.
    """
    n = len(hashes)
    if not n:
        return hashes, np.zeros_like(offsets)
    lengths = np.diff(offsets)
    out = np.zeros(n, np.uint64)
    if n >= width:
        for k in range(width):
            out[:n - width + 1] += hashes[k:n - width + 1 + k] * _SHINGLE[k]
    keep = np.ones(n, bool)
    for k in range(1, width):
        keep[(offsets[1:] - k)[lengths >= k]] = False
    for i in np.flatnonzero((lengths > 0) & (lengths < width)):
        a, b = offsets[i], offsets[i + 1]
        out[a] = (hashes[a:b] * _SHINGLE[:b - a]).sum(dtype=np.uint64) + np.uint64(b - a)
        keep[a] = True
    counts = np.where(lengths >= width, lengths - width + 1, lengths > 0)
    return mix(out[keep]), np.concatenate([[0], np.cumsum(counts)])


def sets(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """The distinct values of each text, ascending."""
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        part = np.sort(hashes[a:b])
        if b - a > 1:
            part = part[np.concatenate([[True], part[1:] != part[:-1]])]
        yield part
