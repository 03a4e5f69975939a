"""Several different segmentations of each text into pieces, sampled without replacement.

A text's segmentations are the paths through a lattice of vocabulary pieces. Each path gets
its log-probability plus Gumbel noise, and the ``k`` paths with the highest sums are a
sample without replacement. They are found best first, without listing paths: the best sum
below a node of the lattice is drawn from the node's total probability, a node's best child
inherits it, and the other children wait together, with the best sum they can reach as
their place in the queue. Every path taken from the queue is one new segmentation.

All words of a batch advance through the lattice together. Random numbers are hashes of the
row's key, so a row's samples do not depend on the rows around it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from starlens.llm.words import mix, slices

LONGEST = 16
#: Text whose lattice is held at a time; it takes some 150 times as much memory.
SLICE_BYTES = 400_000
SPACE = 0x2581
BYTE_COST = -14.0
_FACTOR = 0x9E3779B97F4A7C15


def _hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Hashes of the substrings of 1, 2 .. ``LONGEST`` characters from every position."""
    value = np.zeros(len(codes), np.uint64)
    spread = mix(codes.astype(np.uint64) + np.uint64(1))
    for k in range(LONGEST):
        n = len(codes) - k
        if n > 0:
            value[:n] = value[:n] * np.uint64(_FACTOR) + spread[k:]
        yield value[:max(n, 0)]


class Lattice:
    """Pieces of a sentencepiece model with byte fallback, and their probabilities.

    The model's scores are ranks; a piece's probability falls with its rank as a word's does
    in prose (Zipf's law).
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.byte = self.model.piece_to_id("<0x00>")
        pieces = [(self.model.id_to_piece(i), i) for i in range(self.byte + 256, self.model.get_piece_size())]
        pieces = [(np.frombuffer(p.encode("utf-32-le"), np.uint32), i) for p, i in pieces if len(p) <= LONGEST]
        keys = np.array([list(_hashes(p))[len(p) - 1][0] for p, _ in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array([i for _, i in pieces])[order]
        rank = self.ids - self.byte - 255.0
        self.scores = -np.log(rank + 5) - np.log(np.log(len(rank)))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[(self.keys >> np.uint64(44)).astype(np.int64)] = True

    def build(self, codes: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every position of the words ``codes``, ``left`` characters from its word's end:
        piece ids by length (-1: none) and their chances summed up to each length."""
        ids = np.full((len(codes), LONGEST), -1, np.int32)
        scores = np.full((len(codes), LONGEST), -np.inf, np.float32)
        for k, value in enumerate(_hashes(codes)):
            at = np.flatnonzero(self.likely[(value >> np.uint64(44)).astype(np.int64)] & (left[:len(value)] > k))
            found = np.minimum(np.searchsorted(self.keys, value[at]), len(self.keys) - 1)
            same = self.keys[found] == value[at]
            ids[at[same], k], scores[at[same], k] = self.ids[found[same]], self.scores[found[same]]
        bare = ids[:, 0] < 0
        ids[bare, 0], scores[bare, 0] = -2, BYTE_COST
        total = np.zeros(len(codes) + LONGEST + 1, np.float32)
        order = np.argsort(left, kind="stable")
        bounds = np.searchsorted(left[order], np.arange(1, left.max() + 2))
        for r in range(len(bounds) - 1):
            at = order[bounds[r]:bounds[r + 1]]
            width = min(LONGEST, r + 1)
            ways = scores[at, :width] + total[at[:, None] + np.arange(1, width + 1)] * (np.arange(1, width + 1) < left[at, None])
            most = ways.max(axis=1)
            total[at] = most + np.log(np.exp(ways - most[:, None]).sum(axis=1))
            scores[at, :width] = np.exp(ways - total[at, None])
            scores[at, width:] = 0
        return ids, np.cumsum(scores, axis=1)


def _uniform(seeds: np.ndarray, place: np.ndarray, turn: int) -> np.ndarray:
    value = mix(seeds + mix(place.astype(np.uint64) * np.uint64(16) + np.uint64(turn)))
    return (value >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54


def _walk(chances, left, at, seeds, place, turn):
    """Sample a path from ``at`` to the end of each word: per step its word, position, length, chance."""
    word, steps = np.arange(len(at)), []
    while len(word):
        row = chances[at]
        size = (row < (_uniform(seeds, place, turn) * row[:, -1])[:, None]).sum(axis=1)
        size = np.minimum(size, LONGEST - 1)
        own = np.arange(len(at))
        steps.append((word, at, size, (row[own, size] - np.where(size > 0, row[own, size - 1], 0)) / row[:, -1]))
        more = left[at] > size + 1
        word, at, seeds, place = word[more], (at + size + 1)[more], seeds[more], (place + size + 1)[more]
    counts = np.zeros(len(own) if not steps else len(steps[0][0]), np.int64)
    for step in steps:
        counts[step[0]] += 1
    begin = np.cumsum(counts) - counts
    out = [np.empty(int(counts.sum()), kind) for kind in (np.int64, np.int64, np.int64, np.float64)]
    for t, step in enumerate(steps):
        for a, b in zip(out, step, strict=True):
            a[begin[step[0]] + t] = b
    return out


def _below(bound, place, noise):
    """Best noisy sum of paths with total log-probability ``place``, given that it is under ``bound``."""
    with np.errstate(divide="ignore", over="ignore"):
        return place - np.logaddexp(place - bound, np.log(-np.log(noise)))


def _sample(lattice: Lattice, texts: pa.Array, keys: np.ndarray, k: int):
    """Yields, text by text, up to ``k`` paths ``(ids by step, positions, log-probability, noisy sum)`` and the best sum left."""
    data = np.frombuffer("".join("▁" + (t or "").replace(" ", "▁") for t in texts.to_pylist()).encode("utf-32-le"), np.uint32)
    sizes = pc.fill_null(pc.utf8_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    ends = np.cumsum(sizes)
    space = data == SPACE
    cut = np.append(space[:-1] & ~space[1:], space[-1])  # before a word, with one space
    cut[ends - sizes] = True
    begins = np.flatnonzero(cut[:len(data)])
    lengths = np.diff(np.append(begins, len(data)))
    # Equal words share a lattice.
    bounds = np.append(begins, len(data))
    words = pa.BinaryArray.from_buffers(pa.binary(), len(begins), [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
    codes = np.frombuffer(b"".join(words.dictionary.to_numpy(zero_copy_only=False)), np.uint32)
    inside = np.diff(np.frombuffer(words.dictionary.buffers()[1], np.int32)[:len(words.dictionary) + 1]) // 4
    left = np.repeat(np.cumsum(inside), inside) - np.arange(len(codes))
    ids, chances = lattice.build(codes, left)
    origin = (np.cumsum(inside) - inside)[words.indices.to_numpy()]
    text = np.searchsorted(ends, begins, "right")
    place = begins - (ends - sizes)[text]
    seeds = mix(mix(keys.view(np.uint64)) + np.uint64(1))
    of_word = np.searchsorted(text, np.arange(len(texts) + 1))
    first = _walk(chances, left, origin, seeds[text], place, 0)
    of_step = np.searchsorted(first[0], of_word)
    bound = -np.log(-np.log(_uniform(seeds, np.zeros(len(seeds)), 1)))
    first[0] -= of_word[text[first[0]]]
    rows = [Row(float(bound[i]), *(x[of_step[i]:of_step[i + 1]] for x in first)) for i in range(len(texts))]
    for turn in range(k):
        live = [i for i, row in enumerate(rows) if row.top > -np.inf]
        for i in live:
            rows[i].take(ids, seeds[i], turn)
        if turn == k - 1:
            break
        # All new paths of the batch go on from their turning points together.
        starts, places, counts = [], [], []
        for i in (live := [i for i in live if rows[i].top > -np.inf]):
            row = rows[i]
            end = row.turn_off(chances, seeds[i], turn)
            later = origin[of_word[i] + row.word[row.since] + 1:of_word[i + 1]]
            row.onward = left[row.at[row.since]] > end
            starts.append(np.append(row.at[row.since] + end, later) if row.onward else later)
            places.append(np.arange(len(starts[-1])) * 64 + 1)
            counts.append(len(starts[-1]))
        if not live:
            break
        new = _walk(chances, left, np.concatenate(starts), np.repeat(seeds[live], counts), np.concatenate(places), 9 + turn) if sum(counts) else None
        ends = np.cumsum(counts)
        for i, begin, end in zip(live, ends - counts, ends, strict=True):
            own = slice(*np.searchsorted(new[0], [begin, end])) if new else slice(0, 0)
            rows[i].go_on([new[0][own] - begin, *(x[own] for x in new[1:])] if new else [np.empty(0, np.int64)] * 3 + [np.empty(0)])
    for row in rows:
        yield row.paths, row.top, codes


class Row:
    """A text's paths so far, and the queue of turnings not taken: at each step of a path, the other pieces."""

    def __init__(self, top, word, at, size, chance):
        self.top, self.word, self.at, self.size, self.chance = top, word, at, size, chance
        self.paths, self.queue, self.since, self.gone, self.rest = [], [], 0, (), None

    def take(self, ids, seed, turn) -> None:
        """Record the path at hand, queue its turnings, and find the best of all: ``top`` is its noisy sum."""
        log = np.log(np.maximum(self.chance, 1e-300))
        rest = np.maximum(0.0, 1 - self.chance)
        if self.rest is not None:
            rest[self.since] = self.rest
        rest[rest < 1e-6] = 0  # single precision tells no less
        with np.errstate(divide="ignore"):
            waits = _below(self.top, np.cumsum(log) - log + np.log(rest), _uniform(np.full(len(log), seed), np.arange(len(log)), 2 + turn))
        waits[:self.since] = -np.inf
        self.paths.append((ids[self.at, self.size], self.at, self.size, float(log.sum()), self.top))
        self.queue.append((waits, self.word, self.at, self.size, self.chance, {self.since: self.gone}))
        waits, self.word, self.at, self.size, self.chance, self.seen = max(self.queue, key=lambda q: q[0].max())
        self.since = int(waits.argmax())
        self.top = float(waits[self.since])
        waits[self.since] = -np.inf

    def turn_off(self, chances, seed, turn) -> int:
        """Choose another piece at the turning; returns its length."""
        row = chances[self.at[self.since]].astype(np.float64)
        options = np.diff(row, prepend=0) / row[-1]
        self.gone = (*self.seen.get(self.since, ()), int(self.size[self.since]))
        options[list(self.gone)] = 0
        sums = np.cumsum(options)
        self.pick = int(np.searchsorted(sums, sums[-1] * _uniform(np.array([seed]), np.array([self.since]), 8 + turn)[0]))
        self.chosen, self.rest = options[self.pick], max(0.0, sums[-1] - options[self.pick])
        return self.pick + 1

    def go_on(self, new) -> None:
        word, at, size, chance = new
        k = self.since
        self.word = np.concatenate([self.word[:k + 1], word + self.word[k] + (not self.onward)])
        self.at = np.concatenate([self.at[:k + 1], at])
        self.size = np.concatenate([self.size[:k], [self.pick], size])
        self.chance = np.concatenate([self.chance[:k], [self.chosen], chance])


def _expand(lattice: Lattice, ids: np.ndarray, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Write characters that no piece holds as their UTF-8 bytes."""
    bare = np.flatnonzero(ids == -2)
    if not len(bare):
        return ids
    spelled = [np.frombuffer(chr(codes[at[j]]).encode(), np.uint8).astype(np.int32) + lattice.byte for j in bare]
    counts = np.ones(len(ids), np.int64)
    counts[bare] = [len(x) for x in spelled]
    out = np.repeat(ids, counts)
    out[np.repeat(ids == -2, counts)] = np.concatenate(spelled)
    return out


_lattices: dict[str, Lattice] = {}


def _segment(batches: Iterator[pa.RecordBatch], model: str, k: int) -> Iterator[pa.RecordBatch]:
    if model not in _lattices:
        _lattices[model] = Lattice(model)
    lattice = _lattices[model]
    for batch in slices(batches, limit=SLICE_BYTES):
        keys = pc.fill_null(batch.column("doc_id"), -1).to_numpy()
        out = {"doc_id": [], "sample": [], "log_prob": [], "log_inclusion": []}
        pieces = []
        for doc_id, (paths, rest, codes) in zip(batch.column("doc_id").to_pylist(), _sample(lattice, batch.column("text"), keys, k), strict=True):
            for n, (ids, at, _, log, _) in enumerate(paths):
                apart = log - rest
                # Chance of a noisy sum above the best one left out, for small and large ones alike.
                inclusion = 0.0 if rest == -np.inf else apart if apart < -30 else float(np.log(-np.expm1(-np.exp(min(apart, 50)))))
                for name, value in zip(out, (doc_id, n + 1, log, inclusion), strict=True):
                    out[name].append(value)
                pieces.append(_expand(lattice, ids, at, codes))
        offsets = np.cumsum([0, *map(len, pieces)]).astype(np.int32)
        yield pa.record_batch([pa.array(out["doc_id"], pa.int64()), pa.array(out["sample"], pa.int32()), pa.array(out["log_prob"], pa.float64()),
                               pa.array(out["log_inclusion"], pa.float64()), pa.ListArray.from_arrays(offsets, np.concatenate(pieces).astype(np.int32))],
                              names=[*out, "ids"])


def sample_segmentations(documents: DataFrame, model: str, k: int = 2) -> DataFrame:
    """Up to ``k`` (at most 6) different segmentations of each row of ``doc_id, text``.

    ``model`` is a sentencepiece file that every executor can open. Returns ``doc_id, sample,
    log_prob, log_inclusion, ids``: samples are numbered from the best noisy sum down, and
    ``log_inclusion`` is the log of a segmentation's chance to be among the samples, given
    the best sum left out. A text with fewer segmentations has fewer samples. Null and empty
    texts have the single piece of the leading space. Rows of one doc_id with equal texts
    get equal samples.
    """
    return documents.select("doc_id", "text").mapInArrow(
        partial(_segment, model=os.fspath(model), k=k), "doc_id long, sample int, log_prob double, log_inclusion double, ids array<int>")


def decoder(model: str):
    """A column function from piece ids to the text they spell."""
    @arrow_udf(StringType())
    def decode(ids: pa.Array) -> pa.Array:
        if model not in _lattices:
            _lattices[model] = Lattice(model)
        return pa.array(_lattices[model].model.decode(ids.to_pylist()), pa.string())

    return decode
