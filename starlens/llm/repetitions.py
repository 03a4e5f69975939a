"""Stretches of text that repeat themselves, and texts with the repeats taken out.

A run is a stretch of words that goes on repeating its first ``period`` words, three times
or more. Runs are found while moving through the words once: each word looks up earlier
occurrences of the words that end with it, each at some lag. A lag that continues the one of
the word before makes its match longer; a match that ends and is long enough is a run.

Only useful occurrences are looked up, so a text of one repeated word costs no more than any
other. The last 16 words tell lags up to 16, the last 32 those up to 32, and so on: in a run
the nearest earlier occurrence of at least a period of words lies exactly one period back.
Words that ended no repeated sequence of 16 words cannot be in a longer one either, so most
words of ordinary texts are looked up once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starlens.llm.words import EXACT, hash_spans, locate_words, mix, slices

LEAST_LENGTH = 24
LEAST_TIMES = 3
#: Words whose nearest earlier occurrence tells the smallest lags. A run of the least length holds them twice.
SHORTEST = 16
_LEFT, _RIGHT = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def _earlier_occurrences(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``word, width, lag``: how far back the last ``width`` words up to ``word`` occur before, nearest first.

    Only lags that ``width`` can settle: no longer than it, and longer than the width before.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    codes = mix(hashes + mix(text.astype(np.uint64) * _RIGHT + _LEFT))  # so that only words of one text are equal
    width, found = 1, []
    while width < SHORTEST:
        codes, width = _twice(codes, width), 2 * width
    at = np.arange(width - 1, len(hashes))
    at = at[at - width + 1 >= offsets[text[at]]]
    while len(at):
        own = codes[at]
        order = np.argsort(own, kind="stable")
        same = np.flatnonzero(own[order[1:]] == own[order[:-1]])
        later, before = order[same + 1], order[same]
        word, lag = at[later], at[later] - at[before]
        fits = (lag <= width) & (lag > (width // 2 if width > SHORTEST else 0))
        found.append((word[fits], np.full(fits.sum(), width), lag[fits]))
        again = np.zeros(len(at), bool)
        again[later] = again[before] = True
        at = at[again]
        codes, width = _twice(codes, width), 2 * width
        at = at[at - width + 1 >= offsets[text[at]]]
    word, width, lag = (np.concatenate([np.empty(0, np.int64), *x]).astype(np.int64) for x in zip(*found, strict=True)) if found else [np.empty(0, np.int64)] * 3
    order = np.argsort(word, kind="stable")
    return word[order], width[order], lag[order]


def _twice(codes: np.ndarray, width: int) -> np.ndarray:
    """Codes of twice as many last words, from those of ``width``."""
    out = codes.copy()
    out[width:] = mix(codes[width:] * _LEFT + codes[:-width] * _RIGHT)
    return out


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of each run, as they end; ``start`` counts words of the whole batch.

    ``hashes`` are the words of all texts and ``offsets`` where each text begins.
    """
    active: dict[tuple[int, int], int] = {}  # by width and lag: words matched so far
    previous, here = -1, {}
    words = zip(*(x.tolist() for x in _earlier_occurrences(hashes, offsets)), strict=True)
    for word, width, lag in words:
        if word != previous:
            yield from _ended(active, here, previous)
            active = here if word == previous + 1 else {}
            if not active:
                yield from _ended(here, {}, previous + 1)
            previous, here = word, {}
        here[width, lag] = active.get((width, lag), 0) + 1
    yield from _ended(active, here, previous)
    yield from _ended(here, {}, previous + 1)


def _ended(active: dict, here: dict, word: int) -> Iterator[tuple[int, int, int]]:
    """Runs among the lags of the word before ``word`` that ``word`` does not continue."""
    for (width, lag), matched in active.items():
        length = matched + lag + width - 1
        if (width, lag) not in here and length >= max(LEAST_LENGTH, LEAST_TIMES * lag):
            yield word - length, length, lag


def _collapse(batches: Iterator[pa.RecordBatch], with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        data, begins, ends, offsets = locate_words(batch.column("text"))
        runs = np.array(sorted(find_runs(hash_spans(data, begins, ends, EXACT), offsets), key=lambda r: (r[0], r[2])), np.int64).reshape(-1, 3)
        # Words after a run's first period are dropped: marks of where such stretches begin and end, summed up.
        marks = np.zeros(len(begins) + 1, np.int64)
        np.add.at(marks, runs[:, 0] + runs[:, 2], 1)
        np.add.at(marks, runs[:, 0] + runs[:, 1], -1)
        kept = np.flatnonzero(np.cumsum(marks[:-1]) == 0)
        sizes = ends[kept] - begins[kept] + 2  # with a space after each word
        stops = np.cumsum(sizes)
        letters = np.full(stops[-1] if len(stops) else 0, 32, np.uint8)
        inner = np.ones(len(letters), bool)
        inner[stops - 1] = False
        letters[inner] = data[(np.arange(len(letters)) + np.repeat(begins[kept] - stops + sizes, sizes))[inner]]
        bounds = np.append(0, stops)[np.searchsorted(kept, offsets)]
        texts = [letters[a:max(a, b - 1)] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        text = np.searchsorted(offsets, runs[:, 0], "right") - 1
        starts = runs[:, 0] - offsets[text]
        lists = pa.ListArray.from_arrays(np.searchsorted(text, np.arange(batch.num_rows + 1)).astype(np.int32), pa.StructArray.from_arrays(
            [pa.array(starts), pa.array(runs[:, 1]), pa.array(runs[:, 2])], names=["start", "length", "period"]))
        collapsed = pa.array([x.tobytes().decode() for x in texts], pa.string()) if with_text else pa.array([hashlib.sha256(x).hexdigest() for x in texts], pa.string())
        yield pa.record_batch([batch.column("doc_id"), lists, collapsed], names=["doc_id", "runs", "collapsed"])


def collapse_runs(documents: DataFrame, with_text: bool = True) -> DataFrame:
    """``doc_id, runs, collapsed`` for each row of ``documents`` (``doc_id, text``).

    ``runs`` lists ``start, length, period`` in words (numbered from 0), by start and period:
    all stretches of 24 words or more that hold their smallest period three times or more and
    that no neighbouring word continues. ``collapsed`` is the text with only the first period
    of each run, words joined by one space; without ``with_text`` its SHA-256 instead. Words
    are told apart by case. Null and empty texts have no runs and an empty result; repeated
    rows and doc_ids are worked on each. Other columns are ignored, and an empty table gives
    an empty result.
    """
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _collapse(batches, with_text), "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string")


def digest(documents: DataFrame) -> DataFrame:
    """Each document's number of runs, its run with the most repeats, and digests of all runs and of the collapsed text."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _collapse(batches, with_text=False):
            runs = batch.column("runs")
            flat, counts = runs.flatten(), np.diff(runs.offsets.to_numpy())
            start, length, period = (flat.field(i).to_pylist() for i in range(3))
            ends = np.cumsum(counts)
            best, sums = [], []
            for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True):
                top = None
                for i in range(a, b):  # compares length / period exactly; the first of equals stays
                    if top is None or length[i] * period[top] > length[top] * period[i]:
                        top = i
                best.append(None if top is None else {"start": start[top], "length": length[top], "period": period[top], "exponent_milli": 1000 * length[top] // period[top]})
                sums.append(hashlib.sha256("".join(f"{start[i]},{length[i]},{period[i]}\n" for i in range(a, b)).encode()).hexdigest())
            yield pa.record_batch([batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.array(best, pa.struct([(n, pa.int64()) for n in ("start", "length", "period", "exponent_milli")])),
                                   pa.array(sums, pa.string()), batch.column("collapsed")], names=["doc_id", "n_runs", "best", "runs_sha256", "collapsed_sha256"])

    columns = "doc_id long, n_runs long, best struct<start: long, length: long, period: long, exponent_milli: long>, runs_sha256 string, collapsed_sha256 string"
    return documents.select("doc_id", "text").mapInArrow(describe, columns).select("doc_id", "n_runs", "best.*", "runs_sha256", "collapsed_sha256")
