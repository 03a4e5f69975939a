"""Test strings inside documents, found by Wu-Manber multi-pattern search over words.

A test item counts as present where ten of its words in a row occur in a document (all of
its words, if it has fewer). All these test strings are sought at once: a table tells for
the last two words of a window how far the search can move on before any test string could
end, so most words are never looked at. Where it cannot move, the two words' bucket names
the few strings that could end here, and these are compared letter by letter.

Words are runs of letters and digits, A-Z as a-z. The search moves through many places of a
batch of texts at a time. Test strings go to the executors in blocks of bounded size, with
one pass over the documents for each, so a test collection of any size can be used.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.llm.storage import stored
from starlens.llm.words import ALPHANUMERIC, LOWER, hash_spans, locate_words, mix, slices

WINDOW = 10
#: Windows of a long item that travel together.
SECTION = 1000
#: Bytes of test text that one pass over the documents looks for.
BLOCK_BYTES = 8 << 20
#: Words that one place of a batch moves through.
LANE = 256
COMPARE_BYTES = 4 << 20
_FIRST, _SECOND, _STEP = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xABC98388FB8FAC03), np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(2**32 - 1)


@dataclass
class Words:
    """Words of a batch of texts: their bytes, places, hashes, and where each text's words begin."""
    data: np.ndarray
    begins: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        data, begins, ends, offsets = locate_words(texts, ALPHANUMERIC)
        return cls(data, begins, ends - begins + 1, hash_spans(data, begins, ends), offsets)

    def letters(self, words: np.ndarray) -> np.ndarray:
        sizes = self.lengths[words]
        ends = np.cumsum(sizes)
        return LOWER[self.data[np.arange(ends[-1]) + np.repeat(self.begins[words] - ends + sizes, sizes)]]


def _equal(a: Words, at: np.ndarray, b: Words, other: np.ndarray, width: int) -> np.ndarray:
    """Whether the ``width`` words of ``a`` from each of ``at`` are letter by letter those of ``b`` from ``other``."""
    steps, same = np.arange(width), np.ones(len(at), bool)
    for k in range(width):
        same &= a.lengths[at + k] == b.lengths[other + k]
    left = np.flatnonzero(same)
    sizes = np.zeros(len(left), np.int64)
    for k in range(width):
        sizes += a.lengths[at[left] + k]
    totals = np.cumsum(sizes)
    while len(left):
        n = max(1, int(np.searchsorted(totals, COMPARE_BYTES + totals[0] - sizes[0], "right")))
        part = left[:n]
        differ = a.letters((at[part, None] + steps).ravel()) != b.letters((other[part, None] + steps).ravel())
        same[part] = ~np.logical_or.reduceat(differ, np.cumsum(sizes[:n]) - sizes[:n])
        left, sizes, totals = left[n:], sizes[n:], totals[n:]
    return same


@dataclass
class Strings:
    """All test strings of ``width`` words: their shift table, and their buckets by last words."""
    width: int
    starts: np.ndarray  # first word of each string, in the order of keys
    keys: np.ndarray  # hash of the last words, then of the whole string
    shifts: np.ndarray
    items: np.ndarray  # of each string, one after the other
    bounds: np.ndarray

    def _last(self, hashes: np.ndarray, at: np.ndarray) -> np.ndarray:
        return mix(hashes[at] * _SECOND + (hashes[at - 1] * _FIRST if self.width > 1 else np.uint64(0)))

    def _slots(self, last: np.ndarray) -> np.ndarray:
        return (last >> np.uint64(65 - len(self.shifts).bit_length())).astype(np.int64)

    def _key(self, hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        whole = np.zeros(len(starts), np.uint64)
        for k in range(self.width):
            whole = whole * _STEP + hashes[starts + k]
        return (self._last(hashes, starts + self.width - 1) & ~_LOW) | (mix(whole) & _LOW)

    @classmethod
    def of(cls, words: Words, starts: np.ndarray, items: np.ndarray, width: int) -> Strings:
        reach = max(1, width - 1)  # words the search moves on where no string has the two words
        out = cls(width, starts, starts, np.full(1 << max(10, (8 * len(starts)).bit_length()), reach, np.uint8), items, items)
        for k in range(min(1, width - 1), width):  # the places nearest a string's end come last and count
            out.shifts[out._slots(out._last(words.hashes, starts + k))] = width - 1 - k
        keys = out._key(words.hashes, starts)
        order = np.lexsort((items, keys))
        keys, starts, items = keys[order], starts[order], items[order]
        new = np.append(True, keys[1:] != keys[:-1])[:len(keys)]
        again = np.flatnonzero(~new)
        new[again] = ~_equal(words, starts[again], words, starts[again - 1], width)
        out.starts, out.keys, out.items, out.bounds = starts[new], keys[new], items, np.append(np.flatnonzero(new), len(items))
        return out

    def search(self, tests: Words, texts: Words) -> tuple[np.ndarray, np.ndarray]:
        """First words of all occurrences in ``texts``, and which string each is."""
        at, found = np.arange(self.width - 1, len(texts.hashes), LANE), []
        stop = np.minimum(at + LANE, len(texts.hashes))
        while len(at):
            shift = self.shifts[self._slots(self._last(texts.hashes, at))]
            found.append(at[shift == 0])
            at = at + np.maximum(shift, 1)
            at, stop = at[at < stop], stop[at < stop]
        starts = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int64) - self.width + 1
        text = np.searchsorted(texts.offsets, starts, "right") - 1
        starts = starts[starts + self.width <= texts.offsets[text + 1]]
        keys = self._key(texts.hashes, starts)
        first = np.searchsorted(self.keys, keys)
        sizes = np.searchsorted(self.keys, keys, "right") - first
        starts, strings = np.repeat(starts, sizes), _ranges(first, sizes)
        same = _equal(texts, starts, tests, self.starts[strings], self.width)
        return starts[same], strings[same]


def _ranges(first: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``first``, one after the other."""
    return np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)


@dataclass
class Tests:
    words: Words
    names: np.ndarray  # of the items
    strings: list[Strings]

    @classmethod
    def of(cls, names: list[str], sections: list[str]) -> Tests:
        words = Words.of(pa.array(sections, pa.string()))
        names, items = np.unique(np.array(names, object), return_inverse=True)
        sizes, strings = np.diff(words.offsets), []
        for width in np.unique(np.minimum(sizes, WINDOW)).tolist():
            own = np.flatnonzero(np.minimum(sizes, WINDOW) == width)
            windows = sizes[own] - width + 1
            strings.append(Strings.of(words, _ranges(words.offsets[own], windows), np.repeat(items[own], windows), width))
        return cls(words, names, strings)


def _search(batches: Iterator[pa.RecordBatch], tests) -> Iterator[pa.RecordBatch]:
    tests = tests.value
    for batch in slices(batches):
        texts = Words.of(batch.column("text"))
        hit, pairs = np.zeros(len(texts.hashes), bool), [np.empty(0, np.int64)]
        for strings in tests.strings:
            starts, which = strings.search(tests.words, texts)
            for k in range(strings.width):
                hit[starts + k] = True
            text = np.searchsorted(texts.offsets, starts, "right") - 1
            text, which = np.divmod(np.unique(text * len(strings.starts) + which), len(strings.starts))
            sizes = np.diff(strings.bounds)[which]
            pairs.append(np.unique(np.repeat(text, sizes) * len(tests.names) + strings.items[_ranges(strings.bounds[which], sizes)]))
        text, item = np.divmod(np.unique(np.concatenate(pairs)), max(1, len(tests.names)))
        at = np.flatnonzero(hit)
        rows = np.arange(batch.num_rows + 1)
        places = at - texts.offsets[np.searchsorted(texts.offsets, at, "right") - 1]
        kept = [batch.column(c) for c in batch.schema.names if c != "text"]
        yield pa.record_batch([*kept, pa.array(np.diff(texts.offsets)),
                               pa.ListArray.from_arrays(np.searchsorted(at, texts.offsets).astype(np.int32), places.astype(np.int32)),
                               pa.ListArray.from_arrays(np.searchsorted(text, rows).astype(np.int32), pa.array(tests.names[item], pa.string()))],
                              names=[*(c for c in batch.schema.names if c != "text"), "n_words", "hit_words", "items"])


def _sections(benchmark: DataFrame) -> DataFrame:
    """``item, words``: the words of each item, long ones in sections that share nine words."""
    letters = "".join(map(chr, range(65, 91)))
    words = F.array_remove(F.split(F.translate("text", letters, letters.lower()), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), "")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - (WINDOW - 1)), F.lit(SECTION))
    return rows.select("item", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(SECTION + WINDOW - 1)), " "))).alias("words")).distinct()


def find_tests(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where items of ``benchmark`` (``item_id, text``) occur in ``documents`` (``doc_id, text``).

    Returns ``doc_id, n_words, hit_words, items`` for each row of ``documents``: the numbers,
    from 0, of its words inside any occurrence, ascending, and the ids of the items found, as
    text in ascending order. Null and empty texts have no words. Items without words occur
    nowhere; rows of one item_id count as one item, and those without an id as the item ''.
    Repeated documents are searched each. An empty benchmark finds nothing, an empty table of
    documents gives an empty result. Other columns are ignored.
    """
    spark = documents.sparkSession
    sections = stored(_sections(benchmark))
    blocks = 1 + (sections.agg(F.sum(F.octet_length("words"))).first()[0] or 0) // BLOCK_BYTES
    # Equal texts have equal finds, so passes are put together by text and not by row.
    documents = documents.select("doc_id", "text", (F.sha2("text", 256) if blocks > 1 else F.lit(None).cast("string")).alias("same"))
    passes = []
    for block in range(blocks):
        rows = sections.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == block).collect()
        tests = spark.sparkContext.broadcast(Tests.of([r.item for r in rows], [r.words for r in rows]))
        passes.append(documents.mapInArrow(partial(_search, tests=tests), "doc_id long, same string, n_words long, hit_words array<int>, items array<string>"))
    found = passes[0]
    if len(passes) > 1:
        join = lambda *lists: F.array_sort(F.array_distinct(F.concat(*lists)))
        none = lambda name: F.coalesce(name, F.array())
        once = [p.where("size(items) > 0").groupBy("same").agg(F.first("hit_words").alias("h"), F.first("items").alias("i")) for p in passes[1:]]
        more = reduce(DataFrame.union, once).groupBy("same").agg(F.flatten(F.collect_list("h")).alias("h"), F.flatten(F.collect_list("i")).alias("i"))
        found = found.join(more, "same", "left").withColumns({
            "hit_words": join("hit_words", none(F.col("h"))), "items": join("items", none(F.col("i")))})
    return found.select("doc_id", "n_words", "hit_words", "items")


def digest(found: DataFrame) -> DataFrame:
    """Counts and a digest of what ``find_tests`` returns, one row per document."""
    items: Column = F.array_join(F.array_sort("items"), ",")
    return found.select("doc_id", "n_words", F.size("hit_words").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(items, 256).alias("items_sha256"), (F.size("hit_words") > 0).alias("contaminated"))
