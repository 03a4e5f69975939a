"""Token ids of documents, written in document order as packed integer blocks and read back.

A table of token files holds one row per segment, a run of consecutive documents:
``part, segment`` order the segments, ``before`` counts the ids of the part's earlier
segments, ``doc_ids`` and ``lengths`` describe the documents, and ``ids`` holds their token
ids in the layout of ``starlens.llm.frames``.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm import frames
from starlens.llm.words import slices

END_ID = 0
KEPT_PIECES = 700_000
SEGMENTS = "part int, segment int, before long, doc_ids array<long>, lengths array<long>, ids binary"

#: Kinds of bytes between which a byte-level BPE tokenizer always splits. An apostrophe can
#: begin an ending such as 's, and <|> occur in special tokens, so no cut is made beside them.
OTHER, SPACE, LINE, LETTER, MARK, SOLID = range(6)
KINDS = np.array([SPACE if c == " " else LINE if c == "\n" else OTHER if not " " < c < "\x7f"
                  else LETTER if c.isalpha() else SOLID if c.isdigit() or c in "'<|>" else MARK for c in map(chr, range(256))], np.uint8)


class PieceEncoder:
    """Encodes texts with a byte-level BPE tokenizer, each distinct piece of text once.

    Such a tokenizer first splits a text by kinds of characters: a word never joins the space,
    line end or mark after it. Texts are cut at such places, the tokenizer encodes the pieces
    that a worker has not met, and a text's ids are those of its pieces. A run of white space
    is split by what follows it, so only a single line end is cut off from the next word.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.sizes, self.used = np.empty(1 << 16, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64), 0

    def _learn(self, pieces: list[str]) -> None:
        found = [x.ids for x in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
        self.ids[self.used:self.used + total] = np.fromiter(chain.from_iterable(found), np.uint32, total)
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.used += total
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces)), strict=True))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and how many each text has. Null counts as empty."""
        if len(self.known) > KEPT_PIECES:
            self.forget()
        texts = pc.fill_null(texts, "")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        first, n = int(offsets[0]), int(offsets[-1] - offsets[0])
        if not n:
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[first:first + n]
        offsets -= first
        kind = KINDS[data]
        solid = kind >= LETTER
        solid[1:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] < 0xE0)  # two-byte letters
        here, last = kind[1:], kind[:-1]
        single = last == LINE
        single[1:] &= solid[:-2]
        cut = np.zeros(n + 1, bool)
        cut[1:n] = (((here == SPACE) | (here == LINE)) & solid[:-1] | single & (here >= LETTER)
                    | (last == LETTER) & (here == MARK) | (last == MARK) & (here == LETTER))
        cut[offsets] = True
        bounds = np.flatnonzero(cut)
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)).dictionary_encode()
        words = pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        if new := [x for x in words if x not in self.known]:
            self._learn(new)
        at = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))[pieces.indices.to_numpy()]
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(self.starts[at] - ends + sizes, sizes) + np.arange(ends[-1])]
        ends = np.concatenate([[0], ends])[np.searchsorted(bounds, offsets)]
        return ids, np.diff(ends)


_encoders: dict[str, PieceEncoder] = {}


def _write(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    encoder = _encoders.setdefault(tokenizer, None) or PieceEncoder(tokenizer)
    _encoders[tokenizer] = encoder
    part, before = TaskContext.get().partitionId(), 0
    for segment, batch in enumerate(slices(batches)):
        ids, sizes = encoder.encode(batch.column("text"))
        ids = np.insert(ids, np.cumsum(sizes), END_ID)
        yield pa.record_batch([
            pa.array([part], pa.int32()), pa.array([segment], pa.int32()), pa.array([before], pa.int64()),
            pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([sizes + 1], pa.list_(pa.int64())),
            pa.array([frames.encode(ids)], pa.binary())], names=["part", "segment", "before", "doc_ids", "lengths", "ids"])
        before += len(ids)


def write_token_files(documents: DataFrame, path: str, tokenizer: str) -> None:
    """Write the token ids of ``doc_id, text`` to ``path`` in ascending doc_id order.

    ``tokenizer`` is a byte-level BPE file of the tokenizers library that every executor can
    open. Each document's ids end with id 0; null and empty texts have only that. Rows
    without a doc_id come first; rows of one doc_id follow the hash of their text. An empty
    table writes no segments.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id", F.xxhash64("text"))
    (ordered.sortWithinPartitions("doc_id", F.xxhash64("text"))
     .mapInArrow(partial(_write, tokenizer=tokenizer), SEGMENTS)
     .write.option("compression", "none").parquet(path))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            doc_ids, lengths, start = batch.column("doc_ids")[i].values, batch.column("lengths")[i].values.to_numpy(), batch.column("start")[i].as_py()
            ids = frames.decode(batch.column("ids")[i].as_buffer())
            ends = np.cumsum(lengths)
            bounds = zip((ends - lengths).tolist(), ends.tolist(), strict=True)
            values = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
            sums = pa.array([zlib.crc32(ids[a:b]) for a, b in bounds], pa.int64())
            yield pa.record_batch([doc_ids, pa.array(start + ends - lengths), pa.array(lengths), sums, values],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"])


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _read(batches):
        yield batch.select(["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(segments: DataFrame, with_ids: bool = True) -> DataFrame:
    """One row per document of a table of token files: ``doc_id, start, n_tokens, ids_crc32`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the CRC-32 of the
    ids as 4-byte little-endian integers.
    """
    totals = segments.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda s, x: s + x)).alias("n"))
    # One row for each written file, so these sums stay small.
    earlier = totals.alias("a").join(totals.alias("b"), F.col("b.part") < F.col("a.part"), "left").groupBy("a.part").agg(
        F.coalesce(F.sum("b.n"), F.lit(0)).alias("earlier"))
    rows = segments.join(F.broadcast(earlier), "part").withColumn("start", F.col("earlier") + F.col("before"))
    columns = "doc_id long, start long, n_tokens long, ids_crc32 long"
    if with_ids:
        return rows.mapInArrow(_read, f"{columns}, ids array<int>")
    return rows.select("doc_ids", "lengths", "ids", "start").mapInArrow(_digest, columns)
