"""The trie of conversation prefixes: which conversations begin with the same turns.

The trie is built as a burst trie. All conversations start in one container. A container
with too many of them bursts: it becomes a node of the trie's head, and its conversations
move on to a container for each next turn. What is left fits in memory, so each remaining
container is sorted, and one sweep over its conversations gives all nodes below.

Turns are known by a digest of role and text, so texts are never moved. Equal conversations
are merged before, so that copies do not fill containers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.llm.storage import stored

#: Distinct conversations that a container holds before it bursts.
CONTAINER = 1000
#: Containers that burst at a time, at most; very large tables get larger containers.
BURSTS = 100_000
PIECE_BYTES = 1 << 20
NODES = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_chars long, sequence string, "
         "heads array<struct<head: string, conv_id: long>>")
_BATCH = 20_000


def sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, turns`` (digests, in order), ``chars`` of each text, and the ``sequence`` digest of all."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct("place", F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("turn"), F.length(text).alias("chars"))
    rows = turns.select("conv_id", F.when(F.col("place").isNotNull(), turn).alias("t")).groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
    return rows.select("conv_id", F.col("t.turn").alias("turns"), F.col("t.chars").alias("chars"), F.md5(F.array_join("t.turn", "")).alias("sequence"))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of sorted containers. A node is done when the next conversation has another turn at its depth."""
    schema = pa.schema([("depth", pa.int32()), *((n, pa.int64()) for n in ("conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars")),
                        ("sequence", pa.string()), ("heads", pa.list_(pa.struct([("head", pa.string()), ("conv_id", pa.int64())])))])
    done: list[dict] = []
    path: list[dict] = []  # the open nodes, from the container's own down to the last conversation's end
    container, last = None, []

    def close(depth: int) -> None:
        while path and path[-1]["depth"] > depth:
            node = path.pop()
            node["n_leaves"] = node["n_leaves"] or 1
            node["saved_chars"] += (node["n_convs"] - 1) * node.pop("chars")
            for child in node.pop("below"):
                child["parent_conv_id"] = node["conv_id"]
            done.append(node)
            if path:
                above = path[-1]
                above["below"].append(node)
                above["n_children"] += 1
                for name in ("n_convs", "n_leaves", "saved_chars"):
                    above[name] += node[name]
                above["conv_id"] = _least(above["conv_id"], node["conv_id"])

    for batch in batches:
        for row in batch.to_pylist():
            turns, depth = row["turns"], row["depth"]
            if row["container"] != container:
                close(-1)
                if len(done) >= _BATCH:
                    yield pa.RecordBatch.from_pylist(done, schema)
                    done.clear()
                container, shared = row["container"], depth - 1
            else:
                shared = depth
                while shared < min(len(last), len(turns)) and last[shared] == turns[shared]:
                    shared += 1
                close(shared)
            for d in range(shared + 1, len(turns) + 1):
                path.append({"depth": d, "conv_id": None, "parent_conv_id": None, "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_chars": 0,
                             "sequence": None, "heads": None, "chars": row["chars"][d - 1] if d else 0, "below": []})
                if d == depth:
                    path[-1]["heads"] = row["heads"]
                    path[-1]["parent_conv_id"] = row["heads"][-1]["conv_id"] if row["heads"] else None
            end = path[-1]
            end["n_convs"] += row["n"]
            end["conv_id"], end["sequence"] = _least(end["conv_id"], row["conv_id"]), row["sequence"]
            last = turns
    close(-1)
    yield pa.RecordBatch.from_pylist(done, schema)


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def build_trie(rows: DataFrame) -> DataFrame:
    """All nodes of the trie of ``rows``, which come from ``sequences`` and should be stored.

    Returns a row for each distinct sequence of first turns, the empty one included:
    ``conv_id``, the smallest of its conversations; ``depth``, its turns; ``parent_conv_id``,
    that of the node one turn up; ``n_convs``; ``n_children``; ``n_leaves`` below or at it;
    ``saved_chars``, the characters that sharing it and all below saves; and ``sequence``, the
    digest of the conversations that end here, or null. An empty table gives no nodes.
    """
    least = F.min("conv_id").alias("conv_id")
    merged = rows.groupBy("turns", "chars", "sequence").agg(F.count("*").alias("n"), least)
    path = "array<struct<head: string, conv_id: long>>"
    left = stored(merged.withColumns({"container": F.lit(""), "depth": F.lit(0), "heads": F.array().cast(path)}))
    limit = max(CONTAINER, left.count() // BURSTS)
    containers, heads = [], []
    while True:
        ends = F.size("turns") == F.col("depth")
        large = stored(left.groupBy("container").agg(
            F.count("*").alias("size"), F.sum("n").alias("n_convs"), F.min("conv_id").alias("least"), F.max(F.when(ends, F.col("sequence"))).alias("own"),
            F.first("depth").alias("depth"), F.first("heads").alias("heads"), F.first(F.get("chars", F.col("depth") - 1)).alias("last")).where(F.col("size") > limit))
        if large.isEmpty():
            containers.append(left)
            break
        heads.append(large)
        # At most BURSTS rows, by the choice of the limit.
        parts = left.join(F.broadcast(large.select("container", "least")), "container", "left")
        containers.append(parts.where("least IS NULL").select(left.columns))
        burst = parts.where("least IS NOT NULL")
        left = stored(burst.where(~ends).select(
            "turns", "chars", "sequence", "n", "conv_id", F.md5(F.concat("container", F.get("turns", F.col("depth")))).alias("container"),
            (F.col("depth") + 1).alias("depth"), F.concat("heads", F.array(F.struct(F.col("container").alias("head"), F.col("least").alias("conv_id")))).alias("heads")))
    below = reduce(DataFrame.union, [c.select(left.columns) for c in containers])
    below = stored(below.repartition("container").sortWithinPartitions("container", "turns").mapInArrow(_sweep, NODES))
    if not heads:
        return below.drop("heads")
    tops = reduce(DataFrame.union, heads)
    own = (F.col("n_convs") - 1) * F.coalesce("last", F.lit(0))
    tops = stored(tops.select("depth", F.col("least").alias("conv_id"), F.get("heads", F.size("heads") - 1)["conv_id"].alias("parent_conv_id"),
                              "n_convs", F.col("own").alias("sequence"), F.col("container").alias("head"), own.alias("saved"), "heads"))
    # What each node adds to the burst ones above it; the last of them is its parent.
    adds = below.where("heads IS NOT NULL").select("heads", F.lit(None).cast("string").alias("self"), "n_leaves", F.col("saved_chars").alias("saved")).union(
        tops.select("heads", "head", F.lit(0).cast("long"), "saved"))
    up = F.concat(F.transform("heads", lambda h, i: F.struct(h["head"].alias("head"), (i == F.size("heads") - 1).cast("long").alias("child"))),
                  F.when(F.col("self").isNotNull(), F.array(F.struct(F.col("self").alias("head"), F.lit(0).cast("long").alias("child")))).otherwise(F.array()))
    sums = adds.select(F.explode(up).alias("up"), "n_leaves", "saved").groupBy("up.head").agg(
        F.sum("up.child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved_chars"))
    return below.drop("heads").unionByName(tops.select("depth", "conv_id", "parent_conv_id", "n_convs", "sequence", "head").join(sums, "head").drop("head"))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted ``sequence, conv_id`` as pieces of text that list the ids of one sequence."""
    sequence, first, ids, size = None, None, [], 0
    rows: list[tuple] = []

    def batch_of() -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string())], names=["sequence", "first", "ids"])

    for batch in batches:
        for s, c in zip(batch.column("sequence").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
            if s != sequence or size > PIECE_BYTES:
                if ids:
                    rows.append((sequence, first, ",".join(ids)))
                sequence, first, ids, size = s, c, [], 0
            ids.append("" if c is None else str(c))
            size += len(ids[-1]) + 1
        if sum(len(r[2]) for r in rows) > PIECE_BYTES or len(rows) > _BATCH:
            yield batch_of()
            rows.clear()
    if ids:
        rows.append((sequence, first, ",".join(ids)))
    yield batch_of()


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sequence, digest = None, None
    for batch in batches:
        out = []
        for s, ids in zip(batch.column("sequence").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if s == sequence:
                digest.update(b"," + ids.encode())
                continue
            if digest:
                out.append((sequence, digest.hexdigest()))
            sequence, digest = s, hashlib.sha256(ids.encode())
        yield pa.record_batch([pa.array([r[i] for r in out], pa.string()) for i in (0, 1)], names=["sequence", "ends_sha256"])
    if digest:
        yield pa.record_batch([pa.array([x], pa.string()) for x in (sequence, digest.hexdigest())], names=["sequence", "ends_sha256"])


def digest_members(rows: DataFrame) -> DataFrame:
    """``sequence, ends_sha256``: the SHA-256 of the ascending conv_ids of each sequence, joined by commas.

    Such a digest takes one pass in order. Ids are sorted and written out as text by many
    tasks, so the one that digests a very common sequence only reads large pieces.
    """
    pieces = rows.select("sequence", "conv_id").repartitionByRange("sequence", "conv_id").sortWithinPartitions("sequence", "conv_id").mapInArrow(
        _pack, "sequence string, first long, ids string")
    return pieces.repartition("sequence").sortWithinPartitions("sequence", "first").select("sequence", "ids").mapInArrow(_hash, "sequence string, ends_sha256 string")


def prefix_trie(turns: DataFrame) -> DataFrame:
    """Nodes of ``build_trie`` for rows of ``conv_id, place, role, text``, with a digest of the conversations that end at each.

    Turns follow by ``place``, those of one place by their content; null roles and texts are
    empty. A row without a place is no turn: it only says that its conversation exists. Rows
    without a conv_id are one conversation, which has no part in the smallest ids. Other
    columns are ignored.
    """
    rows = stored(sequences(turns))
    key = F.coalesce("sequence", F.concat_ws("/", "conv_id", "depth"))  # nodes where none ends are spread out
    nodes = build_trie(rows).withColumn("key", key).drop("sequence")
    digests = digest_members(rows).withColumnRenamed("sequence", "key")
    return nodes.join(digests, "key", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
