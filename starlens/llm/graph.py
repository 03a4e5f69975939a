"""Connected components of a distributed edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.sources.checkpoints import materialize


#: Links that one task of a step works on, and the least number of tasks that the whole list is dealt to.
LINKS_PER_TASK = 250_000
LEAST_TASKS = 8


def _roots(u: np.ndarray, v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct nodes of the links ``u, v``, ascending, and the smallest node that each reaches over them."""
    nodes, ends = np.unique(np.concatenate([u, v]), return_inverse=True)
    root = np.arange(len(nodes))
    while True:
        one, other = root[ends.reshape(2, -1)]
        apart = one != other
        if not apart.any():
            return nodes, nodes[root]
        np.minimum.at(root, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (root[root] != root).any():
            root = root[root]


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.concatenate([b.column(i).to_numpy(zero_copy_only=False) for b in batches]) for i in (0, 1))


def _stars(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """One row ``u, v`` for each node of a share of links: the smallest node ``v`` it reaches over these."""
    share = []
    for batch in batches:
        share.append(batch)
        if sum(map(len, share)) >= most:
            yield pa.record_batch([*_roots(*_columns(share))], names=["u", "v"])
            share = []
    if share:
        yield pa.record_batch([*_roots(*_columns(share))], names=["u", "v"])


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node ``u`` of a task with one root, and as ``open`` rows the links this makes between the roots ``v`` it had."""
    if not (rows := list(batches)):
        return
    u, v = _columns(rows)
    nodes, root = _roots(u, v)
    own, old = np.unique(u), np.unique(v)
    new = root[np.searchsorted(nodes, old)]
    old, new = old[old != new], new[old != new]
    yield pa.record_batch([np.concatenate([own, old]), np.concatenate([root[np.searchsorted(nodes, own)], new]),
                           np.arange(len(own) + len(old)) >= len(own)], names=["node", "root", "open"])


def components(edges: DataFrame, least_tasks: int = LEAST_TASKS) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``u, v``, bigint): root is the smallest node reachable.

    Each task joins what its share of the links connects and gives every node one root. Then
    the roots of each node meet, and the links between them form a shorter list over roots
    only, which is solved the same way by as many tasks as its length needs. A task sends one
    row for a node, so neither a component nor a busy node's neighbours meet in one task.
    Self-links, repeated links and nulls are ignored. No edges give no rows.
    """
    tasks = least_tasks + edges.count() // LINKS_PER_TASK
    most = LINKS_PER_TASK
    stars = edges.where("u <> v").select("u", "v").mapInArrow(lambda batches: _stars(batches, most), "u long, v long")
    dealt = stars.repartition(tasks, "u") if tasks > 1 else stars.coalesce(1)
    rows = materialize(dealt.mapInArrow(_merged, "node long, root long, open boolean"))
    named, links = rows.where("NOT open").select("node", "root"), rows.where("open").select(F.col("node").alias("u"), F.col("root").alias("v"))
    if links.isEmpty():
        return named
    roots = components(links, 1).select(F.col("node").alias("root"), F.col("root").alias("last"))
    return materialize(named.join(roots, "root", "left").select("node", F.coalesce("last", "root").alias("root")))
