"""Incremental state tables maintained from a stream with ``foreachBatch``.

Each micro-batch is reduced to partial aggregates per key and written as version
``batch_id`` of the state table. To keep reads short, a version also takes in versions
just before it: version 1 holds batches 0-1, version 3 holds 0-3, version 5 holds 4-5,
version 7 holds 0-7, and even ones only their own batch. The state after b batches is thus
the sum of at most log2(b) + 1 versions, and half of all batches write nothing but their
own keys, however large the state has grown.

Spark's checkpoint replays an unfinished batch with the same id and the same input
files, and the version it writes is computed from the versions before it, so a replay
rewrites that version instead of counting its lines twice.

Exact distinct counts (orders per group) keep a second, append-only table of the
(group, value) pairs already seen; a batch adds only pairs not seen before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from starlens.operators.merge import VERSION, latest_version
from starlens.sources.tables import partition_path, read_table, write_partitions

MERGERS: dict[str, Callable[[str], Column]] = {
    "sum": lambda c: F.sum(c),
    "min": lambda c: F.min(c),
    "max": lambda c: F.max(c),
}


def merge_partials(parts: Sequence[DataFrame], keys: Sequence[str], kinds: dict[str, str]) -> DataFrame:
    """Combine partial rows of the same batches or of different ones per key (NULL keys are one group).

    ``kinds`` maps each measure to 'sum', 'min' or 'max'; a sum stays NULL while every
    merged value is NULL. Decimal sums get the widest type, so all versions share one schema.
    """
    rows = reduce(DataFrame.unionByName, [part.select(*keys, *kinds) for part in parts])
    merged = {m: MERGERS[k](m) for m, k in kinds.items()}
    for m, k in kinds.items():
        if k == "sum" and isinstance(kind := rows.schema[m].dataType, DecimalType):
            merged[m] = merged[m].cast(DecimalType(38, kind.scale))
    return rows.groupBy(*keys).agg(*[value.alias(m) for m, value in merged.items()])


def _write_version(df: DataFrame, path: str, version: int) -> None:
    write_partitions(df.withColumn(VERSION, F.lit(version).cast("bigint")), path, VERSION)


def new_distinct_pairs(spark: SparkSession, seen_path: str, batch_pairs: DataFrame, keys: Sequence[str],
                       value: str, batch_id: int) -> DataFrame:
    """Pairs of ``batch_pairs`` not seen before this batch; records them as seen.

    The seen table is append-only: version ``batch_id`` holds just the pairs that batch
    saw first, and the pairs seen before a batch are all versions below it. A batch
    therefore writes only its own new pairs, and a replay rewrites the same version.
    History is first cut to the range of the batch's values, which skips whole files where
    values rise with time (as order numbers do), and then to the pairs present in the
    batch, so the batch (the small side) is what gets shipped to the history scan.
    """
    pairs = batch_pairs.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    history = read_table(spark, seen_path)
    fresh = pairs
    if history is not None:
        least, most = batch_pairs.agg(F.min(value), F.max(value)).first()
        prior = history.where((F.col(VERSION) < batch_id) & F.col(value).between(least, most)).drop(VERSION)
        cols = [*keys, value]
        already = prior.join(pairs, [prior[c].eqNullSafe(pairs[c]) for c in cols], "left_semi")
        fresh = pairs.join(already, [pairs[c].eqNullSafe(already[c]) for c in cols], "left_anti")
    _write_version(fresh, seen_path, batch_id)
    # Read back what was written, so that history is searched once; no new pairs leave no version.
    written = read_table(spark, partition_path(seen_path, VERSION, batch_id), fresh.schema)
    return written if written is not None else spark.createDataFrame([], fresh.schema)


def versions_for(last: int, after: int = -1) -> list[int]:
    """The versions that together hold each batch later than ``after``, up to ``last``, once."""
    versions = []
    while last > after:
        versions.append(last)
        last -= _batches_in(last)
    return versions


def _batches_in(version: int) -> int:
    """How many batches, its own the last, a version holds: the largest power of two that divides its place."""
    return (version + 1) & -(version + 1)


def update_state(spark: SparkSession, state_path: str, partial: DataFrame, keys: Sequence[str],
                 kinds: dict[str, str], batch_id: int) -> None:
    """Write version ``batch_id`` of the state: ``partial`` and the earlier batches that this version takes in."""
    own = merge_partials([partial], keys, kinds)
    earlier = [read_table(spark, partition_path(state_path, VERSION, v), own.schema)
               for v in versions_for(batch_id - 1, batch_id - _batches_in(batch_id))]
    earlier = [part for part in earlier if part is not None]  # batches without rows leave no version
    _write_version(merge_partials([own, *earlier], keys, kinds) if earlier else own, state_path, batch_id)


def read_state(spark: SparkSession, state_path: str, keys: Sequence[str], kinds: dict[str, str]) -> DataFrame | None:
    """The state after all batches so far, or None if no batch has had rows."""
    table = read_table(spark, state_path)
    if table is None:
        return None
    versions = versions_for(latest_version(spark, state_path))
    return merge_partials([table.where(F.col(VERSION).isin(versions))], keys, kinds)


def run_to_end(stream: DataFrame, handle_batch: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available in ``stream`` through ``handle_batch`` and stop.

    Restarting with the same ``checkpoint`` resumes after the last committed batch.
    """
    query = (stream.writeStream.foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
