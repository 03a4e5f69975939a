"""Keyed merges (upserts) of batches into a current-state table.

Without a transactional table format, a merge writes the merged state as a new version
folder ``{path}/version={n}``; readers take the highest committed version. Version n
is derived from the batch number, so replaying a batch rewrites the same version with
the same rows instead of applying it twice.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.sources.tables import read_table, write_partitions

VERSION = "version"


def current_version(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows of the highest committed version, or None if the table is empty."""
    table = read_table(spark, path)
    if table is None:
        return None
    latest = table.agg(F.max(VERSION)).first()[0]
    return table.where(F.col(VERSION) == latest).drop(VERSION)


def latest_version(spark: SparkSession, path: str) -> int:
    """Number of the highest committed version, 0 if there is none."""
    table = read_table(spark, path)
    return (table.agg(F.max(VERSION)).first()[0] or 0) if table is not None else 0


def version_before(spark: SparkSession, path: str, version: int) -> DataFrame | None:
    """Rows of the highest committed version below ``version``."""
    table = read_table(spark, path)
    if table is None:
        return None
    prior = table.where(F.col(VERSION) < version).agg(F.max(VERSION)).first()[0]
    if prior is None:
        return None
    return table.where(F.col(VERSION) == prior).drop(VERSION)


def first_per_key(rows: DataFrame, keys: Sequence[str], sort_key: Sequence[Column]) -> DataFrame:
    """One row per key: the row whose ``sort_key`` is smallest, ascending with NULLs first.

    The winner is a ``min`` over a struct of the sort key and the row, which Spark
    aggregates partially in every task, so a key holding most of the rows is cut to one
    row per task before the shuffle. The sort key should end with columns that make it
    unique per key, so the winner does not depend on input order.
    """
    fields = [c for c in rows.columns if c not in keys]
    ranked = F.struct(*[k.alias(f"_sort{i}") for i, k in enumerate(sort_key)],
                      *[F.col(c) for c in fields])
    return rows.groupBy(*keys).agg(F.min(ranked).alias("_winner")).select(
        *keys, *[F.col("_winner")[c].alias(c) for c in fields]).select(*rows.columns)


def merge_version(spark: SparkSession, path: str, version: int, batch: DataFrame,
                  combine: Callable[[DataFrame | None, DataFrame], DataFrame]) -> DataFrame:
    """Write ``combine(state before version, batch)`` as ``version`` and return it."""
    before = version_before(spark, path, version)
    merged = combine(before, batch)
    write_partitions(merged.withColumn(VERSION, F.lit(version).cast("bigint")), path, VERSION)
    return current_version(spark, path)
