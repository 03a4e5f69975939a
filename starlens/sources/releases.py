"""Tables that are published together: readers see all of a release or all of the one before.

Each release writes its tables to a new folder. One row in a table of releases, written
last, makes it current, so a run that stops earlier leaves readers with the release before.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.sources.tables import FORMAT, read_table


def _latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    releases = read_table(spark, f"{root}/_releases", "number long, folder string")
    row = releases.agg(F.max(F.struct("number", "folder")).alias("last")).first() if releases is not None else None
    return tuple(row["last"]) if row and row["last"] else None


def read_release(spark: SparkSession, root: str) -> dict[str, DataFrame] | None:
    """The tables of the current release under ``root`` by name, or None before the first."""
    latest = _latest(spark, root)
    if latest is None:
        return None
    names = [r[0] for r in spark.read.format(FORMAT).load(f"{root}/{latest[1]}/_names").collect()]
    return {name: spark.read.format(FORMAT).load(f"{root}/{latest[1]}/{name}") for name in names}


def publish_release(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write ``tables`` as the new current release under ``root`` and read them back.

    Earlier releases stay on disk for readers that still use them.
    """
    spark, folder = next(iter(tables.values())).sparkSession, uuid4().hex
    for name, table in tables.items():
        table.write.format(FORMAT).save(f"{root}/{folder}/{name}")
    spark.createDataFrame([(name,) for name in tables], "name string").coalesce(1).write.format(FORMAT).save(f"{root}/{folder}/_names")
    number = (_latest(spark, root) or (0, ""))[0] + 1
    spark.createDataFrame([(number, folder)], "number long, folder string").coalesce(1).write.mode("append").format(FORMAT).save(f"{root}/_releases")
    return read_release(spark, root)
