"""Tables that several passes of one operator read, kept in the cluster's shared folder."""

from __future__ import annotations

from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame

from starlens.sources.checkpoints import work_folder


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back."""
    path = work_folder(df.sparkSession, "llm", uuid4().hex)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, buckets: int):
    """``df`` stored in buckets of ``key``, so that joins on it move only the other side.

    The table's catalog entry lasts for the ``with`` block.
    """
    spark, name = df.sparkSession, f"buckets_{uuid4().hex}"
    (df.write.bucketBy(buckets, key).option("compression", "zstd")
     .option("path", work_folder(spark, "llm", name)).saveAsTable(name))
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
