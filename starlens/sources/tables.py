"""Writing report tables: whole-table replacement, per-date snapshots, existence checks.

Snapshot tables are partitioned by their date column and written with dynamic partition
overwrite, so writing one date replaces only that date's partition. Spark stages the
files and moves them into place when the job commits, so readers never see a partly
written partition.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starlens.sources.checkpoints import work_folder

FORMAT = "parquet"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole table at ``path``, replacing earlier contents; read it back."""
    df.write.mode("overwrite").format(FORMAT).save(path)
    return df.sparkSession.read.format(FORMAT).load(path)


def write_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Write ``df`` into ``path`` partitioned by ``partition_col``, replacing only the
    partitions present in ``df`` and leaving every other partition untouched."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).format(FORMAT).save(path))


@contextmanager
def kept(*tables: DataFrame) -> Iterator[list[DataFrame]]:
    """The tables as they are now, written once to the shared work folder for a ``with`` block.

    Every read in the block sees the same rows, whichever executors are lost. The copies
    are removed at the end of the block.
    """
    spark = tables[0].sparkSession
    folder = work_folder(spark, "kept", uuid4().hex)
    try:
        for i, table in enumerate(tables):
            table.write.format(FORMAT).save(f"{folder}/{i}")
        yield [spark.read.schema(t.schema).format(FORMAT).load(f"{folder}/{i}") for i, t in enumerate(tables)]
    finally:
        made = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made, True)


def replace_partition(df: DataFrame, path: str, column: str, value: object) -> None:
    """Write ``df`` as the partition ``column=value`` of ``path``, also when it has no rows.

    The rows are computed before the partition is touched, so a failure in them leaves the
    earlier partition as it was.
    """
    with kept(df) as (rows,):
        if rows.isEmpty():
            rows.write.mode("overwrite").format(FORMAT).save(partition_path(path, column, value))
        else:
            write_partitions(rows.withColumn(column, F.lit(value)), path, column)


def read_table(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        reader = spark.read.format(FORMAT)
        if schema:
            reader = reader.schema(schema)
        df = reader.load(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def partition_path(path: str, column: str, value: object) -> str:
    return f"{path.rstrip('/')}/{column}={value}"
