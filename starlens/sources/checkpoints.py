"""Reliable materialization in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class CheckpointDirUnset(RuntimeError):
    """Neither the session nor the context names a checkpoint folder."""


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, applying ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise CheckpointDirUnset(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return configured


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder now and return it with its lineage cut.

    The result survives the loss of any executor, and every later pass reads the same
    rows, which matters when ``df`` involves sampling such as range partitioning.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def work_folder(spark: SparkSession, *parts: str) -> str:
    """A folder for job outputs and state: ``starlens.work.dir`` if set, else a
    ``starlens`` folder inside the shared checkpoint folder."""
    base = spark.conf.get("starlens.work.dir", None) or f"{ensure_checkpoint_dir(spark).rstrip('/')}/starlens"
    return "/".join([base.rstrip("/"), *parts])
