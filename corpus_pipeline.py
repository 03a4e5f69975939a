"""Turns raw documents into sampled piece ids for training.

``run`` applies ``STAGES`` in order to ``documents.parquet`` of a folder. Each stage reads
what the one before it kept, as written to the shared folder; all but the last return the
columns of documents, whatever further ones there are and however they are named.

Nulls count as empty texts and as a language, source or label of their own. Repeated rows are
judged each, until the near copies of a text are left out. Empty tables give empty results.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.llm.entrypoints import MARKED, TARGETS, labelled_domains
from starlens.llm.jaccard_join import one_of_each_group
from starlens.llm.mixing import mix
from starlens.llm.outliers import judge, with_statistics
from starlens.llm.quality_ranking import features, fit
from starlens.llm.sampled_pieces import sample_segmentations
from starlens.llm.storage import stored
from starlens.sources.checkpoints import work_folder


def _labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", column)


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that a stage ``used``, and the whole document as one column, so that its other columns clash with nothing."""
    return docs.select(*used, F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("_document"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col(f"_document.`{c}`").alias(c) for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that break the word limits or are outliers of their language and source."""
    return _unpacked(judge(stored(with_statistics(_packed(docs, "text", "lang", "source")))).where("kept"), docs)


def quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the learned ranking puts among the poor ones."""
    rows = stored(_packed(docs, "doc_id", "text").withColumn("values", features("text")))
    labelled = rows.select("doc_id", "values").join(_labels(spark, folder, "quality").withColumnRenamed("quality", "label"), "doc_id")
    return _unpacked(rows.where(fit(labelled).score(F.col("values")) >= 0.5), docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near copies."""
    return one_of_each_group(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of domains that the mixture needs more of, and leave out toxic ones."""
    rows = _packed(docs, "text").withColumn("key", F.struct("_document.doc_id", F.xxhash64("text").alias("text")))
    taken = mix(rows.select("key", "text"), labelled_domains(docs, _labels(spark, folder, "toxic")), TARGETS, MARKED)
    taken = taken.where("copies > 0").groupBy(F.col("key").alias("taken")).agg(F.max("copies").alias("copies"))
    rows = rows.join(taken, F.col("key").eqNullSafe(F.col("taken"))).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return _unpacked(rows, docs)


def piece_sampling(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of two sampled segmentations of each document."""
    return sample_segmentations(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", quality_rules),
    ("quality_classifier", quality_classifier),
    ("near_duplicates", near_duplicates),
    ("source_mixing", source_mixing),
    ("piece_sampling", piece_sampling),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; returns the last one's rows."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_folder(spark, "llm", f"pipeline-{uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
