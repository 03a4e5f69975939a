"""The stages that prepare a corpus, on documents with odd rows and further columns. All texts are made up for the tests."""

from __future__ import annotations

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

INSULTS = ["oaf", "dolt", "nitwit"]


def _prose(pick: random.Random, lang: str, words: int) -> str:
    return " ".join(f"{lang}{min(pick.randrange(300), pick.randrange(300))}" for _ in range(words))


def _documents(n: int = 240) -> tuple[list[tuple], list[tuple]]:
    pick, rows, labels = random.Random(9), [], []
    for i in range(n):
        lang, toxic = ("en", "de", "fr", "es")[i % 4], i % 10 == 0
        words = _prose(pick, lang, pick.choice([60, 300, 2000])).split(" ")
        for place in pick.sample(range(len(words)), 2 if toxic else 0):
            words[place] = pick.choice(INSULTS)
        rows.append((i, " ".join(words), lang, "web"))
        labels.append((i, int(i % 7 > 0), int(toxic)))
    return rows, labels


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path, (rows, labels) = str(tmp_path_factory.mktemp("corpus")), _documents()
    rows += [(900, None, None, None), (901, "", "en", None), (902, rows[1][1], "de", "web"), (902, rows[1][1], "de", "web"), (None, rows[2][1], "fr", "web")]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    clashing = ["id", "key", "copies", "kept", "group", "values", "node", "stats", "row"]
    table.withColumns({c: F.lit(c) for c in clashing}).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_all_columns_and_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:4]:
        rows = stage(spark, docs, folder)
        assert rows.columns == docs.columns and rows.where("key <> 'key' OR id <> 'id'").count() == 0, name
        if name in ("quality_rules", "near_duplicates"):
            assert {r.doc_id for r in rows.select("doc_id").collect()} >= {i for i in range(3, 240)}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
