"""Distributed ranking equals single-task windows, ties and NULLs included."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens.operators.merge import first_per_key
from starlens.operators import ranking
from starlens.operators.ranking import add_ntile, rank_globally, tile_by_ends, tile_ends, top_n_per_group


def _rows(n, seed=3):
    rnd = random.Random(seed)
    # Made-up amounts with many ties and some NULLs.
    return [(i, rnd.choice([None, 1, 2, 2, 3, 5, 8]), rnd.choice(["a", "b", None])) for i in range(n)]


def test_rank_and_running_total_match_plain_window(spark):
    df = spark.createDataFrame(_rows(500), "k long, v long, g string")
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("k")]
    got = rank_globally(df, order, rank_col="r", running="v", running_col="run", total_col="t",
                        count_col="n", buckets=7)
    w = Window.orderBy(*order)
    want = df.select("k", F.row_number().over(w).alias("r"),
                     F.sum(F.coalesce("v", F.lit(0))).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"))
    a = {r.k: (r.r, r.run, r.t, r.n) for r in got.collect()}
    total = sum(v for _, v, _ in _rows(500) if v is not None)
    for r in want.collect():
        assert a[r.k] == (r.r, r.run, total, 500)


def test_partitioned_rank_matches_partitioned_window(spark):
    df = spark.createDataFrame(_rows(400, seed=5), "k long, v long, g string")
    order = [F.desc_nulls_last("v"), F.asc_nulls_first("k")]
    got = rank_globally(df, order, partition_by=["g"], rank_col="r", count_col="n", buckets=5)
    w = Window.partitionBy("g").orderBy(*order)
    want = df.select("k", F.row_number().over(w).alias("r"), F.count(F.lit(1)).over(Window.partitionBy("g")).alias("n"))
    assert {(r.k, r.r, r.n) for r in got.collect()} == {(r.k, r.r, r.n) for r in want.collect()}


def test_ntile_matches_spark_ntile_for_every_size(spark):
    for n in [1, 2, 3, 9, 10, 11, 23, 57]:
        df = spark.range(n).withColumn("v", (F.col("id") * 7) % 5)
        order = [F.desc("v"), F.asc("id")]
        got = {r.id: r.d for r in add_ntile(df, order, 10, "d").collect()}
        want = {r.id: r.d for r in df.select("id", F.ntile(10).over(Window.orderBy(*order)).alias("d")).collect()}
        assert got == want, n


def test_null_only_bucket_keeps_running_offset(spark):
    df = spark.createDataFrame([(1, 5), (2, 5), (3, None)], "k long, v long")
    got = rank_globally(df, [F.desc_nulls_last("v"), F.asc("k")], running="v", running_col="run", buckets=3)
    assert [(r.k, r.run) for r in got.orderBy("rank").collect()] == [(1, 5), (2, 10), (3, 10)]


def test_top_n_per_group_matches_brute_force(spark):
    rows = _rows(300, seed=11)
    df = spark.createDataFrame(rows, "k long, v long, g string")
    got = top_n_per_group(df, ["g"], [F.desc_nulls_last("v"), F.asc("k")], 4, rank_col="r")
    want = set()
    for g in {r[2] for r in rows}:
        members = sorted([r for r in rows if r[2] == g], key=lambda r: (r[1] is None, -(r[1] or 0), r[0]))
        want |= {(r[0], i + 1) for i, r in enumerate(members[:4])}
    assert {(r.k, r.r) for r in got.collect()} == want


def test_first_per_key_on_a_hot_key_spread_over_tasks(spark):
    # Key 1 holds most rows, split over many partitions; ties on score are broken by
    # the name, and NULL scores sort first.
    rows = [(1, i % 7, f"n{i:03d}") for i in range(300)] + [(1, None, "zz"), (2, 5, "b"), (2, 5, "a"), (3, None, "c")]
    df = spark.createDataFrame(rows, "k int, score int, name string").repartition(9)
    got = {r.k: (r.score, r.name) for r in first_per_key(df, ["k"], [F.col("score"), F.col("name")]).collect()}
    assert got == {1: (None, "zz"), 2: (5, "a"), 3: (None, "c")}


def test_tiles_from_their_ends_equal_tiles_from_ranks(spark):
    # Made-up rows: many ties, NULLs, returns below zero, and a day with fewer rows than tiles.
    rows = [(day, None if i % 17 == 0 else Decimal(i * i % 41 - 9) / 4, i if i % 13 else None, str(i))
            for day, n in (("a", 207), ("b", 6), (None, 40)) for i in range(n)]
    df = spark.createDataFrame(rows, "day string, value decimal(18,2), one int, other string")
    order = [F.desc_nulls_last("value"), F.asc_nulls_first("one"), F.asc_nulls_first("other")]
    want = add_ntile(df, order, 10, "tile", partition_by=["day"])
    tiles = {"value": "value", "ties": ["one", "other"], "k": 10, "day": "day"}
    got = tile_by_ends(df, tile_ends(df, **tiles), **tiles, tile_col="tile")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.select(got.columns).collect()))


def test_rows_near_the_end_of_a_tile_are_found_once(spark, monkeypatch):
    """Ranking reads its rows twice, so they are stored before and not looked up again in all rows."""
    plans, rank = [], ranking.rank_globally
    monkeypatch.setattr(ranking, "rank_globally", lambda df, *a, **b: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or rank(df, *a, **b))
    df = spark.range(50).selectExpr("'a' AS day", "CAST(id AS decimal(18,2)) AS value", "id AS one")
    ends = tile_ends(df, "value", ["one"], 10, "day")
    assert len(ends.first()["_ends"]) == 9 and len(plans) == 1 and "Join" not in plans[0]
