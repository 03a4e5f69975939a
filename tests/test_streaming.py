"""Streaming views end equal to the batch reports, also across a stop and restart."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import overview as ov
from starlens.streaming import sales_stream as ss
from starlens.streaming.incremental import new_distinct_pairs, read_state, update_state, versions_for


def _split(spark, odd_dir, folder, parts, start=0):
    """Write the fact as ``parts`` files in loaded_at order (appended one by one)."""
    fact = spark.read.parquet(f"{odd_dir}/fact_sales.parquet").withColumn(
        "_b", F.ntile(parts).over(Window.orderBy("loaded_at", "order_number")))
    for i in range(start, parts):
        fact.where(F.col("_b") == i + 1).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_streams_equal_batch_reports(spark, tmp_path, odd_dir):
    folder = str(tmp_path / "in")
    _split(spark, odd_dir, folder, 4)
    star = read_star(spark, odd_dir)
    assert _rows(ss.streaming_monthly_sales_trend(spark, folder, str(tmp_path / "m"))) == \
        _rows(ov.monthly_sales_trend(star))
    assert _rows(ss.streaming_sales_by_country(spark, folder, star.customers, str(tmp_path / "c"))) == \
        _rows(ov.sales_by_country(star))
    assert _rows(ss.streaming_top_products(spark, folder, star.products, str(tmp_path / "t"))) == \
        _rows(ov.top_products(star, 10))
    kpi = ss.streaming_kpi_totals(spark, folder, str(tmp_path / "k")).first()
    raw = spark.read.parquet(f"{odd_dir}/fact_sales.parquet")
    assert kpi.line_count == raw.where("order_date is not null").count()
    assert kpi.undated_lines == raw.where("order_date is null").count()
    assert kpi.last_loaded_at == raw.agg(F.max("loaded_at")).first()[0]


def test_restart_counts_each_line_once(spark, tmp_path, odd_dir):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    star = read_star(spark, odd_dir)
    _split(spark, odd_dir, folder, 4)
    first = _rows(ss.customer_totals_upsert(spark, folder, state))
    # Running again after the end processes nothing new and changes nothing.
    assert _rows(ss.customer_totals_upsert(spark, folder, state)) == first
    lines = star.sales.where("order_date is not null and customer_key is not null")
    want = lines.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sales_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_sales"),
        F.sum(F.col("quantity").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_quantity"),
        F.min("order_date"), F.max("order_date"), F.max("loaded_at"))
    assert first == _rows(want)


def test_stream_resumes_when_more_files_arrive(spark, tmp_path, odd_dir):
    folder, state = str(tmp_path / "in"), str(tmp_path / "state")
    star = read_star(spark, odd_dir)
    fact = spark.read.parquet(f"{odd_dir}/fact_sales.parquet")
    early = fact.where(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp"))
    late = fact.where(~(F.col("loaded_at") < F.lit("2023-01-01").cast("timestamp")))
    early.coalesce(1).write.mode("append").parquet(folder)
    ss.streaming_daily_sales(spark, folder, state)
    late.coalesce(1).write.mode("append").parquet(folder)
    got = ss.streaming_daily_sales(spark, folder, state)
    lines = star.sales.where("order_date is not null")
    due = F.unix_date("order_date").cast("bigint") * 86_400_000_000 + 30 * 86_400_000_000
    want = lines.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(F.col("sales_amount").cast("decimal(18,2)")).cast("decimal(18,2)").alias("total_sales"),
        F.count(F.when(F.unix_micros("loaded_at") > due, 1)).alias("late_lines"))
    assert _rows(got) == _rows(want)


def test_many_files_take_few_batches(spark, tmp_path, odd_dir):
    folder, state = str(tmp_path / "in"), tmp_path / "state"
    star = read_star(spark, odd_dir)
    spark.read.parquet(f"{odd_dir}/fact_sales.parquet").repartition(20, "loaded_at", "order_number").write.parquet(folder)
    assert len(spark.read.parquet(folder).inputFiles()) > 16
    assert _rows(ss.streaming_sales_by_country(spark, folder, star.customers, str(state))) == _rows(ov.sales_by_country(star))
    assert 1 < len(list((state / "merged" / "_checkpoint" / "commits").glob("[0-9]*"))) <= ss.MOST_BATCHES


def test_seen_pairs_replay_writes_the_same_version(spark, tmp_path):
    seen = str(tmp_path / "seen")
    first = spark.createDataFrame([(1, "a"), (1, "b"), (None, "a")], "g int, o string")
    second = spark.createDataFrame([(1, "a"), (2, "a"), (None, "a"), (None, "c"), (1, None)], "g int, o string")
    assert _rows(new_distinct_pairs(spark, seen, first, ["g"], "o", 0)) == _rows(first)
    fresh = _rows(new_distinct_pairs(spark, seen, second, ["g"], "o", 1))
    # A batch replayed after a stop sees the same history and records the same pairs.
    assert _rows(new_distinct_pairs(spark, seen, second, ["g"], "o", 1)) == fresh == [(2, "a"), (None, "c")]
    assert spark.read.parquet(seen).count() == 5


def test_versions_hold_each_batch_once():
    held = {}
    for batch in range(70):
        first = versions_for(batch)[1] if len(versions_for(batch)) > 1 else -1
        held[batch] = list(range(first + 1, batch + 1))
        assert sorted(b for v in versions_for(batch) for b in held[v]) == list(range(batch + 1))
        assert len(versions_for(batch)) <= (batch + 1).bit_length()


def test_state_of_many_batches_with_gaps_and_replays(spark, tmp_path):
    path, kinds = str(tmp_path / "state"), {"total": "sum", "least": "min", "most": "max"}
    schema = "k int, total decimal(18,2), least int, most int"
    totals = {}
    for batch in range(9):
        keys = [] if batch in (0, 5) else [batch % 3, None]  # two batches without rows
        rows = spark.createDataFrame([(k, Decimal(batch) if k != 1 else None, batch, batch) for k in keys], schema)
        for _ in range(1 + batch % 2):  # every other batch is replayed after a stop
            update_state(spark, path, rows, ["k"], kinds, batch)
        for k in keys:
            total, least, _ = totals.get(k, (None, batch, batch))
            totals[k] = ((total or 0) + batch if k != 1 else None, least, batch)
        state = read_state(spark, path, ["k"], kinds)
        assert (state is None) == (not totals)
        if totals:
            assert {r[0]: tuple(r[1:]) for r in state.collect()} == totals
    own = spark.read.parquet(f"{path}/version=8")
    assert own.count() == 2  # a version of an even batch holds that batch's keys only
