"""Inputs at the edge: interrupted refreshes, months and tables without rows, missing amounts, ties."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import approximate, entity_reports, jobs, segments
from starlens.sources.star import SalesStar
from starlens.sources.tables import read_table
from starlens.streaming import sales_stream
from tests.star_fixture import AS_OF, fixture_star


def test_a_refresh_that_stops_is_not_complete(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "ALL_REPORTS", {n: jobs.ALL_REPORTS[n] for n in ("top_products", "monthly_sales_trend")})
    star, root = fixture_star(spark), str(tmp_path)
    jobs.report_snapshot_refresh(star, root, AS_OF)
    assert jobs.snapshot_is_complete(spark, root, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(jobs.ALL_REPORTS, "monthly_sales_trend", lambda *_: 1 / 0)
        jobs.report_snapshot_refresh(star, root, AS_OF, n=1)
    assert not jobs.snapshot_is_complete(spark, root, AS_OF)
    jobs.report_snapshot_refresh(star, root, AS_OF, n=1)
    assert jobs.snapshot_is_complete(spark, root, AS_OF)


def test_migration_starts_from_the_lowest_decile(spark):
    columns = "k int, segment string, decile int"
    before = spark.createDataFrame([(1, "VIP", 1), (1, "Occasional", 7)], columns)
    moved = segments._migration(before, spark.createDataFrame([(1, "Regular", 2)], columns), ["k"], "segment", "decile", "n")
    assert [tuple(r) for r in moved.collect()] == [("VIP", "Regular", 1)]


def test_months_that_lose_all_rows_are_emptied(spark, tmp_path):
    rows = spark.createDataFrame([(dt.date(2025, m, 28), "New", 1) for m in (1, 2)], "day date, s string, n int").select(F.last_day("day").alias("month_end"), "s", "n")
    path = str(tmp_path / "months")
    assert jobs.monthly_partitions(rows.limit(0), path, "2025-01-01", "2025-02-01").count() == 0
    assert jobs.monthly_partitions(rows, path, "2025-01-01", "2025-02-01").count() == 2
    left = jobs.monthly_partitions(rows.where("month(month_end) = 2"), path, "2025-01-01", "2025-02-01")
    assert [r.month_end.month for r in left.collect()] == [2]
    assert jobs.monthly_partitions(rows.limit(0), path, "2025-01-01", "2025-01-01").count() == 0
    assert read_table(spark, path).count() == 1


def test_streams_without_a_dated_line_give_empty_views(spark, tmp_path, sample_dir):
    star = read_star(spark, sample_dir)
    star.sales.where("order_date IS NULL").limit(5).coalesce(1).write.parquet(str(tmp_path / "in"))
    run = lambda job, *tables: job(spark, str(tmp_path / "in"), *tables, str(tmp_path / job.__name__))
    assert run(sales_stream.streaming_monthly_sales_trend).count() == run(sales_stream.customer_totals_upsert).count() == 0
    assert run(sales_stream.streaming_top_products, star.products).count() == 0
    assert run(sales_stream.streaming_kpi_totals).first().undated_lines == 5


def test_a_product_with_just_the_share_appears(spark):
    lines = spark.range(100).select(F.when(F.col("id") < 7, 1).otherwise(100 + F.col("id")).cast("long").alias("product_key"))
    assert [r.product_key for r in approximate.approx_heavy_hitter_products(SalesStar(lines, lines, lines), 0.07).collect()] == [1]


def test_customers_are_matched_after_lines_are_added_up(spark):
    """Only lines of customers that the dimension lacks are looked at again, and never moved to be matched."""
    star = fixture_star(spark)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = entity_reports.aggregated_by_match(entity_reports.dated_lines(star), star.customers, "customer_key", [F.count_distinct("order_number").alias("n")])
        text = plan._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    joins = [line for line in text.splitlines() if "Join" in line]
    assert any("BroadcastHashJoin" in j and "LeftSemi" in j for j in joins)
    assert not any("LeftSemi" in j for j in joins if "SortMergeJoin" in j)


def _stored_plans(monkeypatch):
    """The optimized plans of the rows that reports store on their way, filled as they run."""
    plans, store = [], entity_reports.materialize
    monkeypatch.setattr(entity_reports, "materialize", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or store(df))
    return plans


@pytest.mark.parametrize("report", [entity_reports.customer_report, entity_reports.product_report])
def test_distinct_values_are_counted_apart_from_sums(spark, monkeypatch, report):
    """No line is repeated with all sums and columns for each of the distinct counts."""
    plans = _stored_plans(monkeypatch)
    report(fixture_star(spark), AS_OF)
    assert "Aggregate" in plans[0] and "Expand" not in plans[0]


def test_distinct_counts_of_lines_without_keys_or_values(spark):
    """Null values are not counted; the null key and those without a dimension row are one group."""
    lines = spark.createDataFrame([(1, "a", 5), (1, "a", 5), (1, "b", None), (2, None, 7), (3, "a", 7), (None, "a", 8), (None, "c", 7)], "k long, o string, p long")
    dim = spark.createDataFrame([(1,), (1,), (2,), (4,)], "k long")
    count = lambda rows: entity_reports.aggregated_by_match(rows, dim, "k", [F.count("*").alias("n")], distinct={"orders": "o", "products": "p"})
    got = count(lines).select("_group_key", "n", "orders", "products")
    assert {tuple(r) for r in got.collect()} == {(1, 3, 2, 1), (2, 1, 0, 1), (None, 3, 2, 2)} and got.count() == 3
    assert count(lines.limit(0)).count() == 0
