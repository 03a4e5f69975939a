"""Publishing jobs: round trips, snapshot replacement, resumption and incremental loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import entity_reports as er
from starlens.plans import jobs as jb
from starlens.plans import overview as ov
from starlens.sources.star import MissingColumnsError, SalesStar
from tests.star_fixture import AS_OF, fixture_star

D1, D2 = dt.date(2025, 2, 28), dt.date(2025, 6, 30)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_csv_export_round_trip_keeps_names(spark, tmp_path, odd_dir):
    star = read_star(spark, odd_dir)
    back = jb.report_csv_export(star, str(tmp_path / "csv"), AS_OF)
    _same(back, er.customer_report(star, AS_OF))
    fixture = fixture_star(spark)
    text_dir = tmp_path / "fixture_csv"
    back = jb.report_csv_export(fixture, str(text_dir), AS_OF)
    assert " " in [r.customer_name for r in back.collect()]
    text = "".join(open(text_dir / f).read() for f in os.listdir(text_dir) if f.endswith(".txt"))
    assert text.startswith("customer_key,customer_number,customer_name,")
    assert ',," ",' in text and '"Ben "' in text


def test_snapshot_rerun_replaces_only_its_date(spark, tmp_path):
    star = fixture_star(spark)
    path = str(tmp_path / "cust")
    first = sorted(map(tuple, jb.customer_report_job(star, path, D1).collect()), key=str)
    jb.customer_report_job(star, path, D2)
    again = sorted(map(tuple, jb.customer_report_job(star, path, D1).collect()), key=str)
    assert first == again
    table = spark.read.parquet(path)
    assert {r.snapshot_date: r.n for r in table.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("n")).collect()} \
        == {D1: 7, D2: 7}


def test_snapshot_refresh_follows_its_inputs_and_parameters(spark, tmp_path, monkeypatch):
    few = ("top_products", "customer_report", "monthly_sales_trend")
    monkeypatch.setattr(jb, "ALL_REPORTS", {name: jb.ALL_REPORTS[name] for name in few})
    star, root = fixture_star(spark), str(tmp_path)
    count = lambda rows: {r.report_name: r.row_count for r in rows.collect()}
    assert count(jb.report_snapshot_refresh(star, root, AS_OF))["top_products"] > 2
    assert count(jb.report_snapshot_refresh(star, root, AS_OF, n=2))["top_products"] == 2
    empty = count(jb.report_snapshot_refresh(star.where_sales(F.lit(False)), root, AS_OF, n=2))
    assert empty["top_products"] == empty["customer_report"] == empty["monthly_sales_trend"] == 0


def test_report_job_replaces_a_snapshot_by_an_empty_one(spark, tmp_path):
    star, path = fixture_star(spark), str(tmp_path / "products")
    assert jb.product_report_job(star, path, D1).count() > 0
    other = jb.product_report_job(star, path, D2).count()
    assert jb.product_report_job(star.where_sales(F.lit(False)), path, D1).count() == 0
    assert spark.read.parquet(path).count() == other


def test_incremental_load_moves_its_mark_without_new_lines(spark, tmp_path, odd_dir):
    star, table = read_star(spark, odd_dir), str(tmp_path / "inc")
    assert jb.incremental_sales_load(star, table, dt.datetime(1990, 1, 1)).count() == 0
    before = jb.load_mark(spark, table)
    jb.incremental_sales_load(star, table, dt.datetime(1991, 1, 1))
    assert jb.load_mark(spark, table) > before


def test_summaries_join_customers_after_adding_up_lines(spark):
    star = fixture_star(spark)
    lean = er.customer_report_from_lines(ov.dated_lines(star), star.customers, AS_OF, lean=True, tiles=False)
    plan = lean._jdf.queryExecution().optimizedPlan().toString()
    # Plans print from the result down to the scans: an aggregate stands below the last join.
    assert "Aggregate [customer_key" in plan[plan.rindex("Join LeftOuter"):]


def test_snapshot_refresh_resumes_an_interrupted_run(spark, tmp_path, monkeypatch):
    star = fixture_star(spark)
    full = jb.report_snapshot_refresh(star, str(tmp_path / "clean"), AS_OF)
    root = str(tmp_path / "resumed")
    # Interrupted run: only the first three outputs were committed.
    done, fourth = list(jb.ALL_REPORTS)[:3], list(jb.ALL_REPORTS)[3]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setitem(jb.ALL_REPORTS, fourth, lambda star, as_of, n: 1 / 0)
        jb.report_snapshot_refresh(star, root, AS_OF)
    assert not jb.snapshot_is_complete(spark, root, AS_OF)
    files = {name: sorted(spark.read.parquet(f"{root}/{name}").inputFiles()) for name in done}
    resumed = jb.report_snapshot_refresh(star, root, AS_OF)
    assert files == {name: sorted(spark.read.parquet(f"{root}/{name}").inputFiles()) for name in done}
    assert jb.snapshot_is_complete(spark, root, AS_OF)
    _same(full, resumed)
    for name in jb.ALL_REPORTS:
        _same(spark.read.parquet(f"{tmp_path}/clean/{name}"), spark.read.parquet(f"{root}/{name}"))


def test_overview_job_writes_the_twelve_reports(spark, tmp_path):
    star = fixture_star(spark)
    counts = {r.report_name: r.row_count for r in jb.overview_analysis_job(star, str(tmp_path), AS_OF).collect()}
    assert counts["product_pareto"] == 6 and counts["kpi_snapshot"] == 6 and len(counts) == 12
    _same(spark.read.parquet(str(tmp_path / "top_customers")), ov.top_customers(star, 10))


def test_star_load_fails_on_missing_column_and_writes_nothing(spark, tmp_path):
    star = fixture_star(spark)
    broken = SalesStar(star.sales.drop("price"), star.customers, star.products)
    with pytest.raises(MissingColumnsError):
        jb.star_schema_load(broken, str(tmp_path / "lines"), str(tmp_path / "summary"))
    assert not (tmp_path / "lines").exists()
    lines = jb.star_schema_load(star, str(tmp_path / "lines"), str(tmp_path / "summary"))
    assert lines.count() == 14
    assert spark.read.parquet(str(tmp_path / "summary")).first().undated_lines == 1


def test_incremental_load_loses_and_doubles_nothing(spark, tmp_path, odd_dir):
    star = read_star(spark, odd_dir)
    table = str(tmp_path / "inc")
    hi = star.sales.agg(F.max("loaded_at")).first()[0]
    for until in [dt.datetime(2021, 1, 1), dt.datetime(2023, 6, 1), dt.datetime(2023, 6, 1), hi]:
        result = jb.incremental_sales_load(star, table, until)
    again = jb.incremental_sales_load(star, table, hi)
    want = star.sales.where(F.col("order_date").isNotNull()).select(
        "order_number", "customer_key", "product_key", "order_date",
        *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("sales_amount", "quantity", "price")], "loaded_at")
    _same(result, want)
    _same(again, want)


def _row_key(r):
    return tuple((v is not None, v if v is not None else "") for v in r.values())
