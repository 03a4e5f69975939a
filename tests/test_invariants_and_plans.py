"""Cross-report invariants, partition-count independence and plan shape."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import entity_reports as er
from starlens.plans import overview as ov
from starlens.plans import trends as tr

AS_OF = dt.date(2025, 12, 31)


def _unique_keys_star(spark, folder):
    star = read_star(spark, folder)
    return type(star)(star.sales, star.customers.dropDuplicates(["customer_key"]),
                      star.products.dropDuplicates(["product_key"]))


def test_sales_totals_agree_across_reports(spark, sample_dir):
    star = _unique_keys_star(spark, sample_dir)
    total = {r.measure_name: r.measure_value for r in ov.kpi_snapshot(star).collect()}["Total Sales"]

    def summed(df):
        return df.agg(F.sum("total_sales")).first()[0]

    for df in [ov.monthly_sales_trend(star), ov.category_contribution(star), ov.subcategory_sales(star),
               ov.sales_by_country(star), ov.product_pareto(star), er.customer_report(star, AS_OF),
               er.product_report(star, AS_OF), tr.category_monthly_sales(star)]:
        assert summed(df) == total
    assert ov.product_pareto(star).orderBy(F.desc("revenue_rank")).first().cumulative_pct_of_total == 100


def test_results_do_not_depend_on_partition_count(spark, odd_dir):
    star = read_star(spark, odd_dir)
    base = sorted(map(tuple, er.customer_report(star, AS_OF).collect()), key=str)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = sorted(map(tuple, er.customer_report(star, AS_OF).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert base == again


def _plan(df) -> str:
    """The final physical plan, after adaptive execution has run the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize("build", [ov.kpi_snapshot, ov.category_contribution, ov.monthly_sales_trend,
                                   ov.sales_by_country, ov.top_products])
def test_reports_use_no_python_and_one_fact_scan(spark, sample_dir, build):
    plan = _plan(build(read_star(spark, sample_dir)))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Fact scans are the ones reading order_date.
    scans = sum(1 for line in plan.splitlines() if "FileScan parquet" in line and "order_date" in line)
    assert scans == 1 or "ReusedExchange" in plan


def test_ranking_windows_are_partitioned(spark, sample_dir):
    """Entity rows are only windowed within range buckets; no ntile over all rows."""
    plan = _plan(er.customer_report(read_star(spark, sample_dir), AS_OF))
    assert "ntile(" not in plan
    row_windows = [line for line in plan.splitlines() if "row_number()" in line and "Window [" in line]
    assert row_windows and all("windowspecdefinition(_rank_bucket" in line for line in row_windows)
