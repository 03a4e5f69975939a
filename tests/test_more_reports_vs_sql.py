"""Trend, breakdown, quality and summary reports equal their reference SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from starlens import read_star
from starlens.plans import segments as sg
from tests.compare import assert_same, duck
from tests.plain_reports import customer_report, product_report, reference

AS_OF = dt.date(2025, 2, 28)


def test_segment_by_country_counts_the_report_rows_of_each_country(spark, odd_dir):
    con = duck(odd_dir)
    con.register("report", customer_report(con, AS_OF, country=True))
    assert_same(sg.customer_segment_by_country(read_star(spark, odd_dir), AS_OF), con, """
        SELECT country, customer_segment, count(*) AS customers, CAST(sum(total_sales) AS DECIMAL(18,2)) AS total_sales
        FROM report GROUP BY ALL ORDER BY country NULLS FIRST, customer_segment""")


@pytest.mark.parametrize("build, report, keys, decile, count", [
    (sg.customer_segment_migration, customer_report, ["customer_key", "customer_number", "customer_name"], "sales_decile", "customers"),
    (sg.product_segment_migration, product_report, ["product_key", "product_name", "category", "subcategory", "cost"], "revenue_decile", "products")])
def test_migration_follows_rows_between_two_reports(spark, odd_dir, build, report, keys, decile, count):
    con, segment = duck(odd_dir), f"{count[:-1]}_segment"
    for name, day in (("before", dt.date(2024, 6, 30)), ("after", dt.date(2025, 6, 30))):
        con.register(f"report_{name}", report(con, day, upto=day))
    same = " AND ".join(f"a.{k} IS NOT DISTINCT FROM b.{k}" for k in keys)
    assert_same(build(read_star(spark, odd_dir), "2024-06-30", "2025-06-30"), con, f"""
        SELECT (SELECT arg_min(b.{segment}, b.{decile}) FROM report_before b WHERE {same}) AS from_segment, {segment} AS to_segment, count(*) AS {count}
        FROM report_after a GROUP BY ALL ORDER BY from_segment NULLS FIRST, to_segment""")
