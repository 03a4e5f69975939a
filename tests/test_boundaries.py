"""Boundary cases of the column functions and reports: dates, rounding, ties, duplicates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starlens.functions.calendar import age_in_years, month_boundaries
from starlens.functions.labels import age_band, customer_segment
from starlens.functions.money import percent_of, ratio_money
from starlens.plans import entity_reports as er
from starlens.plans import overview as ov
from starlens.sources.star import SalesStar
from tests.star_fixture import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA


def _one(spark, expr, schema, row):
    return spark.createDataFrame([row], schema).select(expr.alias("x")).first().x


def test_month_boundaries(spark):
    cases = [("2024-01-31", "2024-02-01", 1), ("2024-01-01", "2024-01-31", 0), ("2023-12-31", "2024-01-01", 1),
             ("2025-04-01", "2025-02-28", -2)]
    for a, b, want in cases:
        row = (dt.date.fromisoformat(a), dt.date.fromisoformat(b))
        assert _one(spark, month_boundaries("a", "b"), "a date, b date", row) == want


def test_age_on_leap_day(spark):
    born = dt.date(2004, 2, 29)
    for on, want in [("2025-02-27", 20), ("2025-02-28", 21), ("2024-02-28", 19)]:
        assert _one(spark, age_in_years("b", F.lit(dt.date.fromisoformat(on))), "b date", (born,)) == want


def test_age_bands(spark):
    df = spark.createDataFrame([(a,) for a in [-1, 19, 20, 59, 60, None]], "a long")
    got = [r.x for r in df.select(age_band("a").alias("x")).collect()]
    assert got == ["Under 20", "Under 20", "20-29", "50-59", "60+", "Unknown"]


def test_rounded_division_and_percent(spark):
    df = spark.createDataFrame([(Decimal("0.25"), 2), (Decimal("-0.25"), 2), (Decimal("1.00"), 0)],
                               "s decimal(18,2), n long")
    assert [r.x for r in df.select(ratio_money("s", "n").alias("x")).collect()] == \
        [Decimal("0.13"), Decimal("-0.13"), None]
    pct = spark.createDataFrame([(Decimal("1234499.99"), Decimal("10000000.00")), (Decimal("5"), Decimal("0"))],
                                "p decimal(18,2), t decimal(18,2)")
    assert [r.x for r in pct.select(percent_of("p", "t").alias("x")).collect()] == [Decimal("12.34"), None]


def test_new_beats_vip(spark):
    df = spark.createDataFrame([(2, 1), (3, 1)], "m long, d long")
    assert [r.x for r in df.select(customer_segment("m", "d").alias("x")).collect()] == ["New", "VIP"]


def _star(spark, fact_rows, products=None, customers=None):
    products = products or [(1, "P1", "C", "S", Decimal("1.00"))]
    customers = customers or [(1, "N1", "A", "B", "X", "F", dt.date(1990, 1, 1))]
    return SalesStar(spark.createDataFrame(fact_rows, FACT_SCHEMA), spark.createDataFrame(customers, CUSTOMER_SCHEMA),
                     spark.createDataFrame(products, PRODUCT_SCHEMA))


def test_lines_are_rounded_before_summing(spark):
    # Two made-up lines of exactly half a cent each.
    day = dt.date(2024, 1, 1)
    star = _star(spark, [("O1", 1, 1, day, Decimal("0.005"), 1, Decimal("0.005")),
                         ("O2", 1, 1, day, Decimal("0.005"), 1, Decimal("0.005"))])
    kpis = {r.measure_name: r.measure_value for r in ov.kpi_snapshot(star).collect()}
    assert kpis["Total Sales"] == Decimal("0.02")


def test_mean_price_rounds_once(spark):
    day = dt.date(2024, 1, 1)
    rows = [("O", 1, 1, day, Decimal("1.01"), 1, Decimal("1.01"))] * 10000 + \
           [("O", 1, 1, day, Decimal("1.00"), 1, Decimal("1.00"))] * 10001
    kpis = {r.measure_name: r.measure_value for r in ov.kpi_snapshot(_star(spark, rows)).collect()}
    assert kpis["Average Selling Price"] == Decimal("1.00")


def test_top_n_breaks_ties_by_group_keys(spark):
    day = dt.date(2024, 1, 1)
    products = [(k, f"P{k:02d}", "C", "S", Decimal("1.00")) for k in range(12)]
    rows = [("O", 1, k, day, Decimal("10.00"), 1, Decimal("10.00")) for k in range(12)]
    top = ov.top_products(_star(spark, rows, products=products), 10)
    assert [r.product_name for r in top.collect()] == [f"P{k:02d}" for k in range(10)]


def test_duplicated_product_key_inflates_numerators_only(spark):
    day = dt.date(2024, 1, 1)
    products = [(1, "P1", "C", "S", Decimal("1.00")), (1, "P1", "C", "S", Decimal("1.10"))]
    star = _star(spark, [("O", 1, 1, day, Decimal("10.00"), 1, Decimal("10.00"))], products=products)
    assert ov.category_contribution(star).first().pct_of_total_sales == Decimal("200.00")
    pareto = ov.product_pareto(star).collect()
    assert [(r.total_sales, r.pct_of_total) for r in pareto] == [(Decimal("20.00"), Decimal("100.00"))]


def test_identical_dimension_rows_double_report_sums(spark):
    day = dt.date(2024, 1, 1)
    cust = (1, "N1", "A", "B", "X", "F", dt.date(1990, 1, 1))
    star = _star(spark, [("O", 1, 1, day, Decimal("10.00"), 2, Decimal("5.00"))], customers=[cust, cust])
    row = er.customer_report(star, day).first()
    assert (row.total_sales, row.total_quantity, row.total_orders) == (Decimal("20.00"), Decimal("4.00"), 1)


def test_deciles_of_23_rows(spark):
    day = dt.date(2024, 1, 1)
    customers = [(k, f"N{k}", "A", "B", "X", "F", dt.date(1990, 1, 1)) for k in range(23)]
    rows = [("O%d" % k, k, 1, day, Decimal(k + 1), 1, Decimal(k + 1)) for k in range(23)]
    rep = er.customer_report(_star(spark, rows, customers=customers), day)
    sizes = sorted((r.sales_decile, r["count"]) for r in rep.groupBy("sales_decile").count().collect())
    assert [s for _, s in sizes] == [3, 3, 3] + [2] * 7
