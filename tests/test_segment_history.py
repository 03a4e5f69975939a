"""Segment migration and month-end backfills equal independent reports per date."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import entity_reports as er
from starlens.plans import segments as sg
from starlens.sources.star import SalesStar, dated_lines
from tests.star_fixture import CUSTOMER_SCHEMA, FACT_SCHEMA, PRODUCT_SCHEMA, fixture_star


def test_monthly_snapshots_equal_independent_reports(spark, odd_dir):
    star = read_star(spark, odd_dir)
    got = sg.monthly_segment_snapshots(star, "2023-01-01", "2023-04-01")
    rows = {(r.month_end, r.customer_segment): (r.customers, r.total_sales) for r in got.collect()}
    want = {}
    for m in [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]:
        lines = dated_lines(star).where(F.col("order_date") <= F.lit(m))
        rep = er.customer_report_from_lines(lines, star.customers, m)
        for r in rep.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("c"),
                                                     F.sum("total_sales").cast("decimal(18,2)").alias("s")).collect():
            want[(m, r.customer_segment)] = (r.c, r.s)
    assert rows == want


def test_migration_counts_every_later_row_once(spark, odd_dir):
    star = read_star(spark, odd_dir)
    moved = sg.customer_segment_migration(star, "2024-06-30", "2025-06-30")
    later = er.customer_report_from_lines(
        dated_lines(star).where(F.col("order_date") <= F.lit(dt.date(2025, 6, 30))), star.customers, "2025-06-30")
    assert moved.agg(F.sum("customers")).first()[0] == later.count()
    per_to = {r.to_segment: r.n for r in moved.groupBy("to_segment").agg(F.sum("customers").alias("n")).collect()}
    assert per_to == {r.customer_segment: r["count"] for r in later.groupBy("customer_segment").count().collect()}


def test_customer_history_rows_equal_the_report_at_each_month_end(spark, odd_dir):
    star = read_star(spark, odd_dir)
    got = sg.customer_report_history(star, "2023-01-01", "2023-04-01")
    assert got.columns == sg.MONTHLY_CUSTOMER_COLUMNS
    cols = [c for c in sg.MONTHLY_CUSTOMER_COLUMNS if c != "month_end"]
    for m in [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]:
        lines = dated_lines(star).where(F.col("order_date") <= F.lit(m))
        want = er.customer_report_from_lines(lines, star.customers, m).select(*cols)
        have = got.where(F.col("month_end") == F.lit(m)).select(*cols)
        assert sorted(map(tuple, have.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_customer_history_keeps_full_deciles_for_a_short_list(spark, odd_dir):
    star = read_star(spark, odd_dir)
    full = sg.customer_report_history(star, "2024-01-01", "2024-03-01")
    keys = full.where(F.col("customer_key").isNotNull()).select("customer_key").distinct().limit(3)
    picked = {r.customer_key for r in keys.collect()}
    some = sg.customer_report_history(star, "2024-01-01", "2024-03-01",
                                      spark.createDataFrame([(k,) for k in picked], "customer_key bigint"))
    expected = full.where(F.col("customer_key").isin(list(picked)))
    assert sorted(map(tuple, some.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_history_carries_state_through_months_without_orders(spark):
    # Made-up rows: customer 1 buys before the period, in February and in May; customer 2
    # buys only in April; one line has no known customer.
    fact = spark.createDataFrame([
        ("A1", 1, 1, dt.date(2023, 11, 5), Decimal("10.00"), 1, Decimal("10.00")),
        ("A2", 1, 1, dt.date(2024, 2, 10), Decimal("5.00"), 1, Decimal("5.00")),
        ("A3", 1, 1, dt.date(2024, 5, 1), Decimal("7.50"), 1, Decimal("7.50")),
        ("B1", 2, 1, dt.date(2024, 4, 30), Decimal("3.00"), 1, Decimal("3.00")),
        ("X1", 99, 1, dt.date(2024, 3, 3), Decimal("1.00"), 1, Decimal("1.00")),
    ], FACT_SCHEMA)
    customers = spark.createDataFrame([
        (1, "C1", "Ann", "Lee", "Peru", "F", dt.date(1990, 1, 1)),
        (2, "C2", "Bo", "Kim", "Peru", "M", None),
    ], CUSTOMER_SCHEMA)
    products = spark.createDataFrame([(1, "Cup", "Home", "Kitchen", Decimal("1.00"))], PRODUCT_SCHEMA)
    star = SalesStar(fact, customers, products)
    got = sg.customer_report_history(star, "2024-01-01", "2024-05-01")
    rows = {(r.customer_key, r.month_end): (r.total_sales, r.last_order_date) for r in got.collect()}
    jan, feb, mar, apr, may = (dt.date(2024, 1, 31), dt.date(2024, 2, 29), dt.date(2024, 3, 31),
                               dt.date(2024, 4, 30), dt.date(2024, 5, 31))
    assert rows == {
        (1, jan): (Decimal("10.00"), dt.date(2023, 11, 5)),
        (1, feb): (Decimal("15.00"), dt.date(2024, 2, 10)),
        (1, mar): (Decimal("15.00"), dt.date(2024, 2, 10)),
        (1, apr): (Decimal("15.00"), dt.date(2024, 2, 10)),
        (1, may): (Decimal("22.50"), dt.date(2024, 5, 1)),
        (None, mar): (Decimal("1.00"), dt.date(2024, 3, 3)),
        (None, apr): (Decimal("1.00"), dt.date(2024, 3, 3)),
        (None, may): (Decimal("1.00"), dt.date(2024, 3, 3)),
        (2, apr): (Decimal("3.00"), dt.date(2024, 4, 30)),
        (2, may): (Decimal("3.00"), dt.date(2024, 4, 30)),
    }


def test_migration_to_the_same_date_keeps_every_segment(spark, odd_dir):
    star = read_star(spark, odd_dir)
    for build in (sg.customer_segment_migration, sg.product_segment_migration):
        moved = build(star, "2025-03-31", "2025-03-31").collect()
        assert moved and all(r.from_segment == r.to_segment for r in moved)


def test_monthly_product_snapshots_equal_independent_reports(spark, odd_dir):
    star = read_star(spark, odd_dir)
    got = sg.monthly_product_segment_snapshots(star, "2023-01-01", "2023-04-01")
    rows = {(r.month_end, r.product_segment): (r.products, r.total_sales) for r in got.collect()}
    want = {}
    for m in [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]:
        lines = dated_lines(star).where(F.col("order_date") <= F.lit(m))
        rep = er.product_report_from_lines(lines, star.products, m)
        for r in rep.groupBy("product_segment").agg(F.count(F.lit(1)).alias("c"),
                                                    F.sum("total_sales").cast("decimal(18,2)").alias("s")).collect():
            want[(m, r.product_segment)] = (r.c, r.s)
    assert rows == want


def _moves_after_months_are_spread(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    above = plan[:plan.index("Generate explode(sequence")]
    return above.count("Exchange") - above.count("BroadcastExchange")


def test_history_moves_months_with_purchases_and_not_all_month_ends(spark, odd_dir):
    got = sg.customer_report_history(read_star(spark, odd_dir), "2023-01-01", "2023-04-01")
    assert _moves_after_months_are_spread(got) == 0


def test_snapshots_move_counts_and_not_all_month_ends(spark, odd_dir):
    got = sg.monthly_segment_snapshots(read_star(spark, odd_dir), "2023-01-01", "2023-04-01")
    # Only the few totals of months and segments are dealt out and sorted.
    assert _moves_after_months_are_spread(got) == 2


def test_only_customers_with_several_birthdates_have_ages_compared(spark):
    """Months are listed without working out arrays of ages for each; comparing follows where it is needed."""
    rows = sg.monthly_customer_segments(fixture_star(spark), "2023-01-01", "2023-04-01")
    lists = [line for line in rows._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Generate" in line]
    assert lists and not any("lambda" in line for line in lists)


def test_equal_ages_of_a_customer_are_one_row(spark):
    """Rows of one customer with other birthdates, repeated or none, count once for each age, with sales for every row."""
    star, day = fixture_star(spark), dt.date(2023, 1, 31)
    lines = star.sales.where("order_date IS NOT NULL").limit(1).withColumns({"customer_key": F.lit(1).cast("bigint"), "order_date": F.lit(day), "sales_amount": F.lit(10).cast("decimal(18,4)")})
    births = [dt.date(1990, 1, 5), dt.date(1990, 1, 5), dt.date(1990, 1, 9), dt.date(1990, 2, 9), None]
    people = spark.createDataFrame([(1, "C1", "A", "B", b) for b in births], "customer_key long, customer_number string, first_name string, last_name string, birthdate date")
    rows = sg.monthly_customer_segments(type(star)(lines, people, star.products), day, "2023-02-28")
    got = {(r.month_end.month, r.age, int(r.total_sales)) for r in rows.collect()}
    assert got == {(1, 33, 30), (1, 32, 10), (1, None, 10), (2, 33, 40), (2, None, 10)} and rows.count() == 5
