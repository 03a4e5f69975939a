"""Estimates stay inside their error bounds; baskets, clusters and forecasts behave."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from starlens import read_star
from starlens.plans import approximate as ap


def test_distinct_estimates_within_bounds(spark, sample_dir):
    star = read_star(spark, sample_dir)
    dated = star.sales.where("order_date is not null")
    exact = dated.agg(F.count_distinct("order_number").alias("o"), F.count_distinct("customer_key").alias("c"),
                      F.count_distinct("product_key").alias("p"), F.count(F.lit(1)).alias("n")).first()
    est = ap.approx_kpi_distinct_counts(star).first()
    assert est.line_count == exact.n
    for e, x in [(est.est_orders, exact.o), (est.est_customers, exact.c), (est.est_products, exact.p)]:
        assert abs(e - x) <= 0.02 * x
    monthly = ap.approx_monthly_active_customers(star).collect()
    truth = {r.m: (r.c, r.o) for r in dated.groupBy(F.last_day("order_date").alias("m")).agg(
        F.count_distinct("customer_key").alias("c"), F.count_distinct("order_number").alias("o")).collect()}
    assert {r.month_end for r in monthly} == set(truth)
    for r in monthly:
        c, o = truth[r.month_end]
        assert abs(r.est_customers - c) <= 0.05 * c and abs(r.est_orders - o) <= 0.05 * o


def test_reach_never_exceeds_lines_and_is_mostly_close(spark, sample_dir):
    star = read_star(spark, sample_dir)
    got = {r.product_key: r for r in ap.approx_product_customer_reach(star).collect()}
    exact = star.sales.where("order_date is not null and product_key is not null").groupBy("product_key").agg(
        F.count_distinct("customer_key").alias("c")).collect()
    close = sum(abs(got[r.product_key].approx_customers - r.c) <= 0.05 * r.c for r in exact)
    assert close >= 0.95 * len(exact)
    assert all(r.approx_customers <= r.line_count for r in got.values())


def _rank_error_ok(values, v, q, tol=0.01):
    below = sum(x <= v for x in values) / len(values)
    return abs(below - q) <= tol + 1e-9


def test_quantile_estimates_within_rank_error(spark, sample_dir):
    star = read_star(spark, sample_dir)
    totals = [float(r.t) for r in star.sales.where("order_date is not null and customer_key is not null")
              .groupBy("customer_key").agg(F.sum(F.col("sales_amount").cast("decimal(18,2)")).alias("t"))
              .where("t is not null").collect()]
    bounds = ap.approx_customer_sales_deciles(star).collect()
    assert [b.decile_boundary for b in bounds] == list(range(1, 10))
    assert all(a.boundary_sales <= b.boundary_sales for a, b in zip(bounds, bounds[1:]))
    for b in bounds:
        assert _rank_error_ok(totals, b.boundary_sales, b.decile_boundary / 10)


def test_heavy_hitters_exact_on_threshold(spark, odd_dir):
    star = read_star(spark, odd_dir)
    got = {r.product_key for r in ap.approx_heavy_hitter_products(star, 0.02).collect()}
    counts = Counter(r.product_key for r in star.sales.where("product_key is not null").select("product_key").collect())
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.02 * n} <= got
    assert all(counts[k] >= 0.01 * n for k in got)
