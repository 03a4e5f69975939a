"""Estimates for very large histories: sketches instead of exact distinct counts and sorts.

Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``), which start as short
lists and merge map-side, and quantiles use ``percentile_approx`` (a mergeable
Greenwald-Khanna summary), so no step needs a global sort or a per-group value set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.calendar import month_end
from starlens.sources.star import SalesStar, dated_lines

# percentile_approx accuracy: relative rank error is 1 / accuracy.
QUANTILE_ACCURACY = 1000


def _distinct(column: str, precision: int) -> Column:
    """Estimated distinct non-null values; the relative standard error is about 1 / sqrt(2 ** precision).

    A sketch that was never merged estimates from the order of its values. Merging it with
    itself gives the estimate that any split of the input leads to.
    """
    sketch = F.hll_sketch_agg(column, precision)
    return F.coalesce(F.hll_sketch_estimate(F.hll_union(sketch, sketch)), F.lit(0))


def approx_order_value_percentiles(star: SalesStar, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month: exact order count and estimated median and 90th percentile order value."""
    orders = (dated_lines(star).where(F.col("order_number").isNotNull())
              .groupBy(month_end("order_date").alias("month_end"), "order_number")
              .agg(F.sum("sales_amount").alias("order_value"))
              .where(F.col("order_value").isNotNull()))
    q = F.percentile_approx(F.col("order_value").cast("double"), [0.5, 0.9], accuracy)
    return orders.groupBy("month_end").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")).select(
        "month_end", "orders", F.col("_q")[0].alias("p50_order_value"), F.col("_q")[1].alias("p90_order_value"),
    ).orderBy("month_end")


def approx_product_customer_reach(star: SalesStar, precision: int = 12) -> DataFrame:
    """Per fact product_key: exact line count and estimated distinct buying customers."""
    lines = star.sales.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
    return lines.groupBy("product_key").agg(
        F.count(F.lit(1)).alias("line_count"),
        _distinct("customer_key", precision).alias("_est"),
    ).select("product_key", "line_count", F.least("_est", "line_count").cast("bigint").alias("approx_customers")) \
        .orderBy("product_key")


def approx_monthly_active_customers(star: SalesStar, precision: int = 14) -> DataFrame:
    """Per month: estimated distinct buying customers and distinct orders."""
    lines = star.sales.where(F.col("order_date").isNotNull())
    return lines.groupBy(month_end("order_date").alias("month_end")).agg(
        _distinct("customer_key", precision).cast("double").alias("est_customers"),
        _distinct("order_number", precision).cast("double").alias("est_orders"),
    ).orderBy("month_end")


def approx_kpi_distinct_counts(star: SalesStar, precision: int = 16) -> DataFrame:
    """One row: exact dated line count and estimated distinct orders, customers, products."""
    lines = star.sales.where(F.col("order_date").isNotNull())
    return lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        _distinct("order_number", precision).cast("double").alias("est_orders"),
        _distinct("customer_key", precision).cast("double").alias("est_customers"),
        _distinct("product_key", precision).cast("double").alias("est_products"),
    )


def approx_customer_sales_deciles(star: SalesStar, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Nine estimated boundaries between customer lifetime-sales deciles."""
    totals = (dated_lines(star).where(F.col("customer_key").isNotNull())
              .groupBy("customer_key").agg(F.sum("sales_amount").alias("total"))
              .where(F.col("total").isNotNull()))
    levels = [k / 10 for k in range(1, 10)]
    q = totals.agg(F.percentile_approx(F.col("total").cast("double"), levels, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_pos", "boundary_sales")).select(
        (F.col("_pos") + 1).cast("bigint").alias("decile_boundary"), "boundary_sales",
    ).orderBy("decile_boundary")


def approx_heavy_hitter_products(star: SalesStar, min_share: float = 0.01) -> DataFrame:
    """Product keys carrying at least ``min_share`` of all lines with a product key.

    Keys from three quarters of that share on may appear as well, so that rounding loses none.
    Counting per key is one pass with map-side combining; the total is the sum of
    those counts, so the fact is scanned once.
    """
    counts = star.sales.where(F.col("product_key").isNotNull()).groupBy("product_key") \
        .agg(F.count(F.lit(1)).alias("lines"))
    total = counts.agg(F.sum("lines")).scalar()
    return counts.where(F.col("lines") >= F.lit(0.75 * min_share) * total).select(
        "product_key", F.col("lines").cast("double").alias("est_lines"),
        (F.col("lines") / total).alias("est_share"),
    ).orderBy(F.desc("est_lines"), "product_key")
