"""Time-based views of dated sales: running totals, moving averages, cohorts and gaps.

Per-month tables have one row per calendar month of history, a bounded size, so
windows over them need no partitioning. Anything per customer is first reduced to one
row per (customer, month) or (customer, day), which bounds a customer's rows by the
calendar however many lines it has, and then joined to the per-customer first month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import month_boundaries, month_end
from starlens.functions.money import MONEY, nonzero, ratio_money
from starlens.sources.star import SalesStar, dated_lines, with_customers, with_products


def _sum_money(c: str | Column) -> Column:
    return F.sum(c).cast(MONEY)


def _mean_money(c: str | Column) -> Column:
    """Mean of non-NULL values rounded to money, dividing the exact sum by the count."""
    col = F.col(c) if isinstance(c, str) else c
    return F.try_divide(F.sum(col).cast(MONEY), F.count(col)).cast(MONEY)


def cumulative_monthly_sales(star: SalesStar) -> DataFrame:
    """Monthly sales with running totals overall and within the year, and a moving mean price."""
    monthly = dated_lines(star).groupBy(month_end("order_date").alias("month_end")).agg(
        _sum_money("sales_amount").alias("total_sales"),
        _mean_money(nonzero("price")).alias("avg_price"),
    )
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    in_year = Window.partitionBy(F.year("month_end")).orderBy("month_end") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last3 = Window.orderBy("month_end").rowsBetween(-2, Window.currentRow)
    return monthly.select(
        "month_end", "total_sales",
        F.sum("total_sales").over(upto).cast(MONEY).alias("running_total_sales"),
        F.sum("total_sales").over(in_year).cast(MONEY).alias("year_running_total_sales"),
        "avg_price",
        F.try_divide(F.sum("avg_price").over(last3), F.count("avg_price").over(last3))
        .cast(MONEY).alias("moving_avg_price"),
    ).orderBy("month_end")


def order_size_distribution(star: SalesStar) -> DataFrame:
    """Orders and sales by number of lines per order (basket size)."""
    orders = (dated_lines(star).where(F.col("order_number").isNotNull())
              .groupBy("order_number")
              .agg(F.count(F.lit(1)).alias("line_count"), F.sum("sales_amount").alias("order_sales")))
    return orders.groupBy("line_count").agg(
        F.count(F.lit(1)).alias("orders"),
        _sum_money("order_sales").alias("total_sales"),
    ).withColumn("avg_order_value", ratio_money("total_sales", "orders")).orderBy("line_count")


def customer_order_gaps(star: SalesStar) -> DataFrame:
    """Distinct order days per fact customer with the mean and longest gap in days."""
    days = (dated_lines(star).where(F.col("customer_key").isNotNull())
            .select("customer_key", "order_date").distinct())
    # One row per (customer, day): a partition holds at most one row per calendar day.
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("gap", F.datediff("order_date", F.lag("order_date").over(w)))
    return gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("order_days"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.max("gap").alias("max_gap_days"),
    ).select(
        "customer_key", "order_days", "first_order_date", "last_order_date",
        F.when(F.col("order_days") > 1,
               F.datediff("last_order_date", "first_order_date") / (F.col("order_days") - 1))
        .cast("double").alias("avg_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    ).orderBy("customer_key")


def customer_months(star: SalesStar) -> DataFrame:
    """Dated sales per (fact customer_key, month_end) with the customer's first month."""
    per_month = (dated_lines(star).where(F.col("customer_key").isNotNull())
                 .groupBy("customer_key", month_end("order_date").alias("month_end"))
                 .agg(F.sum("sales_amount").alias("sales")))
    # A customer has at most one row per calendar month, so its partition stays small,
    # and the first month comes from the same pass instead of a self-join.
    return per_month.withColumn("first_month", F.min("month_end").over(Window.partitionBy("customer_key")))


def new_vs_returning_sales(star: SalesStar) -> DataFrame:
    """Per month, customers and sales split into first-time and returning buyers."""
    cm = customer_months(star)
    is_new = F.col("month_end") == F.col("first_month")
    return cm.groupBy("month_end").agg(
        F.count(F.when(is_new, F.lit(1))).alias("new_customers"),
        F.count(F.when(~is_new, F.lit(1))).alias("returning_customers"),
        _sum_money(F.when(is_new, F.col("sales"))).alias("new_sales"),
        _sum_money(F.when(~is_new, F.col("sales"))).alias("returning_sales"),
    ).orderBy("month_end")


def new_customers_by_month(star: SalesStar) -> DataFrame:
    """Customers whose first dated order falls in each month, and their sales that month."""
    cm = customer_months(star).where(F.col("month_end") == F.col("first_month"))
    return cm.groupBy("month_end").agg(
        F.count(F.lit(1)).alias("new_customers"),
        _sum_money("sales").alias("first_month_sales"),
    ).orderBy("month_end")


def first_order_cohorts(star: SalesStar) -> DataFrame:
    """Cohorts by first-order month: active customers and sales in each later month."""
    activity = customer_months(star).groupBy(
        "first_month", month_boundaries("first_month", "month_end").alias("months_since")
    ).agg(F.count(F.lit(1)).alias("active_customers"), _sum_money("sales").alias("total_sales"))
    # Every customer buys in its first month, so a cohort's size is its month-0 count;
    # the table has one row per (cohort, later month), bounded by the calendar.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))) \
        .over(Window.partitionBy("first_month"))
    return activity.select(
        F.col("first_month").alias("cohort_month"), "months_since", size.alias("cohort_size"),
        "active_customers", "total_sales",
    ).orderBy("cohort_month", "months_since")


def monthly_active_customers(star: SalesStar) -> DataFrame:
    """Distinct buying customers and distinct products sold per calendar month."""
    lines = star.sales.where(F.col("order_date").isNotNull())
    return lines.groupBy(month_end("order_date").alias("month_end")).agg(
        F.count_distinct("customer_key").alias("active_customers"),
        F.count_distinct("product_key").alias("active_products"),
    ).orderBy("month_end")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int"))


def late_arrival_report(star: SalesStar, late_days: int = 30) -> DataFrame:
    """Per order month: lines, lines loaded more than ``late_days`` days late, their sales."""
    lines = dated_lines(star).withColumn("delay_days", F.datediff(utc_date("loaded_at"), F.col("order_date")))
    late = F.col("delay_days") > F.lit(late_days)
    return lines.groupBy(month_end("order_date").alias("month_end")).agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(late, F.lit(1))).alias("late_lines"),
        _sum_money(F.when(late, F.col("sales_amount"))).alias("late_sales"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
    ).orderBy("month_end")


def category_monthly_sales(star: SalesStar) -> DataFrame:
    """Sales, quantity and distinct orders per (month, product category)."""
    lines = with_products(dated_lines(star), star.products, ["category"])
    return lines.groupBy(month_end("order_date").alias("month_end"), "category").agg(
        _sum_money("sales_amount").alias("total_sales"),
        _sum_money("quantity").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
    ).orderBy("month_end", F.asc_nulls_first("category"))


def country_monthly_sales(star: SalesStar) -> DataFrame:
    """Sales, units and distinct orders per (month, customer country)."""
    per_key = dated_lines(star).groupBy(
        "customer_key", month_end("order_date").alias("month_end"), "order_number"
    ).agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    return with_customers(per_key, star.customers, ["country"]).groupBy("month_end", "country").agg(
        _sum_money("sales_amount").alias("total_sales"),
        _sum_money("quantity").alias("total_units"),
        F.count_distinct("order_number").alias("total_orders"),
    ).orderBy("month_end", F.asc_nulls_first("country"))


def _month_index(c: str) -> Column:
    return F.year(c) * 12 + F.month(c)


def category_moving_sales(star: SalesStar) -> DataFrame:
    """Monthly category sales with a three-calendar-month moving average (gaps count 0)."""
    per_key = dated_lines(star).groupBy("product_key", month_end("order_date").alias("month_end")) \
        .agg(F.sum("sales_amount").alias("sales_amount"))
    monthly = with_products(per_key, star.products, ["category"]).groupBy("category", "month_end") \
        .agg(_sum_money("sales_amount").alias("total_sales"))
    # A category has at most one row per calendar month, so its partition stays small.
    last3 = Window.partitionBy("category").orderBy(_month_index("month_end")).rangeBetween(-2, 0)
    return monthly.select(
        "category", "month_end", "total_sales",
        F.try_divide(F.sum(F.coalesce("total_sales", F.lit(0))).over(last3), F.lit(3))
        .cast(MONEY).alias("moving_avg_3m"),
    ).orderBy(F.asc_nulls_first("category"), "month_end")


def yearly_product_performance(star: SalesStar) -> DataFrame:
    """Each product's yearly sales against its own yearly mean and the previous year."""
    per_key = dated_lines(star).groupBy("product_key", F.year("order_date").alias("order_year")) \
        .agg(F.sum("sales_amount").alias("sales_amount"))
    yearly = (with_products(per_key, star.products, ["product_name"])
              .groupBy("order_year", F.col("dim_product_key").alias("product_key"), "product_name")
              .agg(_sum_money("sales_amount").alias("total_sales")))
    product = ["product_key", "product_name"]
    # A product has at most one row per year.
    whole = Window.partitionBy(*product)
    prior = Window.partitionBy(*product).orderBy("order_year").rangeBetween(-1, -1)
    out = yearly.select(
        "order_year", "product_key", "product_name", "total_sales",
        F.try_divide(F.sum("total_sales").over(whole), F.count("total_sales").over(whole))
        .cast(MONEY).alias("avg_yearly_sales"),
        F.sum("total_sales").over(prior).cast(MONEY).alias("prev_year_sales"),
    )
    return out.select(
        "order_year", "product_key", "product_name", "total_sales", "avg_yearly_sales",
        (F.col("total_sales") - F.col("avg_yearly_sales")).cast(MONEY).alias("diff_from_avg"),
        "prev_year_sales",
        (F.col("total_sales") - F.col("prev_year_sales")).cast(MONEY).alias("yoy_change"),
    ).orderBy(F.asc_nulls_first("product_key"), F.asc_nulls_first("product_name"), "order_year")
