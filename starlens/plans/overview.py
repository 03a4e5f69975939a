"""The business overview: twelve reports over the sales star.

Each report reads only fact lines with an order date ("dated lines"), rounds money per
line to two places before summing, and matches lines to dimension rows with a left join,
so unmatched lines fall into one NULL group and a dimension key with two rows counts
its lines twice. Additive measures are summed per product key before the product join,
which shrinks the join input to one row per product and absorbs hot keys map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.calendar import age_in_years, as_date, month_end
from starlens.functions.labels import age_band, full_name
from starlens.functions.money import MONEY, money, nonzero, percent_of, ratio_money
from starlens.operators.ranking import rank_globally, top_n
from starlens.sources.star import SalesStar, dated_lines, with_customers, with_products


def _sum_money(c: str) -> Column:
    return F.sum(c).cast(MONEY)


def _desc(c: str) -> Column:
    return F.desc_nulls_last(c)


def _asc(*cs: str) -> list[Column]:
    return [F.asc_nulls_first(c) for c in cs]


def sales_sanity_check(star: SalesStar) -> DataFrame:
    """One row: dated line count, distinct orders, customers, products and date range.

    Keys are counted from the fact itself, so keys missing from the dimensions count.
    """
    lines = star.sales.where(F.col("order_date").isNotNull())
    return lines.agg(
        F.count(F.lit(1)).alias("row_count_fact_sales"),
        F.count_distinct("order_number").alias("order_count"),
        F.count_distinct("customer_key").alias("transacting_customers"),
        F.count_distinct("product_key").alias("transacting_products"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


# Headline measure names, in output order.
KPI_NAMES = [
    "Average Selling Price",
    "Total Orders",
    "Total Quantity",
    "Total Sales",
    "Transacting Customers",
    "Transacting Products",
]


def kpi_values(lines: DataFrame) -> DataFrame:
    """The six headline measures of already-rounded dated lines, as one wide row."""
    price = nonzero("price")
    return lines.agg(
        F.try_divide(F.sum(price).cast(MONEY), F.count(price)).cast(MONEY).alias("Average Selling Price"),
        F.count_distinct("order_number").cast(MONEY).alias("Total Orders"),
        _sum_money("quantity").alias("Total Quantity"),
        _sum_money("sales_amount").alias("Total Sales"),
        F.count_distinct("customer_key").cast(MONEY).alias("Transacting Customers"),
        F.count_distinct("product_key").cast(MONEY).alias("Transacting Products"),
    )


def kpi_snapshot(star: SalesStar) -> DataFrame:
    """Six headline measures as (measure_name, measure_value) rows, sorted by name.

    One aggregate computes all six in a single scan and is then unpivoted, so the six
    rows are present even when no line qualifies (counts 0.00, the rest NULL).
    """
    wide = kpi_values(dated_lines(star))
    return wide.unpivot([], [F.col(f"`{n}`") for n in KPI_NAMES], "measure_name", "measure_value") \
        .orderBy("measure_name")


def period_kpi_snapshot(star: SalesStar, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """The six headline measures over lines with order_date between two dates, inclusive."""
    window = F.col("order_date").between(as_date(from_date), as_date(to_date))
    return kpi_snapshot(star.where_sales(window))


def monthly_sales_trend(star: SalesStar) -> DataFrame:
    """Sales, quantity, distinct orders and average order value per calendar month."""
    lines = dated_lines(star)
    return (
        lines.groupBy(month_end("order_date").alias("month_end"))
        .agg(
            _sum_money("sales_amount").alias("total_sales"),
            _sum_money("quantity").alias("total_quantity"),
            F.count_distinct("order_number").alias("total_orders"),
        )
        .withColumn("avg_order_value", ratio_money("total_sales", "total_orders"))
        .orderBy("month_end")
    )


def sales_per_product(star: SalesStar, *measures: str) -> DataFrame:
    """Dated-line sums per fact product_key (NULL key one group), the join's compact input."""
    lines = dated_lines(star)
    return lines.groupBy("product_key").agg(*[F.sum(m).alias(m) for m in measures])


def _dated_total(per_product: DataFrame) -> Column:
    """The sum of all dated sales before any dimension match, as a scalar subquery."""
    return per_product.agg(F.sum("sales_amount").cast(MONEY)).scalar()


def category_contribution(star: SalesStar) -> DataFrame:
    """Sales per category and its percent share of all dated sales.

    The denominator is taken before the product join, so duplicated product keys
    inflate the numerators only.
    """
    per_product = sales_per_product(star, "sales_amount")
    by_category = (
        with_products(per_product, star.products, ["category"])
        .groupBy("category")
        .agg(_sum_money("sales_amount").alias("total_sales"))
    )
    return (
        by_category.select("category", "total_sales",
                           percent_of("total_sales", _dated_total(per_product)).alias("pct_of_total_sales"))
        .orderBy(_desc("total_sales"), *_asc("category"))
    )


def subcategory_sales(star: SalesStar) -> DataFrame:
    """Sales per (category, subcategory) pair; NULLs are groups of their own."""
    per_product = sales_per_product(star, "sales_amount")
    return (
        with_products(per_product, star.products, ["category", "subcategory"])
        .groupBy("category", "subcategory")
        .agg(_sum_money("sales_amount").alias("total_sales"))
        .orderBy(_desc("total_sales"), *_asc("category", "subcategory"))
    )


def subcategory_contribution(star: SalesStar) -> DataFrame:
    """Subcategory sales with each pair's percent share of all dated sales."""
    per_product = sales_per_product(star, "sales_amount")
    by_pair = (
        with_products(per_product, star.products, ["category", "subcategory"])
        .groupBy("category", "subcategory")
        .agg(_sum_money("sales_amount").alias("total_sales"))
    )
    return (
        by_pair.select("category", "subcategory", "total_sales",
                       percent_of("total_sales", _dated_total(per_product)).alias("pct_of_total_sales"))
        .orderBy(_desc("total_sales"), *_asc("category", "subcategory"))
    )


def _count_by(df: DataFrame, key: str) -> DataFrame:
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("customer_count"))
            .orderBy(F.desc("customer_count"), *_asc(key)))


def customers_by_country(star: SalesStar) -> DataFrame:
    """Customer records per exact country value, buyers or not."""
    return _count_by(star.customers, "country")


def customers_by_gender(star: SalesStar) -> DataFrame:
    """Customer records per exact gender value, buyers or not."""
    return _count_by(star.customers, "gender")


def customers_by_age_group(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Customer records with a known birthdate per age band at ``as_of``."""
    on = as_date(as_of)
    banded = (star.customers.where(F.col("birthdate").isNotNull())
              .select(age_band(age_in_years("birthdate", on)).alias("age_group")))
    return _count_by(banded, "age_group")


def sales_per_customer_order(star: SalesStar) -> DataFrame:
    """Dated-line sums per (customer_key, order_number): exact input for distinct orders."""
    return dated_lines(star).groupBy("customer_key", "order_number").agg(
        F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))


def sales_by_country(star: SalesStar) -> DataFrame:
    """Sales, units and distinct orders per customer country; unmatched lines are NULL."""
    per_order = sales_per_customer_order(star)
    return (
        with_customers(per_order, star.customers, ["country"])
        .groupBy("country")
        .agg(
            _sum_money("sales_amount").alias("total_sales"),
            _sum_money("quantity").alias("total_units"),
            F.count_distinct("order_number").alias("total_orders"),
        )
        .orderBy(_desc("total_sales"), *_asc("country"))
    )


def top_products(star: SalesStar, n: int = 10) -> DataFrame:
    """The n best-selling (product_name, category) groups, ties by name then category."""
    per_product = sales_per_product(star, "sales_amount", "quantity")
    grouped = (
        with_products(per_product, star.products, ["product_name", "category"])
        .groupBy("product_name", "category")
        .agg(_sum_money("sales_amount").alias("total_sales"),
             _sum_money("quantity").alias("total_units"))
    )
    return top_n(grouped, [_desc("total_sales"), *_asc("product_name", "category")], n)


def top_customers(star: SalesStar, n: int = 10) -> DataFrame:
    """The n highest-spending (customer_number, customer_name, country) groups."""
    per_order = sales_per_customer_order(star)
    grouped = (
        with_customers(per_order, star.customers, ["customer_number", "first_name", "last_name", "country"])
        .withColumn("customer_name", full_name("first_name", "last_name"))
        .groupBy("customer_number", "customer_name", "country")
        .agg(_sum_money("sales_amount").alias("total_sales"),
             F.count_distinct("order_number").alias("total_orders"))
    )
    return top_n(grouped, [_desc("total_sales"), *_asc("customer_number", "customer_name", "country")], n)


def _pareto(grouped: DataFrame, keys: list[str], out_cols: list[str]) -> DataFrame:
    """Rank groups by sales with percent and cumulative percent of their grand total."""
    ranked = rank_globally(
        grouped, [_desc("total_sales"), *_asc(*keys)], rank_col="revenue_rank",
        running="total_sales", running_col="_running", total_col="_total")
    return (
        ranked.select(
            "revenue_rank", *out_cols, "total_sales",
            percent_of("total_sales", "_total").alias("pct_of_total"),
            percent_of("_running", "_total").alias("cumulative_pct_of_total"),
        )
        .orderBy("revenue_rank")
    )


def product_sales_groups(star: SalesStar) -> DataFrame:
    """Dated sales per (dimension product_key, product_name); unmatched lines one group."""
    per_product = sales_per_product(star, "sales_amount")
    return (
        with_products(per_product, star.products, ["product_name"])
        .groupBy(F.col("dim_product_key").alias("product_key"), "product_name")
        .agg(_sum_money("sales_amount").alias("total_sales"))
    )


def product_pareto(star: SalesStar) -> DataFrame:
    """Every sold product ranked by revenue with its share and cumulative share.

    The cumulative share comes from running sales, not from summing rounded shares.
    """
    return _pareto(product_sales_groups(star), ["product_key", "product_name"], ["product_name"])


def customer_pareto(star: SalesStar) -> DataFrame:
    """Every buying fact customer_key ranked by revenue with share and cumulative share."""
    grouped = dated_lines(star).groupBy("customer_key").agg(
        _sum_money("sales_amount").alias("total_sales"))
    return _pareto(grouped, ["customer_key"], ["customer_key"])


def pareto_head_products(star: SalesStar, share_pct: float | int = 80) -> DataFrame:
    """How many top products first reach ``share_pct`` percent of revenue.

    The threshold test uses the unrounded running share of the product Pareto.
    """
    ranked = rank_globally(
        product_sales_groups(star),
        [_desc("total_sales"), *_asc("product_key", "product_name")],
        rank_col="revenue_rank", running="total_sales", running_col="_running",
        total_col="_total")
    share = F.lit(share_pct).cast("decimal(6,2)")
    reached = F.when(
        (F.col("_total") != 0) & (F.col("_running") * 100 >= share * F.col("_total")),
        F.col("revenue_rank"))
    return ranked.agg(
        F.min(reached).alias("head_products"),
        F.count(F.lit(1)).alias("sold_products"),
    ).select(
        share.alias("share_pct"), "head_products", "sold_products",
        F.try_divide(F.col("head_products").cast("decimal(20,0)") * 100,
                     F.col("sold_products")).cast("decimal(6,2)").alias("head_pct_of_products"),
    )
