"""One table of sales by month, customer country and product category, with every subtotal."""

from __future__ import annotations

from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.calendar import month_end
from starlens.functions.money import money, ratio_money
from starlens.sources.star import SalesStar, dated_lines, with_customers, with_products
from starlens.sources.tables import kept, replace_table

FLAGS = ["by_month", "by_country", "by_category"]
GROUPS = ["month_end", "country", "category"]
MEASURES = ["total_sales", "total_quantity", "total_orders", "customers"]


def _group(source: Column | None, *flags: bool) -> Column:
    """The group of a row, or of the struct ``source``, where it is grouped by the attributes with a true flag."""
    value = lambda name: F.col(name) if source is None else source[name]
    kinds = {"month_end": "date"}
    return F.struct(*[F.lit(flag).alias(name) for name, flag in zip(FLAGS, flags)],
                    *[(value(g) if flag else F.lit(None).cast(kinds.get(g, "string"))).alias(g) for g, flag in zip(GROUPS, flags)])


def _amounts(rows: DataFrame, by_country: bool, by_category: bool) -> DataFrame:
    """Sales and quantity by the attributes with a true flag, with and without the month."""
    attributes = [g for g, flag in zip(GROUPS, (True, by_country, by_category)) if flag]
    monthly = rows.groupBy(*attributes).agg(F.sum("sales_amount").alias("total_sales"), F.sum("quantity").alias("total_quantity"))
    groups = F.explode(F.array(*[_group(None, by_month, by_country, by_category) for by_month in (True, False)]))
    return monthly.select(groups.alias("_group"), "total_sales", "total_quantity")


def _groups_met(*flags: bool) -> Column:
    """The groups that the set ``_in`` of months, countries and categories falls into, each once."""
    by = [g for g, flag in zip(GROUPS, flags) if flag]
    if not by:
        met = F.slice("_in", 1, 1)
    elif len(by) == 1:  # plain values are told apart much faster than structs
        met = F.transform(F.array_distinct(F.col("_in")[by[0]]), lambda value: F.struct(value.alias(by[0])))
    elif len(by) == 2:
        met = F.array_distinct(F.transform("_in", lambda at: F.struct(*[at[g].alias(g) for g in by])))
    else:
        met = F.col("_in")
    return F.transform(met, lambda at: _group(at, *flags))


def _distinct(rows: DataFrame, key: str, measure: str) -> DataFrame:
    """How many values of ``key`` each group of all eight groupings has.

    The rows of one value meet once, as the set of months, countries and categories it occurs
    with. Each grouping counts the value once for each group in that set. Many values have
    equal sets, which are taken apart once.
    """
    found = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.sort_array(F.collect_set(F.struct(*GROUPS))).alias("_in"))
    found = found.groupBy("_in").agg(F.count(F.lit(1)).alias("_values"))
    groups = F.concat(*[_groups_met(*flags) for flags in product((True, False), repeat=3)])
    return found.select(F.explode(groups).alias("_group"), "_values").groupBy("_group").agg(F.sum("_values").alias(measure))


def sales_cube_publish(star: SalesStar, path: str) -> DataFrame:
    """Write the totals of all eight groupings of month, country and category to ``path`` and read them back.

    Lines are matched to customers only where the country is grouped by, and to products only
    for the category, so a key with two dimension rows doubles no other total. Amounts of one
    customer, product and month are added up first. Distinct orders and customers are
    counted for all groupings at once, so the lines are moved once for each of the two.
    """
    lines = dated_lines(star).withColumn("month_end", month_end("order_date"))
    summed = lines.groupBy("month_end", "customer_key", "product_key").agg(F.sum("sales_amount").alias("sales_amount"), F.sum("quantity").alias("quantity"))
    matched = with_products(with_customers(lines.select("month_end", "order_number", "customer_key", "product_key"), star.customers, ["country"]),
                            star.products, ["category"]).select("order_number", F.col("customer_key").alias("fact_customer"), *GROUPS)
    with kept(summed, matched) as (summed, matched):
        by_country = with_customers(summed, star.customers, ["country"])
        parts = [_amounts(summed, False, False), _amounts(by_country, True, False), _amounts(with_products(summed, star.products, ["category"]), False, True),
                 _amounts(with_products(by_country, star.products, ["category"]), True, True),
                 _distinct(matched, "order_number", "total_orders"), _distinct(matched, "fact_customer", "customers")]
        cube = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("_group").agg(
            *[money(F.sum(m)).alias(m) for m in MEASURES[:2]], *[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[2:]])
        return replace_table(cube.select("_group.*", *MEASURES, ratio_money("total_sales", "total_orders").alias("avg_order_value")), path)
