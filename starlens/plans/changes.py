"""Why sales figures differ: late lines within a month, and products between two periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import month_end
from starlens.functions.money import money, nonzero
from starlens.plans.catalog import merge_catalog
from starlens.sources.star import SalesStar, dated_lines


def monthly_sales_restatements(star: SalesStar) -> DataFrame:
    """Each order month's sales as known at the end of every month in which lines arrived.

    An order counts from the month its first line arrived. Months are those of UTC dates.
    Lines without a load time come last, as known from a month of NULL.
    """
    loaded = F.last_day(F.date_from_unix_date(F.floor(F.unix_micros("loaded_at") / 86_400_000_000).cast("int")))
    orders = dated_lines(star).groupBy(month_end("order_date").alias("month_end"), loaded.alias("known_month_end"), "order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sales_amount").alias("sales"))
    added = orders.groupBy("month_end", "known_month_end").agg(F.sum("lines").alias("added_lines"), F.sum("sales").alias("added_sales"))
    # NULL sorts last here, so an order's first month is taken among the months that are known.
    first = orders.where(F.col("order_number").isNotNull()).groupBy("month_end", "order_number").agg(F.min("known_month_end").alias("known_month_end")) \
        .groupBy(F.col("month_end").alias("_month"), F.col("known_month_end").alias("_known")).agg(F.count(F.lit(1)).alias("_orders"))
    rows = added.join(first, (F.col("month_end") == F.col("_month")) & F.col("known_month_end").eqNullSafe(F.col("_known")), "left")
    month = Window.partitionBy("month_end")  # a row for each month at most
    so_far = month.orderBy(F.asc_nulls_last("known_month_end")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"known_sales": F.sum("added_sales").over(so_far), "known_orders": F.sum(F.coalesce("_orders", F.lit(0))).over(so_far),
                             "_latest": F.sum("added_sales").over(month)})
    share = F.try_divide(money("known_sales") * F.lit(100).cast("decimal(3,0)"), nonzero(money("_latest")))
    return rows.select("month_end", "known_month_end", "added_lines", money("added_sales").alias("added_sales"), money("known_sales").alias("known_sales"),
                       F.col("known_orders").cast("bigint").alias("known_orders"), money(share).alias("pct_of_latest")).orderBy("month_end", F.asc_nulls_last("known_month_end"))


def _share_of(change: Column, amount: Column, base: Column) -> Column:
    """change * amount / base of money columns, rounded half away from zero; 0 for a base of 0.

    Computed in whole cents: a decimal quotient would be rounded once more on the way.
    """
    cents = lambda c: (c * 100).cast("decimal(18,0)")
    product, divisor = cents(change) * cents(amount), cents(base)
    twice = F.call_function("div", 2 * F.abs(product) + F.abs(divisor), nonzero(2 * F.abs(divisor)))
    signed = F.when((product < 0) == (divisor < 0), twice).otherwise(-twice)
    return F.coalesce(signed.cast("decimal(18,0)") * F.lit("0.01").cast("decimal(2,2)"), F.lit(0)).cast("decimal(18,2)")


def sales_change_bridge(star: SalesStar, before: tuple = ("2024-01-01", "2024-12-31"), after: tuple = ("2025-01-01", "2025-12-31")) -> DataFrame:
    """What changed each product's sales from one period to the other; the four effects add up to the change.

    ``before`` and ``after`` are the first and last day of each period. Products are new or
    lost where only one of them has lines. For the others, units sold more or less count at the
    earlier price, and the rest is price.
    """
    day = lambda d: F.lit(d if isinstance(d, dt.date) else dt.date.fromisoformat(d))
    within = {name: F.col("order_date").between(day(a), day(b)) for name, (a, b) in (("before", before), ("after", after))}
    sums = {f"{out}_{name}": F.coalesce(money(F.sum(F.when(inside, F.col(column)))), F.lit(0).cast("decimal(18,2)"))
            for out, column in (("sales", "sales_amount"), ("units", "quantity")) for name, inside in within.items()}
    rows = dated_lines(star).where(within["before"] | within["after"]).groupBy("product_key").agg(
        *[c.alias(name) for name, c in sums.items()], *[F.count_if(inside).alias(f"lines_{name}") for name, inside in within.items()])
    names = merge_catalog(None, star.products).select("product_key", "product_name", "category")
    rows = rows.join(names, "product_key", "left").withColumn("change", money(F.col("sales_after") - F.col("sales_before")))
    new, lost = F.col("lines_before") == 0, F.col("lines_after") == 0
    none = F.lit(0).cast("decimal(18,2)")
    volume = _share_of(F.col("units_after") - F.col("units_before"), F.col("sales_before"), F.col("units_before"))
    rows = rows.withColumn("volume_effect", F.when(new | lost, none).otherwise(volume))
    return rows.select("product_key", "product_name", "category", *sums, "change", F.when(new, F.col("change")).otherwise(none).alias("new_effect"),
                       F.when(lost & ~new, F.col("change")).otherwise(none).alias("lost_effect"), "volume_effect",
                       F.when(new | lost, none).otherwise(money(F.col("change") - F.col("volume_effect"))).alias("price_effect"))
