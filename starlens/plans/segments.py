"""Summaries built on the customer and product reports: segments, deciles, age bands,
recency, segment migration between two dates, and month-end segment backfills.

Report rows are one per customer or product, so every summary here is a grouped
aggregate over an entity-sized table; shares divide by the summary's own grand total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.functions.calendar import age_in_years, as_date, month_boundaries, month_end
from starlens.functions.labels import customer_segment, full_name, product_segment
from starlens.functions.money import MONEY, percent_of
from starlens.operators.ranking import add_ntile, tile_by_ends, tile_ends
from starlens.plans.entity_reports import (
    CUSTOMER_GROUP,
    PRODUCT_GROUP,
    attach_groups,
    customer_report_from_lines,
    per_matched_key,
    product_report_from_lines,
)
from starlens.sources.checkpoints import work_folder
from starlens.sources.star import SalesStar, dated_lines
from starlens.sources.tables import replace_table


def _sum_money(c: str | Column) -> Column:
    return F.sum(c).cast(MONEY)


def _with_share(summary: DataFrame, out: str, groups: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: 100 * total_sales over the summary's total within ``groups``."""
    return summary.withColumn(out, percent_of("total_sales", F.sum("total_sales").over(Window.partitionBy(*groups))))


def _customer_rows(star: SalesStar, as_of, extra: Sequence[str] = (), lean: bool = True,
                   tiles: bool = True) -> DataFrame:
    """Customer report rows with only the measures a summary needs."""
    return customer_report_from_lines(dated_lines(star), star.customers, as_of, extra_groups=extra,
                                      lean=lean, tiles=tiles)


def _product_rows(star: SalesStar, as_of) -> DataFrame:
    return product_report_from_lines(dated_lines(star), star.products, as_of, lean=True)


def customer_segment_summary(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Customers, sales and share of sales per customer segment."""
    summary = _customer_rows(star, as_of).groupBy("customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("total_sales").alias("total_sales"))
    return _with_share(summary, "pct_of_sales").orderBy("customer_segment")


def product_segment_summary(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Products, revenue and share of revenue per product segment."""
    summary = _product_rows(star, as_of).groupBy("product_segment").agg(
        F.count(F.lit(1)).alias("products"), _sum_money("total_sales").alias("total_sales"))
    return _with_share(summary, "pct_of_sales").orderBy("product_segment")


def _decile_summary(rows: DataFrame, decile: str, count_col: str) -> DataFrame:
    return rows.groupBy(decile).agg(
        F.count(F.lit(1)).alias(count_col),
        _sum_money("total_sales").alias("total_sales"),
        F.min("total_sales").alias("min_sales"),
        F.max("total_sales").alias("max_sales"),
    ).orderBy(decile)


def customer_decile_summary(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Size and sales range of each customer sales decile."""
    return _decile_summary(_customer_rows(star, as_of), "sales_decile", "customers")


def product_decile_summary(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Size and revenue range of each product revenue decile."""
    return _decile_summary(_product_rows(star, as_of), "revenue_decile", "products")


def sales_by_age_group(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Buying customers, sales and orders per age band (Unknown for no age)."""
    return _customer_rows(star, as_of, lean=False, tiles=False).groupBy("age_group").agg(
        F.count(F.lit(1)).alias("customers"),
        _sum_money("total_sales").alias("total_sales"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
    ).orderBy("age_group")


def customer_recency_distribution(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Buying customers and their sales by months since their last order."""
    return _customer_rows(star, as_of, tiles=False).groupBy("recency_in_months").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("total_sales").alias("total_sales"),
    ).orderBy("recency_in_months")


def customer_segment_by_country(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Customers and sales per (country, segment), with country among the report's groups."""
    rows = _customer_rows(star, as_of, extra=["country"])
    return rows.groupBy("country", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("total_sales").alias("total_sales"),
    ).orderBy(F.asc_nulls_first("country"), "customer_segment")


def product_segment_by_category(star: SalesStar, as_of: dt.date | str | None = None) -> DataFrame:
    """Products and revenue per (category, segment) with each segment's share of its category."""
    summary = _product_rows(star, as_of).groupBy("category", "product_segment").agg(
        F.count(F.lit(1)).alias("products"), _sum_money("total_sales").alias("total_sales"))
    return _with_share(summary, "pct_of_category", ["category"]) \
        .orderBy(F.asc_nulls_first("category"), "product_segment")


def _migration(before: DataFrame, after: DataFrame, keys: Sequence[str], segment: str, decile: str,
               count_col: str) -> DataFrame:
    # Rows that differ only beyond the keys count as one earlier row, that of the lowest decile.
    prior = before.groupBy(*[F.col(k).alias(f"_from_{k}") for k in keys]).agg(F.min(F.struct(decile, segment))[segment].alias("from_segment"))
    cond = [after[k].eqNullSafe(prior[f"_from_{k}"]) for k in keys]
    moved = after.join(prior, cond, "left")
    return moved.groupBy("from_segment", F.col(segment).alias("to_segment")).agg(
        F.count(F.lit(1)).alias(count_col)).orderBy(F.asc_nulls_first("from_segment"), "to_segment")


def _iso(day: dt.date | str) -> dt.date:
    return day if isinstance(day, dt.date) else dt.date.fromisoformat(str(day))


def states_at(lines: DataFrame, dim: DataFrame, key: str, days: Sequence[dt.date],
              names: Sequence[str]) -> DataFrame:
    """Per matched key and day: first and last line date and sales over lines up to the day.

    One aggregate computes the measures for every day at once with conditional
    minimums, maximums and sums, so the fact is scanned once whatever the number of
    days; the result is stacked to one row per (``_group_key``, ``_day``), keeping only
    keys with a line up to that day. ``names`` are the output names of the three
    measures (first date, last date, sales).
    """
    first, last, sales = names
    measures = {}
    for i, d in enumerate(days):
        upto = F.col("order_date") <= F.lit(d)
        measures |= {
            f"_f{i}": (F.min, F.when(upto, F.col("order_date"))),
            f"_l{i}": (F.max, F.when(upto, F.col("order_date"))),
            f"_s{i}": (F.sum, F.when(upto, F.col("sales_amount"))),
        }
    upto_last = lines.where(F.col("order_date") <= F.lit(max(days)))
    per_key = per_matched_key(upto_last, dim, key, measures)
    stacked = F.array(*[
        F.struct(F.lit(d).alias("_day"), F.col(f"_f{i}").alias(first), F.col(f"_l{i}").alias(last),
                 F.col(f"_s{i}").alias(sales))
        for i, d in enumerate(days)])
    return per_key.select("_group_key", F.inline(stacked)).where(F.col(first).isNotNull())


def product_segments_at(state: DataFrame, products: DataFrame, day: str) -> DataFrame:
    """Product report rows (dates, sales, decile, segment) for each date in column ``day``."""
    groups = products.select(
        "product_key", "product_name", "category", "subcategory", F.col("cost").cast(MONEY).alias("cost"),
    ).groupBy(*PRODUCT_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
    attached = attach_groups(state, groups, "product_key", ["total_sales"])
    order = [F.desc_nulls_last("total_sales")] + [F.asc_nulls_first(g) for g in PRODUCT_GROUP]
    tiled = add_ntile(attached, order, 10, "revenue_decile", partition_by=[day])
    active = (month_boundaries("first_sale_date", "last_sale_date") + 1).cast("bigint")
    return tiled.withColumn("active_months", active) \
        .withColumn("product_segment", product_segment("active_months", "revenue_decile"))


def customer_segment_migration(star: SalesStar, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """How customers moved between segments, each date's report using sales up to that date.

    Customers with no line up to ``from_date`` have a NULL starting segment. Both dates'
    reports come from one pass over the lines and one ranking partitioned by date.
    """
    start, end = _iso(from_date), _iso(to_date)
    days = sorted({start, end})
    state = states_at(dated_lines(star), star.customers, "customer_key", days,
                      ["first_order_date", "last_order_date", "total_sales"])
    rows = customer_segments_at(state, star.customers, "_day")
    return _migration(rows.where(F.col("_day") == F.lit(start)), rows.where(F.col("_day") == F.lit(end)),
                      ["customer_key", "customer_number", "customer_name"], "customer_segment", "sales_decile", "customers")


def product_segment_migration(star: SalesStar, from_date: dt.date | str, to_date: dt.date | str) -> DataFrame:
    """How products moved between segments, each date's report using sales up to that date."""
    start, end = _iso(from_date), _iso(to_date)
    days = sorted({start, end})
    state = states_at(dated_lines(star), star.products, "product_key", days,
                      ["first_sale_date", "last_sale_date", "total_sales"])
    rows = product_segments_at(state, star.products, "_day")
    return _migration(rows.where(F.col("_day") == F.lit(start)), rows.where(F.col("_day") == F.lit(end)),
                      PRODUCT_GROUP, "product_segment", "revenue_decile", "products")


MONTHLY_CUSTOMER_COLUMNS = [
    "month_end", "customer_key", "customer_number", "customer_name", "age", "sales_decile",
    "customer_segment", "first_order_date", "last_order_date", "recency_in_months",
    "active_months", "total_sales",
]


def month_end_spans(lines: DataFrame, dim: DataFrame, key: str, first_month: dt.date | str,
                    last_month: dt.date | str, names: Sequence[str]) -> DataFrame:
    """Per matched key and stretch of months without new lines: first and last line date and
    sales over the key's lines dated on or before the month ends of the stretch.

    Lines are summed per (matched key, month); lines before the first month end count
    from that month on. Each (key, month) row holds for its month and the months before the
    key's next row (or up to last_month): ``_from`` and ``_to`` are the first days of the
    first and last of these. The window partitions by key alone, and a key's partition
    holds one row per month. ``names`` are the output names of the three measures (first
    date, last date, sales).
    """
    first, last, sales = names
    first_end = month_end(as_date(first_month))
    last_end = month_end(as_date(last_month))
    bucket = F.greatest(month_end("order_date"), first_end)
    per_month = per_matched_key(
        lines.where(F.col("order_date") <= last_end).withColumn("month_end", bucket), dim, key,
        {"m_first": (F.min, "order_date"), "m_last": (F.max, "order_date"), "m_sales": (F.sum, "sales_amount")},
        by=["month_end"])
    by_month = Window.partitionBy("_group_key").orderBy("month_end")
    upto = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    following = F.trunc(F.lead("month_end").over(by_month), "month")
    return per_month.select(
        "_group_key", F.trunc("month_end", "month").alias("_from"),
        F.coalesce(F.add_months(following, -1), F.trunc(last_end, "month")).alias("_to"),
        F.min("m_first").over(upto).alias(first),
        F.max("m_last").over(upto).alias(last),
        F.sum("m_sales").over(upto).alias(sales),
    )


def each_month_end(spans: DataFrame) -> DataFrame:
    """A row with ``month_end`` for every month of every span; no row moves."""
    months = F.explode(F.sequence("_from", "_to", F.expr("INTERVAL 1 MONTH")))
    return spans.withColumn("_month", months).withColumn("month_end", F.last_day("_month")).drop("_from", "_to", "_month")


def _per_age(months: DataFrame, day: str) -> DataFrame:
    """Add ``age`` on ``day`` and keep one row for each age that a customer's ``_births`` give, with sales for all its copies.

    ``months`` has a row for each ``birthdate``, with its number of ``copies``. Nearly all
    customers have one birthdate: their ``_births`` are NULL and need no comparison.
    """
    same = F.filter("_births", lambda b: age_in_years(b["birthdate"], F.col(day)).eqNullSafe(F.col("age")))
    first = F.col("_births").isNull() | F.get(same, F.lit(0))["birthdate"].eqNullSafe(F.col("birthdate"))
    copies = F.when(F.col("_births").isNull(), F.col("copies")).otherwise(F.aggregate(same, F.lit(0).cast("bigint"), lambda n, b: n + b["copies"]))
    aged = months.withColumn("age", age_in_years("birthdate", F.col(day))).where(first)
    return aged.withColumn("total_sales", (F.col("total_sales") * copies.cast("decimal(20,0)")).cast(MONEY)).drop("_births", "birthdate", "copies")


def monthly_customer_segments(star: SalesStar, first_month: dt.date | str,
                              last_month: dt.date | str, by_customer: bool = False) -> DataFrame:
    """Customer report rows (dates, sales, decile, segment) at every month end of a period.

    Each month end M sees only lines dated on or before M, exactly as a separate customer
    report for M would. What is moved and stored is one row for each month a customer buys
    in (``month_end_spans``). The far more rows of all month ends are worked out from these
    where they are needed and get their deciles in place. With ``by_customer`` they are
    dealt out by ranges of ``customer_key``, so that sorting by it moves none of them.
    """
    spark = star.sales.sparkSession
    spans = month_end_spans(dated_lines(star), star.customers, "customer_key", first_month, last_month,
                            ["first_order_date", "last_order_date", "total_sales"])
    name = ["customer_key", "customer_number", "customer_name"]
    people = star.customers.withColumn("customer_name", full_name("first_name", "last_name")).groupBy(*name, "birthdate").agg(
        F.count(F.lit(1)).alias("copies")).groupBy(*name).agg(F.collect_list(F.struct("birthdate", "copies")).alias("_births"))
    known = spans.join(people, F.col("_group_key") == F.col("customer_key"), "left").drop("customer_key").withColumnRenamed("_group_key", "customer_key")
    # Unmatched lines form one group without a birthdate, whose name parts read as empty text around the space.
    nobody = F.array(F.struct(F.lit(None).cast("date").alias("birthdate"), F.lit(1).cast("bigint").alias("copies")))
    known = known.withColumns({
        "customer_name": F.when(F.col("customer_key").isNull(), F.lit(" ")).otherwise(F.col("customer_name")),
        "_births": F.coalesce("_births", nobody),
    })
    known = replace_table(known, work_folder(spark, "month_spans", uuid4().hex))

    def rows(spans: DataFrame) -> DataFrame:
        # Rows of one key whose birthdates give the same age on the day form one report group.
        births = spans.select("*", F.inline("_births")).withColumn("_births", F.when(F.size("_births") > 1, F.col("_births")))
        return _per_age(each_month_end(births), "month_end")

    tiles = {"value": "total_sales", "ties": CUSTOMER_GROUP, "k": 10, "day": "month_end"}
    ends = tile_ends(rows(known), **tiles)
    tiled = tile_by_ends(rows(known.repartitionByRange("customer_key") if by_customer else known), ends, **tiles, tile_col="sales_decile")
    return _with_customer_segment(tiled, "month_end").select(*MONTHLY_CUSTOMER_COLUMNS)


def monthly_product_segment_snapshots(star: SalesStar, first_month: dt.date | str = "2019-01-01",
                                      last_month: dt.date | str = "2025-12-01") -> DataFrame:
    """Product segment counts and revenue at every month end from first_month to last_month,
    each month end using only the lines dated up to it, as a product report for it would."""
    spans = month_end_spans(dated_lines(star), star.products, "product_key", first_month, last_month,
                            ["first_sale_date", "last_sale_date", "total_sales"])
    rows = product_segments_at(each_month_end(spans), star.products, "month_end")
    return rows.groupBy("month_end", "product_segment").agg(
        F.count(F.lit(1)).alias("products"), _sum_money("total_sales").alias("total_sales"),
    ).orderBy("month_end", "product_segment")


def customer_segments_at(state: DataFrame, customers: DataFrame, day: str) -> DataFrame:
    """Customer report rows (dates, sales, decile, segment) for each date in column ``day``.

    ``state`` has one row per (``_group_key``, ``day``) with ``first_order_date``,
    ``last_order_date`` and ``total_sales`` over the key's lines dated on or before that
    day. Dimension rows are attached with their multiplicity, ages are taken at the day,
    and deciles rank the groups of each day separately.
    """
    groups = customers.select(
        "customer_key", "customer_number", full_name("first_name", "last_name").alias("customer_name"),
        "birthdate").groupBy("customer_key", "customer_number", "customer_name", "birthdate") \
        .agg(F.count(F.lit(1)).alias("_copies"))
    attached = attach_groups(state, groups, "customer_key", ["total_sales"])
    attached = attached.withColumns({
        "customer_name": F.when(F.col("customer_key").isNull(), F.lit(" ")).otherwise(F.col("customer_name")),
        "age": age_in_years("birthdate", F.col(day)),
    })
    # Rows of one key whose birthdates give the same age on the day form one report group.
    per_group = attached.groupBy(day, *CUSTOMER_GROUP).agg(
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        F.sum("total_sales").cast(MONEY).alias("total_sales"),
    )
    order = [F.desc_nulls_last("total_sales")] + [F.asc_nulls_first(g) for g in CUSTOMER_GROUP]
    return _with_customer_segment(add_ntile(per_group, order, 10, "sales_decile", partition_by=[day]), day)


def _with_customer_segment(tiled: DataFrame, day: str) -> DataFrame:
    return tiled.withColumns({
        "active_months": (month_boundaries("first_order_date", "last_order_date") + 1).cast("bigint"),
        "recency_in_months": month_boundaries("last_order_date", F.col(day)),
    }).withColumn("customer_segment", customer_segment("active_months", "sales_decile"))


def monthly_segment_snapshots(star: SalesStar, first_month: dt.date | str = "2019-01-01",
                              last_month: dt.date | str = "2025-12-01") -> DataFrame:
    """Customer segment counts and sales at every month end from first_month to last_month,
    each month end using only the lines dated up to it."""
    return monthly_customer_segments(star, first_month, last_month).groupBy("month_end", "customer_segment").agg(
        F.count(F.lit(1)).alias("customers"), _sum_money("total_sales").alias("total_sales"),
    ).orderBy("month_end", "customer_segment")


def customer_report_history(star: SalesStar, first_month: dt.date | str, last_month: dt.date | str,
                            customers: DataFrame | None = None) -> DataFrame:
    """Each customer's report row at every month end of a period, to follow its segment path.

    Deciles at a month end rank all customers with lines up to it; ``customers`` (a
    DataFrame with ``customer_key``) only selects whose rows are returned, so a short
    list still gets the deciles it would have in the full report.
    """
    rows = monthly_customer_segments(star, first_month, last_month, by_customer=True)
    if customers is not None:
        wanted = customers.select("customer_key").distinct()
        rows = rows.join(wanted, rows["customer_key"].eqNullSafe(wanted["customer_key"]), "left_semi")
    return rows.orderBy(*[F.asc_nulls_first(c) for c in ("customer_key", "customer_number", "customer_name", "age")],
                        "month_end")
