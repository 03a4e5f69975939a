"""Customer and product reports: lifetime measures, deciles and segments as of a date.

Lines are matched to the dimension with a left join; the report groups by dimension
columns, so all unmatched lines form one all-NULL group that takes a decile slot like
any other. Deciles are equal-count tiles over total sales (descending, NULLs last, then
the group columns ascending with NULLs first), computed by the distributed ranking in
``starlens.operators.ranking`` rather than a single-task window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starlens.functions.calendar import age_in_years, as_date, month_boundaries
from starlens.functions.labels import age_band, customer_segment, full_name, product_segment
from starlens.functions.money import MONEY, per_unit_money, ratio_money
from starlens.operators.ranking import add_ntile
from starlens.sources.checkpoints import materialize
from starlens.sources.star import SalesStar, dated_lines

CUSTOMER_GROUP = ["customer_key", "customer_number", "customer_name", "age"]
PRODUCT_GROUP = ["product_key", "product_name", "category", "subcategory", "cost"]

CUSTOMER_REPORT_COLUMNS = [
    "customer_key", "customer_number", "customer_name", "age", "age_group", "sales_decile",
    "customer_segment", "first_order_date", "last_order_date", "recency_in_months",
    "total_orders", "total_sales", "total_quantity", "total_products", "active_months",
    "avg_order_value", "avg_monthly_spend",
]
PRODUCT_REPORT_COLUMNS = [
    "product_key", "product_name", "category", "subcategory", "cost", "first_sale_date",
    "last_sale_date", "recency_in_months", "revenue_decile", "product_segment",
    "active_months", "total_orders", "total_sales", "total_quantity", "total_customers",
    "avg_selling_price", "avg_order_revenue", "avg_monthly_revenue",
]


def _tile_order(groups: Sequence[str]) -> list[Column]:
    return [F.desc_nulls_last("total_sales")] + [F.asc_nulls_first(g) for g in groups]


def matched_key(lines: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Lines with ``_group_key``: their key when some dimension row has it, else NULL.

    Only the distinct dimension keys take part in this join, so the line-level shuffle
    carries one bigint instead of the dimension's text columns.
    """
    keys = dim.select(F.col(key).alias("_group_key")).where(F.col("_group_key").isNotNull()).distinct()
    return lines.join(keys, lines[key] == keys["_group_key"], "left")


def per_matched_key(lines: DataFrame, dim: DataFrame, key: str, measures: dict[str, tuple], by: Sequence[str] = ()) -> DataFrame:
    """Measures per ``_group_key`` (and ``by``), where each is a minimum, maximum or sum: ``{name: (function, column)}``.

    Lines are added up by their own key first, so the join moves one row per key, not the lines.
    """
    own = lines.groupBy(key, *by).agg(*[f(c).alias(name) for name, (f, c) in measures.items()])
    return matched_key(own, dim, key).groupBy("_group_key", *by).agg(*[f(name).alias(name) for name, (f, _) in measures.items()])


#: Keys without a dimension row that are sent to every task; more are joined like any table.
LOOKED_UP = 1_000_000


def with_distinct_counts(totals: DataFrame, lines: DataFrame, key: str, distinct: dict[str, str]) -> DataFrame:
    """Add to the row of each ``key`` how many values its lines have in some columns: ``{name: column}``.

    Each column is counted in a pass of its own, where tasks hold only pairs of key and value.
    Counted beside the sums, every such pair would have all the sums and columns with it.
    The NULL key gets no counts.
    """
    for name, column in distinct.items():
        counts = lines.select(key, column).distinct().groupBy(key).agg(F.count(column).alias(name))
        totals = totals.join(counts, key, "left")
    return totals


def aggregated_by_match(lines: DataFrame, dim: DataFrame, key: str, measures: Sequence[Column],
                        distinct: dict[str, str] | None = None) -> DataFrame:
    """Any ``measures`` per ``_group_key``, distinct counts and means among them.

    Lines are aggregated by their own key, and only those rows are matched to the dimension.
    The keys it lacks, and the NULL key, form one group. Their distinct counts do not add up,
    so the lines of those keys alone are read once more. ``distinct`` counts are better given
    apart, as ``{name: column}`` (see ``with_distinct_counts``).
    """
    distinct = distinct or {}
    own = materialize(with_distinct_counts(lines.groupBy(key).agg(*measures), lines, key, distinct))
    found = matched_key(own, dim, key)
    lacking = materialize(found.where(F.col("_group_key").isNull()).select(F.col(key).alias("_lacking")))
    found = found.where(F.col("_group_key").isNotNull()).drop(key)
    keys = lacking.count()
    if not keys:
        return found
    lacking = F.broadcast(lacking) if keys <= LOOKED_UP else lacking
    rest = lines.join(lacking, lines[key].eqNullSafe(lacking["_lacking"]), "left_semi").agg(
        *measures, *[F.count_distinct(column).alias(name) for name, column in distinct.items()])
    return found.unionByName(rest.withColumn("_group_key", F.lit(None).cast("bigint")))


def attach_groups(per_key: DataFrame, groups: DataFrame, key: str, sums: Sequence[str]) -> DataFrame:
    """Join per-key measures to the dimension's groups (one row per distinct group).

    ``groups`` carries ``_copies``, the number of dimension rows in the group: a line
    matched to each of those rows counts once per row, so sums are multiplied by it,
    while distinct counts, dates and means stay as they are. The NULL key (unmatched
    lines) finds no group and keeps NULL attributes.
    """
    joined = per_key.join(groups, per_key["_group_key"] == groups[key], "left").drop(key)
    copies = F.coalesce(F.col("_copies"), F.lit(1)).cast("decimal(20,0)")
    scaled = {c: (F.col(c) * copies).cast(MONEY) for c in sums}
    return joined.withColumns(scaled).withColumnRenamed("_group_key", key).drop("_copies")


def customer_report_from_lines(lines: DataFrame, customers: DataFrame, as_of: dt.date | str | None,
                               extra_groups: Sequence[str] = (), deciles: int = 10,
                               lean: bool = False, tiles: bool = True) -> DataFrame:
    """Customer report over given dated, rounded lines; ``extra_groups`` widen the groups.

    ``lean`` keeps only what segments need (dates and sales, no distinct counts or
    averages); ``tiles=False`` skips the decile ranking and the segment. Summaries that
    need less than the whole report ask for less, since the ranking materializes its
    input and Catalyst cannot prune columns across that boundary.
    """
    on = as_date(as_of)
    extra = list(extra_groups)
    measures = {
        "first_order_date": (F.min, "order_date"),
        "last_order_date": (F.max, "order_date"),
        "total_sales": (F.sum, "sales_amount"),
    }
    if lean:
        per_key = per_matched_key(lines, customers, "customer_key", measures)
    else:
        per_key = aggregated_by_match(lines, customers, "customer_key", [
            *[f(c).alias(name) for name, (f, c) in measures.items()],
            F.sum("quantity").alias("total_quantity"),
        ], distinct={"total_orders": "order_number", "total_products": "product_key"})
    groups = customers.select(
        "customer_key", "customer_number",
        full_name("first_name", "last_name").alias("customer_name"),
        age_in_years("birthdate", on).alias("age"), *extra,
    ).groupBy("customer_key", "customer_number", "customer_name", "age", *extra).agg(
        F.count(F.lit(1)).alias("_copies"))
    totals = attach_groups(per_key, groups, "customer_key", ["total_sales"] + ([] if lean else ["total_quantity"]))
    # Unmatched lines have no name parts, which read as empty text around the space.
    totals = totals.withColumn(
        "customer_name", F.when(F.col("customer_key").isNull(), F.lit(" ")).otherwise(F.col("customer_name")))
    groups_cols = CUSTOMER_GROUP + extra
    if tiles:
        totals = add_ntile(totals, _tile_order(groups_cols), deciles, "sales_decile")
    active = (month_boundaries("first_order_date", "last_order_date") + 1).cast("bigint")
    out = totals.withColumns({
        "age_group": age_band("age"),
        "active_months": active,
        "recency_in_months": month_boundaries("last_order_date", on),
    })
    if tiles:
        out = out.withColumn("customer_segment", customer_segment("active_months", "sales_decile"))
    if not lean:
        out = out.withColumns({
            "avg_order_value": ratio_money("total_sales", "total_orders"),
            "avg_monthly_spend": ratio_money("total_sales", "active_months"),
        })
    cols = [c for c in CUSTOMER_REPORT_COLUMNS if c in out.columns]
    return out.select(*cols[:4], *extra, *cols[4:])


def customer_report(star: SalesStar, as_of: dt.date | str | None = None, deciles: int = 10) -> DataFrame:
    """Per-customer lifetime measures, age band, sales decile and segment at ``as_of``.

    ``as_of`` sets age and recency only; it does not filter sales.
    """
    rows = customer_report_from_lines(dated_lines(star), star.customers, as_of, deciles=deciles)
    return rows.orderBy(F.desc_nulls_last("total_sales"), *[F.asc_nulls_first(g) for g in CUSTOMER_GROUP])


def product_report_from_lines(lines: DataFrame, products: DataFrame, as_of: dt.date | str | None,
                              deciles: int = 10, lean: bool = False) -> DataFrame:
    """Product report over given dated, rounded lines (``lean`` as for customers)."""
    on = as_date(as_of)
    unit_price = per_unit_money("sales_amount", "quantity")
    measures = {
        "first_sale_date": (F.min, "order_date"),
        "last_sale_date": (F.max, "order_date"),
        "total_sales": (F.sum, "sales_amount"),
    }
    if lean:
        per_key = per_matched_key(lines, products, "product_key", measures)
    else:
        per_key = aggregated_by_match(lines, products, "product_key", [
            *[f(c).alias(name) for name, (f, c) in measures.items()],
            F.sum("quantity").alias("total_quantity"),
            F.avg(unit_price).cast(MONEY).alias("avg_selling_price"),
        ], distinct={"total_orders": "order_number", "total_customers": "customer_key"})
    groups = products.select(
        "product_key", "product_name", "category", "subcategory", F.col("cost").cast(MONEY).alias("cost"),
    ).groupBy(*PRODUCT_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
    totals = attach_groups(per_key, groups, "product_key", ["total_sales"] + ([] if lean else ["total_quantity"]))
    tiled = add_ntile(totals, _tile_order(PRODUCT_GROUP), deciles, "revenue_decile")
    active = (month_boundaries("first_sale_date", "last_sale_date") + 1).cast("bigint")
    out = tiled.withColumns({
        "active_months": active,
        "recency_in_months": month_boundaries("last_sale_date", on),
    }).withColumn("product_segment", product_segment("active_months", "revenue_decile"))
    if not lean:
        out = out.withColumns({
            "avg_order_revenue": ratio_money("total_sales", "total_orders"),
            "avg_monthly_revenue": ratio_money("total_sales", "active_months"),
        })
    return out.select(*[c for c in PRODUCT_REPORT_COLUMNS if c in out.columns])


def product_report(star: SalesStar, as_of: dt.date | str | None = None, deciles: int = 10) -> DataFrame:
    """Per-product lifetime measures, revenue decile and segment at ``as_of``."""
    rows = product_report_from_lines(dated_lines(star), star.products, as_of, deciles=deciles)
    return rows.orderBy(F.desc_nulls_last("total_sales"), *[F.asc_nulls_first(g) for g in PRODUCT_GROUP])
