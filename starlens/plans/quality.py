"""Data-quality checks on the star: undated and orphan lines, repeated rows, repeated
dimension keys and lines whose amount disagrees with quantity times price.

Orphan tests join the fact to the *distinct* dimension keys only, so a duplicated
dimension key never repeats a fact line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.functions.money import MONEY
from starlens.sources.star import SalesStar

INTEGRITY_CHECKS = [
    "undated_lines",
    "null_product_key_lines",
    "null_customer_key_lines",
    "orphan_product_lines",
    "orphan_customer_lines",
    "zero_quantity_lines",
    "null_sales_amount_lines",
    "repeated_fact_lines",
    "repeated_product_keys",
    "repeated_customer_keys",
]


def _keys(dim: DataFrame, key: str, flag: str) -> DataFrame:
    return dim.select(F.col(key).alias(f"_{flag}_key")).where(F.col(f"_{flag}_key").isNotNull()) \
        .distinct().withColumn(flag, F.lit(True))


def flag_orphans(sales: DataFrame, star: SalesStar) -> DataFrame:
    """Fact lines with ``orphan_product`` / ``orphan_customer``: key NULL or not in the dimension."""
    prods = _keys(star.products, "product_key", "_has_product")
    custs = _keys(star.customers, "customer_key", "_has_customer")
    flagged = (sales.join(prods, sales["product_key"] == prods["__has_product_key"], "left")
               .join(custs, sales["customer_key"] == custs["__has_customer_key"], "left"))
    return flagged.withColumns({
        "orphan_product": F.col("_has_product").isNull(),
        "orphan_customer": F.col("_has_customer").isNull(),
    }).drop("__has_product_key", "_has_product", "__has_customer_key", "_has_customer")


def _extra_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One-row frame: rows beyond the first per key, summed (NULL keys form a group)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("n"))


def star_integrity_checks(star: SalesStar) -> DataFrame:
    """Ten named checks with the number of rows failing each, over the whole tables."""
    flagged = flag_orphans(star.sales, star)
    fact = flagged.agg(
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated_lines"),
        F.count(F.when(F.col("product_key").isNull(), 1)).alias("null_product_key_lines"),
        F.count(F.when(F.col("customer_key").isNull(), 1)).alias("null_customer_key_lines"),
        F.count(F.when(F.col("product_key").isNotNull() & F.col("orphan_product"), 1)).alias("orphan_product_lines"),
        F.count(F.when(F.col("customer_key").isNotNull() & F.col("orphan_customer"), 1)).alias("orphan_customer_lines"),
        F.count(F.when(F.col("quantity") == 0, 1)).alias("zero_quantity_lines"),
        F.count(F.when(F.col("sales_amount").isNull(), 1)).alias("null_sales_amount_lines"),
    )
    wide = fact.withColumns({
        "repeated_fact_lines": _extra_rows(star.sales, star.sales.columns).scalar(),
        "repeated_product_keys": _extra_rows(star.products, ["product_key"]).scalar(),
        "repeated_customer_keys": _extra_rows(star.customers, ["customer_key"]).scalar(),
    })
    return wide.unpivot([], [F.col(c).cast("bigint").alias(c) for c in INTEGRITY_CHECKS],
                        "check_name", "failing_rows").orderBy("check_name")


def orphan_sales_quarantine(star: SalesStar) -> DataFrame:
    """Dated lines whose product or customer key is NULL or absent from its dimension."""
    dated = star.sales.where(F.col("order_date").isNotNull())
    flagged = flag_orphans(dated, star)
    return flagged.where(F.col("orphan_product") | F.col("orphan_customer")).select(
        "order_number", "product_key", "customer_key", "order_date", "sales_amount", "quantity",
        "price", "loaded_at", "orphan_product", "orphan_customer")


def duplicate_dimension_keys(star: SalesStar) -> DataFrame:
    """Dimension keys on two or more rows, with row count and distinct versions."""
    def dupes(dim: DataFrame, key: str, name: str) -> DataFrame:
        versions = dim.groupBy(*dim.columns).agg(F.count(F.lit(1)).alias("_copies"))
        return versions.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_versions"),
        ).where(F.col("row_count") > 1).select(F.lit(name).alias("dimension"), F.col(key).alias("key"),
                                                 "row_count", "distinct_versions")
    return dupes(star.customers, "customer_key", "dim_customers") \
        .unionByName(dupes(star.products, "product_key", "dim_products")) \
        .orderBy("dimension", "key")


def repeated_fact_lines(star: SalesStar) -> DataFrame:
    """Distinct fact rows occurring at least twice (all columns equal, NULLs equal), with copies."""
    cols = star.sales.columns
    return star.sales.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def line_amount_mismatches(star: SalesStar) -> DataFrame:
    """Dated lines whose rounded amount differs from quantity times price, rounded."""
    lines = star.sales.where(F.col("order_date").isNotNull() & F.col("sales_amount").isNotNull()
                             & F.col("quantity").isNotNull() & F.col("price").isNotNull())
    checked = lines.select(
        "order_number", "customer_key", "product_key", "order_date", "quantity", "price",
        (F.col("quantity").cast("decimal(10,0)") * F.col("price")).cast(MONEY).alias("expected_amount"),
        F.col("sales_amount").cast(MONEY).alias("actual_amount"),
    )
    return checked.where(F.col("expected_amount") != F.col("actual_amount")).withColumn(
        "difference", (F.col("actual_amount") - F.col("expected_amount")).cast(MONEY))
