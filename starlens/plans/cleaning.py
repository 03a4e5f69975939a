"""The sales star with uniform text, one row per customer and product, and no line twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starlens.operators.merge import first_per_key
from starlens.plans.catalog import merge_catalog
from starlens.sources.releases import publish_release
from starlens.sources.star import CUSTOMERS, FACT, PRODUCTS, SalesStar

CUSTOMER_ATTRIBUTES = ["customer_number", "first_name", "last_name", "country", "gender", "birthdate"]
PRODUCT_ATTRIBUTES = ["product_name", "category", "subcategory", "cost"]


def trimmed(table: DataFrame) -> DataFrame:
    """Every string column without spaces at its ends, and NULL where nothing is left."""
    return table.select(*[F.nullif(F.trim(c), F.lit("")).alias(c) if kind == "string" else F.col(c) for c, kind in table.dtypes])


def _uniform_countries(customers: DataFrame) -> DataFrame:
    """Countries that differ only in case, in the spelling that most rows have (then the first by code points)."""
    spellings = customers.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
    usual = first_per_key(spellings.withColumn("_folded", F.lower("country")), ["_folded"], [-F.col("rows"), F.col("country")])
    usual = usual.select("_folded", F.col("country").alias("_usual"))
    return customers.join(usual, F.lower("country") == F.col("_folded"), "left").withColumn("country", F.col("_usual")).select(customers.columns)


def clean_star(star: SalesStar) -> SalesStar:
    """The star as reports assume it. Cleaning a clean star changes nothing.

    A customer keeps the row created last, a product the version that started last; rows
    without a key go. Lines that are equal in every column count once, and all other lines
    stay, also undated ones and those whose customer or product is unknown.
    """
    customers = _uniform_countries(trimmed(star.customers)).where(F.col("customer_key").isNotNull())
    newest = [F.col("create_date").isNull(), -F.unix_date("create_date"), *(F.col(c) for c in customers.columns)]
    lines = trimmed(star.sales).withColumn("order_number", F.upper("order_number"))
    return SalesStar(lines.distinct(), first_per_key(customers, ["customer_key"], newest), merge_catalog(None, trimmed(star.products)))


def clean_star_publish(star: SalesStar, root: str) -> DataFrame:
    """Publish the clean star's three tables together; return its lines with their customer and product."""
    clean = clean_star(star)
    tables = publish_release({FACT: clean.sales, CUSTOMERS: clean.customers, PRODUCTS: clean.products}, root)
    return (tables[FACT].join(tables[CUSTOMERS].select("customer_key", *CUSTOMER_ATTRIBUTES), "customer_key", "left")
            .join(tables[PRODUCTS].select("product_key", *PRODUCT_ATTRIBUTES), "product_key", "left")
            .select(*tables[FACT].columns, *CUSTOMER_ATTRIBUTES, *PRODUCT_ATTRIBUTES))
