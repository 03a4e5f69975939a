"""The sales star: an order-line fact with customer and product dimensions.

``SalesStar`` holds the three raw DataFrames. ``read_star`` loads them from Parquet
files or catalog tables and checks that every column a report reads is present.
Nothing is cleaned here: repeated lines, orphan keys and undated lines are kept, and
each report decides how they count.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.money import money

FACT = "fact_sales"
CUSTOMERS = "dim_customers"
PRODUCTS = "dim_products"

# Columns every report may read, with the types they are read as.
FACT_REQUIRED = {
    "order_number": "string",
    "customer_key": "bigint",
    "product_key": "bigint",
    "order_date": "date",
    "sales_amount": "decimal(18,4)",
    "quantity": "int",
    "price": "decimal(18,4)",
}
CUSTOMERS_REQUIRED = {
    "customer_key": "bigint",
    "customer_number": "string",
    "first_name": "string",
    "last_name": "string",
    "country": "string",
    "gender": "string",
    "birthdate": "date",
}
PRODUCTS_REQUIRED = {
    "product_key": "bigint",
    "product_name": "string",
    "category": "string",
    "subcategory": "string",
    "cost": "decimal(18,2)",
}
# Full product catalog layout, in table order.
PRODUCT_CATALOG_SCHEMA = (
    "product_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, "
    "cost decimal(18,2), product_line string, start_date date"
)

REQUIRED = {FACT: FACT_REQUIRED, CUSTOMERS: CUSTOMERS_REQUIRED, PRODUCTS: PRODUCTS_REQUIRED}


class MissingColumnsError(ValueError):
    """A star table lacks a column that the reports read."""


def require_columns(df: DataFrame, table: str, required: dict[str, str] | None = None) -> DataFrame:
    """Fail when a required column is missing; extra columns are kept untouched."""
    required = REQUIRED[table] if required is None else required
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


@dataclass(frozen=True)
class SalesStar:
    """The three star tables as raw DataFrames."""

    sales: DataFrame
    customers: DataFrame
    products: DataFrame

    def checked(self) -> "SalesStar":
        require_columns(self.sales, FACT)
        require_columns(self.customers, CUSTOMERS)
        require_columns(self.products, PRODUCTS)
        return self

    def where_sales(self, condition: Column) -> "SalesStar":
        """The same star with the fact restricted by a condition."""
        return SalesStar(self.sales.where(condition), self.customers, self.products)


def read_star(spark: SparkSession, folder: str | None = None, *, fact: str = FACT,
              customers: str = CUSTOMERS, products: str = PRODUCTS,
              fmt: str = "parquet") -> SalesStar:
    """Load the star from ``{folder}/{name}.parquet`` files, or catalog tables if no folder."""
    def load(name: str) -> DataFrame:
        if folder is None:
            return spark.table(name)
        return spark.read.format(fmt).load(f"{folder.rstrip('/')}/{name}.{fmt}")

    return SalesStar(load(fact), load(customers), load(products)).checked()


def dated_lines(star: SalesStar) -> DataFrame:
    """Fact lines with an order date, money and quantity rounded per line to decimal(18,2).

    Repeated lines stay repeated; keys are not checked against the dimensions. Other
    fact columns (such as ``loaded_at``) pass through unchanged.
    """
    rounded = {c: money(c) for c in ("sales_amount", "quantity", "price")}
    return star.sales.where(F.col("order_date").isNotNull()).withColumns(rounded)


def with_products(lines: DataFrame, products: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join lines to every product row with their key.

    The dimension's key comes out as ``dim_product_key`` beside the line's own
    ``product_key``, so unmatched lines keep their key but get NULL attributes. A key
    with two dimension rows yields the line twice.
    """
    dim = products.select(F.col("product_key").alias("dim_product_key"), *columns)
    return lines.join(dim, lines["product_key"] == dim["dim_product_key"], "left")


def with_customers(lines: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """Left-join lines to every customer row with their key (see ``with_products``)."""
    dim = customers.select(F.col("customer_key").alias("dim_customer_key"), *columns)
    return lines.join(dim, lines["customer_key"] == dim["dim_customer_key"], "left")
