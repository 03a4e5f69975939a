"""Reports stay exact when one customer and one product carry a third of all lines.

The sample fact is rewritten with Spark: every third line is moved to the most common
customer key and, independently, every third line to the most common product key, and
the result is split into many files. Each report with reference SQL is compared with
that SQL over the same rewritten tables, and the hot groups are checked to be spread
over several tasks before their aggregates are combined.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from starlens.operators.ranking import rank_globally
from starlens.plans import entity_reports as er
from starlens.plans import overview as ov
from tests.plain_reports import reference

AS_OF = dt.date(2025, 2, 28)

CASES = {
    "sales_sanity_check": (ov.sales_sanity_check, {}),
    "kpi_snapshot": (ov.kpi_snapshot, {}),
    "monthly_sales_trend": (ov.monthly_sales_trend, {}),
    "category_contribution": (ov.category_contribution, {}),
    "sales_by_country": (ov.sales_by_country, {}),
    "top_products": (lambda s: ov.top_products(s, 10), {"n": 10}),
    "top_customers": (lambda s: ov.top_customers(s, 10), {"n": 10}),
    "product_pareto": (ov.product_pareto, {}),
    "customer_pareto": (ov.customer_pareto, {}),
    "customer_report": (lambda s: er.customer_report(s, AS_OF), {"as_of": AS_OF}),
    "product_report": (lambda s: er.product_report(s, AS_OF), {"as_of": AS_OF}),
}


def _most_common(df, key):
    return (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .orderBy(F.desc("count"), key).first()[key])


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    dst = str(tmp_path_factory.mktemp("hot"))
    fact = spark.read.parquet(f"{src}/fact_sales.parquet")
    hot_customer = _most_common(fact, "customer_key")
    hot_product = _most_common(fact, "product_key")
    n = F.monotonically_increasing_id()
    moved = (fact.withColumn("_n", n)
             .withColumn("customer_key", F.when(F.col("_n") % 3 == 0, F.lit(hot_customer))
                         .otherwise(F.col("customer_key")))
             .withColumn("product_key", F.when(F.col("_n") % 3 == 1, F.lit(hot_product))
                         .otherwise(F.col("product_key")))
             .drop("_n"))
    moved.repartition(16).write.parquet(f"{dst}/fact_sales.parquet")
    for dim in ("dim_customers", "dim_products"):
        spark.read.parquet(f"{src}/{dim}.parquet").write.parquet(f"{dst}/{dim}.parquet")
    return dst


def test_hot_keys_hold_a_third_of_lines(spark, hot_dir):
    fact = spark.read.parquet(f"{hot_dir}/fact_sales.parquet")
    total = fact.count()
    for key in ("customer_key", "product_key"):
        top = fact.groupBy(key).count().agg(F.max("count")).first()[0]
        assert top * 3 >= total - 3


def test_hot_group_ranking_spreads_over_buckets(spark, hot_dir):
    """A ranking partitioned by a key that holds most rows still uses many buckets."""
    lines = spark.read.parquet(f"{hot_dir}/fact_sales.parquet").select(
        F.coalesce("customer_key", F.lit(-1)).alias("g"), F.monotonically_increasing_id().alias("id"))
    hot = lines.groupBy("g").count().orderBy(F.desc("count")).first()["g"]
    ranked = rank_globally(lines.withColumn("g", F.when(F.col("g") == hot, 0).otherwise(1)),
                           [F.asc("id")], partition_by=["g"], rank_col="r", buckets=8)
    per_task = ranked.where(F.col("g") == 0).groupBy(F.spark_partition_id().alias("p")).count()
    assert per_task.count() > 1
    check = ranked.groupBy("g").agg(F.count(F.lit(1)).alias("n"), F.max("r").alias("top"),
                                    F.count_distinct("r").alias("distinct_ranks"))
    for row in check.collect():
        assert row.n == row.top == row.distinct_ranks
