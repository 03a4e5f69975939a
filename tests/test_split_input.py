"""Reports over a star stored as many small files give the same rows as over one file.

The sample tables are single files with one row group, so a scan is one task. Here the
fact is rewritten as many files with small row groups, so every scan, map-side
aggregate and range-partitioned ranking runs over many input tasks, as it would on a
cluster. Both copies are read the same way and compared row for row.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starlens import entrypoints as ep

# Reports whose rows are fully determined by the input, whatever its order: no quantile
# summaries or learned models (HyperLogLog sketches merge the same in any order). Date
# parameters are given explicitly so both copies share one as_of.
AS_OF = dt.date(2025, 12, 31)
REPORTS = [
    ("sales_sanity_check", {}), ("kpi_snapshot", {}), ("monthly_sales_trend", {}),
    ("category_contribution", {}), ("subcategory_sales", {}), ("sales_by_country", {}),
    ("top_products", {}), ("top_customers", {}), ("product_pareto", {}), ("customer_pareto", {}),
    ("pareto_head_products", {}), ("customer_report", {"as_of": AS_OF}),
    ("product_report", {"as_of": AS_OF}), ("cumulative_monthly_sales", {}),
    ("order_size_distribution", {}), ("customer_order_gaps", {}), ("new_vs_returning_sales", {}),
    ("first_order_cohorts", {}), ("category_moving_sales", {}), ("yearly_product_performance", {}),
    ("country_category_sales", {}), ("category_kpi_snapshot", {}), ("top_products_per_category", {}),
    ("top_customers_per_country", {}), ("customer_segment_summary", {"as_of": AS_OF}),
    ("product_decile_summary", {"as_of": AS_OF}), ("customer_recency_distribution", {"as_of": AS_OF}),
    ("star_integrity_checks", {}), ("repeated_fact_lines", {}), ("approx_kpi_distinct_counts", {}),
    ("approx_heavy_hitter_products", {}), ("product_pair_affinity", {}), ("product_margin_report", {}),
]


@pytest.fixture(scope="module")
def split_copy(spark, tmp_path_factory):
    """The odd and sf0.01 stars with the fact split into 24 files of small row groups."""
    base = os.environ["TEST_DATA_DIR"]
    out = {}
    for name in ("odd", "sf0.01"):
        src = os.path.join(base, name)
        dst = str(tmp_path_factory.mktemp(f"split-{name.replace('.', '_')}"))
        (spark.read.parquet(f"{src}/fact_sales.parquet").repartition(24)
         .write.option("parquet.block.size", 64 * 1024).parquet(f"{dst}/fact_sales.parquet"))
        for dim in ("dim_customers", "dim_products"):
            spark.read.parquet(f"{src}/{dim}.parquet").repartition(3).write.parquet(f"{dst}/{dim}.parquet")
        out[name] = (src, dst)
    return out


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_split_fact_is_read_by_many_tasks(spark, split_copy):
    _, dst = split_copy["sf0.01"]
    assert spark.read.parquet(f"{dst}/fact_sales.parquet").rdd.getNumPartitions() > 1


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,kwargs", REPORTS, ids=[r[0] for r in REPORTS])
def test_report_is_the_same_over_split_files(spark, split_copy, sample, name, kwargs):
    src, dst = split_copy[sample]
    run = getattr(ep, name)
    one, many = run(spark, src, **kwargs), run(spark, dst, **kwargs)
    assert one.columns == many.columns
    assert _rows(one) == _rows(many)


def test_many_way_ranking_matches_a_single_window(spark, split_copy):
    """Customer Pareto ranks over many input tasks equal those of a one-task window."""
    _, dst = split_copy["sf0.01"]
    got = ep.customer_pareto(spark, dst)
    w = Window.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("customer_key"))
    checked = got.withColumn("_check", F.row_number().over(w))
    assert checked.where(F.col("_check") != F.col("revenue_rank")).count() == 0
