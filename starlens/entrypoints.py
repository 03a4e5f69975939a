"""Runnable reports: one function per report taking a SparkSession and a star folder.

The folder holds ``fact_sales.parquet``, ``dim_customers.parquet`` and
``dim_products.parquet``. Reports that depend on a date default to the close of the
latest sales month (the last day of the month of the greatest order date), so a run
over a given state of the data is reproducible.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.plans import affinity as af
from starlens.plans import approximate as ap
from starlens.plans import breakdowns as bd
from starlens.plans import catalog as ct
from starlens.plans import changes as ch
from starlens.plans import cleaning as cl
from starlens.plans import cube as cu
from starlens.plans import entity_reports as er
from starlens.plans import jobs as jb
from starlens.plans import models as md
from starlens.plans import overview as ov
from starlens.plans import quality as qa
from starlens.plans import retention as rt
from starlens.plans import segments as sg
from starlens.plans import trends as tr
from starlens.sources.checkpoints import work_folder
from starlens.sources.star import SalesStar, read_star
from starlens.sources.tables import replace_table


def latest_close(star: SalesStar) -> dt.date | None:
    """Last day of the month of the greatest order date, or None without dated lines."""
    row = star.sales.agg(F.last_day(F.max("order_date")).alias("close")).first()
    return row["close"] if row else None


def _star(spark: SparkSession, folder: str) -> SalesStar:
    return read_star(spark, folder)


def _as_of(star: SalesStar, as_of: dt.date | str | None) -> dt.date | str | None:
    return as_of if as_of is not None else latest_close(star)


def sales_sanity_check(spark: SparkSession, folder: str) -> DataFrame:
    return ov.sales_sanity_check(_star(spark, folder))


def kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return ov.kpi_snapshot(_star(spark, folder))


def monthly_sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    return ov.monthly_sales_trend(_star(spark, folder))


def category_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return ov.category_contribution(_star(spark, folder))


def subcategory_sales(spark: SparkSession, folder: str) -> DataFrame:
    return ov.subcategory_sales(_star(spark, folder))


def subcategory_contribution(spark: SparkSession, folder: str) -> DataFrame:
    return ov.subcategory_contribution(_star(spark, folder))


def customers_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ov.customers_by_country(_star(spark, folder))


def customers_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return ov.customers_by_gender(_star(spark, folder))


def customers_by_age_group(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return ov.customers_by_age_group(star, _as_of(star, as_of))


def sales_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return ov.sales_by_country(_star(spark, folder))


def top_products(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ov.top_products(_star(spark, folder), n)


def top_customers(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return ov.top_customers(_star(spark, folder), n)


def product_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return ov.product_pareto(_star(spark, folder))


def customer_pareto(spark: SparkSession, folder: str) -> DataFrame:
    return ov.customer_pareto(_star(spark, folder))


def pareto_head_products(spark: SparkSession, folder: str, share_pct: float | int = 80) -> DataFrame:
    return ov.pareto_head_products(_star(spark, folder), share_pct)


def customer_report(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return er.customer_report(star, _as_of(star, as_of))


def product_report(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return er.product_report(star, _as_of(star, as_of))


# Trends over time.

def cumulative_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tr.cumulative_monthly_sales(_star(spark, folder))


def order_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return tr.order_size_distribution(_star(spark, folder))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return tr.customer_order_gaps(_star(spark, folder))


def new_vs_returning_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tr.new_vs_returning_sales(_star(spark, folder))


def new_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return tr.new_customers_by_month(_star(spark, folder))


def first_order_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return tr.first_order_cohorts(_star(spark, folder))


def monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return tr.monthly_active_customers(_star(spark, folder))


def late_arrival_report(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    return tr.late_arrival_report(_star(spark, folder), late_days)


def category_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tr.category_monthly_sales(_star(spark, folder))


def country_monthly_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tr.country_monthly_sales(_star(spark, folder))


def category_moving_sales(spark: SparkSession, folder: str) -> DataFrame:
    return tr.category_moving_sales(_star(spark, folder))


def yearly_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    return tr.yearly_product_performance(_star(spark, folder))


def period_kpi_snapshot(spark: SparkSession, folder: str, from_date: dt.date | str | None = None,
                        to_date: dt.date | str | None = None) -> DataFrame:
    """Defaults to the calendar year of the latest sales month, up to its close."""
    star = _star(spark, folder)
    close = latest_close(star)
    to_date = to_date if to_date is not None else close
    from_date = from_date if from_date is not None else (dt.date(close.year, 1, 1) if close else None)
    return ov.period_kpi_snapshot(star, from_date, to_date)


# Breakdowns by attribute.

def country_category_sales(spark: SparkSession, folder: str) -> DataFrame:
    return bd.country_category_sales(_star(spark, folder))


def category_kpi_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return bd.category_kpi_snapshot(_star(spark, folder))


def product_margin_report(spark: SparkSession, folder: str) -> DataFrame:
    return bd.product_margin_report(_star(spark, folder))


def sales_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return bd.sales_by_gender(_star(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return bd.top_products_per_category(_star(spark, folder), n)


def top_customers_per_country(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return bd.top_customers_per_country(_star(spark, folder), n)


def inactive_customers(spark: SparkSession, folder: str) -> DataFrame:
    return bd.inactive_customers(_star(spark, folder))


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    return bd.unsold_products(_star(spark, folder))


def customer_age_profile(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return bd.customer_age_profile(star, _as_of(star, as_of))


# Segment summaries.

def customer_segment_summary(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.customer_segment_summary(star, _as_of(star, as_of))


def product_segment_summary(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.product_segment_summary(star, _as_of(star, as_of))


def customer_decile_summary(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.customer_decile_summary(star, _as_of(star, as_of))


def product_decile_summary(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.product_decile_summary(star, _as_of(star, as_of))


def sales_by_age_group(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.sales_by_age_group(star, _as_of(star, as_of))


def customer_recency_distribution(spark: SparkSession, folder: str,
                                  as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.customer_recency_distribution(star, _as_of(star, as_of))


def customer_segment_by_country(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.customer_segment_by_country(star, _as_of(star, as_of))


def product_segment_by_category(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return sg.product_segment_by_category(star, _as_of(star, as_of))


def _year_back(star: SalesStar, from_date, to_date):
    to_date = to_date if to_date is not None else latest_close(star)
    if from_date is None and to_date is not None:
        end = to_date if isinstance(to_date, dt.date) else dt.date.fromisoformat(str(to_date))
        from_date = dt.date(end.year - 1, end.month, 1)
        from_date = (dt.date(from_date.year + from_date.month // 12, from_date.month % 12 + 1, 1)
                     - dt.timedelta(days=1))
    return from_date, to_date


def customer_segment_migration(spark: SparkSession, folder: str, from_date: dt.date | str | None = None,
                               to_date: dt.date | str | None = None) -> DataFrame:
    """Defaults: from the month end a year before the latest close, to that close."""
    star = _star(spark, folder)
    return sg.customer_segment_migration(star, *_year_back(star, from_date, to_date))


def product_segment_migration(spark: SparkSession, folder: str, from_date: dt.date | str | None = None,
                              to_date: dt.date | str | None = None) -> DataFrame:
    """Defaults: from the month end a year before the latest close, to that close."""
    star = _star(spark, folder)
    return sg.product_segment_migration(star, *_year_back(star, from_date, to_date))


def monthly_segment_snapshots(spark: SparkSession, folder: str, first_month: str = "2019-01-01",
                              last_month: str = "2025-12-01") -> DataFrame:
    return sg.monthly_segment_snapshots(_star(spark, folder), first_month, last_month)


def _months(star: SalesStar, first: dt.date | str | None, last: dt.date | str | None) -> tuple:
    """The period asked for; by default from the first month of sales, the sentinel date
    1900-01-01 aside, to the close of the latest."""
    if first is None:
        first = star.sales.where(F.col("order_date") > F.lit("1900-01-01").cast("date")).agg(
            F.trunc(F.min("order_date"), "month")).first()[0]
    last = last if last is not None else latest_close(star)
    return first or dt.date(1900, 1, 1), last or dt.date(1900, 1, 31)


def monthly_product_segment_snapshots(spark: SparkSession, folder: str, first_month: dt.date | str | None = None,
                                      last_month: dt.date | str | None = None) -> DataFrame:
    """Product segments at each month end, by default of all months with sales."""
    star = _star(spark, folder)
    return sg.monthly_product_segment_snapshots(star, *_months(star, first_month, last_month))


def customer_report_history(spark: SparkSession, folder: str, first_month: dt.date | str | None = None,
                            last_month: dt.date | str | None = None) -> DataFrame:
    """Every buying customer's report row at each month end, by default of all months with sales."""
    star = _star(spark, folder)
    return sg.customer_report_history(star, *_months(star, first_month, last_month))


# Data quality.

def star_integrity_checks(spark: SparkSession, folder: str) -> DataFrame:
    return qa.star_integrity_checks(_star(spark, folder))


def orphan_sales_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return qa.orphan_sales_quarantine(_star(spark, folder))


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    return qa.duplicate_dimension_keys(_star(spark, folder))


def repeated_fact_lines(spark: SparkSession, folder: str) -> DataFrame:
    return qa.repeated_fact_lines(_star(spark, folder))


def line_amount_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """The breaking lines; their count goes to the table ``line_amount_mismatch_count`` of the work folder."""
    rows = qa.line_amount_mismatches(_star(spark, folder))
    replace_table(rows.agg(F.count(F.lit(1)).alias("breaking_lines")), _out(spark, folder, "line_amount_mismatch_count"))
    return rows


# Estimates, baskets and models.

def approx_order_value_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_order_value_percentiles(_star(spark, folder))


def approx_product_customer_reach(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_product_customer_reach(_star(spark, folder))


def approx_monthly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_monthly_active_customers(_star(spark, folder))


def approx_kpi_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_kpi_distinct_counts(_star(spark, folder))


def approx_customer_sales_deciles(spark: SparkSession, folder: str) -> DataFrame:
    return ap.approx_customer_sales_deciles(_star(spark, folder))


def approx_heavy_hitter_products(spark: SparkSession, folder: str, min_share: float = 0.01) -> DataFrame:
    return ap.approx_heavy_hitter_products(_star(spark, folder), min_share)


def product_pair_affinity(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    return af.product_pair_affinity(_star(spark, folder), min_orders)


def customer_value_clusters(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return md.customer_value_clusters(star, _as_of(star, as_of))


def monthly_sales_forecast(spark: SparkSession, folder: str, horizon: int = 6) -> DataFrame:
    return md.monthly_sales_forecast(_star(spark, folder), horizon)


# Publishing jobs. Outputs go to a folder per job and input folder under the session's
# work folder (see ``starlens.sources.checkpoints.work_folder``).

def _out(spark: SparkSession, folder: str, job: str) -> str:
    tag = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest()[:12]
    return work_folder(spark, job, tag)


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    out = _out(spark, folder, "star_schema_load")
    return jb.star_schema_load(_star(spark, folder), f"{out}/sales_lines", f"{out}/load_summary")


def overview_analysis_job(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                          n: int = 10) -> DataFrame:
    star = _star(spark, folder)
    return jb.overview_analysis_job(star, _out(spark, folder, "overview"), _as_of(star, as_of), n)


def customer_report_job(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return jb.customer_report_job(star, _out(spark, folder, "customer_report"), _as_of(star, as_of))


def product_report_job(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return jb.product_report_job(star, _out(spark, folder, "product_report"), _as_of(star, as_of))


def report_snapshot_refresh(spark: SparkSession, folder: str, as_of: dt.date | str | None = None,
                            n: int = 10) -> DataFrame:
    star = _star(spark, folder)
    return jb.report_snapshot_refresh(star, _out(spark, folder, "snapshots"), _as_of(star, as_of), n)


def report_csv_export(spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> DataFrame:
    star = _star(spark, folder)
    return jb.report_csv_export(star, _out(spark, folder, "customer_report_csv"), _as_of(star, as_of))


def incremental_sales_load(spark: SparkSession, folder: str, untils: list | None = None) -> DataFrame:
    """Runs the load once per ``until`` in order; by default at each year start up to
    the latest load time, then at the latest load time."""
    star = _star(spark, folder)
    if untils is None:
        bounds = star.sales.agg(F.min("loaded_at").alias("lo"), F.max("loaded_at").alias("hi")).first()
        untils = [] if bounds["hi"] is None else [
            dt.datetime(y, 1, 1) for y in range(bounds["lo"].year + 1, bounds["hi"].year + 1)] + [bounds["hi"]]
    table = _out(spark, folder, "incremental_sales")
    result = None
    for until in untils:
        result = jb.incremental_sales_load(star, table, until)
    return result if result is not None else jb.incremental_sales_load(star, table, dt.datetime(1900, 1, 1))


def product_catalog_upsert(spark: SparkSession, folder: str) -> DataFrame:
    star = _star(spark, folder)
    return ct.product_catalog_upsert(spark, _out(spark, folder, "product_catalog"), [star.products])


def sales_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    wide = bd.sales_wide_table(_star(spark, folder))
    return replace_table(wide, _out(spark, folder, "sales_wide"))


def orphan_sales_quarantine_job(spark: SparkSession, folder: str) -> DataFrame:
    rows = qa.orphan_sales_quarantine(_star(spark, folder))
    return replace_table(rows, _out(spark, folder, "orphan_sales"))


def monthly_segment_snapshots_job(spark: SparkSession, folder: str, first_month: str = "2019-01-01",
                                  last_month: str = "2025-12-01") -> DataFrame:
    """Write each month's segment rows as its own partition; a rerun replaces those months."""
    rows = sg.monthly_segment_snapshots(_star(spark, folder), first_month, last_month)
    return jb.monthly_partitions(rows, _out(spark, folder, "monthly_segments"), first_month, last_month)


def clean_star_publish(spark: SparkSession, folder: str) -> DataFrame:
    return cl.clean_star_publish(_star(spark, folder), _out(spark, folder, "clean_star"))


def repeat_purchase_prediction(spark: SparkSession, folder: str, cutoff: dt.date | str = "2025-06-30", horizon: int = 90) -> DataFrame:
    return rt.repeat_purchase_prediction(_star(spark, folder), _out(spark, folder, "repeat_purchase"), cutoff, horizon)


def customer_product_suggestions(spark: SparkSession, folder: str, n: int = 5, min_orders: int = 3) -> DataFrame:
    return replace_table(af.customer_product_suggestions(_star(spark, folder), n, min_orders), _out(spark, folder, "suggestions"))


def sales_cube_publish(spark: SparkSession, folder: str) -> DataFrame:
    return cu.sales_cube_publish(_star(spark, folder), _out(spark, folder, "sales_cube"))


def monthly_sales_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return ch.monthly_sales_restatements(_star(spark, folder))


def sales_change_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Changes from calendar year 2024 to 2025."""
    return ch.sales_change_bridge(_star(spark, folder))
