"""Publishing jobs: the typed sales load, report tables, dated snapshots and incremental loads.

Every job takes the star and output paths as arguments and returns the rows it wrote,
read back from storage, so the caller sees exactly what was published.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import as_date
from starlens.plans import entity_reports as er
from starlens.plans import overview as ov
from starlens.sources.delimited import read_delimited, write_delimited
from starlens.sources.star import (
    CUSTOMERS_REQUIRED,
    FACT_REQUIRED,
    PRODUCTS_REQUIRED,
    SalesStar,
    dated_lines,
)
from starlens.sources.tables import (
    kept,
    partition_path,
    read_table,
    replace_partition,
    replace_table,
    write_partitions,
)

TYPED_LINE_COLUMNS = ["order_number", "customer_key", "product_key", "order_date",
                      "sales_amount", "quantity", "price"]


def typed_dated_lines(star: SalesStar) -> DataFrame:
    """Dated lines with the fact's declared key types and money rounded per line."""
    lines = dated_lines(star)
    return lines.select(
        *[F.col(c).cast(FACT_REQUIRED[c]).alias(c) for c in ("order_number", "customer_key", "product_key",
                                                             "order_date")],
        "sales_amount", "quantity", "price",
    )


def star_schema_load(star: SalesStar, lines_path: str, summary_path: str) -> DataFrame:
    """Publish typed dated lines; write a one-row summary with dated and undated line counts.

    ``star`` must have passed the required-column check (``read_star`` does it), so a
    missing column fails before anything is written.
    """
    star.checked()
    published = replace_table(typed_dated_lines(star), lines_path)
    summary = star.sales.agg(
        F.count(F.when(F.col("order_date").isNotNull(), 1)).alias("dated_lines"),
        F.count(F.when(F.col("order_date").isNull(), 1)).alias("undated_lines"),
    )
    replace_table(summary, summary_path)
    return published


def monthly_partitions(rows: DataFrame, path: str, first_month: dt.date | str, last_month: dt.date | str) -> DataFrame:
    """Write ``rows`` as one partition for each ``month_end`` and return those of the period.

    Months of the period that have no rows any more lose the rows of an earlier run; other
    months are not touched.
    """
    spark, period = rows.sparkSession, [F.last_day(F.lit(m).cast("date")) for m in (first_month, last_month)]
    months = lambda table: {r[0] for r in table.where(F.col("month_end").between(*period)).select("month_end").distinct().collect()}
    with kept(rows) as (rows_now,):
        before = read_table(spark, path)
        emptied = months(before) - months(rows_now) if before is not None else ()
        write_partitions(rows_now, path, "month_end")
        for month in emptied:
            replace_partition(rows_now.limit(0).drop("month_end"), path, "month_end", month)
    written = read_table(spark, path)
    if written is None:
        return rows.limit(0)
    return written.where(F.col("month_end").between(*period)).select(rows.columns)


OVERVIEW_REPORTS: dict[str, Callable[..., DataFrame]] = {
    "sales_sanity_check": lambda s, a, n: ov.sales_sanity_check(s),
    "kpi_snapshot": lambda s, a, n: ov.kpi_snapshot(s),
    "monthly_sales_trend": lambda s, a, n: ov.monthly_sales_trend(s),
    "category_contribution": lambda s, a, n: ov.category_contribution(s),
    "subcategory_sales": lambda s, a, n: ov.subcategory_sales(s),
    "customers_by_country": lambda s, a, n: ov.customers_by_country(s),
    "customers_by_gender": lambda s, a, n: ov.customers_by_gender(s),
    "customers_by_age_group": lambda s, a, n: ov.customers_by_age_group(s, a),
    "sales_by_country": lambda s, a, n: ov.sales_by_country(s),
    "top_products": lambda s, a, n: ov.top_products(s, n),
    "top_customers": lambda s, a, n: ov.top_customers(s, n),
    "product_pareto": lambda s, a, n: ov.product_pareto(s),
}
ALL_REPORTS: dict[str, Callable[..., DataFrame]] = {
    **OVERVIEW_REPORTS,
    "customer_report": lambda s, a, n: er.customer_report(s, a),
    "product_report": lambda s, a, n: er.product_report(s, a),
}


@contextmanager
def _pinned(star: SalesStar) -> Iterator[SalesStar]:
    """The star as it is now, with only the columns the reports read, for a ``with`` block."""
    with kept(star.sales.select(*FACT_REQUIRED), star.customers.select(*CUSTOMERS_REQUIRED),
              star.products.select(*PRODUCTS_REQUIRED)) as tables:
        yield SalesStar(*tables)


def _written(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "report_name string, row_count bigint")


def overview_analysis_job(star: SalesStar, out_root: str, as_of: dt.date | str,
                          n: int = 10) -> DataFrame:
    """Write the twelve overview reports as tables ``{out_root}/{report}``.

    The inputs are read once and kept for the run, so all twelve see the same state.
    A rerun replaces every table. Returns (report_name, row_count) per table.
    """
    counts = []
    with _pinned(star) as pinned:
        for name, build in OVERVIEW_REPORTS.items():
            table = replace_table(build(pinned, as_of, n), f"{out_root.rstrip('/')}/{name}")
            counts.append((name, table.count()))
    return _written(star.sales.sparkSession, counts)


def _day(spark: SparkSession, as_of: dt.date | str) -> dt.date:
    return spark.range(1).select(as_date(as_of).alias("d")).first()["d"]


def report_snapshot_job(report: DataFrame, path: str, as_of: dt.date | str) -> DataFrame:
    """Write a report as the ``snapshot_date=as_of`` partition of the table at ``path``.

    Writing an existing as_of replaces only that snapshot, also by a report without rows.
    Returns the snapshot's rows.
    """
    spark = report.sparkSession
    day = _day(spark, as_of)
    replace_partition(report, path, "snapshot_date", day)
    table = spark.read.parquet(path)
    return table.where(F.col("snapshot_date") == day).select("snapshot_date", *report.columns)


def customer_report_job(star: SalesStar, path: str, as_of: dt.date | str) -> DataFrame:
    """Publish the customer report for ``as_of`` as a dated snapshot."""
    return report_snapshot_job(er.customer_report(star, as_of), path, as_of)


def product_report_job(star: SalesStar, path: str, as_of: dt.date | str) -> DataFrame:
    """Publish the product report for ``as_of`` as a dated snapshot."""
    return report_snapshot_job(er.product_report(star, as_of), path, as_of)


def _fingerprint(star: SalesStar) -> str:
    """Row count and hash sum of each table: equal for equal rows in any order."""
    sums = []
    for table in (star.sales, star.customers, star.products):
        rows = F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))
        sums += table.agg(F.count(F.lit(1)), rows).first()
    return "/".join(map(str, sums))


def report_snapshot_refresh(star: SalesStar, out_root: str, as_of: dt.date | str, n: int = 10) -> DataFrame:
    """Write all fourteen reports under the snapshot ``as_of``, resuming an interrupted run.

    Each report is a table ``{out_root}/{report}`` partitioned by snapshot_date. Beside it,
    ``{out_root}/_inputs/{report}`` tells the inputs and ``n`` that a partition was made
    from: a report made from the same ones is kept as it is, and any other is written anew.
    ``{out_root}/_complete`` tells how many reports of as_of are there, which is what readers
    check before trusting a snapshot: 0 from before the first one is replaced until all
    fourteen exist. Snapshots of other dates are never touched.
    """
    spark = star.sales.sparkSession
    day = _day(spark, as_of)
    root = out_root.rstrip("/")
    with _pinned(star) as pinned:
        inputs = f"{_fingerprint(pinned)}/{n}"
        note = spark.createDataFrame([(day, inputs)], "snapshot_date date, inputs string").coalesce(1)
        made_from = {name: read_table(spark, partition_path(f"{root}/_inputs/{name}", "snapshot_date", day)) for name in ALL_REPORTS}
        outdated = [name for name, note_of in made_from.items() if note_of is None or note_of.first()["inputs"] != inputs]
        if outdated:
            _mark(spark, root, day, 0)
        for name, build in ALL_REPORTS.items():
            if name in outdated:
                replace_partition(build(pinned, as_of, n), f"{root}/{name}", "snapshot_date", day)
                write_partitions(note, f"{root}/_inputs/{name}", "snapshot_date")
    counts = []
    for name in ALL_REPORTS:
        table = spark.read.parquet(f"{root}/{name}").where(F.col("snapshot_date") == day)
        counts.append((name, table.count()))
    _mark(spark, root, day, len(counts))
    return _written(spark, counts)


def _mark(spark: SparkSession, root: str, day: dt.date, outputs: int) -> None:
    marker = spark.createDataFrame([(day, outputs)], "snapshot_date date, outputs int").coalesce(1)
    write_partitions(marker, f"{root}/_complete", "snapshot_date")


def snapshot_is_complete(spark: SparkSession, out_root: str, as_of: dt.date) -> bool:
    """Whether the fourteen-report snapshot for ``as_of`` finished."""
    marker = read_table(spark, partition_path(f"{out_root.rstrip('/')}/_complete", "snapshot_date", as_of))
    return marker is not None and marker.first()["outputs"] == len(ALL_REPORTS)


LOADED_SCHEMA = ("order_number string, customer_key bigint, product_key bigint, order_date date, "
                 "sales_amount decimal(18,2), quantity decimal(18,2), price decimal(18,2), loaded_at timestamp")
LOADED_COLUMNS = [c.split(" ")[0] for c in LOADED_SCHEMA.split(", ")]


def load_mark(spark: SparkSession, table_path: str):
    """The high-water mark of an incremental table: the latest committed ``until``,
    in microseconds since the epoch, or None before the first run."""
    table = read_table(spark, table_path)
    if table is None:
        return None
    return table.agg(F.max("load_until")).first()[0]


def incremental_sales_load(star: SalesStar, table_path: str, until: dt.datetime | str) -> DataFrame:
    """Append fact lines loaded after the stored mark and at most ``until``.

    Lines are converted as in ``star_schema_load`` and written as the partition
    ``load_until=until``, with one row of nulls that keeps the mark where no line is new.
    The mark is the greatest committed partition value, so the lines and the mark are
    committed together: a run that stops before its commit changes neither, and a run
    with an ``until`` up to the mark adds nothing. Returns the lines of the whole table.
    """
    spark = star.sales.sparkSession
    mark = load_mark(spark, table_path)
    # The mark is kept as microseconds since the epoch, a partition value that reads
    # back as a plain bigint whatever the session time zone.
    upper = spark.range(1).select(F.unix_micros(F.lit(until).cast("timestamp"))).first()[0]
    if mark is None or upper > mark:
        window = F.col("loaded_at") <= F.timestamp_micros(F.lit(upper))
        if mark is not None:
            window = window & (F.col("loaded_at") > F.timestamp_micros(F.lit(mark)))
        new = star.sales.where(window & F.col("order_date").isNotNull())
        types = dict(c.split(" ") for c in LOADED_SCHEMA.split(", "))
        lines = new.select(*[F.col(c).cast(t).alias(c) for c, t in types.items()])
        end = spark.range(1).select(*[F.lit(None).cast(t).alias(c) for c, t in types.items()])
        write_partitions(lines.union(end).withColumn("load_until", F.lit(upper).cast("bigint")), table_path, "load_until")
    return read_table(spark, table_path).where(F.col("order_date").isNotNull()).select(*LOADED_COLUMNS)


REPORT_CSV_SCHEMA = (
    "customer_key bigint, customer_number string, customer_name string, age bigint, age_group string, "
    "sales_decile bigint, customer_segment string, first_order_date date, last_order_date date, "
    "recency_in_months bigint, total_orders bigint, total_sales decimal(18,2), total_quantity decimal(18,2), "
    "total_products bigint, active_months bigint, avg_order_value decimal(18,2), avg_monthly_spend decimal(18,2)"
)


def report_csv_export(star: SalesStar, path: str, as_of: dt.date | str) -> DataFrame:
    """Export the customer report as CSV text with a header; return the text read back.

    Names keep their spaces: fields starting or ending with a space are quoted.
    """
    write_delimited(er.customer_report(star, as_of), path)
    return read_delimited(REPORT_CSV_SCHEMA, star.sales.sparkSession, path)
