"""Streaming sales views: monthly trend, headline totals, category, country and top-product
totals, daily sales with late arrivals, and per-customer totals.

The fact arrives as Parquet files in a folder; each job reads it as a stream, keeps a
state table current after every micro-batch, and returns the final view computed from
that state. Dimension tables are fixed and joined to each batch (a stream-static join).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starlens.functions.calendar import month_end
from starlens.functions.money import MONEY, money, ratio_money
from starlens.operators.ranking import top_n
from starlens.sources.star import with_customers, with_products
from starlens.sources.tables import read_table
from starlens.streaming.incremental import new_distinct_pairs, read_state, run_to_end, update_state

FACT_SCHEMA = ("order_number string, product_key bigint, customer_key bigint, order_date date, "
               "ship_date date, due_date date, sales_amount decimal(18,4), quantity int, "
               "price decimal(18,4), loaded_at timestamp")


#: Micro-batches that a first run over a folder takes at most, however many files lie there.
MOST_BATCHES = 8


def read_sales_stream(spark: SparkSession, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """The fact as a stream of Parquet files, ``files_per_batch`` files per micro-batch.

    By default a batch takes an eighth of the files in the folder. A batch has a fixed cost and
    looks through the orders seen before it, so a number of batches that grew with the files
    would make a long backlog cost more than its size.
    """
    if files_per_batch is None:
        table = read_table(spark, folder, FACT_SCHEMA)
        files_per_batch = max(1, -(-len(table.inputFiles()) // MOST_BATCHES)) if table is not None else 1
    return spark.readStream.schema(FACT_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("order_date").isNotNull()).withColumns(
        {c: money(c) for c in ("sales_amount", "quantity", "price")})


def _paths(state_root: str) -> tuple[str, str, str]:
    # States of whole versions, as written before, lie directly in the root; a first run here reads the stream anew.
    root = f"{state_root.rstrip('/')}/merged"
    return f"{root}/state", f"{root}/seen", f"{root}/_checkpoint"


def _grouped_with_orders(spark: SparkSession, stream: DataFrame, state_root: str, keys: list[str],
                         sums: dict[str, str]) -> DataFrame:
    """Keep per-key sums and exact distinct order counts current; return the state."""
    state_path, seen_path, checkpoint = _paths(state_root)
    kinds = dict.fromkeys([*sums, "total_orders"], "sum")

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(*[F.sum(src).alias(dst) for dst, src in sums.items()])
        fresh = new_distinct_pairs(spark, seen_path, batch, keys, "order_number", batch_id)
        counts = fresh.groupBy(*keys).agg(F.count(F.lit(1)).alias("total_orders"))
        cond = [partial[k].eqNullSafe(counts[k]) for k in keys]
        partial = partial.join(counts, cond, "left").select(
            *[partial[k] for k in keys], *sums, F.coalesce("total_orders", F.lit(0)).alias("total_orders"))
        update_state(spark, state_path, partial, keys, kinds, batch_id)

    run_to_end(stream, handle, checkpoint)
    return _state(spark, state_path, keys, kinds, stream.groupBy(*keys).agg(*[F.sum(src).alias(dst) for dst, src in sums.items()], F.count(F.lit(1)).alias("total_orders")))


def _state(spark: SparkSession, path: str, keys: list[str], kinds: dict[str, str], shape: DataFrame) -> DataFrame:
    """The current state, without rows but with the columns of ``shape`` if no line has counted yet."""
    state = read_state(spark, path, keys, kinds)
    return state if state is not None else spark.createDataFrame([], shape.schema)


def streaming_monthly_sales_trend(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Monthly trend kept current as lines stream in; late lines update their month."""
    stream = _dated(read_sales_stream(spark, folder)).withColumn("month_end", month_end("order_date"))
    state = _grouped_with_orders(spark, stream, state_root, ["month_end"],
                                 {"total_sales": "sales_amount", "total_quantity": "quantity"})
    return state.select(
        "month_end", F.col("total_sales").cast(MONEY).alias("total_sales"),
        F.col("total_quantity").cast(MONEY).alias("total_quantity"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        ratio_money("total_sales", "total_orders").alias("avg_order_value"),
    ).orderBy("month_end")


def streaming_sales_by_country(spark: SparkSession, folder: str, customers: DataFrame,
                               state_root: str) -> DataFrame:
    """Country totals kept current as lines stream in, each enriched from the customer table."""
    lines = _dated(read_sales_stream(spark, folder))
    stream = with_customers(lines, customers, ["country"])
    state = _grouped_with_orders(spark, stream, state_root, ["country"],
                                 {"total_sales": "sales_amount", "total_units": "quantity"})
    return state.select(
        "country", F.col("total_sales").cast(MONEY).alias("total_sales"),
        F.col("total_units").cast(MONEY).alias("total_units"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
    ).orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("country"))


def _grouped(spark: SparkSession, stream: DataFrame, state_root: str, keys: list[str],
             measures: dict[str, tuple[str, object]]) -> DataFrame:
    """Keep per-key measures current; ``measures`` maps name -> (merge kind, batch expression)."""
    state_path, _, checkpoint = _paths(state_root)
    kinds = {name: kind for name, (kind, _) in measures.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        partial = batch.groupBy(*keys).agg(*[expr.alias(name) for name, (_, expr) in measures.items()])
        update_state(spark, state_path, partial, keys, kinds, batch_id)

    run_to_end(stream, handle, checkpoint)
    return _state(spark, state_path, keys, kinds, stream.groupBy(*keys).agg(*[expr.alias(name) for name, (_, expr) in measures.items()]))


def streaming_top_products(spark: SparkSession, folder: str, products: DataFrame, state_root: str,
                           n: int = 10) -> DataFrame:
    """Totals per (product_name, category) kept current; the top n read from the state."""
    stream = with_products(_dated(read_sales_stream(spark, folder)), products, ["product_name", "category"])
    state = _grouped(spark, stream, state_root, ["product_name", "category"], {
        "total_sales": ("sum", F.sum("sales_amount")),
        "total_units": ("sum", F.sum("quantity")),
    })
    totals = state.select("product_name", "category", F.col("total_sales").cast(MONEY).alias("total_sales"),
                          F.col("total_units").cast(MONEY).alias("total_units"))
    order = [F.desc_nulls_last("total_sales"), F.asc_nulls_first("product_name"), F.asc_nulls_first("category")]
    return top_n(totals, order, n)


def streaming_category_sales(spark: SparkSession, folder: str, products: DataFrame, state_root: str) -> DataFrame:
    """Line count and sales per category kept current, lines enriched from the product table."""
    stream = with_products(_dated(read_sales_stream(spark, folder)), products, ["category"])
    state = _grouped(spark, stream, state_root, ["category"], {
        "line_count": ("sum", F.count(F.lit(1))),
        "total_sales": ("sum", F.sum("sales_amount")),
    })
    return state.select("category", F.col("line_count").cast("bigint").alias("line_count"),
                        F.col("total_sales").cast(MONEY).alias("total_sales")) \
        .orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("category"))


def streaming_kpi_totals(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Running headline totals: dated lines, sales, quantity, undated lines, latest load time."""
    stream = read_sales_stream(spark, folder).withColumns({c: money(c) for c in ("sales_amount", "quantity")})
    dated = F.col("order_date").isNotNull()
    state = _grouped(spark, stream.withColumn("_one", F.lit(1)), state_root, ["_one"], {
        "line_count": ("sum", F.count(F.when(dated, 1))),
        "total_sales": ("sum", F.sum(F.when(dated, F.col("sales_amount")))),
        "total_quantity": ("sum", F.sum(F.when(dated, F.col("quantity")))),
        "undated_lines": ("sum", F.count(F.when(~dated, 1))),
        "last_loaded_at": ("max", F.max("loaded_at")),
    })
    return state.select(
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("total_sales").cast(MONEY).alias("total_sales"),
        F.col("total_quantity").cast(MONEY).alias("total_quantity"),
        F.col("undated_lines").cast("bigint").alias("undated_lines"),
        "last_loaded_at",
    )


def streaming_daily_sales(spark: SparkSession, folder: str, state_root: str, late_days: int = 30) -> DataFrame:
    """Daily sales by order date; late lines are counted and never dropped."""
    stream = _dated(read_sales_stream(spark, folder))
    # Start of the order day in UTC, in microseconds since the epoch.
    due = F.unix_date("order_date").cast("bigint") * 86_400_000_000
    late = F.unix_micros("loaded_at") > due + F.lit(late_days) * 86_400_000_000
    state = _grouped(spark, stream, state_root, ["order_date"], {
        "line_count": ("sum", F.count(F.lit(1))),
        "total_sales": ("sum", F.sum("sales_amount")),
        "late_lines": ("sum", F.count(F.when(late, 1))),
    })
    return state.select("order_date", F.col("line_count").cast("bigint").alias("line_count"),
                        F.col("total_sales").cast(MONEY).alias("total_sales"),
                        F.col("late_lines").cast("bigint").alias("late_lines")).orderBy("order_date")


def customer_totals_upsert(spark: SparkSession, folder: str, state_root: str) -> DataFrame:
    """Per-customer totals merged from each batch of newly loaded lines."""
    stream = _dated(read_sales_stream(spark, folder)).where(F.col("customer_key").isNotNull())
    state = _grouped(spark, stream, state_root, ["customer_key"], {
        "line_count": ("sum", F.count(F.lit(1))),
        "total_sales": ("sum", F.sum("sales_amount")),
        "total_quantity": ("sum", F.sum("quantity")),
        "first_order_date": ("min", F.min("order_date")),
        "last_order_date": ("max", F.max("order_date")),
        "last_loaded_at": ("max", F.max("loaded_at")),
    })
    return state.select(
        "customer_key", F.col("line_count").cast("bigint").alias("line_count"),
        F.col("total_sales").cast(MONEY).alias("total_sales"),
        F.col("total_quantity").cast(MONEY).alias("total_quantity"),
        "first_order_date", "last_order_date", "last_loaded_at",
    ).orderBy("customer_key")
