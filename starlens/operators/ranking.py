"""Global ranking, running totals and equal-count tiles without a single-task window.

A window with an ORDER BY and no PARTITION BY runs in one task. Here the rows are
range-partitioned on the full ordering, each range becomes a bucket, and the buckets
are materialized with a reliable checkpoint so that later passes see the same buckets
(range bounds are sampled, so two evaluations could otherwise draw them differently).
A small table with one row per (bucket, group) cell holds row counts and sums; windows
over it give every cell its offsets, and adding them to a window partitioned by bucket
yields the row number and running sum within each group. The ordering must be total
(unique over the rows) for the results to be reproducible.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starlens.sources.checkpoints import materialize

_BUCKET = "_rank_bucket"


def rank_globally(df: DataFrame, order: list[Column], *, partition_by: Sequence[str] = (),
                  rank_col: str = "rank", running: str | None = None,
                  running_col: str = "running_total", total_col: str | None = None,
                  count_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Add a 1-based ``rank_col`` following ``order`` within each ``partition_by`` group.

    With ``running``, also add ``running_col``: the sum of that column (NULL as 0) over
    this row and all earlier rows of its group. ``total_col`` adds the group's sum of
    ``running`` (NULL when all values are NULL), ``count_col`` its number of rows.
    A group holding most rows is still spread over many tasks.
    """
    spark = df.sparkSession
    if buckets is None:
        buckets = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    groups = list(partition_by)
    full_order = [F.asc_nulls_first(g) for g in groups] + list(order)
    staged = materialize(
        df.repartitionByRange(buckets, *full_order).withColumn(_BUCKET, F.spark_partition_id())
    )

    measure = F.coalesce(F.col(running), F.lit(0)) if running else F.lit(0)
    cells = staged.groupBy(_BUCKET, *groups).agg(
        F.count(F.lit(1)).alias("_rk_rows"),
        F.sum(measure).alias("_rk_sum"),
        (F.sum(F.col(running)) if running else F.lit(None)).alias("_rk_nonnull_sum"),
    )
    before = Window.partitionBy(*groups).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    cells = cells.select(
        _BUCKET,
        *[F.col(g).alias(f"_rk_cell_{i}") for i, g in enumerate(groups)],
        F.coalesce(F.sum("_rk_rows").over(before), F.lit(0)).alias("_rk_row_offset"),
        F.coalesce(F.sum("_rk_sum").over(before), F.lit(0)).alias("_rk_sum_offset"),
        F.sum("_rk_rows").over(whole).alias("_rk_n"),
        F.sum("_rk_nonnull_sum").over(whole).alias("_rk_total"),
    )
    if not groups:
        # At most one cell per bucket: a bounded table, safe to broadcast.
        cells = F.broadcast(cells)
    cond = [staged[_BUCKET] == cells[_BUCKET]] + [
        staged[g].eqNullSafe(cells[f"_rk_cell_{i}"]) for i, g in enumerate(groups)]
    joined = staged.join(cells, cond).drop(cells[_BUCKET])

    within = Window.partitionBy(_BUCKET, *groups).orderBy(*order)
    out = joined.withColumn(rank_col, (F.row_number().over(within) + F.col("_rk_row_offset")).cast("bigint"))
    if running:
        cumulative = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        out = out.withColumn(running_col, F.sum(measure).over(cumulative) + F.col("_rk_sum_offset"))
    if total_col:
        out = out.withColumn(total_col, F.col("_rk_total"))
    if count_col:
        out = out.withColumn(count_col, F.col("_rk_n").cast("bigint"))
    helper = [_BUCKET, "_rk_row_offset", "_rk_sum_offset", "_rk_n", "_rk_total"] + [f"_rk_cell_{i}" for i in range(len(groups))]
    return out.drop(*helper)


def ntile_from_rank(rank: Column, n: Column, k: int) -> Column:
    """The ``ntile(k)`` tile of 1-based ``rank`` among ``n`` rows, larger tiles first.

    With q = n div k and m = n mod k, the first m tiles hold q + 1 rows, the rest q.
    """
    q = F.floor(n / k)
    m = n - q * k
    head = m * (q + 1)
    return F.when(rank <= head, F.floor((rank - 1) / (q + 1)) + 1).otherwise(
        m + F.floor(F.try_divide(rank - 1 - head, q)) + 1
    ).cast("bigint")


def add_ntile(df: DataFrame, order: list[Column], k: int, tile_col: str,
              partition_by: Sequence[str] = ()) -> DataFrame:
    """Add ``tile_col``, the equal-count tile (1..k) of each row under ``order``."""
    ranked = rank_globally(df, order, partition_by=partition_by, rank_col="_tile_rank",
                           count_col="_tile_n")
    return ranked.withColumn(tile_col, ntile_from_rank(F.col("_tile_rank"), F.col("_tile_n"), k)) \
        .drop("_tile_rank", "_tile_n")


#: Ranges in each doubling of a value. More of them leave fewer rows to rank and more counts to add up.
RANGES_PER_DOUBLING = 64


def _range_of(value: str) -> Column:
    """The narrow range that ``value`` lies in, numbered in descending order of values with NULL last."""
    x = F.col(value).cast("double")
    return F.coalesce(-F.floor(F.signum(x) * F.log2(F.abs(x) + 1) * RANGES_PER_DOUBLING), F.lit(2**31))


def _place(value: str, ties: Sequence[str]) -> Column:
    """Compares as rows do in descending order of ``value``, NULLs last, and then by ``ties``, NULLs first."""
    return F.struct(F.col(value).isNull().alias("_null"), (-F.col(value)).alias("_value"), *ties)


def tile_ends(df: DataFrame, value: str, ties: Sequence[str], k: int, day: str) -> DataFrame:
    """Per ``day``, the places ``_ends`` of the last rows of its first k - 1 equal-count tiles.

    Tiles follow ``value`` (descending, NULLs last) and then ``ties`` (NULLs first), as
    ``add_ntile`` gives them. Rows are only counted, by narrow ranges of values; just the
    ranges that a tile ends in are ranked. ``df`` is read twice, so it should be cheap
    to work out; days must be few enough to send k - 1 rows of each to every task.
    """
    ranged = df.select(day, value, *ties, _range_of(value).alias("_range"))
    counts = ranged.groupBy(day, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    of_day = Window.partitionBy(day)
    counts = counts.withColumns({"_n": F.sum("_rows").over(of_day), "_upto": F.sum("_rows").over(of_day.orderBy("_range"))})
    before, q = F.col("_upto") - F.col("_rows"), F.floor(F.col("_n") / k)
    last = F.array(*[q * t + F.least(F.lit(t), F.col("_n") - q * k) - before for t in range(1, k)])
    here = F.filter(last, lambda rank: (rank > 0) & (rank <= F.col("_rows")))
    wanted = materialize(counts.select(F.col(day).alias("_day"), F.col("_range").alias("_in"), here.alias("_wanted")).where(F.size("_wanted") > 0))
    near = ranged.join(F.broadcast(wanted), F.col(day).eqNullSafe(F.col("_day")) & (F.col("_range") == F.col("_in"))).drop("_day", "_in")
    near = materialize(near)  # ranking reads its rows twice, and these few take a pass over all of df
    order = [F.desc_nulls_last(value), *(F.asc_nulls_first(c) for c in ties)]
    ranked = rank_globally(near, order, partition_by=[day, "_range"], rank_col="_rank").where(F.array_contains("_wanted", F.col("_rank")))
    return materialize(ranked.groupBy(F.col(day).alias("_day")).agg(F.collect_list(_place(value, ties)).alias("_ends")))


def tile_by_ends(df: DataFrame, ends: DataFrame, value: str, ties: Sequence[str], k: int, day: str, tile_col: str) -> DataFrame:
    """Add ``tile_col`` by comparing each row with the ``tile_ends`` of its day; no row moves."""
    own = _place(value, ties)
    past = [F.coalesce((F.get("_ends", F.lit(i)) < own).cast("bigint"), F.lit(0)) for i in range(k - 1)]
    joined = df.join(F.broadcast(ends), F.col(day).eqNullSafe(F.col("_day")), "left")
    return joined.withColumn(tile_col, sum(past, F.lit(1).cast("bigint"))).drop("_day", "_ends")


def top_n(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first n rows under ``order``; Spark keeps a per-task top-n, not a full sort."""
    return df.orderBy(*order).limit(n)


def top_n_per_group(df: DataFrame, groups: list[str], order: list[Column], n: int,
                    rank_col: str = "group_rank") -> DataFrame:
    """The first n rows of each group under ``order``, numbered from 1 in ``rank_col``.

    The ``row_number() <= n`` filter lets Spark cut each group to n rows in every task
    before the shuffle, so a group holding most of the rows never reaches one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("bigint")).where(F.col(rank_col) <= n)
