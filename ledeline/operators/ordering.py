"""Window calculations that scale to groups of any size.

A plain window sends a whole group to one task, and here a single group may contain every capture. These
operators sort rows within small blocks and propagate values across blocks using one summary row per block.
The join with those summaries shares its shuffle with the window, so nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from ledeline.workspace import materialize_as_parquet


def with_time_ordinals(
    df: DataFrame, keys: Sequence[str] = (), carry: Sequence[str] = ()
) -> DataFrame:
    """Number each key's rows chronologically. Requires one row per key and ``page_dt``, and non-null keys.

    Adds a one-based ``ordinal``, the key's ``last_ordinal``, and the structs ``previous`` and ``next`` with the
    adjacent row's ``page_dt`` and ``carry`` columns, or null if there is no such row. Each block is one day, so a task
    sorts at most one day of a key's rows, or one summary row per calendar day. ``df`` is read twice.
    """
    dated = df.withColumns(
        {"_day": col("page_dt").cast("date"), "_row": struct("page_dt", *carry)}
    )
    # Spark would otherwise infer this filter on only one side of the join, preventing reuse of their last shuffle.
    dated = dated.where(col("page_dt").isNotNull() & col("_day").isNotNull())
    key_window = Window.partitionBy(*keys)
    cross_day_window = key_window.orderBy("_day")
    daily_summaries = (
        dated.groupBy(*keys, "_day")
        .agg(
            count("*").alias("_size"),
            F.min("_row").alias("_first"),
            F.max("_row").alias("_last"),
        )
        .select(
            *keys,
            "_day",
            (F.sum("_size").over(cross_day_window) - col("_size")).alias("_offset"),
            F.sum("_size").over(key_window).alias("last_ordinal"),
            lag("_last").over(cross_day_window).alias("_day_before"),
            lead("_first").over(cross_day_window).alias("_day_after"),
        )
    )
    intraday_window = Window.partitionBy(*keys, "_day").orderBy("page_dt")
    return dated.join(daily_summaries.hint("merge"), [*keys, "_day"]).select(
        *df.columns,
        (col("_offset") + row_number().over(intraday_window)).alias("ordinal"),
        "last_ordinal",
        coalesce(lag("_row").over(intraday_window), "_day_before").alias("previous"),
        coalesce(lead("_row").over(intraday_window), "_day_after").alias("next"),
    )


def with_range_blocks(
    df: DataFrame, order_by: Sequence[str], block_col: str
) -> DataFrame:
    """Range-partition on ``order_by`` and add the partition id as ``block_col``.

    Block ids are non-decreasing in that order, and each block holds about one task's worth of rows. The result is
    materialized because Spark resamples the range boundaries on every evaluation.
    """
    return materialize_as_parquet(
        df.repartitionByRange(*order_by).withColumn(block_col, spark_partition_id())
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    block_id: Column,
    order_by: Sequence[str],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add a cumulative sum per key, including the current row, for each entry in ``totals``.

    ``block_id`` must be non-decreasing along ``order_by``, and neither it nor a key may be null. ``df`` is read twice.
    """
    with_blocks = df.withColumn("_block", block_id)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(*[F.sum(value).alias(f"_{name}") for name, value in totals.items()])
        .withColumns(
            {
                f"_{name}": coalesce(
                    F.sum(f"_{name}").over(prior_blocks_window), lit(0)
                )
                for name in totals
            }
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return with_blocks.join(offsets.hint("merge"), [*keys, "_block"]).select(
        *df.columns,
        *[
            (col(f"_{name}") + F.sum(value).over(running_window)).alias(name)
            for name, value in totals.items()
        ],
    )


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a one-based row number in ``rank_col``.

    For ``n`` up to 1000, Spark limits each input partition to ``n`` rows per group before the shuffle.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col(rank_col) <= n)
