"""Joins and row expansions that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from ledeline.workspace import materialize

# Maximum row count for broadcasting a table of narrow, fixed-width columns (tens of megabytes).
BROADCAST_ROWS = 500_000
_ROW_BYTES = 64

# A key outside the n most frequent cannot account for more than 1/n of the rows.
HOT_KEYS = 20_000


def choose_join_hint(distinct_keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a join hint function for tables with a few values per key, sized from a single column of distinct keys:
    ``broadcast`` if the estimate is small enough, otherwise ``rebalance`` as in ``join_summary``.
    """
    estimated_bytes = (
        distinct_keys.agg(
            F.sum(octet_length(distinct_keys[0].cast("string")) + _ROW_BYTES)
        ).first()[0]
        or 0
    )
    return (
        broadcast
        if estimated_bytes <= BROADCAST_ROWS * _ROW_BYTES
        else lambda df: df.hint("rebalance")
    )


def with_join_hint(df: DataFrame, fallback_hint: str = "merge") -> DataFrame:
    """Count a materialized table of fixed-width columns and add a broadcast hint if it is small enough.

    Larger tables get ``fallback_hint``, which selects the shuffle join strategy.
    """
    return broadcast(df) if df.count() <= BROADCAST_ROWS else df.hint(fallback_hint)


def join_summary(
    df: DataFrame, summary: DataFrame, join_keys: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing Spark to split skewed partitions.

    Skew join optimization applies only when both sides come directly from the join's own shuffle. An aggregate on the
    same keys would reuse its existing partitioning, so the summary, which is the smaller side, is rebalanced.
    """
    return df.join(summary.hint("rebalance"), join_keys, how)


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    join_key: str,
    weight: str,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Left-join ``facts`` to a dimension of fixed-width columns whose ``weight`` column counts each key's fact rows.

    A dimension with at most ``max_broadcast_rows`` rows is broadcast. Otherwise only the hot keys are broadcast, so
    their fact rows are never shuffled, and the remaining low-frequency keys use a sort-merge join.
    """
    dimension = materialize(dimension)
    if dimension.count() <= max_broadcast_rows:
        return facts.join(broadcast(dimension), join_key, "left")
    hot_keys = broadcast(
        materialize(
            dimension.orderBy(desc(weight), join_key).limit(
                min(HOT_KEYS, max_broadcast_rows)
            )
        )
    )
    non_skewed = facts.join(hot_keys, join_key, "left_anti").join(
        dimension.hint("merge"), join_key, "left"
    )
    return facts.join(hot_keys, join_key).unionByName(non_skewed)


def join_in_tiles(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], tile_rows: int = 256
) -> DataFrame:
    """Perform a salted many-to-many inner join that spreads skewed keys across tasks.

    A skewed key's left rows are salted into buckets of about ``tile_rows`` rows, and its right rows are replicated to
    every bucket. Most keys need no replication. The two sides must not share column names other than ``join_keys``.
    """
    join_keys = list(join_keys)
    skewed_keys = (
        left.groupBy(*join_keys)
        .agg(ceil(count("*") / tile_rows).alias("_tiles"))
        .where(col("_tiles") > 1)
    )
    num_salts = coalesce("_tiles", lit(1))
    salted = join_summary(left, skewed_keys, join_keys, "left").withColumn(
        "_tile", pmod(xxhash64(*left.columns), num_salts)
    )
    replicated = join_summary(right, skewed_keys, join_keys, "left").withColumn(
        "_tile", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        salted.drop("_tiles")
        .hint("merge")
        .join(replicated.drop("_tiles"), [*join_keys, "_tile"])
        .drop("_tile")
    )


def repeat_rows(
    df: DataFrame, count_col: str, index_col: str, chunk_rows: int = 10_000
) -> DataFrame:
    """Repeat each row ``count_col`` times, with a zero-based copy index in ``index_col``.

    Large expansions are split into chunks of ``chunk_rows`` rows and distributed across tasks.
    """
    last_index = col(count_col) - 1
    chunks = df.withColumn(
        "_from", explode(sequence(lit(0), last_index, lit(chunk_rows)))
    )
    copy_indices = sequence("_from", least(col("_from") + chunk_rows - 1, last_index))
    return (
        chunks.repartition(*chunks.columns)
        .withColumn(index_col, explode(copy_indices))
        .drop("_from")
    )
