"""Validate and migrate legacy link rows, which have string timestamps, a row number and no positions."""

from __future__ import annotations

import functools
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, floor, lit, when

from ledeline.functions.times import parse_time, utc_clock
from ledeline.operators.copies import count_duplicates
from ledeline.operators.ordering import with_range_blocks, running_totals
from ledeline.operators.skew import join_summary, repeat_rows
from ledeline.sources.schemas import (
    INDEX_COLUMN,
    LINK_CONTENT,
    LINK_ROWS,
    TIMESTAMP_NTZ,
    check_schema,
    build_schema,
)

_ROWS_PER_BLOCK = 4096
_TIME_PARSERS = {"string": parse_time, "timestamp": utc_clock}


def with_parsed_times(rows: DataFrame, source: str = "The link table") -> DataFrame:
    """Convert a string or timestamp ``page_dt`` to ``TIMESTAMP_NTZ`` and check the five required link columns."""
    parser = _TIME_PARSERS.get(dict(rows.dtypes).get("page_dt"))
    parsed = rows.withColumn("page_dt", parser(col("page_dt"))) if parser else rows
    check_schema(
        parsed.schema, build_schema(LINK_CONTENT, page_dt=TIMESTAMP_NTZ), source
    )
    return parsed


def validate_legacy_rows(legacy_rows: DataFrame) -> DataFrame:
    """Parse timestamps and add ``reject_reason``, null for valid rows. ``stored_page_dt`` keeps the raw timestamp."""
    raw_page_dt = col("page_dt") if "page_dt" in legacy_rows.columns else lit(None)
    parsed = with_parsed_times(
        legacy_rows.withColumn("stored_page_dt", raw_page_dt.cast("string")),
        "The legacy link table",
    )
    reject_reason = (
        when(col("page_dt").isNull(), "bad_time")
        .when(coalesce("url", lit("")) == "", "no_url")
        .when(col("is_top").isNull() | col("is_splash").isNull(), "no_flag")
    )
    return parsed.withColumn("reject_reason", reject_reason)


def with_positions(rows: DataFrame) -> DataFrame:
    """Assign a zero-based ``pos`` within each capture, ordered by the legacy row number (if present), then by content.

    Duplicates are collapsed into one weighted row for numbering and then expanded. ``page_dt`` must not be null.
    """
    order_by = [
        name for name in (INDEX_COLUMN, *LINK_CONTENT.names) if name in rows.columns
    ]
    deduplicated = count_duplicates(rows.select("page_dt", *order_by))
    if INDEX_COLUMN in order_by:
        block_id = floor(col(INDEX_COLUMN) / _ROWS_PER_BLOCK)
    else:
        deduplicated = with_range_blocks(deduplicated, ["page_dt", *order_by], "block")
        block_id = col("block")
    with_totals = running_totals(
        deduplicated, ["page_dt"], block_id, order_by, {"rows_so_far": col("copies")}
    )
    pos = col("rows_so_far") - col("copies") + col("copy")
    return (
        repeat_rows(with_totals, "copies", "copy")
        .withColumn("pos", pos.cast("int"))
        .select(*LINK_ROWS.names)
    )


def to_current_schema(validated: DataFrame) -> DataFrame:
    """Convert validated legacy rows to the current link schema, keeping ``reject_reason``.

    Null headlines become empty strings, and only valid rows are assigned a ``pos``.
    """
    filled = validated.fillna({"hed": ""})
    is_valid = col("reject_reason").isNull()
    rejected = filled.where(~is_valid).select(
        "page_dt", *LINK_CONTENT.names, "reject_reason"
    )
    return with_positions(filled.where(is_valid)).unionByName(
        rejected, allowMissingColumns=True
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union named link batches of any schema version, without deduplicating.

    Columns are matched by name, and missing optional columns are filled with null. ``in_other_batch`` flags captures
    that appear in more than one batch.
    """
    defaults = {"run_id": lit(None).cast("bigint"), "pos": lit(None).cast("int")}
    aligned = [
        with_parsed_times(rows, f"The batch {name!r}")
        .withColumns(
            {
                column: default
                for column, default in defaults.items()
                if column not in rows.columns
            }
        )
        .select(lit(name).alias("batch"), "run_id", *LINK_ROWS.names)
        for name, rows in batches.items()
    ]
    links = functools.reduce(DataFrame.unionByName, aligned)
    batch_counts = (
        links.select("page_dt", "batch").distinct().groupBy("page_dt").count()
    )
    shared_captures = batch_counts.where(col("count") > 1)
    in_other_batch = col("count").isNotNull().alias("in_other_batch")
    return join_summary(links, shared_captures, "page_dt", "left").select(
        *links.columns, in_other_batch
    )
