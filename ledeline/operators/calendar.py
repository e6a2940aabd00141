"""Expand harvest requests into the dates they cover."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from ledeline.functions.times import (
    half_year_index,
    half_year_label,
    half_year_start,
    format_date,
    year_half,
)
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile


def index_days(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Return one ``index_day`` row per day from ``start`` (inclusive) to ``end`` (exclusive)."""
    offsets = spark.range(max((end - start).days, 0))
    return offsets.select(
        date_add(lit(start), col("id").cast("int")).alias("index_day")
    )


def index_url(day: Column, profile: SiteProfile) -> Column:
    """Build the URL of the archive's index page for ``day``."""
    path = format_date(day, profile.index_path_format)
    return concat(lit(profile.archive_prefix), path, lit(f"/{profile.index_page_name}"))


def split_runs_into_batches(
    harvest_runs: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Split each request into one batch per half-year, from ``first_day`` to ``last_day`` inclusive.

    A null start date defaults to the archive's first day, and a null end date to the request date (exclusive).
    Empty and reversed ranges produce no batches.
    """
    date_ranges = harvest_runs.withColumns(
        {
            "first_day": coalesce("start_date", lit(profile.first_day)),
            "last_day": date_sub(
                coalesce("end_date", col("started_at").cast("date")), 1
            ),
        }
    )
    first_day = col("first_day")
    last_day = col("last_day")
    half = col("half")
    return (
        date_ranges.where(first_day <= last_day)
        .withColumn(
            "half",
            explode(sequence(half_year_index(first_day), half_year_index(last_day))),
        )
        .select(
            "run_id",
            "page_limit",
            half_year_label(half).alias("year_half"),
            greatest(first_day, half_year_start(half)).alias("first_day"),
            least(last_day, date_sub(half_year_start(half + 1), 1)).alias("last_day"),
        )
    )


def day_calendar(
    harvest_runs: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return one row per request and day, with its index URL, half-year and an end-of-batch flag."""
    day = col("index_day")
    days = split_runs_into_batches(harvest_runs, profile).withColumn(
        "index_day", explode(sequence("first_day", "last_day"))
    )
    return days.select(
        "run_id",
        "index_day",
        index_url(day, profile).alias("index_url"),
        "year_half",
        year_half(date_add(day, 1)).alias("next_year_half"),
        (day == col("last_day")).alias("closes_batch"),
    )
