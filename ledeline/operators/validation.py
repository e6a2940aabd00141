"""Validate harvested link rows against the invariants that the harvest guarantees."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    when,
)

from ledeline.functions.times import year_half
from ledeline.operators.copies import count_duplicates
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.schemas import LINK_ROWS, check_schema

ROW_CHECKS = ("no_url", "no_hed", "both_roles", "too_early")


def check_rows(links: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Return one row per link position with its ``copies`` count and a flag for each of ``ROW_CHECKS``.

    For failing rows, the ``failure`` struct holds the full row and its ``failed_checks``. Raises on a schema mismatch.
    """
    check_schema(links.schema, LINK_ROWS, "The link table")
    checks = {
        "extra_copies": col("copies") > 1,
        "no_url": coalesce("url", lit("")) == "",
        "no_hed": col("hed").isNull(),
        "both_roles": col("is_top") & col("is_splash"),
        "too_early": col("page_dt").cast("date") < profile.first_day,
    }
    failed_checks = array_compact(
        array(*[when(col(name), name) for name in checks])
    ).alias("failed_checks")
    failure = when(greatest(*checks), struct(*LINK_ROWS.names, "copies", failed_checks))
    check_results = count_duplicates(links.select(*LINK_ROWS.names)).withColumns(checks)
    return check_results.select(
        "page_dt", "is_splash", "copies", *ROW_CHECKS, failure.alias("failure")
    )


def failing_rows(check_results: DataFrame) -> DataFrame:
    """Return the rows that failed at least one check."""
    return check_results.dropna(subset="failure").select("failure.*")


def summarise_checks(
    check_results: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Count check failures per half-year.

    Captures with too few links or no splash link are counted as warnings and do not affect ``passed``.
    """
    capture_stats = check_results.groupBy("page_dt").agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("places"),
        bool_or("is_splash").alias("has_splash"),
        *[count_if(name).alias(name) for name in ROW_CHECKS],
    )
    half_year_stats = capture_stats.groupBy(
        year_half(col("page_dt")).alias("year_half")
    ).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(col("n_rows") - col("places")).alias("extra_copies"),
        *[F.sum(name).alias(name) for name in ROW_CHECKS],
        count("*").alias("captures"),
        count_if(col("places") < profile.min_anchors).alias("thin_captures"),
        count_if(~col("has_splash")).alias("splashless_captures"),
    )
    return half_year_stats.withColumn(
        "passed", greatest("extra_copies", *ROW_CHECKS) == 0
    )
