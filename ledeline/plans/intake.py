"""Ingestion jobs that import legacy link files and validate harvested link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledeline.operators import validation
from ledeline.operators.legacy import to_current_schema, validate_legacy_rows
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.link_files import write_half_years
from ledeline.sources.tables import write_result
from ledeline.workspace import materialize, materialize_as_parquet


def import_legacy_links(
    legacy_links: DataFrame, links_path: str, quarantine_path: str
) -> DataFrame:
    """Migrate legacy rows to the current schema and write them by half-year. Invalid rows are quarantined as is.

    Returns every row in the current schema with its ``reject_reason``; rejected rows have no ``pos``.
    """
    validated = validate_legacy_rows(legacy_links)
    is_rejected = col("reject_reason").isNotNull()
    original = validated.withColumn("page_dt", col("stored_page_dt")).drop(
        "stored_page_dt"
    )
    write_result(original.where(is_rejected), quarantine_path)

    migrated = materialize_as_parquet(to_current_schema(validated))
    write_half_years(migrated.where(~is_rejected), links_path)
    return migrated


def validate_links(
    links: DataFrame, failures_path: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Store the rows that break the harvest's rules, and report for each half-year whether it passed."""
    validated = materialize(validation.check_rows(links, profile))
    write_result(validation.failing_rows(validated), failures_path)
    return validation.summarise_checks(validated, profile)
