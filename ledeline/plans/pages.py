"""Jobs that process fetched captures. Index pages, where needed, are used only for their listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, length

from ledeline.functions.times import capture_time
from ledeline.operators.harvest import latest_bodies
from ledeline.operators.layout import (
    OK,
    validate_pages,
    link_rows,
    page_links,
    with_capture_time,
)
from ledeline.reports.coverage import refetch_queue
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.page_tree import load_page_tree, save_page_tree
from ledeline.sources.tables import write_result
from ledeline.workspace import materialize, materialize_as_parquet


def check_pages(
    snapshot_pages: DataFrame, quarantine_path: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return the layout, status and anchor count of every fetch, and quarantine the rejected fetches."""
    validated = validate_pages(with_capture_time(snapshot_pages, profile), profile)
    statuses = materialize(
        validated.select(
            "fetch_id",
            "page_dt",
            "layout",
            "status",
            array_size("anchors").alias("n_anchors"),
        )
    )
    write_result(statuses.where(col("status") != OK), quarantine_path)
    return statuses


def extract_links(
    snapshot_pages: DataFrame, quarantine_path: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Extract link rows from valid fetches and quarantine the rest with their status, parsing each page once."""
    pages = materialize_as_parquet(
        page_links(with_capture_time(snapshot_pages, profile), profile)
    )
    rejected = pages.where(col("status") != OK).select("fetch_id", "page_dt", "status")
    write_result(rejected, quarantine_path)
    return link_rows(pages, "fetch_id", "page_dt")


def plan_refetches(
    index_pages: DataFrame,
    snapshot_pages: DataFrame,
    work_list_path: str,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Return the ``refetch_queue`` and write the URLs with retries remaining to the crawler's work list."""
    queue = materialize(refetch_queue(index_pages, snapshot_pages, profile))
    write_result(queue.where(~col("exhausted")).drop("exhausted"), work_list_path)
    return queue


def export_page_tree(
    snapshot_pages: DataFrame, tree_path: str, profile: SiteProfile = EXAMPLE_SITE
) -> int:
    """Write the latest non-empty body for each valid capture URL to its own file and return the file count."""
    valid_pages = snapshot_pages.where(
        (length("html") > 0) & capture_time(col("url"), profile).isNotNull()
    )
    return save_page_tree(latest_bodies(valid_pages), tree_path)


def import_page_tree(spark: SparkSession, tree_path: str, table_path: str) -> DataFrame:
    """Load a directory tree of saved pages into a Parquet table. ``url`` is unique, as each URL maps to one path."""
    return write_result(load_page_tree(spark, tree_path).hint("rebalance"), table_path)
