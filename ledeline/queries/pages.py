"""Queries on individual fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2

from ledeline.functions.times import capture_time
from ledeline.operators import anchors, layout
from ledeline.plans import pages
from ledeline.reports import coverage
from ledeline.sources.tables import read_table, load_site_profile
from ledeline.workspace import scratch_path


def _read_snapshot_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_pages")


def extract_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Extract all anchors from each fetched page, in document order."""
    return anchors.extract_anchors(
        _read_snapshot_pages(spark, folder), load_site_profile(spark, folder)
    )


def page_status(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each fetched page for link extraction and return its status or rejection reason."""
    return pages.check_pages(
        _read_snapshot_pages(spark, folder),
        scratch_path(spark, "quarantine"),
        load_site_profile(spark, folder),
    )


def snapshots_to_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract link rows from each valid page, with top and splash flags."""
    return pages.extract_links(
        _read_snapshot_pages(spark, folder),
        scratch_path(spark, "quarantine"),
        load_site_profile(spark, folder),
    )


def splash_links(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the splash (main headline) links from each page."""
    return layout.splash_links(
        _read_snapshot_pages(spark, folder), load_site_profile(spark, folder)
    )


def top_links_early(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the top links of early-layout pages, located between the last ad and the logo."""
    top_links = layout.top_links(
        _read_snapshot_pages(spark, folder),
        layout.EARLY,
        load_site_profile(spark, folder),
    )
    return top_links.select("fetch_id", "pos", "href", "text", "stop_pos", "logo_pos")


def top_links_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the top links of recent-layout pages, located inside the headline container."""
    top_links = layout.top_links(
        _read_snapshot_pages(spark, folder),
        layout.RECENT,
        load_site_profile(spark, folder),
    )
    return top_links.select("fetch_id", "pos", "page_dt", "href", "text")


def layout_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report by month whether page markup matches the layout expected for its capture time."""
    return coverage.layout_drift(
        _read_snapshot_pages(spark, folder), load_site_profile(spark, folder)
    )


def unlinked_splash_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Return splash headlines that have no link."""
    return coverage.unlinked_splash_headlines(
        _read_snapshot_pages(spark, folder), load_site_profile(spark, folder)
    )


def page_store_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Export captures to a directory tree, import it into a table, and return metadata for each stored page."""
    tree_path = scratch_path(spark, "page-tree")
    profile = load_site_profile(spark, folder)
    pages.export_page_tree(_read_snapshot_pages(spark, folder), tree_path, profile)
    return pages.import_page_tree(
        spark, tree_path, scratch_path(spark, "page-store")
    ).select(
        "url",
        capture_time(col("url"), profile).alias("page_dt"),
        length("html").cast("bigint").alias("n_bytes"),
        sha2("html", 256).alias("sha256"),
        layout.has_content(col("html"), profile).alias("has_content"),
    )
