"""Queries that harvest link rows from index pages and captures."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ledeline.functions.times import is_on_days
from ledeline.operators import calendar, manifest
from ledeline.plans import pages, process
from ledeline.plans.backfill import Harvester, HarvestOutput
from ledeline.reports import coverage
from ledeline.sources.tables import read_table, load_site_profile
from ledeline.workspace import materialize, scratch_path

# Default end date (exclusive) for queries over the full archive.
END = date(2018, 1, 1)


def _read_page_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, "index_pages"), read_table(
        spark, folder, "snapshot_pages"
    )


def _create_scratch_output(
    spark: SparkSession, file_format: str = "parquet"
) -> HarvestOutput:
    return HarvestOutput(spark, scratch_path(spark, "harvest"), file_format)


def archive_backfill(
    spark: SparkSession, folder: str, end: date = END, file_format: str = "parquet"
) -> DataFrame:
    """Backfill the full archive into files partitioned by half-year and day, and read them back."""
    harvester = Harvester.from_folder(spark, folder)
    output = _create_scratch_output(spark, file_format)
    harvester.backfill(harvester.profile.first_day, end, output)
    return output.links.read()


def archive_backfill_csv(
    spark: SparkSession, folder: str, end: date = END
) -> DataFrame:
    """Backfill the full archive as CSV, for consumers without Parquet support, and read it back."""
    return archive_backfill(spark, folder, end, "csv")


def archive_catch_up(
    spark: SparkSession, folder: str, since: datetime = datetime(2018, 3, 8)
) -> DataFrame:
    """Harvest fetches before ``since``, load the rest incrementally, and return daily link counts before and after."""
    harvester = Harvester.from_folder(spark, folder)
    output = _create_scratch_output(spark)

    def count_daily_links(count_col: str) -> DataFrame:
        return output.links.read().groupBy("index_day").agg(count("*").alias(count_col))

    harvester.as_of(since).catch_up(output)
    before = materialize(count_daily_links("links_before"))
    is_affected = is_on_days("index_day", harvester.catch_up(output))
    days = (
        harvester.index_pages.select("index_day")
        .distinct()
        .withColumn("touched", is_affected)
    )
    return (
        days.join(before, "index_day", "left")
        .join(count_daily_links("links_after"), "index_day", "left")
        .fillna(0)
    )


def harvest_day(
    spark: SparkSession,
    folder: str,
    day: date = date(2009, 10, 17),
    page_limit: int | None = None,
) -> DataFrame:
    """Return all links for one index day."""
    return Harvester.from_folder(spark, folder, page_limit=page_limit).day(day)


def harvest_requested_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise the days, captures and links of each harvest request by half-year."""
    runs = read_table(spark, folder, "harvest_runs")
    return coverage.requested_runs(
        runs, *_read_page_tables(spark, folder), load_site_profile(spark, folder)
    )


def pages_to_link_types(spark: SparkSession, folder: str, end: date = END) -> DataFrame:
    """Harvest the full archive, then clean and label the harvested links."""
    harvester = Harvester.from_folder(spark, folder)
    output = _create_scratch_output(spark)
    start = harvester.profile.first_day
    return process.pages_to_link_types(
        harvester, start, end, output, scratch_path(spark, "labelled")
    )


def day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each harvest request into one row per day, with its index URL and half-year."""
    return calendar.day_calendar(
        read_table(spark, folder, "harvest_runs"), load_site_profile(spark, folder)
    )


def snapshot_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the captures listed on the index pages, in listing order within each day."""
    return manifest.snapshot_manifest(
        read_table(spark, folder, "index_pages"), load_site_profile(spark, folder)
    )


def first_n_snapshots(
    spark: SparkSession, folder: str, page_limit: int | None = 10
) -> DataFrame:
    """Return the first ``page_limit`` captures listed on each day, as selected for a trial harvest."""
    return manifest.plan_limited_harvest(snapshot_manifest(spark, folder), page_limit)


def attach_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Join listed captures to stored page bodies, keeping unmatched rows from both sides."""
    return coverage.attach_snapshots(
        *_read_page_tables(spark, folder), load_site_profile(spark, folder)
    )


def harvest_coverage(spark: SparkSession, folder: str, end: date = END) -> DataFrame:
    """Count how many of each day's listed captures were fetched and parsed."""
    profile = load_site_profile(spark, folder)
    return coverage.harvest_coverage(
        *_read_page_tables(spark, folder), profile.first_day, end, profile
    )


def refetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the listed captures that still have no usable page body."""
    return pages.plan_refetches(
        *_read_page_tables(spark, folder),
        scratch_path(spark, "work-list"),
        load_site_profile(spark, folder),
    )
