"""Queries that write, merge and validate link tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from ledeline.functions.times import (
    half_year_index,
    half_year_start,
    timestamp_ntz_lit,
    year_half,
)
from ledeline.operators import legacy, reruns
from ledeline.plans import intake
from ledeline.plans.archive import LinkArchive
from ledeline.plans.catalog import LinkCatalog
from ledeline.queries.inputs import create_initial_archive, read_raw_links
from ledeline.sources.link_files import export_links, read_link_files, write_half_years
from ledeline.sources.tables import read_table, load_site_profile, table_path
from ledeline.workspace import scratch_path


def write_links_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Write links as Parquet partitioned by half-year, overwrite only the latest partition, and read all rows back."""
    links = read_raw_links(spark, folder)
    path = scratch_path(spark, "links")
    write_half_years(links, path)
    if latest_start := links.select(
        half_year_start(half_year_index(F.max("page_dt")))
    ).first()[0]:
        write_half_years(
            links.where(col("page_dt") >= timestamp_ntz_lit(latest_start)), path
        )
    return read_link_files(spark, path)


def write_links_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the links as CSV by half-year, and read them back."""
    path = scratch_path(spark, "links")
    export_links(read_raw_links(spark, folder), path, "csv")
    return read_link_files(spark, path, "csv")


def import_legacy_links(spark: SparkSession, folder: str) -> DataFrame:
    """Import legacy link files into the current schema, with a rejection reason for each invalid row."""
    legacy_links = spark.read.parquet(table_path(folder, "legacy_links"))
    return intake.import_legacy_links(
        legacy_links, scratch_path(spark, "links"), scratch_path(spark, "quarantine")
    )


def union_link_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Union the raw, legacy and rerun link tables."""
    return legacy.union_batches(
        {
            batch: read_table(spark, folder, f"{batch}_links")
            for batch in ("raw", "legacy", "rerun")
        }
    )


def merge_rerun_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert re-harvested captures into the archive and return the updated table."""
    archive = LinkArchive(spark, create_initial_archive(spark, folder))
    archive.merge_reruns(read_table(spark, folder, "rerun_links"))
    return archive.read().drop("harvested_at")


def replace_rerun_days(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite re-harvested days in the archive and return each day's run ID, capture count and link counts."""
    archive = LinkArchive(spark, create_initial_archive(spark, folder))
    rerun_links, harvest_runs = (
        read_table(spark, folder, name) for name in ("rerun_links", "harvest_runs")
    )
    archive.replace_days(rerun_links, harvest_runs, scratch_path(spark, "quarantine"))
    by_day = archive.read().groupBy(col("page_dt").cast("date").alias("page_day"))
    return by_day.agg(
        year_half(F.min("page_dt")).alias("year_half"),
        F.max("run_id").alias("run_id"),
        count_distinct("page_dt").alias("captures"),
        count("*").alias("n_links"),
        count_if("is_top").alias("top_links"),
        count_if("is_splash").alias("splash_links"),
    )


def rerun_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Report what merging the re-harvested captures would add, remove or change."""
    return reruns.diff_captures(
        read_raw_links(spark, folder),
        reruns.latest_versions(read_table(spark, folder, "rerun_links")),
    )


def update_link_catalog(
    spark: SparkSession,
    folder: str,
    start: date = date(2010, 7, 1),
    end: date = date(2011, 1, 1),
) -> DataFrame:
    """Load the catalog with links before and after a period, then backfill that period twice to exercise idempotency."""
    links = read_raw_links(spark, folder)
    catalog = LinkCatalog(spark, scratch_path(spark, "catalog"))
    for period in [(date.min, start), (end, date.max), (start, end), (start, end)]:
        catalog.load(links, *period)
    return catalog.read()


def validate_link_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each half-year of links against the harvest's data quality rules."""
    return intake.validate_links(
        read_raw_links(spark, folder),
        scratch_path(spark, "failures"),
        load_site_profile(spark, folder),
    )
