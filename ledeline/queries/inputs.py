"""Shared query inputs: the link table at each processing stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledeline.models.features import count_links
from ledeline.operators.enrich import clean_links
from ledeline.plans.archive import LinkArchive
from ledeline.sources.tables import read_table
from ledeline.workspace import scratch_path


def read_raw_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw harvested link rows."""
    return read_table(spark, folder, "raw_links")


def read_clean_links(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the link rows."""
    return clean_links(read_raw_links(spark, folder))


def read_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct cleaned links with their appearance counts."""
    return count_links(read_clean_links(spark, folder))


def create_initial_archive(spark: SparkSession, folder: str) -> str:
    """Write the deduplicated raw links to a new ``LinkArchive`` and return its path."""
    path = scratch_path(spark, "archive")
    LinkArchive(spark, path).append_distinct(read_raw_links(spark, folder))
    return path
