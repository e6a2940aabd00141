"""Read and write link rows as plain Parquet or CSV files, partitioned by half-year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledeline.functions.times import year_half
from ledeline.sources.partitioned import PartitionedFolder
from ledeline.sources.schemas import LINK_ROWS, STRING, build_schema

STORED_LINKS = build_schema(build_schema(year_half=STRING), LINK_ROWS)


def with_year_half(links: DataFrame) -> DataFrame:
    """Add ``year_half``, derived from the capture timestamp, as the first column."""
    return links.select(
        year_half(col("page_dt")).alias("year_half"), *links.drop("year_half").columns
    )


def write_half_years(links: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write link rows unchanged, overwriting only the half-year partitions present in ``links``."""
    PartitionedFolder(
        links.sparkSession, path, STORED_LINKS, file_format
    ).replace_partitions(with_year_half(links))


def export_links(links: DataFrame, path: str, file_format: str = "csv") -> None:
    """Write link rows unchanged, fully overwriting any previous export."""
    PartitionedFolder(links.sparkSession, path, STORED_LINKS, file_format).replace_all(
        with_year_half(links)
    )


def read_link_files(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read link rows written by ``write_half_years`` or ``export_links``."""
    return PartitionedFolder(spark, path, STORED_LINKS, file_format).read()
