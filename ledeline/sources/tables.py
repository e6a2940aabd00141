"""Helpers for reading input tables and writing results as plain Parquet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.folders import Folder
from ledeline.sources.schemas import TABLE_SCHEMAS, check_schema

PROFILE_FILE = "site.json"


def table_path(input_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``input_dir``."""
    return f"{str(input_dir).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Validate Parquet files against ``schema``, then read them with it.

    Without validation, Spark would fill a missing column with nulls and a job would silently return no results.
    """
    check_schema(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``schemas.TABLE_SCHEMAS`` from ``input_dir``."""
    return read_with_schema(spark, table_path(input_dir, name), TABLE_SCHEMAS[name])


def load_site_profile(spark: SparkSession, input_dir: str) -> SiteProfile:
    """Load the site profile from ``site.json`` in ``input_dir``, defaulting to the example site if it is absent."""
    folder = Folder(spark, input_dir)
    return (
        SiteProfile.from_json(folder.read_text(PROFILE_FILE))
        if folder.has(PROFILE_FILE)
        else EXAMPLE_SITE
    )


def write_result(df: DataFrame, path: str) -> DataFrame:
    """Write a job's result as Parquet and return the stored table.

    Overwrites a previous result with the same columns. Raises ``FileExistsError`` if ``path`` contains anything else.
    """
    spark = df.sparkSession
    folder = Folder(spark, path)
    data_files = [
        name for name in folder.matching("*") if name not in ("_SUCCESS", "_temporary")
    ]
    has_unexpected_files = folder.is_file() or not all(
        name.startswith("part-") for name in data_files
    )
    if has_unexpected_files or (
        data_files and spark.read.parquet(path).columns != df.columns
    ):
        raise FileExistsError(
            f"{path} holds something other than an earlier result of this job."
        )
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def distinct_days(df: DataFrame, column: str) -> list[date]:
    """Return the sorted distinct dates in a date or timestamp column. Collects at most one row per calendar day."""
    return sorted(
        day for (day,) in df.select(df[column].cast("date")).distinct().collect()
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins and unions with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)
