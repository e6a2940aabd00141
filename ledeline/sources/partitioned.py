"""Plain Parquet or CSV datasets partitioned by half-year, readable by any tool."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from ledeline.functions.times import half_of
from ledeline.sources.folders import Folder
from ledeline.sources.tables import empty_dataframe

FILE_FORMATS = ("parquet", "csv")

# Standard CSV with quotes escaped by doubling. Setting lineSep stops Spark from rewriting line endings inside values.
_CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Multiline CSV is not splittable on read, so cap each file at a size that one task can handle.
_CSV_ROWS_PER_FILE = 2_000_000


def partition_name(columns: Sequence[str], values: Iterable[object]) -> str:
    """Return a partition's relative path, such as ``year_half=H1Y2010``."""
    return "/".join(
        f"{column}={value}" for column, value in zip(columns, values, strict=True)
    )


def partitions_on(days: Collection[date], partition_by: Sequence[str]) -> set[str]:
    """Return the partition names for ``days`` in a table partitioned by half-year and day."""
    return {partition_name(partition_by, (half_of(day), day)) for day in days}


def rebalance_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to avoid small files. Spark splits partitions too large for one task."""
    return df.hint("rebalance", *partition_by)


class PartitionedFolder:
    """A dataset stored in ``year_half=...`` partition directories.

    Args:
        schema: The stored columns, including ``year_half``.
        day_column: A date column to subpartition by, so that ``replace_days`` rewrites only the given days.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        file_format: str = "parquet",
        day_column: str | None = None,
    ):
        if file_format not in FILE_FORMATS:
            raise ValueError(
                f"The format must be one of {FILE_FORMATS}, not {file_format!r}."
            )
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = schema
        self._format = file_format
        self._partition_by = ["year_half", day_column] if day_column else ["year_half"]
        if day_column and self._folder.count("year_half=*/part-*"):
            raise FileExistsError(f"{path} is not divided by day.")

    def _stored_partitions(self) -> set[str]:
        return set(
            self._folder.matching(
                partition_name(self._partition_by, "*" * len(self._partition_by))
            )
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = df.write.format(self._format).mode("overwrite")
        if self._format == "csv":
            return writer.options(**_CSV_DIALECT, maxRecordsPerFile=_CSV_ROWS_PER_FILE)
        return writer

    def _empty(self, partition: str) -> None:
        empty_df = empty_dataframe(self._spark, self._schema).drop(*self._partition_by)
        self._writer(empty_df).save(f"{self._folder.path}/{partition}")

    def read(self) -> DataFrame:
        """Read all rows with the declared schema. Filters on half-year or day use partition pruning."""
        if not self._folder.matching("year_half=*"):
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.format(self._format).schema(self._schema)
        if self._format == "csv":
            # An unquoted empty field is null and a quoted one is ''. Spark only distinguishes them
            # when nullValue is set to a string that never occurs in the data.
            reader = reader.options(
                **_CSV_DIALECT, multiLine="true", nullValue=uuid.uuid4().hex
            )
        return reader.load(self._folder.path).select(*self._schema.names)

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``, using dynamic partition overwrite."""
        writer = self._writer(
            rebalance_for_write(df.select(*self._schema.names), self._partition_by)
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *self._partition_by
        ).save(self._folder.path)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the entire dataset with ``df``."""
        self._replace(df, self._stored_partitions())

    def replace_days(self, df: DataFrame, days: list[date]) -> None:
        """Overwrite ``days`` with ``df``, truncating those that receive no rows. Other days are unchanged."""
        self._replace(
            df, self._stored_partitions() & partitions_on(days, self._partition_by)
        )

    def _replace(self, df: DataFrame, stale_partitions: set[str]) -> None:
        """Write ``df`` and truncate any ``stale_partitions`` that receive no rows, as dynamic overwrite skips them."""
        partition_values = (
            df.select(*self._partition_by).distinct().collect()
            if stale_partitions
            else []
        )
        self.replace_partitions(df)
        for partition in stale_partitions - {
            partition_name(self._partition_by, values) for values in partition_values
        }:
            self._empty(partition)
