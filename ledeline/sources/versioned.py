"""Parquet tables with atomic, crash-safe updates.

Spark's overwrite deletes the old files before the new ones are committed, which is fine for recomputable output
but not for a table that is its own input. Here each write goes to a new directory, and a journal entry then commits
the list of directories that make up the table. Replaced directories are retained, so active readers are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledeline.functions.times import is_on_days, year_half
from ledeline.sources.folders import Folder, Journal
from ledeline.sources.partitioned import partitions_on, rebalance_for_write
from ledeline.sources.tables import distinct_days, empty_dataframe

MAX_APPENDS = 24


class VersionedTable:
    """A partitioned Parquet table with atomic commits. Supports one writer at a time.

    ``partition_by`` lists the partition columns, which are not part of ``schema``. It is optional for existing tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        self._spark = spark
        self._schema = schema
        self._data = Folder(spark, f"{path}/data")
        self._journal = Journal(spark, f"{path}/journal")
        self.partition_by: list[str] = self._journal.current.get(
            "partition_by", list(partition_by)
        )
        if partition_by and self.partition_by != list(partition_by):
            raise FileExistsError(
                f"{path} is divided by {self.partition_by}, not by {partition_by}."
            )

    @property
    def notes(self) -> dict[str, Any]:
        """Metadata committed with the data, such as the ID of the last batch applied."""
        return self._journal.current.get("notes", {})

    @property
    def partitions(self) -> dict[str, list[str]]:
        """Mapping from each partition name, such as ``year_half=H1Y2010``, to its data directories."""
        return self._journal.current.get("partitions", {})

    def crowded_partitions(self) -> set[str]:
        """Return the partitions that have reached ``MAX_APPENDS`` and should be compacted by the next write."""
        return {
            name
            for name, folders in self.partitions.items()
            if len(folders) >= MAX_APPENDS
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the given partitions, or all by default. Later writes do not affect the result."""
        names = self.partitions if partitions is None else partitions
        return self._read_folders(
            [folder for name in names for folder in self.partitions.get(name, [])]
        )

    def write(
        self,
        rows: DataFrame | Iterable[DataFrame],
        replacing: Collection[str] = (),
        notes: dict[str, Any] | None = None,
        check: Callable[[DataFrame], None] | None = None,
        is_dealt: bool = False,
    ) -> None:
        """Atomically append ``rows``, drop the existing data of the partitions in ``replacing`` and save ``notes``.

        ``check`` validates the written rows before the commit; if it raises, the table is unchanged.
        Rows are rebalanced into well-sized files, unless ``is_dealt`` indicates that the caller repartitioned them.
        If ``rows`` holds several DataFrames, they are written sequentially and committed together.
        """
        staged_folders = []
        for df in [rows] if isinstance(rows, DataFrame) else rows:
            write_dir = f"write=w{uuid.uuid4().hex}"
            output_df = self._arranged(df, is_dealt)
            output_df.write.partitionBy(*self.partition_by).parquet(
                f"{self._data.path}/{write_dir}"
            )
            staged_folders += self._folders_of(write_dir)
        if check:
            check(self._read_folders(staged_folders))
        partitions = {
            name: list(folders)
            for name, folders in self.partitions.items()
            if name not in replacing
        }
        for folder in staged_folders:
            partitions.setdefault(folder.partition("/")[2], []).append(folder)
        self._journal.save(
            {
                "partition_by": self.partition_by,
                "partitions": partitions,
                "notes": self.notes | (notes or {}),
            }
        )

    def unused_folders(self) -> list[str]:
        """Return the paths of replaced or uncommitted data, which are safe to delete while no job uses the table."""
        referenced = {
            folder for folders in self.partitions.values() for folder in folders
        }
        return [
            f"{self._data.path}/{folder}"
            for folder in self._folders_of("write=*")
            if folder not in referenced
        ]

    def _arranged(self, rows: DataFrame, is_dealt: bool) -> DataFrame:
        output_df = rows.select(*self._schema.names, *self.partition_by)
        return (
            output_df if is_dealt else rebalance_for_write(output_df, self.partition_by)
        )

    def _folders_of(self, write_dir: str) -> list[str]:
        return self._data.matching(
            "/".join([write_dir, *(f"{column}=*" for column in self.partition_by)])
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self._spark, self._schema)
        reader = self._spark.read.schema(self._schema).option(
            "basePath", self._data.path
        )
        return reader.parquet(
            *(f"{self._data.path}/{folder}" for folder in folders)
        ).select(*self._schema.names)


class DatedTable(VersionedTable):
    """A versioned table partitioned by the half-year and day of its ``time`` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time: str = "page_dt"
    ):
        super().__init__(spark, path, schema, ["year_half", "day"])
        self._time = time
        self._day = col(time).cast("date")

    def days_of(self, rows: DataFrame) -> list[date]:
        """Return the sorted distinct partition dates of ``rows``."""
        return distinct_days(rows, self._time)

    def partitions_on(self, days: Collection[date]) -> set[str]:
        """Return the partition names for ``days``, whether or not the partitions exist."""
        return partitions_on(days, self.partition_by)

    def partitions_in(self, half_year: str) -> set[str]:
        """Return the names of the existing partitions in a half-year."""
        return {
            name
            for name in self.partitions
            if name.partition("/")[0] == f"year_half={half_year}"
        }

    def is_on(self, days: Collection[date]) -> Column:
        """Return a predicate matching rows that fall on one of ``days``."""
        return is_on_days(self._time, days)

    def stored_days(self) -> list[date]:
        """Return the sorted dates that have data."""
        return sorted(
            date.fromisoformat(name.rpartition("=")[2]) for name in self.partitions
        )

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the partitions for ``days``."""
        return self.read(self.partitions_on(days))

    def replace_days(
        self,
        rows: DataFrame,
        days: Collection[date],
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Atomically drop the existing data for ``days`` and append ``rows``. No other day is rewritten."""
        self.write(rows, replacing=self.partitions_on(days), notes=notes)

    def with_partitions(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns listed in ``partition_by``."""
        return rows.withColumns({"year_half": year_half(self._day), "day": self._day})

    def _arranged(self, rows: DataFrame, is_dealt: bool) -> DataFrame:
        """Also sort by time within partitions, so that adjacent rows are similar and compress well."""
        partitioned_df = super()._arranged(
            rows if is_dealt else self.with_partitions(rows), is_dealt
        )
        return partitioned_df.sortWithinPartitions(*self.partition_by, self._time)
