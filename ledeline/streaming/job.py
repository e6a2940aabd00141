"""Shared streaming job logic: startup, checkpoint recovery and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.versioned import DatedTable, VersionedTable


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch with idempotent writes. Each write commits the batch ID with the data and is skipped on replay."""

    rows: DataFrame
    number: int

    def is_new_to(self, table: VersionedTable) -> bool:
        """Return True if this batch has not yet been committed to ``table``."""
        return table.notes.get("batch", -1) < self.number

    def append(self, table: VersionedTable, df: DataFrame) -> None:
        """Append ``df`` to ``table`` and compact any partitions that have reached the append limit."""
        if not self.is_new_to(table):
            return
        if partitions_to_compact := table.crowded_partitions():
            existing_df = table.read(partitions_to_compact)
            df = existing_df.unionByName(df.select(*existing_df.columns))
        table.write(df, replacing=partitions_to_compact, notes={"batch": self.number})

    def replace_days(
        self, table: DatedTable, df: DataFrame, days: Collection[date], **notes: object
    ) -> None:
        """Drop the table's existing data for ``days`` and append ``df``."""
        if self.is_new_to(table):
            table.replace_days(df, days, notes={"batch": self.number, **notes})


@dataclass
class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under ``path`` and resumes from them on restart.

    ``inputs`` lists the tables that the job consumes as streams.
    """

    inputs = ("raw_links",)

    spark: SparkSession
    path: str
    profile: SiteProfile = EXAMPLE_SITE

    def dated_table(
        self, name: str, schema: StructType, time_column: str = "page_dt"
    ) -> DatedTable:
        """Open the latest version of one of the job's tables."""
        return DatedTable(self.spark, f"{self.path}/{name}", schema, time_column)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run on the inputs before ``foreachBatch``."""
        [stream] = streams
        return stream

    @abstractmethod
    def apply(self, batch: MicroBatch) -> None:
        """Update the tables with one batch of ``prepare``'s output. Must tolerate a failure between any two writes."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start with trigger interval ``every``, such as ``"1 minute"``. If omitted, process available input and stop."""
        writer = self.prepare(*streams).writeStream.foreachBatch(
            lambda df, batch_id: self.apply(MicroBatch(df, batch_id))
        )
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        return writer.start(checkpointLocation=f"{self.path}/checkpoint")

    def run(self, *streams: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(*streams).awaitTermination()
        return self.read()
