"""Track the fetches a job has processed, so it can find new ones even when they arrive out of order."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, count, xxhash64

from ledeline.functions.times import is_on_days
from ledeline.sources.schemas import BIGINT, TIMESTAMP_NTZ, build_schema
from ledeline.sources.versioned import VersionedTable


@dataclass(frozen=True)
class UnprocessedFetches:
    """The ``fetches`` missing from a ledger, and the per-day counts and checksums (``tallies``) that include them."""

    fetches: DataFrame
    tallies: dict[str, list[int]]


class FetchLedger:
    """The processed fetch IDs of one page table, with a row count and checksum per fetch date.

    IDs are compared only for dates whose count or checksum has changed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, build_schema(fetch_id=BIGINT, fetched_at=TIMESTAMP_NTZ)
        )

    def arrivals(self, fetches: DataFrame) -> UnprocessedFetches | None:
        """Return the unprocessed rows of ``fetches``, or None if there are none."""
        by_day = fetches.groupBy(col("fetched_at").cast("date")).agg(
            count("*"), bit_xor(xxhash64("fetch_id"))
        )
        daily_stats = {str(day): stats for day, *stats in by_day.collect()}
        stored_stats = self._table.notes.get("tallies", {})
        changed_days = [
            date.fromisoformat(day)
            for day, stats in daily_stats.items()
            if stored_stats.get(day) != stats
        ]
        if not changed_days:
            return None
        on_changed_day = is_on_days("fetched_at", changed_days)
        processed = self._table.read().where(on_changed_day).hint("merge")
        return UnprocessedFetches(
            fetches.where(on_changed_day).join(processed, "fetch_id", "left_anti"),
            daily_stats,
        )

    def record(self, batch: UnprocessedFetches) -> None:
        """Mark the fetches in ``batch`` as processed."""
        self._table.write(batch.fetches, notes={"tallies": batch.tallies})
