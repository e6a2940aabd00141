"""Link archive with support for appends, capture upserts, day-level overwrites and compaction."""

from __future__ import annotations

from collections.abc import Iterator
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    isnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from ledeline.functions.links import POSITION_KEY
from ledeline.functions.times import year_half
from ledeline.operators import reruns
from ledeline.operators.dealing import TASK, deal_by_day
from ledeline.operators.skew import BROADCAST_ROWS, join_summary, with_join_hint
from ledeline.sources.schemas import BIGINT, LINK_ROWS, TIMESTAMP_NTZ, build_schema
from ledeline.sources.tables import write_result
from ledeline.sources.versioned import DatedTable
from ledeline.workspace import materialize

# Identifies the rerun that produced a row; null for rows from the initial harvest.
_LINEAGE_SCHEMA = build_schema(run_id=BIGINT, harvested_at=TIMESTAMP_NTZ)
ARCHIVED_LINKS = build_schema(LINK_ROWS, _LINEAGE_SCHEMA)

_ROWS_PER_COMPACTED_FILE = 4_000_000

# A merge also compacts the affected days when their average row count per file is below this threshold.
_MIN_ROWS_PER_FILE = 5_000


class IncompleteRewriteError(RuntimeError):
    """Raised when an archive rewrite is missing rows. The rewrite is not committed."""


class LinkArchive:
    """Link rows partitioned by half-year and day. Each write is atomic and rewrites only the affected days,
    so an interrupted write leaves the archive unchanged and is safe to retry."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = DatedTable(spark, path, ARCHIVED_LINKS)

    def read(self, half: str | None = None) -> DataFrame:
        """Read the full archive, or a single half-year such as ``H2Y2010``."""
        return self.table.read(half and self.table.partitions_in(half))

    def append(self, links: DataFrame) -> None:
        """Append link rows without deduplicating them."""
        self.table.write(_with_null_origin(links))

    def append_distinct(self, links: DataFrame) -> None:
        """Deduplicate the incoming link rows and append them."""
        self.table.write(
            self.table.with_partitions(
                _with_null_origin(deal_by_day(links).distinct())
            ),
            is_dealt=True,
        )

    def _deal_out_distinct(self, df: DataFrame, file_counts: DataFrame) -> DataFrame:
        """Hash each day's rows into ``files`` buckets by position key, deduplicating in the same shuffle."""
        with_file_counts = self.table.with_partitions(df).join(
            broadcast(file_counts), self.table.partition_by
        )
        bucketed = with_file_counts.withColumn(
            "file", pmod(xxhash64(*POSITION_KEY), col("files"))
        ).drop("files")
        return bucketed.repartition(*self.table.partition_by, "file").distinct()

    def store_harvest(
        self, days: list[date], links: DataFrame, skipped: DataFrame
    ) -> None:
        """Upsert the harvested captures. Skipped captures are ignored.

        If a capture is listed on multiple index days, the rows from the earliest day are used.
        """
        first_days = links.groupBy("page_dt").agg(F.min("index_day").alias("index_day"))
        updates = join_summary(
            links, first_days, ["page_dt", "index_day"], "left_semi"
        ).select(*LINK_ROWS.names)
        self._replace_captures(
            deal_by_day(updates, sized_by=links).drop(TASK), self.table.days_of(links)
        )

    def _replace_captures(self, updates: DataFrame, days: list[date]) -> None:
        """Rewrite ``days``, upserting the captures in ``updates``, which must already be partitioned by day.

        Existing rows are already stored by day, so unchanged rows are copied without a shuffle. They are shuffled
        only to compact small files, or when a single day has too many captures to broadcast.
        """
        existing, updates = self.table.read_days(days), materialize(updates)
        captures = materialize(updates.select("page_dt").distinct())
        day_counts = dict.fromkeys(days, 0) | dict(
            captures.groupBy(col("page_dt").cast("date")).count().collect()
        )

        def merge_with_broadcast() -> Iterator[DataFrame]:
            for index, batch_days in enumerate(_group_days_for_broadcast(day_counts)):
                in_batch = self.table.is_on(batch_days)
                unchanged = existing.where(in_batch).join(
                    broadcast(captures.where(in_batch)), "page_dt", "left_anti"
                )
                yield (
                    unchanged.unionByName(updates, allowMissingColumns=True)
                    if index == 0
                    else unchanged
                )

        has_small_files = existing.count() < _MIN_ROWS_PER_FILE * len(
            existing.inputFiles()
        )
        needs_shuffle = (
            has_small_files or max(day_counts.values(), default=0) > BROADCAST_ROWS
        )
        batches = (
            [reruns.replace_captures(existing, updates)]
            if needs_shuffle
            else merge_with_broadcast()
        )
        merged = map(self.table.with_partitions, batches)
        self.table.write(
            merged, replacing=self.table.partitions_on(days), is_dealt=True
        )

    def _earlier_reruns(self, days: list[date]) -> DataFrame:
        return self.table.read_days(days).where(col("run_id").isNotNull())

    def merge_reruns(self, rerun_links: DataFrame) -> None:
        """Upsert the latest version of each re-harvested capture, replacing all of that capture's rows.

        Previously merged versions are included in the comparison, so late-arriving data never overwrites newer data.
        """
        captures = materialize(rerun_links.select("page_dt").distinct())
        days = self.table.days_of(captures)
        existing = self._earlier_reruns(days).join(
            with_join_hint(captures, "shuffle_hash"), "page_dt", "left_semi"
        )
        self._replace_captures(
            reruns.latest_versions(rerun_links.unionByName(existing)), days
        )

    def replace_days(
        self, rerun_links: DataFrame, harvest_runs: DataFrame, quarantine_path: str
    ) -> None:
        """Overwrite each re-harvested day with the rows from its most recently started run.

        Previously stored runs are included in the comparison, so batches can be applied in any order. Rows whose
        ``run_id`` is missing from ``harvest_runs`` are quarantined.
        """
        write_result(
            rerun_links.join(harvest_runs, "run_id", "left_anti"), quarantine_path
        )
        candidates = rerun_links.unionByName(
            self._earlier_reruns(self.table.days_of(rerun_links))
        )
        latest_rows = materialize(reruns.latest_run_per_day(candidates, harvest_runs))
        run_day_cols = ["run_id", col("page_dt").cast("date")]
        incoming_runs, latest_runs = (
            df.select(*run_day_cols).distinct() for df in (rerun_links, latest_rows)
        )
        days_to_replace = self.table.days_of(incoming_runs.intersect(latest_runs))
        self.table.replace_days(
            latest_rows.where(self.table.is_on(days_to_replace)), days_to_replace
        )

    def compact(self, half: str | None = None) -> DataFrame:
        """Compact and deduplicate the archive, or one half-year, and return statistics per half-year.

        The rewrite is committed only if every original row is present in the new files.
        """
        partitions = (
            self.table.partitions_in(half) if half else list(self.table.partitions)
        )
        original = self.table.read(partitions)
        with_file_ids = self.table.with_partitions(original).withColumn(
            "file", xxhash64(input_file_name())
        )
        stats = materialize(
            with_file_ids.groupBy(*self.table.partition_by).agg(
                count("*").alias("n_rows"),
                count_distinct("file").alias("files"),
                _target_file_count().alias("files_needed"),
            )
        )
        file_counts = stats.select(
            *self.table.partition_by, least("files", "files_needed").alias("files")
        )
        self.table.write(
            self._deal_out_distinct(original, file_counts),
            replacing=partitions,
            check=lambda compacted: _validate_rewrite(original, compacted),
            is_dealt=True,
        )
        totals_before = stats.groupBy("year_half").agg(
            F.sum("n_rows").alias("rows_before"), F.sum("files").alias("files_before")
        )
        return totals_before.join(
            _summarize_compaction(self.table.read(partitions)), "year_half"
        ).select(
            "year_half",
            "rows_before",
            "rows_after",
            "captures",
            "first_capture",
            "last_capture",
            "files_before",
            "files_after",
        )


def _with_null_origin(links: DataFrame) -> DataFrame:
    return links.withColumns(
        {field.name: lit(None).cast(field.dataType) for field in _LINEAGE_SCHEMA}
    )


def _group_days_for_broadcast(
    captures_per_day: dict[date, int],
) -> Iterator[list[date]]:
    """Split the days into batches whose captures fit the broadcast limit. Always yields at least one batch."""
    batch, batch_captures = [], 0
    for day, capture_count in captures_per_day.items():
        if batch_captures + capture_count > BROADCAST_ROWS:
            yield batch
            batch, batch_captures = [], 0
        batch.append(day)
        batch_captures += capture_count
    yield batch


def _target_file_count() -> Column:
    return ceil(count("*") / _ROWS_PER_COMPACTED_FILE)


def _validate_rewrite(old: DataFrame, new: DataFrame) -> None:
    """Raise unless every row in ``old`` has a row in ``new`` with the same position key and content hash."""
    digest = xxhash64(*old.columns, *[isnull(name) for name in old.columns]).alias(
        "digest"
    )
    tagged = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    if (
        not tagged.groupBy(*POSITION_KEY, digest)
        .agg(bool_or("is_new").alias("kept"))
        .where(~col("kept"))
        .isEmpty()
    ):
        raise IncompleteRewriteError(
            "The compacted files lack rows of the archive, which is unchanged."
        )


def _summarize_compaction(compacted: DataFrame) -> DataFrame:
    return (
        compacted.withColumn("file", xxhash64(input_file_name()))
        .groupBy("page_dt", "file")
        .count()
        .groupBy(year_half(col("page_dt")).alias("year_half"))
        .agg(
            F.sum("count").alias("rows_after"),
            count_distinct("file").alias("files_after"),
            count_distinct("page_dt").alias("captures"),
            F.min("page_dt").alias("first_capture"),
            F.max("page_dt").alias("last_capture"),
        )
    )
