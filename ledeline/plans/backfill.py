"""Backfill and incremental harvest jobs: read index pages, parse the listed captures and write link rows."""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import date, datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledeline.functions.times import (
    date_range,
    is_on_days,
    half_of,
    timestamp_ntz_lit,
    year_half,
)
from ledeline.operators.harvest import harvest_captures
from ledeline.operators.layout import OK, link_rows
from ledeline.operators.manifest import (
    extract_listings,
    snapshot_manifest,
    apply_page_limit,
)
from ledeline.operators.skew import join_summary
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.folders import Journal
from ledeline.sources.ledger import FetchLedger
from ledeline.sources.partitioned import PartitionedFolder
from ledeline.sources.schemas import (
    DATE,
    INT,
    LINK_ROWS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledeline.sources.tables import distinct_days, read_table, load_site_profile
from ledeline.sources.versioned import VersionedTable
from ledeline.workspace import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

_INDEX_DAY = build_schema(year_half=STRING, index_day=DATE)
HARVESTED_LINKS = build_schema(_INDEX_DAY, LINK_ROWS)
SKIPPED_CAPTURES = build_schema(
    _INDEX_DAY, seq=INT, page_dt=TIMESTAMP_NTZ, snapshot_url=STRING, status=STRING
)
_LISTINGS = build_schema(index_day=DATE, snapshot_url=STRING)


class HarvestSink(Protocol):
    """Destination for harvest results, such as ``HarvestOutput`` or ``LinkArchive``."""

    def store_harvest(
        self, days: list[date], links: DataFrame, skipped: DataFrame
    ) -> None:
        """Write ``HARVESTED_LINKS`` and ``SKIPPED_CAPTURES`` rows for index days that may already be stored."""


class HarvestOutput:
    """Harvest output directory containing ``links``, ``skipped`` captures with their reasons, and ``progress``."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.path = path
        self.links = PartitionedFolder(
            spark, f"{path}/links", HARVESTED_LINKS, file_format, "index_day"
        )
        self.skipped = PartitionedFolder(
            spark, f"{path}/skipped", SKIPPED_CAPTURES, file_format, "index_day"
        )
        self.progress = Journal(spark, f"{path}/progress")

    def store_harvest(
        self, days: list[date], links: DataFrame, skipped: DataFrame
    ) -> None:
        """Overwrite the partitions for ``days``, leaving all other partitions unchanged."""
        self.links.replace_days(links, days)
        self.skipped.replace_days(skipped, days)

    @property
    def finished(self) -> dict[str, dict]:
        """Mapping of each completed half-year to its harvested ``scope`` and the ``attempt`` that wrote it."""
        return self.progress.current.get("finished", {})

    def note(self, **entries: object) -> None:
        """Merge ``entries`` into the progress journal."""
        self.progress.save(self.progress.current | entries)

    def mark_finished(self, half: str, scope: list, attempt: int) -> None:
        """Record that a half-year has been fully written."""
        self.note(finished=self.finished | {half: {"scope": scope, "attempt": attempt}})


@dataclass(frozen=True)
class Harvester:
    """Harvests one site from its fetched page tables. ``page_limit`` restricts each day to its first N listings."""

    index_pages: DataFrame
    snapshot_pages: DataFrame
    profile: SiteProfile = EXAMPLE_SITE
    page_limit: int | None = None

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        profile: SiteProfile | None = None,
        page_limit: int | None = None,
    ) -> Harvester:
        """Create a harvester from the page tables in ``folder``, loading the site profile if none is given."""
        pages = (
            read_table(spark, folder, name)
            for name in ("index_pages", "snapshot_pages")
        )
        return cls(*pages, profile or load_site_profile(spark, folder), page_limit)

    def captures(self, days: list[date]) -> DataFrame:
        """Parse only the captures listed on ``days`` and return the ``harvest_captures`` output."""
        index_pages = self.index_pages.where(is_on_days("index_day", days))
        manifest = apply_page_limit(
            snapshot_manifest(index_pages, self.profile), self.page_limit
        )
        return harvest_captures(manifest, self.snapshot_pages, self.profile)

    def day(self, day: date) -> DataFrame:
        """Return the link rows for one index day, with each capture's position in the index as ``seq``."""
        links = materialize(link_rows(self.captures([day]), "seq", "page_dt"))
        log.info(
            "%s: %d captures gave links",
            day,
            links.select("page_dt").distinct().count(),
        )
        return links

    def store_days(self, days: list[date], output: HarvestSink) -> None:
        """Harvest ``days`` in a single pass and write the results to ``output``."""
        if not days:
            return
        captures = materialize_as_parquet(
            self.captures(days).withColumn("year_half", year_half(col("index_day")))
        )
        skipped = captures.where(col("status") != OK).select(*SKIPPED_CAPTURES.names)
        output.store_harvest(
            days, link_rows(captures, "year_half", "index_day", "page_dt"), skipped
        )

    def backfill(self, start: date, end: date, output: HarvestSink) -> None:
        """Harvest and write the days from ``start`` (inclusive) to ``end`` (exclusive)."""
        self.store_days(date_range(start, end), output)

    def resume(
        self, start: date, end: date, output: HarvestOutput, halves_per_step: int = 4
    ) -> list[str]:
        """Backfill in batches, skipping half-years completed by earlier attempts, and return those harvested.

        A half-year is checkpointed only after it is written, so partial output from an interrupted attempt is replaced.
        Each batch scans all URLs but reads only its own page bodies; smaller batches lose less work on failure.
        """
        half_days: dict[str, list[date]] = {}
        for day in date_range(start, end):
            half_days.setdefault(half_of(day), []).append(day)
        scopes = {
            half: [str(days[0]), str(days[-1]), max(self.page_limit or 0, 0)]
            for half, days in half_days.items()
        }
        pending = [
            half
            for half in half_days
            if output.finished.get(half, {}).get("scope") != scopes[half]
        ]
        if not pending:
            return []
        attempt = output.progress.current.get("attempts", 0) + 1
        output.note(
            attempts=attempt,
            finished={
                half: entry
                for half, entry in output.finished.items()
                if half not in pending
            },
        )
        for offset in range(0, len(pending), halves_per_step):
            batch = pending[offset : offset + halves_per_step]
            self.store_days([day for half in batch for day in half_days[half]], output)
            for half in batch:
                output.mark_finished(half, scopes[half], attempt)
        return pending

    def as_of(self, cutoff: datetime) -> Harvester:
        """Return a harvester restricted to pages fetched before ``cutoff``."""
        in_range = col("fetched_at") < timestamp_ntz_lit(cutoff)
        return replace(
            self,
            index_pages=self.index_pages.where(in_range),
            snapshot_pages=self.snapshot_pages.where(in_range),
        )

    def catch_up(self, output: HarvestOutput) -> list[date]:
        """Incrementally re-harvest the days affected by new fetches and return them. The first run covers all days.

        A day is affected by a new index page or a new body for a URL it lists. Any unprocessed fetch counts as new,
        regardless of its timestamp. Fetches are checkpointed last, so an interrupted run is safe to retry.
        """
        spark = self.index_pages.sparkSession
        state_path = f"{output.path}/caught-up"
        listings = VersionedTable(spark, f"{state_path}/listings", _LISTINGS)
        index_ledger, body_ledger = (
            FetchLedger(spark, f"{state_path}/{name}") for name in ("sheets", "bodies")
        )
        has_body = col("html").isNotNull()
        new_index_pages = index_ledger.arrivals(self.index_pages.drop("html"))
        new_bodies = body_ledger.arrivals(
            self.snapshot_pages.withColumn("has_body", has_body).drop("html")
        )

        index_days = (
            distinct_days(new_index_pages.fetches, "index_day")
            if new_index_pages
            else []
        )
        days = set(index_days)
        if new_bodies and listings.partitions:
            urls = (
                new_bodies.fetches.where("has_body")
                .select(col("url").alias("snapshot_url"))
                .distinct()
            )
            days.update(
                distinct_days(
                    join_summary(listings.read(), urls, "snapshot_url", "left_semi"),
                    "index_day",
                )
            )
        self.store_days(sorted(days), output)

        if new_index_pages:
            listings.write(
                extract_listings(
                    self.index_pages.where(is_on_days("index_day", index_days)),
                    self.profile,
                )
            )
            index_ledger.record(new_index_pages)
        if new_bodies:
            body_ledger.record(new_bodies)
        return sorted(days)
