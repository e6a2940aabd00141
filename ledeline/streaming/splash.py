"""Change log of the lead story, corrected as late rows arrive."""

from __future__ import annotations

import itertools
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from ledeline.functions.links import LINK_KEY
from ledeline.functions.times import seconds_between
from ledeline.operators.enrich import clean_links
from ledeline.operators.ordering import with_time_ordinals
from ledeline.sources.schemas import BIGINT, INT, STRING, TIMESTAMP_NTZ, build_schema
from ledeline.sources.versioned import DatedTable
from ledeline.streaming.job import MicroBatch, StreamJob
from ledeline.workspace import materialize

SPLASH_LOG = build_schema(
    page_dt=TIMESTAMP_NTZ,
    url=STRING,
    hed=STRING,
    previous_url=STRING,
    held_seconds=BIGINT,
)

_LEADS = build_schema(page_dt=TIMESTAMP_NTZ, pos=INT, url=STRING, hed=STRING)


def _first_splash_per_capture(splash_df: DataFrame) -> DataFrame:
    """Return the splash row with the lowest position for each capture."""
    return (
        splash_df.groupBy("page_dt")
        .agg(F.min(struct("pos", *LINK_KEY)).alias("lead"))
        .select("page_dt", "lead.*")
    )


def _build_change_log(leads_df: DataFrame) -> DataFrame:
    """Return leads that change the URL or are known changes (``settled``), with the previous URL and its duration."""
    lagged_df = with_time_ordinals(leads_df, carry=["url"])
    changes_df = lagged_df.where(
        col("settled") | ~col("url").eqNullSafe(col("previous.url"))
    )
    held_seconds = seconds_between(col("previous.page_dt"), col("page_dt"))
    log_df = with_time_ordinals(
        materialize(changes_df.select("page_dt", *LINK_KEY)), carry=["url"]
    )
    return log_df.withColumns(
        {"previous_url": col("previous.url"), "held_seconds": held_seconds}
    )


def _find_adjacent_days(
    days: set[date], available_days: Iterable[date], reverse: bool = False
) -> set[date]:
    """Return the nearest of ``available_days`` after each run of ``days``, or before it if ``reverse`` is set."""
    sorted_days = sorted(days.union(available_days), reverse=reverse)
    return {
        next_day for day, next_day in itertools.pairwise(sorted_days) if day in days
    } - days


class SplashChanges(StreamJob):
    """Log each capture whose lead URL differs from that of the previous lead.

    New leads can only affect which captures count as changes on their own day and the next day with leads, and in turn
    the predecessor of the next change. A batch rewrites only those days, and also reads the logged day before each.
    """

    def _log(self) -> DatedTable:
        return self.dated_table("log", SPLASH_LOG)

    def prepare(self, links_df: DataFrame) -> DataFrame:
        return clean_links(links_df.where("is_splash")).select(*_LEADS.names)

    def apply(self, batch: MicroBatch) -> None:
        log_table = self._log()
        leads_table = self.dated_table("leads", _LEADS)
        batch_days = set(leads_table.days_of(batch.rows))
        if not batch_days or not batch.is_new_to(log_table):
            return
        batch.append(leads_table, _first_splash_per_capture(batch.rows))
        recompute_days = batch_days | _find_adjacent_days(
            batch_days, leads_table.stored_days()
        )
        next_days, previous_days = (
            _find_adjacent_days(recompute_days, log_table.stored_days(), reverse)
            for reverse in (False, True)
        )
        known_changes_df = log_table.read_days(previous_days | next_days).select(
            "page_dt", *LINK_KEY, lit(True).alias("settled")
        )
        candidates_df = _first_splash_per_capture(
            leads_table.read_days(recompute_days)
        ).select("page_dt", *LINK_KEY, lit(False).alias("settled"))
        rewrite_days = recompute_days | next_days
        batch.replace_days(
            log_table,
            _build_change_log(known_changes_df.union(candidates_df)).where(
                log_table.is_on(rewrite_days)
            ),
            rewrite_days,
        )

    def read(self) -> DataFrame:
        return self._log().read()
