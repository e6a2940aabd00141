"""Incremental sessionization of each URL's appearances on the page, with support for out-of-order rows."""

from __future__ import annotations

import bisect
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from ledeline.functions.times import (
    offset_days,
    is_on_days,
    hours_interval,
    time_bucket,
)
from ledeline.operators.enrich import clean_links
from ledeline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledeline.sources.versioned import DatedTable
from ledeline.streaming.job import MicroBatch, StreamJob
from ledeline.workspace import materialize

# A URL that reappears after a gap longer than this starts a new session.
SESSION_GAP_HOURS = 3

SESSIONS = build_schema(
    url=STRING,
    session_start=TIMESTAMP_NTZ,
    session_end=TIMESTAMP_NTZ,
    captures=BIGINT,
    reached_splash=BOOLEAN,
)

_SIGHTINGS = build_schema(url=STRING, page_dt=TIMESTAMP_NTZ)


def _merge_sessions(sessions_df: DataFrame, group_key: Column | str) -> DataFrame:
    """Merge sessions into one per URL and ``group_key``."""
    merged_df = sessions_df.groupBy("url", group_key).agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("captures").alias("captures"),
        bool_or("reached_splash").alias("reached_splash"),
    )
    return merged_df.select(*SESSIONS.names)


def _read_candidate_sessions(sessions_table: DatedTable, days: list[date]) -> DataFrame:
    """Read the stored sessions that events on ``days`` could merge into: those overlapping these or adjacent days.

    Sessions are partitioned by end date, and the table metadata tracks each partition's earliest start date.
    """
    nearby_days = sorted(offset_days(days, -1, 0, 1))
    spans = (
        map(date.fromisoformat, span)
        for span in sessions_table.notes.get("earliest", {}).items()
    )
    candidate_days = [
        end
        for end, start in spans
        if bisect.bisect_left(nearby_days, start)
        < bisect.bisect_right(nearby_days, end)
    ]
    exceeds_one_day = col("session_end") > col("session_start") + hours_interval(24)
    return sessions_table.read_days(candidate_days).where(
        is_on_days("session_start", nearby_days)
        | sessions_table.is_on(nearby_days)
        | exceeds_one_day
    )


def _update_earliest_starts(
    sessions_table: DatedTable, sessions_df: DataFrame
) -> dict[str, str]:
    """Return each partition's earliest session start date, combining the table metadata with ``sessions_df``."""
    start_day, end_day = (
        col(column).cast("date").cast("string")
        for column in ("session_start", "session_end")
    )
    stored_starts = sessions_table.notes.get("earliest", {})
    new_starts = sessions_df.groupBy(end_day).agg(F.min(start_day)).collect()
    return stored_starts | {
        day: min(start, stored_starts.get(day, start)) for day, start in new_starts
    }


def _assign_session_chains(sessions_df: DataFrame) -> DataFrame:
    """Assign one ``chain`` ID to a URL's sessions within the gap of each other, keeping chains with a new session."""
    url_window = Window.partitionBy("url").orderBy("session_start", "is_new")
    merge_cutoff = F.max("session_end").over(
        url_window.rowsBetween(Window.unboundedPreceding, -1)
    ) + hours_interval(SESSION_GAP_HOURS)
    return (
        sessions_df.withColumn("breaks_off", col("session_start") > merge_cutoff)
        .withColumn("chain", count_if("breaks_off").over(url_window))
        .withColumn(
            "changed", bool_or("is_new").over(Window.partitionBy("url", "chain"))
        )
        .where("changed")
    )


class LinkSessions(StreamJob):
    """Maintain sessions per URL. A late event can extend a stored session or merge two, replacing their rows.

    Each batch is pre-aggregated to one session per URL and three-hour bucket, so even a URL that appears in every
    capture contributes at most eight rows per day to the window sort.
    """

    def _sessions(self) -> DatedTable:
        return self.dated_table("sessions", SESSIONS, "session_end")

    def prepare(self, links_df: DataFrame) -> DataFrame:
        return clean_links(links_df).select("url", "page_dt", "is_splash")

    def apply(self, batch: MicroBatch) -> None:
        sessions_table = self._sessions()
        dedup_table = self.dated_table("counted", _SIGHTINGS)
        days = dedup_table.days_of(batch.rows)
        if not days:
            return
        events_df = batch.rows.groupBy(*_SIGHTINGS.names).agg(
            bool_or("is_splash").alias("reached_splash")
        )
        processed_df = (
            dedup_table.read_days(days).withColumn("captures", lit(0)).hint("merge")
        )
        events_df = materialize(
            events_df.join(processed_df, _SIGHTINGS.names, "left").fillna(
                {"captures": 1}
            )
        )
        event_sessions_df = events_df.withColumns(
            {"session_start": col("page_dt"), "session_end": col("page_dt")}
        )
        new_df = _merge_sessions(
            event_sessions_df, time_bucket(col("page_dt"), SESSION_GAP_HOURS)
        ).withColumn("is_new", lit(True))

        existing_df = _read_candidate_sessions(sessions_table, days).withColumn(
            "is_new", lit(False)
        )
        chains_df = materialize(_assign_session_chains(existing_df.unionByName(new_df)))
        superseded_df = chains_df.where(~col("is_new"))
        stale_days = sessions_table.days_of(superseded_df)
        unchanged_df = sessions_table.read_days(stale_days).join(
            superseded_df, ["url", "session_start"], "left_anti"
        )
        merged_df = _merge_sessions(chains_df, "chain")
        earliest_starts = _update_earliest_starts(sessions_table, merged_df)
        batch.replace_days(
            sessions_table,
            unchanged_df.unionByName(merged_df),
            stale_days,
            earliest=earliest_starts,
        )
        # Commit the deduplication keys last, so a retried batch counts the same events.
        batch.append(dedup_table, events_df.where(col("captures") > 0))

    def read(self) -> DataFrame:
        return self._sessions().read()
