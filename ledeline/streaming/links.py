"""Streaming jobs that record each link appearance exactly once, despite duplicate or late delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledeline.functions.links import POSITION_KEY
from ledeline.functions.times import hour_start
from ledeline.functions.urls import is_web_url
from ledeline.operators.enrich import (
    ENRICHMENT_SCHEMA,
    clean_links,
    enrich_links,
    with_known_host,
)
from ledeline.sources.link_files import with_year_half
from ledeline.sources.schemas import (
    BIGINT,
    INT,
    LINK_ROWS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledeline.sources.versioned import DatedTable
from ledeline.streaming.job import MicroBatch, StreamJob
from ledeline.workspace import materialize

HOURLY_HOSTS = build_schema(
    hour_start=TIMESTAMP_NTZ,
    host=STRING,
    appearances=BIGINT,
    top_appearances=BIGINT,
    splash_appearances=BIGINT,
    best_pos=INT,
)


def _filter_new_rows(table: DatedTable, df: DataFrame, days: list[date]) -> DataFrame:
    """Deduplicate ``df`` on ``POSITION_KEY`` and drop rows whose key is already in ``table``.

    The stored keys compress so well that Spark would broadcast them, so the hint forces a sort-merge join.
    """
    return df.dropDuplicates(POSITION_KEY).join(
        table.read_days(days).select(*POSITION_KEY).hint("merge"),
        POSITION_KEY,
        "left_anti",
    )


class EnrichedLinks(StreamJob):
    """Clean and enrich incoming link rows. Rows without a web URL are quarantined."""

    def _links(self) -> DatedTable:
        return self.dated_table("links", build_schema(LINK_ROWS, ENRICHMENT_SCHEMA))

    def _dropped(self) -> DatedTable:
        return self.dated_table("dropped", LINK_ROWS)

    def apply(self, batch: MicroBatch) -> None:
        batch.append(self._dropped(), batch.rows.where(~is_web_url(col("url"))))
        links_table = self._links()
        new_df = _filter_new_rows(
            links_table, batch.rows, links_table.days_of(batch.rows)
        )
        batch.append(
            links_table, enrich_links(new_df, self.profile, unique_by=POSITION_KEY)
        )

    def read(self) -> DataFrame:
        return with_year_half(self._links().read())

    def read_dropped(self) -> DataFrame:
        """Return the raw rows that were dropped for not having a web URL."""
        return self._dropped().read()


class HourlyHostCounts(StreamJob):
    """Count each host's appearances on the page per hour."""

    def _hours(self) -> DatedTable:
        return self.dated_table("hours", HOURLY_HOSTS, "hour_start")

    def prepare(self, links_df: DataFrame) -> DataFrame:
        return with_known_host(clean_links(links_df)).drop("url", "hed")

    def apply(self, batch: MicroBatch) -> None:
        hourly_table = self._hours()
        dedup_table = self.dated_table(
            "counted", build_schema(page_dt=TIMESTAMP_NTZ, pos=INT)
        )
        batch_df = materialize(batch.rows)
        days = dedup_table.days_of(batch_df)
        new_df = materialize(_filter_new_rows(dedup_table, batch_df, days))
        increments_df = new_df.select(
            hour_start(col("page_dt")).alias("hour_start"),
            "host",
            lit(1).alias("appearances"),
            col("is_top").cast("int").alias("top_appearances"),
            col("is_splash").cast("int").alias("splash_appearances"),
            col("pos").alias("best_pos"),
        )
        sum_exprs = [
            F.sum(name).alias(name)
            for name in ("appearances", "top_appearances", "splash_appearances")
        ]
        grouped = (
            hourly_table.read_days(days)
            .unionByName(increments_df)
            .groupBy("hour_start", "host")
        )
        batch.replace_days(
            hourly_table,
            grouped.agg(*sum_exprs, F.min("best_pos").alias("best_pos")),
            days,
        )
        # Commit the deduplication keys last, so a retried batch finds the same new rows.
        batch.append(dedup_table, new_df)

    def read(self) -> DataFrame:
        return self._hours().read()
