"""Streaming jobs on crawler output that extract links from fetched captures and flag overdue fetches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, struct

from ledeline.functions.times import (
    capture_time,
    offset_days,
    hours_interval,
    seconds_between,
    time_bucket,
)
from ledeline.operators.layout import OK, link_rows, page_links
from ledeline.operators.manifest import extract_listings
from ledeline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    LINK_ROWS,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledeline.sources.versioned import DatedTable
from ledeline.streaming.job import MicroBatch, StreamJob
from ledeline.workspace import materialize

# A listed capture is overdue if its body is not fetched within this many hours.
FETCH_DEADLINE_HOURS = 1

_FETCH = build_schema(snapshot_url=STRING, fetch_id=BIGINT)
_TIMED_FETCH = build_schema(_FETCH, fetched_at=TIMESTAMP_NTZ)
_LISTING = build_schema(
    index_fetch_id=BIGINT, snapshot_url=STRING, listed_at=TIMESTAMP_NTZ
)

CAPTURE_LINKS = build_schema(_FETCH, LINK_ROWS)
LISTING_MATCHES = build_schema(
    _LISTING, body_fetch_id=BIGINT, wait_seconds=BIGINT, overdue=BOOLEAN
)


class CaptureLinks(StreamJob):
    """Maintain the link rows from each capture's latest body. If that body is rejected, the capture has no links."""

    inputs = ("snapshot_pages",)

    def _links(self) -> DatedTable:
        return self.dated_table("links", CAPTURE_LINKS)

    def _quarantine(self) -> DatedTable:
        return self.dated_table(
            "quarantine", build_schema(_TIMED_FETCH, status=STRING), "fetched_at"
        )

    def prepare(self, snapshot_pages_df: DataFrame) -> DataFrame:
        pages_df = snapshot_pages_df.withColumn(
            "page_dt", capture_time(col("url"), self.profile)
        )
        return page_links(
            pages_df.withColumnRenamed("url", "snapshot_url"), self.profile
        )

    def apply(self, batch: MicroBatch) -> None:
        pages_df = materialize(batch.rows)
        batch.append(self._quarantine(), pages_df.where(col("status") != OK))

        links_table = self._links()
        fetches_table = self.dated_table(
            "fetches", build_schema(_TIMED_FETCH, page_dt=TIMESTAMP_NTZ)
        )
        bodies_df = pages_df.where(~col("status").isin("bad_name", "missing"))
        batch.append(fetches_table, bodies_df)
        days = fetches_table.days_of(bodies_df)
        latest_fetch_id = F.max(struct("fetched_at", "fetch_id"))["fetch_id"].alias(
            "fetch_id"
        )
        latest_df = bodies_df.join(
            fetches_table.read_days(days).groupBy("snapshot_url").agg(latest_fetch_id),
            "fetch_id",
            "left_semi",
        )
        unchanged_df = links_table.read_days(days).join(
            latest_df, "snapshot_url", "left_anti"
        )
        batch.replace_days(
            links_table,
            unchanged_df.unionByName(link_rows(latest_df, *_FETCH.names, "page_dt")),
            days,
        )

    def read(self) -> DataFrame:
        return self._links().read()

    def read_quarantine(self) -> DataFrame:
        """Return every rejected fetch with its status."""
        return self._quarantine().read()


def match_listings(listings_df: DataFrame, bodies_df: DataFrame) -> DataFrame:
    """Match each listing to the first body fetched for its URL between the listing time and the deadline.

    This forward as-of join sorts listings and bodies together in deadline-sized time buckets, with each body also
    replicated to the previous bucket. That avoids a join explosion for URLs that are listed and fetched very often.
    """
    bucket = time_bucket(col("time"), FETCH_DEADLINE_HOURS)
    body_events_df = (
        bodies_df.groupBy("snapshot_url", col("fetched_at").alias("time"))
        .agg(F.min("fetch_id").alias("fetch_id"))
        .select("snapshot_url", "time", struct("time", "fetch_id").alias("body"))
        .withColumn("slot", explode(array(bucket, bucket - 1)))
    )
    listing_events_df = (
        listings_df.select("snapshot_url", col("listed_at").alias("time"))
        .distinct()
        .withColumn("slot", bucket)
    )
    lookahead_window = Window.partitionBy("snapshot_url", "slot").orderBy(desc("time"))
    first_fetches_df = (
        body_events_df.unionByName(listing_events_df, allowMissingColumns=True)
        .withColumn("first", F.min("body").over(lookahead_window))
        .where(
            col("body").isNull()
            & (col("first.time") <= col("time") + hours_interval(FETCH_DEADLINE_HOURS))
        )
        .select(
            "snapshot_url",
            col("time").alias("listed_at"),
            col("first.fetch_id").alias("body_fetch_id"),
            seconds_between(col("time"), col("first.time")).alias("wait_seconds"),
        )
    )
    joined_df = listings_df.join(
        first_fetches_df, ["snapshot_url", "listed_at"], "left"
    )
    return joined_df.withColumn("overdue", col("body_fetch_id").isNull())


class ListingMatches(StreamJob):
    """Join the index page and capture streams. A listing is overdue until a body fetched by its deadline arrives."""

    inputs = ("index_pages", "snapshot_pages")

    def _matches(self) -> DatedTable:
        return self.dated_table("matches", LISTING_MATCHES, "listed_at")

    def prepare(
        self, index_pages_df: DataFrame, snapshot_pages_df: DataFrame
    ) -> DataFrame:
        listings_df = extract_listings(index_pages_df, self.profile).select(
            *_TIMED_FETCH.names, lit(True).alias("is_listing")
        )
        bodies_df = snapshot_pages_df.dropna(subset="html").withColumnRenamed(
            "url", "snapshot_url"
        )
        return listings_df.unionByName(
            bodies_df.select(*_TIMED_FETCH.names, lit(False).alias("is_listing"))
        )

    def apply(self, batch: MicroBatch) -> None:
        matches_table = self._matches()
        bodies_table = self.dated_table("bodies", _TIMED_FETCH, "fetched_at")
        events_df = materialize(batch.rows)
        batch.append(bodies_table, events_df.where(~col("is_listing")))

        listing_days = offset_days(bodies_table.days_of(events_df), -1, 0)
        body_days = offset_days(listing_days, 0, 1)
        new_listings_df = (
            events_df.where("is_listing")
            .select("fetch_id", "snapshot_url", "fetched_at")
            .toDF(*_LISTING.names)
        )
        listings_df = (
            matches_table.read_days(listing_days)
            .select(*_LISTING.names)
            .unionByName(new_listings_df)
            .distinct()
        )
        batch.replace_days(
            matches_table,
            match_listings(listings_df, bodies_table.read_days(body_days)),
            listing_days,
        )

    def read(self) -> DataFrame:
        return self._matches().read()
