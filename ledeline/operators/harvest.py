"""Parse fetched page bodies and join the results to the captures in a manifest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, desc, struct, when, xxhash64

from ledeline.functions.times import capture_time, is_on_days
from ledeline.operators.layout import page_links
from ledeline.operators.manifest import deduplicate_captures
from ledeline.operators.ordering import top_n_per_group
from ledeline.operators.skew import BROADCAST_ROWS
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.tables import distinct_days
from ledeline.workspace import materialize


def _latest_fetch_per_url(fetches: DataFrame) -> DataFrame:
    return top_n_per_group(
        fetches, ["url"], [desc("fetched_at"), desc("fetch_id")], 1, "_rank"
    ).drop("_rank")


def latest_bodies(snapshot_pages: DataFrame) -> DataFrame:
    """Return the latest fetch with a non-null body for each URL, breaking ties by highest ``fetch_id``."""
    return _latest_fetch_per_url(snapshot_pages.where(col("html").isNotNull()))


def body_metadata(*fields: Column) -> Column:
    """Return a struct of ``fetched_at``, ``fetch_id`` and ``fields``, or null if the fetch has no body.

    Taking its maximum per URL gives the metadata of the latest body without shuffling the bodies themselves.
    """
    return when(col("html").isNotNull(), struct("fetched_at", "fetch_id", *fields))


def _bodies_for_captures(
    snapshot_pages: DataFrame, captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Return the candidate bodies for ``captures``, with their ``page_dt``. All filtering happens in the scan stage.

    A first pass over the URLs finds the relevant fetch dates, so bodies fetched on other dates are never read.
    """
    counts_by_day = dict(
        captures.groupBy(col("page_dt").cast("date")).count().collect()
    )
    fetches = snapshot_pages.withColumn(
        "page_dt", capture_time(col("url"), profile)
    ).where(is_on_days("page_dt", counts_by_day))
    if sum(counts_by_day.values()) <= BROADCAST_ROWS:
        url_hashes = broadcast(
            captures.select(xxhash64("snapshot_url").alias("listed"))
        )
        fetches = fetches.join(
            url_hashes, xxhash64("url") == col("listed"), "left_semi"
        )
    return fetches.where(
        is_on_days("fetched_at", distinct_days(fetches, "fetched_at"))
        & col("html").isNotNull()
    )


def harvest_captures(
    manifest: DataFrame, snapshot_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return ``layout.page_links`` for each day's distinct captures in a manifest.

    Captures without a body get the status ``missing``. Bodies are parsed in the scan stage, so only the extracted
    links are shuffled. Selecting the latest fetch and joining to the captures share that single shuffle.
    """
    captures = materialize(deduplicate_captures(manifest))
    parsed = _latest_fetch_per_url(
        page_links(_bodies_for_captures(snapshot_pages, captures, profile), profile)
    )
    pages = parsed.drop("fetch_id", "fetched_at", "page_dt").withColumnRenamed(
        "url", "snapshot_url"
    )
    return captures.join(pages.hint("merge"), "snapshot_url", "left").fillna(
        {"status": "missing"}
    )
