"""Build a manifest of captures from the archive's daily index pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    floor,
    lower,
    posexplode,
    size,
    struct,
)

from ledeline.functions.times import capture_time
from ledeline.operators.anchors import parse_pages
from ledeline.operators.ordering import running_totals
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.workspace import materialize

_INDEX_PAGES_PER_BLOCK = 4096


def is_archive_link(anchor: Column, profile: SiteProfile) -> Column:
    """Check whether an index anchor points into the archive, excluding each capture's secondary link."""
    return lower(anchor["href"]).startswith(profile.archive_prefix) & (
        anchor["text"] != profile.second_listing_text
    )


def _with_listed_urls(index_pages: DataFrame, profile: SiteProfile) -> DataFrame:
    """Replace each index page's ``html`` with ``listed``, an array of its capture URLs in document order."""
    parsed = parse_pages(index_pages.where(col("html").isNotNull()), profile)
    archive_urls = F.filter("anchors", lambda anchor: is_archive_link(anchor, profile))[
        "href"
    ]
    capture_urls = F.filter(
        archive_urls, lambda url: capture_time(url, profile).isNotNull()
    )
    return parsed.select(
        *index_pages.drop("html").columns, capture_urls.alias("listed")
    )


def extract_listings(
    index_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return one row per listed ``snapshot_url``, with the fetch metadata and day of its index page.

    Listings are not numbered, so no shuffle is needed.
    """
    parsed = _with_listed_urls(
        index_pages.select("fetch_id", "fetched_at", "index_day", "html"), profile
    )
    return (
        parsed.withColumn("snapshot_url", explode_outer("listed"))
        .drop("listed")
        .dropna(subset="snapshot_url")
    )


def snapshot_manifest(
    index_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return every listing with its capture time.

    ``seq`` numbers each day's listings from 1, ordered by the index page's ``fetch_id`` and then by document order.
    """
    parsed = materialize(
        _with_listed_urls(index_pages.select("index_day", "fetch_id", "html"), profile)
    )
    block_id = floor(col("fetch_id") / _INDEX_PAGES_PER_BLOCK)
    with_totals = running_totals(
        parsed, ["index_day"], block_id, ["fetch_id"], {"so_far": size("listed")}
    )
    with_offsets = with_totals.withColumn(
        "listed_before", col("so_far") - size("listed")
    )
    return with_offsets.select("*", posexplode("listed").alias("place", "url")).select(
        "index_day",
        (col("listed_before") + col("place") + 1).cast("int").alias("seq"),
        "fetch_id",
        col("url").alias("snapshot_url"),
        capture_time(col("url"), profile).alias("page_dt"),
    )


def apply_page_limit(manifest: DataFrame, page_limit: int | None) -> DataFrame:
    """Keep the first ``page_limit`` listings per day. None or a non-positive value disables the limit."""
    return (
        manifest.where(col("seq") <= page_limit)
        if page_limit and page_limit > 0
        else manifest
    )


def plan_limited_harvest(manifest: DataFrame, page_limit: int | None) -> DataFrame:
    """Return the listings a limited harvest would select, each with the total listing count for its day."""
    daily_counts = manifest.groupBy("index_day").agg(count("*").alias("day_listings"))
    return (
        apply_page_limit(manifest, page_limit)
        .drop("fetch_id")
        .join(daily_counts, "index_day")
    )


def deduplicate_captures(manifest: DataFrame) -> DataFrame:
    """Keep the first listing per index day and capture time. Duplicates across days are preserved."""
    first_listings = manifest.groupBy("index_day", "page_dt").agg(
        F.min(struct("seq", "snapshot_url")).alias("first")
    )
    return first_listings.select("index_day", "page_dt", "first.*")
