"""Crawl coverage reports on listed, fetched and parsed captures."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    floor,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    struct,
    try_divide,
    when,
)

from ledeline.functions.text import normalize_whitespace
from ledeline.functions.times import capture_time, month_start
from ledeline.operators.calendar import index_days, split_runs_into_batches
from ledeline.operators.harvest import body_metadata, harvest_captures
from ledeline.operators.layout import (
    OK,
    RECENT,
    has_content,
    validate_pages,
    with_capture_time,
)
from ledeline.operators.manifest import extract_listings, snapshot_manifest
from ledeline.operators.ordering import running_totals
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.workspace import materialize

MAX_FETCH_ATTEMPTS = 8

_LISTINGS_PER_BLOCK = 4096


def attach_snapshots(
    index_pages: DataFrame,
    snapshot_pages: DataFrame,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Return each listed or fetched URL with its status and the size and digest of its latest body.

    The status is ``attached``, ``missing`` or ``unlisted``.
    """
    listed = extract_listings(index_pages, profile).groupBy(
        col("snapshot_url").alias("url")
    )
    listed = listed.agg(
        count("*").alias("listings"), F.min("index_day").alias("first_index_day")
    )
    body = body_metadata(
        length("html").cast("bigint").alias("n_bytes"),
        sha2("html", 256).alias("sha256"),
    )
    fetched = snapshot_pages.select("url", body.alias("body")).groupBy("url")
    fetched = fetched.agg(count("*").alias("attempts"), F.max("body").alias("body"))
    status = (
        when(col("listings") == 0, "unlisted")
        .when(col("body").isNull(), "missing")
        .otherwise("attached")
    )
    return (
        listed.join(fetched, "url", "full")
        .fillna({"listings": 0, "attempts": 0})
        .select(
            "url",
            status.alias("status"),
            "listings",
            "attempts",
            "first_index_day",
            col("body.fetch_id").alias("body_fetch_id"),
            "body.n_bytes",
            "body.sha256",
        )
    )


def refetch_queue(
    index_pages: DataFrame,
    snapshot_pages: DataFrame,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Return listed captures whose latest body is missing or fails the front-page content check.

    Each row includes the failure reason and whether its retries are exhausted.
    """
    has_valid_content = has_content(col("html"), profile).alias("good")
    fetched = (
        snapshot_pages.select(
            col("url").alias("snapshot_url"),
            "fetched_at",
            body_metadata(has_valid_content).alias("body"),
        )
        .groupBy("snapshot_url")
        .agg(
            count("*").alias("attempts"),
            F.max("fetched_at").alias("last_attempt"),
            F.max("body").alias("body"),
            bool_or("body.good").alias("ever_good"),
        )
    )
    reason = (
        when(col("attempts") == 0, "never_fetched")
        .when(col("body").isNull(), "no_body")
        .when(col("ever_good"), "overwritten")
        .otherwise("no_content")
    )
    listed = extract_listings(index_pages, profile).select("snapshot_url").distinct()
    return (
        listed.join(fetched, "snapshot_url", "left")
        .fillna({"attempts": 0})
        .where(~coalesce("body.good", lit(False)))
        .select(
            "snapshot_url",
            capture_time(col("snapshot_url"), profile).alias("page_dt"),
            reason.alias("reason"),
            "attempts",
            "last_attempt",
            (col("attempts") >= MAX_FETCH_ATTEMPTS).alias("exhausted"),
        )
    )


def harvest_coverage(
    index_pages: DataFrame,
    snapshot_pages: DataFrame,
    start: date,
    end: date,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Count index fetches and listed, missing, rejected and parsed captures for each day in ``[start, end)``."""
    pages_in_range = index_pages.where(
        (col("index_day") >= start) & (col("index_day") < end)
    )
    fetch_counts = pages_in_range.groupBy("index_day").agg(
        count("*").alias("index_fetches"),
        count_if(col("html").isNull()).alias("failed_index_fetches"),
    )
    status = col("status")
    captures = harvest_captures(
        snapshot_manifest(pages_in_range, profile), snapshot_pages, profile
    )
    status_counts = captures.groupBy("index_day").agg(
        count("*").alias("listed"),
        count_if(status == "missing").alias("missing"),
        count_if(~status.isin("missing", OK)).alias("rejected"),
        count_if(status == OK).alias("parsed"),
    )
    days = index_days(index_pages.sparkSession, start, end)
    counts = (
        days.join(fetch_counts, "index_day", "left")
        .join(status_counts, "index_day", "left")
        .fillna(0)
    )
    return counts.withColumn("parsed_share", try_divide("parsed", "listed"))


def _cumulative_yield(
    manifest: DataFrame, snapshot_pages: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Compute running totals of listed captures, harvested captures and links per day, ordered by ``seq``."""
    n_links = coalesce(
        array_size(F.filter("anchors", lambda anchor: anchor["href"] != "")), lit(0)
    )
    captures = harvest_captures(manifest, snapshot_pages, profile).select(
        "index_day", "seq", n_links.alias("gives")
    )
    listings = materialize(
        manifest.select("index_day", "seq").join(captures, ["index_day", "seq"], "left")
    )
    link_count = coalesce("gives", lit(0))
    metrics = {
        "listed": col("gives").isNotNull().cast("int"),
        "harvested": (link_count > 0).cast("int"),
        "n_links": link_count,
    }
    return running_totals(
        listings,
        ["index_day"],
        floor(col("seq") / _LISTINGS_PER_BLOCK),
        ["seq"],
        metrics,
    )


def requested_runs(
    harvest_runs: DataFrame,
    index_pages: DataFrame,
    snapshot_pages: DataFrame,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Count listed captures, harvested captures and links for each half-year batch of every harvest request.

    Each capture is parsed once, even when requests overlap. Daily counts are computed once per distinct page limit
    and half-year, as an array of at most 184 days, and each batch sums the entries within its date range.
    """
    no_limit = lit(2**31 - 1)
    limit = when(col("page_limit") > 0, col("page_limit")).otherwise(no_limit)
    batches = split_runs_into_batches(harvest_runs, profile).withColumn(
        "page_limit", limit
    )
    group_keys = ["page_limit", "year_half"]
    date_ranges = batches.groupBy(*group_keys).agg(
        sequence(F.min("first_day"), F.max("last_day")).alias("days")
    )
    requested_days = materialize(
        date_ranges.select(*group_keys, explode("days").alias("index_day"))
    )

    max_limits = broadcast(
        requested_days.groupBy("index_day").agg(F.max("page_limit").alias("deepest"))
    )
    manifest = snapshot_manifest(
        index_pages.join(max_limits, "index_day", "left_semi"), profile
    )
    manifest = materialize(
        manifest.join(max_limits, "index_day").where(col("seq") <= col("deepest"))
    )
    listings_per_day = manifest.groupBy("index_day").agg(
        F.max("seq").alias("day_listings")
    )
    count_columns = ("listed", "harvested", "n_links")
    daily_counts = (
        requested_days.join(listings_per_day, "index_day")
        .withColumn("seq", least("page_limit", "day_listings"))
        .join(
            _cumulative_yield(manifest, snapshot_pages, profile), ["index_day", "seq"]
        )
        .groupBy(*group_keys)
        .agg(collect_list(struct("index_day", *count_columns)).alias("days"))
    )
    batch_days = F.filter(
        "days", lambda day: day["index_day"].between(col("first_day"), col("last_day"))
    )
    zero = lit(0).cast("bigint")
    return (
        batches.join(daily_counts, group_keys, "left")
        .withColumn("days", batch_days)
        .select(
            "run_id",
            "year_half",
            (datediff("last_day", "first_day") + 1).alias("n_days"),
            *[
                coalesce(
                    aggregate(f"days.{name}", zero, lambda acc, x: acc + x), zero
                ).alias(name)
                for name in count_columns
            ],
        )
    )


def layout_drift(
    snapshot_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Count by month the captures with each layout marker and those whose markup does not match the expected layout.

    Each fetch is reduced to a few flags during the scan, before deduplicating to the latest fetch per URL.
    """
    fetches = snapshot_pages.withColumn(
        "page_dt", capture_time(col("url"), profile)
    ).dropna()
    marker_columns = {
        "with_container": "container",
        "with_logo": "logo_pos",
        "with_splash_font": "page_font",
    }
    flags = [
        col(column).isNotNull().alias(name) for name, column in marker_columns.items()
    ]
    page = struct("fetched_at", "fetch_id", "page_dt", "layout", "status", *flags)
    return (
        validate_pages(fetches, profile)
        .select("url", page.alias("page"))
        .groupBy("url")
        .agg(F.max("page").alias("page"))
        .select("page.*")
        .where(col("status") != "no_content")
        .groupBy(month_start(col("page_dt")).alias("month_start"), "layout")
        .agg(
            count("*").alias("n_pages"),
            *[count_if(name).alias(name) for name in marker_columns],
            count_if(col("with_container") != (col("layout") == RECENT)).alias(
                "mismatched"
            ),
        )
    )


def unlinked_splash_headlines(
    snapshot_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return splash headlines on valid pages that have no link and are therefore missing from the link archive."""
    pages = validate_pages(with_capture_time(snapshot_pages, profile).dropna(), profile)
    unlinked = pages.where(size("splash") == 0).where(col("status") == OK)
    headline = normalize_whitespace(col("splash_font.text")).alias("headline")
    return unlinked.select(
        "fetch_id", "page_dt", headline, "splash_font.has_image"
    ).where(col("headline") != "")
