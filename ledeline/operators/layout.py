"""Validate captured front pages and extract their splash and top links.

The early layout is ordered advert, top links, splash, logo; the recent one wraps top links and splash in a container.
The layout is determined by capture time, never by markup. All rules are column expressions on a single page row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    coalesce,
    col,
    contains,
    greatest,
    inline,
    inline_outer,
    lit,
    size,
    substring_index,
    when,
)

from ledeline.functions.times import capture_time, timestamp_ntz_lit
from ledeline.functions.urls import url_authority
from ledeline.operators.anchors import parse_pages
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile

OK = "ok"
EARLY = "early"
RECENT = "recent"


def with_capture_time(
    snapshot_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Select each fetch's id and body, with the capture time parsed from its URL as ``page_dt``."""
    return snapshot_pages.select(
        "fetch_id", capture_time(col("url"), profile).alias("page_dt"), "html"
    )


def has_content(html: Column, profile: SiteProfile) -> Column:
    """Check whether the body contains the logo filename, which distinguishes real front pages from error pages."""
    return contains(html, lit(profile.logo_file))


def layout_at(page_dt: Column, profile: SiteProfile) -> Column:
    """Return the layout in use at ``page_dt``, or null if ``page_dt`` is null."""
    cutover = timestamp_ntz_lit(profile.recent_layout_from)
    return when(page_dt >= cutover, RECENT).when(page_dt < cutover, EARLY)


def _slice_anchors(first_pos: Column, count: Column) -> Column:
    return F.slice("anchors", coalesce(first_pos, lit(0)) + 1, greatest(count, lit(0)))


def _logo_pos(profile: SiteProfile) -> Column:
    logos = F.filter(
        "anchors",
        lambda anchor: substring_index(anchor["child_src"], "/", -1)
        == profile.logo_file,
    )
    return array_min(logos["pos"])


def _stop_pos(profile: SiteProfile) -> Column:
    """Return the position of the last advert or archive link above the logo, excluding the page's first anchor."""
    above_logo = _slice_anchors(lit(1), col("logo_pos") - 1)
    stop_anchors = F.filter(
        above_logo,
        lambda anchor: url_authority(anchor["href"]).isin(*profile.stop_hosts),
    )
    return array_max(stop_anchors["pos"])


def _splash_anchors() -> Column:
    """Return the anchors inside the splash ``font`` element.

    If the element was closed before its link, fall back to the first anchor in the next element.
    """
    font = col("splash_font")
    is_closed_early = font["is_empty"] & font["followed_by_anchor"]
    return _slice_anchors(
        font["first_pos"], when(is_closed_early, 1).otherwise(font["n_anchors"])
    )


def _top_anchors() -> Column:
    stop_pos = col("stop_pos")
    logo_pos = col("logo_pos")
    early_anchors = F.filter(
        _slice_anchors(stop_pos + 1, logo_pos - stop_pos - 1),
        lambda anchor: anchor["text"] != "",
    )
    recent_anchors = _slice_anchors(
        col("container.first_pos"), col("container.n_anchors")
    )
    candidates = when(col("layout") == RECENT, recent_anchors).otherwise(early_anchors)
    return F.filter(
        candidates,
        lambda anchor: ~array_contains("splash.markup_id", anchor["markup_id"]),
    )


def find_roles(pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Parse pages (``page_dt``, ``html``) and add ``layout``, ``logo_pos``, ``stop_pos``, ``splash_font``
    and the anchor arrays ``splash`` and ``top``."""
    layout = layout_at(col("page_dt"), profile)
    splash_font = when(layout == RECENT, col("container_font")).otherwise(
        col("page_font")
    )
    return (
        parse_pages(pages, profile)
        .withColumns(
            {
                "layout": layout,
                "logo_pos": _logo_pos(profile),
                "splash_font": splash_font,
            }
        )
        .withColumns({"stop_pos": _stop_pos(profile), "splash": _splash_anchors()})
        .withColumn("top", _top_anchors())
    )


def validate_pages(pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Apply ``find_roles`` and add a ``status`` column: ``OK``, or the first validation check that failed.

    Pages that fail the filename or raw content checks are not parsed.
    """
    html = col("html")
    is_early = col("layout") == EARLY
    pre_parse_status = (
        when(col("page_dt").isNull(), "bad_name")
        .when(html.isNull(), "missing")
        .when(~has_content(html, profile), "no_content")
    )
    post_parse_status = (
        when(size("anchors") < profile.min_anchors, "too_few_anchors")
        .when(~is_early & col("container").isNull(), "no_container")
        .when(is_early & col("logo_pos").isNull(), "no_logo")
        .when(is_early & col("stop_pos").isNull(), "no_stop_host")
        .otherwise(OK)
    )
    prechecked = pages.withColumn("status", pre_parse_status).withColumn(
        "html", when(col("status").isNull(), html)
    )
    return find_roles(prechecked, profile).withColumn(
        "status", coalesce("status", post_parse_status)
    )


def page_links(pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE) -> DataFrame:
    """Replace each page's ``html`` with its ``status`` and the columns required by ``link_rows``.

    The result has one row per page, so a job can persist it and derive both links and rejects from a single parse.
    """
    return validate_pages(pages, profile).select(
        *pages.drop("html").columns,
        "status",
        when(col("status") == OK, col("anchors")).alias("anchors"),
        col("top.markup_id").alias("top_ids"),
        col("splash.markup_id").alias("splash_ids"),
    )


def link_rows(pages: DataFrame, *page_columns: str) -> DataFrame:
    """Explode the valid pages from ``page_links`` into one raw row per anchor with a non-empty href.

    An exact duplicate of a top or splash anchor elsewhere on the same page gets the same role.
    """
    return (
        pages.select(*page_columns, "top_ids", "splash_ids", inline_outer("anchors"))
        .where(col("href") != "")
        .select(
            *page_columns,
            "pos",
            col("href").alias("url"),
            col("text").alias("hed"),
            array_contains("top_ids", col("markup_id")).alias("is_top"),
            array_contains("splash_ids", col("markup_id")).alias("is_splash"),
        )
    )


def splash_links(
    snapshot_pages: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return the anchors in each fetch's main headline, including pages that fail validation."""
    pages = find_roles(with_capture_time(snapshot_pages, profile).dropna(), profile)
    return pages.select("fetch_id", "page_dt", inline("splash")).select(
        "fetch_id", "pos", "page_dt", "href", "text"
    )


def top_links(
    snapshot_pages: DataFrame, layout: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return the small headlines above the logo for fetches using ``layout``, including pages that fail validation."""
    pages = (
        with_capture_time(snapshot_pages, profile)
        .dropna()
        .where(layout_at(col("page_dt"), profile) == layout)
    )
    anchors = find_roles(pages, profile).select(
        "fetch_id", "page_dt", "stop_pos", "logo_pos", inline("top")
    )
    return anchors.drop("markup_id", "child_src")
