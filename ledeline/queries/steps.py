"""Queries that run a single harvest or labelling step in isolation, for debugging unexpected results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, length, size

from ledeline.functions import links, text, times, urls
from ledeline.functions.links import LINK_KEY, POSITION_KEY
from ledeline.models import features, link_types
from ledeline.operators import anchors, calendar, enrich, layout, manifest
from ledeline.operators.skew import join_dimension
from ledeline.plans import process
from ledeline.queries.inputs import read_clean_links, read_link_counts, read_raw_links
from ledeline.queries.labels import classify_links, enrich_links
from ledeline.sources.tables import read_table, load_site_profile, table_path


def _read_pages(spark: SparkSession, folder: str) -> DataFrame:
    fetches = read_table(spark, folder, "snapshot_pages")
    return layout.with_capture_time(fetches, load_site_profile(spark, folder)).dropna(
        subset="html"
    )


def period_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last day of each half-year batch of every harvest request."""
    return calendar.split_runs_into_batches(
        read_table(spark, folder, "harvest_runs"), load_site_profile(spark, folder)
    )


def year_half(spark: SparkSession, folder: str) -> DataFrame:
    """Return the half-year partition that stores each index page's links."""
    index_pages = read_table(spark, folder, "index_pages")
    return index_pages.select(
        "fetch_id", "index_day", times.year_half(col("index_day")).alias("year_half")
    )


def snapshot_link_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the index page anchors that link to the archive, before timestamp parsing."""
    index_pages = anchors.parse_pages(
        read_table(spark, folder, "index_pages").select("fetch_id", "html")
    )
    archive_anchors = F.filter(
        "anchors",
        lambda anchor: manifest.is_archive_link(
            anchor, load_site_profile(spark, folder)
        ),
    )
    return index_pages.select("fetch_id", inline(archive_anchors)).select(
        "fetch_id", "pos", "href", "text"
    )


def snapshot_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the capture time from each fetched URL, returning null for a malformed snapshot name."""
    fetches = read_table(spark, folder, "snapshot_pages")
    return fetches.select(
        "fetch_id",
        "url",
        times.capture_time(col("url"), load_site_profile(spark, folder)).alias(
            "page_dt"
        ),
    )


def content_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetches that pass the front-page content check, with their size in bytes."""
    pages_with_content = _read_pages(spark, folder).where(
        layout.has_content(col("html"), load_site_profile(spark, folder))
    )
    return pages_with_content.select(
        "fetch_id", "page_dt", length("html").alias("n_bytes")
    )


def min_anchor_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Return the fetches that meet the minimum anchor count for a front page."""
    anchor_counts = anchors.parse_pages(_read_pages(spark, folder)).select(
        "fetch_id", "page_dt", size("anchors").alias("n_anchors")
    )
    return anchor_counts.where(
        col("n_anchors") >= load_site_profile(spark, folder).min_anchors
    )


def logo_boundary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the positions of each page's logo and the last ad above it, or null where absent."""
    pages = layout.find_roles(
        _read_pages(spark, folder), load_site_profile(spark, folder)
    )
    return pages.select("fetch_id", "page_dt", "stop_pos", "logo_pos")


def layout_dispatch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the layout selected by each page's capture time, with the resulting top and splash link counts."""
    pages = layout.find_roles(
        _read_pages(spark, folder).dropna(), load_site_profile(spark, folder)
    )
    return pages.select(
        "fetch_id",
        "page_dt",
        "layout",
        size("top").alias("top_links"),
        size("splash").alias("splash_links"),
    )


def link_records(spark: SparkSession, folder: str) -> DataFrame:
    """Extract link rows from valid pages directly from the scan, without writing to storage."""
    return layout.link_rows(
        layout.page_links(_read_pages(spark, folder), load_site_profile(spark, folder)),
        "fetch_id",
        "page_dt",
    )


def read_links(spark: SparkSession, folder: str) -> DataFrame:
    """Load legacy link files as the labelling job does: with timestamps and positions, without the row number."""
    return process.load_link_files(spark, table_path(folder, "legacy_links"))


def page_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct timestamp string in the legacy link files, with its row count and parsed value."""
    by_raw_timestamp = read_table(spark, folder, "legacy_links").groupBy(
        col("page_dt").alias("spelling")
    )
    return by_raw_timestamp.agg(count("*").alias("n_rows")).withColumn(
        "page_dt", times.parse_time(col("spelling"))
    )


def drop_non_web_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Return the link rows with web URLs, before URL repair."""
    return enrich.drop_non_web_urls(read_raw_links(spark, folder))


def repair_url(spark: SparkSession, folder: str) -> DataFrame:
    """Return each distinct web URL in its raw and repaired forms."""
    raw_urls = (
        drop_non_web_urls(spark, folder).select(col("url").alias("raw_url")).distinct()
    )
    return raw_urls.withColumn("url", urls.repair_url(col("raw_url")))


def url_host(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the host from each distinct cleaned URL."""
    return enrich.with_host(read_clean_links(spark, folder).select("url").distinct())


def bad_url_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag link appearances whose URL has no host."""
    return enrich_links(spark, folder).select(*POSITION_KEY, "url", "bad_url")


def self_link_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag link appearances that point to one of the site's own hosts."""
    return enrich_links(spark, folder).select(*POSITION_KEY, "host", "is_self_link")


def link_id(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ID of each distinct link."""
    return read_link_counts(spark, folder).select(
        *LINK_KEY, links.link_id(col("url"), col("hed")).alias("link_id")
    )


def link_instance_id(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the stable ID of each link appearance after deduplication."""
    return enrich.enrich_links(
        read_raw_links(spark, folder).distinct(), unique_by=POSITION_KEY
    ).select(*POSITION_KEY, "link_instance_id")


def link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the appearance count of each distinct link."""
    return read_link_counts(spark, folder)


def attach_link_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Join each appearance to its link's total appearance count."""
    link_id_col = links.link_id(col("url"), col("hed")).alias("link_id")
    counts = read_link_counts(spark, folder).select(link_id_col, "appearances")
    return join_dimension(
        read_clean_links(spark, folder).select(*POSITION_KEY, link_id_col),
        counts,
        "link_id",
        weight="appearances",
    )


def length_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each link's URL length, headline length and their product."""
    return features.with_lengths(read_link_counts(spark, folder).select(*LINK_KEY))


def uppercase_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the uppercase ratio of each distinct headline."""
    return (
        read_clean_links(spark, folder)
        .select("hed")
        .distinct()
        .withColumn("upper_share", text.upper_share(col("hed")))
    )


def feature_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link's three model features before normalisation."""
    return read_link_counts(spark, folder).select(
        *LINK_KEY, array(*features.raw_features()).alias("features")
    )


def l1_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link's three model features after L1 normalisation."""
    return (
        read_link_counts(spark, folder)
        .select(*LINK_KEY, *features.link_vector())
        .toDF(*LINK_KEY, *features.SHARE_COLUMNS)
    )


def correct_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the links in the long-term cluster that the letter-case rule relabels as short-term."""
    labelled = classify_links(spark, folder)
    return labelled.where(
        col("long_cluster") & (col("link_type") == link_types.SHORT_TERM)
    )


def link_type_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Count links and appearances by cluster and label."""
    by_cluster_and_label = classify_links(spark, folder).groupBy(
        "long_cluster", "link_type"
    )
    return by_cluster_and_label.agg(
        count("*").alias("n_links"), F.sum("appearances").alias("appearances")
    )


def distinct_link_types(spark: SparkSession, folder: str) -> DataFrame:
    """Return the label for each link ID."""
    labelled = classify_links(spark, folder)
    return labelled.select(
        links.link_id(col("url"), col("hed")).alias("link_id"), "link_type"
    )


def attach_link_types(spark: SparkSession, folder: str) -> DataFrame:
    """Label each appearance with its link type, without writing to storage."""
    labelled = process.label_link_appearances(
        read_raw_links(spark, folder), load_site_profile(spark, folder)
    )
    return labelled.select(*POSITION_KEY, "link_id", "link_type")


def preview_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five rows of the labelled table."""
    return process.preview(
        process.label_link_appearances(
            read_raw_links(spark, folder), load_site_profile(spark, folder)
        )
    )
