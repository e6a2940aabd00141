"""Analytical queries on the link archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledeline.queries.inputs import read_clean_links, read_raw_links
from ledeline.reports import (
    captures,
    estimates,
    headlines,
    host_graph,
    hosts,
    stays,
    stories,
    urls,
)
from ledeline.sources.tables import load_site_profile, write_result
from ledeline.workspace import scratch_path


def links_per_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count total links, links by role and distinct URLs for each capture."""
    return captures.links_per_snapshot(read_raw_links(spark, folder))


def snapshots_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count captures per calendar day and report gaps in archive coverage."""
    return captures.snapshots_per_day(read_raw_links(spark, folder))


def odd_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Find captures with outlier link counts, which suggest truncated or concatenated pages."""
    return captures.odd_snapshots(read_raw_links(spark, folder))


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Count link changes between consecutive captures."""
    return captures.snapshot_changes(read_raw_links(spark, folder))


def splash_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Return the intervals during which the splash headline was unchanged."""
    return captures.splash_timeline(read_raw_links(spark, folder))


def front_page_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top and splash links as of the start of each hour."""
    return captures.front_page_as_of(read_raw_links(spark, folder))


def update_rhythm(spark: SparkSession, folder: str) -> DataFrame:
    """Count new URLs and new splash URLs by weekday and hour."""
    return captures.update_rhythm(read_raw_links(spark, folder))


def link_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each link's time on the page and its prominence."""
    return stays.link_lifetimes(read_clean_links(spark, folder))


def link_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Return each link's runs of consecutive appearances, showing when it was removed and re-added."""
    return stays.link_runs(read_raw_links(spark, folder))


def headline_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline history of each URL."""
    return stays.headline_history(read_clean_links(spark, folder))


def role_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Report URL role transitions between consecutive captures."""
    return stays.role_transitions(read_raw_links(spark, folder))


def url_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate survival times of featured and non-featured URLs, accounting for gaps in the archive."""
    return stays.url_survival(read_raw_links(spark, folder))


def standing_link_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the permanent links added or removed between consecutive half-years."""
    return stays.standing_link_changes(read_raw_links(spark, folder))


def url_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report the URLs that cleaning drops, modifies or leaves without a host."""
    return urls.url_cleaning_audit(read_raw_links(spark, folder))


def url_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles linked under multiple URL variants."""
    return urls.url_variants(read_clean_links(spark, folder))


def legacy_link_id_map(spark: SparkSession, folder: str) -> DataFrame:
    """Map each link to its legacy 32-bit ID and report ID collisions."""
    return urls.legacy_link_id_map(read_clean_links(spark, folder))


def story_source_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each outlet's share of stories per half-year, excluding permanent links."""
    return hosts.story_source_shares(
        read_clean_links(spark, folder), load_site_profile(spark, folder)
    )


def top_hosts_by_half_year(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most linked external hosts per half-year, with period-over-period changes."""
    return hosts.top_hosts_by_half_year(
        read_clean_links(spark, folder), profile=load_site_profile(spark, folder)
    )


def host_exposure_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each host's monthly time on the page, unbiased by capture frequency."""
    return hosts.host_exposure_time(read_raw_links(spark, folder))


def host_role_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Count links by half-year, host and role, including all subtotals."""
    return hosts.host_role_cube(read_clean_links(spark, folder))


def featured_host_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of hosts featured together, comparing their co-occurrence with chance."""
    return host_graph.featured_host_pairs(read_clean_links(spark, folder))


def host_centrality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each host's centrality in the co-occurrence graph of featured hosts."""
    return host_graph.host_centrality(read_clean_links(spark, folder))


def host_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Detect communities in the co-occurrence graph of featured hosts."""
    return host_graph.host_communities(read_clean_links(spark, folder))


def headline_style_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Report trends in headline length, capitalisation and trailing ellipses."""
    return headlines.headline_style_trend(read_raw_links(spark, folder))


def distinctive_headline_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 most distinctive headline terms per half-year."""
    return headlines.distinctive_terms(read_raw_links(spark, folder))


def headline_term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a term's frequency spikes in new headlines."""
    return headlines.term_bursts(read_raw_links(spark, folder))


def headline_search(
    spark: SparkSession, folder: str, query: str = "bridge storm warning"
) -> DataFrame:
    """Return the 100 headlines most relevant to ``query``."""
    return headlines.search_headlines(read_raw_links(spark, folder), query)


def story_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Group links into stories across headline rewrites and URL changes."""
    return stories.story_threads(read_clean_links(spark, folder))


def same_story_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Find near-duplicate headlines that appeared within two days of each other."""
    return stories.same_story_headlines(read_raw_links(spark, folder))


def approx_frequent_links(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent links (heavy hitters) without counting every distinct link."""
    return estimates.frequent_links(read_clean_links(spark, folder))


def approx_lifetime_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate URL lifetime quantiles by half-year and highest role."""
    return estimates.lifetime_quantiles(read_clean_links(spark, folder))


def approx_host_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in linked hosts for each pair of half-years."""
    return estimates.host_overlap(read_clean_links(spark, folder))


def approx_distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    """Write monthly sketches and use them to estimate distinct links, URLs and hosts per period."""
    summaries = write_result(
        estimates.monthly_summaries(read_clean_links(spark, folder)),
        scratch_path(spark, "summaries"),
    )
    return estimates.distinct_counts(summaries)
