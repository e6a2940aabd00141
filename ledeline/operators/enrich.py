"""Clean harvested link rows and add their host, flags and ids. None of these transformations requires a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    lower,
    monotonically_increasing_id,
)

from ledeline.functions.links import POSITION_KEY, instance_id, link_id
from ledeline.functions.urls import (
    BAD_HOST,
    extract_hosts,
    is_web_url,
    repair_url,
    url_host,
)
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.schemas import BOOLEAN, STRING, build_schema

ENRICHMENT_SCHEMA = build_schema(
    host=STRING,
    is_self_link=BOOLEAN,
    bad_url=BOOLEAN,
    link_id=STRING,
    link_instance_id=STRING,
)


def drop_non_web_urls(links: DataFrame) -> DataFrame:
    """Drop rows whose URL is missing, a mail or script link, or malformed markup."""
    return links.where(is_web_url(col("url")))


def clean_links(links: DataFrame) -> DataFrame:
    """Drop non-web links, repair and trim the remaining URLs, and replace null headlines with empty strings."""
    return drop_non_web_urls(links).withColumns(
        {"url": repair_url(col("url")), "hed": coalesce("hed", lit(""))}
    )


def with_host(links: DataFrame) -> DataFrame:
    """Add a ``host`` column extracted from cleaned URLs."""
    return links.withColumn("host", url_host(col("url")))


def with_known_host(links: DataFrame) -> DataFrame:
    """Add a ``host`` column extracted from cleaned URLs, dropping rows without a host.

    Uses ``explode`` because a filter would evaluate the pattern twice per URL.
    """
    return links.withColumn("host", explode(extract_hosts(col("url")))).withColumn(
        "host", lower("host")
    )


def enrich_links(
    links: DataFrame,
    profile: SiteProfile = EXAMPLE_SITE,
    unique_by: Sequence[str] | None = None,
) -> DataFrame:
    """Clean link rows and add the ``ENRICHMENT_SCHEMA`` columns. Duplicate rows are preserved.

    If ``unique_by`` names a unique key, ``link_instance_id`` is derived from it and is deterministic across runs.
    Otherwise a monotonically increasing id is appended to ``POSITION_KEY`` to distinguish duplicates without a shuffle.
    """
    id_columns = [col(name) for name in unique_by or POSITION_KEY]
    if not unique_by:
        id_columns.append(monotonically_increasing_id())
    return with_host(clean_links(links)).withColumns(
        {
            "is_self_link": col("host").contains(profile.site_token),
            "bad_url": col("host") == BAD_HOST,
            "link_id": link_id(col("url"), col("hed")),
            "link_instance_id": instance_id(*id_columns),
        }
    )
