"""URL reports: cleaning audit, URL variants and legacy ID collisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_distinct, struct, when

from ledeline.functions.links import LINK_KEY, legacy_link_id
from ledeline.functions.urls import (
    BAD_HOST,
    article_key,
    has_scheme_typo,
    is_web_url,
    repair_url,
    url_host,
)
from ledeline.operators.enrich import with_known_host
from ledeline.workspace import materialize, materialize_as_parquet


def url_cleaning_audit(links: DataFrame) -> DataFrame:
    """Return each raw URL that cleaning drops, changes or finds no host for, with its row count and time range."""
    url_stats = (
        links.where(col("url").isNotNull())
        .groupBy(col("url").alias("raw_url"))
        .agg(
            count("*").alias("n_rows"),
            F.min("page_dt").alias("first_seen"),
            F.max("page_dt").alias("last_seen"),
        )
    )
    raw = col("raw_url")
    is_valid = is_web_url(raw)
    repaired = repair_url(raw)
    action = (
        when(~is_valid, "dropped")
        .when(has_scheme_typo(raw), "repaired")
        .when(repaired != raw, "trimmed")
    )
    # Materialize first, or Spark would push the final filter below the aggregation and evaluate it on every row.
    audit = materialize(url_stats).select(
        raw,
        action.otherwise("kept").alias("action"),
        when(is_valid, repaired).alias("clean_url"),
        when(is_valid, url_host(repaired)).alias("host"),
        "n_rows",
        "first_seen",
        "last_seen",
    )
    return audit.where((col("action") != "kept") | (col("host") == BAD_HOST))


def url_variants(cleaned_links: DataFrame) -> DataFrame:
    """Return articles linked under multiple URL variants, with the variant that appears in the most captures.

    Variants are identified among the distinct URLs first, so only their appearances need to be counted.
    """
    urls = with_known_host(cleaned_links.select("url").distinct())
    keyed_urls = materialize(
        urls.select("url", article_key(col("url"), col("host")).alias("article_key"))
    )
    duplicate_keys = keyed_urls.groupBy("article_key").count().where(col("count") > 1)
    variants = materialize_as_parquet(
        keyed_urls.join(duplicate_keys, "article_key", "left_semi")
    )
    appearances = materialize(
        cleaned_links.join(variants, "url")
        .select("article_key", "url", "page_dt")
        .distinct()
    )
    most_frequent_url = F.min(struct(-col("count"), "url"))["url"]
    capture_counts = appearances.groupBy("article_key").agg(
        count_distinct("page_dt").alias("captures")
    )
    return (
        appearances.groupBy("article_key", "url")
        .count()
        .groupBy("article_key")
        .agg(count("*").alias("variants"), most_frequent_url.alias("main_url"))
        .join(capture_counts, "article_key")
        .select("article_key", "variants", "captures", "main_url")
    )


def legacy_link_id_map(cleaned_links: DataFrame) -> DataFrame:
    """Map each link to its legacy 32-bit ID, with counts of links sharing that ID and sharing the same hash input.

    The windows run over distinct links, so each window partition holds only links whose hashes collide.
    """
    ids = (
        cleaned_links.select(*LINK_KEY)
        .distinct()
        .withColumn("legacy_id", legacy_link_id(col("url"), col("hed")))
    )
    return ids.withColumns(
        {
            "links_sharing_id": count("*").over(Window.partitionBy("legacy_id")),
            "links_sharing_text": count("*").over(
                Window.partitionBy("legacy_id", concat("hed", "url"))
            ),
        }
    )
