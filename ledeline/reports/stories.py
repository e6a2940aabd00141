"""Identify links and near-duplicate headlines that refer to the same story."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    least,
    length,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ledeline.functions.links import LINK_KEY
from ledeline.functions.text import tokenize
from ledeline.functions.times import hours_interval, seconds_between, time_bucket
from ledeline.graphs.components import connected_components
from ledeline.operators.skew import join_in_tiles, join_summary
from ledeline.reports.headlines import distinct_headlines
from ledeline.workspace import materialize, materialize_as_parquet

# Shorter headlines, such as "More...", are shared by unrelated links.
MIN_SHARED_HEADLINE_LENGTH = 20

# Headlines with fewer distinct terms are too short to compare.
MIN_TERMS = 4

# Headlines with up to this many terms are indexed by term pairs; longer ones would generate too many signatures.
_MAX_TERMS_FOR_WORD_PAIRS = 24


def story_threads(cleaned_links: DataFrame) -> DataFrame:
    """Group links into threads: the connected components formed by shared URLs and shared long headlines.

    URLs that share a headline are each connected to the minimum URL, so there are no more edges than links.
    """
    links = materialize(
        cleaned_links.groupBy(*LINK_KEY).agg(
            F.min("page_dt").alias("first_seen"), F.max("page_dt").alias("last_seen")
        )
    )
    eligible = links.where(length("hed") >= MIN_SHARED_HEADLINE_LENGTH)
    hubs = (
        eligible.groupBy("hed")
        .agg(F.min("url").alias("b"), count("*").alias("urls"))
        .where(col("urls") > 1)
    )
    edges = (
        join_summary(eligible, hubs, "hed")
        .select(col("url").alias("a"), "b")
        .distinct()
    )
    components = connected_components(materialize_as_parquet(edges))
    threaded_links = links.join(components.toDF("url", "thread"), "url", "left")
    threaded_links = materialize(
        threaded_links.withColumn("thread", coalesce("thread", "url"))
    )
    threads = threaded_links.groupBy("thread").agg(
        F.min("url").alias("thread_url"),
        count("*").alias("thread_links"),
        count_distinct("url").alias("thread_urls"),
        F.min("first_seen").alias("thread_start"),
        F.max("last_seen").alias("thread_end"),
    )
    return join_summary(
        threaded_links.select(*LINK_KEY, "thread"), threads, "thread"
    ).drop("thread")


def _sort_terms_by_frequency(headlines: DataFrame) -> DataFrame:
    """Return each ``headline`` (``size``, ``id``, ``first_seen``) with its ``terms`` sorted by ascending frequency."""
    terms = headlines.select("id", "first_seen", explode("terms").alias("term"))
    return (
        join_summary(terms, terms.groupBy("term").count(), "term")
        .groupBy("id", "first_seen")
        .agg(
            count("*").alias("size"),
            sort_array(collect_list(struct("count", "term")))["term"].alias("terms"),
        )
        .select(struct("size", "id", "first_seen").alias("headline"), "terms")
    )


def _prefix_signatures(min_overlap_ratio: Fraction, threshold: Fraction) -> Column:
    """Build prefix signatures that cover the rarest shared terms of any match meeting ``min_overlap_ratio``."""
    n_terms = size("terms")
    unmatched_ratio = 1 - min_overlap_ratio
    max_unmatched = floor(
        n_terms * unmatched_ratio.numerator / unmatched_ratio.denominator
    ).cast("int")
    term_hashes = transform(
        F.slice("terms", 1, max_unmatched + 1), lambda term: xxhash64(term)
    )
    pair_hashes = flatten(
        transform(
            F.slice("terms", 1, max_unmatched + 2),
            lambda second, i: transform(
                F.slice("terms", 1, i), lambda first: xxhash64(first, second)
            ),
        )
    )
    may_match_long = (
        n_terms * threshold.denominator
        > _MAX_TERMS_FOR_WORD_PAIRS * threshold.numerator
    )
    is_long = n_terms > _MAX_TERMS_FOR_WORD_PAIRS
    return (
        when(is_long, term_hashes)
        .when(may_match_long, concat(pair_hashes, term_hashes))
        .otherwise(pair_hashes)
    )


def _candidates(
    headlines: DataFrame, threshold: Fraction, within_hours: int
) -> DataFrame:
    """Return (``shorter``, ``longer``) ID pairs of headlines that share a signature and are close in size and time.

    The shorter side needs a higher overlap ratio, so it has fewer signatures and is replicated into two time buckets.
    """
    sorted_terms = materialize(_sort_terms_by_frequency(headlines))
    first_seen = col("headline.first_seen")
    max_gap = hours_interval(within_hours)

    def build_index(
        side: str, min_overlap_ratio: Fraction, *timestamps: Column
    ) -> DataFrame:
        return (
            sorted_terms.select(
                "headline",
                explode_outer(_prefix_signatures(min_overlap_ratio, threshold)).alias(
                    "signature"
                ),
            )
            .withColumn(
                "slot",
                explode(
                    array(*[time_bucket(ts, 2 * within_hours) for ts in timestamps])
                ),
            )
            .withColumnRenamed("headline", side)
        )

    longer_index = materialize_as_parquet(build_index("longer", threshold, first_seen))
    shorter_index = build_index(
        "shorter",
        2 * threshold / (1 + threshold),
        first_seen - max_gap,
        first_seen + max_gap,
    )
    shorter = col("shorter")
    longer = col("longer")
    return (
        join_in_tiles(longer_index, shorter_index, ["slot", "signature"])
        .where(
            (shorter < longer)
            & (F.abs(longer["first_seen"] - shorter["first_seen"]) <= max_gap)
        )
        .where(
            shorter["size"] * threshold.denominator
            >= longer["size"] * threshold.numerator
        )
        .select(shorter["id"].alias("shorter"), longer["id"].alias("longer"))
        .distinct()
    )


def same_story_headlines(
    links: DataFrame, min_similarity: float = 0.6, within_hours: int = 48
) -> DataFrame:
    """Find all pairs of near-duplicate headlines first seen within ``within_hours`` of each other.

    Similarity is the Jaccard index of the term sets. Extended prefix filtering (Wang, Li and Feng, 2012) compares only
    headlines that share rare terms in adjacent time buckets, with no false negatives.
    """
    threshold = Fraction(str(min_similarity))
    if not Fraction(1, MIN_TERMS) < threshold <= 1:
        raise ValueError(
            f"min_similarity must be above {1 / MIN_TERMS} and at most 1, so that matches share two words."
        )
    tokenized = distinct_headlines(links).select(
        monotonically_increasing_id().alias("id"),
        "hed",
        "first_seen",
        array_distinct(tokenize(col("hed"))).alias("terms"),
    )
    headlines = materialize(tokenized).where(size("terms") >= MIN_TERMS)
    pairs = _candidates(headlines, threshold, within_hours)
    for side in pairs.columns:
        details = headlines.select(
            col("id").alias(side),
            struct("first_seen", "hed", "terms").alias("headline"),
        )
        pairs = (
            pairs.join(details, side).withColumn(side, col("headline")).drop("headline")
        )

    intersection_size = size(array_intersect("shorter.terms", "longer.terms"))
    union_size = size("shorter.terms") + size("longer.terms") - intersection_size
    earlier = least("shorter", "longer")
    later = greatest("shorter", "longer")
    return pairs.where(
        intersection_size * threshold.denominator >= union_size * threshold.numerator
    ).select(
        earlier["hed"].alias("hed_a"),
        later["hed"].alias("hed_b"),
        (intersection_size / union_size).alias("similarity"),
        seconds_between(earlier["first_seen"], later["first_seen"]).alias(
            "seconds_apart"
        ),
    )
