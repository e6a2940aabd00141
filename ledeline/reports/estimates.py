"""Approximate aggregations using bounded-size sketches, for metrics that are expensive to compute exactly."""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    percentile_approx,
    sequence,
    substring_index,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
    xxhash64,
)

from ledeline.functions.links import LINK_KEY, role_rank, role_name
from ledeline.functions.times import (
    half_year_index,
    half_year_label,
    month_start,
    seconds_between,
    year_half,
)
from ledeline.operators.enrich import with_host, with_known_host
from ledeline.workspace import materialize

# Sketches with 2^14 entries typically have under 1% relative error and are nearly exact at low cardinality.
_LOG_SKETCH_SIZE = 14
_QUANTILE_ACCURACY = 2000

_DISTINCT_COUNT_KEYS = {"links": LINK_KEY, "urls": ["url"], "hosts": ["host"]}


def monthly_summaries(clean: DataFrame) -> DataFrame:
    """Compute each month's appearance count and HyperLogLog sketches of its ``links``, ``urls`` and ``hosts``.

    Values are hashed first because the sketch would skip an empty string.
    """
    sketches = [
        hll_sketch_agg(xxhash64(*key), _LOG_SKETCH_SIZE).alias(name)
        for name, key in _DISTINCT_COUNT_KEYS.items()
    ]
    by_month = with_host(clean).groupBy(
        month_start(col("page_dt")).alias("month_start")
    )
    return by_month.agg(count("*").alias("appearances"), *sketches)


def distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct links, URLs and hosts per month, per half-year and overall, using only ``monthly_summaries``."""
    month = col("month_start")
    periods = array(
        substring_index(month.cast("string"), "-", 2), year_half(month), lit("ALL")
    )
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"est_{name}")
        for name in _DISTINCT_COUNT_KEYS
    ]
    by_period = summaries.withColumn("period", explode(periods)).groupBy("period")
    return by_period.agg(F.sum("appearances").alias("appearances"), *estimates)


def _heavy_hitter_candidates(hashes: DataFrame, n_counters: int) -> DataFrame:
    """Return at most ``n_counters`` values of ``link``, including all with a row share of at least ``2 / n_counters``.

    Each partition builds a Misra-Gries (1982) summary with ``n_counters`` counters, which are then summed by value.
    """

    def summarise_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(index=pd.Index([], "int64"), dtype="int64")
        for batch in batches:
            counters = (
                pd.concat([counters, batch["link"].value_counts()])
                .groupby(level=0)
                .sum()
            )
            counters -= counters.nlargest(n_counters + 1).iloc[n_counters:].sum()
            counters = counters[counters > 0]
        yield pd.DataFrame({"link": counters.index, "n": counters.to_numpy()})

    totals = (
        hashes.mapInPandas(summarise_partition, "link bigint, n bigint")
        .groupBy("link")
        .agg(F.sum("n").alias("n"))
    )
    return totals.orderBy(desc("n"), "link").limit(n_counters).select("link")


def frequent_links(clean: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the links that account for at least ``min_share`` of all rows.

    The first pass finds candidates using ``2 / min_share`` counters, which guarantees no false negatives. The second
    counts those candidates and groups all other rows into one bucket, so neither pass shuffles the long tail.
    """
    hashed = clean.withColumn("link", xxhash64(*LINK_KEY))
    candidates = _heavy_hitter_candidates(
        hashed.select("link"), math.ceil(2 / min_share)
    )
    flagged = hashed.join(
        broadcast(candidates.withColumn("is_candidate", lit(True))), "link", "left"
    )
    counts = flagged.groupBy(
        *[when(col("is_candidate"), col(name)).alias(name) for name in LINK_KEY]
    )
    counts = counts.agg(count("*").alias("est_appearances"))
    with_total = counts.withColumn(
        "total_rows", F.sum("est_appearances").over(Window.partitionBy())
    )
    return with_total.dropna(subset="url").where(
        col("est_appearances") / col("total_rows") >= min_share
    )


def lifetime_quantiles(clean: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 URL lifetime in seconds, by first-seen half-year and highest role."""
    url_lifetimes = clean.groupBy("url").agg(
        year_half(F.min("page_dt")).alias("year_half"),
        role_name(F.max(role_rank())).alias("best_role"),
        seconds_between(F.min("page_dt"), F.max("page_dt")).alias("lifetime"),
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lifetime", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return url_lifetimes.groupBy("year_half", "best_role").agg(
        count("*").alias("n_urls"),
        *[
            quantiles[i].alias(f"p{percentile}")
            for i, percentile in enumerate(percentiles)
        ],
    )


def host_overlap(clean: DataFrame) -> DataFrame:
    """Estimate the host union size and Jaccard index for each pair of half-years, using one theta sketch per half-year."""
    by_half_year = with_known_host(clean).groupBy(
        half_year_index(col("page_dt")).alias("half")
    )
    sketches = materialize(
        by_half_year.agg(
            theta_sketch_agg(xxhash64("host"), _LOG_SKETCH_SIZE).alias("hosts")
        )
    )
    half_a, half_b = col("a"), col("b")
    candidate_halves = explode(sequence(half_a, col("last_half")))
    left_sketches = sketches.toDF("a", "hosts_a").withColumn(
        "last_half", F.max(half_a).over(Window.partitionBy())
    )
    pairs = (
        left_sketches.withColumn("b", candidate_halves)
        .where(half_a < half_b)
        .join(sketches.toDF("b", "hosts_b"), "b")
    )
    union_size = theta_sketch_estimate(
        theta_union("hosts_a", "hosts_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(theta_intersection("hosts_a", "hosts_b"))
    return pairs.select(
        half_year_label(half_a).alias("half_a"),
        half_year_label(half_b).alias("half_b"),
        (half_b - half_a).alias("halves_apart"),
        union_size.alias("est_union"),
        least(intersection_size / union_size, lit(1.0)).alias("est_jaccard"),
    )
