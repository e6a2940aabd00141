"""Co-occurrence reports for hosts featured above the logo in the same capture."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    inline,
    lit,
    struct,
    transform,
)

from ledeline.functions.links import is_featured
from ledeline.graphs.communities import find_communities
from ledeline.graphs.cooccurrence import CooccurrenceGraph
from ledeline.graphs.pagerank import pagerank
from ledeline.operators.enrich import with_known_host
from ledeline.operators.ordering import top_n_per_group
from ledeline.operators.skew import join_in_tiles, join_summary
from ledeline.workspace import materialize, materialize_as_parquet


def _featured_hosts(cleaned_links: DataFrame) -> DataFrame:
    return materialize(
        with_known_host(cleaned_links.where(is_featured()))
        .select("page_dt", "host")
        .distinct()
    )


def _largest_captures_per_host(featured: DataFrame, n: int) -> DataFrame:
    """Return the capture count and ``n`` largest captures (``crowded``) of each host in more than ``n`` captures."""
    with_sizes = join_summary(featured, featured.groupBy("page_dt").count(), "page_dt")
    top_captures = top_n_per_group(
        with_sizes, ["host"], [desc("count"), "page_dt"], n, "rank"
    )
    largest = top_captures.groupBy("host").agg(collect_list("page_dt").alias("crowded"))
    hosts = (
        featured.groupBy("host")
        .agg(count("*").alias("captures"))
        .where(col("captures") > n)
    )
    return materialize_as_parquet(
        hosts.join(largest, "host", "left").withColumn(
            "crowded", coalesce("crowded", array())
        )
    )


def _candidate_pairs(featured: DataFrame, hosts: DataFrame) -> DataFrame:
    """Count co-occurrences of each host pair ``a < b``, excluding captures in either host's ``crowded`` list."""
    eligible = featured.join(hosts, "host").where(
        ~array_contains("crowded", col("page_dt"))
    )
    eligible = materialize_as_parquet(eligible.select("page_dt", "host"))
    pairs = join_in_tiles(
        eligible.toDF("page_dt", "a"), eligible.toDF("page_dt", "b"), ["page_dt"]
    )
    by_pair = pairs.where(col("a") < col("b")).groupBy("a", "b")
    return by_pair.agg(count("*").alias("together"), F.min("page_dt").alias("page_dt"))


def _host_graph(cleaned_links: DataFrame) -> CooccurrenceGraph:
    return CooccurrenceGraph.of_groups(
        _featured_hosts(cleaned_links).toDF("group", "node")
    )


def featured_host_pairs(cleaned_links: DataFrame, min_together: int = 3) -> DataFrame:
    """Return host pairs featured together in at least ``min_together`` captures, with their lift.

    A qualifying pair's smallest shared capture cannot be among either host's ``min_together - 1`` largest.
    Those captures are therefore excluded from the self-join and only looked up for the resulting candidate pairs.
    """
    featured = _featured_hosts(cleaned_links)
    hosts = _largest_captures_per_host(featured, min_together - 1)
    pairs = materialize_as_parquet(
        _candidate_pairs(featured, hosts)
        .join(hosts.toDF("a", "captures_a", "crowded_a"), "a")
        .join(hosts.toDF("b", "captures_b", "crowded_b"), "b")
    )

    def build_keys(captures: Column, host_col: str) -> Column:
        return transform(
            captures,
            lambda capture: struct(
                capture.alias("page_dt"), col(host_col).alias("host")
            ),
        )

    pair_cols = ["a", "b", "captures_a", "captures_b"]
    join_keys = concat(
        build_keys(col("crowded_a"), "b"),
        build_keys(array_except("crowded_b", "crowded_a"), "a"),
    )
    lookups = pairs.select(*pair_cols, lit(1).alias("together"), inline(join_keys))
    pair_counts = pairs.unionByName(
        lookups.join(featured, ["page_dt", "host"], "left_semi"),
        allowMissingColumns=True,
    )
    together = col("together")
    total_captures = featured.select(count_distinct("page_dt")).scalar()
    return (
        pair_counts.groupBy(*pair_cols)
        .agg(
            F.sum(together).alias("together"), F.min("page_dt").alias("first_together")
        )
        .where(together >= min_together)
        .select(
            col("a").alias("host_a"),
            col("b").alias("host_b"),
            "together",
            "captures_a",
            "captures_b",
            (together / col("captures_a") * total_captures / col("captures_b")).alias(
                "lift"
            ),
            "first_together",
        )
    )


def host_centrality(cleaned_links: DataFrame) -> DataFrame:
    """Compute each featured host's PageRank, weighting edges by the number of captures that feature both hosts."""
    graph = _host_graph(cleaned_links)
    ranked = graph.nodes.join(pagerank(graph), "node").join(
        graph.neighbours(), "node", "left"
    )
    return ranked.fillna({"neighbours": 0}).select(
        col("node").alias("host"), "neighbours", "strength", "score"
    )


def host_communities(cleaned_links: DataFrame) -> DataFrame:
    """Detect communities of hosts often featured together, each labelled by its lexicographically smallest host."""
    graph = _host_graph(cleaned_links)
    assignments = find_communities(graph)
    communities = assignments.groupBy("community").agg(
        F.min("node").alias("lowest"), count("*").alias("members")
    )
    return graph.nodes.join(
        join_summary(assignments, communities, "community"), "node", "left"
    ).select(
        col("node").alias("host"),
        "strength",
        coalesce("lowest", "node").alias("community"),
        coalesce("members", lit(1)).alias("members"),
    )
