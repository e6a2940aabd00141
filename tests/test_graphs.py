"""Tests for graph algorithms, checked against dense-matrix reference implementations."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledeline.graphs import pagerank
from ledeline.graphs.communities import find_communities
from ledeline.graphs.components import connected_components
from ledeline.graphs.cooccurrence import CooccurrenceGraph
from ledeline.queries import studies
from ledeline.reports import host_graph
from tests.support import (
    run_sql_with_shared_relations,
    assert_same_rows,
    parse_datetime,
    make_df,
    make_link_row,
)

# A star, a pair, an isolated node, and three overlapping cliques with extra internal and external edges.
GROUPS = [
    "ha",
    "hb",
    "hc",
    "hc",
    "xy",
    "z",
    "klmn",
    "klmn",
    "mnopq",
    "kl",
    "kq",
    "oa",
    "oa",
    "oa",
    "oa",
    "oa",
]


def build_adjacency_matrix(groups: list) -> tuple[list[str], np.ndarray]:
    nodes = sorted({node for group in groups for node in group})
    incidence = np.array([[node in group for node in nodes] for group in groups], int)
    return nodes, (incidence.T @ incidence) * (1 - np.eye(len(nodes), dtype=int))


def featured_hosts_per_capture(folder: str) -> list[list[str]]:
    return [
        row["hosts"]
        for row in run_sql_with_shared_relations(
            folder, "SELECT list(host) AS hosts FROM featured_hosts GROUP BY page_dt"
        )
    ]


def build_graph(spark, groups: list, max_paired: int) -> CooccurrenceGraph:
    memberships = [
        (group_id, node) for group_id, group in enumerate(groups) for node in group
    ]
    return CooccurrenceGraph.of_groups(
        spark.createDataFrame(memberships, ["group", "node"]), max_paired
    )


def reference_centrality(groups: list, node_col: str) -> list[dict]:
    nodes, weights = build_adjacency_matrix(groups)
    transition_weights = np.where(weights.sum(axis=0) > 0, weights, 1)
    coefficients = np.eye(
        len(nodes)
    ) - 0.85 * transition_weights / transition_weights.sum(axis=0)
    scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    return [
        {
            node_col: node,
            "neighbours": int(np.count_nonzero(row)),
            "strength": int(row.sum()),
            "score": float(score),
        }
        for node, row, score in zip(nodes, weights, scores)
    ]


def assert_modularity_locally_optimal(
    groups: list, communities: dict[str, str]
) -> None:
    nodes, weights = build_adjacency_matrix(groups)
    labels = np.array([nodes.index(communities.get(node, node)) for node in nodes])
    normalized_weights = weights / weights.sum()
    modularity_matrix = normalized_weights - np.outer(
        normalized_weights.sum(axis=0), normalized_weights.sum(axis=0)
    )

    def modularity(assignment: np.ndarray) -> float:
        return modularity_matrix[assignment[:, None] == assignment].sum()

    move_masks = [
        *np.eye(len(nodes), dtype=bool),
        *(labels == label for label in set(labels)),
    ]
    best_modularity = max(
        modularity(np.where(mask, target, labels))
        for mask in move_masks
        for target in {*labels, -1}
    )
    assert 0.2 < modularity(labels) >= best_modularity - 0.001


def test_host_centrality_matches_exact_pagerank(spark, sample_tables):
    assert_same_rows(
        studies.host_centrality(spark, sample_tables),
        reference_centrality(featured_hosts_per_capture(sample_tables), "host"),
    )


def test_clique_and_hub_handling_does_not_affect_centrality(spark, monkeypatch):
    monkeypatch.setattr(pagerank, "HUB_EDGES", 2)
    graph = build_graph(spark, GROUPS, max_paired=3)
    actual_df = (
        graph.nodes.join(pagerank.pagerank(graph), "node")
        .join(graph.neighbours(), "node", "left")
        .fillna(0)
    )
    assert_same_rows(actual_df, reference_centrality(GROUPS, "node"))


def test_host_communities(spark, sample_tables):
    groups = [*featured_hosts_per_capture(sample_tables), ["alone"]]
    rows = [
        make_link_row(
            parse_datetime("2010-01-01") + timedelta(hours=group_id),
            pos,
            f"http://{host}",
            role="top",
        )
        for group_id, hosts in enumerate(groups)
        for pos, host in enumerate(hosts)
    ]
    actual = sorted(
        host_graph.host_communities(make_df(spark, "raw_links", rows)).collect()
    )
    hosts, weights = build_adjacency_matrix(groups)
    assert [(row.host, row.strength) for row in actual] == list(
        zip(hosts, weights.sum(axis=1))
    )
    for row in actual:
        members = [other.host for other in actual if other.community == row.community]
        assert (row.community, row.members) == (min(members), len(members))
    assert ("alone", 0, "alone", 1) in actual
    assert_modularity_locally_optimal(
        groups, {row.host: row.community for row in actual}
    )


def test_finds_communities_in_graph_with_cliques(spark):
    actual = dict(find_communities(build_graph(spark, GROUPS, max_paired=3)).collect())
    assert actual["o"] == actual["a"] != actual["k"]
    assert_modularity_locally_optimal(GROUPS, actual)
    assert (
        dict(find_communities(build_graph(spark, GROUPS, max_paired=100)).collect())
        == actual
    )


def test_recovers_planted_communities(spark):
    communities = ["abcde", "fghij", "klmno"]
    actual = dict(
        find_communities(
            build_graph(spark, [*communities * 3, "af", "gk"], max_paired=5)
        ).collect()
    )
    assert [len({actual[node] for node in community}) for community in communities] == [
        1,
        1,
        1,
    ]
    assert len(set(actual.values())) == 3


def test_large_group_is_not_materialized_as_edges(spark):
    graph = CooccurrenceGraph.of_groups(
        spark.range(200_000).select(lit(1).alias("group"), col("id").alias("node"))
    )
    assert graph.edges.isEmpty()
    assert graph.neighbours().groupBy("neighbours").count().collect() == [
        (199_999, 200_000)
    ]
    assert find_communities(graph).groupBy("community").count().collect() == [
        (0, 200_000)
    ]


def test_large_capture_is_counted_without_pairwise_expansion(spark):
    large_capture_rows = [
        make_link_row("2010-01-01", pos, f"http://h{pos}", role="top")
        for pos in range(30_000)
    ]
    singleton_rows = [
        make_link_row(
            parse_datetime("2011-01-01") + timedelta(seconds=i), 0, row[2], role="top"
        )
        for i, row in enumerate(large_capture_rows * 2)
    ]
    pair_rows = [
        make_link_row(f"2012-01-0{day}", pos, f"http://h{pos}", role="top")
        for day in (1, 2)
        for pos in (0, 1)
    ]
    [pair] = host_graph.featured_host_pairs(
        make_df(spark, "raw_links", large_capture_rows + singleton_rows + pair_rows)
    ).collect()
    assert (pair.host_a, pair.host_b, pair.together, pair.first_together) == (
        "h0",
        "h1",
        3,
        large_capture_rows[0][0],
    )


def test_overlapping_large_captures_produce_few_candidate_pairs(spark):
    large_captures = [
        (f"2010-01-0{1 + (host + offset) % 5}", f"h{host}")
        for host in range(5000)
        for offset in (0, 1)
    ]
    small_captures = [
        (
            parse_datetime("2011-01-01") + timedelta(seconds=host // 10 * 5 + host % 5),
            f"h{host}",
        )
        for host in range(5000)
    ]
    rows = [
        make_link_row(page_dt, pos, f"http://{host}", role="top")
        for pos, (page_dt, host) in enumerate(large_captures + small_captures)
    ]
    links_df = make_df(spark, "raw_links", rows)
    featured_df = host_graph._featured_hosts(links_df)
    assert (
        host_graph._candidate_pairs(
            featured_df, host_graph._largest_captures_per_host(featured_df, 2)
        ).count()
        == 2500
    )
    assert host_graph.featured_host_pairs(links_df).groupBy(
        "together"
    ).count().collect() == [(3, 2500)]


@pytest.mark.parametrize("edges_per_task", [100, 1000])
def test_connected_components_of_long_chain_and_large_star(spark, edges_per_task):
    chain = [(node, node + 1) for node in range(300)]
    star = [(2000, leaf) for leaf in range(1000, 1200)]
    edges = chain + star + [(500, 501)] * 3
    components = dict(
        connected_components(
            spark.createDataFrame(edges, "a int, b int"), edges_per_task
        ).collect()
    )
    assert sorted(Counter(components.values()).values()) == [2, 201, 301]
    assert all(components[a] == components[b] for a, b in edges)
