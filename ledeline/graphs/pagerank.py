"""Weighted PageRank of an undirected graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from ledeline.graphs.cooccurrence import CooccurrenceGraph
from ledeline.operators.skew import join_in_tiles, join_summary
from ledeline.workspace import materialize, materialize_as_parquet

_STEPS_PER_CHECKPOINT = 6

# Nodes above this degree have their edges split across tasks to limit skew.
HUB_EDGES = 250_000


def _chebyshev_weights(damping: float, tolerance: float) -> list[float]:
    """Return the weights of Chebyshev's semi-iterative method (Golub and Varga, 1961), one per required iteration."""
    rate = damping / (1 + math.sqrt(1 - damping**2))
    weights = [1.0, 2 / (2 - damping**2)]
    while 2 * rate ** len(weights) > tolerance:
        weights.append(1 / (1 - damping**2 * weights[-1] / 4))
    return weights


def _clique_contributions(graph: CooccurrenceGraph, ranks: DataFrame) -> DataFrame:
    """Compute the rank each clique member ``b`` receives: the clique's total contribution minus its own."""
    contribs = graph.cliques.join(graph.nodes.join(ranks, "node"), "node")
    contribs = contribs.select(
        "group", col("node").alias("b"), (col("rank") / col("strength")).alias("part")
    )
    with_totals = join_summary(
        contribs, contribs.groupBy("group").agg(F.sum("part").alias("pool")), "group"
    )
    return with_totals.select(
        "b", lit(1.0).alias("share"), (col("pool") - col("part")).alias("rank")
    )


def pagerank(
    graph: CooccurrenceGraph, damping: float = 0.85, tolerance: float = 2e-9
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    Teleportation and dangling-node mass are distributed uniformly, so scores are proportional to the solution of
    ``rank = 1 + damping * inflow(rank)``, whose sum is known in advance. An undirected graph has a real spectrum,
    which lets Chebyshev's method reach ``tolerance`` in under a third of the power method's iterations.
    """
    initial_rank = when(col("strength") > 0, 1 / (1 - damping)).otherwise(1.0)
    total_rank, has_edges = graph.nodes.agg(
        F.sum(initial_rank), F.max("strength") > 0
    ).first()
    has_hubs = (
        not graph.edges.groupBy("a").count().where(col("count") > HUB_EDGES).isEmpty()
    )
    ranks = graph.nodes.select(
        "node", initial_rank.alias("rank"), initial_rank.alias("former")
    )

    # Zero-weight self-loops carry each node's current and previous rank into its aggregation.
    normalized_edges = graph.edges.withColumnRenamed("a", "node").join(
        graph.nodes, "node"
    )
    normalized_edges = normalized_edges.select(
        "node", "b", (col("weight") / col("strength")).alias("share")
    )
    transitions = materialize(
        normalized_edges.union(graph.nodes.select("node", "node", lit(0.0)))
    )
    current_rank, previous_rank = (
        F.max(when(col("node") == col("b"), col(name))) for name in ("rank", "former")
    )
    updated_rank = 1 + damping * F.sum(col("share") * col("rank"))

    for step, weight in enumerate(
        _chebyshev_weights(damping, tolerance) if has_edges else [], start=1
    ):
        if has_hubs:
            contribs = join_in_tiles(transitions, ranks, ["node"], HUB_EDGES)
        else:
            contribs = transitions.join(ranks.hint("shuffle_hash"), "node")
        if graph.cliques is not None:
            contribs = contribs.unionByName(
                _clique_contributions(graph, ranks), allowMissingColumns=True
            )
        extrapolated_rank = previous_rank + weight * (updated_rank - previous_rank)
        ranks = (
            contribs.groupBy("b")
            .agg(extrapolated_rank, current_rank)
            .toDF("node", "rank", "former")
        )
        if graph.cliques is not None or step % _STEPS_PER_CHECKPOINT == 0:
            ranks = materialize_as_parquet(ranks)
    return ranks.select("node", (col("rank") / lit(total_rank)).alias("score"))
