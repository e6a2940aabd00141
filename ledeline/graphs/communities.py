"""Modularity-based community detection using parallel Louvain moves and merges (Blondel et al., 2008)."""

from __future__ import annotations

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from ledeline.graphs.cooccurrence import CooccurrenceGraph, group_equivalent_nodes
from ledeline.operators.ordering import top_n_per_group
from ledeline.operators.skew import choose_join_hint, join_in_tiles, join_summary
from ledeline.workspace import materialize_as_parquet

_EPSILON = 1e-12
_MOVER_COLUMNS = ["mover", "size", "home", "home_mass"]
_TARGET_COLUMNS = ["target", "target_mass"]


@dataclass(frozen=True)
class _CandidateMoves:
    """The best candidate move for each mover (a ``node`` or a whole ``community``) under one community assignment."""

    members: DataFrame
    mover: str
    table: DataFrame
    modularity: float
    total_gain: float
    best_gain: float
    best_mover: object


def _best_change(mover_col: str, total_strength: int) -> list[Column]:
    """Aggregate a mover's edge weights per ``target`` community into its modularity contribution and best move."""
    size = col("size")
    source = col("home")
    source_mass = col("home_mass")
    is_internal = col("target") == source
    target_score = col("weight") - size / total_strength * col("target_mass")
    best = F.max(
        when(
            ~is_internal,
            struct(target_score.alias("attraction"), "target_mass", "target"),
        )
    )
    internal_weight = F.sum(when(is_internal, col("weight")).otherwise(0))
    source_score = (
        internal_weight - size / total_strength * (source_mass - size)
        if mover_col == "node"
        else lit(0.0)
    )
    is_larger_target = (best["target_mass"] > source_mass) | (
        (best["target_mass"] == source_mass) & (best["target"] < source)
    )
    return [
        (
            (internal_weight - size / total_strength * source_mass) / total_strength
        ).alias("modularity"),
        greatest(
            2 * (best["attraction"] - source_score) / total_strength, lit(0.0)
        ).alias("gain"),
        best["target"].alias("target"),
        is_larger_target.alias("uphill"),
    ]


class _ModularityOptimizer:
    """Evaluates and applies moves. Weights are summed as integers before scaling, so partitioning cannot affect results."""

    def __init__(self, graph: CooccurrenceGraph, tolerance: float):
        total_strength = graph.nodes.agg(F.sum("strength")).first()[0]
        self._members = _connected_members(graph)
        self._hint = choose_join_hint(graph.nodes.select("node"))
        self._best_change = {
            mover_col: _best_change(mover_col, total_strength)
            for mover_col in ("node", "community")
        }
        self._can_matter = 4 * col("size") / total_strength > tolerance

    def _ties(self, source_df: DataFrame, target_df: DataFrame) -> DataFrame:
        """Compute per-group edge weights from each mover to its current community and its candidate communities.

        Movers large enough to gain more than the tolerance (at most ``4 / tolerance``) evaluate every candidate. The
        rest evaluate only the most frequent community in each of their groups, so cost is never quadratic in group size.
        """
        movers = (
            self._members.toDF("group", "a")
            .join(source_df, "a")
            .groupBy("group", *_MOVER_COLUMNS)
            .count()
        )
        targets = (
            self._members.toDF("group", "b")
            .join(target_df, "b")
            .groupBy("group", *_TARGET_COLUMNS)
        )
        targets = materialize_as_parquet(targets.agg(count("*").alias("present")))
        frequency_order = [desc("present"), "target_mass", "target"]
        top_targets = top_n_per_group(
            targets, ["group"], frequency_order, 1, "rank"
        ).drop("rank")
        is_internal = col("target") == col("home")
        internal_df = movers.withColumn("target", col("home")).join(
            targets, ["group", "target"]
        )
        pairs = join_in_tiles(targets, movers.where(self._can_matter), ["group"])
        external_df = pairs.unionByName(
            join_summary(movers.where(~self._can_matter), top_targets, "group")
        ).where(~is_internal)
        weight = col("count") * (col("present") - is_internal.cast("int"))
        return internal_df.unionByName(external_df).select(
            *_MOVER_COLUMNS, *_TARGET_COLUMNS, weight.alias("weight")
        )

    def offers(self, members: DataFrame, mover_col: str) -> _CandidateMoves:
        """Evaluate candidate moves for the assignment in ``members`` (``node``, ``strength``, ``community``)."""
        community_strengths = members.groupBy("community").agg(
            F.sum("strength").alias("mass")
        )
        assignments = self._hint(
            members.join(self._hint(community_strengths), "community")
        )
        size_col = "strength" if mover_col == "node" else "mass"
        source_df = assignments.select(
            "node", mover_col, size_col, "community", "mass"
        ).toDF("a", *_MOVER_COLUMNS)
        target_df = assignments.select("node", "community", "mass").toDF(
            "b", *_TARGET_COLUMNS
        )
        weights = (
            self._ties(source_df, target_df)
            .groupBy(*_MOVER_COLUMNS, *_TARGET_COLUMNS)
            .agg(F.sum("weight").alias("weight"))
        )
        moves_df = materialize_as_parquet(
            weights.groupBy(*_MOVER_COLUMNS).agg(*self._best_change[mover_col])
        )
        best = F.max(struct("gain", "mover"))
        summary = moves_df.agg(
            F.sum("modularity"), F.sum("gain"), best["gain"], best["mover"]
        )
        return _CandidateMoves(members, mover_col, moves_df, *summary.first())

    def accept(self, candidates: _CandidateMoves, condition: Column) -> _CandidateMoves:
        """Apply the moves that satisfy ``condition`` and evaluate the next candidates for the same mover type."""
        new_community = when(
            (col("gain") > _EPSILON) & condition, col("target")
        ).otherwise(col("home"))
        if candidates.mover == "node":
            members = candidates.table.select("mover", "size", new_community)
        else:
            joined_df = candidates.members.join(
                self._hint(candidates.table), col("community") == col("mover")
            )
            members = materialize_as_parquet(
                joined_df.select("node", "strength", new_community.alias("community"))
            )
        return self.offers(
            members.toDF("node", "strength", "community"), candidates.mover
        )

    def improve(self, candidates: _CandidateMoves, step: int) -> _CandidateMoves:
        """Apply a batch of moves: all moves to a higher-strength community and, to limit swaps, half of the other node
        moves. If they conflict, retry with fewer, then fall back to the single best move, whose gain is guaranteed.
        """
        sample_hash = xxhash64(lit(str(step)), "mover")
        is_best = col("mover") == candidates.best_mover
        in_full_batch = col("uphill") | (
            (sample_hash > 0) & lit(step > 0 and candidates.mover == "node")
        )
        for condition in (in_full_batch, is_best | (sample_hash % 8 == 0)):
            result = self.accept(candidates, condition)
            if result.modularity >= candidates.modularity + candidates.best_gain / 2:
                return result
        return self.accept(candidates, is_best)


def _connected_members(graph: CooccurrenceGraph) -> DataFrame:
    return graph.members.where(col("count") > 1).select("group", "node")


def _initial_communities(graph: CooccurrenceGraph) -> DataFrame:
    """Assign non-isolated nodes with identical group memberships to the same initial community."""
    node_classes = graph.nodes.join(
        group_equivalent_nodes(_connected_members(graph)), "node"
    )
    community_ids = node_classes.groupBy("kind").agg(F.min("node").alias("community"))
    return materialize_as_parquet(
        join_summary(node_classes, community_ids, "kind").select(
            "node", "strength", "community"
        )
    )


def find_communities(graph: CooccurrenceGraph, tolerance: float = 9e-4) -> DataFrame:
    """Assign a ``community`` to each non-isolated ``node``.

    Every step increases modularity. The final modularity is non-negative, and neither moving one node nor merging
    two communities would increase it by more than ``tolerance``.
    """
    initial_df = _initial_communities(graph)
    if initial_df.isEmpty():
        return initial_df.drop("strength")
    optimizer = _ModularityOptimizer(graph, tolerance)
    moves = optimizer.offers(initial_df, "node")
    steps = itertools.count()
    while True:
        improvement = 1.0
        while (
            moves.best_gain > tolerance
            or min(improvement, moves.total_gain / 10) > tolerance
        ):
            previous = moves
            moves = optimizer.improve(moves, next(steps))
            improvement = moves.modularity - previous.modularity
        merges = optimizer.offers(moves.members, "community")
        while merges.best_gain > (tolerance if merges.modularity >= 0 else _EPSILON):
            merges = optimizer.improve(merges, next(steps))
        if merges.members is not moves.members:
            moves = optimizer.offers(merges.members, "node")
        if moves.best_gain <= tolerance:
            break
    if moves.modularity < -_EPSILON:
        # Many gains below the tolerance remain. Fall back to a single community, whose modularity of 0 is higher.
        return initial_df.select(
            "node", initial_df.select(F.min("node")).scalar().alias("community")
        )
    return moves.members.drop("strength")
