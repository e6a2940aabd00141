"""Co-occurrence graphs, where an edge's weight is the number of groups containing both nodes."""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count, lit, struct, xxhash64

from ledeline.operators.skew import join_in_tiles, join_summary
from ledeline.workspace import materialize, materialize_as_parquet

# Groups of up to this many nodes are expanded into pairwise edges.
MAX_PAIRED_GROUP = 128


def group_equivalent_nodes(members: DataFrame) -> DataFrame:
    """Assign each ``node`` an equivalence class (``kind``) shared by nodes with identical group memberships."""
    fingerprint = struct(
        *[bit_xor(xxhash64(lit(name), "group")).alias(name) for name in ("high", "low")]
    )
    return members.groupBy("node").agg(fingerprint.alias("kind"))


@dataclass(frozen=True)
class CooccurrenceGraph:
    """A graph that stores small groups as edges and large groups as member lists, avoiding a quadratic edge count.

    Attributes:
        members: One row per ``group`` and ``node``, with the group's size as ``count``.
        nodes: Each ``node`` and its ``strength`` (weighted degree).
        max_paired: Maximum size of a group expanded into edges. Affects the execution strategy but not the results.
    """

    members: DataFrame
    nodes: DataFrame
    max_paired: int

    @classmethod
    def of_groups(
        cls, members: DataFrame, max_paired: int = MAX_PAIRED_GROUP
    ) -> CooccurrenceGraph:
        """Build the graph from distinct (``group``, ``node``) rows."""
        members_with_count = materialize_as_parquet(
            join_summary(members, members.groupBy("group").count(), "group")
        )
        nodes = members_with_count.groupBy("node").agg(
            F.sum(col("count") - 1).alias("strength")
        )
        return cls(members_with_count, materialize(nodes), max_paired)

    @functools.cached_property
    def edges(self) -> DataFrame:
        """The edges (``a``, ``b``, ``weight``) from small groups, in both directions."""
        small_groups = self.members.where(col("count") <= self.max_paired).drop("count")
        pairs = (
            small_groups.toDF("group", "a")
            .join(small_groups.toDF("group", "b"), "group")
            .where(col("a") != col("b"))
        )
        return materialize(pairs.groupBy("a", "b").agg(count("*").alias("weight")))

    @functools.cached_property
    def cliques(self) -> DataFrame | None:
        """The members (``group``, ``node``) of the large groups; None if there are none."""
        large_groups = self.members.where(col("count") > self.max_paired).drop("count")
        return None if large_groups.isEmpty() else materialize(large_groups)

    def neighbours(self) -> DataFrame:
        """Count the distinct ``neighbours`` of each non-isolated ``node``.

        Nodes with identical clique memberships form an equivalence class, and counts are computed per class.
        """
        if self.cliques is None:
            return self.edges.groupBy("a").count().toDF("node", "neighbours")
        node_classes = materialize(group_equivalent_nodes(self.cliques))
        class_counts = (
            self.cliques.join(node_classes, "node").groupBy("group", "kind").count()
        )
        class_pairs = join_in_tiles(
            class_counts.drop("count"),
            class_counts.withColumnRenamed("kind", "other_kind"),
            ["group"],
        )
        class_edges = materialize(class_pairs.drop("group").distinct())
        clique_degrees = join_summary(
            node_classes,
            class_edges.groupBy("kind").agg((F.sum("count") - 1).alias("count")),
            "kind",
        )
        non_clique_edges = (
            self.edges.join(node_classes.toDF("a", "kind"), "a", "left")
            .join(node_classes.toDF("b", "other_kind"), "b", "left")
            .join(class_edges, ["kind", "other_kind"], "left_anti")
        )
        counts = clique_degrees.select("node", "count").union(
            non_clique_edges.select("a", lit(1))
        )
        return counts.groupBy("node").agg(F.sum("count").alias("neighbours"))
