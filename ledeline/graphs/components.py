"""Connected components by iterative task-local graph contraction."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, xxhash64

from ledeline.workspace import materialize_as_parquet

EDGES_PER_TASK = 500_000


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run union-find in place, merging ``a[i]`` with ``b[i]``. ``labels`` maps each item to its set's smallest member."""
    while (is_unmerged := labels[a] != labels[b]).any():
        a = labels[a[is_unmerged]]
        b = labels[b[is_unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while ((parent_labels := labels[labels]) != labels).any():
            labels[:] = parent_labels


def _contract(edges: pa.Table) -> pa.Table:
    """Label each connected component of ``edges`` with the member node that has the lowest hash."""
    endpoints, hashes = (
        pa.chunked_array(edges[a].chunks + edges[b].chunks)
        for a, b in ("ab", ("draw_a", "draw_b"))
    )
    nodes = endpoints.take(np.argsort(hashes)).unique()
    labels = np.arange(len(nodes))
    merge_labels(labels, *np.split(pc.index_in(endpoints, nodes).to_numpy(), 2))
    return pa.table({"node": nodes, "component": nodes.take(labels)})


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Assign each ``node`` on an edge (``a``, ``b``) a ``component``, labelled by a member node. Self-loops are ignored.

    Edges, including those of high-degree nodes, are hash-partitioned into task-sized groups that are contracted
    independently. A node in several groups links their local components, and those links form the next level's
    smaller graph. Labels are re-randomized at each level, so chains of any length converge in few levels.

    ``edges`` is read twice, and duplicate edges go to the same group.
    """
    levels: list[DataFrame] = []
    remaining = edges.select("a", "b").where(col("a") != col("b"))
    schema = remaining.toDF("node", "component").schema.toNullable()
    while True:
        level, n_groups = lit(len(levels)), remaining.count() // edges_per_task + 1
        hashes = {f"draw_{endpoint}": xxhash64(level, endpoint) for endpoint in "ab"}
        bucketed_df = remaining.withColumns(
            hashes | {"group": pmod(xxhash64(level, "a", "b"), lit(n_groups))}
        )
        components = materialize_as_parquet(
            bucketed_df.groupBy("group").applyInArrow(
                lambda group: _contract(group), schema
            )
        )
        if n_groups == 1:
            break
        representative = F.min(struct(xxhash64(level, "component"), "component")).over(
            Window.partitionBy("node")
        )
        component_links = materialize_as_parquet(
            components.distinct().withColumn("first", representative["component"])
        )
        levels.append(
            component_links.where(col("component") == col("first")).drop("first")
        )
        remaining = (
            component_links.select("component", "first")
            .toDF("a", "b")
            .where(col("a") != col("b"))
            .distinct()
        )

    for mapping_df in reversed(levels):
        joined_df = mapping_df.join(
            components.toDF("component", "merged_into"), "component", "left"
        )
        components = materialize_as_parquet(
            joined_df.select(
                "node", coalesce("merged_into", "component").alias("component")
            )
        )
    return components
