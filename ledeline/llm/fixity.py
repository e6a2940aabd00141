"""Fixity audits of replicated WARC collections with Merkle trees.

Each replica is scanned once, in place, to build its own tree. The leaves are WARC records, grouped into ordered
offset ranges (64 KiB blocks, 16 MiB spans), files, hash buckets of files (``shelf``), and the root. The tree is keyed
by byte offset rather than record index, so an unreadable record only affects its own branch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    lit,
    pmod,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from ledeline.llm.warc import scan_warc
from ledeline.operators.skew import choose_join_hint
from ledeline.workspace import scratch_path, materialize_as_parquet

# Key columns from root to leaf. A node at depth d is identified by the first d columns.
TREE_LEVELS = ["shelf", "file", "span", "block", "offset"]
_NUM_FILE_BUCKETS = 4096
_SPAN_BITS, _BLOCK_BITS = 24, 16


class FixityTree:
    """A replica's Merkle tree, stored as one table per depth. A saved tree can be the baseline for later audits."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    @classmethod
    def build(cls, spark: SparkSession, replica_dir: str, path: str) -> FixityTree:
        """Build a tree from the WARC files under ``replica_dir`` and write it to the new location ``path``."""
        tree = cls(spark, path)
        nodes = scan_warc(spark, replica_dir).withColumns(
            {
                "shelf": pmod(xxhash64("file"), lit(_NUM_FILE_BUCKETS)),
                "span": shiftright("offset", _SPAN_BITS),
                "block": shiftright("offset", _BLOCK_BITS),
            }
        )
        nodes.write.parquet(tree._table(len(TREE_LEVELS)))
        for depth in reversed(range(len(TREE_LEVELS))):
            children = to_json(
                sort_array(collect_list(struct(TREE_LEVELS[depth], "digest")))
            )
            nodes = (
                tree.nodes(depth + 1)
                .groupBy(*TREE_LEVELS[:depth])
                .agg(sha2(children, 256).alias("digest"))
            )
            nodes.write.parquet(tree._table(depth))
        return tree

    def _table(self, depth: int) -> str:
        return f"{self._path}/depth-{depth}"

    def nodes(self, depth: int) -> DataFrame:
        """Read the nodes at ``depth``, including their ``digest``."""
        return self._spark.read.parquet(self._table(depth))

    def root(self) -> str:
        """Return the root digest. Two replicas share it if and only if they have the same files and contents."""
        return self.nodes(0).first()["digest"]


def _mismatches(
    trees: tuple[FixityTree, FixityTree], parents: DataFrame, depth: int
) -> DataFrame:
    """Return children of ``parents`` that differ or exist in only one tree, as ``expected`` and ``found`` structs."""
    parent_keys = TREE_LEVELS[: depth - 1]
    keys = TREE_LEVELS[:depth]
    levels = [tree.nodes(depth) for tree in trees]
    if parent_keys:
        parent_filter = choose_join_hint(parents.select(concat_ws("/", *parent_keys)))(
            parents.select(*parent_keys)
        )
        levels = [
            nodes.join(parent_filter, parent_keys, "left_semi") for nodes in levels
        ]
    expected, found = (
        nodes.select(*keys, struct(*nodes.drop(*keys).columns)) for nodes in levels
    )
    joined = expected.toDF(*keys, "expected").join(
        found.toDF(*keys, "found"), keys, "full"
    )
    return joined.where(~col("expected.digest").eqNullSafe(col("found.digest")))


def locate_corruption(trusted: FixityTree, replica: FixityTree) -> DataFrame:
    """Find corrupt records by comparing the roots and descending only into mismatched branches.

    Returns the ``file`` and ``offset`` of each record that is ``altered``, ``missing`` or ``unexpected`` in the replica
    (``finding``), with its ``record_id``, ``target_uri``, and the length and digest from both trees. Inserting or
    deleting bytes mid-file shifts later records, which are reported as missing at one offset and unexpected at another.
    """
    trees = (trusted, replica)
    mismatches = trusted.nodes(len(TREE_LEVELS) - 1).limit(0)
    if trusted.root() != replica.root():
        for depth in range(1, len(TREE_LEVELS)):
            mismatches = materialize_as_parquet(_mismatches(trees, mismatches, depth))
    expected = col("expected")
    found = col("found")
    return _mismatches(trees, mismatches, len(TREE_LEVELS)).select(
        "file",
        "offset",
        when(found.isNull(), "missing")
        .when(expected.isNull(), "unexpected")
        .otherwise("altered")
        .alias("finding"),
        *(
            coalesce(expected[field], found[field]).alias(field)
            for field in ("record_id", "target_uri")
        ),
        *(expected[field].alias(f"expected_{field}") for field in ("length", "digest")),
        *(found[field].alias(f"found_{field}") for field in ("length", "digest")),
    )


def audit_replica(spark: SparkSession, trusted_dir: str, replica_dir: str) -> DataFrame:
    """Build Merkle trees for two WARC directories and compare them with ``locate_corruption``.

    Identical directories, including empty ones, return no rows. Records can be any size, and identical records at
    different offsets are separate leaves. Unreadable bytes and empty files become leaves with a null id and URI.
    """
    trees = [
        FixityTree.build(spark, path, scratch_path(spark, "fixity-tree"))
        for path in (trusted_dir, replica_dir)
    ]
    return locate_corruption(*trees)
