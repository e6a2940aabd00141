"""Near-duplicate clustering: BagMinHash LSH finds candidates, and exact weighted Jaccard similarity verifies them.

Exact duplicates are collapsed into one node up front. Each bucket's members are first compared with its most central
member, which links a group of any size in linear time. If a bucket still has several clusters (``class``), members
outside the largest are compared with all others, in tiles. No link within a bucket is lost, and no candidate pairs
are materialized.

Pages generated from one template share buckets without being near-duplicates. These oversized buckets are pruned
first by counting the shingles unique to a cluster, which bounds a text's similarity to texts in other clusters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from ledeline.graphs.components import connected_components, merge_labels
from ledeline.llm.bag_minhash import (
    band_hashes,
    shingle_bags,
    minhash_signatures,
    pairwise_weighted_jaccard,
)
from ledeline.llm.bundles import releasing_shuffles
from ledeline.llm.words import batched_text_udf
from ledeline.operators.skew import join_summary, with_join_hint
from ledeline.workspace import materialize_as_parquet

# Per-row overhead added to each text's byte size, which bounds the number of rows in a tile.
_ROW_BYTES = 512


def _text_key() -> Column:
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32)).alias("key")


def _merge_classes(members: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's ``class`` with its connected component id, if it has one."""
    merged = members.join(components.toDF("class", "component"), "class", "left")
    return merged.withColumn("class", coalesce("component", "class")).drop("component")


def _unresolved_members(members: DataFrame, can_lead: Column) -> DataFrame:
    """Return the members of each ``group`` whose clusters may still merge, with its total probe weight as ``load``.

    Any new link has an endpoint outside the group's largest cluster and an endpoint that satisfies ``can_lead``.
    Whichever of these two sets has the lower total weight is used as the probe side.
    """
    eligible_weight = F.sum(when(can_lead, col("weight")).otherwise(0))
    clusters = members.groupBy("group", "class").agg(
        F.sum("weight").alias("weight"), eligible_weight.alias("leading")
    )
    groups = clusters.groupBy("group").agg(
        F.max(struct("weight", "class"))["class"].alias("largest"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
        F.sum("leading").alias("leading"),
    )
    unresolved_groups = groups.withColumn("load", least("outside", "leading")).where(
        col("load") > 0
    )
    is_probe = when(col("leading") < col("outside"), can_lead).otherwise(
        col("class") != col("largest")
    )
    joined = join_summary(members, unresolved_groups, "group")
    return joined.select(
        "group", "key", "class", "weight", "load", is_probe.alias("is_probe")
    )


@dataclass(frozen=True)
class NearDuplicateSearch:
    """Links texts whose ``shingle_words``-word shingles have a weighted Jaccard similarity of at least ``threshold``.

    With the default bands, the false negative rate is 6 in 100,000 at a similarity of 0.8 and negligible at 0.9.
    Each task compares up to about ``tile_bytes`` of text per side; this setting does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 6
    seed: int = 0
    tile_bytes: int = 1 << 20

    def _bands(self, texts: pa.Array) -> pa.Array:
        signatures = minhash_signatures(
            shingle_bags(texts, self.shingle_words),
            self.n_bands * self.band_size,
            self.seed,
        )
        hashes = band_hashes(signatures, self.n_bands).view(np.int64).ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(hashes) + 1, self.n_bands, dtype=np.int32), hashes
        )

    def _bags(self, texts: pa.Array) -> pa.Array:
        bags = shingle_bags(texts, self.shingle_words)
        return pa.ListArray.from_arrays(
            bags.bounds.astype(np.int32), bags.values.view(np.int64)
        )

    @staticmethod
    def _shared_buckets(nodes: DataFrame) -> DataFrame:
        """Return the members of LSH buckets with more than one text, along with each bucket's ``centre``.

        Buckets with identical members are deduplicated. The centre is the member with the largest total bucket size
        across all bands.
        """
        banded = nodes.select("key", "weight", explode("bands").alias("bucket"))
        buckets = banded.groupBy("bucket").agg(
            count("*").alias("size"), bit_xor(xxhash64("key")).alias("who")
        )
        distinct = (
            buckets.where(col("size") > 1)
            .groupBy("size", "who")
            .agg(F.min("bucket").alias("bucket"))
        )
        members = materialize_as_parquet(banded.join(distinct.drop("who"), "bucket"))
        ranked = members.join(
            members.groupBy("key").agg(F.sum("size").alias("company")), "key"
        )
        centres = ranked.groupBy("bucket").agg(
            F.max(struct("company", "key"))["key"].alias("centre")
        )
        return materialize_as_parquet(
            join_summary(members.drop("size"), centres, "bucket")
        )

    def _common_shingles(self, clustered: DataFrame) -> DataFrame:
        """Count each text's shingles that are shared across clusters (``common``) or unique to its cluster (``own``).

        ``clustered`` must have ``key``, ``class`` and ``text`` columns.
        """
        bag = batched_text_udf(self._bags, "array<long>")("text")
        bags = materialize_as_parquet(
            clustered.select("key", xxhash64("class").alias("holder"), bag.alias("bag"))
        )
        shingles = bags.select("key", "holder", explode("bag").alias("shingle"))
        flags = shingles.groupBy("shingle").agg(
            (F.min("holder") < F.max("holder")).alias("is_common")
        )
        flagged = shingles.join(
            with_join_hint(materialize_as_parquet(flags.where("is_common"))),
            "shingle",
            "left",
        )
        n_common = count("is_common")
        return flagged.groupBy("key").agg(
            n_common.alias("common"), (count("*") - n_common).alias("own")
        )

    def _thin_crowds(self, unresolved: DataFrame, texts: DataFrame) -> DataFrame:
        """Prune comparisons that cannot reach the threshold from groups whose probes exceed one tile.

        Texts in different clusters can only intersect in ``common`` shingles, while their union also includes the
        ``own`` shingles of both. Each text must therefore satisfy ``common / (common + own) >= threshold``, and the
        one with fewer ``own`` shingles must still satisfy it with that count doubled.
        """
        is_oversized = col("load") > self.tile_bytes
        oversized = unresolved.where(is_oversized).drop("load", "is_probe")
        if oversized.isEmpty():
            return unresolved

        def can_reach_threshold(multiplier: int) -> Column:
            return (
                col("common") / (col("common") + multiplier * col("own"))
                >= self.threshold
            )

        counts = self._common_shingles(
            oversized.select("key", "class").distinct().join(texts, "key")
        )
        candidates = materialize_as_parquet(
            oversized.join(counts.where(can_reach_threshold(1)), "key")
        )
        return unresolved.where(~is_oversized).unionByName(
            materialize_as_parquet(
                _unresolved_members(candidates, can_reach_threshold(2))
            )
        )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return a minimal set of edges connecting the tile's clusters that contain similar texts."""
        left, right = (
            np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
        )
        is_similar = (
            pairwise_weighted_jaccard(
                shingle_bags(tile["text"], self.shingle_words), left, right
            )
            >= self.threshold
        )
        clusters = tile["class"].combine_chunks().dictionary_encode()
        codes = clusters.indices.to_numpy()
        labels = np.arange(len(clusters.dictionary))
        a, b = np.nonzero(is_similar)
        merge_labels(labels, codes[left[a]], codes[right[b]])
        linked = np.flatnonzero(labels != np.arange(len(labels)))
        return pa.table(
            {
                "a": clusters.dictionary.take(linked),
                "b": clusters.dictionary.take(labels[linked]),
            }
        )

    def _verify(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare each ``group``'s probes with all its members and return the clusters' connected components."""

        def build_tile_ids(
            count_col: str, make_tile_id: Callable[[Column], Column]
        ) -> Column:
            return transform(sequence(lit(0), col(count_col) - 1), make_tile_id)

        is_probe = col("is_probe")
        max_bytes = lit(self.tile_bytes)
        probe_bytes, total_bytes = (
            F.sum(when(side, least("weight", max_bytes)))
            for side in (is_probe, lit(True))
        )
        # A small probe side is cheap to replicate, so use smaller tiles to distribute the work more evenly.
        right_bytes = least(greatest(probe_bytes, max_bytes / 8), max_bytes)
        tile_counts = members.groupBy("group").agg(
            ceil(probe_bytes / max_bytes).alias("n_left"),
            ceil(total_bytes / right_bytes).alias("n_right"),
        )
        left_idx, right_idx = (
            pmod(xxhash64("key"), col(count_col)) for count_col in ("n_left", "n_right")
        )
        member_tiles = build_tile_ids("n_left", lambda left: array(left, right_idx))
        probe_tiles = build_tile_ids("n_right", lambda right: array(left_idx, right))
        joined = join_summary(members, tile_counts, "group").join(texts, "key")
        assigned_tiles = when(
            is_probe, array_union(member_tiles, probe_tiles)
        ).otherwise(member_tiles)
        tiled = joined.withColumn("tile", explode(assigned_tiles)).select(
            "group",
            "tile",
            "class",
            "text",
            (is_probe & (col("tile")[0] == left_idx)).alias("is_left"),
            (col("tile")[1] == right_idx).alias("is_right"),
        )
        edges = tiled.groupBy("group", "tile").applyInArrow(
            lambda tile: self._link_tile(tile), "a binary, b binary"
        )
        return connected_components(materialize_as_parquet(edges))

    def classes(self, documents: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, text hash (``key``) and ``class``, the key of a text in its cluster."""
        weight = coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES
        bands = batched_text_udf(self._bands, "array<long>")("text")
        hashed = materialize_as_parquet(
            documents.select(
                "doc_id", _text_key(), weight.alias("weight"), bands.alias("bands")
            )
        )
        with releasing_shuffles(documents.sparkSession):
            nodes = materialize_as_parquet(hashed.dropDuplicates(["key"]))
            members = self._shared_buckets(nodes).withColumn("class", col("key"))
            candidates = nodes.join(members, "key", "left_semi").select(
                struct("doc_id").alias("id"), "key"
            )
            keyed = documents.select(struct("doc_id").alias("id"), _text_key(), "text")
            texts = materialize_as_parquet(
                keyed.join(candidates, ["id", "key"], "left_semi")
                .drop("id")
                .dropDuplicates(["key"])
            )

        is_centre = col("key") == col("centre")
        by_centre = members.select(
            col("centre").alias("group"),
            "key",
            "class",
            "weight",
            is_centre.alias("is_probe"),
        )
        centre_components = self._verify(by_centre.distinct(), texts)

        non_centres = _merge_classes(
            members.where(~is_centre), centre_components
        ).withColumnRenamed("bucket", "group")
        unresolved = materialize_as_parquet(
            _unresolved_members(materialize_as_parquet(non_centres), can_lead=lit(True))
        )
        cluster_components = self._verify(self._thin_crowds(unresolved, texts), texts)

        assignments = _merge_classes(
            centre_components.toDF("key", "class"), cluster_components
        )
        assignments = assignments.unionByName(
            cluster_components.toDF("key", "class")
        ).distinct()
        clustered = hashed.select("doc_id", "key").join(assignments, "key", "left")
        return materialize_as_parquet(
            clustered.withColumn("class", coalesce("class", "key"))
        )


def _class_summaries(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and canonical document (``first``): the one with the smallest id, nulls last."""
    canonical = F.min(struct(col("doc_id").isNull().alias("no_id"), "doc_id", "key"))
    return clustered.groupBy("class").agg(
        canonical.dropFields("no_id").alias("first"), count("*").alias("class_size")
    )


def near_duplicate_classes(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``class_size`` and ``kept`` for every row.

    A cluster is a connected component of similar texts. Its smallest id is the ``class_id``, and that document is kept.

    A text shorter than one shingle only matches texts with the same words, so null, empty and blank texts form one
    cluster. Membership depends only on the text, even for duplicate or null ids; a cluster with only null ids has a
    null ``class_id``. Duplicate rows count towards the size and get the same result. Ties between texts with the same
    id are broken by text hash. Other columns are ignored, and empty input returns no rows.
    """
    clustered = search.classes(documents)
    return join_summary(clustered, _class_summaries(clustered), "class").select(
        "doc_id",
        col("first.doc_id").alias("class_id"),
        "class_size",
        (struct("doc_id", "key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, search: NearDuplicateSearch = NearDuplicateSearch()
) -> DataFrame:
    """Deduplicate to one unchanged row per cluster, chosen from those ``near_duplicate_classes`` marks as kept."""
    canonical = _class_summaries(search.classes(documents)).select("first")
    keyed = documents.select(
        struct("*").alias("row"), struct("doc_id", _text_key()).alias("first")
    )
    return (
        keyed.join(canonical, "first", "left_semi")
        .dropDuplicates(["first"])
        .select("row.*")
    )
