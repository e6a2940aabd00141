"""Find all near-duplicate vector pairs with an exact subspace pigeonhole join.

Unit vectors with cosine similarity of at least t are within a squared distance of 2 - 2t. When their coordinates are
split into blocks, at least one block must be within its share of that bound. A random rotation first spreads every
direction across all blocks. A range join in each low-dimensional block therefore finds every match, and an exact
cosine check removes the false positives.

Each block's join is partitioned by a grid, and skewed cells are split into tiles. Each pair is assigned to the first
block and lowest cell where it matches, so a task can emit link counts and a spanning forest instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    concat,
    count,
    exists,
    explode,
    first,
    floor,
    forall,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    sequence,
    size,
    sqrt,
    unhex,
    when,
    xxhash64,
)

from ledeline.graphs.components import connected_components, merge_labels
from ledeline.llm.arrays import lengths_to_bounds, concat_ranges
from ledeline.operators.skew import join_summary, with_join_hint
from ledeline.workspace import materialize_as_parquet

# Rotated coordinates are quantized to multiples of 1/1024. Block distances are then exact in single precision, so
# all tasks assign a pair to the same block. The radius is padded by more than the maximum rounding error.
_SCALE = 1024
_SWEEP_ROWS = 128
_PAIRS_PER_STEP = 1 << 14


def _to_matrix(lists: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    return (
        pa.chunked_array(lists)
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(dtype)
        .reshape(len(lists), -1)
    )


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow and underflow when squaring."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class PigeonholeJoin:
    """Links vectors with cosine similarity of at least ``threshold``. The other settings only affect performance.

    The grid partitions the first ``grid_dims`` coordinates of each block, with a replication factor of 1.5 for each.
    Using more than one only helps for thresholds near 1, where the radius is small relative to the vectors' spread.
    """

    threshold: float = 0.93
    block_dims: int = 8
    grid_dims: int = 1
    tile_rows: int = 8192
    seed: int = 0

    def _rotate(self, vectors: pa.Array) -> pa.Array:
        """Normalize, rotate and quantize each vector, padding its dimension to a multiple of ``block_dims``."""
        lengths = vectors.value_lengths().to_numpy()
        padded_lengths = -(-lengths // self.block_dims) * self.block_dims
        bounds = lengths_to_bounds(padded_lengths)
        coordinates = np.empty(bounds[-1], np.int16)
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            rotation = np.linalg.qr(
                np.random.default_rng(self.seed).standard_normal(
                    (padded_lengths[rows[0]], length)
                )
            ).Q
            points = _rescale(_to_matrix(vectors.take(rows), np.float64))
            rotated = (
                points / np.linalg.norm(points, axis=1, keepdims=True) @ rotation.T
            )
            coordinates[concat_ranges(bounds[rows], padded_lengths[rows])] = np.rint(
                _SCALE * rotated
            ).ravel()
        return pa.ListArray.from_arrays(bounds.astype(np.int32), coordinates)

    def _place(self, points_df: DataFrame) -> DataFrame:
        """Emit one row per point, block and grid ``cell``. Cells are two radii wide, and points within one radius of
        the cell below are replicated to it. ``guest`` is a bitmask of the axes along which the row is a replica.
        """
        n_blocks = (size("rotated") / self.block_dims).cast("int")
        radius = (
            ceil(
                _SCALE * sqrt((2 - 2 * self.threshold) / n_blocks)
                + self.block_dims**0.5
            )
            + 1
        )
        grid_df = points_df.withColumns(
            {"radius": radius, "block": explode(sequence(lit(0), n_blocks - 1))}
        )
        cell_keys = [col("label"), size("vector"), col("block")]
        replica_mask = lit(0)
        for axis in range(min(self.grid_dims, self.block_dims)):
            coordinate = col("rotated")[col("block") * self.block_dims + axis]
            width = 2 * col("radius")
            primary_cell = floor(coordinate / width)
            target_cells = sequence(
                floor((coordinate - col("radius")) / width), primary_cell
            )
            grid_df = grid_df.withColumn(f"along_{axis}", explode(target_cells))
            cell_keys.append(col(f"along_{axis}"))
            replica_mask = 2 * replica_mask + primary_cell - cell_keys[-1]
        return grid_df.select(
            *points_df.columns,
            "radius",
            "block",
            _hash_key(*cell_keys).alias("cell"),
            replica_mask.alias("guest"),
        )

    def _tile(self, grid_df: DataFrame) -> DataFrame:
        """Salt skewed cells and replicate each point to every tile (pair of salts) that includes its own salt."""
        salt_counts_df = grid_df.groupBy("cell").agg(
            ceil(count("*") / self.tile_rows).alias("n_salts")
        )
        skewed_cells_df = with_join_hint(
            materialize_as_parquet(salt_counts_df.where(col("n_salts") > 1))
        )
        n_salts = coalesce("n_salts", lit(1))
        salted_df = grid_df.join(skewed_cells_df, "cell", "left").withColumns(
            {
                "salt": pmod(xxhash64("point"), n_salts),
                "partner": explode(sequence(lit(0), n_salts - 1)),
            }
        )
        return salted_df.withColumns(
            {"low": least("salt", "partner"), "high": greatest("salt", "partner")}
        )

    def _range_join(
        self, block: np.ndarray, radius: int, left: np.ndarray, right: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield batches of pairs within ``radius`` of each other by sweeping along the last coordinate.

        Rows must be sorted by that coordinate. A self-join yields each pair only once.
        """
        half_sq_norms = (block * block).sum(axis=1) / 2
        sweep_keys = block[right, -1]
        is_self_join = np.array_equal(left, right)
        right_points = block[right]
        slack = radius * radius / 2 - half_sq_norms[right]
        for start in range(0, len(left), _SWEEP_ROWS):
            rows = left[start : start + _SWEEP_ROWS]
            low, high = np.searchsorted(
                sweep_keys,
                [block[rows[0], -1] - radius, block[rows[-1], -1] + radius + 1],
            )
            low = max(low, start) if is_self_join else low
            is_near = (
                block[rows] @ right_points[low:high].T + slack[low:high]
                >= half_sq_norms[rows, None]
            )
            a, b = np.divmod(np.flatnonzero(is_near), max(high - low, 1))
            pairs = np.stack([rows[a], right[low + b]])
            pairs = pairs[:, pairs[0] < pairs[1]] if is_self_join else pairs
            yield from np.array_split(
                pairs, 1 + pairs.shape[1] // _PAIRS_PER_STEP, axis=1
            )

    def _link_tile(self, tile: pa.Table) -> pa.Table:
        """Return each linked ``point`` with its ``n_links`` and component ``root``, both local to this tile."""
        block_index, radius, low_salt, high_salt = (
            tile[name][0].as_py() for name in ("block", "radius", "low", "high")
        )
        blocks = _to_matrix(tile["rotated"], np.float32).reshape(
            len(tile), -1, self.block_dims
        )
        order = np.argsort(blocks[:, block_index, -1])
        tile, blocks = tile.take(order), blocks[order].transpose(1, 0, 2).copy()
        replica_mask, salt, copies = (
            tile[name].to_numpy() for name in ("guest", "salt", "copies")
        )
        vectors = _rescale(_to_matrix(tile["vector"], np.float64))
        sq_norms = np.einsum("ij,ij->i", vectors, vectors)

        n_links = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        left = np.flatnonzero(salt == low_salt)
        right = np.flatnonzero(salt == high_salt)
        for pairs in self._range_join(blocks[block_index], radius, left, right):
            pairs = pairs[:, replica_mask[pairs[0]] & replica_mask[pairs[1]] == 0]
            for earlier_block in blocks[:block_index]:
                diffs = earlier_block.take(pairs[0], axis=0) - earlier_block.take(
                    pairs[1], axis=0
                )
                pairs = pairs[:, np.einsum("ij,ij->i", diffs, diffs) > radius * radius]
            a, b = pairs
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[b]) / np.sqrt(
                sq_norms[a] * sq_norms[b]
            )
            pairs = pairs[:, cosines >= self.threshold]
            np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
            merge_labels(roots, *pairs)
        linked = np.flatnonzero(n_links)
        points = tile["point"]
        return pa.table(
            {
                "point": points.take(linked),
                "root": points.take(roots[linked]),
                "n_links": n_links[linked],
            }
        )

    def links(self, points_df: DataFrame) -> DataFrame:
        """Compute per-tile link counts and roots for distinct (``point``, ``label``, ``vector``, ``copies``) rows."""

        @arrow_udf("array<short>")
        def rotate(vectors: pa.Array) -> pa.Array:
            return self._rotate(vectors)

        tiled_df = self._tile(
            self._place(
                materialize_as_parquet(
                    points_df.withColumn("rotated", rotate("vector"))
                )
            )
        )
        tiles = tiled_df.drop("label", "n_salts", "partner").groupBy(
            "cell", "low", "high"
        )
        return tiles.applyInArrow(
            lambda tile: self._link_tile(tile),
            "point binary, root binary, n_links long",
        )


def _hash_key(*columns: Column) -> Column:
    """Hash the columns into a 128-bit binary key."""
    return unhex(
        concat(
            *(lpad(F.hex(xxhash64(lit(seed), *columns)), 16, "0") for seed in range(2))
        )
    )


def link_embeddings(
    embeddings_df: DataFrame, join: PigeonholeJoin = PigeonholeJoin()
) -> DataFrame:
    """Link (``vec_id``, ``embedding``, ``label``) rows that share a label and meet the cosine similarity threshold.

    Returns each row's ``vec_id``, ``n_links`` (links to other rows), ``component_id`` (the smallest id in its
    connected component, including its own) and ``kept`` (whether its id is the component id).
    Identical vectors are deduplicated before comparison and weighted by their count.

    A row has no links if its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Vectors of different dimensions are not compared. Each row counts as a separate vector, so duplicate rows link
    to each other. A row with a null id is linked as usual but never supplies a component id and is not kept.
    Other columns are ignored, and empty input returns no rows.
    """
    vector, label = col("embedding"), col("label")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = label.isNotNull() & is_finite & exists(vector, lambda x: x != 0)
    point_key = when(is_valid, _hash_key(label, size(vector), vector)).alias("point")
    keyed_df = embeddings_df.select("vec_id", label, vector.alias("vector"), point_key)
    points_df = materialize_as_parquet(
        keyed_df.where(col("point").isNotNull())
        .groupBy("point")
        .agg(
            *(first(name).alias(name) for name in ("label", "vector")),
            count("*").alias("copies"),
            F.min("vec_id").alias("first_id"),
        )
    )

    links_df = materialize_as_parquet(join.links(points_df.drop("first_id")))
    components_df = connected_components(
        links_df.select("point", "root").toDF("a", "b")
    ).toDF("point", "component")
    link_counts_df = links_df.groupBy("point").agg(F.sum("n_links").alias("n_links"))
    linked_df = materialize_as_parquet(
        points_df.join(link_counts_df, "point", "left")
        .join(components_df, "point", "left")
        .select(
            "point",
            "first_id",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("component", "point").alias("component"),
        )
    )
    component_ids_df = join_summary(
        linked_df,
        linked_df.groupBy("component").agg(F.min("first_id").alias("component_id")),
        "component",
    )
    component_id = coalesce("component_id", "vec_id")
    return keyed_df.join(component_ids_df, "point", "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.cast("long").alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
    )
