"""Shuffle billions of small rows as compressed Arrow bundles.

One Spark row per word takes several times the size of the corpus. Bundling a batch's rows by group reduces that
to a few bytes per row. With very many groups the bundles themselves would be too small, so rows are first shuffled
to an intermediate bucket (the ``station`` column) that covers a range of groups, and are rebundled there.
"""

from __future__ import annotations

import contextlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledeline.llm.arrays import run_bounds, sort_with_indices

BUNDLE_SCHEMA = "station long, rows binary"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _serialize_bundle(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_bundles(bundles: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    tables = [
        pa.ipc.open_stream(bundle.as_buffer(), options=options).read_all()
        for bundle in bundles["rows"]
    ]
    return pa.concat_tables(tables).combine_chunks()


@dataclass(frozen=True)
class BundleShuffler:
    """Hash-partitions rows into ``n_groups`` groups, splitting each batch into at most ``fan_out`` bundles."""

    n_groups: int
    fan_out: int = 256

    def _range_sizes(self) -> list[int]:
        """Return the number of groups a bucket covers at each shuffle stage."""
        sizes = [1]
        while sizes[0] * self.fan_out < self.n_groups:
            sizes.insert(0, sizes[0] * self.fan_out)
        return sizes

    @staticmethod
    def _bundle(table: pa.Table, range_size: int, salt: int) -> pa.Table:
        """Bundle rows by group range. Each range has ``range_size`` buckets, and ``salt`` selects one of them."""
        range_ids, order = sort_with_indices(table["group"].to_numpy() // range_size)
        table, bounds = table.take(order), run_bounds(range_ids)
        bundles = pa.array(
            [
                _serialize_bundle(table[start:stop])
                for start, stop in zip(bounds, bounds[1:])
            ],
            pa.binary(),
        )
        return pa.table(
            {
                "station": range_ids[bounds[:-1]] * range_size + salt % range_size,
                "rows": bundles,
            }
        )

    def send(self, table: pa.Table, hashes: np.ndarray) -> pa.Table:
        """Serialize rows into ``BUNDLE_SCHEMA`` bundles, routing equal hashes to the same group."""
        groups = pa.array((hashes % np.uint64(self.n_groups)).astype(np.int32))
        return self._bundle(
            table.append_column("group", groups),
            self._range_sizes()[0],
            int(hashes.sum()) >> 16,
        )

    def receive(
        self, bundles_df: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the bundles and apply ``func`` to each group's rows. Row order is not guaranteed."""

        def make_rebundler(range_size: int) -> Callable[[pa.Table], pa.Table]:
            return lambda bundles: self._bundle(
                _deserialize_bundles(bundles), range_size, bundles["station"][0].as_py()
            )

        def process_group(bundles: pa.Table) -> pa.Table:
            return func(_deserialize_bundles(bundles).drop_columns("group"))

        for range_size in self._range_sizes()[1:]:
            bundles_df = bundles_df.groupBy("station").applyInArrow(
                make_rebundler(range_size), BUNDLE_SCHEMA
            )
        return bundles_df.groupBy("station").applyInArrow(process_group, schema)


@contextlib.contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of at the next garbage collection.

    A job with several materialized steps then only needs enough disk space for its largest step.
    """
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)
