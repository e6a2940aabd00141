"""Substring deduplication: remove passages found in an earlier document, using prefix-partitioned suffix trees.

1. Most suffixes end in a shallow leaf. A short hash of their first words rules them out, so only the rest are shuffled.
2. Each batch builds a local suffix tree and resolves the suffixes that duplicate an earlier document in the batch.
   Even a passage in a third of the corpus thus leaves each batch only once, and among identical passages only the
   earliest is searched further.
3. Prefixes are extended until none has too many suffixes, then used to split the suffixes into memory-sized groups.
4. Each group builds its subtrees. Their deep internal nodes are the duplicates, and leaves that are consecutive
   in a document are merged into its maximal repeated passages.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from ledeline.llm.arrays import (
    RaggedArray,
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    mix64,
    sort_with_indices,
)
from ledeline.llm.bundles import BUNDLE_SCHEMA, BundleShuffler, releasing_shuffles
from ledeline.llm.suffix_trees import (
    PrefixPartition,
    find_nodes_at_depth,
    find_duplicate_suffixes,
)
from ledeline.llm.words import (
    BATCH_BYTES,
    Words,
    rebatch_by_bytes,
    batched_text_udf,
    window_hashes,
)
from ledeline.operators.skew import join_summary
from ledeline.workspace import materialize_as_parquet

# A run is ``length`` consecutive suffixes of a document, beginning at word ``start``. The text hash distinguishes rows
# that share an id. A span is a run plus the text that its suffixes need.
_RUN_SCHEMA = "doc_id long, text_key long, start long, length long"
_SPAN_SCHEMA = f"{_RUN_SCHEMA}, text binary"
_MAX_SPAN_LENGTH = 20_000

# Estimates for sizing groups: a suffix with its words uses about as much memory as five hashes or positions, and the
# corpus has roughly one suffix per six bytes.
_HASHES_PER_SUFFIX = 5
_BYTES_PER_WORD = 6
_PREFIXES_PER_GROUP = 2
_FREQUENT_HASH_THRESHOLD = 256


def _merge_into_runs(places: pa.Table) -> pa.Table:
    """Sort, deduplicate and merge suffix positions (``doc_id``, ``text_key``, ``start``) into ``_RUN_SCHEMA`` rows."""
    grouped = places.group_by(["doc_id", "text_key"], use_threads=False).aggregate(
        [("start", "list")]
    )
    start_lists = grouped["start_list"].combine_chunks()
    keys = np.sort(
        start_lists.value_parent_indices().to_numpy() << 32
        | start_lists.flatten().to_numpy()
    )
    keys = keys[run_bounds(keys)[:-1]]
    bounds = run_bounds(keys - np.arange(len(keys)))
    start_keys = keys[bounds[:-1]]
    runs = grouped.select(["doc_id", "text_key"]).take(start_keys >> 32)
    return runs.append_column("start", [start_keys & 0xFFFFFFFF]).append_column(
        "length", [np.diff(bounds)]
    )


def _definite_candidates(hashes: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
    """Return the indices of suffixes whose hash occurs in several documents of a sorted batch, or very often in one.

    The first and last occurrence of each hash are excluded.
    """
    sorted_hashes, order = sort_with_indices(hashes >> np.uint64(24))
    bounds = run_bounds(sorted_hashes)
    starts = bounds[:-1]
    n_interior = np.diff(bounds) - 2
    starts = starts[n_interior > 0]
    n_interior = n_interior[n_interior > 0]
    is_definite = (doc_ids[order[starts]] < doc_ids[order[starts + n_interior + 1]]) | (
        n_interior > _FREQUENT_HASH_THRESHOLD
    )
    return order[concat_ranges(starts[is_definite] + 1, n_interior[is_definite])]


def _resolve_duplicate_spans(spans_df: DataFrame) -> DataFrame:
    """Null out the text of each span that an earlier document also has, since all its suffixes are duplicates."""
    keyed_df = spans_df.withColumn("digest", unhex(sha2("text", 256)))
    earliest_df = keyed_df.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    text = when(col("doc_id") == col("earliest"), col("text"))
    return (
        join_summary(keyed_df, earliest_df, "digest")
        .withColumn("text", text)
        .select(*spans_df.columns)
    )


def _group_runs_by_text(runs_df: DataFrame, *keys: str) -> DataFrame:
    """Collect each text's distinct ``runs`` into one row. The array size is bounded by the text's length."""
    return runs_df.groupBy(*keys).agg(
        collect_set(struct("start", "length")).alias("runs")
    )


def _mark_words(
    words: Words, runs: pa.Array, n_trailing: int, width: int
) -> np.ndarray:
    """Return the indices of the words in each text's runs, plus ``n_trailing`` words after each run.

    Runs are clipped where a window of ``width`` words no longer fits in the text.
    """
    row_indices = runs.value_parent_indices().to_numpy()
    flat_runs = runs.flatten()
    starts = words.bounds[row_indices] + flat_runs.field("start").to_numpy()
    stops = np.minimum(
        starts + flat_runs.field("length").to_numpy(),
        words.bounds[row_indices + 1] - width + 1,
    )
    coverage_deltas = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(coverage_deltas, starts[starts < stops], 1)
    np.add.at(coverage_deltas, stops[starts < stops] + n_trailing, -1)
    return np.flatnonzero(np.cumsum(coverage_deltas))


def _mask_to_spans(
    words: Words, word_indices: np.ndarray, max_length: int | None = None
) -> tuple[np.ndarray, ...]:
    """Return the row index, first word and length of each run of consecutive words, split at ``max_length``."""
    row_indices = np.repeat(
        np.arange(len(words.counts)),
        np.diff(np.searchsorted(word_indices, words.bounds)),
    )
    bounds = run_bounds(word_indices - np.arange(len(word_indices)), row_indices)
    if max_length:
        bounds = np.append(
            np.flatnonzero(concat_ranges(0, np.diff(bounds)) % max_length == 0),
            len(word_indices),
        )
    return row_indices[bounds[:-1]], word_indices[bounds[:-1]], np.diff(bounds)


class _Suffixes:
    """The suffixes in a batch of spans, each with its partitioning prefix."""

    def __init__(self, spans: pa.RecordBatch, partition: PrefixPartition, width: int):
        self._stretches = spans
        self._words = Words(spans["text"])
        self._width = width
        self._starts = self._words.windows(width)
        self.prefixes, self.crowded = partition.prefixes(
            self._words.hashes(), self._starts.values, width
        )

    def spelled_out(self, indices: np.ndarray) -> pa.Table:
        """Return the position and the first ``width`` words of each selected suffix."""
        words, width = self._words, self._width
        starts = self._starts.values[indices]
        row_indices = self._starts.owners()[indices]
        word_bytes = np.append(words.text.values, np.uint8(0))[
            concat_ranges(words.starts, words.ends - words.starts + 1)
        ]
        bounds = lengths_to_bounds(words.ends - words.starts + 1)
        word_bytes[bounds[1:] - 1] = ord(" ")
        window_words = RaggedArray.of_bytes(
            RaggedArray(word_bytes, bounds)
            .to_binary()
            .take(concat_ranges(starts, np.full(len(starts), width)))
        )
        return pa.table(
            {
                "doc_id": self._stretches["doc_id"].take(row_indices),
                "text_key": self._stretches["text_key"].take(row_indices),
                "start": (
                    self._stretches["start"].to_numpy()[row_indices]
                    + starts
                    - words.bounds[row_indices]
                ).astype(np.int32),
                "text": RaggedArray(
                    window_words.values, window_words.bounds[::width]
                ).to_binary(),
            }
        )


@dataclass(frozen=True)
class RepeatSearch:
    """Finds the suffixes whose first ``width`` words also occur in a document with a smaller id.

    ``group_size`` is the number of suffixes a task holds in memory at a time, and ``fan_out`` is passed to
    ``BundleShuffler``. Neither affects the result.
    """

    width: int = 13
    group_size: int = 120_000
    fan_out: int = 256

    def repeats(self, documents: DataFrame) -> DataFrame:
        """Return the duplicate suffixes as ``_RUN_SCHEMA`` rows. Runs may be adjacent or overlap."""
        texts_df = documents.where(col("doc_id").isNotNull()).select(
            col("doc_id").cast("long"), "text"
        )
        texts_df = texts_df.withColumn("text_key", xxhash64("text"))
        is_unresolved = col("text").isNotNull()
        with releasing_shuffles(documents.sparkSession):
            candidates_df = materialize_as_parquet(
                _group_runs_by_text(self._candidates(texts_df), "doc_id")
            )
            spans_df = materialize_as_parquet(
                texts_df.join(candidates_df, "doc_id").mapInArrow(
                    self._settle_in_batch, _SPAN_SCHEMA
                )
            )
            deduplicated_df = materialize_as_parquet(
                _resolve_duplicate_spans(spans_df.where(is_unresolved))
            )
            subtree_runs_df = materialize_as_parquet(
                self._search_subtrees(deduplicated_df.where(is_unresolved))
            )
        return (
            spans_df.union(deduplicated_df)
            .where(~is_unresolved)
            .drop("text")
            .unionByName(subtree_runs_df)
        )

    def _grouping(self, df: DataFrame, n_suffixes: float) -> BundleShuffler:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        return BundleShuffler(
            max(int(n_suffixes / self.group_size) + 1, min(parallelism, self.fan_out)),
            self.fan_out,
        )

    @staticmethod
    def _send_home(shuffler: BundleShuffler, places: pa.Table) -> pa.Table:
        doc_keys = places["doc_id"].to_numpy() ^ places["text_key"].to_numpy()
        return shuffler.send(
            places.select(["doc_id", "text_key", "start"]),
            mix64(doc_keys.view(np.uint64)),
        )

    def _candidates(self, texts_df: DataFrame) -> DataFrame:
        """Return runs covering every suffix shared by two documents, plus a few false positives.

        Rows with the same id share their runs.
        """
        n_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 0
        shuffler = self._grouping(
            texts_df, n_bytes / _BYTES_PER_WORD / _HASHES_PER_SUFFIX
        )

        def bundle_hashes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, 4 * BATCH_BYTES):
                words = Words(batch["text"])
                suffixes = words.windows(self.width)
                hashes = window_hashes(words.hashes(), self.width)[suffixes.values]
                doc_ids = np.repeat(batch["doc_id"].to_numpy(), suffixes.lengths)
                definite_indices = _definite_candidates(hashes, doc_ids)
                # These need not be co-located with their matches, so give them short hash 0 and spread them over groups.
                hashes[definite_indices] = mix64(
                    definite_indices.view(np.uint64) >> np.uint64(6)
                ) >> np.uint64(32)
                columns = {
                    "hash": (hashes >> np.uint64(32)).astype(np.uint32),
                    "doc_id": doc_ids,
                    "start": concat_ranges(0, suffixes.lengths).astype(np.int32),
                }
                yield from shuffler.send(pa.table(columns), hashes).to_batches()

        def filter_shared_hashes(group: pa.Table) -> pa.Table:
            hashes, order = sort_with_indices(group["hash"].to_numpy())
            doc_ids = RaggedArray(group["doc_id"].to_numpy()[order], run_bounds(hashes))
            is_shared = np.repeat(
                doc_ids.reduce(np.minimum) < doc_ids.reduce(np.maximum), doc_ids.lengths
            )
            shared = group.take(np.sort(order[is_shared | (hashes == 0)]))
            return self._send_home(
                shuffler,
                shared.append_column("text_key", [np.zeros(len(shared), np.int64)]),
            )

        # Sort for determinism, so a retried task routes every suffix to the same group as before.
        bundles_df = texts_df.sortWithinPartitions("doc_id", "text_key").mapInArrow(
            bundle_hashes, BUNDLE_SCHEMA
        )
        return shuffler.receive(
            shuffler.receive(bundles_df, filter_shared_hashes, BUNDLE_SCHEMA),
            _merge_into_runs,
            _RUN_SCHEMA,
        )

    def _settle_in_batch(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Convert texts and their candidate runs to ``_SPAN_SCHEMA`` rows. Confirmed duplicates get a null text."""
        for batch in rebatch_by_bytes(batches, 4 * BATCH_BYTES):
            words = Words(batch["text"])
            suffixes = _mark_words(words, batch["runs"], 0, self.width)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), words.counts)[suffixes]
            duplicates = np.sort(
                find_duplicate_suffixes(
                    find_nodes_at_depth(words.hashes(), suffixes, self.width), doc_ids
                )
            )
            for is_resolved, selected in (True, suffixes[duplicates]), (
                False,
                np.delete(suffixes, duplicates),
            ):
                row_indices, starts, lengths = _mask_to_spans(
                    words, selected, _MAX_SPAN_LENGTH
                )
                text = (
                    pa.nulls(len(starts))
                    if is_resolved
                    else words.passages(starts, lengths + self.width - 1)
                )
                columns = dict(
                    start=starts - words.bounds[row_indices],
                    length=lengths,
                    text=text.cast(pa.binary()),
                )
                yield pa.record_batch(
                    {
                        name: batch[name].take(row_indices)
                        for name in ("doc_id", "text_key")
                    }
                    | columns
                )

    def partition(self, spans_df: DataFrame) -> PrefixPartition:
        """Count suffixes per prefix, extending oversized prefixes by one word per pass, up to ``width`` words."""
        partition = PrefixPartition()

        def count_by_slot(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, 4 * BATCH_BYTES):
                suffixes = _Suffixes(batch, partition, self.width)
                slots = np.sort(partition.slots(suffixes.prefixes[suffixes.crowded]))
                bounds = run_bounds(slots)
                yield pa.record_batch(
                    {"slot": slots[bounds[:-1]], "n": np.diff(bounds)}
                )

        while len(partition.crowded) < self.width:
            counts_df = (
                spans_df.select("text")
                .mapInArrow(count_by_slot, "slot int, n long")
                .groupBy("slot")
                .sum("n")
            )
            oversized = (
                counts_df.where(col("sum(n)") > self.group_size / _PREFIXES_PER_GROUP)
                .select("slot")
                .toArrow()
            )
            if not len(oversized):
                break
            partition = PrefixPartition(
                (*partition.crowded, np.sort(oversized["slot"].to_numpy()))
            )
        return partition

    def _search_subtrees(self, spans_df: DataFrame) -> DataFrame:
        n_suffixes = spans_df.agg(F.sum("length")).first()[0] or 0
        prefix_shuffler, doc_shuffler = (
            self._grouping(spans_df, n_suffixes / divisor)
            for divisor in (1, _HASHES_PER_SUFFIX)
        )
        partition = self.partition(spans_df)
        has_skew = len(partition.crowded) == self.width

        def bundle_suffixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                suffixes = _Suffixes(batch, partition, self.width)
                indices = np.delete(
                    np.arange(len(suffixes.prefixes)),
                    suffixes.crowded if has_skew else [],
                )
                yield from prefix_shuffler.send(
                    suffixes.spelled_out(indices), suffixes.prefixes[indices]
                ).to_batches()

        def find_duplicates(group: pa.Table) -> pa.Table:
            word_hashes = np.concatenate(
                [
                    Words(batch["text"]).hashes()
                    for batch in rebatch_by_bytes(group.to_batches())
                ]
            )
            nodes = find_nodes_at_depth(
                word_hashes, np.arange(0, len(word_hashes), self.width), self.width
            )
            return self._send_home(
                doc_shuffler,
                group.take(
                    np.sort(find_duplicate_suffixes(nodes, group["doc_id"].to_numpy()))
                ),
            )

        runs_df = doc_shuffler.receive(
            prefix_shuffler.receive(
                spans_df.mapInArrow(bundle_suffixes, BUNDLE_SCHEMA),
                find_duplicates,
                BUNDLE_SCHEMA,
            ),
            _merge_into_runs,
            _RUN_SCHEMA,
        )
        return (
            runs_df.unionByName(self._search_giants(spans_df, partition))
            if has_skew
            else runs_df
        )

    def _search_giants(
        self, spans_df: DataFrame, partition: PrefixPartition
    ) -> DataFrame:
        """Find duplicates under skewed prefixes, those still oversized at full depth.

        Each such prefix is itself a deep node. Spark aggregates it, so no task has to hold it in memory.
        """

        def extract_leaves(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches):
                suffixes = _Suffixes(batch, partition, self.width)
                rows = suffixes.spelled_out(suffixes.crowded)
                yield from rows.drop_columns("text").append_column(
                    "node", rows["text"].cast(pa.binary())
                ).to_batches()

        leaves_df = materialize_as_parquet(
            spans_df.mapInArrow(
                extract_leaves, "doc_id long, text_key long, start int, node binary"
            )
        )
        earliest_df = leaves_df.groupBy("node").agg(F.min("doc_id").alias("earliest"))
        duplicates_df = join_summary(leaves_df, earliest_df, "node").where(
            col("doc_id") > col("earliest")
        )
        return duplicates_df.select(
            "doc_id", "text_key", "start", lit(1).alias("length")
        )


def _remove_runs(texts: pa.Array, runs: pa.Array, width: int) -> pa.Array:
    words = Words(texts)
    row_indices, first_words, lengths = _mask_to_spans(
        words, _mark_words(words, runs, width - 1, width)
    )
    row_bounds = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    starts = words.starts[first_words]
    stops = np.minimum(
        np.append(words.starts, len(words.text.values))[first_words + lengths],
        words.text.bounds[row_indices + 1],
    )
    segment_bounds = np.concatenate(
        [[0], np.stack([starts, stops], axis=1).ravel(), [len(words.text.values)]]
    )
    keep_mask = np.repeat(
        np.arange(len(segment_bounds) - 1) % 2 == 0, np.diff(segment_bounds)
    )
    remaining_text = RaggedArray(
        words.text.values[keep_mask],
        words.text.bounds - lengths_to_bounds(stops - starts)[row_bounds],
    )
    passages = pa.StructArray.from_arrays(
        [first_words - words.bounds[row_indices], lengths], ["start", "length"]
    )
    columns = {
        "text": pc.if_else(
            texts.is_null(),
            None,
            remaining_text.to_binary().cast(pa.binary()).view(pa.string()),
        ),
        "n_words": words.counts,
        "n_removed": RaggedArray(lengths, row_bounds).reduce(),
        "removed": pa.ListArray.from_arrays(row_bounds.astype(np.int32), passages),
    }
    return pa.record_batch(columns).to_struct_array()


def remove_repeated_passages(
    documents: DataFrame, search: RepeatSearch = RepeatSearch()
) -> DataFrame:
    """Remove every word in a window of ``search.width`` words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and words are compared by their 64-bit hashes without
    normalization. Each matching passage is removed from ``text`` along with its trailing whitespace. Adds ``n_words``
    (before removal), ``n_removed`` and ``removed`` (the ``start`` and ``length``, in words, of each maximal passage).

    A null text stays null and has no words. Rows with a null id are excluded from matching, so they neither lose text
    nor cause removals. Rows that share an id, including duplicate rows, are not deduplicated against each other, and
    a passage repeated only within one text is kept. Existing columns with the added names are overwritten and all
    others are preserved. Empty input returns no rows.
    """
    runs_df = _group_runs_by_text(search.repeats(documents), "doc_id", "text_key")
    keyed_df = documents.select(
        struct("*").alias("row"), "doc_id", xxhash64("text").alias("text_key")
    )
    return_type = "text string, n_words long, n_removed long, removed array<struct<start long, length long>>"
    # Marked nondeterministic to block pushdown of a caller's filter, which would evaluate the UDF twice per text.
    remove_udf = batched_text_udf(
        lambda texts, runs: _remove_runs(texts, runs, search.width), return_type
    ).asNondeterministic()
    deduplicated_df = join_summary(
        keyed_df, runs_df, ["doc_id", "text_key"], "left"
    ).withColumn("cut", remove_udf("row.text", "runs"))
    row = col("row")
    for name in ("text", "n_words", "n_removed", "removed"):
        row = row.withField(name, col("cut")[name])
    return deduplicated_df.select(row.alias("row")).select("row.*")
