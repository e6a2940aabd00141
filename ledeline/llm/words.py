"""Tokenize and hash batches of texts directly on Arrow buffers, without creating Python strings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, regexp_count

from ledeline.llm.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    lengths_to_bounds,
    batch_slices,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Bytes of text per vectorized batch. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20
_ROW_BYTES = 256

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def word_count(text: Column | str) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def text_batch_slices(
    texts: pa.Array | pa.ChunkedArray, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``target_bytes`` each. A per-row overhead ensures empty texts also count."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, target_bytes
    )


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``target_bytes`` of ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in text_batch_slices(batch["text"], target_bytes)
    )


def batched_text_udf(
    func: Callable[..., pa.Array], return_type: str, target_bytes: int = BATCH_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``target_bytes`` of text (its first argument) at a time."""

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        batches = (
            [column[rows] for column in columns]
            for rows in text_batch_slices(columns[0], target_bytes)
        )
        return pa.concat_arrays([func(*batch) for batch in batches])

    return arrow_udf(apply_in_batches, return_type)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunk = uint64_view[offsets]
        chunk &= _LOW_BYTE_MASKS.take(remaining_bytes, mode="clip")
        chunk += remaining_bytes.view(np.uint64) * GOLDEN_GAMMA
        return mix64(chunk)

    lengths = ends - starts
    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    extra_chunk_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, extra_chunk_counts)
    offsets = starts[span_indices] + 8 * concat_ranges(1, extra_chunk_counts)
    np.add.at(hashes, span_indices, hash_chunks(offsets, ends[span_indices] - offsets))
    return hashes


class Words:
    """Word offsets for a batch of texts.

    Word ``i`` is ``text.values[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]`` to ``bounds[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        self.text = RaggedArray.of_bytes(texts)
        data = self.text.values
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.text.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text.bounds)
        self.counts = np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return span_hashes(self.text.values, self.starts, self.ends)

    def passages(self, start_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Return the bytes of each passage of ``counts`` words starting at the word indices ``start_indices``."""
        lengths = self.ends[start_indices + counts - 1] - self.starts[start_indices]
        return RaggedArray(
            self.text.values[concat_ranges(self.starts[start_indices], lengths)],
            lengths_to_bounds(lengths),
        ).to_binary()

    def windows(self, width: int) -> RaggedArray:
        """Return the starting word index of every full sliding window of ``width`` words, grouped by text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return RaggedArray(
            concat_ranges(self.bounds[:-1], counts), lengths_to_bounds(counts)
        )


def window_hashes(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the ``width``-word window starting at each word. Callers must drop windows that cross a text boundary."""
    hashes = word_hashes.copy()
    for offset in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-offset] += word_hashes[offset:]
    return mix64(hashes)
