"""Cost-balanced packing of documents into training sequences.

With intra-document attention, a piece of ``n`` tokens costs about ``n + n**2 / attention_parity``. Two full
sequences can therefore differ widely in cost, and a training step takes as long as its most expensive sequence.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledeline.llm.arrays import RaggedArray, lengths_to_bounds
from ledeline.llm.encoding import ENCODING_BATCH_BYTES, END_ID, broadcast_encoder
from ledeline.llm.words import rebatch_by_bytes

PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, "
    "sequence_cost double, padding long, row_id long"
)


def attention_cost(
    length: int | np.ndarray, attention_parity: float
) -> float | np.ndarray:
    """Estimate a piece's cost in tokens. At ``attention_parity`` tokens, attention accounts for half the cost."""
    return length + length * length / attention_parity


def assign_pieces(
    lengths: Sequence[int], capacity: int, attention_parity: float
) -> np.ndarray:
    """Pack documents into the fewest sequences and return rows of (document, start, length, sequence, offset).

    The longest remaining document is assigned to the lowest-cost sequence it fits in. If it fits in none, it is split
    to fill the sequence with the most free space, and the remainder is requeued as a shorter document.
    """
    queue = [(-length, document, 0) for document, length in enumerate(lengths)]
    heapq.heapify(queue)
    cost_heap: list[tuple[float, int, int]] = []
    space_heap = [
        (-capacity, 0.0, sequence) for sequence in range(-(-sum(lengths) // capacity))
    ]
    pieces = []
    while queue:
        neg_length, document, start = heapq.heappop(queue)
        required = min(-neg_length, capacity)
        # Lengths never increase, so a sequence with space for this document has space for any later one.
        while space_heap and (-space_heap[0][0] >= required or not cost_heap):
            neg_free_space, cost, sequence = heapq.heappop(space_heap)
            heapq.heappush(cost_heap, (cost, sequence, -neg_free_space))
        cost, sequence, free_space = heapq.heappop(cost_heap)
        length = min(required, free_space)
        pieces.append((document, start, length, sequence, capacity - free_space))
        if length < free_space:
            heapq.heappush(
                space_heap,
                (
                    length - free_space,
                    cost + attention_cost(length, attention_parity),
                    sequence,
                ),
            )
        if length < -neg_length:
            heapq.heappush(queue, (neg_length + length, document, start + length))
    return np.array(sorted(pieces), np.int64).reshape(-1, 5)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    attention_parity: float = 4096,
    end_id: int = END_ID,
    pool_bytes: int = ENCODING_BATCH_BYTES,
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and pack the ids into sequences of at most ``capacity`` tokens.

    Returns one row per piece: its ``start`` within the document's ``doc_tokens`` ids, its ``length``, its ``ids`` as
    little-endian unsigned 32-bit integers, and its ``offset`` in the sequence ``sequence_id``. ``sequence_cost``
    and ``padding`` describe that sequence; a sequence whose length is a power of two needs no padding.

    Adjacent rows are packed in batches of about ``pool_bytes`` of text, which wastes less than one sequence per
    batch and avoids a shuffle. Sequence ids are unique but not consecutive, and depend on the input partitioning.

    Null text is treated as empty and encodes to just ``end_id``. Every row is a separate document, even if it is a
    duplicate or its ``doc_id`` is null or shared; ``row_id`` distinguishes such rows. Ties go to the earlier row and
    the lower sequence id. Other columns are ignored, and empty input returns no rows.
    """
    if capacity < 1 or attention_parity <= 0:
        raise ValueError("capacity and attention_parity must be positive.")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_sequence_id = base_row_id = TaskContext.get().partitionId() << 32
        for batch in rebatch_by_bytes(batches, pool_bytes):
            ids = encoder().encode(batch["text"], end_id)
            row, start, length, sequence, offset = assign_pieces(
                ids.lengths.tolist(), capacity, attention_parity
            ).T
            sequence_lengths = np.bincount(sequence, length).astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "start": start,
                    "length": length,
                    "ids": RaggedArray(ids.values, lengths_to_bounds(length))
                    .to_binary()
                    .cast(pa.binary()),
                    "doc_tokens": ids.lengths[row],
                    "sequence_id": base_sequence_id + sequence,
                    "offset": offset,
                    "sequence_cost": np.bincount(
                        sequence, attention_cost(length, attention_parity)
                    )[sequence],
                    "padding": np.where(
                        sequence_lengths & (sequence_lengths - 1),
                        capacity - sequence_lengths,
                        0,
                    )[sequence],
                    "row_id": base_row_id + row,
                }
            )
            base_sequence_id = base_sequence_id + len(sequence_lengths)
            base_row_id = base_row_id + len(batch)

    return documents.select(col("doc_id").cast("long"), "text").mapInArrow(
        pack_partition, PIECE_SCHEMA
    )
