"""Test that sequence packing preserves all token IDs, wastes no capacity and balances attention cost."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledeline.llm import queries
from ledeline.llm.encoding import resolve_tokenizer_path
from ledeline.llm.packing import assign_pieces, attention_cost, pack_documents
from ledeline.llm.queries import BYTE_TOKENIZER
from tests.llm.corpus import (
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    unpack_ids,
)


def reference_assignment(lengths: list[int], capacity: int) -> list[list[int]]:
    free_capacity = [capacity] * -(-sum(lengths) // capacity)
    remaining = list(lengths)
    pieces = []
    costs = [0.0] * len(free_capacity)
    while any(remaining):
        doc_index = remaining.index(max(remaining))
        length = min(remaining[doc_index], max(free_capacity))
        _, sequence_id = min(
            (costs[index], index)
            for index, available in enumerate(free_capacity)
            if available >= length
        )
        pieces.append(
            [
                doc_index,
                lengths[doc_index] - remaining[doc_index],
                length,
                sequence_id,
                capacity - free_capacity[sequence_id],
            ]
        )
        remaining[doc_index] -= length
        free_capacity[sequence_id] -= length
        costs[sequence_id] += attention_cost(length, 16)
    return sorted(pieces)


def assert_gapless(pieces: list, capacity: int) -> int:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id] and piece.length > 0
        sequence_lengths[piece.sequence_id] += piece.length
    for piece in pieces:
        size = sequence_lengths[piece.sequence_id]
        assert size <= capacity and piece.padding == (
            0 if size.bit_count() == 1 else capacity - size
        )
    return len(sequence_lengths)


@settings(deadline=None)
@given(st.lists(st.integers(1, 70), max_size=30))
def test_assigns_longest_document_to_lowest_cost_sequence_with_capacity(lengths):
    assert assign_pieces(lengths, 32, 16).tolist() == reference_assignment(lengths, 32)


def test_costs_are_more_balanced_than_naive_concatenation():
    lengths = np.random.default_rng(0).integers(20, 1000, 2000)
    _, _, piece_lengths, sequence_ids, _ = assign_pieces(lengths.tolist(), 2048, 1024).T
    boundaries = np.union1d(np.cumsum(lengths), np.arange(0, lengths.sum(), 2048))
    baseline_costs = np.bincount(
        boundaries[:-1] // 2048, attention_cost(np.diff(boundaries), 1024)
    )[:-1]
    assert (
        np.bincount(sequence_ids, attention_cost(piece_lengths, 1024)).std()
        < baseline_costs.std() / 2
    )


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    rows = edge_case_rows()
    pieces = pack_documents(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        100,
        pool_bytes=9000,
    ).collect()
    assert_gapless(pieces, 100)
    ids_by_document = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = ids_by_document[piece.row_id, piece.doc_id, piece.doc_tokens]
        assert piece.start == len(ids) and len(piece.ids) == 4 * piece.length
        ids += unpack_ids(piece.ids)
    assert all(size == len(ids) for (_, _, size), ids in ids_by_document.items())
    expected = Counter(
        (doc_id, *reference_token_ids(BYTE_TOKENIZER, text), 1)
        for doc_id, text, _ in rows
    )
    assert (
        Counter((doc_id, *ids) for (_, doc_id, _), ids in ids_by_document.items())
        == expected
    )
    assert (
        pack_documents(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_packs_sample_corpus_into_minimum_number_of_sequences(spark, sample_tables):
    pieces = queries.cost_balanced_packing(spark, sample_tables).collect()
    assert assert_gapless(pieces, 2048) == -(
        -sum(piece.length for piece in pieces) // 2048
    )
