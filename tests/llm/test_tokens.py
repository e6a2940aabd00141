"""Tests for token encoding, counting and storage, checked against the tokenizers library on unsplit texts."""

import functools
import json
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from ledeline.llm import encoding, queries
from ledeline.llm.encoding import TextEncoder, library_encoder, resolve_tokenizer_path
from ledeline.llm.grammar import compress
from ledeline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from ledeline.llm.token_counts import VectorizedBPE, count_tokens
from ledeline.llm.token_shards import Shard, read_token_shards, write_token_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    reference_token_ids,
    edge_case_rows,
    unpack_ids,
)
from tests.support import read_table_rows

PIECES = [*" \n\t.,'sA1é×Žß́  雲!", "  ", "the", "<|endoftext|>"]
TEXTS = st.lists(
    st.lists(st.sampled_from(PIECES), max_size=25).map("".join) | st.text(),
    min_size=1,
    max_size=6,
)


def read_tokenizer_json(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@functools.cache
def encoder_for(name: str, method) -> TextEncoder:
    return TextEncoder(read_tokenizer_json(name), method)


@pytest.mark.parametrize(
    ("name", "method"),
    [
        (BYTE_TOKENIZER, library_encoder),
        (WORD_TOKENIZER, library_encoder),
        (BYTE_TOKENIZER, VectorizedBPE),
    ],
)
@settings(deadline=None, max_examples=200)
@given(texts=TEXTS)
@example(texts=EDGE_CASE_TEXTS)
def test_splitting_and_caching_preserve_token_ids(name, method, texts):
    encoded = encoder_for(name, method).encode(pa.array(texts, pa.string()), end_id=1)
    actual = [ids.tolist() for ids in np.split(encoded.values, encoded.bounds[1:-1])]
    assert actual == [[*reference_token_ids(name, text), 1] for text in texts]


def test_encoder_resets_cache_when_full(monkeypatch):
    monkeypatch.setattr(encoding, "_SLOT_BITS", 4)
    encoder = TextEncoder(read_tokenizer_json(BYTE_TOKENIZER))
    for _, text, _ in edge_case_rows(500):
        assert encoder.count(pa.array([text], pa.string())) == [
            len(reference_token_ids(BYTE_TOKENIZER, text))
        ]


def test_unrecognized_tokenizer_config_falls_back_to_unsplit_texts():
    config = json.loads(read_tokenizer_json(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    texts = ["One, two.\nThree", ""]
    tokenizer = Tokenizer.from_str(json.dumps(config))
    actual = (
        TextEncoder(json.dumps(config))
        .encode(pa.array(texts), end_id=7)
        .values.tolist()
    )
    assert actual == [
        token for text in texts for token in (*tokenizer.encode(text).ids, 7)
    ]


def test_count_tokens_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    actual = count_tokens(
        make_documents_df(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).collect()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(BYTE_TOKENIZER, text)),
        )
        for doc_id, text, _ in rows
    ]
    assert Counter(
        (row.doc_id, row.n_bytes, row.n_tokens) for row in actual
    ) == Counter(expected)
    assert all(
        row.over_limit == (row.n_tokens > 512) and row["a.b"] == "extra"
        for row in actual
    )
    assert (
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER)
        ).collect()
        == []
    )


def test_count_tokens_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER)
        )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=40), st.integers(1, 60), st.data()
)
def test_grammar_decodes_any_range(pattern, repeats, data):
    noise = np.random.default_rng(repeats).integers(0, 70_000, 600)
    ids = np.concatenate([np.tile(pattern, repeats), noise, np.tile(pattern, 5)])
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    grammar = compress(ids)
    assert grammar.decode(0, len(ids)).tolist() == ids.tolist()
    assert grammar.decode(start, stop).tolist() == ids[start:stop].tolist()


def test_repeated_passage_compresses_to_nested_rules():
    ids = np.tile(np.random.default_rng(0).permutation(500), 200)
    grammar = compress(ids)
    assert len(grammar.sequence) + 3 * len(grammar.left) < len(ids) / 20
    assert grammar.lengths.max() >= 500
    with pytest.raises(IndexError):
        grammar.decode(5, len(ids) + 1)


def test_shards_round_trip_edge_case_rows_in_order(spark, tmp_path):
    rows, path = edge_case_rows(), str(tmp_path)
    manifest_df = write_token_shards(
        make_documents_df(spark, rows),
        path,
        resolve_tokenizer_path(WORD_TOKENIZER),
        shard_bytes=6000,
    )
    actual = sorted(read_token_shards(spark, path).collect(), key=lambda row: row.start)
    expected = Counter(
        (doc_id, *reference_token_ids(WORD_TOKENIZER, text), 1)
        for doc_id, text, _ in rows
    )
    assert Counter((row.doc_id, *unpack_ids(row.ids)) for row in actual) == expected
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([row.n_tokens for row in actual[:-1]]),
    ]
    assert manifest_df.count() == len(list(tmp_path.glob("*.repair"))) > 3

    last_shard = Shard.from_bytes((tmp_path / actual[-1].file).read_bytes())
    assert last_shard.document(len(last_shard.doc_ids) - 1).tobytes() == actual[-1].ids
    with pytest.raises(FileExistsError):
        write_token_shards(
            make_documents_df(spark, rows), path, resolve_tokenizer_path(WORD_TOKENIZER)
        )


def test_empty_input_writes_no_shards(spark, tmp_path):
    assert write_token_shards(
        make_documents_df(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(WORD_TOKENIZER),
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).collect() == []


def test_queries_match_reference_on_sample_corpus(spark, sample_tables):
    documents = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_tables, "documents")
    )
    counts = {
        row.doc_id: row.n_tokens
        for row in queries.token_counts(spark, sample_tables).collect()
    }
    assert counts == {
        doc_id: len(reference_token_ids(BYTE_TOKENIZER, text))
        for doc_id, text in documents
    }

    expected, offset = [], 0
    for doc_id, text in documents:
        ids = np.array([*reference_token_ids(WORD_TOKENIZER, text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    assert (
        sorted(queries.grammar_token_shards(spark, sample_tables).collect()) == expected
    )
