"""Tests for repeated passage removal, checked against a brute-force n-gram index."""

from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledeline.llm import queries
from ledeline.llm.definitions import REPEATED_PASSAGES_SQL
from ledeline.llm.substrings import RepeatSearch, remove_repeated_passages
from ledeline.llm.suffix_trees import find_nodes_at_depth
from ledeline.llm.words import Words
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text, split_words


def expected_removed_positions(rows: list[tuple], width: int) -> list[list[int]]:
    def enumerate_ngrams(text: str | None):
        words = split_words(text)
        return enumerate(zip(*(words[offset:] for offset in range(width))))

    doc_ids_by_ngram = defaultdict(list)
    for doc_id, text, *_ in rows:
        for _, ngram in enumerate_ngrams(text if doc_id is not None else None):
            doc_ids_by_ngram[ngram].append(doc_id)
    min_doc_ids = {ngram: min(ids) for ngram, ids in doc_ids_by_ngram.items()}
    starts_per_doc = [
        [
            pos
            for pos, ngram in enumerate_ngrams(row[1])
            if row[0] is not None and min_doc_ids[ngram] < row[0]
        ]
        for row in rows
    ]
    return [
        sorted({start + offset for start in starts for offset in range(width)})
        for starts in starts_per_doc
    ]


def remaining_words(text: str | None, removed_positions: list[int]) -> list[str]:
    removed = set(removed_positions)
    return [word for pos, word in enumerate(split_words(text)) if pos not in removed]


def assert_matches_brute_force(
    spark, rows: list[tuple], search: RepeatSearch, partitions: int = 3
) -> list:
    actual = remove_repeated_passages(
        make_documents_df(spark, rows, partitions), search
    ).collect()
    expected = Counter(
        (
            row[0],
            len(split_words(row[1])),
            len(removed),
            tuple(removed),
            *remaining_words(row[1], removed),
        )
        for row, removed in zip(rows, expected_removed_positions(rows, search.width))
    )
    positions = [
        tuple(
            start + offset for start, length in row.removed for offset in range(length)
        )
        for row in actual
    ]
    assert (
        Counter(
            (r.doc_id, r.n_words, r.n_removed, p, *split_words(r.text))
            for r, p in zip(actual, positions)
        )
        == expected
    )
    assert all(
        sum(a) < b.start for row in actual for a, b in zip(row.removed, row.removed[1:])
    )
    return actual


@settings(deadline=None)
@given(st.lists(st.none() | st.text(" \t\n\x0b\x00\x1cabé ", max_size=30), min_size=1))
def test_word_counts_and_hashes(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes(), strict=True)))
        == len(set(expected))
        == len(set(words.hashes()))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=60), st.integers(1, 5))
def test_nodes_at_depth_group_suffixes_by_common_prefix(words, depth):
    suffixes = np.arange(len(words) - depth + 1)
    suffixes_by_prefix = defaultdict(list)
    for suffix in suffixes:
        suffixes_by_prefix[tuple(words[suffix : suffix + depth])].append(suffix)
    nodes = find_nodes_at_depth(np.array(words, np.uint64), suffixes, depth)
    actual = [
        nodes.values[start:stop].tolist()
        for start, stop in zip(nodes.bounds, nodes.bounds[1:])
    ]
    assert sorted(actual) == sorted(
        leaves for leaves in suffixes_by_prefix.values() if len(leaves) > 1
    )


def test_removes_duplicate_passages_among_edge_case_rows(spark):
    rng, rows = Random(1), edge_case_rows()
    long, exact, short = (split_words(random_text(rng, size)) for size in (60, 13, 12))
    rows += [
        (500, " ".join([*long, "x", *long, "y", *exact, "z", *short])),
        (501, "Before\n" + " \t".join(long) + "\nafter"),
        (502, " ".join([*short, "w", *exact])),
        (503, max((text or "" for _, text, _ in rows), key=len) + " the end"),
    ]
    actual = {
        row.doc_id: row
        for row in assert_matches_brute_force(spark, rows, RepeatSearch())
    }
    assert [actual[doc_id].n_removed for doc_id in (500, 501, 502)] == [0, 60, 13]
    assert (actual[501].text, actual[503].text, actual[-20].text) == (
        "Before\nafter",
        "the end",
        None,
    )
    assert actual[501].runs == actual[501].cut == actual[501]["a.b"] == "extra"


def test_small_groups_long_prefixes_and_low_fan_out_do_not_affect_results(spark):
    rng = Random(2)
    texts = [
        " ".join(rng.choices("aaabbcdefg", k=rng.randint(0, 60))) for _ in range(50)
    ]
    rows = [(rng.randrange(40), text + rng.choice(["", " a" * 50])) for text in texts]
    assert_matches_brute_force(
        spark, rows, RepeatSearch(width=4, group_size=16, fan_out=4), partitions=5
    )


def test_only_skewed_prefixes_are_extended(spark):
    texts = [f"the {'very' if n % 2 else n} w{n} end" for n in range(100)]
    partitioner = RepeatSearch(width=4, group_size=40).partition(
        spark.createDataFrame(zip(texts), "text string")
    )
    assert [len(slots) for slots in partitioner.crowded] == [1, 1]
    words = Words(pa.array(texts))
    assert (
        len(set(partitioner.prefixes(words.hashes(), words.windows(4).values, 4)[0]))
        == 100
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []


def test_query_matches_sql_on_sample_corpus(spark, larger_tables):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{larger_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(REPEATED_PASSAGES_SQL).fetchall()
    assert sorted(queries.repeated_passages(spark, larger_tables).collect()) == sorted(
        expected
    )
