"""Test BagMinHash and near-duplicate clustering against exact all-pairs comparison."""

import itertools
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledeline.llm import queries
from ledeline.llm.arrays import RaggedArray, lengths_to_bounds
from ledeline.llm.bag_minhash import (
    shingle_bags,
    minhash_signatures,
    pairwise_weighted_jaccard,
)
from ledeline.llm.near_duplicates import (
    NearDuplicateSearch,
    drop_near_duplicates,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import read_table_rows


def count_shingles(text: str | None) -> Counter:
    words = split_words(text)
    return Counter(zip(*(words[offset:] for offset in range(5)))) or Counter(
        [tuple(words)]
    )


def weighted_jaccard(a: Counter, b: Counter) -> float:
    intersection = sum(min(a[item], b[item]) for item in a.keys() & b.keys())
    return intersection / (a.total() + b.total() - intersection)


def reference_class_ids(rows: list[tuple]) -> list[int | None]:
    bags, labels = [count_shingles(row[1]) for row in rows], list(range(len(rows)))
    for a, b in itertools.combinations(range(len(rows)), 2):
        if labels[a] != labels[b] and weighted_jaccard(bags[a], bags[b]) >= 0.8:
            labels = [labels[a] if label == labels[b] else label for label in labels]
    labelled_ids = [
        (label, row[0]) for label, row in zip(labels, rows) if row[0] is not None
    ]
    return [
        min(
            (doc_id for label, doc_id in labelled_ids if label == row_label),
            default=None,
        )
        for row_label in labels
    ]


def apply_random_edits(rng: Random, text: str, n_edits: int) -> str:
    words = split_words(text)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def make_weighted_bags(*weights: dict[int, int]) -> RaggedArray:
    rows = [sorted(Counter(bag).elements()) for bag in weights]
    return RaggedArray(
        np.concatenate(rows).astype(np.uint64),
        lengths_to_bounds([len(row) for row in rows]),
    )


@pytest.mark.parametrize(
    ("a", "b"),
    [
        ({1: 1}, {1: 10}),
        ({1: 5}, {1: 7}),
        ({1: 3, 2: 30}, {1: 20, 2: 7}),
        ({1: 1000, 2: 1}, {1: 600, 3: 2}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 1)),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(a, b):
    estimates = [
        np.equal(*minhash_signatures(make_weighted_bags(a, b), 128, seed)).mean()
        for seed in range(80)
    ]
    assert np.mean(estimates) == pytest.approx(
        weighted_jaccard(Counter(a), Counter(b)), abs=0.02
    )
    assert np.std(estimates) < 0.06


def test_signatures_are_independent_of_batching():
    texts = pa.array([text for _, text, _ in edge_case_rows(3000)])
    unbatched = [
        minhash_signatures(shingle_bags(texts[n : n + 1], 5), 64)[0]
        for n in range(len(texts))
    ]
    assert np.array_equal(minhash_signatures(shingle_bags(texts, 5), 64), unbatched)


def test_pairwise_weighted_jaccard_is_exact():
    rng = Random(0)
    base_text = random_text(rng, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ha " * 300,
        base_text,
        base_text + " " + base_text,
        apply_random_edits(rng, base_text, 40),
    ]
    left = np.arange(0, len(texts), 2)
    right = np.arange(1, len(texts), 2)
    expected = [
        [
            weighted_jaccard(count_shingles(texts[a]), count_shingles(texts[b]))
            for b in right
        ]
        for a in left
    ]
    assert (
        pairwise_weighted_jaccard(
            shingle_bags(pa.array(texts), 5), left, right
        ).tolist()
        == expected
    )


def test_deduplicates_edge_case_rows_with_transitive_chain_and_dense_cluster(spark):
    rng, rows = Random(1), edge_case_rows()
    chain = list(
        itertools.accumulate(
            range(12),
            lambda text, _: apply_random_edits(rng, text, 3),
            initial=random_text(rng, 250),
        )
    )
    cluster_text = random_text(rng, 120)
    texts = [
        *chain,
        *[cluster_text] * 30,
        *(apply_random_edits(rng, cluster_text, rng.randint(1, 4)) for _ in range(40)),
    ]
    rows += [(900 - n, text, "a") for n, text in enumerate(texts)]
    documents_df = make_documents_df(spark, rows)
    class_ids = reference_class_ids(rows)

    results = near_duplicate_classes(documents_df).collect()
    assert Counter((row.doc_id, row.class_id) for row in results) == Counter(
        zip((row[0] for row in rows), class_ids)
    )
    assert all(row.kept == (row.doc_id == row.class_id) for row in results)
    assert {row.class_size for row in results if row.doc_id == 900} == {len(chain)}

    deduplicated_df = drop_near_duplicates(documents_df)
    expected_rows = {
        row for row, class_id in zip(rows, class_ids) if row[0] == class_id
    }
    assert deduplicated_df.columns == documents_df.columns and Counter(
        row[:3] for row in deduplicated_df.collect()
    ) == Counter(expected_rows)


def test_finds_cross_tile_links_not_involving_bucket_representative(spark):
    rng = Random(2)
    common_prefix = random_text(rng, 100)
    base_texts = [f"{common_prefix} {random_text(rng, 30)}" for _ in range(12)]
    rows = list(
        enumerate(
            [
                *base_texts,
                *(f"{text} more" for text in base_texts),
                *(f"{text} less" for text in base_texts[:4]),
            ]
        )
    )
    classes_df = near_duplicate_classes(
        make_documents_df(spark, rows),
        NearDuplicateSearch(n_bands=2, band_size=1, tile_bytes=6000),
    )
    assert [
        row.class_id for row in sorted(classes_df.collect())
    ] == reference_class_ids(rows)


def test_prunes_oversized_buckets_of_templated_pages_without_losing_links(
    spark, monkeypatch
):
    rng = Random(3)
    original_prune = NearDuplicateSearch._thin_crowds
    probe_counts = []

    def prune_and_count_probes(search, unresolved_df, texts):
        pruned_df = original_prune(search, unresolved_df, texts)
        oversized_df = unresolved_df.where(f"load > {search.tile_bytes}")
        oversized_groups = {row.group for row in oversized_df.collect()}
        for members_df in unresolved_df, pruned_df:
            probe_counts.append(
                len(
                    {
                        row.key
                        for row in members_df.collect()
                        if row.is_probe and row.group in oversized_groups
                    }
                )
            )
        return pruned_df

    def make_page(index: int, n_unique_words: int) -> str:
        return " ".join(
            [
                template,
                *(f"own{index}x{position}" for position in range(n_unique_words)),
            ]
        )

    # Any two pages share 200 shingles, so they are linked if they have at most 50 non-template words combined.
    template = " ".join(f"word{position}" for position in range(204))
    unique_word_counts = [24, 25, 26, 26, *(rng.randint(27, 70) for _ in range(150))]
    pages = [
        make_page(index, n_unique_words)
        for index, n_unique_words in enumerate(unique_word_counts)
    ]
    rows = list(enumerate([*pages, *(f"{text} again" for text in pages[-40:])]))
    monkeypatch.setattr(NearDuplicateSearch, "_thin_crowds", prune_and_count_probes)
    classes_df = near_duplicate_classes(
        make_documents_df(spark, rows), NearDuplicateSearch(tile_bytes=20_000)
    )
    class_ids = [row.class_id for row in sorted(classes_df.collect())]
    assert class_ids == reference_class_ids(rows) and class_ids[:5] == [0, 0, 0, 0, 4]
    probes_before, probes_after = probe_counts
    assert probes_before > 100 and 0 < probes_after <= 2


def test_empty_input_returns_no_classes(spark):
    assert near_duplicate_classes(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_corpus(spark, sample_tables):
    rows = sorted(
        (row["doc_id"], row["text"])
        for row in read_table_rows(sample_tables, "documents")
    )
    results = sorted(queries.near_duplicates(spark, sample_tables).collect())
    assert [row.class_id for row in results] == reference_class_ids(rows)
