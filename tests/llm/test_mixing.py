"""Test per-source targets against a bisection-based water-filling reference, and sample sizes against the targets."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from ledeline.llm import queries
from ledeline.llm.mixing import mix_sources, sample_mix
from tests.llm.corpus import make_documents_df, edge_case_rows, split_words
from tests.support import read_table_rows


def reference_targets(rows: list[tuple]) -> dict[str | None, tuple[int, float]]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    low, high = 0.0, 2.0 * sizes.total()
    for _ in range(100):
        mid = (low + high) / 2
        is_under_budget = (
            sum(min(2 * sizes[source], mid * weights[source]) for source in sizes)
            < 1.5 * sizes.total()
        )
        low, high = (mid, high) if is_under_budget else (low, mid)
    return {
        source: (size, min(2 * size, high * weights[source]))
        for source, size in sizes.items()
    }


def assert_near_targets(mixed_rows: list, rows: list[tuple]) -> None:
    assert Counter((row.doc_id, row.size) for row in mixed_rows) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    targets = reference_targets(rows)
    for row in mixed_rows:
        assert (row.source_size, row.target) == pytest.approx(targets[row.source])
        assert row.taken == row.repeats * row.size and 0 <= row.repeats <= 2
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert (
            max(row.repeats for row in source_rows)
            - min(row.repeats for row in source_rows)
            <= 1
        )


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = [*edge_case_rows(), (700, None, "no words")]
    mixed_rows = mix_sources(make_documents_df(spark, rows)).collect()
    assert_near_targets(mixed_rows, rows)
    assert all(
        row.key == row.draw == row.cut == row["a.b"] == "extra" for row in mixed_rows
    )

    documents_df = make_documents_df(spark, rows[::-1], partitions=5)
    sample_df = sample_mix(documents_df)
    assert sample_df.dtypes == documents_df.dtypes
    assert Counter(row[:3] for row in sample_df.collect()) == Counter(
        r[:3] for r in mixed_rows for _ in range(r.repeats)
    )


def test_named_weights_with_budget_exceeding_epoch_caps(spark):
    documents_df = make_documents_df(
        spark, [(n, "", source) for n, source in enumerate(["a", "b", None] * 4)]
    )
    mixed_df = mix_sources(
        documents_df, {"a": 5, None: 0.1}, budget=10, max_epochs=3, size=lit(10)
    )
    assert dict(mixed_df.groupBy("source").sum("taken").collect()) == {
        "a": 120,
        "b": 0,
        None: 120,
    }
    with pytest.raises(ValueError, match="negative"):
        mix_sources(documents_df, [1, -1])


def test_empty_input_returns_empty_mix(spark):
    assert mix_sources(make_documents_df(spark, [])).collect() == []


def test_query_meets_targets_on_sample_corpus(spark, larger_tables):
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(larger_tables, "documents")
    ]
    assert_near_targets(queries.source_mix(spark, larger_tables).collect(), rows)
