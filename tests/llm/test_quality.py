"""Test the quality classifier's components against NumPy and evaluate the full model on held-out labels."""

from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from ledeline.llm import quality, queries
from ledeline.llm.quality import (
    FourierFeatures,
    QualityModel,
    fit_isotonic,
    filter_by_quality,
    score_quality,
)
from tests.llm.corpus import make_documents_df, edge_case_rows, random_text
from tests.support import read_table_rows

LABELS = "doc_id long, quality int"


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 3))
    z = FourierFeatures.draw(np.full(3, 2.0), 20_000, seed=1).of(
        pa.array(points.tolist())
    )[:, :-1]
    assert z @ z.T == pytest.approx(
        np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8), abs=0.04
    )


def test_isotonic_fit_pools_adjacent_violators_weighted_by_count():
    curve = fit_isotonic([0.1, 0.2, 0.6, 0.9], [0.0, 1.0, 0.2, 0.9], [5, 1, 3, 2])
    assert curve == pytest.approx(np.array([[0.1, 0.5, 0.9], [0.0, 0.4, 0.9]]))


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text, _ in edge_case_rows(500)])
    batched = quality._compute_statistics(texts).to_pylist()
    assert batched == [
        quality._compute_statistics(texts[n : n + 1])[0].as_py()
        for n in range(len(texts))
    ]
    assert np.isfinite(batched).all()


def test_distributed_ridge_regression_matches_numpy(spark, monkeypatch):
    monkeypatch.setattr(quality, "_EXAMPLES_PER_TASK", 10)
    points = np.random.default_rng(0).random((60, quality.N_STATISTICS)).tolist()
    labels = [int(point[0] > 0.5) for point in points]
    statistics_df = spark.createDataFrame(
        enumerate(points), "doc_id long, statistics array<double>"
    )
    model = QualityModel.fit(
        statistics_df,
        spark.createDataFrame(enumerate(labels), LABELS),
        n_features=16,
        ridge=0.5,
    )
    z = np.vstack([model.features.of(pa.array(points)), np.sqrt(0.5) * np.eye(17)[:16]])
    assert model.weights == pytest.approx(np.linalg.lstsq(z, labels + [0] * 16)[0])


def test_held_out_accuracy_and_calibration(spark, larger_tables):
    scored_by_id = {
        row.doc_id: row
        for row in queries.quality_scores(spark, larger_tables).collect()
    }
    assert len(scored_by_id) == len(read_table_rows(larger_tables, "documents"))
    held_out = [
        (scored_by_id[row["doc_id"]], row["quality"])
        for row in read_table_rows(larger_tables, "labels")
    ]
    held_out = [(row, label) for row, label in held_out if row.held_out]
    training_ids = {
        row.doc_id for row in queries.training_labels(spark, larger_tables).collect()
    }
    assert len(held_out) > 50 and not any(
        scored_by_id[doc_id].held_out for doc_id in training_ids
    )
    assert np.mean([row.predicted == label for row, label in held_out]) > 0.95
    assert np.mean([(row.score - label) ** 2 for row, label in held_out]) < 0.04


def test_handles_edge_case_rows_and_labels(spark):
    rng = Random(0)
    # Every third document is deliberately low quality.
    labelled_rows = [
        (1000 + n, random_text(rng, 80) if n % 3 else "BUY!!! $$$ " * n, "a")
        for n in range(1, 60)
    ]
    labels = [(doc_id, int(doc_id % 3 != 1)) for doc_id, _, _ in labelled_rows]
    labels_df = spark.createDataFrame(
        [*labels, *labels[:5], (None, 0), (1001, None), (1002, 7), (5555, 0)], LABELS
    )
    documents_df = make_documents_df(spark, edge_case_rows() + labelled_rows)

    scored_rows = score_quality(documents_df, labels_df).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        row[0] for row in edge_case_rows() + labelled_rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert set(labels) <= {(row.doc_id, row.predicted) for row in scored_rows}
    filtered_df = filter_by_quality(documents_df, labels_df)
    assert filtered_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scored_rows if row.predicted
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.5), ([(1, 0)], 0.0)])
def test_insufficient_labels_yield_constant_score(spark, marks, score):
    scored_df = score_quality(
        make_documents_df(spark, [(1, "a"), (2, None)]),
        spark.createDataFrame(marks, LABELS),
    )
    assert [row.score for row in scored_df.collect()] == [score] * 2


def test_empty_input_returns_no_scores(spark):
    assert (
        score_quality(
            make_documents_df(spark, []), spark.createDataFrame([(1, 1)], LABELS)
        ).collect()
        == []
    )
