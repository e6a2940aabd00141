"""Test the pigeonhole join against a brute-force cosine similarity matrix."""

from collections import Counter

import duckdb
import numpy as np
import pytest

from ledeline.llm import queries
from ledeline.llm.definitions import EMBEDDING_DUPLICATES_SQL
from ledeline.llm.embeddings import PigeonholeJoin, link_embeddings
from tests.support import read_table_rows

EMBEDDINGS = (
    "vec_id long, embedding array<double>, label int, point string, n_links string"
)


def brute_force_links(rows: list[tuple], threshold: float = 0.93) -> list[tuple]:
    ids, vectors, labels = (np.array(column) for column in zip(*rows))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (vectors @ vectors.T >= threshold) & (labels[:, None] == labels)
    component_ids, previous_ids = ids, None
    while not np.array_equal(component_ids, previous_ids):
        previous_ids = component_ids
        component_ids = np.where(adjacency, component_ids, ids.max()).min(axis=1)
    return sorted(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, ids == component_ids)
    )


def run_link_embeddings(
    spark, rows: list[tuple], join: PigeonholeJoin = PigeonholeJoin()
) -> list:
    return link_embeddings(
        spark.createDataFrame([(*row, "x", "y") for row in rows], EMBEDDINGS), join
    ).collect()


@pytest.mark.parametrize(
    "join",
    [PigeonholeJoin(), PigeonholeJoin(0.95, block_dims=5, grid_dims=2, tile_rows=70)],
)
def test_matches_brute_force_near_threshold(spark, join):
    rng = np.random.default_rng(0)
    centroids = rng.standard_normal((12, 18))[rng.integers(-8, 12, 400).clip(0)]
    vectors = (centroids + 0.25 * rng.standard_normal(centroids.shape)) * rng.uniform(
        0.1, 9, (400, 1)
    )
    vectors[300:] = vectors[rng.integers(0, 5, 100)]
    rows = [
        (1000 - n, vector, int(n % 5 == 0)) for n, vector in enumerate(vectors.tolist())
    ]
    assert sorted(run_link_embeddings(spark, rows, join)) == brute_force_links(
        rows, join.threshold
    )


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 2.0], None),
        (13, [1.0, 2.0], None),
    ]
    rows += [(14, [1.0, 2.0, 0.0], 1), (15, [1.0, 2.0], 2), (16, [-1.0, -2.0], 1)]
    similar_rows = [
        (20, [1.0, 2.0], 1),
        (21, [1e300, 2e300], 1),
        (21, [1e300, 2e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    expected = [(n, 0, n, True) for n in range(17)] + [
        (row[0], 3, 20, row[0] == 20) for row in similar_rows
    ]
    assert Counter(
        map(tuple, run_link_embeddings(spark, rows + similar_rows))
    ) == Counter(expected)


def test_empty_input_returns_no_links(spark):
    assert run_link_embeddings(spark, []) == []


def test_query_and_sql_match_brute_force_on_sample_vectors(spark, sample_tables):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_table_rows(sample_tables, "embeddings")
    ]
    assert sorted(
        queries.embedding_duplicates(spark, sample_tables).collect()
    ) == brute_force_links(rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_tables}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert sorted(
            connection.sql(EMBEDDING_DUPLICATES_SQL).fetchall()
        ) == brute_force_links(rows)
