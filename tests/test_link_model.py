"""Test the k-means link model against a NumPy reference implementation."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from ledeline.models import kmeans
from ledeline.models.features import SHARE_COLUMNS, count_links
from ledeline.models.link_types import LinkModel, classify_links
from ledeline.models.selection import compare_models
from ledeline.operators.enrich import clean_links
from ledeline.plans import training
from ledeline.queries import labels, steps, studies
from ledeline.queries.inputs import read_clean_links, read_link_counts, read_raw_links
from tests.support import (
    run_sql_with_shared_relations,
    assert_same_rows,
    make_df,
    make_link_row,
    collect_rows,
)


def build_features_and_weights(links: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    features = np.array(
        [[row["appearances"], len(row["url"]), len(row["hed"])] for row in links], float
    )
    return features / features.sum(axis=1, keepdims=True), features[:, 0]


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((vectors[:, None] - np.array(centres)) ** 2).sum(axis=2)


def reference_kmeans_distances(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Run weighted k-means and return squared distances to the final short and long cluster centres."""
    centres = np.array([[0, 0.5, 0.5], [1, 0, 0]])
    for _ in range(20):
        nearest = squared_distances(vectors, centres).argmin(axis=1)
        for cluster in set(nearest):
            centres[cluster] = np.average(
                vectors[nearest == cluster], axis=0, weights=weights[nearest == cluster]
            )
    return squared_distances(vectors, centres)


def expected_link_type(row: dict, is_long: bool) -> str:
    is_long_candidate = (
        row["hed"] == row["hed"].upper()
        or "frontpage" in row["url"].lower()
        or row["url"].endswith("sponsor")
    )
    return "l" if is_long and is_long_candidate else "s"


def assert_good_clustering(links: list[dict]) -> None:
    vectors, weights = build_features_and_weights(links)
    is_long = np.array([row["long_cluster"] for row in links])
    centres = [
        np.average(vectors[mask], axis=0, weights=weights[mask])
        for mask in (~is_long, is_long)
    ]
    distances = squared_distances(vectors, centres)
    assigned_distances = distances[np.arange(len(links)), is_long.astype(int)]
    assert centres[1][0] > centres[0][0]
    assert (np.sqrt(assigned_distances) <= np.sqrt(distances.min(axis=1)) + 0.001).all()
    assert weights @ assigned_distances <= 1.01 * weights @ reference_kmeans_distances(
        vectors, weights
    ).min(axis=1)
    assert all(
        row["link_type"] == expected_link_type(row, row["long_cluster"])
        for row in links
    )


@pytest.fixture(scope="module")
def classified(spark, tables):
    return {
        (row["url"], row["hed"]): row
        for row in collect_rows(labels.classify_links(spark, tables))
    }


def test_classify_links(tables, classified):
    counts = {
        (row["url"], row["hed"]): row["appearances"]
        for row in run_sql_with_shared_relations(tables, "SELECT * FROM counted_links")
    }
    assert {key: row["appearances"] for key, row in classified.items()} == counts
    assert_good_clustering(list(classified.values()))


def test_clustering_is_valid_and_independent_of_partitioning(spark, larger_tables):
    links = collect_rows(labels.classify_links(spark, larger_tables))
    assert_good_clustering(links)
    assert_same_rows(
        classify_links(read_clean_links(spark, larger_tables).repartition(7)), links
    )


def test_single_outlier_gets_its_own_cluster(spark):
    inliers_df = spark.range(3000).select(
        array(col("id") / 3e6).alias("vector"), lit(1).alias("weight")
    )
    df = inliers_df.union(spark.createDataFrame([([100.0], 1)], inliers_df.schema))
    [fit] = kmeans.fit_groups(
        kmeans.weighted_points(df, lit("all"), col("vector"), "weight"), [2], seed=1
    )
    assert sorted(fit.weights) == [1, 3000]


def test_non_convergence_is_logged(spark, caplog):
    df = spark.range(100).select(
        array(col("id") ** 2).alias("vector"), lit(1).alias("weight")
    )
    kmeans.fit_groups(
        kmeans.weighted_points(df, lit("all"), col("vector"), "weight"),
        [2],
        seed=1,
        max_moves=0,
    )
    assert "has not settled" in caplog.text


def test_clustering_with_fixed_initial_centres(spark, tables):
    links = run_sql_with_shared_relations(
        tables, "SELECT url, hed, appearances FROM counted_links"
    )
    for row, (short_sq_dist, long_sq_dist) in zip(
        links, reference_kmeans_distances(*build_features_and_weights(links)).tolist()
    ):
        is_long = long_sq_dist < short_sq_dist
        row.update(
            long_cluster=is_long,
            distance=min(short_sq_dist, long_sq_dist) ** 0.5,
            link_type=expected_link_type(row, is_long),
        )
    assert_same_rows(labels.link_clusters_fixed_start(spark, tables), links)


def test_each_half_year_is_classified_independently(spark, tables):
    links_by_half = defaultdict(list)
    for row in collect_rows(labels.classify_links_by_half_year(spark, tables)):
        links_by_half[row.pop("year_half")].append(row)
    for links in links_by_half.values():
        assert_good_clustering(links)
    single_half_counts = Counter(
        (row.url, row.hed, row.link_type)
        for row in labels.process_half_year(spark, tables).collect()
    )
    assert single_half_counts and single_half_counts == {
        (row["url"], row["hed"], row["link_type"]): row["appearances"]
        for row in links_by_half["H2Y2010"]
    }


def test_links_with_identical_features_are_classified_as_stories(spark, tmp_path):
    df = make_df(
        spark,
        "raw_links",
        [
            make_link_row("2010-01-01", 0, "a", "B"),
            *[make_link_row("2010-01-01", 1, "aa", "BB")] * 2,
        ],
    )
    assert set(classify_links(df).select("long_cluster", "link_type").collect()) == {
        (False, "s")
    }
    [cluster] = training.fit_link_model(df, str(tmp_path)).collect()
    assert cluster == ("short", 1 / 3, 1 / 3, 1 / 3, 2, 3, 0.0, 0)
    assert LinkModel.load(spark, str(tmp_path)) == LinkModel()
    fits_df = compare_models(count_links(df)).select("feature_set", "k")
    assert sorted(fits_df.collect()) == [("product", 2), ("upper", 2)]
    assert compare_models(count_links(df.limit(1))).isEmpty()


def test_process_links_labels_every_enriched_row(spark, tables, classified):
    expected = collect_rows(labels.enrich_links(spark, tables))
    for row in expected:
        row["link_type"] = classified[row["url"], row["hed"]]["link_type"]
    assert_same_rows(labels.process_links(spark, tables), expected)


def test_individual_steps_match_full_pipeline(spark, sample_tables):
    full_df = labels.process_links(spark, sample_tables)
    links_df = labels.classify_links(spark, sample_tables)
    assert_same_rows(
        steps.attach_link_types(spark, sample_tables),
        full_df.select("page_dt", "pos", "link_id", "link_type"),
    )
    assert_same_rows(
        steps.distinct_link_types(spark, sample_tables),
        full_df.select("link_id", "link_type").distinct(),
    )
    assert_same_rows(
        steps.preview_links(spark, sample_tables),
        full_df.orderBy("page_dt", "pos").limit(5),
    )
    assert_same_rows(
        steps.correct_predictions(spark, sample_tables),
        links_df.where("long_cluster AND link_type = 's'"),
    )
    label_totals_df = (
        steps.link_type_labels(spark, sample_tables)
        .groupBy("link_type")
        .sum("appearances")
    )
    assert dict(label_totals_df.collect()) == dict(
        full_df.groupBy("link_type").count().collect()
    )


def test_saved_model_summary_and_rerun_scoring(spark, tables, classified, tmp_path):
    clusters_df = training.fit_link_model(read_raw_links(spark, tables), str(tmp_path))
    model = LinkModel.load(spark, str(tmp_path))
    expected = []
    for name, centre in (("long", model.long_centre), ("short", model.short_centre)):
        members = [
            row
            for row in classified.values()
            if row["long_cluster"] == (name == "long")
        ]
        vectors, weights = build_features_and_weights(members)
        assert np.average(vectors, axis=0, weights=weights) == pytest.approx(
            centre, abs=0.001
        )
        expected.append(
            dict(
                cluster=name,
                **dict(zip(SHARE_COLUMNS, centre)),
                n_links=len(members),
                appearances=int(weights.sum()),
            )
            | {"cost": float(weights @ squared_distances(vectors, [centre])[:, 0])}
            | {
                "corrected_links": sum(
                    row["long_cluster"] and row["link_type"] == "s" for row in members
                )
            }
        )
    assert_same_rows(clusters_df, expected)

    def count_clean_links(table: str) -> Counter:
        rows = [
            tuple(row.values())
            for row in run_sql_with_shared_relations(
                tables, f"SELECT page_dt, pos, url, hed, is_top, is_splash FROM {table}"
            )
        ]
        return Counter(
            map(
                tuple,
                clean_links(make_df(spark, "raw_links", rows))
                .select("url", "hed")
                .collect(),
            )
        )

    merged_counts = count_clean_links("merged_links")
    scored = [
        dict(url=url, hed=hed, appearances=merged_counts[url, hed])
        for url, hed in merged_counts.keys() & count_clean_links("rerun_links")
    ]
    distances = (
        squared_distances(
            build_features_and_weights(scored)[0],
            [model.long_centre, model.short_centre],
        )
        ** 0.5
    )
    for row, (long_dist, short_dist) in zip(scored, distances.tolist()):
        row.update(
            long_distance=long_dist,
            short_distance=short_dist,
            link_type=expected_link_type(row, long_dist < short_dist),
        )
        row["is_new"] = (row["url"], row["hed"]) not in classified
    assert_same_rows(labels.score_with_saved_model(spark, tables), scored)


def test_loading_missing_model_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LinkModel.load(spark, str(tmp_path))


def test_story_source_shares(spark, tables, classified):
    counts_by_half = defaultdict(lambda: defaultdict(Counter))
    for row in run_sql_with_shared_relations(
        tables,
        "SELECT DISTINCT year_half, host, url, hed FROM clean_links WHERE host <> 'BAD URL'",
    ):
        counts_by_half[row["year_half"]][row["host"]][
            classified[row["url"], row["hed"]]["link_type"]
        ] += 1
    expected = []
    for year_half, counts_by_host in counts_by_half.items():
        story_counts = [type_counts["s"] for type_counts in counts_by_host.values()]
        for host, type_counts in counts_by_host.items():
            counts = dict(
                n_links=type_counts.total(),
                story_links=type_counts["s"],
                standing_links=type_counts["l"],
            )
            share = type_counts["s"] / sum(story_counts) if sum(story_counts) else None
            rank = 1 + sum(count > type_counts["s"] for count in story_counts)
            expected.append(
                dict(
                    year_half=year_half,
                    host=host,
                    **counts,
                    story_share=share,
                    story_rank=rank,
                )
            )
    assert_same_rows(studies.story_source_shares(spark, tables), expected)


def test_model_selection(spark, tables):
    links = collect_rows(labels.link_features(spark, tables))
    fits = compare_models(read_link_counts(spark, tables)).collect()
    assert sorted((fit.feature_set, fit.k) for fit in fits) == [
        (s, k) for s in ("base", "product", "upper") for k in (2, 3, 4)
    ]
    for fit in fits:
        extra_columns = {
            "base": [],
            "product": ["length_product"],
            "upper": ["upper_share"],
        }[fit.feature_set]
        features = np.array(
            [
                [
                    row[name] or 0
                    for name in [
                        "appearances",
                        "url_length",
                        "hed_length",
                        *extra_columns,
                    ]
                ]
                for row in links
            ],
            float,
        )
        vectors = features / features.sum(axis=1, keepdims=True)
        weights = features[:, 0]
        distances = squared_distances(vectors, fit.centres)
        membership = np.eye(fit.k, dtype=bool)[distances.argmin(axis=1)]
        sizes = weights @ membership
        pairwise_sums = squared_distances(vectors, vectors) @ (
            membership * weights[:, None]
        )
        intra_dist = pairwise_sums[membership] / np.maximum(membership @ sizes - 1, 1)
        inter_dist = np.where(membership, np.inf, pairwise_sums / sizes).min(axis=1)
        silhouettes = np.where(
            membership @ sizes > 1,
            (inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist),
            0,
        )

        assert fit.centres == sorted(fit.centres, reverse=True)
        assert (
            np.linalg.norm(
                (membership.T * weights) @ vectors / sizes[:, None] - fit.centres,
                axis=1,
            ).max()
            < 0.005
        )
        assert fit.n_points == weights.sum()
        assert fit.cost == pytest.approx(weights @ distances.min(axis=1))
        assert fit.silhouette == pytest.approx(np.average(silhouettes, weights=weights))
