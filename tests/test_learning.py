"""Test hand labels and the models evaluated on held-out accuracy."""

from collections import Counter
from datetime import datetime
from random import Random

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string, shiftright

from ledeline.models import topics
from ledeline.models.promotion import predict_promotion
from ledeline.plans.training import train_on_hand_labels
from ledeline.queries import labels
from ledeline.sources.folders import Journal
from ledeline.sources.tables import read_table
from tests.support import (
    run_sql_with_shared_relations,
    assert_same_rows,
    make_df,
    make_link_row,
    collect_rows,
)

JUDGEMENTS = """
    SELECT clean_url AS url, coalesce(hed, '') AS hed, lower(trim(hand_label, ' ')) AS label, label_id, labelled_at
    FROM link_labels JOIN web_urls ON url = raw_url"""


def resolve_hand_labels(folder: str) -> dict[tuple, dict]:
    sorted_labels = sorted(
        run_sql_with_shared_relations(folder, JUDGEMENTS),
        key=lambda row: (row["labelled_at"], row["label_id"]),
    )
    return {
        (row["url"], row["hed"]): row
        for row in sorted_labels
        if row["label"] in ("l", "s")
    }


def area_under_roc(positives: list[float], negatives: list[float]) -> float:
    return (
        sum((p > n) + (p == n) / 2 for p in positives for n in negatives)
        / len(positives)
        / len(negatives)
    )


def test_link_type_agreement(spark, tables):
    hand_labels = resolve_hand_labels(tables)
    links = [
        row
        for row in labels.classify_links(spark, tables).collect()
        if (row.url, row.hed) in hand_labels
    ]
    expected = []
    for stage in ("cluster", "corrected"):
        label_pairs = [
            (
                hand_labels[r.url, r.hed]["label"],
                "sl"[r.long_cluster] if stage == "cluster" else r.link_type,
            )
            for r in links
        ]
        for label in "ls":
            labelled, predicted = (
                sum(pair[i] == label for pair in label_pairs) for i in (0, 1)
            )
            agreed = label_pairs.count((label, label))
            metrics = dict(
                precision=agreed / predicted if predicted else None,
                recall=agreed / labelled if labelled else None,
            )
            expected.append(
                dict(
                    stage=stage,
                    hand_label=label,
                    labelled=labelled,
                    predicted=predicted,
                    agreed=agreed,
                )
                | metrics
            )
    assert_same_rows(labels.link_type_agreement(spark, tables), expected)


def test_training_reports_rejected_labels_and_metrics(spark, tmp_path):
    links_df = make_df(
        spark, "raw_links", [make_link_row("2010-01-01", 0, "http://a", "A")]
    )
    now = datetime(2018, 1, 1)
    label_rows = [
        (1, "http://a", "A", "?"),
        (2, "http://b", "B", "s"),
        (3, None, "A", "l"),
        (5, "p://a ", "A", " L"),
    ]
    scored_df = train_on_hand_labels(
        links_df,
        make_df(spark, "link_labels", [(*r, now) for r in label_rows]),
        str(tmp_path),
    )
    assert scored_df.collect() == [("http://a", "A", "l", "test", 0.0, "s")]
    reasons = dict(
        spark.read.parquet(str(tmp_path / "set_aside"))
        .select("label_id", "reason")
        .collect()
    )
    assert reasons == {1: "bad_label", 2: "unknown_link", 3: "unknown_link"}
    assert Journal(spark, str(tmp_path / "quality")).current["accuracy"] == 0


def test_predicts_promotion_for_held_out_urls(spark, larger_tables):
    rows = collect_rows(labels.promotion_model(spark, larger_tables))
    scores = [
        [
            row["score"]
            for row in rows
            if (row["split"], row["featured"]) == ("test", is_featured)
        ]
        for is_featured in (True, False)
    ]
    assert area_under_roc(*scores) > 0.7
    assert all(0 <= row.pop("score") <= 1 for row in rows)
    expected_sql = """
        SELECT url, min(page_dt) AS first_seen, first(hed ORDER BY page_dt, pos) AS first_hed,
               bool_or(role <> 'body') AS featured, if(first_seen < '2014-01-01', 'train', 'test') AS split
        FROM clean_links GROUP BY url"""
    assert_same_rows(rows, run_sql_with_shared_relations(larger_tables, expected_sql))


def test_scores_are_zero_for_single_class_training_set(spark):
    df = make_df(
        spark,
        "raw_links",
        [
            make_link_row("2010-01-01", 0, "a", "A"),
            make_link_row("2015-01-01", 0, "b", "B", "top"),
        ],
    )
    predictions = predict_promotion(df, datetime(2014, 1, 1))
    assert [row.score for row in predictions.rows.collect()] == [0.0, 0.0]
    assert predictions.quality["area_under_roc"] is None


def test_scoring_works_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = make_df(
        spark,
        "raw_links",
        [
            make_link_row("2010-01-01", 0, "a", "Calm"),
            make_link_row("2010-01-01", 1, "b", "ALERT", "top"),
        ],
    )
    scores = dict(
        predict_promotion(df, datetime(2014, 1, 1))
        .rows.select("url", "score")
        .collect()
    )
    assert scores["a"] < 0.5 < scores["b"]


def test_topic_model_recovers_synthetic_topics(spark, caplog):
    caplog.set_level("INFO", "ledeline")
    rng = Random(1)
    vocabularies = [
        [f"{prefix}{i}" for i in range(12)] for prefix in ("rain", "goal", "bank")
    ]
    headlines = {
        " ".join(["The", *rng.sample(words, 5)]): n
        for n, words in enumerate(vocabularies)
        for _ in range(150)
    }
    df = spark.createDataFrame([(hed,) for hed in [*headlines, "Of the"]], "hed string")
    assignments = {
        row.hed: row.topic for row in topics.assign_topics(df, n_topics=3).collect()
    }
    assert (
        assignments.pop("Of the") == topics.NO_TOPIC
        and "topics converged" in caplog.text
    )
    top_pairs = Counter(
        (true_topic, assignments[hed]) for hed, true_topic in headlines.items()
    ).most_common(3)
    assert len({topic for (_, topic), _ in top_pairs}) == 3
    assert sum(count for _, count in top_pairs) > 0.95 * len(headlines)


def test_large_vocabulary_is_not_truncated(spark, caplog):
    df = spark.range(140_001).select(
        format_string("word%d of the", shiftright("id", 1)).alias("hed")
    )
    assignments_df = topics.assign_topics(df, n_topics=2, tolerance=0, max_passes=2)
    assert assignments_df.where(col("topic") != topics.NO_TOPIC).count() == 140_001
    assert "have not converged" in caplog.text


def test_topic_shares_cover_all_stories(spark, sample_tables):
    trends = labels.headline_topics(spark, sample_tables).groupBy("year_half")
    totals = trends.agg(
        *[
            F.sum(name).alias(name)
            for name in ("appearances", "page_share", "splash_share")
        ]
    ).collect()
    stories_df = labels.process_links(spark, sample_tables).where(
        "link_type = 's' AND hed != ''"
    )
    assert sum(row.appearances for row in totals) == stories_df.count()
    assert all(
        (row.page_share, row.splash_share or 1) == pytest.approx((1, 1))
        for row in totals
    )
