"""Queries that enrich links and fit, apply or evaluate models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least

from ledeline.functions.links import LINK_KEY
from ledeline.models import (
    features,
    hand_labels,
    link_types,
    role_recovery,
    selection,
    topics,
)
from ledeline.models.link_types import LinkModel
from ledeline.operators import enrich
from ledeline.plans import process, training
from ledeline.queries.inputs import read_clean_links, read_link_counts, read_raw_links
from ledeline.reports.stays import link_lifetimes
from ledeline.sources.link_files import with_year_half, write_half_years
from ledeline.sources.tables import read_table, load_site_profile, table_path
from ledeline.workspace import materialize, scratch_path


def process_links(spark: SparkSession, folder: str) -> DataFrame:
    """Clean and enrich every link appearance and label it as fixture or story."""
    output_path = scratch_path(spark, "labelled")
    return process.process_links(
        spark,
        table_path(folder, "raw_links"),
        output_path,
        load_site_profile(spark, folder),
    )


def process_half_year(
    spark: SparkSession, folder: str, half: str = "H2Y2010"
) -> DataFrame:
    """Write the links partitioned by half-year, then load and label a single half-year."""
    archive_path = scratch_path(spark, "links")
    write_half_years(read_raw_links(spark, folder), archive_path)
    return process.process_half_year(
        spark, archive_path, half, load_site_profile(spark, folder)
    )


def enrich_links(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each web link appearance with its repaired URL, host, flags and IDs."""
    return enrich.enrich_links(
        read_raw_links(spark, folder), load_site_profile(spark, folder)
    )


def link_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the raw and normalised classification features for each link."""
    return features.link_features(read_link_counts(spark, folder))


def classify_links(spark: SparkSession, folder: str) -> DataFrame:
    """Assign a cluster and final label to each distinct link."""
    return link_types.classify_links(
        read_clean_links(spark, folder), load_site_profile(spark, folder)
    )


def classify_links_by_half_year(spark: SparkSession, folder: str) -> DataFrame:
    """Classify links using a separate model for each half-year."""
    return link_types.classify_links_within(
        with_year_half(read_clean_links(spark, folder)),
        "year_half",
        load_site_profile(spark, folder),
    )


def link_clusters_fixed_start(spark: SparkSession, folder: str) -> DataFrame:
    """Label links using k-means with fixed initial centroids, and add the distance to the nearest final centroid."""
    link_counts = materialize(read_link_counts(spark, folder))
    distance = least("long_distance", "short_distance").alias("distance")
    labelled = LinkModel.fit_from_fixed_start(link_counts).label(
        link_counts, load_site_profile(spark, folder)
    )
    return labelled.select(
        *LINK_KEY, "appearances", "long_cluster", distance, "link_type"
    )


def kmeans_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the link model, and return a summary of its two clusters."""
    return training.fit_link_model(
        read_raw_links(spark, folder),
        scratch_path(spark, "model"),
        load_site_profile(spark, folder),
    )


def cluster_model_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the link model's cost and silhouette score across feature sets and cluster counts."""
    return selection.compare_models(read_link_counts(spark, folder))


def score_with_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a model on the initial harvest, then use it to label the re-harvested links."""
    model_path = scratch_path(spark, "model")
    LinkModel.fit(read_link_counts(spark, folder)).save(spark, model_path)
    rerun_links = read_table(spark, folder, "rerun_links")
    return training.score_reruns(
        read_raw_links(spark, folder),
        rerun_links,
        model_path,
        load_site_profile(spark, folder),
    )


def label_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a reproducible stratified sample of unlabelled links for manual labelling."""
    return hand_labels.draw_stratified_sample(
        link_lifetimes(read_clean_links(spark, folder)),
        read_table(spark, folder, "link_labels"),
    )


def link_type_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the clustering against the hand labels, before and after applying the letter-case rule."""
    return hand_labels.evaluate_against_labels(
        classify_links(spark, folder), read_table(spark, folder, "link_labels")
    )


def link_type_from_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each link's probability of being long-term, using a model trained on the hand labels."""
    link_labels = read_table(spark, folder, "link_labels")
    return training.train_on_hand_labels(
        read_raw_links(spark, folder), link_labels, scratch_path(spark, "report")
    )


def promotion_model(
    spark: SparkSession, folder: str, test_from: datetime = datetime(2014, 1, 1)
) -> DataFrame:
    """Predict each URL's probability of ever being featured, based on its first appearance."""
    return training.train_promotion_model(
        read_raw_links(spark, folder), test_from, scratch_path(spark, "report")
    )


def headline_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Return story headline topics with their share of the page and of the splash per half-year."""
    return topics.topic_trends(
        read_clean_links(spark, folder), profile=load_site_profile(spark, folder)
    )


def recover_rejected_page_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Predict link roles on pages missing a layout marker, using a model trained on the other pages."""
    return role_recovery.recover_roles(
        read_table(spark, folder, "snapshot_pages"), load_site_profile(spark, folder)
    ).rows
