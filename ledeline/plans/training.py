"""Jobs that train models, persist them or their evaluation metrics, and score data with saved models."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from ledeline.functions.links import LINK_KEY
from ledeline.models.features import count_links
from ledeline.models.hand_labels import learn_link_types, invalid_labels
from ledeline.models.link_types import LinkModel, describe_clusters
from ledeline.models.logistic import Predictions
from ledeline.models.promotion import predict_promotion
from ledeline.operators import reruns
from ledeline.operators.enrich import clean_links
from ledeline.reports.stays import link_lifetimes
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.folders import Journal
from ledeline.sources.tables import write_result
from ledeline.workspace import materialize


def fit_link_model(
    links: DataFrame, model_path: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Fit the link model on link rows, save it, and return a summary of its clusters."""
    link_counts = materialize(count_links(clean_links(links)))
    model = LinkModel.fit(link_counts)
    model.save(links.sparkSession, model_path)
    return describe_clusters(link_counts, model, profile)


def score_reruns(
    links: DataFrame,
    rerun_links: DataFrame,
    model_path: str,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Label re-harvested links with a saved model, using their counts after merging the reruns into ``links``."""
    merged = reruns.replace_captures(
        links, materialize(reruns.latest_versions(rerun_links))
    ).distinct()
    rerun_keys = clean_links(rerun_links).select(*LINK_KEY).distinct()
    existing_keys = (
        clean_links(links).select(*LINK_KEY).distinct().withColumn("is_new", lit(False))
    )
    counts = (
        count_links(clean_links(merged))
        .join(rerun_keys, LINK_KEY, "left_semi")
        .join(existing_keys, LINK_KEY, "left")
    )
    labelled = LinkModel.load(links.sparkSession, model_path).label(
        counts.fillna({"is_new": True}), profile
    )
    return labelled.drop("long_cluster")


def _write_report(predictions: Predictions, report_path: str) -> DataFrame:
    Journal(predictions.rows.sparkSession, f"{report_path}/quality").save(
        predictions.quality
    )
    return predictions.rows


def train_on_hand_labels(
    links: DataFrame, link_labels: DataFrame, report_path: str
) -> DataFrame:
    """Train on the hand labels and score every link. Invalid labels and test metrics are written to the report."""
    lifetimes = materialize(link_lifetimes(clean_links(links)))
    write_result(invalid_labels(lifetimes, link_labels), f"{report_path}/set_aside")
    return _write_report(learn_link_types(lifetimes, link_labels), report_path)


def train_promotion_model(
    links: DataFrame, test_from: datetime, report_path: str
) -> DataFrame:
    """Predict each URL's probability of being featured. Test metrics are written to the report."""
    return _write_report(predict_promotion(clean_links(links), test_from), report_path)
