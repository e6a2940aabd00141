"""Sample links for hand labelling, and use the labels to evaluate the clustering and train a classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    log1p,
    lower,
    regexp_count,
    struct,
    trim,
    try_divide,
    when,
    xxhash64,
)

from ledeline.functions.links import LINK_KEY
from ledeline.functions.text import has_no_lowercase
from ledeline.functions.times import year_half
from ledeline.models.features import link_vector
from ledeline.models.link_types import LONG_TERM, SHORT_TERM
from ledeline.models.logistic import TEST, TRAIN, Predictions, fit_and_score
from ledeline.operators.enrich import clean_links
from ledeline.operators.ordering import top_n_per_group
from ledeline.workspace import materialize

# Hold out one label in five, selected by ID so the train/test split is stable.
_TEST_EVERY = 5


def _valid_label() -> Column:
    label = lower(trim("hand_label"))
    return when(label.isin(LONG_TERM, SHORT_TERM), label)


def invalid_labels(links: DataFrame, link_labels: DataFrame) -> DataFrame:
    """Return hand labels that are not ``l`` or ``s`` or match none of the cleaned ``links``, with a ``reason``."""
    matched_df = (
        clean_links(link_labels)
        .join(links, LINK_KEY, "left_semi")
        .select("label_id", lit(True).alias("known"))
    )
    reason = when(_valid_label().isNull(), "bad_label").when(
        col("known").isNull(), "unknown_link"
    )
    validated_df = link_labels.join(matched_df, "label_id", "left").select(
        *link_labels.columns, reason.alias("reason")
    )
    return validated_df.dropna(subset="reason")


def latest_labels(link_labels: DataFrame) -> DataFrame:
    """Return the latest valid hand label for each link, with its ``label_id``."""
    valid_df = (
        clean_links(link_labels)
        .withColumn("hand_label", _valid_label())
        .dropna(subset="hand_label")
    )
    latest_df = valid_df.groupBy(*LINK_KEY).agg(
        F.max(struct("labelled_at", "label_id", "hand_label")).alias("latest")
    )
    return latest_df.select(*LINK_KEY, "latest.hand_label", "latest.label_id")


def draw_stratified_sample(
    lifetimes: DataFrame, link_labels: DataFrame, per_stratum: int = 20, seed: int = 1
) -> DataFrame:
    """Sample unlabelled links equally from each half-year and frequency band, with inverse-probability weights.

    Links are ordered by a seeded hash, so the sample does not depend on row order or cluster size.
    """
    stratum_cols = ["year_half", "band"]
    band = (
        when(col("captures") < 10, "rare")
        .when(col("captures") < 100, "middle")
        .otherwise("frequent")
    )
    unlabelled_df = lifetimes.join(
        clean_links(link_labels).select(*LINK_KEY).distinct(), LINK_KEY, "left_anti"
    )
    candidates = materialize(
        unlabelled_df.select(
            year_half(col("first_seen")).alias("year_half"),
            band.alias("band"),
            *LINK_KEY,
        )
    )
    stratum_sizes = candidates.groupBy(*stratum_cols).agg(
        count("*").alias("stratum_size")
    )
    sampled_df = top_n_per_group(
        candidates,
        stratum_cols,
        [xxhash64(lit(seed), *LINK_KEY), *LINK_KEY],
        per_stratum,
        "draw",
    )
    weight = col("stratum_size") / count("*").over(Window.partitionBy(*stratum_cols))
    return sampled_df.join(stratum_sizes, stratum_cols).select(
        *stratum_cols, "draw", *LINK_KEY, "stratum_size", weight.alias("weight")
    )


def evaluate_against_labels(
    classified_df: DataFrame, link_labels: DataFrame
) -> DataFrame:
    """Compute per-class precision and recall against the hand labels, before and after the letter-case rule."""
    stages = {
        "cluster": when(col("long_cluster"), LONG_TERM).otherwise(SHORT_TERM),
        "corrected": col("link_type"),
    }

    def count_outcomes(stage: str, label: str) -> Column:
        actual = col("hand_label") == label
        predicted = stages[stage] == label
        return struct(
            lit(stage).alias("stage"),
            lit(label).alias("hand_label"),
            count_if(actual).alias("labelled"),
            count_if(predicted).alias("predicted"),
            count_if(actual & predicted).alias("agreed"),
        )

    outcome_counts = array(
        *[
            count_outcomes(stage, label)
            for stage in stages
            for label in (LONG_TERM, SHORT_TERM)
        ]
    )
    return (
        classified_df.join(latest_labels(link_labels), LINK_KEY)
        .agg(outcome_counts.alias("tallies"))
        .select(inline("tallies"))
        .withColumns(
            {
                "precision": try_divide("agreed", "predicted"),
                "recall": try_divide("agreed", "labelled"),
            }
        )
    )


def _features() -> Column:
    """Build a feature vector from a link's lifetime, prominence, URL structure and headline style."""
    url, hed = col("url"), col("hed")
    features = [
        *link_vector(),
        log1p("captures"),
        log1p("span_seconds"),
        col("top_captures") + col("splash_captures") > 0,
        log1p(length(url)),
        log1p(regexp_count(url, lit("[0-9]"))),
        log1p(regexp_count(url, lit("/"))),
        log1p(length(hed)),
        hed == "",
        has_no_lowercase(hed),
        hed.rlike(r"[.!?]\s*$"),
    ]
    return array_to_vector(array(*[feature.cast("double") for feature in features]))


def learn_link_types(lifetimes: DataFrame, link_labels: DataFrame) -> Predictions:
    """Train on the hand-labelled links and predict every link's probability of being long-term."""
    split = when(col("label_id").isNull(), "unlabelled").when(
        col("label_id") % _TEST_EVERY == 0, TEST
    )
    features_df = lifetimes.join(latest_labels(link_labels), LINK_KEY, "left").select(
        *LINK_KEY,
        "hand_label",
        split.otherwise(TRAIN).alias("split"),
        _features().alias("features"),
    )
    estimator = LogisticRegression(regParam=0.003, maxIter=30, tol=1e-4)
    predictions = fit_and_score(features_df, col("hand_label") == LONG_TERM, estimator)
    link_type = when(col("score") >= 0.5, LONG_TERM).otherwise(SHORT_TERM)
    return Predictions(
        predictions.rows.withColumn("link_type", link_type), predictions.quality
    )
