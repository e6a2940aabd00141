"""Predict from a URL's first appearance whether it will ever be featured above the logo."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    concat_ws,
    floor,
    get,
    hour,
    lit,
    log2,
    regexp_count,
    regexp_extract,
    right,
    size,
    struct,
    when,
)

from ledeline.functions.links import is_featured
from ledeline.functions.text import is_all_caps, strip_whitespace, tokenize
from ledeline.functions.times import timestamp_ntz_lit
from ledeline.functions.urls import url_host
from ledeline.models.logistic import TEST, TRAIN, Predictions, fit_and_score

_HASHED_FEATURES = 2**14


def _feature_tokens() -> Column:
    """Build tokens for the features known at first appearance: URL host and depth, headline words and style, hour."""
    hed = strip_whitespace(col("first_hed"))
    words = tokenize(hed)
    categorical_features = {
        "host": url_host(col("url")),
        "depth": regexp_count("url", lit("/")),
        "opening": get(words, 0),
        "ending": regexp_extract(right(hed, lit(1)), r"\p{Punct}", 0),
        "capitals": is_all_caps(hed),
        "words": floor(log2(size(words) + 1)),
        "hour": hour("first_seen"),
    }
    tokens = [
        concat_ws("=", lit(name), value.cast("string"))
        for name, value in categorical_features.items()
    ]
    return concat(words, array(*tokens))


def predict_promotion(clean_df: DataFrame, test_start: datetime) -> Predictions:
    """Score every URL with a model trained on URLs first seen before ``test_start``; the rest form the test set."""
    first_appearance = F.min(struct("page_dt", "pos", "hed"))
    urls = clean_df.groupBy("url").agg(
        first_appearance["page_dt"].alias("first_seen"),
        first_appearance["hed"].alias("first_hed"),
        bool_or(is_featured()).alias("featured"),
    )
    split = when(col("first_seen") < timestamp_ntz_lit(test_start), TRAIN).otherwise(
        TEST
    )
    hashing_tf = HashingTF(
        inputCol="clues",
        outputCol="features",
        numFeatures=_HASHED_FEATURES,
        binary=True,
    )
    features_df = hashing_tf.transform(
        urls.withColumns({"split": split, "clues": _feature_tokens()})
    ).drop("clues")
    # Without standardization, regularization is strongest on rare words, which are the ones that overfit.
    estimator = LogisticRegression(
        regParam=0.002, standardization=False, maxIter=30, tol=1e-4
    )
    return fit_and_score(features_df, col("featured"), estimator)
