"""Model the topics of story headlines and track each topic's share of the page over time.

Headlines are too short to mix topics as LDA assumes. Here each headline has exactly one topic, and each word is drawn
from either that topic or the corpus-wide distribution: a mixture of multinomials with a background model (Nigam et al.,
2000; Zhai et al., 2004). Each EM iteration is one pass in which every task aggregates its own partition.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    pmod,
    split,
    struct,
    transform,
    try_divide,
)

from ledeline.functions.links import LINK_KEY
from ledeline.functions.text import tokenize
from ledeline.functions.times import half_year_index, half_year_label
from ledeline.models.link_types import SEED, SHORT_TERM, LinkModel
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.workspace import materialize, materialize_as_parquet

log = logging.getLogger(__name__)

# Sentinel topic for headlines with no words left after stop word removal.
NO_TOPIC = -1

_SMOOTHING = 0.1
_NUM_TOP_TERMS = 8


@dataclass(frozen=True)
class _Mixture:
    """Probabilities of the observed hash buckets (``slots``) under the ``background`` and each topic (``own``)."""

    slots: np.ndarray
    background: np.ndarray
    own: np.ndarray

    def weigh(
        self, bucket_lists: pa.ListArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score a batch of hashed headlines. Return each word's headline index, each word's index into ``slots``,
        and the log-likelihood ratio against the background for each headline and topic.
        """
        headline_indices = bucket_lists.value_parent_indices().to_numpy()
        word_indices = np.searchsorted(self.slots, bucket_lists.flatten())
        log_ratios = np.log(
            (self.own[word_indices] / self.background[word_indices] + 1) / 2
        )
        return (
            headline_indices,
            word_indices,
            np.column_stack(
                [
                    np.bincount(headline_indices, weights, len(bucket_lists))
                    for weights in log_ratios.T
                ]
            ),
        )

    def improved(self, tokenized_df: DataFrame) -> tuple[_Mixture, float]:
        """Run one EM step. Return the updated mixture and the current one's log-likelihood gain over the background."""
        n_buckets, n_topics = self.own.shape
        stat_cols = ["lift", *(f"topic_{topic_idx}" for topic_idx in range(n_topics))]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(stat_cols), n_buckets))
            for batch in batches:
                headline_indices, word_indices, scores = self.weigh(batch["slots"])
                log_evidence = np.logaddexp.reduce(scores, axis=1)
                gain_per_word = (log_evidence - np.log(n_topics)) / np.maximum(
                    batch["slots"].value_lengths(), 1
                )
                posteriors = np.exp(scores.T - log_evidence)
                sums += [
                    np.bincount(word_indices, row[headline_indices], n_buckets)
                    for row in (gain_per_word, *posteriors)
                ]
            nonzero_indices = np.flatnonzero(sums.any(axis=0))
            yield pa.record_batch(
                [nonzero_indices, *sums[:, nonzero_indices]], ["word", *stat_cols]
            )

        partial_sums = tokenized_df.select("slots").mapInArrow(
            aggregate_partition,
            ", ".join(["word bigint", *(f"{n} double" for n in stat_cols)]),
        )
        _, gains, *topic_counts = (
            partial_sums.groupBy("word")
            .sum(*stat_cols)
            .toArrow()
            .sort_by("word")
            .columns
        )
        counts = (
            np.column_stack(topic_counts) * self.own / (self.own + self.background)
            + _SMOOTHING
        )
        return replace(self, own=counts / counts.sum(axis=0)), float(
            gains.to_numpy().sum()
        )


def _fit_mixture(
    mixture: _Mixture, tokenized_df: DataFrame, tolerance: float, max_passes: int
) -> _Mixture:
    previous_gain = -np.inf
    for iteration in range(1, max_passes + 1):
        mixture, gain = mixture.improved(tokenized_df)
        if abs(gain - previous_gain) <= tolerance * abs(gain) + 1e-9:
            log.info("The topics converged in %d passes", iteration)
            return mixture
        previous_gain = gain
    log.warning("The topics have not converged in %d passes", max_passes)
    return mixture


def assign_topics(
    headlines: DataFrame,
    n_topics: int,
    seed: int = SEED,
    n_buckets: int = 2**18,
    tolerance: float = 2e-4,
    max_passes: int = 300,
) -> DataFrame:
    """Fit a topic model on distinct headlines (``hed``), and add each one's most likely ``topic`` and its ``top_terms``.

    Words are hashed into ``n_buckets`` buckets, which bounds the model size without truncating the vocabulary. Fitting
    stops when the relative change in log-likelihood gain over the background is within ``tolerance``, or with a warning
    after ``max_passes`` iterations.
    """

    def hash_to_bucket(word: Column) -> Column:
        return pmod(F.hash(word), lit(n_buckets))

    stop_words = split(
        lit(" ".join(StopWordsRemover.loadDefaultStopWords("english"))), " "
    )
    tokenized_df = headlines.select(
        "hed", array_except(tokenize(col("hed")), stop_words).alias("words")
    )
    tokenized_df = materialize_as_parquet(
        tokenized_df.withColumn("slots", transform("words", hash_to_bucket))
    )
    bucket_counts = (
        tokenized_df.select(explode("slots").alias("slot"))
        .groupBy("slot")
        .count()
        .toArrow()
        .sort_by("slot")
    )
    if not bucket_counts:
        return headlines.withColumns({"topic": lit(NO_TOPIC), "top_terms": lit("")})

    buckets = bucket_counts["slot"].to_numpy()
    frequencies = bucket_counts["count"].to_numpy()
    background = (frequencies / frequencies.sum())[:, None]
    initial_weights = background * np.random.default_rng(seed).gamma(
        20, 1 / 20, (len(buckets), n_topics)
    )
    mixture = _fit_mixture(
        _Mixture(buckets, background, initial_weights),
        tokenized_df,
        tolerance,
        max_passes,
    )

    def predict_topics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headline_indices, _, scores = mixture.weigh(batch["slots"])
            topics = np.full(len(batch), NO_TOPIC, np.int32)
            topics[headline_indices] = scores.argmax(axis=1)[headline_indices]
            yield pa.record_batch([batch["hed"], topics], ["hed", "topic"])

    top_buckets = buckets[
        np.argsort(mixture.own * np.log(background / mixture.own), axis=0)[
            :_NUM_TOP_TERMS
        ]
    ]
    words = tokenized_df.select(explode("words").alias("word")).withColumn(
        "slot", hash_to_bucket(col("word"))
    )
    word_counts = (
        words.where(col("slot").isin(np.unique(top_buckets).tolist()))
        .groupBy("slot", "word")
        .count()
    )
    top_word_by_bucket = dict(
        word_counts.groupBy("slot")
        .agg(F.max(struct("count", "word"))["word"])
        .collect()
    )
    top_terms = lit(
        [
            " ".join(top_word_by_bucket[bucket] for bucket in topic_buckets)
            for topic_buckets in top_buckets.T
        ]
    )
    assignments = tokenized_df.select("hed", "slots").mapInArrow(
        predict_topics, "hed string, topic int"
    )
    return assignments.withColumn(
        "top_terms", coalesce(get(top_terms, "topic"), lit(""))
    )


def topic_trends(
    clean_df: DataFrame, n_topics: int = 16, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Compute each topic's headline count and share of story appearances, overall and in the splash, per half-year.

    Stories are links that have a non-empty headline and are labelled short-term by the link model.
    """
    half_year_counts = clean_df.groupBy(
        *LINK_KEY, half_year_index(col("page_dt")).alias("half")
    )
    half_year_counts = materialize(
        half_year_counts.agg(
            count("*").alias("appearances"),
            count_if("is_splash").alias("splash_appearances"),
        )
    )
    link_counts = half_year_counts.groupBy(*LINK_KEY).agg(
        F.sum("appearances").alias("appearances")
    )
    labelled_df = LinkModel.fit(link_counts).label(link_counts, profile)
    stories = materialize(
        labelled_df.where((col("link_type") == SHORT_TERM) & (col("hed") != "")).select(
            *LINK_KEY
        )
    )
    topics = assign_topics(stories.select("hed").distinct(), n_topics)
    half_year_window = Window.partitionBy("year_half")
    return (
        half_year_counts.join(stories, LINK_KEY)
        .join(topics, "hed")
        .groupBy(half_year_label(col("half")).alias("year_half"), "topic", "top_terms")
        .agg(
            count_distinct("hed").alias("headlines"),
            F.sum("appearances").alias("appearances"),
            F.sum("splash_appearances").alias("splash_appearances"),
        )
        .withColumns(
            {
                "page_share": try_divide(
                    "appearances", F.sum("appearances").over(half_year_window)
                ),
                "splash_share": try_divide(
                    "splash_appearances",
                    F.sum("splash_appearances").over(half_year_window),
                ),
            }
        )
    )
