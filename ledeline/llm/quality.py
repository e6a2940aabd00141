"""A quality classifier: kernel ridge regression on document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel, so the model is linear in a fixed
number of features. Each partition computes a partial sum of the normal equations, and only the total is collected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, floor, stddev_pop

from ledeline.llm.arrays import RaggedArray, run_bounds
from ledeline.llm.words import Words, batched_text_udf, window_hashes
from ledeline.operators.skew import join_summary
from ledeline.workspace import materialize_as_parquet

# Byte classes whose relative frequencies describe a text: lowercase letters and non-ASCII bytes, uppercase letters,
# digits, spaces and tabs, newlines, punctuation, exclamation and question marks, and other symbols.
_BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz" + bytes(range(128, 256)),
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".,;:",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
]
N_STATISTICS = len(_BYTE_CLASSES) + 11

_EXAMPLES_PER_TASK = 25_000
_CALIBRATION_BINS = 1000


def _repetition_ratios(hashes: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per row, the fractions of hashes that duplicate any earlier hash and the most frequent hash."""
    row_bits = np.uint64(hashes.n_rows.bit_length())
    keys = np.sort(
        hashes.owners().view(np.uint64) << (np.uint64(64) - row_bits)
        | hashes.values >> row_bits
    )
    runs = run_bounds(keys)
    repeats = RaggedArray(np.diff(runs) - 1, np.searchsorted(runs, hashes.bounds))
    total = np.maximum(hashes.lengths, 1)
    return repeats.reduce() / total, repeats.reduce(np.maximum) / total


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    text = words.text
    hashes = words.hashes()
    lengths = words.ends - words.starts
    histogram = np.bincount(
        text.owners() << 8 | text.values, minlength=text.n_rows << 8
    ).reshape(-1, 256)
    byte_freqs = histogram / np.maximum(text.lengths, 1)[:, None]

    def average_over_words(values: np.ndarray) -> np.ndarray:
        return RaggedArray(values, words.bounds).reduce() / np.maximum(words.counts, 1)

    def hash_ngrams(n: int) -> RaggedArray:
        starts = words.windows(n)
        return RaggedArray(window_hashes(hashes, n)[starts.values], starts.bounds)

    columns = [
        *(byte_freqs[:, [*byte_class]].sum(axis=1) for byte_class in _BYTE_CLASSES),
        -(byte_freqs * np.log(np.where(byte_freqs > 0, byte_freqs, 1))).sum(axis=1),
        np.log1p(words.counts),
        np.log1p(average_over_words(lengths)),
        average_over_words(lengths <= 3),
        average_over_words(lengths > 16),
        *_repetition_ratios(RaggedArray(hashes, words.bounds)),
        *_repetition_ratios(hash_ngrams(2)),
        *_repetition_ratios(hash_ngrams(5)),
    ]
    values = np.stack(columns, axis=1, dtype=np.float32).ravel()
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, N_STATISTICS, dtype=np.int32), values
    )


def text_statistics(text: Column | str) -> Column:
    """Compute ``N_STATISTICS`` statistics over the full text: byte class frequencies, byte entropy, word count,
    word lengths, and word and n-gram repetition ratios. All are 0 for null or empty text.
    """
    return batched_text_udf(_compute_statistics, "array<float>")(text)


class FourierFeatures(NamedTuple):
    """Features whose inner products approximate a Gaussian kernel. The last feature is a constant intercept term."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.standard_normal((len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Transform each list of statistics into a row of features."""
        points = statistics.flatten().to_numpy().reshape(-1, len(self.frequencies))
        features = np.sqrt(2 / len(self.phases)) * np.cos(
            points @ self.frequencies + self.phases
        )
        return np.column_stack([features, np.ones(len(points))])


def fit_isotonic(
    scores: Iterable[float], rates: Iterable[float], counts: Iterable[float]
) -> np.ndarray:
    """Fit an isotonic regression to ``rates`` (pool adjacent violators). Return a row of scores and a row of rates."""
    pools: list[np.ndarray] = []
    for score, rate, count in zip(scores, rates, counts):
        pool = count * np.array([score, rate, 1.0])
        while pools and pools[-1][1] / pools[-1][2] > pool[1] / pool[2]:
            pool += pools.pop()
        pools.append(pool)
    return np.array([pool[:2] / pool[2] for pool in pools]).T


def _normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z.T @ Z`` and ``Z.T @ y`` over all examples."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size + 1))
        for batch in batches:
            z = features.of(batch["statistics"])
            total += z.T @ np.column_stack([z, batch["label"].to_numpy()])
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (
        examples.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    total = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(size, size + 1)
    return total[:, :-1], total[:, -1]


def _calibrate(
    examples: DataFrame,
    features: FourierFeatures,
    weights: np.ndarray,
    gram_inv: np.ndarray,
) -> np.ndarray:
    """Fit an isotonic calibration curve to the examples' leave-one-out scores."""

    @arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        z = features.of(statistics)
        leverage = np.minimum(((z @ gram_inv) * z).sum(axis=1), 1 - 1e-9)
        return pa.array(
            np.clip((z @ weights - leverage * labels.to_numpy()) / (1 - leverage), 0, 1)
        )

    scored = examples.select(
        score_leave_one_out("statistics", "label").alias("score"), "label"
    )
    bins = scored.groupBy(floor(col("score") * _CALIBRATION_BINS)).agg(
        avg("score"), avg("label"), F.count("*")
    )
    _, scores, rates, counts = zip(*sorted(bins.collect()))
    return fit_isotonic(scores, rates, counts)


class QualityModel(NamedTuple):
    """Predicts the probability that a text is high quality, using only its statistics."""

    features: FourierFeatures
    weights: np.ndarray
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        doc_stats: DataFrame,
        labels: DataFrame,
        n_features: int = 384,
        kernel_width: float = 5.0,
        ridge: float = 0.1,
        seed: int = 0,
    ) -> QualityModel:
        """Train on every row of ``doc_stats`` (``doc_id``, ``statistics``) that has a ``quality`` in ``labels``.

        ``kernel_width`` is in standard deviations. Labels with a null id or a value other than 0 or 1 are ignored,
        and multiple labels for one id are averaged. Duplicate rows each count. With no examples, every score is 0.5.
        """
        valid_labels = labels.where(col("quality").isin(0, 1))
        mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("label"))
        examples = materialize_as_parquet(
            join_summary(
                doc_stats.select("doc_id", "statistics"), mean_labels, "doc_id"
            )
        )
        stddevs = [stddev_pop(col("statistics")[i]) for i in range(N_STATISTICS)]
        n_examples, *stddevs = examples.agg(F.count("*"), *stddevs).first()
        # Floor the standard deviations so that a near-constant statistic cannot dominate distances for unseen texts.
        features = FourierFeatures.draw(
            kernel_width * np.fmax(np.array(stddevs, float), 0.02), n_features, seed
        )
        if not n_examples:
            return cls(features, np.zeros(n_features + 1), np.array([[0], [0.5]]))

        examples = examples.coalesce(-(-n_examples // _EXAMPLES_PER_TASK))
        gram, moments = _normal_equations(examples, features)
        gram_inv = np.linalg.inv(gram + np.diag([ridge] * n_features + [0]))
        weights = gram_inv @ moments
        return cls(features, weights, _calibrate(examples, features, weights, gram_inv))

    def score(self, statistics: Column | str) -> Column:
        """Return the calibrated probability, from 0 to 1, for a ``text_statistics`` column."""

        @arrow_udf("double")
        def predict_probability(values: pa.Array) -> pa.Array:
            return pa.array(
                np.interp(
                    self.features.of(values) @ self.weights, *self.calibration
                ).clip(0, 1)
            )

        return predict_probability(statistics)


def _extract_statistics(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", text_statistics("text").alias("statistics"))


def score_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Fit a model to ``labels`` and return ``doc_id``, ``score`` and ``predicted`` for every row.

    ``predicted`` is 1 when the score is at least ``threshold``. Texts are read once and never shuffled. Null text is
    scored as empty, and rows with a null or duplicate id are scored normally. Other columns are ignored, and empty
    input returns no rows.
    """
    doc_stats = materialize_as_parquet(_extract_statistics(documents))
    scored = doc_stats.select(
        "doc_id", QualityModel.fit(doc_stats, labels).score("statistics").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Return the unchanged rows for which ``score_quality`` predicts 1. Texts are read twice to avoid a shuffle."""
    model = QualityModel.fit(_extract_statistics(documents), labels)
    return documents.where(model.score(text_statistics("text")) >= threshold)
