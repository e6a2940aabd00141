"""Weighted k-means that fits many models at once.

MLlib's k-means does not accept initial centres for weighted points, ignores weights during initialization,
depends on the partitioning, and fits one model per run. Links are weighted by appearance count and each
half-year may need its own model, so each Lloyd iteration here is one Spark aggregation shared by all fits.
Only a few sums per cluster are collected to the driver.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    explode,
    get,
    inline,
    lit,
    sequence,
    shiftrightunsigned,
    struct,
    try_element_at,
    xxhash64,
)

from ledeline.functions.vectors import nested_lit, squared_distance
from ledeline.workspace import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class KMeansFit:
    """Cluster centres for one group and, once computed, each cluster's weight, mean and cost."""

    group: str
    centres: np.ndarray
    weights: np.ndarray | None = None
    means: np.ndarray | None = None
    costs: np.ndarray | None = None

    def is_settled(self, tolerance: float) -> bool:
        """Return whether the fit has converged: every centre is within ``tolerance`` of its cluster's mean."""
        return np.linalg.norm(self.means - self.centres, axis=1).max() <= tolerance


def weighted_points(
    df: DataFrame, group: Column, vector: Column, weight_col: str
) -> DataFrame:
    """Sum ``weight_col`` per distinct (``group``, ``vector``) and materialize the result for repeated passes."""
    return materialize(
        df.groupBy(group.alias("group"), vector.alias("vector")).agg(
            F.sum(weight_col).alias("weight")
        )
    )


def assign(points: DataFrame, fits: Sequence[KMeansFit]) -> DataFrame:
    """Return one row per point and ``fit``, with the nearest ``cluster`` and its ``squared_distance``.

    ``fit`` is an index into ``fits``. Ties go to the centre with the lowest index.
    """
    fits_by_group = defaultdict(list)
    for fit_idx, fit in enumerate(fits):
        fits_by_group[fit.group].append(
            {"fit": fit_idx, "centres": fit.centres.tolist()}
        )
    fits_map = nested_lit(
        fits_by_group,
        "map<string, array<struct<fit: int, centres: array<array<double>>>>>",
    )
    max_k, dimensions = max(fit.centres.shape for fit in fits)
    distances = array(
        *[
            squared_distance(col("vector"), get("centres", n), dimensions)
            for n in range(max_k)
        ]
    )
    return (
        points.select(
            "vector", "weight", inline(try_element_at(fits_map, col("group")))
        )
        .withColumn("distances", distances)
        .withColumn("squared_distance", array_min("distances"))
        .withColumn(
            "cluster",
            array_position("distances", col("squared_distance")).cast("int") - 1,
        )
        .drop("centres", "distances")
    )


def _compute_cluster_stats(
    points: DataFrame, fits: Sequence[KMeansFit]
) -> list[KMeansFit]:
    """Return copies of ``fits`` with cluster statistics populated. An empty cluster's mean is its centre."""
    weight = col("weight")
    weighted_sums = array(
        *[
            F.sum(weight * col("vector")[axis])
            for axis in range(fits[0].centres.shape[1])
        ]
    )
    stats = assign(points, fits).groupBy("fit", "cluster")
    stats = stats.agg(
        F.sum(weight), weighted_sums, F.sum(weight * col("squared_distance"))
    )
    updated_fits = [
        replace(
            fit,
            weights=np.zeros(len(fit.centres)),
            means=fit.centres.copy(),
            costs=np.zeros(len(fit.centres)),
        )
        for fit in fits
    ]
    for fit_idx, cluster, total_weight, weighted_sum, cost in stats.collect():
        fit = updated_fits[fit_idx]
        fit.weights[cluster], fit.means[cluster], fit.costs[cluster] = (
            total_weight,
            np.array(weighted_sum) / total_weight,
            cost,
        )
    return updated_fits


def run_lloyd(
    points: DataFrame,
    initial_fits: Sequence[KMeansFit],
    max_moves: int,
    tolerance: float,
) -> list[KMeansFit]:
    """Run Lloyd's algorithm until each fit converges within ``tolerance``, for at most ``max_moves`` iterations.
    Converged fits are no longer updated, so fits never influence each other."""
    fits = list(initial_fits)
    active_indices = list(range(len(fits)))
    for iteration in range(max_moves + 1):
        if not active_indices:
            break
        active_fits = [
            (
                KMeansFit(fits[fit_idx].group, fits[fit_idx].means)
                if iteration
                else fits[fit_idx]
            )
            for fit_idx in active_indices
        ]
        for fit_idx, fit in zip(
            active_indices, _compute_cluster_stats(points, active_fits)
        ):
            fits[fit_idx] = fit
        active_indices = [
            fit_idx
            for fit_idx in active_indices
            if not fits[fit_idx].is_settled(tolerance)
        ]
    return fits


def init_kmeans_plus_plus(
    points: DataFrame, k: int, n_init: int, seed: int
) -> list[KMeansFit]:
    """Generate ``n_init`` weighted k-means++ initializations of up to ``k`` centres per group.

    See Arthur and Vassilvitskii (2007). Each centre is sampled in one aggregation over all points by taking the
    smallest exponential key. Keys are derived from the seed and the point, so row order does not matter.
    """

    def sample_centres(
        df: DataFrame, group_cols: list[str], sampling_weight: Column, step: int
    ) -> list[Row]:
        point_hash = xxhash64(lit(f"{seed}/{step}"), col("fit") % n_init, "vector")
        sampling_key = (
            -F.log((shiftrightunsigned(point_hash, 11) + 1) / float(2**53))
            / sampling_weight
        )
        return sorted(
            df.where(sampling_weight > 0)
            .groupBy(*group_cols)
            .agg(F.min(struct(sampling_key, "vector"))["vector"])
            .collect()
        )

    replicated_df = points.withColumn("fit", explode(sequence(lit(0), lit(n_init - 1))))
    first_centres = sample_centres(replicated_df, ["group", "fit"], col("weight"), 0)
    fits = [KMeansFit(group, np.array([vector])) for group, _, vector in first_centres]
    for step in range(1, k if fits else 0):
        for fit_idx, vector in sample_centres(
            assign(points, fits), ["fit"], col("weight") * col("squared_distance"), step
        ):
            fits[fit_idx] = KMeansFit(
                fits[fit_idx].group, np.vstack([fits[fit_idx].centres, vector])
            )
    return fits


def fit_groups(
    points: DataFrame,
    k_values: Sequence[int],
    seed: int,
    hints: Sequence[np.ndarray] = (),
    tolerance: float = 1e-4,
    n_init: int = 8,
    max_moves: int = 100,
) -> list[KMeansFit]:
    """Return the lowest-cost fit for each group and each k in ``k_values``. Every initialization uses all points.

    ``hints`` are initial centres to try in addition to k-means++. Values of k above a group's number of distinct
    vectors are skipped. A best fit that has not converged after ``max_moves`` iterations is returned with a warning.
    """
    initial_fits = {
        (seeded_fit.group, centres.tobytes()): KMeansFit(seeded_fit.group, centres)
        for seeded_fit in init_kmeans_plus_plus(points, max(k_values), n_init, seed)
        for k in k_values
        if k <= len(seeded_fit.centres)
        for centres in (
            seeded_fit.centres[:k],
            *(hint for hint in hints if len(hint) == k),
        )
    }
    fits_by_cost_desc = sorted(
        run_lloyd(points, [*initial_fits.values()], max_moves, tolerance),
        key=lambda fit: -fit.costs.sum(),
    )
    best_fits = {(fit.group, len(fit.centres)): fit for fit in fits_by_cost_desc}
    if unconverged := [
        key for key, fit in best_fits.items() if not fit.is_settled(tolerance)
    ]:
        log.warning(
            "k-means has not settled after %d moves for (group, k) %s",
            max_moves,
            unconverged,
        )
    return list(best_fits.values())
