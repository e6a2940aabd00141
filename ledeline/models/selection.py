"""Compare feature sets and numbers of clusters for the link model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    lit,
    transform,
    try_divide,
)

from ledeline.functions.vectors import nested_lit, squared_distance
from ledeline.models import kmeans
from ledeline.models.features import l1_normalize, link_features, raw_features
from ledeline.models.link_types import SEED

_DIMENSIONS = 4
_REPORT_SCHEMA = "feature_set string, k int, n_points bigint, centres array<array<double>>, cost double, silhouette double"
_FIT_SUMMARIES_SCHEMA = """array<struct<
    feature_set: string,
    centres: array<array<double>>,
    clusters: array<struct<size: double, mean: array<double>, spread: double>>
>>"""


def _feature_sets() -> dict[str, Column]:
    """Return the candidate feature vectors. The base set is zero-padded so all can be fitted in the same passes."""
    extra_features = {
        "base": lit(0),
        "product": col("length_product"),
        "upper": coalesce("upper_share", lit(0.0)),
    }
    return {
        name: array(*l1_normalize([*raw_features(), feature]))
        for name, feature in extra_features.items()
    }


def _summarise_fit(fit: kmeans.KMeansFit) -> dict:
    """Convert a fit to one element of ``_FIT_SUMMARIES_SCHEMA``.

    ``spread`` is the mean squared distance from a cluster's points to its mean.
    """
    squared_offsets = ((fit.means - fit.centres) ** 2).sum(axis=1)
    centres = fit.centres[:, :-1] if fit.group == "base" else fit.centres
    clusters = [
        {
            "size": size,
            "mean": mean.tolist(),
            "spread": max(cost / size - squared_offset, 0.0) if size else None,
        }
        for size, mean, cost, squared_offset in zip(
            fit.weights, fit.means, fit.costs, squared_offsets
        )
    ]
    return {
        "feature_set": fit.group,
        "centres": sorted(centres.tolist(), reverse=True),
        "clusters": clusters,
    }


def _with_silhouette(assignments: DataFrame) -> DataFrame:
    """Add each point's silhouette coefficient without computing pairwise distances.

    A point's mean squared distance to a cluster is its squared distance to the cluster mean plus the cluster's spread.
    """
    cluster = col("cluster")
    distances = transform(
        "described.clusters",
        lambda stats: squared_distance(col("vector"), stats["mean"], _DIMENSIONS)
        + stats["spread"],
    )
    size = get("described.clusters", cluster)["size"]
    intra_dist = try_divide(get("distances", cluster) * size, size - 1)
    inter_dist = array_min(
        F.filter("distances", lambda _, cluster_idx: cluster_idx != cluster)
    )
    silhouette = coalesce(
        try_divide(inter_dist - intra_dist, greatest(intra_dist, inter_dist)), lit(0.0)
    )
    return assignments.withColumn("distances", distances).withColumn(
        "silhouette", silhouette
    )


def compare_models(
    link_counts: DataFrame, k_values: Sequence[int] = (2, 3, 4), seed: int = SEED
) -> DataFrame:
    """Fit every feature set for each k in ``k_values``, and report centres, cost and exact mean silhouette."""
    candidates = explode(
        create_map(
            *[
                part
                for name, vector in _feature_sets().items()
                for part in (lit(name), vector)
            ]
        )
    )
    vectors = link_features(link_counts).select(
        "appearances", candidates.alias("feature_set", "vector")
    )
    points = kmeans.weighted_points(
        vectors, col("feature_set"), col("vector"), "appearances"
    )
    fits = kmeans.fit_groups(points, k_values, seed, tolerance=2e-3)
    if not fits:
        return link_counts.sparkSession.createDataFrame([], _REPORT_SCHEMA)
    fit_summary = nested_lit(
        [_summarise_fit(fit) for fit in fits], _FIT_SUMMARIES_SCHEMA
    )[col("fit")]
    weight = col("weight")
    return (
        _with_silhouette(
            kmeans.assign(points, fits).withColumn("described", fit_summary)
        )
        .groupBy("fit")
        .agg(
            F.sum(weight).alias("n_points"),
            F.sum(weight * col("squared_distance")).alias("cost"),
            (F.sum(weight * col("silhouette")) / F.sum(weight)).alias("silhouette"),
        )
        .select(
            fit_summary["feature_set"].alias("feature_set"),
            F.size(fit_summary["centres"]).alias("k"),
            "n_points",
            fit_summary["centres"].alias("centres"),
            "cost",
            "silhouette",
        )
    )
