"""Classify links as long-term links (``l``) or short-term stories (``s``).

Two-cluster k-means separates frequently seen links from the rest. Long-term links have uppercase headlines, so a
link in the long-term cluster whose headline contains lowercase letters is reclassified as a long-running story.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    lower,
    sqrt,
    try_element_at,
    when,
)

from ledeline.functions.links import LINK_KEY, link_id
from ledeline.functions.text import has_no_lowercase
from ledeline.functions.vectors import nested_lit, squared_distance
from ledeline.models import kmeans
from ledeline.models.features import SHARE_COLUMNS, count_links, link_vector
from ledeline.operators.skew import join_dimension
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.folders import Journal
from ledeline.workspace import materialize

LONG_TERM = "l"
SHORT_TERM = "s"
SEED = 1

LABELLED_LINK_COLUMNS = [*LINK_KEY, "appearances", "long_cluster", "link_type"]

# The published initial centres: one weighted entirely on text length, the other on appearance count.
# The short-term centre comes first, so it wins ties.
FIXED_INIT_CENTRES = np.array([[0.0, 0.5, 0.5], [1.0, 0.0, 0.0]])
FIXED_INIT_MAX_ITER = 20

_ALL_LINKS = "all"


def link_type(long_cluster: Column, profile: SiteProfile) -> Column:
    """Return a link's final label. Internal and sponsor links are exempt from the letter-case rule."""
    url = col("url")
    is_exempt = lower(url).contains(profile.site_token) | url.endswith(
        profile.exempt_url_suffix
    )
    return when(
        long_cluster & (has_no_lowercase(col("hed")) | is_exempt), LONG_TERM
    ).otherwise(SHORT_TERM)


def _label_links(
    link_counts: DataFrame,
    long_centre: Column,
    short_centre: Column,
    profile: SiteProfile,
) -> DataFrame:
    vector = [col(col_name) for col_name in SHARE_COLUMNS]
    long_sq_dist, short_sq_dist = (
        squared_distance(vector, centre, len(vector))
        for centre in (long_centre, short_centre)
    )
    return (
        link_counts.withColumns(dict(zip(SHARE_COLUMNS, link_vector())))
        .withColumns(
            {"long_distance": sqrt(long_sq_dist), "short_distance": sqrt(short_sq_dist)}
        )
        .withColumn("long_cluster", coalesce(long_sq_dist < short_sq_dist, lit(False)))
        .withColumn("link_type", link_type(col("long_cluster"), profile))
        .drop(*SHARE_COLUMNS)
    )


def _weighted_link_points(link_counts: DataFrame, group: Column) -> DataFrame:
    return kmeans.weighted_points(
        link_counts, group, array(*link_vector()), "appearances"
    )


def _fit_per_group(
    link_counts: DataFrame, group: Column, seed: int
) -> dict[str, LinkModel]:
    """Fit one model per group. Cluster IDs are arbitrary; the centre with the larger count share is long-term."""
    fits = kmeans.fit_groups(
        _weighted_link_points(link_counts, group), [2], seed, hints=[FIXED_INIT_CENTRES]
    )
    return {
        fit.group: LinkModel(*sorted(fit.centres.tolist(), reverse=True))
        for fit in fits
    }


@dataclass(frozen=True)
class LinkModel:
    """The two cluster centres, in ``SHARE_COLUMNS`` order.

    Both are None if there were too few distinct vectors to fit, in which case all links are labelled short-term.
    """

    long_centre: Sequence[float] | None = None
    short_centre: Sequence[float] | None = None

    @classmethod
    def fit(cls, link_counts: DataFrame, seed: int = SEED) -> LinkModel:
        """Fit the model, weighting each link by its appearance count."""
        return _fit_per_group(link_counts, lit(_ALL_LINKS), seed).get(_ALL_LINKS, cls())

    @classmethod
    def fit_from_fixed_start(cls, link_counts: DataFrame) -> LinkModel:
        """Fit deterministically from fixed centres, so the labels are reproducible from the method description."""
        initial_fit = kmeans.KMeansFit(_ALL_LINKS, FIXED_INIT_CENTRES)
        [fit] = kmeans.run_lloyd(
            _weighted_link_points(link_counts, lit(_ALL_LINKS)),
            [initial_fit],
            FIXED_INIT_MAX_ITER,
            tolerance=1e-13,
        )
        short_centre, long_centre = fit.centres.tolist()
        return cls(long_centre, short_centre)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinkModel:
        """Load the model last saved at ``path``."""
        saved = Journal(spark, path).current
        if not saved:
            raise FileNotFoundError(f"No link model is saved at {path}.")
        return cls(**saved)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the centres by name, so it is unambiguous which one is long-term."""
        Journal(spark, path).save(asdict(self))

    def centres(self) -> tuple[Column, Column]:
        """Return the long-term and short-term centres as array literals."""
        return lit(self.long_centre).cast("array<double>"), lit(self.short_centre).cast(
            "array<double>"
        )

    def label(
        self, link_counts: DataFrame, profile: SiteProfile = EXAMPLE_SITE
    ) -> DataFrame:
        """Add ``long_distance``, ``short_distance``, ``long_cluster`` and ``link_type`` to ``link_counts``."""
        return _label_links(link_counts, *self.centres(), profile)


def classify_links(
    clean_df: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Fit the model on cleaned link rows, and label each distinct link."""
    link_counts = materialize(count_links(clean_df))
    return (
        LinkModel.fit(link_counts)
        .label(link_counts, profile)
        .select(*LABELLED_LINK_COLUMNS)
    )


def classify_links_within(
    clean_df: DataFrame, period_col: str, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Classify links separately for each value of the string column ``period_col``, sharing passes over the data."""
    link_counts = materialize(count_links(clean_df, period_col))
    models = {
        name: asdict(model)
        for name, model in _fit_per_group(link_counts, col(period_col), SEED).items()
    }
    models_by_period = nested_lit(
        models,
        "map<string, struct<long_centre: array<double>, short_centre: array<double>>>",
    )
    model = try_element_at(models_by_period, col(period_col))
    return _label_links(
        link_counts, model["long_centre"], model["short_centre"], profile
    ).select(period_col, *LABELLED_LINK_COLUMNS)


def attach_link_types(enriched_df: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Add ``link_type`` to each enriched row. Only long-term links are joined; the rest default to short-term."""
    long_term_links = labelled_df.where(col("link_type") == LONG_TERM).select(
        link_id(col("url"), col("hed")).alias("link_id"), "appearances", "link_type"
    )
    joined_df = join_dimension(
        enriched_df, long_term_links, "link_id", weight="appearances"
    )
    return joined_df.select(
        *enriched_df.columns, coalesce("link_type", lit(SHORT_TERM)).alias("link_type")
    )


def describe_clusters(
    link_counts: DataFrame, model: LinkModel, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Report each cluster's centre, size, cost and number of links reclassified by the letter-case rule.

    If there were too few distinct vectors to fit, all links form one short-term cluster centred on their shared vector.
    """
    is_long = col("long_cluster")
    long_centre, short_centre = model.centres()
    centre = coalesce(
        when(is_long, long_centre).otherwise(short_centre), array(*link_vector())
    )
    distance = coalesce(least("long_distance", "short_distance"), lit(0.0))
    return (
        model.label(link_counts, profile)
        .groupBy(when(is_long, "long").otherwise("short").alias("cluster"))
        .agg(
            *[
                F.max(centre[axis]).alias(col_name)
                for axis, col_name in enumerate(SHARE_COLUMNS)
            ],
            count("*").alias("n_links"),
            F.sum("appearances").alias("appearances"),
            F.sum(col("appearances") * distance * distance).alias("cost"),
            count_if(is_long & (col("link_type") == SHORT_TERM)).alias(
                "corrected_links"
            ),
        )
    )
