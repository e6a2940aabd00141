"""Features that distinguish long-term links from short-term stories.

Long-term links appear very often and have a short URL and headline; stories are the opposite.
"""

from __future__ import annotations

import functools
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, length

from ledeline.functions.links import LINK_KEY
from ledeline.functions.text import upper_share

SHARE_COLUMNS = ("count_share", "url_share", "hed_share")


def count_links(clean_df: DataFrame, *group_cols: str) -> DataFrame:
    """Count the rows per link and ``group_cols`` as ``appearances``."""
    return clean_df.groupBy(*group_cols, *LINK_KEY).agg(count("*").alias("appearances"))


def raw_features() -> list[Column]:
    """Return a link's unnormalized features: appearance count, URL length and headline length."""
    return [col("appearances"), length("url"), length("hed")]


def l1_normalize(features: Sequence[Column]) -> list[Column]:
    """L1-normalize non-negative features by dividing each by the row's sum."""
    total = functools.reduce(operator.add, features)
    return [feature / total for feature in features]


def link_vector() -> list[Column]:
    """Return the link model's normalized feature vector, in ``SHARE_COLUMNS`` order."""
    return l1_normalize(raw_features())


def with_lengths(links: DataFrame) -> DataFrame:
    """Add ``url_length``, ``hed_length`` and ``length_product``, in code points."""
    url_length = length("url")
    hed_length = length("hed")
    return links.withColumns(
        {
            "url_length": url_length,
            "hed_length": hed_length,
            "length_product": url_length.cast("bigint") * hed_length,
        }
    )


def link_features(link_counts: DataFrame) -> DataFrame:
    """Add all raw and normalized features, including those the link model does not use."""
    return with_lengths(link_counts).withColumns(
        {
            "upper_share": upper_share(col("hed")),
            **dict(zip(SHARE_COLUMNS, link_vector())),
        }
    )
