"""Keys, ids and role expressions for links."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    get,
    lit,
    octet_length,
    sha2,
    substring,
    when,
    xxhash64,
)

# A link is identified by its cleaned URL and headline; changing either makes a new link.
LINK_KEY = ["url", "hed"]

# An appearance is one position in one capture. Rows that share this key are duplicates.
POSITION_KEY = ["page_dt", "pos"]

FINGERPRINT_COLUMNS = ["high", "low"]

# Roles from least to most prominent.
ROLES = ("body", "top", "splash")


def link_id(url: Column, headline: Column) -> Column:
    """Return a stable 128-bit id. The length prefix prevents ``('ab', 'c')`` and ``('a', 'bc')`` from colliding."""
    hash_input = concat(octet_length(headline).cast("string"), lit(":"), headline, url)
    return substring(sha2(hash_input, 256), 1, 32)


def fingerprint(
    *columns: str, names: Sequence[str] = FINGERPRINT_COLUMNS
) -> list[Column]:
    """Hash the non-null ``columns`` into a 128-bit fingerprint, returned as two longs aliased to ``names``.

    Shuffling, sorting and grouping on the fingerprint costs about half as much as on the original text.
    """
    return [xxhash64(lit(name), *columns).alias(name) for name in names]


def legacy_link_id(url: Column, headline: Column) -> Column:
    """Return the 32-bit id used in older results: Murmur3 of the headline concatenated with the URL."""
    return F.hash(concat(headline, url))


def instance_id(*parts: Column) -> Column:
    """Build a human-readable id from the values that uniquely identify an appearance."""
    return concat_ws("/", *[part.cast("string") for part in parts])


def is_featured() -> Column:
    """Return whether a link appears above the logo, as a top link or splash."""
    return col("is_top") | col("is_splash")


def role_rank() -> Column:
    """Return a link row's index in ``ROLES``, so that ``max`` gives the most prominent role across rows."""
    return when(col("is_splash"), 2).when(col("is_top"), 1).otherwise(0)


def role_name(rank: Column) -> Column:
    """Return the role name for a ``role_rank`` value, or null for null input."""
    return get(lit(list(ROLES)), rank)
