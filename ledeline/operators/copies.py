"""Count and number duplicate link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from ledeline.operators.skew import repeat_rows


def count_duplicates(links: DataFrame) -> DataFrame:
    """Deduplicate rows and add each row's occurrence count as ``copies``.

    Rows with the same capture and position are identical in every column, so the result is also unique on that key.
    """
    return links.groupBy(*links.columns).agg(count("*").alias("copies"))


def number_duplicates(links: DataFrame) -> DataFrame:
    """Add a zero-based ``copy`` index within each group of identical rows."""
    return repeat_rows(count_duplicates(links), "copies", "copy").drop("copies")
