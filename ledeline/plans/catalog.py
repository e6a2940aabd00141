"""Persistent catalog of distinct links, updated incrementally by period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit

from ledeline.functions.times import timestamp_ntz_lit
from ledeline.operators.enrich import clean_links
from ledeline.reports.stays import link_lifetimes
from ledeline.sources.link_table import LinkTable
from ledeline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)

CATALOG = build_schema(
    url=STRING,
    hed=STRING,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    appearances=BIGINT,
    captures=BIGINT,
    ever_splash=BOOLEAN,
    n_loads=INT,
)


def _merge_entries(links: GroupedData) -> DataFrame:
    return links.agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("appearances").alias("appearances"),
        F.sum("captures").alias("captures"),
        bool_or("ever_splash").alias("ever_splash"),
        F.sum("n_loads").cast("int").alias("n_loads"),
    )


class LinkCatalog:
    """Catalog with one row per link. Each load commits its rows and its metadata atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = LinkTable(spark, path, CATALOG)

    def read(self) -> DataFrame:
        """Read the catalog as of the last committed load."""
        return self._table.read()

    def load(
        self, links: DataFrame, start: date = date.min, end: date = date.max
    ) -> bool:
        """Upsert links from ``start`` (inclusive) to ``end`` (exclusive), reading only those rows and the catalog.

        Returns False without making changes if the period is already loaded. Periods can be loaded in any order but
        must not overlap, because their capture counts are summed.
        """
        period = [start.isoformat(), end.isoformat()]
        loaded = self._table.notes.get("periods", [])
        if period in loaded:
            return False
        if overlapping := [
            other for other in loaded if other[0] < period[1] and period[0] < other[1]
        ]:
            raise ValueError(
                f"The period {period} overlaps the loaded periods {overlapping}."
            )

        period_links = links.where(
            (col("page_dt") >= timestamp_ntz_lit(start))
            & (col("page_dt") < timestamp_ntz_lit(end))
        )
        lifetimes = link_lifetimes(clean_links(period_links))
        entries = lifetimes.withColumns(
            {"ever_splash": col("splash_captures") > 0, "n_loads": lit(1)}
        )
        self._table.upsert(
            entries.select(*CATALOG.names),
            _merge_entries,
            notes={"periods": [*loaded, period]},
        )
        return True
