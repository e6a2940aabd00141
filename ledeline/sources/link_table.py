"""Versioned tables with one row per distinct link, maintained by upserts."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import StructType

from ledeline.functions.links import LINK_KEY
from ledeline.functions.times import year_half
from ledeline.operators.skew import with_join_hint
from ledeline.sources.partitioned import partition_name
from ledeline.sources.versioned import VersionedTable
from ledeline.workspace import materialize_as_parquet


class LinkTable(VersionedTable):
    """A link table partitioned by the half-year of ``last_seen``.

    This keeps long-term links and current stories in the latest partition, so older partitions, which hold nearly
    all links, are rarely rewritten. With hash bucketing, any sizeable load would touch every bucket.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        super().__init__(spark, path, schema, ["year_half"])

    def upsert(
        self,
        updates: DataFrame,
        merge: Callable[[GroupedData], DataFrame],
        notes: dict[str, Any],
    ) -> None:
        """Upsert ``updates``, using ``merge`` to aggregate each link's existing and incoming rows.

        The table is scanned for matching links so that only the affected partitions are rewritten.
        """
        half_year = year_half(col("last_seen"))
        affected = self.crowded_partitions()
        if self.partitions:
            updates = materialize_as_parquet(updates)
            key = xxhash64(*LINK_KEY).alias("key")
            matched = (
                self.read()
                .select(key, "last_seen")
                .join(with_join_hint(updates.select(key)), "key", "left_semi")
            )
            affected |= {
                partition_name(self.partition_by, row)
                for row in matched.select(half_year).distinct().collect()
            }
        merged = merge(
            self.read(affected)
            .select(*updates.columns)
            .unionByName(updates)
            .groupBy(*LINK_KEY)
        )
        self.write(
            merged.withColumn("year_half", half_year), replacing=affected, notes=notes
        )
