"""Streaming jobs that maintain one row per distinct link, with its running count and label."""

from __future__ import annotations

from abc import abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ledeline.functions.links import LINK_KEY
from ledeline.models.features import link_vector
from ledeline.models.link_types import LABELLED_LINK_COLUMNS, LinkModel
from ledeline.operators.enrich import clean_links
from ledeline.sources.link_table import LinkTable
from ledeline.sources.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    build_schema,
)
from ledeline.streaming.job import MicroBatch, StreamJob

_LINK_COUNTS = build_schema(
    url=STRING,
    hed=STRING,
    appearances=BIGINT,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
)


def _merge_counts(grouped_links: GroupedData) -> DataFrame:
    return grouped_links.agg(
        F.sum("appearances").alias("appearances"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


class _PerLinkJob(StreamJob):
    """Aggregate each batch independently and upsert it into the stored table, so Spark keeps no streaming state."""

    schema = _LINK_COUNTS

    @abstractmethod
    def describe(self, counts_df: DataFrame) -> DataFrame:
        """Add the columns derived from each link's count."""

    def _links(self) -> LinkTable:
        return LinkTable(self.spark, f"{self.path}/links", self.schema)

    def prepare(self, links_df: DataFrame) -> DataFrame:
        seen_at = col("page_dt")
        return clean_links(links_df).withColumns(
            {"appearances": lit(1), "first_seen": seen_at, "last_seen": seen_at}
        )

    def apply(self, batch: MicroBatch) -> None:
        links_table = self._links()
        if batch.is_new_to(links_table):
            counts_df = _merge_counts(batch.rows.groupBy(*LINK_KEY))
            links_table.upsert(
                counts_df,
                lambda grouped: self.describe(_merge_counts(grouped)),
                notes={"batch": batch.number},
            )

    def read(self) -> DataFrame:
        return self._links().read()


class LinkCounts(_PerLinkJob):
    """Maintain each link's running appearance count, first and last seen times, and count share."""

    schema = build_schema(_LINK_COUNTS, count_share=DOUBLE)

    def describe(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.withColumn("count_share", link_vector()[0])


@dataclass(kw_only=True)
class LinkTypes(_PerLinkJob):
    """Label each link from its appearances so far using a saved model, which must stay fixed for the job's lifetime."""

    schema = build_schema(_LINK_COUNTS, long_cluster=BOOLEAN, link_type=STRING)

    model_path: str

    def describe(self, counts_df: DataFrame) -> DataFrame:
        return LinkModel.load(self.spark, self.model_path).label(
            counts_df, self.profile
        )

    def read(self) -> DataFrame:
        return super().read().select(*LABELLED_LINK_COLUMNS)
