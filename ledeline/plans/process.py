"""The main job: clean and enrich link appearances and label each as fixture or story."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledeline.functions.links import POSITION_KEY
from ledeline.functions.times import date_range, is_on_days
from ledeline.models.link_types import attach_link_types, classify_links
from ledeline.operators.copies import number_duplicates
from ledeline.operators.enrich import clean_links, enrich_links
from ledeline.operators.legacy import (
    to_current_schema,
    validate_legacy_rows,
    with_parsed_times,
)
from ledeline.plans.archive import LinkArchive
from ledeline.plans.backfill import Harvester, HarvestOutput
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.folders import Folder
from ledeline.sources.schemas import LINK_ROWS
from ledeline.sources.tables import read_with_schema, write_result
from ledeline.workspace import materialize_as_parquet

PREVIEW_ROWS = 5


def label_link_appearances(
    links: DataFrame,
    profile: SiteProfile = EXAMPLE_SITE,
    unique_by: Sequence[str] | None = None,
) -> DataFrame:
    """Apply ``enrich_links`` and add a ``link_type`` column from a model fitted only on these rows."""
    return attach_link_types(
        enrich_links(links, profile, unique_by),
        classify_links(clean_links(links), profile),
    )


def preview(labelled: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` link appearances in page order."""
    return labelled.orderBy(*POSITION_KEY).limit(num_rows)


def process_links(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    profile: SiteProfile = EXAMPLE_SITE,
    stable_ids: bool = False,
) -> DataFrame:
    """Label the link rows at ``input_path``, write them to ``output_path`` and return the output table.

    With ``stable_ids``, ``link_instance_id`` is the deterministic ``page_dt/pos/copy``, at the cost of extra shuffles.
    """
    links = read_with_schema(spark, input_path, LINK_ROWS)
    if stable_ids:
        labelled = label_link_appearances(
            materialize_as_parquet(number_duplicates(links)),
            profile,
            unique_by=[*POSITION_KEY, "copy"],
        )
        return write_result(labelled.drop("copy"), output_path)
    return write_result(label_link_appearances(links, profile), output_path)


def load_link_files(spark: SparkSession, path: str) -> DataFrame:
    """Read current or legacy Parquet link files into the current schema. The five link fields are required.

    Timestamps may be strings. If the ``pos`` column is missing, it is derived as in the legacy import.
    """
    links = with_parsed_times(spark.read.parquet(path), path)
    if "pos" not in links.columns:
        links = to_current_schema(validate_legacy_rows(links))
    return links.select(*LINK_ROWS.names)


def load_half_year(spark: SparkSession, archive_path: str, half: str) -> DataFrame:
    """Read the link rows for one half-year, such as ``H2Y2010``, without scanning other partitions.

    The folder may contain ``year_half=...`` partitions, legacy files such as ``H2Y2010.parquet``, or a ``LinkArchive``.
    """
    if not re.fullmatch(r"H[12]Y[0-9]+", half):
        raise ValueError(f"A half-year is named like H2Y2010, not {half!r}.")
    folder = Folder(spark, archive_path)
    if not folder.has(""):
        raise FileNotFoundError(f"There is no archive at {archive_path}.")
    name = next(filter(folder.has, (f"year_half={half}", f"{half}.parquet")), None)
    if name is None:
        return LinkArchive(spark, archive_path).read(half).select(*LINK_ROWS.names)
    return load_link_files(spark, f"{folder.path}/{name}")


def process_half_year(
    spark: SparkSession,
    archive_path: str,
    half: str,
    profile: SiteProfile = EXAMPLE_SITE,
) -> DataFrame:
    """Label one half-year of an archive independently and show a preview, unsorted to avoid a full scan."""
    labelled = label_link_appearances(
        load_half_year(spark, archive_path, half), profile
    )
    labelled.show(PREVIEW_ROWS)
    return labelled


def pages_to_link_types(
    harvester: Harvester,
    start: date,
    end: date,
    output: HarvestOutput,
    labelled_path: str,
) -> DataFrame:
    """Harvest a date range into ``output``, label the harvested links, then write and return the labelled table."""
    harvester.backfill(start, end, output)
    links = (
        output.links.read()
        .where(is_on_days("index_day", date_range(start, end)))
        .drop("year_half")
    )
    return write_result(
        label_link_appearances(
            links, harvester.profile, unique_by=["index_day", *POSITION_KEY]
        ),
        labelled_path,
    )
