"""Command-line interface. Each public method of ``Commands`` is a subcommand whose parameters become its arguments."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledeline.plans import intake, pages, process, training
from ledeline.plans.archive import LinkArchive
from ledeline.plans.backfill import Harvester, HarvestOutput
from ledeline.plans.catalog import LinkCatalog
from ledeline.queries import get_named_queries
from ledeline.session import build_session
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.sources.link_files import export_links, write_half_years
from ledeline.sources.schemas import LINK_ROWS, TABLE_SCHEMAS, build_schema
from ledeline.sources.tables import (
    PROFILE_FILE,
    read_with_schema,
    read_table,
    load_site_profile,
    write_result,
)
from ledeline.sources.versioned import VersionedTable
from ledeline.streaming.counts import LinkCounts, LinkTypes
from ledeline.streaming.inputs import read_file_stream
from ledeline.streaming.links import EnrichedLinks, HourlyHostCounts
from ledeline.streaming.pages import CaptureLinks, ListingMatches
from ledeline.streaming.reruns import RerunUpsert
from ledeline.streaming.sessions import LinkSessions
from ledeline.streaming.splash import SplashChanges

STREAM_JOBS = {
    "capture-links": CaptureLinks,
    "listing-matches": ListingMatches,
    "enriched-links": EnrichedLinks,
    "link-counts": LinkCounts,
    "link-types": LinkTypes,
    "hourly-hosts": HourlyHostCounts,
    "link-sessions": LinkSessions,
    "splash-changes": SplashChanges,
    "rerun-upsert": RerunUpsert,
}


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        write_result(result, output)
    else:
        result.show()


@dataclass
class Commands:
    """Harvest, clean, label and analyze the links of an archived news front page."""

    spark: SparkSession
    profile: SiteProfile

    def _links(self, path: str) -> DataFrame:
        return read_with_schema(self.spark, path, LINK_ROWS)

    def _harvester(self, tables: str, page_limit: int | None) -> Harvester:
        return Harvester.from_folder(self.spark, tables, self.profile, page_limit)

    def _range(self, start: date | None, end: date | None) -> tuple[date, date]:
        return start or self.profile.first_day, end or date.today()

    def backfill(
        self,
        tables: str,
        output: str,
        start: date | None = None,
        end: date | None = None,
        page_limit: int | None = None,
        file_format: str = "parquet",
        resumable: bool = False,
    ) -> None:
        """Harvest the days from --start (inclusive) to --end (exclusive). Defaults to all days before today."""
        harvester = self._harvester(tables, page_limit)
        harvest_fn = harvester.resume if resumable else harvester.backfill
        harvest_fn(
            *self._range(start, end), HarvestOutput(self.spark, output, file_format)
        )

    def catch_up(
        self,
        tables: str,
        output: str,
        page_limit: int | None = None,
        file_format: str = "parquet",
    ) -> None:
        """Re-harvest the days affected by fetches since the last catch-up."""
        days = self._harvester(tables, page_limit).catch_up(
            HarvestOutput(self.spark, output, file_format)
        )
        print(f"Harvested {len(days)} days.")

    def harvest_day(
        self,
        tables: str,
        day: date,
        page_limit: int | None = None,
        output: str | None = None,
    ) -> None:
        """Harvest the links for a single day."""
        _write_or_show(self._harvester(tables, page_limit).day(day), output)

    def harvest_and_label(
        self,
        tables: str,
        output: str,
        start: date | None = None,
        end: date | None = None,
    ) -> None:
        """Harvest a date range and write its labelled links alongside the harvest output."""
        harvester = self._harvester(tables, None)
        harvest_output = HarvestOutput(self.spark, output)
        process.pages_to_link_types(
            harvester, *self._range(start, end), harvest_output, f"{output}/labelled"
        )

    def import_pages(self, tree: str, output: str) -> None:
        """Load a directory tree of saved capture files into a table."""
        pages.import_page_tree(self.spark, tree, output)

    def process(self, links: str, output: str, stable_ids: bool = False) -> None:
        """Clean, enrich and label link rows. With --stable-ids, instance ids are deterministic across runs."""
        process.process_links(self.spark, links, output, self.profile, stable_ids)

    def process_half_year(
        self, archive: str, half: str, output: str | None = None
    ) -> None:
        """Clean, enrich and label one half-year partition, such as H2Y2010."""
        labelled_df = process.process_half_year(self.spark, archive, half, self.profile)
        if output:
            _write_or_show(labelled_df, output)

    def fit(self, links: str, model: str) -> None:
        """Fit and save the link model."""
        training.fit_link_model(self._links(links), model, self.profile).show()

    def score(self, tables: str, model: str, output: str | None = None) -> None:
        """Label re-harvested links with a saved model."""
        links, rerun_links = (
            read_table(self.spark, tables, name)
            for name in ("raw_links", "rerun_links")
        )
        _write_or_show(
            training.score_reruns(links, rerun_links, model, self.profile), output
        )

    def export(
        self,
        links: str,
        output: str,
        file_format: str = "parquet",
        keep_other_halves: bool = False,
    ) -> None:
        """Export link rows as plain Parquet or CSV files partitioned by half-year."""
        write_fn = write_half_years if keep_other_halves else export_links
        write_fn(self._links(links), output, file_format)

    def import_legacy(self, links: str, output: str, quarantine: str) -> None:
        """Convert legacy link files to the current schema."""
        intake.import_legacy_links(self.spark.read.parquet(links), output, quarantine)

    def validate(self, links: str, failures: str) -> None:
        """Validate link rows and fail if any half-year violates the harvest's data quality rules."""
        report = intake.validate_links(self._links(links), failures, self.profile)
        report.show(100)
        if not report.where("NOT passed").isEmpty():
            raise SystemExit(f"Some rows break the harvest's rules; see {failures}.")

    def append(self, links: str, archive: str) -> None:
        """Append link rows to a versioned archive."""
        LinkArchive(self.spark, archive).append(self._links(links))

    def merge_reruns(self, tables: str, archive: str) -> None:
        """Replace re-harvested captures in a versioned archive."""
        LinkArchive(self.spark, archive).merge_reruns(
            read_table(self.spark, tables, "rerun_links")
        )

    def replace_days(self, tables: str, archive: str, quarantine: str) -> None:
        """Replace re-harvested days in a versioned archive."""
        rerun_links, runs = (
            read_table(self.spark, tables, name)
            for name in ("rerun_links", "harvest_runs")
        )
        LinkArchive(self.spark, archive).replace_days(rerun_links, runs, quarantine)

    def compact(self, archive: str, half: str | None = None) -> None:
        """Compact a versioned archive into fewer files and remove duplicates."""
        LinkArchive(self.spark, archive).compact(half).show(100)

    def unused_folders(self, table: str) -> None:
        """List the directories of a versioned archive, catalog or streaming table that hold only superseded data."""
        print(
            *VersionedTable(self.spark, table, build_schema()).unused_folders(),
            sep="\n",
        )

    def load_catalog(
        self, links: str, catalog: str, start: date = date.min, end: date = date.max
    ) -> None:
        """Load a date range of link rows into the catalog of distinct links."""
        if not LinkCatalog(self.spark, catalog).load(self._links(links), start, end):
            print("This period was loaded before.")

    def stream(
        self,
        job: str,
        inbox: str,
        state: str,
        every: str | None = None,
        model: str | None = None,
        archive: str | None = None,
    ) -> None:
        """Run a streaming job on files in INBOX/TABLE/, until all are processed or at the --every trigger interval."""
        paths = {
            name: path
            for name, path in (("model_path", model), ("archive_path", archive))
            if path
        }
        runner = STREAM_JOBS[job](self.spark, state, self.profile, **paths)
        streams = [
            read_file_stream(self.spark, f"{inbox}/{name}", TABLE_SCHEMAS[name])
            for name in runner.inputs
        ]
        runner.start(*streams, every=every).awaitTermination()

    def query(self, name: str, tables: str, output: str | None = None) -> None:
        """Run a named query."""
        if self.profile != load_site_profile(self.spark, tables):
            raise SystemExit(
                f"The ready-made queries take the site from {tables}/{PROFILE_FILE}, not from --profile."
            )
        _write_or_show(get_named_queries()[name](self.spark, tables), output)


def _add_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    choices = {"job": STREAM_JOBS, "name": get_named_queries()}
    hints = typing.get_type_hints(command)
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        converter = date.fromisoformat if arg_type is date else arg_type
        option = f"--{name.replace('_', '-')}"
        if parameter.default is parameter.empty:
            parser.add_argument(
                name, type=converter, choices=choices.get(name), metavar=name.upper()
            )
        elif arg_type is bool:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(option, type=converter, default=parameter.default)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ledeline", description=Commands.__doc__)
    parser.add_argument(
        "--profile",
        type=Path,
        help=f"the site's constants as JSON; default: TABLES/{PROFILE_FILE}",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in vars(Commands).items():
        if inspect.isfunction(command) and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name.replace("_", "-"),
                help=command.__doc__,
                description=command.__doc__,
            )
            subparser.set_defaults(command=command)
            _add_arguments(subparser, command)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, building a SparkSession if ``spark`` is not provided."""
    arguments = vars(_build_parser().parse_args(argv))
    profile_file = arguments.pop("profile")
    command = arguments.pop("command")
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ledeline").setLevel(logging.INFO)
    spark = spark or build_session()
    if profile_file:
        profile = SiteProfile.from_json(profile_file.read_text(encoding="utf-8"))
    else:
        profile = (
            load_site_profile(spark, arguments["tables"])
            if "tables" in arguments
            else EXAMPLE_SITE
        )
    command(Commands(spark, profile), **arguments)
