"""Tests that streaming jobs produce the same tables regardless of arrival order or restarts."""

from datetime import date, timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ledeline.models.link_types import LinkModel
from ledeline.queries import labels
from ledeline.queries.definitions import load_query_sql
from ledeline.queries.inputs import read_link_counts
from ledeline.sources import versioned
from ledeline.sources.folders import Journal
from ledeline.sources.schemas import TABLE_SCHEMAS
from ledeline.sources.tables import read_table
from ledeline.streaming.counts import LinkCounts, LinkTypes
from ledeline.streaming.inputs import read_file_stream, replay_as_stream
from ledeline.streaming.pages import CaptureLinks, ListingMatches
from ledeline.streaming.sessions import LinkSessions, _read_candidate_sessions
from ledeline.streaming.splash import SplashChanges
from tests.page_model import Crawl
from tests.support import make_arrow_table, assert_same_rows, make_link_row


def expected_capture_links(folder: str) -> list[dict]:
    return [
        dict(snapshot_url=f.url, fetch_id=f.fetch_id, **row)
        for f in Crawl(folder).bodies.values()
        for row in f.links()
    ]


def expected_listing_matches(folder: str) -> list[dict]:
    crawl, expected = Crawl(folder), []
    index_fetch_times = {
        index_page["fetch_id"]: index_page["fetched_at"] for index_page in crawl.sheets
    }
    for index_fetch_id, url in {
        (listing["fetch_id"], listing["snapshot_url"]) for listing in crawl.manifest
    }:
        fetch_delays = [
            (f.fetched_at - index_fetch_times[index_fetch_id], f.fetch_id)
            for f in crawl.fetches
            if f.url == url and f.body is not None
        ]
        on_time_fetches = [
            (delay.seconds, fetch_id)
            for delay, fetch_id in fetch_delays
            if timedelta() <= delay <= timedelta(hours=1)
        ]
        delay, fetch_id = min(on_time_fetches, default=(None, None))
        listing = dict(
            index_fetch_id=index_fetch_id,
            snapshot_url=url,
            listed_at=index_fetch_times[index_fetch_id],
        )
        expected.append(
            listing
            | dict(
                body_fetch_id=fetch_id, wait_seconds=delay, overdue=not on_time_fetches
            )
        )
    return expected


@pytest.fixture
def run_with_stops(spark, awkward_tables, tmp_path, monkeypatch):
    """Run a job on three randomized micro-batches, crashing and restarting after each commit in the second."""

    def run(job):
        for name in job.inputs:
            table = pq.read_table(f"{awkward_tables}/{name}.parquet")
            shuffled_indices = Random(name).sample(range(len(table)), len(table))
            (tmp_path / name).mkdir()
            for batch_index in range(3):
                pq.write_table(
                    table.take(shuffled_indices[batch_index::3]),
                    tmp_path / name / f"{batch_index}.parquet",
                )

        original_save = Journal.save
        original_apply = type(job).apply
        interrupted_paths = []

        def save_and_fail_once(journal, record):
            original_save(journal, record)
            if journal._folder.path not in interrupted_paths:
                interrupted_paths.append(journal._folder.path)
                raise InterruptedError

        def apply_with_failures(self, batch):
            monkeypatch.setattr(
                Journal,
                "save",
                save_and_fail_once if batch.number == 1 else original_save,
            )
            original_apply(self, batch)

        monkeypatch.setattr(type(job), "apply", apply_with_failures)
        monkeypatch.setattr(versioned, "MAX_APPENDS", 2)
        while True:
            try:
                result_df = job.run(
                    *[
                        read_file_stream(
                            spark, str(tmp_path / name), TABLE_SCHEMAS[name], 1
                        )
                        for name in job.inputs
                    ]
                )
            except StreamingQueryException as exc:
                assert "InterruptedError" in str(exc)
            else:
                assert interrupted_paths
                return result_df

    return run


def test_link_types_recover_after_restarts(
    spark, awkward_tables, tmp_path, run_with_stops
):
    LinkModel.fit(read_link_counts(spark, awkward_tables)).save(
        spark, str(tmp_path / "model")
    )
    job = LinkTypes(spark, str(tmp_path / "job"), model_path=str(tmp_path / "model"))
    assert_same_rows(run_with_stops(job), labels.classify_links(spark, awkward_tables))


def test_capture_links_recover_after_restarts(
    spark, awkward_tables, tmp_path, run_with_stops
):
    job = CaptureLinks(spark, str(tmp_path / "job"))
    assert_same_rows(run_with_stops(job), expected_capture_links(awkward_tables))
    rejected = [
        (fetch.fetch_id, fetch.status)
        for fetch in Crawl(awkward_tables).fetches
        if fetch.status != "ok"
    ]
    assert sorted(
        job.read_quarantine().select("fetch_id", "status").collect()
    ) == sorted(rejected)


def test_listing_matches_recover_after_restarts(
    spark, awkward_tables, tmp_path, run_with_stops
):
    assert_same_rows(
        run_with_stops(ListingMatches(spark, str(tmp_path / "job"))),
        expected_listing_matches(awkward_tables),
    )


def test_replay_as_stream_emits_all_rows_in_multiple_batches(
    spark, sample_tables, tmp_path
):
    for name in ("index_pages", "raw_links"):
        source_df, batch_sizes = read_table(spark, sample_tables, name), []
        writer = replay_as_stream(
            source_df, str(tmp_path / name)
        ).writeStream.foreachBatch(
            lambda batch_df, _, sizes=batch_sizes: sizes.append(batch_df.count())
        )
        writer.trigger(availableNow=True).start(
            checkpointLocation=str(tmp_path / f"{name}-checkpoint")
        ).awaitTermination()
        assert len(batch_sizes) >= 3 and sum(batch_sizes) == source_df.count()


def append_file_and_run(spark, job, input_dir, rows):
    """Write the rows to a new file in the input directory and run the streaming job."""
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table("raw_links", rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return job.run(read_file_stream(spark, str(input_dir), TABLE_SCHEMAS["raw_links"]))


def test_late_event_merges_sessions_across_half_year_boundary(spark, tmp_path):
    job = LinkSessions(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    initial_rows = [
        make_link_row("2010-06-30 21:00", 0, "a"),
        make_link_row("2010-07-01 03:00", 0, "a"),
    ]
    assert append_file_and_run(spark, job, input_dir, initial_rows).count() == 2
    late_rows = [
        make_link_row("2010-07-01 00:00", 0, "a"),
        make_link_row("2010-07-01 03:00", 1, "a", role="splash"),
    ]
    assert append_file_and_run(spark, job, input_dir, late_rows).collect() == [
        ("a", initial_rows[0][0], initial_rows[1][0], 3, True)
    ]


def test_late_splash_event_recomputes_changes_in_later_years(spark, tmp_path):
    job = SplashChanges(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    assert (
        append_file_and_run(
            spark,
            job,
            input_dir,
            [
                make_link_row(f"{year}-01-01", 5, "a", role="splash")
                for year in (2003, 2009, 2012)
            ],
        ).count()
        == 1
    )
    changes_df = append_file_and_run(
        spark, job, input_dir, [make_link_row("2005-01-01", 5, "b", role="splash")]
    )
    assert sorted(
        (row.page_dt.year, row.previous_url) for row in changes_df.collect()
    ) == [
        (2003, None),
        (2005, "a"),
        (2009, "b"),
    ]
    assert (
        append_file_and_run(
            spark, job, input_dir, [make_link_row("2005-01-01", 1, "a", role="splash")]
        ).count()
        == 1
    )


@pytest.mark.parametrize("kind", [LinkCounts, LinkSessions, SplashChanges])
def test_single_row_batch_does_not_rewrite_unrelated_files(spark, tmp_path, kind):
    job = kind(spark, str(tmp_path / "job"))
    input_dir = tmp_path / "inbox"
    rows = [
        make_link_row(f"{year}-01-01", 0, f"story-{year}", role="splash")
        for year in (2003, 2005, 2006, 2007, 2009)
    ]
    files_before = set(append_file_and_run(spark, job, input_dir, rows).inputFiles())
    updated_df = append_file_and_run(
        spark,
        job,
        input_dir,
        [make_link_row("2005-01-01 01:00", 0, "story-2005", role="splash")],
    )
    unrelated_files = {
        file for file in files_before if "Y2003" in file or "Y2009" in file
    }
    assert len(unrelated_files) == 2 and unrelated_files < set(updated_df.inputFiles())
    assert spark.read.parquet(*updated_df.inputFiles()).count() == len(rows)


def test_late_event_reads_only_partitions_with_overlapping_sessions(spark, tmp_path):
    job = LinkSessions(spark, str(tmp_path / "job"))
    start = make_link_row("2010-01-01", 0, "a")[0]
    long_session_rows = [
        make_link_row(start + timedelta(hours=3 * n), 0, "standing") for n in range(80)
    ]
    append_file_and_run(
        spark,
        job,
        tmp_path / "inbox",
        [
            *long_session_rows,
            make_link_row("2010-01-08", 1, "brief"),
            make_link_row("9999-12-31", 0, "last"),
        ],
    )
    [file] = _read_candidate_sessions(job._sessions(), [date(2010, 1, 4)]).inputFiles()
    assert "day=2010-01-10" in file
