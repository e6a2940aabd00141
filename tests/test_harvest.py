"""Test harvest jobs and crawl reports against the reference implementation."""

import hashlib
import logging
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import pytest

from ledeline.functions.times import date_range
from ledeline.operators.calendar import day_calendar
from ledeline.plans.archive import LinkArchive
from ledeline.plans.backfill import Harvester, HarvestOutput
from ledeline.plans.pages import plan_refetches
from ledeline.queries import harvest, labels
from ledeline.site_profile import SiteProfile
from ledeline.sources.schemas import LINK_ROWS
from ledeline.sources.tables import read_table
from tests.page_model import Crawl, half_of, parse_capture_time
from tests.support import (
    run_sql_with_shared_relations,
    assert_same_rows,
    make_df,
    collect_rows,
    read_table_rows,
    write_tables,
)

START, END = date(2001, 11, 18), date(2018, 1, 1)


@pytest.fixture(scope="module")
def crawl(tables):
    return Crawl(tables)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_manifest_and_first_n_snapshots(spark, tables, crawl):
    assert_same_rows(harvest.snapshot_manifest(spark, tables), crawl.manifest)
    listings_per_day = Counter(listing["index_day"] for listing in crawl.manifest)
    expected = [
        {name: value for name, value in listing.items() if name != "fetch_id"}
        | {"day_listings": listings_per_day[listing["index_day"]]}
        for listing in crawl.manifest
        if listing["seq"] <= 10
    ]
    assert_same_rows(harvest.first_n_snapshots(spark, tables), expected)


@pytest.mark.parametrize(
    "query", [harvest.archive_backfill, harvest.archive_backfill_csv]
)
def test_backfill(spark, tables, crawl, query):
    assert_same_rows(query(spark, tables), crawl.archive())


def test_harvest_day(spark, tables, crawl, caplog):
    listings = crawl.taken(date(2009, 10, 17), date(2009, 10, 18))
    with caplog.at_level(logging.INFO, "ledeline"):
        links_df = harvest.harvest_day(spark, tables)
    assert_same_rows(
        links_df,
        [
            {"seq": listing["seq"], **link}
            for listing in listings
            for link in listing["links"]
        ],
    )
    assert (
        f"{sum(bool(listing['links']) for listing in listings)} captures gave links"
        in caplog.text
    )


def test_requested_runs(spark, tables, crawl):
    expected = []
    for run in read_table_rows(tables, "harvest_runs"):
        start = run["start_date"] or START
        end = run["end_date"] or run["started_at"].date()
        listings = crawl.taken(start, end, run["page_limit"])
        for year_half, n_days in Counter(map(half_of, date_range(start, end))).items():
            link_counts = [
                len(listing["links"])
                for listing in listings
                if half_of(listing["index_day"]) == year_half
            ]
            totals = dict(
                listed=len(link_counts),
                harvested=sum(map(bool, link_counts)),
                n_links=sum(link_counts),
            )
            expected.append(
                dict(run_id=run["run_id"], year_half=year_half, n_days=n_days) | totals
            )
    assert_same_rows(harvest.harvest_requested_runs(spark, tables), expected)


def test_coverage(spark, tables, crawl):
    metrics = (
        "index_fetches",
        "failed_index_fetches",
        "listed",
        "missing",
        "rejected",
        "parsed",
    )
    by_day = {day: Counter(dict.fromkeys(metrics, 0)) for day in date_range(START, END)}
    for page in crawl.sheets:
        by_day.get(page["index_day"], Counter()).update(
            index_fetches=1, failed_index_fetches=page["html"] is None
        )
    for listing in crawl.taken(START, END):
        by_day[listing["index_day"]].update(
            [
                "listed",
                {"ok": "parsed", "missing": "missing"}.get(
                    listing["status"], "rejected"
                ),
            ]
        )
    expected = [
        {
            "index_day": day,
            **counts,
            "parsed_share": (
                counts["parsed"] / counts["listed"] if counts["listed"] else None
            ),
        }
        for day, counts in by_day.items()
    ]
    assert_same_rows(harvest.harvest_coverage(spark, tables), expected)


def test_attach_snapshots(spark, tables, crawl):
    attempts = Counter(fetch.url for fetch in crawl.fetches)
    expected = []
    for url in {listing["snapshot_url"] for listing in crawl.manifest} | set(attempts):
        days = [
            listing["index_day"]
            for listing in crawl.manifest
            if listing["snapshot_url"] == url
        ]
        fetch = crawl.bodies.get(url)
        expected.append(
            dict(
                url=url,
                status="unlisted" if not days else "attached" if fetch else "missing",
                listings=len(days),
                attempts=attempts[url],
                first_index_day=min(days, default=None),
                body_fetch_id=fetch and fetch.fetch_id,
                n_bytes=fetch and len(fetch.body),
                sha256=fetch and hashlib.sha256(fetch.body).hexdigest(),
            )
        )
    assert_same_rows(harvest.attach_snapshots(spark, tables), expected)


def test_refetch_queue(spark, tables, crawl, tmp_path):
    expected = []
    for url in {listing["snapshot_url"] for listing in crawl.manifest}:
        attempts = [fetch for fetch in crawl.fetches if fetch.url == url]
        if url in crawl.bodies:
            reason = (
                "overwritten"
                if any(fetch.has_content for fetch in attempts)
                else "no_content"
            )
        else:
            reason = "no_body" if attempts else "never_fetched"
        if not (url in crawl.bodies and crawl.bodies[url].has_content):
            last_attempt = max((fetch.fetched_at for fetch in attempts), default=None)
            retry_stats = dict(
                attempts=len(attempts),
                last_attempt=last_attempt,
                exhausted=len(attempts) >= 8,
            )
            expected.append(
                dict(snapshot_url=url, page_dt=parse_capture_time(url), reason=reason)
                | retry_stats
            )
    queue_path = str(tmp_path / "work")
    queue_df = plan_refetches(
        read_table(spark, tables, "index_pages"),
        read_table(spark, tables, "snapshot_pages"),
        queue_path,
    )
    assert_same_rows(queue_df, expected)
    assert_same_rows(
        spark.read.parquet(queue_path),
        queue_df.where("NOT exhausted").drop("exhausted"),
    )


def test_catch_up_reprocesses_only_days_with_new_fetches(spark, tables, crawl):
    cutoff = datetime(2018, 3, 8)
    new_urls = {
        fetch.url
        for fetch in crawl.fetches
        if fetch.fetched_at >= cutoff and fetch.body is not None
    }
    affected_days = {
        page["index_day"] for page in crawl.sheets if page["fetched_at"] >= cutoff
    }
    affected_days |= {
        listing["index_day"]
        for listing in crawl.manifest
        if listing["snapshot_url"] in new_urls
    }
    before, after = (
        Counter(row["index_day"] for row in c.archive(date.min, date.max))
        for c in (Crawl(tables, cutoff), crawl)
    )
    expected = [
        dict(
            index_day=day,
            touched=day in affected_days,
            links_before=before[day],
            links_after=after[day],
        )
        for day in {page["index_day"] for page in crawl.sheets}
    ]
    assert_same_rows(harvest.archive_catch_up(spark, tables), expected)


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_catch_up_clears_partition_when_refetch_returns_error_page(
    spark, tmp_path, file_format
):
    day = date(2012, 1, 1)
    url = "http://archive.example.com/data/20120101_000000.htm"
    page = b"logo.gif<div id=topHeadlines></div>" + b"<a href=x>X</a>" * 17
    harvester = Harvester(
        make_df(
            spark,
            "index_pages",
            [(1, day, "index", datetime(2018, 1, 1), f"<a href={url}>0:00</a>")],
        ),
        make_df(
            spark,
            "snapshot_pages",
            [
                (1, url, datetime(2018, 1, 1), page),
                (2, url, datetime(2018, 3, 1), b"Gone"),
            ],
        ),
    )
    output = HarvestOutput(spark, str(tmp_path), file_format)
    assert harvester.as_of(datetime(2018, 2, 1)).catch_up(output) == [day]
    assert output.links.read().count() == 17

    output = HarvestOutput(spark, str(tmp_path), file_format)
    assert harvester.catch_up(output) == [day]
    assert output.links.read().count() == 0
    assert [row.status for row in output.skipped.read().collect()] == ["no_content"]

    mtimes = get_file_mtimes(tmp_path)
    assert harvester.catch_up(HarvestOutput(spark, str(tmp_path), file_format)) == []
    assert get_file_mtimes(tmp_path) == mtimes


def test_rerun_overwrites_only_partitions_in_its_date_range(
    spark, awkward_tables, tmp_path
):
    crawl = Crawl(awkward_tables)
    output = HarvestOutput(spark, str(tmp_path))
    Harvester.from_folder(spark, awkward_tables).backfill(END, START, output)
    assert not get_file_mtimes(tmp_path)

    Harvester.from_folder(spark, awkward_tables).backfill(START, END, output)
    start, end = date(2010, 3, 15), date(2010, 11, 8)
    rerun_dirs = {f"index_day={day}" for day in date_range(start, end)}
    mtimes = get_file_mtimes(tmp_path).items()
    unaffected = {
        file: mtime
        for file, mtime in mtimes
        if "part-" in file.name and file.parent.name not in rerun_dirs
    }
    Harvester.from_folder(spark, awkward_tables, page_limit=1).backfill(
        start, end, output
    )
    assert (
        any("2010-03-14" in str(file) for file in unaffected)
        and unaffected.items() <= get_file_mtimes(tmp_path).items()
    )
    ranges = [(START, start, None), (start, end, 1), (end, END, None)]
    assert_same_rows(
        output.links.read(), [row for args in ranges for row in crawl.archive(*args)]
    )
    skipped = [
        (r["index_day"], r["seq"], r["status"])
        for args in ranges
        for r in crawl.taken(*args)
        if r["status"] != "ok"
    ]
    assert sorted(
        output.skipped.read().select("index_day", "seq", "status").collect()
    ) == sorted(skipped)


def test_interrupted_backfill_resumes_from_checkpoint(spark, sample_tables, tmp_path):
    class InterruptingOutput(HarvestOutput):
        def mark_finished(self, year_half, scope, attempt):
            if year_half == "H1Y2010":
                raise InterruptedError
            super().mark_finished(year_half, scope, attempt)

    harvester = Harvester.from_folder(spark, sample_tables)
    with pytest.raises(InterruptedError):
        harvester.resume(
            START, END, InterruptingOutput(spark, str(tmp_path)), halves_per_step=19
        )
    completed_mtimes = get_file_mtimes(tmp_path / "links" / "year_half=H2Y2009")

    output = HarvestOutput(spark, str(tmp_path))
    assert harvester.resume(START, END, output, halves_per_step=10)[0] == "H1Y2010"
    assert_same_rows(output.links.read(), Crawl(sample_tables).archive())
    assert (
        completed_mtimes
        and get_file_mtimes(tmp_path / "links" / "year_half=H2Y2009")
        == completed_mtimes
    )
    assert Counter(
        checkpoint["attempt"] for checkpoint in output.finished.values()
    ) == {1: 17, 2: 16}

    mtimes = get_file_mtimes(tmp_path)
    assert harvester.resume(START, END, HarvestOutput(spark, str(tmp_path))) == []
    assert get_file_mtimes(tmp_path) == mtimes


def test_catch_up_processes_late_arriving_fetches(spark, awkward_tables, tmp_path):
    harvester = Harvester.from_folder(spark, awkward_tables)
    Harvester(
        harvester.index_pages.where("fetch_id % 5 > 0"),
        harvester.snapshot_pages.where("fetch_id % 2 = 0"),
    ).catch_up(HarvestOutput(spark, str(tmp_path)))
    output = HarvestOutput(spark, str(tmp_path))
    expected = Crawl(awkward_tables).archive(date.min, date.max)
    assert output.links.read().count() < len(expected)
    harvester.catch_up(output)
    assert_same_rows(output.links.read(), expected)


def test_catch_up_skips_index_pages_of_unaffected_days(spark, tmp_path):
    days = [date(2012, 1, 1), date(2012, 1, 2)]
    now = datetime(2018, 1, 1)
    urls = [f"http://archive.example.com/data/{day:%Y%m%d}_000000.htm" for day in days]
    fetches = [(n, urls[n // 2], now, b"Gone") for n in range(3)]

    def make_harvester(listed_urls: list[str], snapshot_rows: list[tuple]) -> Harvester:
        index_rows = [
            (n, days[n], "index", now, f"<a href={url}>t</a>")
            for n, url in enumerate(listed_urls)
        ]
        return Harvester(
            make_df(spark, "index_pages", index_rows),
            make_df(spark, "snapshot_pages", snapshot_rows),
        )

    make_harvester(urls, fetches[1:]).catch_up(HarvestOutput(spark, str(tmp_path)))
    # If the second day's index page were reparsed, it would now appear to list the late-arriving fetch's URL.
    assert (
        make_harvester([urls[0]] * 2, fetches).catch_up(
            HarvestOutput(spark, str(tmp_path))
        )
        == days[:1]
    )


def test_backfill_writes_directly_to_link_archive(spark, awkward_tables, tmp_path):
    archive = LinkArchive(spark, str(tmp_path))
    harvested = Crawl(awkward_tables).archive()
    for _ in range(2):
        Harvester.from_folder(spark, awkward_tables).backfill(START, END, archive)
    first_days = dict(
        sorted(((row["page_dt"], row["index_day"]) for row in harvested), reverse=True)
    )
    expected = [
        row for row in harvested if row["index_day"] == first_days[row["page_dt"]]
    ]
    assert_same_rows(
        archive.read().select(LINK_ROWS.names),
        [{n: row[n] for n in LINK_ROWS.names} for row in expected],
    )


def test_site_profile_with_custom_path_formats_and_encoding(spark):
    site = SiteProfile(
        capture_name_format="front.%d-%m-%Y+%Hh%M",
        index_path_format="%Y-%m/d%d",
        encoding="cp1252",
    )
    day = date(2012, 3, 4)
    now = datetime(2018, 1, 1)
    url = f"{site.archive_prefix}é/front.04-03-2012+05h06"
    page = "logo.gif<div id=topHeadlines></div>" + "<a href=x>“Café”</a>" * 17
    index_html = f"<a href={url}>t</a><a href={url.replace('.04', 'x04')}>t</a>"
    index_pages_df = make_df(spark, "index_pages", [(1, day, "index", now, index_html)])
    snapshot_pages_df = make_df(
        spark, "snapshot_pages", [(1, url, now, page.encode("cp1252"))]
    )
    links_df = Harvester(index_pages_df, snapshot_pages_df, site).day(day)
    assert links_df.groupBy("page_dt", "hed").count().collect() == [
        (datetime(2012, 3, 4, 5, 6), "“Café”", 17)
    ]
    [entry] = day_calendar(
        make_df(spark, "harvest_runs", [(1, now, day, date(2012, 3, 5), None)]), site
    ).collect()
    assert entry.index_url == f"{site.archive_prefix}2012-03/d04/index.htm?s=flag"


def test_pages_to_link_types(spark, sample_tables, tmp_path):
    rows = collect_rows(harvest.pages_to_link_types(spark, sample_tables))
    harvested = Crawl(sample_tables).archive()
    valid_rows = [
        row
        for row in harvested
        if not row["url"].startswith(("mailto:", "javascript"))
        and row["url"] != "<A HREF="
    ]

    def project(records: list[dict], *columns: str) -> list[dict]:
        return [{name: row[name] for name in columns} for row in records]

    placement_columns = ("index_day", "page_dt", "pos", "hed", "is_top", "is_splash")
    assert_same_rows(
        project(rows, *placement_columns), project(valid_rows, *placement_columns)
    )
    assert len({row["link_instance_id"] for row in rows}) == len(rows)
    assert len({(row["link_id"], row["link_type"]) for row in rows}) == len(
        {(row["url"], row["hed"]) for row in rows}
    )
    assert {row["link_type"] for row in rows} == {"l", "s"}

    tables_dir = write_tables(
        tmp_path,
        raw_links=[tuple(row.values()) for row in project(harvested, *LINK_ROWS.names)],
    )
    cleaned = run_sql_with_shared_relations(
        tables_dir, "SELECT page_dt, pos, url, host FROM clean_links"
    )
    assert_same_rows(project(rows, "page_dt", "pos", "url", "host"), cleaned)
    link_types = {
        (row.url, row.hed): row.link_type
        for row in labels.classify_links(spark, tables_dir).collect()
    }
    assert all(row["link_type"] == link_types[row["url"], row["hed"]] for row in rows)
