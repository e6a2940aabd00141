"""Tests for file I/O, the link archive and the catalog, including recovery from interrupted writes."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ledeline.plans import intake, process
from ledeline.plans.archive import LinkArchive, IncompleteRewriteError
from ledeline.plans.catalog import LinkCatalog
from ledeline.queries import steps, storage
from ledeline.sources.folders import Journal
from ledeline.sources.link_files import export_links, read_link_files, write_half_years
from ledeline.sources.schemas import INDEX_COLUMN, LINK_ROWS, SchemaError
from ledeline.sources.tables import write_result
from ledeline.sources.versioned import DatedTable
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    parse_datetime,
    make_df,
    make_link_row,
)

SPRING = "2010-03-14 02:30:00"
SUMMER = "2010-07-01 00:00:00"
TWO_HALF_YEAR_LINKS = [
    make_link_row(SPRING, 0, "a", "A"),
    make_link_row(SPRING, 1, "b", "B"),
    make_link_row(SUMMER, 0, "c", "C"),
    make_link_row(SUMMER, 1, "a", "A"),
]


@pytest.fixture
def links(spark):
    return make_df(spark, "raw_links", TWO_HALF_YEAR_LINKS)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Run an action, simulating a crash after its files are written but before they are committed."""

    def interrupt(*_):
        raise InterruptedError

    def run(action):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(Journal, "save", interrupt)
            action()

    return run


def collect_urls(df) -> list[str]:
    return [row.url for row in df.orderBy("page_dt", "pos").collect()]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_edge_case_strings_round_trip(spark, tmp_path, file_format):
    # Synthetic values that tend to break CSV.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        '"a"',
        'a"',
        "\\",
        '\\"',
        ",",
        "\r",
        "\n",
        "\r\n",
        "a\r\n\n\rb",
        "\t",
        "\x00",
        "a\x00,",
    ]
    texts += [
        "\\N",
        "null",
        "#",
        "\ufeff",
        "\u2028é🌋",
        '",\n"',
        "x" * 100_000,
        "page_dt",
    ]
    df = make_df(
        spark,
        "raw_links",
        [
            make_link_row(f"{SPRING}.000001", n, url, hed)
            for n, url in enumerate(texts)
            for hed in texts
        ],
    )
    export_links(df, str(tmp_path), file_format)
    assert_same_rows(
        read_link_files(spark, str(tmp_path), file_format).drop("year_half"), df
    )


def test_csv_has_header_doubled_quotes_and_no_index_column(spark, tmp_path):
    export_links(
        make_df(spark, "raw_links", [make_link_row(SPRING, 3, None, 'Say "é"', "top")]),
        str(tmp_path),
    )
    [file] = tmp_path.glob("year_half=H1Y2010/*.csv")
    assert (
        file.read_text("utf-8")
        == f'page_dt,pos,url,hed,is_top,is_splash\n{SPRING}.000000,3,,"Say ""é""",true,false\n'
    )


def test_write_half_years_overwrites_matching_partitions_and_export_overwrites_all(
    spark, links, tmp_path
):
    path = tmp_path.as_uri()
    rerun_df = make_df(spark, "raw_links", [make_link_row(SUMMER, 0, "new")])
    write_half_years(links, path)
    write_half_years(rerun_df, path)
    assert collect_urls(read_link_files(spark, path)) == ["a", "b", "new"]
    export_links(rerun_df, path, "parquet")
    assert collect_urls(read_link_files(spark, path)) == ["new"]


def test_load_half_year_supports_all_archive_layouts(spark, links, tmp_path):
    write_half_years(links, str(tmp_path / "plain"))
    LinkArchive(spark, str(tmp_path / "maintained")).append(links)
    legacy_table = make_arrow_table(
        "legacy_links",
        [
            (f" {SUMMER}", "a", "A", False, False, 9),
            (SUMMER, "c", "C", False, False, 8),
        ],
    )
    for name in ("text", "instants"):
        (tmp_path / name).mkdir()
    pq.write_table(legacy_table, tmp_path / "text" / "H2Y2010.parquet")
    pq.write_table(
        legacy_table.set_column(0, "page_dt", pa.array([parse_datetime(SUMMER)] * 2)),
        tmp_path / "instants" / "H2Y2010.parquet",
        flavor="spark",
    )

    for archive_dir in tmp_path.iterdir():
        loaded_df = process.load_half_year(spark, str(archive_dir), "H2Y2010")
        assert sorted(loaded_df.collect()) == TWO_HALF_YEAR_LINKS[2:]
        assert all("H2Y2010" in file for file in loaded_df.inputFiles())
    assert process.process_half_year(
        spark, str(tmp_path / "plain"), "H1Y1999"
    ).isEmpty()
    with pytest.raises(ValueError, match="named like"):
        process.load_half_year(spark, str(tmp_path), "2010")
    with pytest.raises(FileNotFoundError):
        process.load_half_year(spark, str(tmp_path / "typo"), "H2Y2010")


def test_schema_error_lists_missing_and_mistyped_columns(spark, links, tmp_path):
    invalid_df = links.drop("hed").withColumn("is_top", lit("yes"))
    output_path = str(tmp_path / "out")
    invalid_df.write.parquet(str(tmp_path / "H2Y2010.parquet"))
    for job in (
        lambda: process.process_links(
            spark, str(tmp_path / "H2Y2010.parquet"), output_path
        ),
        lambda: process.load_half_year(spark, str(tmp_path), "H2Y2010"),
        lambda: intake.import_legacy_links(invalid_df, output_path, output_path),
        lambda: intake.validate_links(invalid_df, output_path),
    ):
        with pytest.raises(
            SchemaError, match="hed is missing; is_top is string, not boolean"
        ):
            job()


@pytest.mark.parametrize(
    ("dropped", "order"), [([], ["z", "a"]), ([INDEX_COLUMN], ["a", "z"])]
)
def test_legacy_import_stores_valid_rows_and_quarantines_invalid_rows(
    spark, tmp_path, dropped, order
):
    rows = [
        (SPRING, "z", None, True, False, 1),
        (SPRING, "a", "A", False, False, 2),
        ("soon", "b", None, None, False, 3),
    ]
    legacy_df = make_df(spark, "legacy_links", rows).drop(*dropped)
    intake.import_legacy_links(
        legacy_df, str(tmp_path / "links"), str(tmp_path / "quarantine")
    )
    stored_df = spark.read.parquet(str(tmp_path / "links"))
    assert (
        stored_df.columns == [*LINK_ROWS.names, "year_half"]
        and collect_urls(stored_df) == order
    )
    rejected_df = legacy_df.where("url = 'b'").withColumn(
        "reject_reason", lit("bad_time")
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "quarantine")), rejected_df)


def test_validation_stores_failing_rows(spark, tmp_path):
    rows = [
        *TWO_HALF_YEAR_LINKS,
        TWO_HALF_YEAR_LINKS[0],
        make_link_row("2001-11-17 23:59:59", 5, "", None, "both"),
    ]
    report_df = intake.validate_links(make_df(spark, "raw_links", rows), str(tmp_path))
    assert dict(report_df.select("year_half", "passed").collect()) == {
        "H2Y2001": False,
        "H1Y2010": False,
        "H2Y2010": True,
    }
    failures = dict(
        spark.read.parquet(str(tmp_path)).select("pos", "failed_checks").collect()
    )
    assert failures == {
        0: ["extra_copies"],
        5: ["no_url", "no_hed", "both_roles", "too_early"],
    }


def test_merge_is_atomic_idempotent_and_preserves_other_partitions(
    spark, links, tmp_path, stop_before_commit
):
    def open_archive():
        return LinkArchive(spark, str(tmp_path))

    def make_rerun(run_id, day, url):
        return make_df(
            spark,
            "rerun_links",
            [(run_id, datetime(2018, 1, day), *make_link_row(SUMMER, 1, url))],
        )

    LinkArchive(spark, str(tmp_path)).append(links)
    first_half_files = open_archive().read("H1Y2010").inputFiles()
    stop_before_commit(lambda: open_archive().merge_reruns(make_rerun(1, 5, "new")))
    assert collect_urls(open_archive().read()) == ["a", "b", "c", "a"]

    for rerun_df in (
        make_rerun(1, 5, "new"),
        make_rerun(1, 5, "new"),
        make_rerun(2, 4, "older"),
    ):
        open_archive().merge_reruns(rerun_df)
        assert collect_urls(open_archive().read()) == ["a", "b", "new"]
    assert open_archive().read("H1Y2010").inputFiles() == first_half_files
    unused_folders = open_archive().table.unused_folders()
    assert len(unused_folders) == 4 and not any(
        folder in file
        for folder in unused_folders
        for file in open_archive().read().inputFiles()
    )


def test_replace_days_is_idempotent_and_quarantines_unknown_runs(spark, tmp_path):
    archive = LinkArchive(spark, str(tmp_path / "archive"))
    archive.append(
        make_df(
            spark,
            "raw_links",
            [*TWO_HALF_YEAR_LINKS, make_link_row("2010-07-02", 0, "next day")],
        )
    )
    now = datetime(2018, 1, 1)
    rerun_df = make_df(
        spark,
        "rerun_links",
        [
            (1, now, *make_link_row("2010-07-01 09:00", 0, "new")),
            (7, now, *make_link_row(SPRING, 0, "stray")),
        ],
    )
    for _ in range(2):
        archive.replace_days(
            rerun_df,
            make_df(spark, "harvest_runs", [(1, now, None, None, None)]),
            str(tmp_path / "quarantine"),
        )
        assert collect_urls(archive.read()) == ["a", "b", "new", "next day"]
    assert collect_urls(spark.read.parquet(str(tmp_path / "quarantine"))) == ["stray"]


@pytest.mark.parametrize("order", [(1, 2), (2, 1)])
def test_replace_days_keeps_latest_started_run_regardless_of_order(
    spark, links, tmp_path, order
):
    archive = LinkArchive(spark, str(tmp_path / "archive"))
    now = datetime(2018, 2, 1)
    archive.append(
        links.union(
            make_df(spark, "raw_links", [make_link_row("2010-07-02", 0, "next day")])
        )
    )
    other_day_files = {
        file for file in archive.read().inputFiles() if "2010-07-01" not in file
    }
    runs_df = make_df(
        spark,
        "harvest_runs",
        [(run_id, datetime(2018, 1, run_id), None, None, None) for run_id in order],
    )
    for run_id in order:
        rerun_df = make_df(
            spark,
            "rerun_links",
            [
                (
                    run_id,
                    now,
                    *make_link_row(f"2010-07-01 0{run_id}:00", 0, f"run {run_id}"),
                )
            ],
        )
        archive.replace_days(rerun_df, runs_df, str(tmp_path / "quarantine"))
    assert collect_urls(archive.read()) == ["a", "b", "run 2", "next day"]
    assert len(other_day_files) == 2 and other_day_files < set(
        archive.read().inputFiles()
    )


def test_both_legacy_loaders_assign_same_positions(spark, awkward_tables):
    imported_df = storage.import_legacy_links(spark, awkward_tables)
    assert_same_rows(
        steps.read_links(spark, awkward_tables), imported_df.drop("reject_reason")
    )


def test_stable_instance_ids_do_not_depend_on_partitioning(spark, tmp_path):
    links = make_df(
        spark, "raw_links", [*TWO_HALF_YEAR_LINKS, *TWO_HALF_YEAR_LINKS[:1] * 2]
    )
    results = []
    for num_partitions in (1, 3):
        links.repartition(num_partitions).write.parquet(
            path := str(tmp_path / f"in-{num_partitions}")
        )
        results.append(
            process.process_links(
                spark, path, str(tmp_path / f"out-{num_partitions}"), stable_ids=True
            )
        )
    assert_same_rows(*results)
    assert sorted(row.link_instance_id for row in results[0].collect())[:3] == [
        f"{SPRING}/0/{n}" for n in range(3)
    ]


def test_incremental_catalog_load_does_not_rewrite_unrelated_files(spark, tmp_path):
    rows = [
        make_link_row("2003-01-01", 0, "old"),
        make_link_row("2005-01-01", 0, "back"),
        make_link_row(SUMMER, 0, "back"),
    ]
    catalog = LinkCatalog(spark, str(tmp_path))
    links = make_df(spark, "raw_links", rows)
    catalog.load(links, end=date(2010, 1, 1))
    files_before = set(catalog.read().inputFiles())
    catalog.load(links, start=date(2010, 1, 1))
    [unchanged_file] = files_before & set(catalog.read().inputFiles())
    assert "H1Y2003" in unchanged_file
    assert dict(catalog.read().select("url", "n_loads").collect()) == {
        "old": 1,
        "back": 2,
    }


def test_compaction_removes_only_duplicates_and_is_atomic(
    spark, links, tmp_path, stop_before_commit, monkeypatch
):
    archive = LinkArchive(spark, str(tmp_path))
    for df in (
        links,
        links,
        make_df(spark, "raw_links", [make_link_row(SPRING, 7, "a", "A")]),
    ):
        archive.append(df)

    stop_before_commit(archive.compact)
    original_arranged = DatedTable._arranged
    with monkeypatch.context() as patch, pytest.raises(IncompleteRewriteError):
        patch.setattr(
            DatedTable,
            "_arranged",
            lambda self, df, partitioning: original_arranged(
                self, df.where("pos != 7"), partitioning
            ),
        )
        archive.compact()
    assert LinkArchive(spark, str(tmp_path)).read().count() == 9

    stats_columns = [
        "year_half",
        "rows_before",
        "rows_after",
        "files_before",
        "files_after",
    ]
    assert archive.compact("H1Y2010").select(stats_columns).collect() == [
        ("H1Y2010", 5, 3, 3, 1)
    ]
    assert sorted(archive.compact().select(stats_columns).collect()) == [
        ("H1Y2010", 3, 3, 1, 1),
        ("H2Y2010", 4, 2, 2, 1),
    ]


def test_compacting_large_day_partition_does_not_increase_file_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("ledeline.plans.archive._ROWS_PER_COMPACTED_FILE", 5)
    archive = LinkArchive(spark, str(tmp_path))
    for _ in range(2):
        archive.append(
            make_df(
                spark,
                "raw_links",
                [make_link_row(SPRING, pos, "a") for pos in range(50)],
            )
        )
    [stats] = archive.compact().collect()
    assert (stats.rows_before, stats.rows_after, stats.files_before) == (
        100,
        50,
        2,
    ) and stats.files_after <= 2


def test_catalog_load_is_idempotent_rejects_overlaps_and_recovers_from_crash(
    spark, links, tmp_path, stop_before_commit
):
    def open_catalog():
        return LinkCatalog(spark, str(tmp_path))

    def read_counts():
        return dict(open_catalog().read().select("url", "appearances").collect())

    july = date(2010, 7, 1)
    assert open_catalog().load(links, start=july)
    stop_before_commit(lambda: open_catalog().load(links, end=july))
    assert read_counts() == {"a": 1, "c": 1}
    assert open_catalog().load(links, end=july)
    assert not open_catalog().load(links, end=july)
    with pytest.raises(ValueError, match="overlaps"):
        open_catalog().load(links, date(2010, 1, 1), date(2010, 2, 1))
    assert read_counts() == {"a": 2, "b": 1, "c": 1}


def test_write_result_overwrites_only_previous_results(spark, links, tmp_path):
    path = str(tmp_path / "result")
    write_result(links, path)
    assert write_result(links.limit(1), path).count() == 1
    (tmp_path / "notes.txt").write_text("keep me")
    for df, target in (
        (links.drop("pos"), path),
        (links, tmp_path),
        (links, tmp_path / "notes.txt"),
    ):
        with pytest.raises(FileExistsError):
            write_result(df, str(target))
    export_links(links, str(tmp_path))
    assert spark.read.parquet(path).count() == 1 and (tmp_path / "notes.txt").exists()


def test_reopened_journal_loads_latest_entry(spark, tmp_path):
    for save_count in range(10):
        journal = Journal(spark, str(tmp_path))
        assert journal.current.get("saves", 0) == save_count
        journal.save({"saves": save_count + 1})


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    first_writer.save({"by": "first"})
    with pytest.raises(FileExistsError):
        second_writer.save({"by": "second"})
    assert Journal(spark, str(tmp_path)).current == {"by": "first"}
