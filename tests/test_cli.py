"""End-to-end tests for the command-line interface."""

import json
import shutil
from datetime import date

import pytest

from ledeline import SiteProfile
from ledeline.cli import main
from ledeline.plans.archive import LinkArchive
from ledeline.plans.backfill import HarvestOutput
from ledeline.queries.definitions import load_query_sql
from ledeline.streaming.counts import LinkTypes
from tests.page_model import Crawl
from tests.support import assert_same_rows, parse_datetime, run_sql


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_backfill_respects_date_range_page_limit_and_format(
    spark, run, awkward_tables, tmp_path
):
    run(
        "backfill",
        awkward_tables,
        tmp_path,
        "--start=2010-01-01",
        "--end=2010-12-01",
        "--page-limit=2",
        "--file-format=csv",
    )
    expected = Crawl(awkward_tables).archive(
        date(2010, 1, 1), date(2010, 12, 1), page_limit=2
    )
    assert expected
    assert_same_rows(HarvestOutput(spark, str(tmp_path), "csv").links.read(), expected)


def test_process_loads_site_profile_from_file(spark, run, sample_tables, tmp_path):
    (tmp_path / "site.json").write_text(json.dumps({"site_token": "legal"}))
    run(
        "--profile",
        tmp_path / "site.json",
        "process",
        f"{sample_tables}/raw_links.parquet",
        tmp_path / "out",
    )
    self_link_hosts_df = (
        spark.read.parquet(str(tmp_path / "out"))
        .where("is_self_link")
        .select("host")
        .distinct()
    )
    assert self_link_hosts_df.collect() == [("legal.example.org",)]


def test_query_loads_site_profile_from_input_folder(
    spark, run, sample_tables, tmp_path
):
    shutil.copy(f"{sample_tables}/raw_links.parquet", tmp_path)
    (tmp_path / "site.json").write_text(json.dumps({"site_token": "legal"}))
    run("query", "self_link_flag", tmp_path, "--output", tmp_path / "out")
    self_link_hosts_df = (
        spark.read.parquet(str(tmp_path / "out"))
        .where("is_self_link")
        .select("host")
        .distinct()
    )
    assert self_link_hosts_df.collect() == [("legal.example.org",)]


def test_profile_from_json_converts_field_types():
    fields = {
        "stop_hosts": ["a"],
        "first_day": "2000-01-02",
        "recent_layout_from": "2005-01-01 10:00:00",
    }
    expected = SiteProfile(
        stop_hosts=("a",),
        first_day=date(2000, 1, 2),
        recent_layout_from=parse_datetime("2005-01-01 10:00"),
    )
    assert SiteProfile.from_json(json.dumps(fields)) == expected


def test_append_compact_and_merge(spark, run, sample_tables, tmp_path):
    for _ in range(2):
        run("append", f"{sample_tables}/raw_links.parquet", tmp_path)
    run("compact", tmp_path)
    run("merge-reruns", sample_tables, tmp_path)
    merged_df = LinkArchive(spark, str(tmp_path)).read().drop("harvested_at")
    assert_same_rows(
        merged_df, run_sql(sample_tables, load_query_sql("merge_rerun_snapshots"))
    )


def test_streaming_with_fitted_model_matches_batch_query(
    spark, run, sample_tables, tmp_path
):
    (tmp_path / "inbox" / "raw_links").mkdir(parents=True)
    shutil.copy(f"{sample_tables}/raw_links.parquet", tmp_path / "inbox" / "raw_links")
    run("fit", f"{sample_tables}/raw_links.parquet", tmp_path / "model")
    run(
        "stream",
        "link-types",
        tmp_path / "inbox",
        tmp_path / "state",
        "--model",
        tmp_path / "model",
    )
    run("query", "classify_links", sample_tables, "--output", tmp_path / "batch")
    streamed_df = LinkTypes(
        spark, str(tmp_path / "state"), model_path=str(tmp_path / "model")
    ).read()
    assert_same_rows(streamed_df, spark.read.parquet(str(tmp_path / "batch")))


def test_harvest_commands(spark, run, sample_tables, tmp_path, capsys):
    expected_links = Crawl(sample_tables).archive(
        date(2009, 10, 17), date(2009, 10, 18)
    )
    run("harvest-day", sample_tables, "2009-10-17", "--output", tmp_path / "day")
    assert spark.read.parquet(str(tmp_path / "day")).count() == len(expected_links)

    run(
        "harvest-and-label",
        sample_tables,
        tmp_path / "harvest",
        "--start=2009-10-17",
        "--end=2009-10-18",
    )
    run(
        "process-half-year",
        tmp_path / "harvest" / "links",
        "H2Y2009",
        "--output",
        tmp_path / "half",
    )
    labelled_dfs = [
        spark.read.parquet(str(tmp_path / name))
        for name in ("harvest/labelled", "half")
    ]
    assert_same_rows(
        *[df.select("page_dt", "pos", "link_id", "link_type") for df in labelled_dfs]
    )

    for _ in range(2):
        run("catch-up", sample_tables, tmp_path / "harvest")
    assert capsys.readouterr().out.endswith("Harvested 0 days.\n")
    assert_same_rows(
        HarvestOutput(spark, str(tmp_path / "harvest")).links.read(),
        Crawl(sample_tables).archive(),
    )


def test_second_catalog_load_leaves_one_unused_folder(
    run, sample_tables, tmp_path, capsys
):
    for date_option in ("--end=2010-01-01", "--start=2010-01-01"):
        run("load-catalog", f"{sample_tables}/raw_links.parquet", tmp_path, date_option)
    run("unused-folders", tmp_path)
    [folder] = capsys.readouterr().out.split()
    assert folder.startswith(str(tmp_path / "data"))


def test_validate_fails_on_invalid_rows(run, awkward_tables, tmp_path):
    with pytest.raises(SystemExit, match="break the harvest's rules"):
        run("validate", f"{awkward_tables}/raw_links.parquet", tmp_path)


def test_unknown_query_error_lists_available_queries(run, capsys):
    with pytest.raises(SystemExit):
        run("query", "nonsense", "tables")
    assert "link_runs" in capsys.readouterr().err
