"""Tests that link-processing jobs keep tasks small and minimize shuffles."""

import re
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    make_dt_interval,
    spark_partition_id,
)

from ledeline.models.link_types import LinkModel
from ledeline.plans import training
from ledeline.plans.archive import LinkArchive
from ledeline.reports import captures
from ledeline.sources.versioned import DatedTable
from tests.support import make_df, make_link_row


@pytest.fixture
def links(spark):
    """Return 120 captures from a single day, each with the same 50 links."""
    capture_times = [datetime(2010, 1, 1, *divmod(minute, 60)) for minute in range(120)]
    return make_df(
        spark,
        "raw_links",
        [
            make_link_row(page_dt, pos, str(pos))
            for page_dt in capture_times
            for pos in range(50)
        ],
    )


def make_first_capture_rerun(spark):
    return make_df(
        spark,
        "rerun_links",
        [(1, datetime(2018, 1, 1), *make_link_row("2010-01-01", 0, "0"))],
    )


def spy_on_results(monkeypatch, target, name: str) -> list:
    """Patch a function and return a list that collects the results of subsequent calls."""
    original, results = getattr(target, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def max_partition_size(df) -> int:
    return max(Counter(df.select(spark_partition_id()).collect()).values())


def count_column_shuffles(df, column: str, capsys) -> int:
    df.explain("formatted")
    return sum(
        f"{column}#" in columns
        for columns in re.findall(r"\) Exchange\nInput.*", capsys.readouterr().out)
    )


def test_score_reruns_shuffles_link_rows_once(spark, links, tmp_path, capsys):
    LinkModel().save(spark, str(tmp_path))
    scored_df = training.score_reruns(
        links.union(links), make_first_capture_rerun(spark), str(tmp_path)
    )
    assert count_column_shuffles(scored_df, "pos", capsys) == 1
    assert scored_df.select("url", "appearances", "is_new").collect() == [
        ("0", 120, False)
    ]


@pytest.fixture
def wide_merge(spark, links, tmp_path, monkeypatch):
    """Return a three-day archive and reruns of each day's first capture, exceeding the broadcast limit by one."""
    monkeypatch.setattr("ledeline.plans.archive.BROADCAST_ROWS", 2)
    exploded_df = links.withColumn("days", explode(lit([0, 1, 2])))
    archive = LinkArchive(spark, str(tmp_path))
    archive.append(
        exploded_df.withColumn(
            "page_dt", col("page_dt") + make_dt_interval("days")
        ).drop("days")
    )
    rerun_rows = [
        (1, datetime(2018, 1, 1), *make_link_row(datetime(2010, 1, day), 0, "0"))
        for day in (1, 2, 3)
    ]
    return archive, make_df(spark, "rerun_links", rerun_rows)


def test_merge_above_broadcast_limit_does_not_shuffle_existing_rows(
    wide_merge, capsys, monkeypatch
):
    archive, rerun_df = wide_merge
    written_dfs = spy_on_results(monkeypatch, DatedTable, "_arranged")
    archive.merge_reruns(rerun_df)
    assert [count_column_shuffles(df, "url", capsys) for df in written_dfs] == [0, 0]
    row_counts = archive.read().groupBy(F.day("page_dt"), "run_id").count().collect()
    assert set(row_counts) == {
        (day, *run_and_count)
        for day in (1, 2, 3)
        for run_and_count in [(None, 5950), (1, 1)]
    }


def test_merge_interrupted_between_batches_leaves_archive_unchanged(
    spark, wide_merge, tmp_path, monkeypatch
):
    archive, rerun_df = wide_merge
    written_dfs = spy_on_results(monkeypatch, DatedTable, "_arranged")
    spy_arranged = DatedTable._arranged

    def fail_after_first_batch(*args):
        if written_dfs:
            raise InterruptedError
        return spy_arranged(*args)

    monkeypatch.setattr(DatedTable, "_arranged", fail_after_first_batch)
    with pytest.raises(InterruptedError):
        archive.merge_reruns(rerun_df)
    assert LinkArchive(spark, str(tmp_path)).read().groupBy(
        "run_id"
    ).count().collect() == [(None, 18_000)]
