"""Tests for skew-handling operators and the physical plans of performance-critical queries."""

import itertools
import re
from collections import Counter
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    floor,
    format_string,
    greatest,
    lag,
    lead,
    lit,
    repeat,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from ledeline import workspace
from ledeline.functions.times import date_range, timestamp_ntz_lit
from ledeline.operators import harvest as harvest_operators
from ledeline.operators import legacy
from ledeline.operators.ordering import with_time_ordinals, running_totals
from ledeline.operators.skew import (
    choose_join_hint,
    join_in_tiles,
    join_summary,
    join_dimension,
    repeat_rows,
)
from ledeline.plans.backfill import Harvester
from ledeline.queries import labels, steps, storage, studies
from ledeline.queries.definitions import load_query_sql
from ledeline.queries.inputs import read_clean_links
from ledeline.reports import stories
from ledeline.sources.tables import read_table
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def configure(spark, request):
    """Override a ``spark.sql`` setting for the duration of a test."""

    def set_conf(name, value):
        spark.conf.set(f"spark.sql.{name}", value)
        request.addfinalizer(lambda: spark.conf.unset(f"spark.sql.{name}"))

    return set_conf


def test_with_time_ordinals_matches_window_functions(spark, awkward_tables):
    df = (
        read_clean_links(spark, awkward_tables)
        .groupBy("url", "page_dt")
        .agg(F.min("pos").alias("pos"))
    )
    window = Window.partitionBy("url").orderBy("page_dt")
    row_struct = struct("page_dt", "pos")
    expected_columns = {
        "ordinal": row_number().over(window),
        "last_ordinal": count("*").over(Window.partitionBy("url")),
        "previous": lag(row_struct).over(window),
        "next": lead(row_struct).over(window),
    }
    assert_same_rows(
        with_time_ordinals(df, ["url"], carry=["pos"]), df.withColumns(expected_columns)
    )


def test_running_totals_matches_window_sum(spark):
    df = spark.range(-50, 200).withColumn("key", col("id") % 3 == 0)
    actual_df = running_totals(
        df, ["key"], floor(col("id") / 16), ["id"], {"total": col("id")}
    )
    assert_same_rows(
        actual_df,
        df.withColumn(
            "total", F.sum("id").over(Window.partitionBy("key").orderBy("id"))
        ),
    )


def test_with_positions_splits_large_single_host_capture_into_blocks(
    spark, configure, monkeypatch
):
    block_sizes = []

    def spy_running_totals(df, keys, block, *args):
        block_sizes.extend(
            row["count"] for row in df.groupBy(*keys, block).count().collect()
        )
        return running_totals(df, keys, block, *args)

    configure("adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(legacy, "running_totals", spy_running_totals)
    url = when(col("id") > 0, format_string("http://www.example.com/story/%05d", "id"))
    df = spark.range(3000).select(
        timestamp_ntz_lit("2010-01-01"), url, lit(""), lit(False), lit(False)
    )
    numbered_rows = legacy.with_positions(
        df.toDF("page_dt", "url", "hed", "is_top", "is_splash")
    ).collect()
    assert sorted((row.pos, int((row.url or "0")[-5:])) for row in numbered_rows) == [
        (n, n) for n in range(3000)
    ]
    assert max(block_sizes) < 1500


@pytest.mark.parametrize("broadcast_rows", [3, 1000])
def test_join_dimension_matches_left_join_for_both_strategies(
    spark, plan_of, broadcast_rows
):
    fact_df = spark.range(300).select(
        "id", greatest(col("id") - 200, lit(0)).alias("key")
    )
    dimension_df = fact_df.groupBy("key").count().where("key < 90")
    actual_df = join_dimension(fact_df, dimension_df, "key", "count", broadcast_rows)
    assert ("SortMergeJoin" in plan_of(actual_df)) == (broadcast_rows < 90)
    assert_same_rows(actual_df, fact_df.join(dimension_df, "key", "left"))


def test_choose_join_hint_broadcasts_only_small_tables(spark):
    assert choose_join_hint(spark.range(1000)) is broadcast
    assert (
        choose_join_hint(
            spark.range(1000).select(repeat(col("id").cast("string"), 50_000))
        )
        is not broadcast
    )


def test_join_summary_splits_skewed_key_across_tasks(spark, configure):
    configure("autoBroadcastJoinThreshold", "-1")
    configure("adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("adaptive.advisoryPartitionSizeInBytes", "1k")
    df = spark.range(20_000, numPartitions=8).withColumn(
        "key", greatest("id", lit(19_000))
    )
    joined_rows = (
        join_summary(df, df.groupBy("key").count(), "key")
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert (
        len(joined_rows) == 20_000
        and max(Counter(row.task for row in joined_rows).values()) < 5000
    )


def test_join_in_tiles_splits_skewed_key_and_returns_all_pairs(spark, configure):
    configure("adaptive.coalescePartitions.enabled", "false")
    df = spark.range(90).select((col("id") < 80).alias("key"), "id")
    joined_df = join_in_tiles(
        df.toDF("key", "a"), df.toDF("key", "b"), ["key"], tile_rows=5
    )
    pairs = joined_df.withColumn("task", spark_partition_id()).collect()
    expected = [
        pair
        for group in (range(80), range(80, 90))
        for pair in itertools.product(group, repeat=2)
    ]
    assert sorted((pair.a, pair.b) for pair in pairs) == expected
    assert max(Counter(pair.task for pair in pairs).values()) < 0.6 * len(pairs)


def test_repeat_rows_numbers_every_copy(spark):
    df = spark.createDataFrame(
        [("once", 1), ("often", 25)], "name string, times bigint"
    )
    repeated_df = repeat_rows(df, "times", "copy", chunk_rows=4).select("name", "copy")
    assert sorted(repeated_df.collect()) == [
        *(("often", i) for i in range(25)),
        ("once", 0),
    ]


def test_templated_headlines_avoid_all_pairs_comparison(spark, monkeypatch):
    candidate_dfs = []

    def spy_join_in_tiles(*args):
        candidate_dfs.append(join_in_tiles(*args))
        return candidate_dfs[-1]

    monkeypatch.setattr(stories, "join_in_tiles", spy_join_in_tiles)
    headline = format_string("Storm warning issued for a%d b%d", "id", "id")
    links = spark.range(60_000).select(
        timestamp_ntz_lit("2010-01-01").alias("page_dt"), headline.alias("hed")
    )
    assert stories.same_story_headlines(links).isEmpty()
    assert candidate_dfs and sum(df.count() for df in candidate_dfs) < 10 * 60_000


@pytest.mark.parametrize(
    "name",
    [
        "odd_snapshots",
        "top_hosts_by_half_year",
        "headline_term_bursts",
        "same_story_headlines",
    ],
)
def test_size_dependent_reports_match_sql_on_larger_dataset(spark, larger_tables, name):
    assert_same_rows(
        getattr(studies, name)(spark, larger_tables),
        run_sql(larger_tables, load_query_sql(name)),
    )


def test_enrich_links_avoids_shuffles_and_python_udfs(spark, sample_tables, plan_of):
    plan = plan_of(labels.enrich_links(spark, sample_tables))
    assert not any(operator in plan for operator in ("Exchange", "Python", "Arrow"))
    assert "Not(StringStartsWith(url,mailto:))" in plan


def test_link_records_parses_pages_once_without_shuffle(spark, sample_tables, plan_of):
    plan = plan_of(steps.link_records(spark, sample_tables))
    assert (
        plan.count(") MapInArrow") == 1
        and "Exchange" not in plan
        and "fetched_at" not in plan
    )


def test_latest_bodies_partially_deduplicates_before_shuffle(
    spark, sample_tables, plan_of
):
    plan = plan_of(
        harvest_operators.latest_bodies(
            read_table(spark, sample_tables, "snapshot_pages")
        )
    )
    assert "row_number(), 1, Partial" in plan


@pytest.mark.parametrize("end", [date(2009, 10, 18), date(2018, 1, 1)])
def test_harvest_pushes_down_date_filter_and_does_not_shuffle_html(
    spark, larger_tables, plan_of, end
):
    plan = plan_of(
        Harvester.from_folder(spark, larger_tables).captures(
            date_range(date(2009, 10, 17), end)
        )
    )
    assert "GreaterThanOrEqual(fetched_at" in plan
    exchange_inputs = re.findall(r"\) \w*Exchange\nInput.*", plan)
    assert exchange_inputs and not any("html" in columns for columns in exchange_inputs)


def test_latest_half_year_refresh_pushes_down_date_filter(
    spark, sample_tables, plan_of, monkeypatch
):
    written_dfs = []
    monkeypatch.setattr(
        storage, "write_half_years", lambda df, _: written_dfs.append(df)
    )
    storage.write_links_parquet(spark, sample_tables)
    assert "GreaterThanOrEqual(page_dt" in plan_of(written_dfs[-1])


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert workspace.scratch_path(spark, "x").startswith(
        spark.conf.get(workspace.CHECKPOINT_SETTING)
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(session)
