"""Select, upsert and diff re-harvested captures. A run's rows for a capture form a complete version of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from ledeline.functions.links import POSITION_KEY
from ledeline.operators.dealing import TASK, DayTasks, deal_by_day
from ledeline.operators.skew import with_join_hint
from ledeline.sources.schemas import LINK_CONTENT, TABLE_SCHEMAS
from ledeline.workspace import materialize


def _select_latest_run(df: DataFrame, group_col: str, time_col: str) -> DataFrame:
    """Return the distinct rows of each group's latest run by ``time_col``, breaking ties by highest ``run_id``."""
    latest_runs = df.groupBy(group_col).agg(
        F.max(struct(time_col, "run_id"))["run_id"].alias("run_id")
    )
    latest_rows = df.join(
        with_join_hint(materialize(latest_runs), "shuffle_hash"),
        [group_col, "run_id"],
        "left_semi",
    )
    return (
        deal_by_day(
            latest_rows.select(*TABLE_SCHEMAS["rerun_links"].names), sized_by=df
        )
        .distinct()
        .drop(TASK)
    )


def latest_versions(rerun_links: DataFrame) -> DataFrame:
    """Return the most recently harvested version of each capture, repartitioned by day."""
    return _select_latest_run(rerun_links, "page_dt", "harvested_at")


def latest_run_per_day(rerun_links: DataFrame, harvest_runs: DataFrame) -> DataFrame:
    """Return each day's rows from the most recently started run in ``harvest_runs`` that produced rows for that day."""
    matched = rerun_links.join(harvest_runs.select("run_id", "started_at"), "run_id")
    return _select_latest_run(
        matched.withColumn("page_day", col("page_dt").cast("date")),
        "page_day",
        "started_at",
    )


def replace_captures(links: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert whole captures from ``updates`` into ``links``.

    The result is partitioned by day and includes the ``TASK`` column. Tombstones for the replaced captures go through
    the same shuffle, avoiding a join that would shuffle the rows again. Both inputs are read more than once.
    """
    combined = links.unionByName(
        updates.withColumn("_is_version", lit(True)), allowMissingColumns=True
    )
    partitioner = DayTasks(combined)
    tombstones = partitioner.announce(updates.select("page_dt").distinct()).withColumn(
        "_is_notice", lit(True)
    )
    is_replaced = count("_is_notice").over(Window.partitionBy(TASK, "page_dt")) > 0
    return (
        partitioner.send(
            partitioner.assign(combined).unionByName(
                tombstones, allowMissingColumns=True
            )
        )
        .withColumn("_stays", col("_is_version").isNotNull() | ~is_replaced)
        .where("_stays")
        .drop("_is_version", "_is_notice", "_stays")
    )


def diff_captures(links: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the link positions that ``replace_captures`` would add, remove or change, with old and new values."""
    content = struct(*LINK_CONTENT.names)
    updated_captures = updates.select("page_dt", "run_id").distinct()
    before = (
        links.select(*POSITION_KEY, content.alias("old"))
        .join(updated_captures, "page_dt")
        .distinct()
    )
    after = updates.select(*POSITION_KEY, "run_id", content.alias("new"))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    value_columns = [
        col(side)[name].alias(f"{side}_{name}")
        for name in LINK_CONTENT.names
        for side in ("old", "new")
    ]
    joined = before.join(after, [*POSITION_KEY, "run_id"], "full")
    return joined.where(~old.eqNullSafe(new)).select(
        *POSITION_KEY, "run_id", change_type.alias("difference"), *value_columns
    )
