"""Reports on capture size, capture frequency and changes between consecutive captures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    floor,
    get,
    hour,
    lag,
    lead,
    lit,
    min_by,
    shiftright,
    sort_array,
    struct,
    try_divide,
    weekday,
    when,
)

from ledeline.functions.links import (
    FINGERPRINT_COLUMNS,
    LINK_KEY,
    POSITION_KEY,
    fingerprint,
    is_featured,
    role_rank,
    role_name,
)
from ledeline.functions.times import hour_start, hours_interval, seconds_between
from ledeline.operators.captures import (
    MAX_GAP_HOURS,
    capture_sequence,
    compare_captures,
)
from ledeline.operators.copies import count_duplicates
from ledeline.operators.enrich import clean_links
from ledeline.operators.ordering import with_time_ordinals
from ledeline.workspace import materialize

_NEIGHBOURS = 10
_CAPTURES_PER_BLOCK = 1024


def links_per_snapshot(links: DataFrame) -> DataFrame:
    """Count rows, deduplicated links, top and splash links, distinct URLs and blank headlines per capture."""
    is_blank = (coalesce("hed", lit("")) == "").alias("is_blank")
    return (
        count_duplicates(
            links.select(*POSITION_KEY, "url", "is_top", "is_splash", is_blank)
        )
        .groupBy("page_dt")
        .agg(
            F.sum("copies").alias("n_rows"),
            count("*").alias("n_links"),
            count_if("is_top").alias("top_links"),
            count_if("is_splash").alias("splash_links"),
            count_distinct("url").alias("distinct_urls"),
            count_if("is_blank").alias("blank_heds"),
        )
    )


def snapshots_per_day(links: DataFrame) -> DataFrame:
    """Return the capture count, longest gap and days since the last capture for every day in the archive's range."""
    captures = (
        links.select("page_dt")
        .distinct()
        .withColumn("day", col("page_dt").cast("date"))
    )
    gap = seconds_between(
        lag("page_dt").over(Window.partitionBy("day").orderBy("page_dt")),
        col("page_dt"),
    )
    summary = struct(
        count("*").alias("captures"),
        F.min("page_dt").alias("first_capture"),
        F.max("page_dt").alias("last_capture"),
        F.max("gap").alias("longest_gap_seconds"),
    )
    daily_summaries = (
        captures.withColumn("gap", gap).groupBy("day").agg(summary.alias("summary"))
    )
    idle_days = coalesce(
        datediff(lead("day").over(Window.orderBy("day")), "day") - 1, lit(0)
    )
    days_since_capture = col("days_since_capture")
    return (
        daily_summaries.withColumn("idle_days", idle_days)
        .withColumn("days_since_capture", explode(F.sequence(lit(0), "idle_days")))
        .withColumn("summary", when(days_since_capture == 0, col("summary")))
        .select(
            date_add("day", days_since_capture).alias("page_day"),
            "summary.*",
            days_since_capture,
        )
        .fillna({"captures": 0})
    )


def _array_median(values: Column) -> Column:
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def odd_snapshots(links: DataFrame) -> DataFrame:
    """Return captures whose link count is below 2/3 or above 1.5 times the median of their 20 neighbours.

    Captures are partitioned into blocks padded by 10 rows on each side, so each block can be processed independently.
    """
    link_counts = materialize(
        links.groupBy("page_dt").agg(count_distinct("pos").alias("n_links"))
    )

    def get_block_id(offset: int) -> Column:
        return floor((col("ordinal") + offset) / _CAPTURES_PER_BLOCK)

    block_ids = F.sequence(get_block_id(-_NEIGHBOURS), get_block_id(_NEIGHBOURS))
    overlapping_blocks = with_time_ordinals(link_counts).withColumn(
        "block", explode(block_ids)
    )
    block_window = Window.partitionBy("block").orderBy("ordinal")
    preceding_counts = collect_list("n_links").over(
        block_window.rowsBetween(-_NEIGHBOURS, -1)
    )
    following_counts = collect_list("n_links").over(
        block_window.rowsBetween(1, _NEIGHBOURS)
    )
    n_links = col("n_links")
    median = col("usual_links")
    return (
        overlapping_blocks.withColumn(
            "around", concat(preceding_counts, following_counts)
        )
        .where(col("block") == get_block_id(0))
        .select("page_dt", "n_links", _array_median(col("around")).alias("usual_links"))
        .withColumn(
            "kind",
            when(3 * n_links < 2 * median, "short").when(
                2 * n_links > 3 * median, "long"
            ),
        )
        .dropna(subset="kind")
    )


def snapshot_changes(links: DataFrame) -> DataFrame:
    """Count the links added, removed, kept and moved in each capture relative to the previous one."""
    sequence = capture_sequence(links)
    current_pos = col("now")
    previous_pos = col("before")
    link_fingerprints = clean_links(links).select(
        *POSITION_KEY, *fingerprint(*LINK_KEY)
    )
    changes = (
        compare_captures(link_fingerprints, sequence, FINGERPRINT_COLUMNS, col("pos"))
        .groupBy("page_dt")
        .agg(
            count_if(previous_pos.isNull()).alias("added"),
            count_if(current_pos.isNull()).alias("removed"),
            count_if(current_pos.isNotNull() & previous_pos.isNotNull()).alias("kept"),
            count_if(current_pos != previous_pos).alias("moved"),
        )
    )
    return (
        sequence.select("page_dt", "previous_dt")
        .join(changes, "page_dt", "left")
        .fillna(0)
    )


def splash_timeline(links: DataFrame) -> DataFrame:
    """Group consecutive captures with the same set of splash links into intervals, including those with no splash."""
    sequence = capture_sequence(links)
    splash_links = links.where(col("is_splash") & col("url").isNotNull()).fillna(
        {"hed": ""}
    )
    current_pos = col("now")
    previous_pos = col("before")
    splash_summaries = (
        compare_captures(splash_links, sequence, LINK_KEY, col("pos"))
        .groupBy("page_dt")
        .agg(
            bool_or(current_pos.isNull() | previous_pos.isNull()).alias("changed"),
            count(current_pos).cast("int").alias("n_links"),
            min_by(struct(*LINK_KEY), current_pos).alias("lead"),
        )
    )
    interval_starts = materialize(
        sequence.join(splash_summaries, "page_dt", "left").where(
            col("changed") | (col("ordinal") == 1)
        )
    )
    intervals = with_time_ordinals(
        interval_starts.withColumnRenamed("ordinal", "capture"),
        carry=["capture", "previous_dt"],
    )
    last_capture = sequence.select(F.max(struct("ordinal", "page_dt"))).scalar()
    return intervals.select(
        col("page_dt").alias("started_at"),
        coalesce("next.previous_dt", last_capture["page_dt"]).alias("last_seen"),
        col("next.page_dt").alias("replaced_at"),
        (coalesce("next.capture", last_capture["ordinal"] + 1) - col("capture")).alias(
            "captures"
        ),
        coalesce("n_links", lit(0)).alias("n_links"),
        "lead.*",
    )


def front_page_as_of(links: DataFrame) -> DataFrame:
    """Return the top and splash links as of the start of each hour.

    Each capture is valid until the next one, for at most ``MAX_GAP_HOURS``.
    """
    captured_at = col("page_dt")
    as_of = col("as_of")
    hours_ahead = explode(F.sequence(lit(0), lit(MAX_GAP_HOURS)))
    hourly_captures = (
        capture_sequence(links)
        .withColumn("hours_ahead", hours_ahead)
        .withColumn(
            "as_of", hour_start(captured_at) + hours_interval(1) * col("hours_ahead")
        )
        .where(
            (as_of >= captured_at)
            & (col("next_dt").isNull() | (as_of < col("next_dt")))
        )
    )
    return (
        links.where(is_featured())
        .select(*POSITION_KEY, *LINK_KEY, role_name(role_rank()).alias("role"))
        .distinct()
        .join(hourly_captures, "page_dt")
        .select(
            "as_of",
            "pos",
            "page_dt",
            seconds_between(captured_at, as_of).alias("age_seconds"),
            "role",
            *LINK_KEY,
        )
    )


def update_rhythm(links: DataFrame) -> DataFrame:
    """Count captures, first-seen URLs and first-time splash URLs for each of the 168 hours of the week."""
    by_url = clean_links(links).groupBy("url")
    by_url = by_url.agg(
        F.min("page_dt").alias("new_urls"),
        F.min(when(col("is_splash"), col("page_dt"))).alias("new_splash_urls"),
    )
    first_seen_events = by_url.unpivot(
        [], ["new_urls", "new_splash_urls"], "event", "page_dt"
    ).dropna()
    events = (
        links.select("page_dt")
        .distinct()
        .withColumn("event", lit("captures"))
        .unionByName(first_seen_events)
    )
    counts = events.groupBy(
        (weekday("page_dt") * 24 + hour("page_dt")).alias("id")
    ).agg(
        *[
            count_if(col("event") == event).alias(event)
            for event in ("captures", "new_urls", "new_splash_urls")
        ]
    )
    hours_of_week = links.sparkSession.range(7 * 24, numPartitions=1).withColumns(
        {
            "weekday": (col("id") / 24 + 1).cast("int"),
            "hour_of_day": (col("id") % 24).cast("int"),
        }
    )
    hourly_counts = hours_of_week.join(counts, "id", "left").drop("id").fillna(0)
    return hourly_counts.withColumn(
        "new_per_capture", try_divide("new_urls", "captures")
    )
