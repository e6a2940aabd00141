"""Host reports: link counts, rankings and exposure time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    struct,
    try_divide,
)

from ledeline.functions.links import LINK_KEY, ROLES, role_rank
from ledeline.functions.times import (
    half_year_index,
    half_year_label,
    month_start,
    seconds_between,
    year_half,
)
from ledeline.models.features import count_links
from ledeline.models.link_types import LONG_TERM, SHORT_TERM, LinkModel
from ledeline.operators.captures import MAX_GAP_HOURS, capture_sequence
from ledeline.operators.enrich import clean_links, with_host, with_known_host
from ledeline.operators.ordering import top_n_per_group
from ledeline.operators.skew import with_join_hint
from ledeline.site_profile import EXAMPLE_SITE, SiteProfile
from ledeline.workspace import materialize

# Sentinel for a rolled-up dimension in subtotal rows. It cannot collide with a host, as hosts are lower-case.
ALL = "ALL"


def story_source_shares(
    cleaned_links: DataFrame, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Count story (short-term) and standing (long-term) links by host and half-year, with story share and rank.

    Ranks are derived from a histogram of story counts to avoid sorting a half-year's hosts in a single partition.
    """
    link_counts = materialize(
        count_links(
            cleaned_links.withColumn("half", half_year_index(col("page_dt"))), "half"
        )
    )
    link_totals = link_counts.withColumn(
        "appearances", F.sum("appearances").over(Window.partitionBy(*LINK_KEY))
    )
    model = LinkModel.fit(
        link_counts.groupBy(*LINK_KEY).agg(F.sum("appearances").alias("appearances"))
    )
    hosts = materialize(
        with_known_host(model.label(link_totals, profile))
        .groupBy("half", "host")
        .agg(
            count("*").alias("n_links"),
            count_if(col("link_type") == SHORT_TERM).alias("story_links"),
            count_if(col("link_type") == LONG_TERM).alias("standing_links"),
        )
    )
    half_year_window = Window.partitionBy("half")
    n_stories = col("story_links")
    n_hosts = col("count")
    histogram = hosts.groupBy("half", "story_links").count()
    histogram = histogram.withColumns(
        {
            "story_share": try_divide(
                n_stories, F.sum(n_stories * n_hosts).over(half_year_window)
            ),
            "story_rank": (
                F.sum(n_hosts).over(half_year_window.orderBy(n_stories.desc()))
                - n_hosts
                + 1
            ).cast("int"),
        }
    )
    return hosts.join(histogram, ["half", "story_links"]).select(
        half_year_label(col("half")).alias("year_half"),
        *hosts.drop("half").columns,
        "story_share",
        "story_rank",
    )


def top_hosts_by_half_year(
    cleaned_links: DataFrame, n: int = 20, profile: SiteProfile = EXAMPLE_SITE
) -> DataFrame:
    """Return the top ``n`` external hosts per half-year by distinct URLs, with their rank in the previous half-year.

    The previous rank can exceed ``n``. It is computed by counting the hosts ranked ahead of each top host.
    """
    urls = cleaned_links.groupBy(
        half_year_index(col("page_dt")).alias("half"), "url"
    ).agg(bool_or("is_splash").alias("led"))
    external_urls = with_known_host(urls).where(
        ~col("host").contains(profile.site_token)
    )
    hosts = materialize(
        external_urls.groupBy("half", "host").agg(
            count("*").alias("n_urls"), count_if("led").alias("splash_urls")
        )
    )
    top_hosts = top_n_per_group(
        hosts, ["half"], [desc("n_urls"), "host"], n, "host_rank"
    )
    totals = hosts.groupBy("half").agg(F.sum("n_urls").alias("total"))

    sort_key = struct((-col("n_urls")).alias("fewer_urls"), "host")
    lookup_keys = broadcast(top_hosts.select((col("half") - 1).alias("half"), "host"))
    previous_sort_keys = broadcast(
        hosts.join(lookup_keys, ["half", "host"]).select(
            "half", sort_key.alias("leader")
        )
    )
    previous_ranks = (
        hosts.join(previous_sort_keys, "half")
        .groupBy((col("half") + 1).alias("half"), col("leader.host").alias("host"))
        .agg(count_if(sort_key <= col("leader")).cast("int").alias("previous_rank"))
    )
    return (
        top_hosts.join(totals, "half")
        .join(previous_ranks, ["half", "host"], "left")
        .select(
            half_year_label(col("half")).alias("year_half"),
            "host_rank",
            "host",
            "n_urls",
            "splash_urls",
            (col("n_urls") / col("total")).alias("share"),
            "previous_rank",
        )
    )


def host_exposure_time(links: DataFrame) -> DataFrame:
    """Sum each host's monthly seconds on the page, top block and splash. Each capture counts until the next one."""
    seconds_to_next = coalesce(seconds_between(col("page_dt"), col("next_dt")), lit(0))
    durations = capture_sequence(links).select(
        "page_dt",
        month_start(col("page_dt")).alias("month_start"),
        least(seconds_to_next, lit(MAX_GAP_HOURS * 3600)).alias("seconds"),
    )
    monthly_totals = durations.groupBy("month_start").agg(
        F.sum("seconds").alias("month_seconds")
    )
    appearances = with_known_host(clean_links(links)).groupBy("page_dt", "host")
    appearances = appearances.agg(
        bool_or("is_top").alias("is_top"), bool_or("is_splash").alias("is_splash")
    )
    return (
        appearances.join(with_join_hint(durations), "page_dt")
        .groupBy("month_start", "host")
        .agg(
            F.sum("seconds").alias("page_seconds"),
            F.sum(col("seconds") * col("is_top").cast("int")).alias("top_seconds"),
            F.sum(col("seconds") * col("is_splash").cast("int")).alias(
                "splash_seconds"
            ),
        )
        .join(broadcast(monthly_totals), "month_start")
        .withColumn("page_share", try_divide("page_seconds", "month_seconds"))
        .drop("month_seconds")
    )


def _with_total(df: DataFrame, column: str) -> DataFrame:
    """Emit each row twice: once unchanged and once with ``column`` set to ``ALL``."""
    return df.withColumn(column, explode(array(column, lit(ALL))))


def _role_counts() -> list[Column]:
    return [
        count_if(role_rank() == rank).alias(role) for rank, role in enumerate(ROLES)
    ]


def _count_distinct_per_cell(
    members: DataFrame, member_key: list[str], shared_across: str, fixed: str
) -> DataFrame:
    """Count the rows and distinct members in each cube cell, given each member's ``_role_counts``.

    A member can occur under several values of ``shared_across`` but has a single value of ``fixed``.
    Subtotals over ``shared_across`` are therefore aggregated per member, while those over ``fixed`` are additive.
    """
    per_member = _with_total(members, shared_across).groupBy(
        *member_key, "year_half", "host"
    )
    per_member = per_member.agg(
        *[F.sum(role).alias(role) for role in ROLES]
    ).withColumn(ALL, sum(map(col, ROLES)))
    per_role = per_member.unpivot(
        ["year_half", "host"], [*ROLES, ALL], "role", "n_rows"
    ).where(col("n_rows") > 0)
    cells = _with_total(per_role, fixed).groupBy("year_half", "host", "role")
    return cells.agg(F.sum("n_rows").alias("appearances"), count("*").alias("members"))


def host_role_cube(cleaned_links: DataFrame) -> DataFrame:
    """Count appearances, distinct links and distinct captures by half-year, host and role, with all subtotals.

    ``cube`` with two distinct counts would expand each input row 24 times. To avoid that, rows are pre-aggregated
    by link and half-year, and by capture and host.
    """
    links = cleaned_links.groupBy(
        *LINK_KEY, half_year_index(col("page_dt")).alias("half")
    ).agg(*_role_counts())
    links = with_host(links).withColumn("year_half", half_year_label(col("half")))
    captures = with_host(cleaned_links).groupBy("page_dt", "host").agg(*_role_counts())
    captures = captures.withColumn("year_half", year_half(col("page_dt")))
    by_link = _count_distinct_per_cell(
        links, LINK_KEY, shared_across="year_half", fixed="host"
    )
    by_capture = _count_distinct_per_cell(
        captures, ["page_dt"], shared_across="host", fixed="year_half"
    )
    return by_link.withColumnRenamed("members", "n_links").join(
        by_capture.withColumnRenamed("members", "captures").drop("appearances"),
        ["year_half", "host", "role"],
    )
