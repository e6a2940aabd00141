"""Tests for URL cleaning, host extraction, link IDs and features that cannot be expressed in SQL."""

import itertools
from collections import Counter
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col

from ledeline import EXAMPLE_SITE
from ledeline.functions import times, urls
from ledeline.operators.calendar import day_calendar
from ledeline.operators.enrich import enrich_links
from ledeline.queries import labels, steps, studies
from ledeline.reports.urls import legacy_link_id_map
from tests.support import (
    run_sql_with_shared_relations,
    assert_same_rows,
    parse_datetime,
    make_df,
    make_link_row,
    collect_rows,
)

BAD = urls.BAD_HOST
DROPPED = None


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def edit_distance(a: str, b: str) -> int:
    if a == b:
        return 0
    row = range(len(b) + 1)
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute Spark's variant of 32-bit MurmurHash3, which treats each trailing byte as a separate block."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_length = len(data) // 4 * 4
    state = seed
    for block in [data[i : i + 4] for i in range(0, aligned_length, 4)] + [
        data[i : i + 1] for i in range(aligned_length, len(data))
    ]:
        mixed = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        state = (rotate_left(state ^ mixed, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * multiplier % 2**32
    return state - 2**32 * (state >= 2**31)


def test_filters_and_repairs_urls_and_extracts_hosts(spark):
    cases = {
        None: DROPPED,
        "mailto:a@b.example": DROPPED,
        "javascript.example/x": DROPPED,
        "<A HREF=": DROPPED,
        " mailto:a@b.example": ("mailto:a@b.example", BAD),
        "hhttp://a.example": ("http://a.example", "a.example"),
        "tp://a.example/p://x ": ("http://a.example/p://x", "a.example"),
        "p://a.example": ("http://a.example", "a.example"),
        "ttp://a.example": ("ttp://a.example", BAD),
        " tp://a.example": ("tp://a.example", BAD),
        "\thttp://a.example\n": ("\thttp://a.example\n", "a.example"),
        "HTTPS://u:p@A.example:80/a|b c": (
            "HTTPS://u:p@A.example:80/a|b c",
            "a.example",
        ),
        "ftp://[2001:DB8::1]:21#x": ("ftp://[2001:DB8::1]:21#x", "[2001:db8::1]"),
        "http://a.example?to=b@c": ("http://a.example?to=b@c", "a.example"),
        "http://a.example:80x/": ("http://a.example:80x/", BAD),
        "http://u@v@a.example/": ("http://u@v@a.example/", BAD),
        "http:///path": ("http:///path", ""),
        " ": ("", BAD),
    }
    links_df = make_df(
        spark,
        "raw_links",
        [make_link_row("2010-01-01", pos, url) for pos, url in enumerate(cases)],
    )
    actual = {row.pos: (row.url, row.host) for row in enrich_links(links_df).collect()}
    assert {url: actual.get(pos) for pos, url in enumerate(cases)} == cases


def test_self_link_flag_matches_site_token_against_host(spark):
    links_df = make_df(
        spark,
        "raw_links",
        [
            make_link_row("2010-01-01", 0, "http://My.Gazette.example"),
            make_link_row("2010-01-01", 1, "http://a/gazette"),
        ],
    )
    enriched_df = enrich_links(links_df, replace(EXAMPLE_SITE, site_token="gazette"))
    assert [row.is_self_link for row in enriched_df.orderBy("pos").collect()] == [
        True,
        False,
    ]


def test_capture_time_is_parsed_strictly_without_timezone_shift(spark):
    valid = {
        "x/20100314_023000.htm": parse_datetime("2010-03-14 02:30:00"),
        "20120229_235959.htm": parse_datetime("2012-02-29 23:59:59"),
    }
    invalid = [
        "x/20100229_000000.htm",
        "x/20100101_240000.htm",
        "x/20100101_000060.htm",
        "x/2010011_000000.htm",
    ]
    invalid += [
        "x/20100101_000000.HTM",
        "x/20100101_000000.htm\n",
        "x/20100101_000000.htm/",
        "x/2010-01-01",
        None,
    ]
    assert evaluate(
        spark, times.capture_time, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_year_half_for_each_month(spark):
    days = [date(2017, month, 1) for month in range(1, 13)]
    expected = ["H1Y2017"] * 6 + ["H2Y2017"] * 6
    assert list(evaluate(spark, times.year_half, map(str, days)).values()) == expected
    assert list(map(times.half_of, days)) == expected


@pytest.mark.parametrize(
    ("start", "end", "closing"),
    [
        (date(2017, 6, 1), date(2017, 10, 1), [date(2017, 6, 30), date(2017, 9, 30)]),
        (date(2016, 12, 30), date(2017, 1, 3), [date(2016, 12, 31), date(2017, 1, 2)]),
        (date(2016, 12, 31), date(2017, 1, 1), [date(2016, 12, 31)]),
    ],
)
def test_batch_closes_at_end_of_half_year_or_date_range(spark, start, end, closing):
    calendar_df = day_calendar(
        make_df(spark, "harvest_runs", [(1, datetime(2018, 1, 1), start, end, None)])
    )
    assert (
        sorted(row.index_day for row in calendar_df.where("closes_batch").collect())
        == closing
    )


def test_enrich_links(spark, tables):
    rows = collect_rows(labels.enrich_links(spark, tables))
    assert len({row.pop("link_instance_id") for row in rows}) == len(rows)
    expected_sql = """
        SELECT page_dt, pos, url, hed, is_top, is_splash, host, contains(host, 'frontpage') AS is_self_link,
               host = 'BAD URL' AS bad_url, link_id
        FROM clean_links JOIN counted_links USING (url, hed)"""
    assert_same_rows(rows, run_sql_with_shared_relations(tables, expected_sql))


def test_link_features(spark, tables):
    links = run_sql_with_shared_relations(
        tables, "SELECT * EXCLUDE (link_id) FROM counted_links"
    )
    uppercase_ratios = {
        hed: edit_distance(hed, hed.lower()) / len(hed) if hed else None
        for hed in {row["hed"] for row in links}
    }
    for row in links:
        url, hed = row["url"], row["hed"]
        row.update(
            url_length=len(url),
            hed_length=len(hed),
            length_product=len(url) * len(hed),
            upper_share=uppercase_ratios[hed],
        )
    assert_same_rows(labels.link_features(spark, tables), links)
    assert dict(steps.uppercase_share(spark, tables).collect()) == uppercase_ratios


def test_legacy_ids(spark, tables):
    links = run_sql_with_shared_relations(tables, "SELECT url, hed FROM counted_links")
    texts = [row["hed"] + row["url"] for row in links]
    ids = [murmur3(text.encode()) for text in texts]
    for row, text, legacy_id in zip(links, texts, ids):
        row.update(
            legacy_id=legacy_id,
            links_sharing_id=ids.count(legacy_id),
            links_sharing_text=texts.count(text),
        )
    assert_same_rows(studies.legacy_link_id_map(spark, tables), links)


def test_link_ids_are_distinct_when_legacy_ids_collide(spark):
    links_df = make_df(
        spark,
        "raw_links",
        [
            make_link_row("2010-01-01", 0, "c", "ab"),
            make_link_row("2010-01-01", 1, "bc", "a"),
        ],
    )
    assert enrich_links(links_df).select("link_id").distinct().count() == 2
    collisions_df = legacy_link_id_map(links_df).select(
        "links_sharing_id", "links_sharing_text"
    )
    assert Counter(collisions_df.collect()) == {(2, 2): 2}


def test_headline_history(spark, tables):
    headlines_sql = "SELECT url, page_dt, arg_min(hed, pos) AS hed FROM clean_links WHERE hed <> '' GROUP BY ALL"
    sorted_rows = sorted(
        run_sql_with_shared_relations(tables, headlines_sql),
        key=lambda row: (row["url"], row["page_dt"]),
    )
    expected = []
    for (url, hed), group in itertools.groupby(
        sorted_rows, key=lambda row: (row["url"], row["hed"])
    ):
        timestamps = [row["page_dt"] for row in group]
        version = dict(
            url=url,
            version=1,
            hed=hed,
            valid_from=timestamps[0],
            valid_to=None,
            captures=len(timestamps),
            edit_distance=None,
        )
        if expected and expected[-1]["url"] == url:
            expected[-1]["valid_to"] = timestamps[0]
            version.update(
                version=expected[-1]["version"] + 1,
                edit_distance=edit_distance(expected[-1]["hed"], hed),
            )
        expected.append(version)
    assert_same_rows(studies.headline_history(spark, tables), expected)
