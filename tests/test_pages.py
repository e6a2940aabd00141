"""Test page-level queries against the reference implementation."""

from collections import defaultdict
from dataclasses import replace
from datetime import datetime

import pytest

from ledeline import EXAMPLE_SITE
from ledeline.operators import layout
from ledeline.plans.pages import check_pages, extract_links
from ledeline.queries import pages, steps
from ledeline.sources import page_tree
from ledeline.sources.page_tree import SAVED_PAGES, load_page_tree, save_page_tree
from tests.page_model import Crawl, parse
from tests.support import assert_same_rows, make_df, collect_rows

# URLs and HTML fragments for synthetic pages.
EARLY = "x/20091006_055741.htm"
RECENT = "x/20091006_055742.htm"
HOME = "<a href=home>Home</a>"
ADVERT = "<a href=http://ADS.example.com/><img src=ad.gif></a>"
LOGO = "<a href=/><img src=/i/logo.gif></a>"
TOP = "<a href=top>Top</a>"
SPLASH = "<center><font size=+7><a href=main>Main</a></center>"
COLUMNS = "<a href=c>C</a>" * 16


def fetches(spark, *pages):
    rows = [
        (fetch_id, url, datetime(2018, 1, 1), html and html.encode())
        for fetch_id, (url, html) in enumerate(pages)
    ]
    return make_df(spark, "snapshot_pages", rows)


@pytest.fixture(scope="module")
def crawl(tables):
    return Crawl(tables)


def test_page_status_precedence(spark, tmp_path):
    cases = [
        ("bad_name", "x/20091306_000000.htm", None),
        ("missing", EARLY, None),
        ("no_content", EARLY, HOME + ADVERT + LOGO.upper() + COLUMNS),
        ("too_few_anchors", EARLY, HOME + ADVERT + LOGO + "<a></a>" * 13),
        ("ok", EARLY, HOME + ADVERT + LOGO + "<a></a>" * 14),
        ("no_container", RECENT, HOME + ADVERT + LOGO + COLUMNS),
        ("no_logo", EARLY, f"{HOME}{ADVERT}<!-- {LOGO} -->{COLUMNS}"),
        ("no_stop_host", EARLY, ADVERT + TOP + LOGO + COLUMNS + ADVERT),
        ("no_stop_host", EARLY, LOGO + COLUMNS + ADVERT),
        ("ok", RECENT, f"<div id=topHeadlines></div>logo.gif{HOME}{COLUMNS}"),
    ]
    status_df = check_pages(
        fetches(spark, *[case[1:] for case in cases]), str(tmp_path / "quarantine")
    )
    assert [row.status for row in status_df.orderBy("fetch_id").collect()] == [
        case[0] for case in cases
    ]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        status_df.where("status != 'ok'"),
    )


def test_link_roles_in_both_layouts(spark):
    image_link = "<a href=picture><img src=p.jpg></a>"
    cases = [
        (EARLY, HOME + ADVERT + TOP + image_link + SPLASH + LOGO, [2], [4]),
        (
            RECENT,
            f"{HOME}<div id=topHeadlines><div>{TOP}</div>{image_link}{SPLASH}</div>{LOGO}",
            [1, 2],
            [3],
        ),
        (EARLY, HOME + ADVERT + TOP + ADVERT + SPLASH + LOGO, [], [4]),
        (
            EARLY,
            f"{HOME}{ADVERT}<font size=+7>Plain</font><font size=+7>{LOGO}</font>",
            [],
            [],
        ),
        (
            EARLY,
            f"{HOME}{ADVERT}<font size=+7></font></p><b>{TOP}<a href=b>B</a></b>{LOGO}",
            [3],
            [2],
        ),
        (EARLY, f"{HOME}{ADVERT}<font size=+7></font>{TOP}{LOGO}", [2], []),
        (EARLY, f"{HOME}{ADVERT}<font size=+7> </font><b>{TOP}</b>{LOGO}", [2], []),
        (
            EARLY,
            f"{HOME}{ADVERT}{TOP}{LOGO}{TOP}<a href=top class=again>Top</a>",
            [2, 4],
            [],
        ),
        (
            RECENT,
            f"{SPLASH}<div id=topHeadlines>{TOP}</div><div id=topHeadlines>{HOME}</div>{LOGO}",
            [1],
            [],
        ),
    ]
    parsed_df = layout.page_links(
        layout.with_capture_time(
            fetches(spark, *[(url, html + COLUMNS) for url, html, *_ in cases])
        )
    )
    links = collect_rows(layout.link_rows(parsed_df, "fetch_id").orderBy("pos"))
    for i, (*_, top, splash) in enumerate(cases):
        actual = [
            [row["pos"] for row in links if row["fetch_id"] == i and row[flag]]
            for flag in ("is_top", "is_splash")
        ]
        assert actual == [top, splash], i


def test_extract_links_with_custom_site_profile(spark, tmp_path):
    profile = replace(
        EXAMPLE_SITE,
        logo_file="mast.png",
        container_id="lead",
        splash_font_size="6",
        min_anchors=2,
    )
    page = f"mast.png<div id=lead>{TOP}<font size=6><a href=main>Main</a></div>"
    df = extract_links(
        fetches(spark, (RECENT, page), (RECENT, LOGO)),
        str(tmp_path / "rejected"),
        profile,
    )
    assert sorted(df.select("url", "is_top", "is_splash").collect()) == [
        ("main", False, True),
        ("top", True, False),
    ]
    assert spark.read.parquet(str(tmp_path / "rejected")).select(
        "fetch_id", "status"
    ).collect() == [(1, "no_content")]


def test_page_tree_round_trips_arbitrary_urls(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(page_tree, "_FOLDERS_PER_TASK", 5)
    urls = [
        "http://h/a.htm",
        "http://H/a.htm",
        "http://h/a.htm/b",
        "http://h/a.htm/",
        "http://h/../_x/.y//k=v/p",
        "/",
    ]
    urls += [
        "a b+c%2F*?[{:\\\n",
        "é/雲",
        "_" * 700,
        "." * 401,
        "x._COPYING_",
        "x/@pages/y",
        "page.gz",
    ]
    saved_df = spark.createDataFrame(
        [(url, b"\xff\x00" + url.encode()) for url in urls], SAVED_PAGES
    )
    tree_path = str(tmp_path / "saved pages")
    assert save_page_tree(saved_df, tree_path) == len(urls)
    loaded_df = load_page_tree(spark, tree_path)
    assert_same_rows(loaded_df, saved_df)
    assert not any("@pages" in file for file in loaded_df.inputFiles())


def test_extract_anchors(spark, tables, crawl):
    expected = [
        {"fetch_id": fetch.fetch_id, **anchor.row()}
        for fetch in crawl.fetches
        for anchor in fetch.anchors
    ]
    assert_same_rows(pages.extract_anchors(spark, tables), expected)


def test_page_status(spark, tables, crawl):
    unparsed_statuses = ("bad_name", "missing", "no_content")
    expected = [
        dict(fetch_id=f.fetch_id, page_dt=f.page_dt, layout=f.layout, status=f.status)
        | {"n_anchors": None if f.status in unparsed_statuses else len(f.anchors)}
        for f in crawl.fetches
    ]
    assert_same_rows(pages.page_status(spark, tables), expected)


@pytest.mark.parametrize("query", [pages.snapshots_to_links, steps.link_records])
def test_link_rows(spark, tables, crawl, query):
    assert_same_rows(
        query(spark, tables),
        [{"fetch_id": f.fetch_id, **link} for f in crawl.fetches for link in f.links()],
    )


def test_splash_and_top_links(spark, tables, crawl):
    def build_expected(role, layouts, *columns):
        return [
            {name: getattr(fetch, name) for name in ("fetch_id", *columns)}
            | anchor.row()
            for fetch in crawl.fetches
            for anchor in getattr(fetch, role)
            if fetch.layout in layouts
        ]

    assert_same_rows(
        pages.splash_links(spark, tables),
        build_expected("splash", ["early", "recent"], "page_dt"),
    )
    assert_same_rows(
        pages.top_links_early(spark, tables),
        build_expected("top", ["early"], "stop_pos", "logo_pos"),
    )
    assert_same_rows(
        pages.top_links_recent(spark, tables),
        build_expected("top", ["recent"], "page_dt"),
    )


def test_individual_steps(spark, tables, crawl):
    keyed_fetches = [
        (dict(fetch_id=f.fetch_id, page_dt=f.page_dt), f)
        for f in crawl.fetches
        if f.body is not None
    ]
    anchor_counts = [
        key | {"n_anchors": len(f.anchors)}
        for key, f in keyed_fetches
        if len(f.anchors) > 16
    ]
    boundaries = [
        key | dict(stop_pos=f.stop_pos, logo_pos=f.logo_pos) for key, f in keyed_fetches
    ]
    role_counts = [
        key | dict(layout=f.layout, top_links=len(f.top), splash_links=len(f.splash))
        for key, f in keyed_fetches
        if f.layout
    ]
    assert_same_rows(steps.min_anchor_gate(spark, tables), anchor_counts)
    assert_same_rows(steps.logo_boundary(spark, tables), boundaries)
    assert_same_rows(steps.layout_dispatch(spark, tables), role_counts)

    archive_links = [
        dict(
            fetch_id=index_page["fetch_id"], pos=pos, href=anchor.href, text=anchor.text
        )
        for index_page in crawl.sheets
        for pos, anchor in enumerate(parse(index_page["html"] or "").all("a"))
        if (anchor.href or "").lower().startswith("http://archive.example.com/data/")
        and anchor.text != "^"
    ]
    assert_same_rows(steps.snapshot_link_filter(spark, tables), archive_links)


def test_unlinked_splash_headlines(spark, tables, crawl):
    def collapse_whitespace(text):
        return " ".join(
            filter(None, text.translate(str.maketrans("\t\r\n", "   ")).split(" "))
        )

    expected = [
        dict(
            fetch_id=f.fetch_id,
            page_dt=f.page_dt,
            headline=collapse_whitespace(f.font.text),
            has_image=bool(f.font.all("img")),
        )
        for f in crawl.fetches
        if f.status == "ok"
        and f.font
        and not f.splash
        and collapse_whitespace(f.font.text)
    ]
    assert_same_rows(pages.unlinked_splash_headlines(spark, tables), expected)


def test_layout_drift(spark, tables, crawl):
    fetches_by_month_and_layout = defaultdict(list)
    for fetch in crawl.bodies.values():
        if fetch.page_dt and fetch.has_content:
            fetches_by_month_and_layout[
                fetch.page_dt.date().replace(day=1), fetch.layout
            ].append(fetch)
    expected = [
        dict(
            month_start=month,
            layout=layout_name,
            n_pages=len(group),
            with_container=sum(f.container is not None for f in group),
            with_logo=sum(f.logo_pos is not None for f in group),
            with_splash_font=sum(bool(f.root.all("font", size="+7")) for f in group),
            mismatched=sum(
                (f.container is None) == (layout_name == "recent") for f in group
            ),
        )
        for (month, layout_name), group in fetches_by_month_and_layout.items()
    ]
    assert_same_rows(pages.layout_drift(spark, tables), expected)
