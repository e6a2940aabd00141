"""Small input tables covering edge cases. All URLs, headlines and malformed pages are synthetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from random import Random

from tests.support import parse_datetime, make_link_row

URLS = [
    *(
        None,
        "",
        " ",
        "#top",
        "<A HREF=",
        "mailto:a@b.example",
        " mailto:a@b.example",
        "javascript;",
        "Javascript:x()",
    ),
    *(
        "hhttp://a.example/x",
        "tp://a.example/x ",
        " p://a.example/x",
        "ttp://a.example/x",
        "http://a.example/x",
    ),
    *(
        "https://WWW.A.example:8080/x/?utm_s=1#f",
        "http://a.example/x?b=1&&utm_m=2&a=?",
        "http://a.example/x/?b=1&a=?",
    ),
    *(
        "\thttp://b.example\n",
        "HTTP://b.example/",
        "http://u:p@b.example:/a|b",
        "http://u@v@b.example/",
        "http:///x",
    ),
    *(
        "http://c.example:port/",
        "ftp://[2001:DB8::1]:21/f",
        "http://İ.example/ü",
        "http://d.example?q=/",
    ),
    *(
        "http://www.FrontPage.example.com/",
        "http://e.example/FRONTPAGE",
        "http://shop.example/sponsor",
    ),
    *(f"http://news{number % 5}.example/{number}" for number in range(14)),
]
HEADLINES = [
    *(
        None,
        "",
        " \r\n",
        "More...",
        "MORE...",
        " MORE... ",
        "123",
        "Straße İZMİR",
        "é́ 雲 🌋?",
        "a\u00a0b",
    ),
    *(
        'He said, "no"\\',
        "two\r\nlines\rand\nmore",
        "\\N",
        "null",
        '""',
        "# hash",
        "long " * 700,
    ),
    *(
        "Bridge storm warning in town",
        "BRIDGE STORM WARNING IN TOWN!",
        "Bridge storm warning in city",
    ),
    *(
        "storm storm warning for the bridge",
        "Exactly twenty chars",
        "Just nineteen chars",
        "storm over the old town",
    ),
    *(
        " ".join(f"w{number}" for number in range(size))
        for size in (15, 22, 25, 36, 41)
    ),
]

# Periods start before the archive begins, at half-year boundaries, and around DST gaps and overlaps.
PERIOD_STARTS = [
    parse_datetime("2001-11-17 21:00:00"),
    parse_datetime("2009-10-06 05:57:41"),
    parse_datetime("2010-03-14 01:30:00"),
    parse_datetime("2010-06-30 23:59:59"),
    parse_datetime("2010-11-07 01:00:00"),
    parse_datetime("2010-12-31 18:00:00"),
    parse_datetime("2016-02-28 23:00:00"),
]
GAPS = [
    timedelta(seconds=gap)
    for gap in (
        1,
        1,
        59,
        1800,
        3600,
        3 * 3600,
        3 * 3600 + 1,
        6 * 3600,
        6 * 3600 + 1,
        48 * 3600,
    )
]

# HTML fragments used to build random pages.
MARKUP = [
    *(
        "<a href=http://Ads.Example.com/z><img src=ad.gif></a>",
        '<a href="//archive.example.com?x">Archive</a>',
    ),
    *(
        '<a href="http://ads.example.com:80/">port</a>',
        '<A HREF="/"><IMG SRC="/i/logo.gif"></A>',
    ),
    *(
        '<a href="/"> <img src="logo.gif"></a>',
        '<font size="+7">',
        "<FONT color=red SIZE=+7></FONT>",
        "</font>",
    ),
    *(
        '<div id="topHeadlines">',
        '<div id="topheadlines">',
        "<div>",
        "</div>",
        "<center>",
        "</center>",
        "<b>",
        "</b>",
    ),
    *(
        '<a href="s1?a=1&copy=2&amp;b">One &amp; &copy &#39;x&#x20AC; &bogus;</a>',
        "<a name=n></a>",
        '<a href="">e</a>',
    ),
    *(
        "<a href='s2' class=k><B>Two</B>\r\n</a>",
        '<A CLASS="k" href=s2><b>Two</b>\r\n</A>',
        "<a href=s2>Two\r\n</a>",
    ),
    *(
        '<a href="s3" title="a > b">open',
        "</a>",
        "<a href=s4> </a>",
        "<a href=s5><img src=p.jpg></a>",
        "<br>",
        "<p>",
    ),
    *(
        "<script>w('<a href=js>')</script>",
        "<STYLE>a {}</STYLE>",
        "<!-- <a href=c>x</a> --!>",
        "<! bogus>",
        "</html>",
    ),
    *("<noscript>", "plain  words", " ", "1 < 2", "<img src=x.jpg>"),
]
_PREFIX = "http://archive.example.com/data/"


def random_page(rng: Random) -> str:
    """Generate a noisy HTML page that often contains the elements required by one of the two layouts."""

    def random_markup(max_fragments: int) -> str:
        return "".join(rng.choices(MARKUP, k=rng.randint(0, max_fragments)))

    layout_parts = [
        "<a href=home>Home</a>",
        MARKUP[0],
        MARKUP[8],
        "<a href=t>Top</a>",
        rng.choice(MARKUP[5:7]),
        MARKUP[3],
    ]
    header = "".join(
        part + random_markup(3) for part in layout_parts if rng.random() < 0.9
    )
    column_links = "".join(
        f"<a href=c{number}>C</a>" for number in range(rng.randint(8, 14))
    )
    return f"{header}</div>{column_links}{random_markup(8)}" + rng.choice(
        ["", "", '<a href="cut', "<a href=x>tail", "<!-- <a>"]
    )


def _random_capture_rows(
    rng: Random, time: datetime, links: list[tuple]
) -> list[tuple]:
    roles = ["body"] * 4 + ["top"] * 3 + ["splash", "both"]
    positions = sorted(rng.sample(range(40), len(links)))
    return [
        make_link_row(time, pos, url, hed, role or rng.choice(roles))
        for pos, (url, hed, role) in zip(positions, links)
    ]


def _random_raw_links(rng: Random, times: list[datetime]) -> list[tuple]:
    rows, active_links = [], []
    for time in times:
        active_links = [link for link in active_links if rng.random() < 0.85]
        for _ in range(rng.randint(0, 5)):
            active_links.append(
                (
                    rng.choice(URLS),
                    rng.choice(HEADLINES),
                    rng.choice([None, "body", "top", "splash"]),
                )
            )
        only_invalid_links = rng.random() < 0.06
        capture_rows = _random_capture_rows(
            rng,
            time,
            (
                [("mailto:x", "MAIL", "body")]
                if only_invalid_links
                else active_links[:35] + active_links[:1]
            ),
        )
        rows += capture_rows * rng.choice([1, 1, 1, 2])
    rows += rows[-1:] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_reruns(
    rng: Random, times: list[datetime], raw_links: list[tuple]
) -> list[tuple]:
    rows = []
    for time in [*rng.sample(times, 12), parse_datetime("2005-05-05 05:05:05")]:
        for run_id in rng.sample([1, 2, 3, 4, 5, 99], rng.randint(1, 3)):
            rows_by_position = {
                row[1]: row
                for row in raw_links
                if row[0] == time and row[1] % 3 != run_id % 3
            }
            rows_by_position |= {
                pos: make_link_row(time, pos, rng.choice(URLS), rng.choice(HEADLINES))
                for pos in (run_id % 7, 50)
            }
            rows += [
                (run_id, datetime(2018, 2, rng.choice([1, 1, 1, 1, 1, 2])), *row)
                for row in rows_by_position.values()
            ]
    rows += rows[:20]
    rng.shuffle(rows)
    return rows


def _random_legacy_links(rng: Random, raw_links: list[tuple]) -> list[tuple]:
    invalid_timestamps = [
        None,
        "",
        "2010-02-30 00:00:00",
        "2010-01-01",
        "2010-01-01 24:00:00",
        "2010-01-01 00:00:60",
    ]
    rows = []
    for time, _, url, hed, is_top, is_splash in raw_links[:150]:
        text = time.isoformat(" ", "seconds")
        timestamp_variants = [
            text,
            f" {text} ",
            text.replace(" ", "T"),
            f"{text}.0",
            f"{text}.25",
            f"{text}.1234567",
            f"{text}\n",
        ]
        raw_timestamp = rng.choice(
            timestamp_variants if rng.random() < 0.9 else invalid_timestamps
        )
        rows.append(
            (
                raw_timestamp,
                url,
                hed,
                rng.choice([is_top] * 9 + [None]),
                is_splash,
                rng.choice([0, 1, 5000]),
            )
        )
    return rows + rows[:10] * 3


def _random_page_tables(rng: Random, times: list[datetime]) -> dict[str, list[tuple]]:
    def make_snapshot_url(time: datetime) -> str:
        return rng.choice([_PREFIX] * 5 + [_PREFIX.upper()]) + time.strftime(
            "%Y/%m/%d/%Y%m%d_%H%M%S.htm"
        )

    index_pages, fetches = [], []
    invalid_links = f'<a>x</a><a href="{_PREFIX}latest.htm">l</a><a href="{_PREFIX}20100230_000000.htm">d</a>'
    invalid_links += "<a href=20100101_000000.htm>relative</a>"
    for fetch_id in rng.sample(range(20_000), 30):
        time_index = rng.randrange(len(times))
        urls = [
            make_snapshot_url(time)
            for time in rng.choices(
                times[max(time_index - 3, 0) : time_index + 3], k=rng.randint(0, 13)
            )
        ]
        html = invalid_links + "".join(
            f"<a href={url}>^</a><a href='{url}'>{rng.choice(['t', '^ ', '<b>^</b>', 't'])}</a>"
            for url in urls
        )
        listed_at = datetime(2018, 3, rng.randint(6, 11), rng.choice([1, 2, 23]), 30)
        day = rng.choice([times[time_index].date()] * 9 + [date(2009, 10, 17)])
        index_pages.append(
            (
                fetch_id,
                day,
                f"{_PREFIX}index.htm",
                listed_at,
                html if rng.random() < 0.9 else None,
            )
        )
        for url in urls:
            delays = rng.choices(
                [-1, 0, 1800, 3600, 3601, 4 * 86400],
                k=rng.choice([0, 0, 0, 0, 1, 1, 2]),
            )
            fetches += [(url, listed_at + timedelta(seconds=delay)) for delay in delays]
    edge_case_urls = [
        f"{_PREFIX}latest.htm",
        f"{_PREFIX}20030101_000060.htm",
        "http://x.example/_a/.b//c=d e%2F*/20030101_000000.htm",
    ]
    fetches += [(url, datetime(2018, 1, 1)) for url in edge_case_urls] + fetches[:1] * 8

    def random_body() -> bytes | None:
        page = random_page(rng).encode() + rng.choice([b"", b"\xff\xfe"])
        return (
            page
            if rng.random() < 0.8
            else rng.choice([None, None, b"", b"<h1>Not found</h1>"])
        )

    ids = rng.sample(range(10_000), len(fetches))
    snapshot_pages = [(n, *fetch, random_body()) for n, fetch in zip(ids, fetches)]

    # Captures whose URLs encode the maximum and minimum timestamps, with a page that is valid in both layouts.
    boundary_urls, listed_at = [
        f"{_PREFIX}99991231_235959.htm",
        f"{_PREFIX}00010101_000000.htm",
    ], datetime(2018, 3, 9)
    page = "".join(
        [
            "<a href=home>Home</a>",
            MARKUP[0],
            MARKUP[8],
            "<a href=t>Top</a></div>",
            MARKUP[3] * 15,
        ]
    ).encode()
    index_html = "".join(f"<a href={url}>t</a>" for url in boundary_urls)
    index_pages.append(
        (20_000, date(2009, 10, 17), f"{_PREFIX}index.htm", listed_at, index_html)
    )
    snapshot_pages += [
        (10_000 + n, url, listed_at, page) for n, url in enumerate(boundary_urls)
    ]
    return {"index_pages": index_pages, "snapshot_pages": snapshot_pages}


def tables(seed: int) -> dict[str, list[tuple]]:
    """Generate all input tables. Only their key and nullability constraints are guaranteed to hold."""
    rng = Random(seed)
    times = [
        parse_datetime("2010-03-14 02:30:00"),
        parse_datetime("2010-03-14 02:30:00.25"),
    ]
    for time in PERIOD_STARTS:
        for _ in range(9):
            times.append(time)
            time += rng.choice(GAPS)
    times = sorted(set(times))
    raw_links = _random_raw_links(rng, times)
    date_ranges = [
        (None, None),
        (date(2010, 6, 30), date(2010, 7, 2)),
        (date(2009, 1, 1), date(2011, 1, 1)),
    ]
    date_ranges += [
        (date(2010, 3, 14), date(2010, 3, 14)),
        (date(2012, 1, 1), date(2011, 1, 1)),
        (date(2010, 3, 15), None),
    ]
    limits = [None, 0, 2, 5, -1, 3]
    labels = ["l", "s", "l", "s", " L ", "S", "?", None]
    return {
        "raw_links": raw_links,
        "rerun_links": _random_reruns(rng, times, raw_links),
        "legacy_links": _random_legacy_links(rng, raw_links),
        "harvest_runs": [
            (n + 1, datetime(2018, 1, 5 - n // 2), *date_range, limits[n])
            for n, date_range in enumerate(date_ranges)
        ],
        "link_labels": [
            (
                n,
                *rng.choice(
                    raw_links + [make_link_row(times[0], 0, "http://unknown.example")]
                )[2:4],
                rng.choice(labels),
                datetime(2018, 6, 1 + n % 2),
            )
            for n in range(90)
        ],
        **_random_page_tables(rng, times),
    }
