"""Test that a task holds only a few parsed pages in memory, regardless of its input size."""

from datetime import date, datetime

import pytest

from ledeline.plans.backfill import Harvester, HarvestOutput
from ledeline.queries import get_named_queries
from tests.support import write_tables


@pytest.fixture(scope="module")
def long_pages(tmp_path_factory):
    """Write input tables with six synthetic 300 KB captures per layout."""
    page = (
        "<a href=home>Home</a><a href=http://ads.example.com/>Ad</a>"
        "<div id=topHeadlines><a href=top>Top</a><font size=+7><a href=lead>Lead</a></font></div>"
        f"<a href=logo><img src=logo.gif></a>{'<a href=column>Column</a>' * 15}<!--{'x' * 300_000}-->"
    ).encode()
    now = datetime(2018, 1, 1)
    index_rows = []
    snapshot_rows = []
    for day in (date(2005, 1, 1), date(2015, 1, 1)):
        urls = [
            f"http://archive.example.com/data/{day:%Y%m%d}_00000{second}.htm"
            for second in range(6)
        ]
        index_rows.append(
            (
                day.year,
                day,
                "index.htm",
                now,
                "".join(f"<a href={url}>t</a>" for url in urls),
            )
        )
        snapshot_rows += [(day.year + i, url, now, page) for i, url in enumerate(urls)]
    folder = tmp_path_factory.mktemp("long-pages")
    runs = [(1, now, None, None, None)]
    return write_tables(
        folder, index_pages=index_rows, snapshot_pages=snapshot_rows, harvest_runs=runs
    )


@pytest.fixture
def few_pages_at_a_time(spark, monkeypatch):
    """Patch mapInArrow to fail any task whose parser yields a batch of more than two pages."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow
    parsers = []

    def checked_map_in_arrow(df, parse, schema):
        def parse_with_size_check(batches):
            for batch in parse(batches):
                if batch.num_rows > 2:
                    raise ValueError(
                        f"{batch.num_rows} long pages were parsed at once."
                    )
                yield batch

        parsers.append(parse)
        return original_map_in_arrow(df, parse_with_size_check, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)
    yield
    assert parsers


@pytest.mark.parametrize(
    "name",
    [
        "harvest_coverage",
        "archive_catch_up",
        "splash_links",
        "layout_drift",
        "pages_to_link_types",
        "page_status",
        "top_links_early",
        "archive_backfill",
        "top_links_recent",
        "link_records",
        "archive_backfill_csv",
        "harvest_requested_runs",
    ],
)
def test_queries_parse_long_pages_in_small_batches(
    spark, long_pages, few_pages_at_a_time, name
):
    assert get_named_queries()[name](spark, long_pages).collect()


def test_resumable_harvest_parses_long_pages_in_small_batches(
    spark, long_pages, few_pages_at_a_time, tmp_path
):
    output = HarvestOutput(spark, str(tmp_path))
    Harvester.from_folder(spark, long_pages).resume(
        date(2005, 1, 1), date(2005, 1, 2), output
    )
    assert [
        row["count"] for row in output.links.read().groupBy("page_dt").count().collect()
    ] == [20] * 6
