"""Tests that sketch-based estimates stay within their error bounds."""

import itertools

import pytest

from ledeline.queries import studies
from tests.support import run_sql_with_shared_relations


@pytest.fixture(params=["larger_tables", "awkward_tables"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.03, abs=1)


def test_distinct_counts(spark, folder):
    exact_sql = """
        SELECT period, count(*) AS n, count(DISTINCT (url, hed)) AS links, count(DISTINCT url) AS urls,
               count(DISTINCT host) AS hosts
        FROM (SELECT *, unnest([strftime(page_dt, '%Y-%m'), year_half, 'ALL']) AS period FROM clean_links)
        GROUP BY period"""
    expected = {
        row["period"]: (
            row["n"],
            *(approx_count(row[column]) for column in ("links", "urls", "hosts")),
        )
        for row in run_sql_with_shared_relations(folder, exact_sql)
    }
    assert {
        row.period: row[1:]
        for row in studies.approx_distinct_links(spark, folder).collect()
    } == expected


def test_frequent_links(spark, folder):
    links = run_sql_with_shared_relations(
        folder, "SELECT url, hed, appearances FROM counted_links"
    )
    total = sum(row["appearances"] for row in links)
    expected = [
        (*row.values(), total) for row in links if row["appearances"] * 1000 >= total
    ]
    assert sorted(studies.approx_frequent_links(spark, folder).collect()) == sorted(
        expected
    )


def test_lifetime_quantiles(spark, folder):
    exact_sql = """
        SELECT half, best, list(lifetime) AS lifetimes
        FROM (SELECT arg_min(year_half, page_dt) AS half, date_sub('second', min(page_dt), max(page_dt)) AS lifetime,
                     if(bool_or(is_splash), 'splash', max(role)) AS best
              FROM clean_links GROUP BY url)
        GROUP BY half, best"""
    groups = {
        (row["half"], row["best"]): row["lifetimes"]
        for row in run_sql_with_shared_relations(folder, exact_sql)
    }
    actual = studies.approx_lifetime_quantiles(spark, folder).collect()
    assert {(row.year_half, row.best_role): row.n_urls for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row, percentile in itertools.product(actual, (50, 90, 99)):
        lifetimes, estimate = (
            groups[row.year_half, row.best_role],
            row[f"p{percentile}"],
        )
        assert estimate in lifetimes
        assert (
            sum(lifetime <= estimate for lifetime in lifetimes)
            >= (percentile / 100 - 0.002) * row.n_urls - 1
        )
        assert (
            sum(lifetime < estimate for lifetime in lifetimes)
            <= (percentile / 100 + 0.002) * row.n_urls + 1
        )


def test_host_overlap(spark, folder):
    exact_sql = "SELECT half, year_half, list(DISTINCT host) AS hosts FROM clean_links WHERE host <> 'BAD URL' GROUP BY ALL"
    half_years = sorted(
        (row["half"], row["year_half"], set(row["hosts"]))
        for row in run_sql_with_shared_relations(folder, exact_sql)
    )
    expected = {
        (name_a, name_b): (
            index_b - index_a,
            approx_count(len(a | b)),
            pytest.approx(len(a & b) / len(a | b), abs=0.02),
        )
        for (index_a, name_a, a), (index_b, name_b, b) in itertools.combinations(
            half_years, 2
        )
    }
    assert {
        row[:2]: row[2:] for row in studies.approx_host_overlap(spark, folder).collect()
    } == expected
