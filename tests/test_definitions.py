"""Tests that every query with a SQL definition returns the same rows as that SQL."""

import pytest

from ledeline.queries import get_named_queries
from ledeline.queries.definitions import list_defined_queries, load_query_sql
from tests.support import assert_same_rows, run_sql

QUERIES = get_named_queries()

# These queries report on a fixed set of keys, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "update_rhythm": 168,
    "link_type_agreement": 4,
    "harvest_coverage": 5888,
}


@pytest.mark.parametrize("name", list_defined_queries())
def test_query_matches_sql_definition(spark, tables, name):
    assert_same_rows(
        QUERIES[name](spark, tables), run_sql(tables, load_query_sql(name))
    )


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if not query.__module__.endswith("steps")],
)
def test_query_handles_empty_tables(spark, empty_tables, name):
    assert len(
        QUERIES[name](spark, empty_tables).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
