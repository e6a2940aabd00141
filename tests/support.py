"""Helpers for building inputs and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ledeline.queries.definitions import with_shared_relations
from ledeline.sources.schemas import TABLE_SCHEMAS

parse_datetime = datetime.fromisoformat


def make_link_row(
    page_dt: str | datetime,
    pos: int,
    url: str | None,
    hed: str | None = "",
    role: str = "body",
) -> tuple:
    """Build a ``raw_links`` row."""
    return (
        parse_datetime(page_dt) if isinstance(page_dt, str) else page_dt,
        pos,
        url,
        hed,
        role in ("top", "both"),
        role
        in (
            "splash",
            "both",
        ),
    )


def make_arrow_table(table_name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table with the schema of the named input table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to ``folder`` as Parquet and return its path. Omitted tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def read_table_rows(folder: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts, without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict(recursive=True) for row in df.collect()]


def run_sql(folder: str, sql: str) -> list[dict]:
    """Run a self-contained DuckDB query against the input tables in ``folder`` and return its rows."""
    with duckdb.connect() as conn:
        for table_name in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{table_name}.parquet").create_view(table_name)
        result = conn.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_sql_with_shared_relations(folder: str, sql: str) -> list[dict]:
    """Call ``run_sql`` with the shared relations from the query definitions in scope."""
    return run_sql(folder, with_shared_relations(sql))


def _sort_key(row: dict) -> tuple:
    values = [value for _, value in sorted(row.items())]
    return [repr(v) for v in values if not isinstance(v, float)], [
        v for v in values if isinstance(v, float)
    ]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-10)
    return a == b


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_rows, expected_rows = (
        sorted(collect_rows(r) if isinstance(r, DataFrame) else r, key=_sort_key)
        for r in (actual, expected)
    )
    for a, b in zip(actual_rows, expected_rows):
        assert a.keys() == b.keys() and all(
            _values_match(a[column], b[column]) for column in a
        ), f"{a} is not {b}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
