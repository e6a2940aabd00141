"""Reference DuckDB SQL that the tests compare query results against. It is not optimised for scale.

``sql/NAME.sql`` defines the query NAME over views named after the input tables. It may also reference the relations
in ``sql/shared`` by file name.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_defined_queries() -> list[str]:
    """Return the names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def _resolve_shared_relations(sql: str) -> dict[str, str]:
    """Recursively resolve the shared relations referenced by ``sql`` and return them in dependency order."""
    dependencies: dict[str, str] = {}
    for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
        path = _SQL_DIR / "shared" / f"{name}.sql"
        if path.exists():
            cte_sql = path.read_text(encoding="utf-8")
            dependencies |= _resolve_shared_relations(cte_sql) | {name: cte_sql}
    return dependencies


def with_shared_relations(sql: str) -> str:
    """Make a statement self-contained by prepending the shared relations it references as CTEs."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _resolve_shared_relations(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql}\n)" if ctes else sql


def load_query_sql(name: str) -> str:
    """Load a query's SQL definition, including the shared relations it depends on."""
    return with_shared_relations((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
