"""Reference SQL queries for validating job output on small datasets.

Each package keeps its queries in a ``sql`` folder, one file per result. They run on DuckDB against
views named after the tables of a data folder, and favor clarity over scalability. A
``-- uses: a, b`` line exposes ``a.sql`` and ``b.sql`` to the query as CTEs with those names.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def list_query_names() -> list[str]:
    """Return the sorted names of the reference queries."""
    return sorted(_SQL_FILES)


def statement(name: str) -> str:
    """Return the self-contained SQL statement for the named query."""
    return read_sql_with_dependencies(_SQL_FILES[name])


def read_sql_with_dependencies(path: Path) -> str:
    """Read a SQL file and prepend its transitive dependencies as CTEs."""
    dependencies: dict[str, str] = {}

    def read_query(file: Path) -> str:
        sql = file.read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(sql):
            for name in line.split(", "):
                dependencies.setdefault(name, read_query(_SQL_FILES[name]))
        return sql

    body = read_query(path)
    if not dependencies:
        return body
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{body})"
