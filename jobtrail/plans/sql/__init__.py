"""DuckDB SQL reference implementations of the built-in queries over the telemetry tables.

The statements favour readability over performance and share no logic with the Spark jobs, so they
serve as both a specification and a cross-check. A file's `-- uses:` line lists the views or other
queries it depends on. Timestamps are returned as timezone-naive UTC.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def names() -> list[str]:
    """Return the sorted names of the queries that have a SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _FOLDER.iterdir()
        if entry.name.endswith(".sql")
    )


def _collect_with_dependencies(name: str, sql_by_name: dict[str, str]) -> None:
    """Add the SQL for `name` and its dependencies to `sql_by_name`, dependencies first."""
    query_path = _FOLDER / f"{name}.sql"
    sql = (
        query_path if query_path.is_file() else _FOLDER / "views" / f"{name}.sql"
    ).read_text(encoding="utf-8")
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for dependency in line.split(", "):
            _collect_with_dependencies(dependency, sql_by_name)
    sql_by_name.setdefault(name, sql)


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    sql_by_name: dict[str, str] = {}
    _collect_with_dependencies(name, sql_by_name)
    ctes = ",\n".join(
        f"{view} AS MATERIALIZED (\n{sql})" for view, sql in sql_by_name.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
