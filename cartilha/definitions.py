"""Reference SQL definitions of the queries, used to validate the Spark jobs against a second engine.

Each package keeps them in its ``sql`` folder, written in DuckDB SQL over views named after the input
tables. A statement can reference another by its file name.
"""

from __future__ import annotations

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    return name in _find_sql_files()


def prepend_dependencies(statement: str) -> str:
    """Prepend the statement's transitive dependencies as CTEs."""
    sql_files, dependencies = _find_sql_files(), {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in sql_files and name not in dependencies:
                collect_dependencies(
                    body := sql_files[name].read_text(encoding="utf-8")
                )
                dependencies[name] = body

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


def load_definition(name: str) -> str:
    """Load the SQL for the named query, including its dependencies."""
    return prepend_dependencies(_find_sql_files()[name].read_text(encoding="utf-8"))
