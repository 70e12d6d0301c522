"""Reference SQL (DuckDB dialect) that defines each query's expected result over the landed tables.

The statements are written for clarity, not speed, and share no code with the Spark operators. A
statement can reference another by name.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def _collect_dependencies(name: str, statements: dict[str, str]) -> dict[str, str]:
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
        if (
            dependency in _SQL_FILES
            and dependency != name
            and dependency not in statements
        ):
            _collect_dependencies(dependency, statements)
    statements[name] = sql
    return statements


def build_sql(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies as CTEs."""
    statements = _collect_dependencies(name, {})
    if _SQL_FILES[name].parent.name == "downloads" and "parsed_cells" in statements:
        # Download queries run the sheet statements against the downloaded cells.
        cells_cte = {"sheet_cells": "SELECT * FROM downloaded_sheets\n"}
        statements = (
            _collect_dependencies("downloaded_sheets", {}) | cells_cte | statements
        )
    ctes = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
