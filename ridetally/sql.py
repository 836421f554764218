"""Reference implementations of the jobs, in DuckDB SQL over the standard tables.

Each query is stored as `NAME.sql` next to its job. The jobs do not use these queries; the tests
compare the results of the two.
"""

import re
from pathlib import Path

# Queries available to others as CTEs, in dependency order: each may reference those before it.
_SHARED_QUERIES = (
    "parsed_lines",
    "labelled_messages",
    "current_readings",
    "corrected_hours",
)
_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_sql(name: str) -> str:
    """Build a job's self-contained SQL query, including the shared queries it depends on as CTEs."""
    query = _read(name)
    ctes: dict[str, str] = {}
    for cte_name in reversed(_SHARED_QUERIES):
        if any(re.search(rf"\b{cte_name}\b", sql) for sql in (query, *ctes.values())):
            ctes = {cte_name: _read(cte_name), **ctes}
    if not ctes:
        return query
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{query})"


def _read(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
