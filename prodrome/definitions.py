"""Reference SQL definitions that the tests use to verify query results.

A query's definition is in ``sql/<name>.sql`` next to its module. It is written for DuckDB, reads views
named after the study tables, and may use the shared CTEs in this package's ``sql/terms.sql``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

_LEADING_WITH = re.compile(r"\AWITH\s")


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a SELECT statement, which may define CTEs of its own."""
    shared_ctes = (
        files("prodrome").joinpath("sql", "terms.sql").read_text(encoding="utf-8")
    )
    return shared_ctes + _LEADING_WITH.sub(", ", statement)


def get_sql_definition(query: Callable) -> str | None:
    """Return a query's reference SQL, or None if it has none (approximate or model-based queries)."""
    sql_path = Path(inspect.getfile(query)).with_name("sql") / f"{query.__name__}.sql"
    return (
        prepend_shared_ctes(sql_path.read_text(encoding="utf-8"))
        if sql_path.is_file()
        else None
    )
