"""Reference SQL definitions of the queries.

A query whose result can be expressed exactly in SQL has a DuckDB ``.sql`` file of the same name next to its module.
The files share the CTEs in ``definitions.sql``. The tests compare each query against its reference SQL.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def sql_file_path(query: Callable) -> Path:
    """Return the path of the reference SQL file for ``query``. The file may not exist."""
    return Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs to a statement. The result only needs views named after the lake's tables."""
    shared_ctes = Path(__file__).with_suffix(".sql").read_text(encoding="utf-8")
    return f"{shared_ctes}SELECT * FROM (\n{statement})"


def sql_for(query: Callable) -> str:
    """Return the reference SQL for ``query``, including the shared CTEs."""
    return with_shared_ctes(sql_file_path(query).read_text(encoding="utf-8"))
