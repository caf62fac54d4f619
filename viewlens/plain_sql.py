"""Load the reference SQL implementations of the queries.

Most queries have a ``.sql`` file of the same name next to their code. It defines the expected result
in DuckDB SQL, written for clarity rather than scale. The tests validate each query against its
reference SQL. All statements may use the shared definitions in ``definitions.sql``.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def with_definitions(statement: str) -> str:
    """Prepend the shared definitions, so the statement needs only the archived tables as views."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement}\n)"


def get_query_sql(query: Callable) -> str | None:
    """Return a query's self-contained reference SQL, or None if it has no exact SQL equivalent."""
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_definitions(path.read_text(encoding="utf-8")) if path.exists() else None
