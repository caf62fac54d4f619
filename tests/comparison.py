"""Compare query results against reference SQL, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tests.builders import SCHEMAS
from viewlens.plain_sql import with_definitions


def run_duckdb_query(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def fetch_sql_rows(statement: str, data_dir: str | Path) -> list[tuple]:
    """Run a statement with the shared SQL definitions available and return its rows as tuples."""
    table = run_duckdb_query(with_definitions(statement), data_dir)
    return list(zip(*[column.to_pylist() for column in table.columns]))


def _normalize_type(data_type: pa.DataType) -> str:
    if pa.types.is_timestamp(data_type):
        return "timestamp"
    if pa.types.is_list(data_type):
        return f"list of {_normalize_type(data_type.value_type)}"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*[column.to_pylist() for column in table.columns])
    return sorted(
        rows, key=lambda row: [(v is None, str(v)) for v in row if type(v) is not float]
    )


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    columns = [
        [(field.name, _normalize_type(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert columns[0] == columns[1], f"columns {columns[0]} should be {columns[1]}"
    for row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, row, expected_row)
        ), f"row {row} should be {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows should be {len(expected)}"
