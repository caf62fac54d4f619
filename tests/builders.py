"""Helpers for building test rows, tables and files."""

import csv
import json
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewlens import schemas

SCHEMAS = schemas.ARCHIVE
_ids = count(1)


def april(day: int) -> date:
    return date(2022, 3, 31) + timedelta(days=day)


def june(day: int) -> date:
    return date(2022, 5, 31) + timedelta(days=day)


def july(day: int) -> date:
    return june(30 + day)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on 1 June 2022."""
    return datetime(2022, 6, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def payload(contract, app_name, duration, mac="box") -> dict:
    return {
        "Contract": contract,
        "Mac": mac,
        "AppName": app_name,
        "TotalDuration": duration,
    }


def view(contract, app_name, day: int, duration, mac="box", record_id=None) -> dict:
    """Build a viewing record for the given day of April 2022, with ``duration`` in seconds."""
    source = payload(contract, app_name, duration, mac)
    return {
        "_id": record_id or f"r{next(_ids)}",
        "file_date": april(day),
        "_source": source,
    }


def make_viewing_line(contract, app_name, duration) -> str:
    return json.dumps({"_source": payload(contract, app_name, duration)})


def make_event(
    user_id, keyword, day=date(2022, 6, 1), action="enter", time=None, event_id=None
) -> dict:
    return {
        "event_id": next(_ids) if event_id is None else event_id,
        "folder_date": day,
        "event_time": time,
        "user_id": user_id,
        "keyword": keyword,
        "category": action,
    }


def entries(*pairs) -> list[dict]:
    """Build keyword map rows from (keyword, genre) pairs."""
    return [{"keyword": keyword, "category": genre} for keyword, genre in pairs]


def make_csv_line_records(file_name: str, *lines: str) -> list[dict]:
    return [
        {
            "line_id": next(_ids),
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, 1)
    ]


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from dicts or tuples. ``schema`` is a table name or a DDL string."""
    struct_type = SCHEMAS[schema] if schema in SCHEMAS else StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(struct_type, rows))


def write_tables(folder: Path, **rows_by_table) -> str:
    """Write all archive tables to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, rows_by_table.get(name, [])),
            folder / f"{name}.parquet",
        )
    return str(folder)


def read_tables(folder: str) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(Path(folder, f"{name}.parquet")).to_pylist()
        for name in SCHEMAS
    }


def append_search_events(folder: Path, events) -> str:
    """Append events to their daily partitions, writing one new Parquet file per day."""
    for day in {row["folder_date"] for row in events}:
        partition_dir = folder / f"{day:%Y%m%d}"
        partition_dir.mkdir(parents=True, exist_ok=True)
        rows = [row for row in events if row["folder_date"] == day]
        pq.write_table(
            make_arrow_table(schemas.SEARCH_FILE, rows),
            partition_dir / f"{next(_ids)}.parquet",
        )
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(path)


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    """Read the rows of each CSV file in ``folder`` without Spark, in file name order."""
    contents = []
    for path in sorted(folder.glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            contents.append(list(csv.reader(file)))
    return contents


def row_multiset(rows) -> Counter:
    """Convert a DataFrame or list to a multiset of row tuples for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
