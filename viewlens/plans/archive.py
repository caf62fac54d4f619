"""Ingest the daily source files into the archive that all reports read.

Both logs are partitioned by day, so reports can prune partitions and a redelivered day overwrites
only its own partition.
"""

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct, when, zeroifnull

from viewlens import schemas
from viewlens.operators.search import is_submit
from viewlens.operators.viewing_lines import is_ok, parse_viewing_lines
from viewlens.periods import Period
from viewlens.sinks.tables import StoredTable
from viewlens.sources import daily, tables
from viewlens.sources.csv_files import read_keyword_map
from viewlens.storage.files import join_path, exists
from viewlens.storage.workspace import (
    create_local_dataframe,
    materialize,
    drop_scratch_tables,
)

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "rejected_lines"
MISNAMED_TABLE = "misnamed_files"
# Partition column of each date-partitioned table.
PARTITION_COLUMNS = {
    "content_log": "file_date",
    "content_late": "file_date",
    "search_log": "folder_date",
    QUARANTINE_TABLE: "Date",
}


def archived_table(spark: SparkSession, archive_path: str, name: str) -> StoredTable:
    """Return a writable handle to an archive table."""
    return StoredTable(
        spark, join_path(archive_path, name), partition_by=PARTITION_COLUMNS.get(name)
    )


def import_tables(
    spark: SparkSession,
    folder: str,
    archive_path: str,
    names: Iterable[str] = tuple(schemas.ARCHIVE),
) -> None:
    """Overwrite each named archive table with ``<folder>/<table>.parquet``, if that exists."""
    for name in names:
        if exists(spark, join_path(folder, f"{name}.parquet")):
            archived_table(spark, archive_path, name).overwrite(
                tables.read(spark, folder, name)
            )


def archive_deliveries(
    spark: SparkSession,
    viewing_folder: str,
    search_folder: str,
    archive_path: str,
    viewing_periods: Sequence[Period] | None = None,
    search_periods: Sequence[Period] | None = None,
    map_file: str | None = None,
) -> DataFrame:
    """Archive the source data for the periods (default: all days) and return its control totals.

    Days with no delivery keep their existing partitions. Invalid lines are written unchanged to
    ``rejected_lines``, and ``misnamed_files`` lists the inputs whose names are not valid dates.
    If ``map_file`` is given, the archive's keyword map is also overwritten.
    """
    viewing_days = daily.delivered_days(
        spark, viewing_folder, daily.VIEWING_SUFFIX, viewing_periods
    )
    search_days = daily.delivered_days(spark, search_folder, "", search_periods)
    if map_file:
        keyword_map = read_keyword_map(spark, map_file)
        archived_table(spark, archive_path, "keyword_category").overwrite(keyword_map)
    _report_misnamed(spark, viewing_folder, search_folder, archive_path)

    lines = daily.read_viewing_lines(spark, viewing_folder, _as_periods(viewing_days))
    _archive_lines(lines, viewing_days, archive_path)
    events = daily.read_search_log(spark, search_folder, _as_periods(search_days))
    archived_table(spark, archive_path, "search_log").replace_partitions(
        events, search_days
    )
    return compute_control_totals(spark, archive_path, viewing_days, search_days)


def compute_control_totals(
    spark: SparkSession,
    archive_path: str,
    viewing_days: Sequence[date],
    search_days: Sequence[date],
) -> DataFrame:
    """Compute archive totals per ``source`` and day, for reconciliation with upstream totals.

    ``records`` and ``rejected`` are row counts, including duplicates. ``ids``, ``customers``,
    ``devices`` and ``subjects`` (apps or keywords) are distinct counts. ``seconds`` and ``submits``
    are sums.
    """
    distinct_cols = ("ids", "customers", "devices", "subjects")
    records = tables.content_log(spark, archive_path).select(
        "file_date", "_id", "_source.*"
    )
    records = records.toDF("Date", *distinct_cols, "seconds").withColumn(
        "records", lit(1)
    )
    rejected = archived_table(spark, archive_path, QUARANTINE_TABLE).read(viewing_days)
    viewing = daily.union_days(
        records, rejected.select("Date", lit(1).alias("rejected"))
    )

    search_cols = ("event_id", "user_id", "client.platform", "keyword")
    events = tables.search_log(spark, archive_path)
    events = events.select("folder_date", *search_cols, is_submit().cast("int"), lit(1))
    searches = events.toDF("Date", *distinct_cols, "submits", "records")

    def aggregate_daily(source: str, df: DataFrame, days: Sequence[date]) -> DataFrame:
        def sum_or_zero(name: str) -> Column:
            return zeroifnull(F.sum(name if name in df.columns else lit(0))).alias(name)

        filtered = df.filter(col("Date").isin(*days))
        return filtered.groupBy(lit(source).alias("source"), "Date").agg(
            *map(sum_or_zero, ("records", "rejected")),
            *[count_distinct(name).alias(name) for name in distinct_cols],
            *map(sum_or_zero, ("seconds", "submits")),
        )

    return aggregate_daily("viewing", viewing, viewing_days).union(
        aggregate_daily("search", searches, search_days)
    )


def _as_periods(days: Sequence[date]) -> list[Period]:
    return [Period(day.isoformat(), day, day) for day in days]


def _archive_lines(lines: DataFrame, days: Sequence[date], archive_path: str) -> None:
    """Parse the lines once, and overwrite their partitions in quarantine and then in the log."""
    parsed = parse_viewing_lines(lines, whole_records=True)
    parsed = materialize(parsed.withColumn("line", when(~is_ok(), col("line"))))
    rejected = parsed.filter(~is_ok()).select("file_name", "line", "status", "Date")
    archived_table(
        lines.sparkSession, archive_path, QUARANTINE_TABLE
    ).replace_partitions(rejected, days)

    payload = struct(*schemas.VIEWING_PAYLOAD.names)
    records = (
        parsed.filter(is_ok())
        .select("_id", "Date", payload)
        .toDF(*schemas.CONTENT_LOG.names)
    )
    archived_table(lines.sparkSession, archive_path, "content_log").replace_partitions(
        records, days
    )
    drop_scratch_tables(parsed)


def _report_misnamed(
    spark: SparkSession, viewing_folder: str, search_folder: str, archive_path: str
) -> None:
    sources = (
        ("viewing", viewing_folder, daily.VIEWING_SUFFIX),
        ("search", search_folder, ""),
    )
    misnamed = [
        (source, name)
        for source, *args in sources
        for name in daily.misnamed(spark, *args)
    ]
    report = create_local_dataframe(spark, misnamed, "source string, name string")
    archived_table(spark, archive_path, MISNAMED_TABLE).overwrite(report)
    if misnamed:
        log.warning(
            "%d deliveries name no day; see %s",
            len(misnamed),
            join_path(archive_path, MISNAMED_TABLE),
        )
