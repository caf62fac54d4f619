"""Ingest raw source data into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from viewlens.operators.search_deliveries import deduplicate_events
from viewlens.operators.viewing_lines import is_ok, parse_viewing_lines
from viewlens.periods import Period
from viewlens.sinks.tables import StoredTable, overwrite_table
from viewlens.sources.daily import read_search_log, union_days
from viewlens.storage.files import join_path
from viewlens.storage.workspace import materialize


def _overwrite_daily_partitions(
    df: DataFrame, path: str, period: Period | None
) -> DataFrame:
    """Overwrite the period's partitions, or the whole table if None, and read back the new rows."""
    if period is None:
        return overwrite_table(df, path, partition_by="Date")
    table = StoredTable(df.sparkSession, path, partition_by="Date")
    table.replace_partitions(df, period.days())
    return table.read(period.days())


def ingest_viewing_lines(
    lines: DataFrame, folder: str, period: Period | None = None
) -> DataFrame:
    """Write valid lines to ``records`` as typed rows and invalid lines unchanged to ``quarantine``.

    Both tables are partitioned by day. If the lines cover a given ``period``, only its partitions
    are overwritten. Returns every line as read back from the two tables, without the raw text.
    Raises ``RuntimeError`` if the stored and input row counts differ.
    """
    parsed = materialize(
        parse_viewing_lines(lines).withColumn("line", when(~is_ok(), col("line")))
    )
    valid_rows = parsed.filter(is_ok()).drop("line", "file_name")
    records = _overwrite_daily_partitions(
        valid_rows, join_path(folder, "records"), period
    )
    invalid_rows = parsed.filter(~is_ok()).select(*lines.columns, "Date", "status")
    quarantine = _overwrite_daily_partitions(
        invalid_rows, join_path(folder, "quarantine"), period
    )

    stored_rows = union_days(records, quarantine.drop("line", "file_name"))
    if (stored_count := stored_rows.count()) != (input_count := lines.count()):
        raise RuntimeError(
            f"{input_count} lines were delivered but {stored_count} were stored"
        )
    return stored_rows


def compact_search_log(
    spark: SparkSession, input_folder: str, table_path: str
) -> DataFrame:
    """Overwrite the table with all days' deduplicated events, partitioned by ``event_date``."""
    events = deduplicate_events(read_search_log(spark, input_folder))
    return overwrite_table(events, table_path, partition_by="event_date")
