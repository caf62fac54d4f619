"""Streaming queries over viewing data."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    date_from_unix_date,
    floor,
    get,
    lit,
    size,
    sort_array,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from viewlens.functions.content import ACTIVENESS_THRESHOLD, CONTENT_TYPES
from viewlens.operators import viewing, viewing_lines
from viewlens.sinks.tables import KeyedTable, StoredTable
from viewlens.storage.files import join_path
from viewlens.storage.workspace import cached
from viewlens.streaming.running import start_foreach_batch

DAILY_KEY = ("Contract", "Type", "Date")
_DAILY_SCHEMA = (
    "Contract string, Type string, Date date, records long, TotalDuration long"
)
_QUARANTINE_SCHEMA = (
    "file_name string, status string, line string, lines long, batch int"
)


def get_daily_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of totals per contract, type and day written by ``start_content_ingest``."""
    return KeyedTable(spark, join_path(folder, "daily"), DAILY_KEY, period=col("Date"))


def get_quarantine_table(spark: SparkSession, folder: str) -> StoredTable:
    """Return the table of lines rejected by ``start_content_ingest``, partitioned by batch."""
    return StoredTable(
        spark, join_path(folder, "quarantine"), partition_by="batch", rebalance=False
    )


def get_profile_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table of contract profiles written by ``start_viewing_profile``."""
    return KeyedTable(spark, join_path(folder, "profile"), ["Contract"])


def _ingest_batch(lines: DataFrame, batch: int, folder: str) -> None:
    """Merge a micro-batch of raw lines into the daily table, reading only the affected dates.

    The batch ID is committed together with the totals, so a replayed batch is not double-counted.
    """
    daily_table = get_daily_table(lines.sparkSession, folder)
    if batch <= daily_table.notes().get("batch", -1):
        return
    duration = F.sum("TotalDuration").alias("TotalDuration")
    with cached(
        viewing_lines.tally_lines(lines, ["Type", "Date"], [duration])
    ) as line_counts:
        rejected = viewing_lines.rejected_lines(line_counts).withColumn(
            "batch", lit(batch)
        )
        get_quarantine_table(lines.sparkSession, folder).replace_partitions(
            rejected, [batch]
        )

        partials = viewing_lines.tallied_views(line_counts).withColumnRenamed(
            "lines", "records"
        )
        partials = partials.unionByName(
            daily_table.read(
                partials.select(*DAILY_KEY), daily_table.periods_of(partials)
            )
        )
        totals = partials.groupBy(*DAILY_KEY).agg(
            F.sum("records").alias("records"), duration
        )
        daily_table.merge(totals, {"batch": batch})


def start_content_ingest(
    lines: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that maintains record counts and viewing time per contract, type and day.

    Totals are written to ``<folder>/daily`` and invalid lines to ``<folder>/quarantine``.
    Late-arriving lines are added to their day's totals regardless of age.
    """
    get_daily_table(lines.sparkSession, folder).create_if_absent(_DAILY_SCHEMA)
    get_quarantine_table(lines.sparkSession, folder).create_if_absent(
        _QUARANTINE_SCHEMA
    )
    return start_foreach_batch(
        lines, partial(_ingest_batch, folder=folder), folder, interval, "daily"
    )


def build_running_profiles(log: DataFrame) -> DataFrame:
    """Build contract profiles, including ``high_since``, in a single aggregation.

    State per contract is bounded by the number of days in the log. Each (type, day) pair is encoded
    as one integer that sorts by day.
    """
    num_types = len(CONTENT_TYPES)
    type_index = array_position(lit(list(CONTENT_TYPES)), col("Type")).cast("int") - 1
    encoded_pairs = collect_set(unix_date("Date") * num_types + type_index)
    threshold_pair = get(sort_array(encoded_pairs), ACTIVENESS_THRESHOLD)
    metrics = (
        viewing.extract_views(log)
        .groupBy("Contract")
        .agg(
            *viewing.seconds_per_type(),
            size(encoded_pairs).cast("long").alias("Log_count"),
            date_from_unix_date(floor(threshold_pair / num_types).cast("int")).alias(
                "high_since"
            ),
        )
    )
    profiles = viewing.label_profile(metrics)
    return profiles.select(*profiles.drop("high_since").columns, "high_since")


def start_viewing_profile(
    log: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts contract profiles into ``<folder>/profile``.

    ``high_since`` is the date the contract became highly active, which is that of its fifth
    (type, day) pair. Late-arriving views can move it earlier. Each micro-batch emits complete
    profiles for the updated contracts, so replays are idempotent.
    """

    def upsert(updated_profiles: DataFrame, _batch_id: int) -> None:
        get_profile_table(updated_profiles.sparkSession, folder).merge(updated_profiles)

    profiles = build_running_profiles(log)
    get_profile_table(log.sparkSession, folder).create_if_absent(
        profiles.schema.toDDL()
    )
    return start_foreach_batch(profiles, upsert, folder, interval, "profile")
