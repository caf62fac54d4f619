"""Streaming detection of abandoned searches that were not followed by a submitted search.

Event time is bucketed into slots the length of the grace period. Whether a quit was recovered then
depends on only two timestamps: the user's last 'enter' in the quit's slot and their first in the
next slot. Keeping only these as state avoids joining quits to individual enter events. Quits are
partitioned by day, and each micro-batch reads only the days of the affected slots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    lit,
    sequence,
    timestamp_seconds,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from viewlens.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    time_bucket,
    utc_date,
)
from viewlens.operators.joins import join_salted
from viewlens.operators.search import ENTER, QUIT, is_action
from viewlens.sinks.tables import KeyedTable
from viewlens.storage.files import join_path
from viewlens.storage.workspace import cached
from viewlens.streaming.running import start_foreach_batch

GRACE_SECONDS = 300
QUIT_COLUMNS = ["event_id", "user_id", "event_time", "keyword"]
_SLOT_KEY = ["user_id", "slot"]
_SCHEMA = (
    "event_id long, user_id string, event_time timestamp, keyword string, slot long"
)


def _get_quits_table(spark: SparkSession, folder: str) -> KeyedTable:
    day = utc_date(timestamp_seconds(col("slot") * GRACE_SECONDS))
    return KeyedTable(
        spark, join_path(folder, "quits"), [*QUIT_COLUMNS, "slot"], period=day
    )


def unrecovered_quits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quits not yet recovered by an 'enter' event."""
    return _get_quits_table(spark, folder).read().select(*QUIT_COLUMNS)


def _get_quits_and_slot_states(events: DataFrame) -> DataFrame:
    """Union quit events with a state row per affected slot, marked by a null ``event_time``."""
    event_time = col("event_time")
    is_enter = is_action(ENTER)
    event_slot = time_bucket(event_time, GRACE_SECONDS)
    valid_df = events.dropna(subset=["user_id", "event_time"]).filter(
        is_enter | is_action(QUIT)
    )
    slots_df = (
        valid_df.withColumn(
            "slot", explode(sequence(event_slot - is_enter.cast("int"), event_slot))
        )
        .groupBy(*_SLOT_KEY)
        .agg(
            F.max(when(is_enter & (event_slot == col("slot")), event_time)).alias(
                "last_enter"
            ),
            F.min(when(is_enter & (event_slot > col("slot")), event_time)).alias(
                "next_enter"
            ),
            count_if(~is_enter).alias("quits"),
        )
    )
    quits_df = valid_df.filter(is_action(QUIT)).select(
        *QUIT_COLUMNS, event_slot.alias("slot")
    )
    return slots_df.unionByName(quits_df, allowMissingColumns=True)


def _changes(batch_df: DataFrame, table: KeyedTable) -> DataFrame:
    """Return inserts for new unrecovered quits and deletes for stored quits now recovered."""
    event_time = col("event_time")
    slots_df = batch_df.filter(event_time.isNull()).select(
        *_SLOT_KEY, "last_enter", "next_enter", "quits"
    )
    quits_df = batch_df.filter(event_time.isNotNull()).select(
        *table.key, lit(False).alias("is_stored")
    )
    stored_df = table.read(slots_df.select(*_SLOT_KEY), table.periods_of(slots_df))
    all_quits_df = quits_df.distinct().unionByName(
        stored_df.withColumn("is_stored", lit(True))
    )
    gap_micros = micros_between(event_time, col("next_enter"))
    is_recovered = (col("last_enter") >= event_time) | (
        gap_micros <= GRACE_SECONDS * MICROS_PER_SECOND
    )
    return (
        join_salted(all_quits_df, slots_df, _SLOT_KEY, "quits", QUIT_COLUMNS)
        .filter(col("is_stored") == is_recovered.eqNullSafe(True))
        .select(*table.key, col("is_stored").alias("is_deleted"))
    )


def start_unrecovered_quits(
    events: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that tracks unrecovered quits, deleting any that a late 'enter' recovers.

    Writes to ``<folder>/quits``. A quit is recovered by any 'enter' from the same user at the same
    timestamp or up to five minutes later. Redelivered events are deduplicated.
    """

    def merge_batch(batch_df: DataFrame, _batch_id: int) -> None:
        table = _get_quits_table(batch_df.sparkSession, folder)
        with cached(batch_df):
            table.merge(_changes(batch_df, table))

    _get_quits_table(events.sparkSession, folder).create_if_absent(_SCHEMA)
    return start_foreach_batch(
        _get_quits_and_slot_states(events), merge_batch, folder, interval, "quits"
    )
