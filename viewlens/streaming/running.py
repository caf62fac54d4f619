"""Helpers for configuring and starting streaming queries."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from viewlens.sinks.tables import StoredTable
from viewlens.storage.files import join_path

REMOVE_SUPERSEDED_SETTING = "spark.viewlens.streams.removeSuperseded"

# Use RocksDB because state without a watermark outgrows the heap. Changelog checkpointing saves
# only each micro-batch's changes. Explicit session settings take precedence.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_AQE_SETTING = "spark.sql.adaptive.enabled"


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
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


def start(
    spark: SparkSession, writer: DataStreamWriter, folder: str, interval: str | None
) -> StreamingQuery:
    """Start a streaming query with its checkpoint under ``folder``.

    With an ``interval`` such as "1 minute", the query polls for new files on a processing-time
    trigger. Otherwise it processes all available files in micro-batches and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    settings = {
        name: spark.conf.get(name, default) for name, default in _STATE_SETTINGS.items()
    }
    with _override_settings(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=join_path(folder, "checkpoint")
        )


def start_foreach_batch(
    stream_df: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    folder: str,
    interval: str | None,
    table_name: str | None = None,
) -> StreamingQuery:
    """Start an update-mode query that passes each micro-batch and its ID to ``batch_handler``.

    Spark disables adaptive query execution (AQE) for stateful streams. The handler runs ordinary
    batch queries, so the caller's AQE setting is restored for it to allow skew join optimization.

    If ``spark.viewlens.streams.removeSuperseded`` is true, the stream deletes its own superseded
    loads from ``<folder>/<table_name>``. Concurrent readers of an older version may then fail.
    """
    aqe_settings = {_AQE_SETTING: stream_df.sparkSession.conf.get(_AQE_SETTING)}
    cleanup_enabled = (
        stream_df.sparkSession.conf.get(REMOVE_SUPERSEDED_SETTING, "false").lower()
        == "true"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _override_settings(batch_df.sparkSession, aqe_settings):
            batch_handler(batch_df, batch_id)
        if cleanup_enabled and table_name:
            StoredTable(
                batch_df.sparkSession, join_path(folder, table_name)
            ).remove_superseded()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
    return start(stream_df.sparkSession, writer, folder, interval)
