"""Merge late-arriving viewing records (inserts, updates and deletes) into stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    desc,
    explode,
    lit,
    struct,
    when,
)

from viewlens.operators.joins import broadcast_if_small, join_skewed
from viewlens.operators.ranking import first_per_group
from viewlens.operators.viewing import KEY_METRICS, diff_metrics, key_figures
from viewlens.sinks.tables import KeyedTable, StoredTable
from viewlens.storage.files import join_path
from viewlens.storage.workspace import materialize

_DELIVERY_TYPE = "struct<received_at: timestamp, delivery_id: bigint>"


def get_latest_deliveries(late_records: DataFrame) -> DataFrame:
    """Return the latest delivery per ``_id``, breaking ties by highest ``delivery_id``."""
    return first_per_group(
        late_records, ["_id"], [desc("received_at"), desc("delivery_id")]
    )


def _delivered_ids(deliveries: DataFrame) -> DataFrame:
    """Select the delivered ids, broadcasting small batches to avoid shuffling the log."""
    return broadcast_if_small(deliveries.select("_id"))


def replace_records(log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Replace all rows of each delivered ``_id``, or delete them if the new ``_source`` is null."""
    replacements = deliveries.filter(col("_source").isNotNull()).select(*log.columns)
    return log.join(_delivered_ids(deliveries), "_id", "left_anti").unionByName(
        replacements
    )


def viewing_log_table(spark: SparkSession, path: str) -> StoredTable:
    """Return the viewing log table, partitioned by date."""
    return StoredTable(spark, path, partition_by="Date")


def store_viewing_log(log: DataFrame, path: str) -> StoredTable:
    """Write the log partitioned by date, with ``origin`` and ``delivery`` lineage columns."""
    table = viewing_log_table(log.sparkSession, path)
    table.overwrite(
        log.select(
            "_id",
            col("file_date").alias("Date"),
            "_source",
            lit("log").alias("origin"),
            lit(None).cast(_DELIVERY_TYPE).alias("delivery"),
        )
    )
    return table


def _apply_tombstones(late_records: DataFrame, path: str) -> DataFrame:
    """Return the latest delivery per record, excluding those superseded by a stored tombstone.

    A deleted record leaves no row in the log, so tombstones are upserted into a table at ``path``.
    """
    tombstones = KeyedTable(late_records.sparkSession, path, ["_id"])
    tombstones.create_if_absent(f"_id string, withdrawn_by {_DELIVERY_TYPE}")
    deliveries = materialize(
        get_latest_deliveries(late_records)
        .withColumn("delivery", struct("received_at", "delivery_id"))
        .join(tombstones.read(), "_id", "left")
        .filter("withdrawn_by IS NULL OR withdrawn_by <= delivery")
    )
    new_deletes = deliveries.filter(
        "_source IS NULL AND withdrawn_by IS DISTINCT FROM delivery"
    )
    tombstones.merge(new_deletes.select("_id", col("delivery").alias("withdrawn_by")))
    return deliveries


def _pending_deliveries(stored_log: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the deliveries that change the log, with their current partitions in ``old_days``."""
    existing_records = (
        stored_log.join(_delivered_ids(deliveries), "_id", "left_semi")
        .groupBy("_id")
        .agg(
            collect_set("Date").alias("old_days"),
            F.max("delivery").alias("applied"),
            bool_or(col("origin") != "inserted").alias("was_logged"),
        )
    )
    return (
        deliveries.join(existing_records, "_id", "left")
        .filter("applied IS NULL OR applied < delivery")
        .filter("_source IS NOT NULL OR old_days IS NOT NULL")
        .withColumn("origin", when(col("was_logged"), "updated").otherwise("inserted"))
        .withColumnRenamed("file_date", "Date")
        .select(*stored_log.columns, "old_days")
    )


def merge_late_records(table: StoredTable, late_records: DataFrame) -> None:
    """Merge late records into the stored log, rewriting only the affected date partitions.

    Stale and already applied deliveries are skipped, so batches can be merged in any order and
    replaying a batch rewrites no partitions.
    """
    deliveries = _apply_tombstones(late_records, join_path(table.path, "withdrawals"))
    pending = materialize(_pending_deliveries(table.read(), deliveries))
    upsert_dates = pending.filter(col("_source").isNotNull()).select("Date")
    affected_dates = upsert_dates.union(pending.select(explode("old_days"))).distinct()
    if days := [row.Date for row in affected_dates.collect()]:
        table.replace_partitions(replace_records(table.read(days), pending), days)


def apply_metric_changes(table: KeyedTable, changes: DataFrame) -> None:
    """Merge the changed contracts. Idempotent, since changes hold absolute values, not deltas."""
    new_values = [col(f"new_{name}").alias(name) for name in KEY_METRICS]
    is_deleted = (col("change") == "delete").alias("is_deleted")
    table.merge(changes.select("Contract", *new_values, is_deleted))


def update_key_metrics(log: DataFrame, late_records: DataFrame, path: str) -> DataFrame:
    """Update the stored key metrics from late records and return the changes.

    The first run initializes the table from ``log`` alone. Applied deliveries are stored alongside
    the metrics, so batches can be processed incrementally and in any order. Only affected contracts
    are recomputed. An interrupted batch must be retried.
    """
    table = KeyedTable(log.sparkSession, path, ["Contract"])
    if not table.exists():
        table.overwrite(key_figures(log))
    applied = KeyedTable(log.sparkSession, join_path(path, "deliveries"), ["_id"])
    applied.create_if_absent(late_records.schema.toDDL())

    candidates = late_records.unionByName(
        applied.read(matching=late_records.select("_id"))
    )
    latest = materialize(get_latest_deliveries(candidates))
    originals = log.join(_delivered_ids(latest), "_id", "left_semi")
    contracts = originals.select("_source.Contract").union(
        candidates.select("_source.Contract")
    )
    affected = materialize(contracts.dropna().distinct())

    unchanged = applied.read().join(_delivered_ids(latest), "_id", "left_anti")
    records = replace_records(log, unchanged.unionByName(latest)).select(
        "*", "_source.Contract"
    )
    metrics = key_figures(
        join_skewed(records, affected, "Contract", "left_semi").drop("Contract")
    )
    changes = materialize(diff_metrics(table.read(matching=affected), metrics))
    apply_metric_changes(table, changes)
    applied.merge(latest)
    return changes
