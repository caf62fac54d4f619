"""Size-balanced sharding using fixed virtual slots and a versioned slot-to-shard map.

Records are hashed into thousands of slots, and a small map assigns each slot to a shard.
Rebalancing or changing the shard count updates the stored map: a few slots are reassigned, and all
other records stay in the same shard.
"""

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewlens.llm.batches import temp_column_name
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.sinks.tables import StoredTable
from viewlens.storage.workspace import materialize

_BUCKET_BYTES = 64 * 2**20
_UNASSIGNED = -1


@dataclass(frozen=True)
class SlotMap:
    """Slot-to-shard assignments. Records in the skewed ``spread_slots`` are salted by id."""

    version: int
    shards: int
    owners: list[int]
    spread_slots: list[int]


def load_slot_map(spark: SparkSession, path: str) -> SlotMap | None:
    """Load the slot map from the latest write to ``path``, or return None if there is none."""
    stored = StoredTable(spark, path).notes().get("slot_map")
    return SlotMap(**stored) if stored else None


def write_shards(
    documents: DataFrame,
    path: str,
    n_shards: int,
    n_slots: int = 4096,
    tolerance: float = 0.01,
) -> DataFrame:
    """Write the documents to ``path``, partitioned by shard, and return the stored table.

    Adds or replaces ``size`` (the text's UTF-8 byte length plus one), ``virtual_slot``, ``shard``,
    and ``position`` (zero-based within the shard). The files and the next version of the slot map
    are published together. An existing map keeps its slot count, and slots are reassigned only
    until all shards are within ``tolerance`` of the mean size.

    Identical texts share a slot, and therefore a shard, unless that slot exceeds the mean shard
    size, in which case its records are salted by ``doc_id`` across all slots. Null text is treated
    as empty. Texts are never split, and all rows are written, including duplicates and rows with
    a null id. Empty input writes no rows.
    """
    if not 1 <= n_shards <= n_slots:
        raise ValueError(
            "there must be at least one shard, and no more shards than slots"
        )
    spark = documents.sparkSession
    previous_map = load_slot_map(spark, path) or SlotMap(
        0, 0, [_UNASSIGNED] * n_slots, []
    )
    n_slots = len(previous_map.owners)
    text = coalesce(col("text").cast("string"), lit(""))
    key = struct(
        xxhash64(text).alias("group"),
        xxhash64(text, "doc_id").alias("record"),
        (octet_length(text).cast("long") + 1).alias("size"),
    )
    keys = materialize(documents.select(key.alias("key")).select("key.*"))

    weights = _bytes_per_slot(keys, n_slots, [])
    skewed_slots = np.flatnonzero(weights * n_shards > weights.sum()).tolist()
    if skewed_slots:
        weights = _bytes_per_slot(keys, n_slots, skewed_slots)
    owners = rebalance(np.array(previous_map.owners), weights, n_shards, tolerance)
    slot_map = SlotMap(
        previous_map.version + 1, n_shards, owners.tolist(), skewed_slots
    )

    output_cols = ["size", "virtual_slot", "shard", "position"]
    payload_col = temp_column_name()
    records = documents.drop(*output_cols).select(
        key.alias("key"), struct("*").alias(payload_col)
    )
    sharded = _with_positions(
        records.select("key.*", payload_col), keys, slot_map, weights
    )
    table = StoredTable(spark, path, partition_by="shard", rebalance=False)
    table.overwrite(
        sharded.select(f"{payload_col}.*", *output_cols), {"slot_map": asdict(slot_map)}
    )
    return table.read()


def rebalance(
    owners: np.ndarray, weights: np.ndarray, n_shards: int, tolerance: float
) -> np.ndarray:
    """Return updated slot assignments that balance the load across shards.

    Slots without a valid owner are assigned to the least loaded shard, largest first. Slots then
    move from overloaded shards to the least loaded one until all loads are within ``tolerance``
    or no such move improves the balance.
    """
    owners = np.where(owners < n_shards, owners, _UNASSIGNED)
    is_assigned = owners != _UNASSIGNED
    loads = np.bincount(owners[is_assigned], weights[is_assigned], n_shards)
    for slot in sorted(np.flatnonzero(~is_assigned), key=lambda slot: -weights[slot]):
        owners[slot] = loads.argmin() if weights[slot] else slot % n_shards
        loads[owners[slot]] += weights[slot]

    mean = loads.mean()
    while np.abs(loads - mean).max() > tolerance * mean:
        target = loads.argmin()
        movable = (
            (weights > 0)
            & (weights < loads[owners] - loads[target])
            & (loads[owners] > mean)
        )
        if not movable.any():
            break
        source = owners[np.where(movable, loads[owners], -1).argmax()]
        ideal_size = min(loads[source] - mean, mean - loads[target])
        slot = np.where(
            movable & (owners == source), np.abs(weights - ideal_size), np.inf
        ).argmin()
        loads[[source, target]] += -weights[slot], weights[slot]
        owners[slot] = target
    return owners


def _slot_expr(n_slots: int, skewed_slots: list[int]) -> Column:
    text_slot = pmod("group", lit(n_slots))
    salted_slot = pmod("record", lit(n_slots))
    return (
        when(text_slot.isin(skewed_slots), salted_slot).otherwise(text_slot).cast("int")
    )


def _bytes_per_slot(
    keys: DataFrame, n_slots: int, skewed_slots: list[int]
) -> np.ndarray:
    weights = np.zeros(n_slots, np.int64)
    for slot, size in (
        keys.groupBy(_slot_expr(n_slots, skewed_slots)).agg(F.sum("size")).collect()
    ):
        weights[slot] = size
    return weights


def _lookup_by_slot(values: list[int]) -> Column:
    """Index ``values`` by the row's slot, passing them as one string to avoid many literals."""
    return split(lit(",".join(map(str, values))), ",").cast("array<int>")[
        col("virtual_slot")
    ]


def _with_positions(
    records: DataFrame, keys: DataFrame, slot_map: SlotMap, weights: np.ndarray
) -> DataFrame:
    """Number the records in each shard and repartition so each task writes a contiguous range.

    Each slot is split into size-bounded buckets (the ``lane`` column). The shard-wide running sum
    uses only bucket totals; the records are shuffled once and sorted within their bucket.
    """
    bucket_bytes = np.clip(2 * weights.mean(), 2**16, _BUCKET_BYTES)
    buckets_per_slot = (weights // bucket_bytes + 1).astype(int).tolist()
    bucket_keys = ["virtual_slot", "lane"]

    def assign_buckets(df: DataFrame) -> DataFrame:
        slotted = df.withColumn(
            "virtual_slot", _slot_expr(len(weights), slot_map.spread_slots)
        )
        return slotted.withColumn(
            "lane", pmod(xxhash64("record"), _lookup_by_slot(buckets_per_slot))
        )

    agg_exprs = count("*").alias("records"), F.sum("size").alias("bytes")
    totals = assign_buckets(keys).groupBy(*bucket_keys).agg(*agg_exprs)
    shard_window = Window.partitionBy("shard")
    preceding_window = shard_window.orderBy(*bucket_keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    tasks_per_shard = -(-get_shuffle_partitions(keys.sparkSession) // slot_map.shards)
    byte_fraction = zeroifnull(F.sum("bytes").over(preceding_window)) / F.sum(
        "bytes"
    ).over(shard_window)
    buckets = totals.withColumn("shard", _lookup_by_slot(slot_map.owners)).select(
        *bucket_keys,
        "shard",
        zeroifnull(F.sum("records").over(preceding_window)).alias("first_position"),
        ((col("shard") + byte_fraction) * tasks_per_shard).cast("int").alias("task"),
    )

    bucket_window = Window.partitionBy("shard", "task", *bucket_keys).orderBy(
        "group", "record"
    )
    return (
        assign_buckets(records)
        .join(broadcast_if_small(materialize(buckets)), bucket_keys)
        .repartitionById(tasks_per_shard * slot_map.shards, "task")
        .withColumn(
            "position", col("first_position") + row_number().over(bucket_window) - 1
        )
    )
