"""Helpers for controlling partitioning and parallelism."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

_TASK_GROUPS = 256


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition rows evenly before a step that is expensive relative to its input size.

    Spark sizes tasks by input bytes. Small rows that are about to be exploded or scored by a model
    would otherwise end up in a few long-running tasks.
    """
    # Hash the key, or Spark may reuse an earlier shuffle on it whose partitions were coalesced.
    return df.repartition(
        get_shuffle_partitions(df.sparkSession), xxhash64(*unique_key)
    )


def task_group() -> Column:
    """Map a row's partition id to one of a few hundred buckets, for two-stage aggregation.

    A low-cardinality aggregation would merge the partial results of all scan tasks in a handful of
    tasks. Adding this column to the grouping key and then aggregating again distributes that work.
    """
    return pmod(spark_partition_id(), lit(_TASK_GROUPS)).alias("task_group")
