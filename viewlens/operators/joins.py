"""Join helpers that handle skewed keys and lookup tables too large to broadcast."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.storage.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 2**20
ROWS_PER_SHARE = 100_000
_BYTES_PER_FIELD = 32
_MAX_SALTED_KEYS = 100_000

# An aggregate function, such as ``F.sum`` or ``F.min``, that can merge its own partial results.
Combiner = Callable[[Column | str], Column]


def fits_broadcast(df: DataFrame) -> bool:
    """Scan a flat-schema DataFrame to estimate whether it is small enough to broadcast."""
    string_sizes = [
        zeroifnull(octet_length(name)) for name, dtype in df.dtypes if dtype == "string"
    ]
    row_bytes = reduce(
        add, string_sizes, lit(_BYTES_PER_FIELD * len(df.columns)).cast("long")
    )
    return (df.agg(F.sum(row_bytes)).collect()[0][0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(
    lookup: DataFrame, measured: DataFrame | None = None
) -> DataFrame:
    """Add a broadcast hint to a lookup if it is small. A larger one falls back to a shuffle join.

    If the lookup is reduced from a DataFrame that is cheaper to measure, pass that as ``measured``.
    """
    is_small = fits_broadcast(lookup if measured is None else measured)
    return broadcast(lookup) if is_small else lookup


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns."""
    renamed = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(right_key)) for key, right_key in renamed.items()
    ]
    return left.join(right.withColumnsRenamed(renamed), conditions, how).drop(
        *renamed.values()
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    count_col: str,
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted join against a lookup whose ``count_col`` estimates the rows per join key.

    A hot key's rows are hashed into salt buckets by ``salt_cols``, and its lookup row is replicated
    for each bucket. Only the bucket counts of the 100,000 hottest keys are broadcast. Any other key
    holds less than 1/100,000 of the rows and uses a single bucket.
    """
    num_buckets = _shares(lookup, count_col)
    salted = _add_salt(df, _find_hot_keys(lookup, keys, count_col), keys, salt_cols)
    return salted.join(
        _replicate_lookup(lookup, num_buckets), [*keys, "_share"], how
    ).drop("_share")


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join a DataFrame that may be skewed on any key, including null, to a flat lookup of any size.

    A small lookup is broadcast. Otherwise rows are counted per key, and hot keys are salted as in
    ``join_salted``. Both sides may be read twice.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    hot_keys = materialize(_find_hot_keys(df.groupBy(key).count(), [key], "count"))
    num_buckets = coalesce("_shares", lit(1))
    replicated = _replicate_lookup(
        lookup.join(broadcast(hot_keys), key, "left"), num_buckets
    ).drop("_shares")
    salted = _add_salt(df, hot_keys, [key], df.columns)
    return salted.join(replicated, [key, "_share"], how).drop("_share")


def _shares(df: DataFrame, count_col: str) -> Column:
    num_buckets = greatest(ceil(col(count_col) / ROWS_PER_SHARE), lit(1))
    return least(num_buckets, lit(get_shuffle_partitions(df.sparkSession)))


def _find_hot_keys(
    key_counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    hot_keys = key_counts.filter(col(count_col) > ROWS_PER_SHARE).orderBy(
        desc(count_col), *keys
    )
    return hot_keys.limit(_MAX_SALTED_KEYS).select(
        *keys, _shares(key_counts, count_col).alias("_shares")
    )


def _add_salt(
    df: DataFrame, hot_keys: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Add the salt column ``_share``. Null keys never match, so they can take any salt value."""
    row_hash = xxhash64(*salt_cols)
    salt = when(isnull(keys[0]), row_hash).otherwise(
        pmod(row_hash, coalesce("_shares", lit(1)))
    )
    joined = df.join(broadcast(hot_keys), list(keys), "left")
    return joined.withColumn("_share", salt).drop("_shares")


def _replicate_lookup(lookup: DataFrame, num_buckets: Column) -> DataFrame:
    return lookup.withColumn("_share", explode(sequence(lit(0), num_buckets - 1)))


def with_grand_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to each row using a scalar subquery."""
    totals_struct = struct(*[total.alias(name) for name, total in totals.items()])
    with_totals = df.withColumn("_totals", df.agg(totals_struct).scalar())
    return with_totals.select(*df.columns, "_totals.*")


def with_group_aggregates(
    df: DataFrame,
    group_col: str,
    salt_col: str,
    **aggregates: tuple[Combiner, Column | str],
) -> DataFrame:
    """Add per-group aggregates to each row using skew-safe two-stage aggregation.

    A window, or a join on the group key alone, would send a very large group through one task.
    Instead, each group is salted by ``salt_col`` into as many buckets as there are shuffle
    partitions. Only the partial aggregates are merged, and each bucket is joined back separately.
    """
    num_buckets = get_shuffle_partitions(df.sparkSession)
    salted = df.withColumn("_share", pmod(xxhash64(salt_col), lit(num_buckets)))
    partial_aggs = salted.groupBy(group_col, "_share").agg(
        *[combine(value).alias(name) for name, (combine, value) in aggregates.items()]
    )
    group_window = Window.partitionBy(group_col)
    final_aggs = partial_aggs.withColumns(
        {
            name: combine(name).over(group_window)
            for name, (combine, _) in aggregates.items()
        }
    )
    return salted.join(final_aggs, [group_col, "_share"]).drop("_share")
