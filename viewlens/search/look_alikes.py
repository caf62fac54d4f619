"""Find users with overlapping keyword sets by exact Jaccard similarity.

Keywords are sorted by ascending frequency, and two users are compared in the group of their rarest
shared keyword. Prefix filtering adds a user to a group only if enough of their set follows its
keyword to reach the threshold, which prunes most users of popular keywords (Xiao et al., PPJoin,
2008).

Each member row includes that suffix of its set, so ``group_partners`` can search and split groups
locally and emit only a few matches per member. The shuffle volume per user therefore depends on
their own set, not on how many other users share its keywords.

Oversized sets are too long to include in each row. Their overlaps are counted with a join,
restricted to sets that are large enough to reach the threshold.
"""

from fractions import Fraction
from math import ceil

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from viewlens.operators import search
from viewlens.operators.joins import broadcast_if_small, with_group_aggregates
from viewlens.operators.partitions import get_shuffle_partitions
from viewlens.operators.ranking import top_per_group
from viewlens.search import group_partners
from viewlens.search.group_partners import GroupSearch, is_similar
from viewlens.storage.workspace import materialize, materialize_with_cleanup

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(group_partners)

# Groups up to this size are compared pairwise.
SMALL_GROUP = 512
GIANT_SET = 1_024
# A group gets one shard per this many members, to distribute it across tasks.
_MEMBERS_PER_SHARE = 100_000
_KEYWORDS_PER_BUCKET = 2**19
_PAIR_COLUMNS = ["user_id", "similar_user_id", "sizes"]


def keyword_sets(events: DataFrame) -> DataFrame:
    """Return the distinct (user_id, keyword) pairs from lower-cased submits."""
    submits = search.lowercase_keywords(
        search.filter_signed_in(search.search_submits(events))
    )
    return submits.select("user_id", "keyword").distinct()


def _shared_keyword_postings(user_keywords: DataFrame, min_keywords: int) -> DataFrame:
    """Return postings for hashed keywords that have more than one user.

    ``holders`` is the keyword's user count, and ``size`` is the size of the user's set.
    """
    hashed = user_keywords.withColumn("keyword", xxhash64("keyword"))
    with_frequency = with_group_aggregates(
        hashed, "keyword", "user_id", holders=(F.sum, lit(1))
    )
    with_set_size = with_frequency.withColumn(
        "size", count("*").over(Window.partitionBy("user_id"))
    )
    return with_set_size.filter((col("holders") > 1) & (col("size") >= min_keywords))


def _members(postings: DataFrame, threshold: Fraction, min_keywords: int) -> DataFrame:
    """Return a row per user and keyword passing the prefix filter, with the suffix in ``later``."""
    rarest_first = sort_array(collect_list(struct("holders", "keyword")))["keyword"]
    users = materialize(
        postings.groupBy("user_id", "size").agg(rarest_first.alias("keywords"))
    )
    max_overlap = size("keywords") - col("place")
    suffix = F.slice("keywords", col("place") + 2, max_overlap - 1).alias("later")
    return (
        users.select("*", posexplode("keywords").alias("place", "keyword"))
        .filter(
            is_similar(
                max_overlap,
                col("size") + greatest(max_overlap, lit(min_keywords)),
                threshold,
            )
        )
        .select("user_id", "size", "keyword", suffix, xxhash64("user_id").alias("lot"))
    )


def _split_large_groups(members: DataFrame) -> DataFrame:
    """Shard very large groups by the next shared keyword; each shard (``share``) is a ``group``.

    To cover pairs with no further shared keyword, every member is assigned to at least one shard,
    and the smallest set is replicated to all shards.
    """
    size_key = col("size") * 2**40 + pmod("lot", lit(2**40))
    large_groups = members.groupBy("keyword").agg(
        F.ceil(count("*") / _MEMBERS_PER_SHARE).alias("shares"),
        F.min(size_key).alias("smallest"),
    )
    large_groups = broadcast_if_small(materialize(large_groups.filter("shares > 1")))
    shard_keys = when(size("later") > 0, col("later")).otherwise(array("lot"))
    member_shards = array_distinct(
        transform(shard_keys, lambda key: pmod(key, "shares"))
    )
    is_replicated = coalesce(size_key == col("smallest"), lit(True))
    target_shards = when(is_replicated, sequence(lit(0), col("shares") - 1)).otherwise(
        member_shards
    )
    return (
        members.join(large_groups, "keyword", "left")
        .fillna(1, ["shares"])
        .withColumn("share", explode(target_shards))
        .withColumn("group", xxhash64("keyword", "share"))
        .drop("keyword", "smallest")
    )


def _pairs_in_groups(members: DataFrame, threshold: Fraction, limit: int) -> DataFrame:
    """Find similar pairs within each group.

    ``shared`` undercounts the overlap unless the group is that of the pair's rarest shared keyword.
    """
    num_partitions = get_shuffle_partitions(members.sparkSession)
    max_pairwise_size = SMALL_GROUP
    num_keywords = members.agg(F.sum(size("later") + 1)).first()[0] or 0
    num_buckets = max(num_keywords // _KEYWORDS_PER_BUCKET, 4 * num_partitions)
    id_type = dict(members.dtypes)["user_id"]

    def find_pairs(bucket: pa.Table) -> pa.Table:
        return GroupSearch(bucket, threshold, limit).partners(max_pairwise_size)

    return (
        _split_large_groups(members)
        .withColumn("bucket", pmod("group", lit(num_buckets)))
        .repartition(num_partitions, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            find_pairs,
            f"user_id {id_type}, similar_user_id {id_type}, shared long, sizes long",
        )
    )


def _pairs_with_large_sets(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return similar pairs whose larger set exceeds ``GIANT_SET``, in both directions."""
    a = postings.filter(col("size") > GIANT_SET).alias("a")
    b = postings.filter(col("size") >= ceil(GIANT_SET * threshold)).alias("b")
    size_sum = col("a.size") + col("b.size")
    symmetric_pairs = [
        struct(col(left).alias("user_id"), col(right).alias("similar_user_id"))
        for left, right in (("larger", "smaller"), ("smaller", "larger"))
    ]
    return (
        a.join(b, "keyword")
        .filter("a.size > b.size OR (a.size = b.size AND a.user_id > b.user_id)")
        .filter(is_similar(col("b.size"), size_sum, threshold))
        .groupBy("a.user_id", "b.user_id", size_sum)
        .count()
        .toDF("larger", "smaller", "sizes", "shared")
        .filter(is_similar(col("shared"), col("sizes"), threshold))
        .select(inline(array(*symmetric_pairs)), "shared", "sizes")
    )


def _verify_pairs(
    pairs: DataFrame, user_keywords: DataFrame, threshold: Fraction
) -> DataFrame:
    """Compute ``jaccard`` on the unhashed keywords and keep the pairs that meet the threshold."""
    overlap = col("count")
    return (
        pairs.join(user_keywords, "user_id")
        .join(
            user_keywords.toDF("similar_user_id", "keyword"),
            ["similar_user_id", "keyword"],
            "left_semi",
        )
        .groupBy(_PAIR_COLUMNS)
        .count()
        .filter(is_similar(overlap, col("sizes"), threshold))
        .select(
            "user_id",
            "similar_user_id",
            (overlap / (col("sizes") - overlap)).alias("jaccard"),
        )
    )


def similar_users(
    user_keywords: DataFrame,
    threshold: Fraction = Fraction(1, 5),
    min_keywords: int = 3,
    limit: int = 3,
) -> DataFrame:
    """Return up to ``limit`` similar users per matched user, with their exact ``jaccard``."""
    user_keywords = materialize(user_keywords.select("user_id", "keyword").dropna())

    def find_top_pairs() -> DataFrame:
        postings = materialize(_shared_keyword_postings(user_keywords, min_keywords))
        members = _members(
            postings.filter(col("size") <= GIANT_SET), threshold, min_keywords
        )
        pairs = _pairs_in_groups(members, threshold, limit)
        pairs = pairs.unionByName(_pairs_with_large_sets(postings, threshold))
        pairs = pairs.groupBy(_PAIR_COLUMNS).agg(
            (F.max("shared") / col("sizes")).alias("likeness")
        )
        return top_per_group(
            pairs, ["user_id"], [desc("likeness"), "similar_user_id"], limit
        )

    return _verify_pairs(
        materialize_with_cleanup(find_top_pairs), user_keywords, threshold
    )
