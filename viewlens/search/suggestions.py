"""Build search suggestion tables: autocomplete, did-you-mean and related titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_distinct,
    desc,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from viewlens.functions.times import MICROS_PER_SECOND
from viewlens.operators import search
from viewlens.operators.joins import (
    broadcast_if_small,
    join_skewed,
    with_group_aggregates,
)
from viewlens.operators.ranking import top_per_group
from viewlens.operators.search_order import keyword_moves
from viewlens.storage.workspace import materialize

PREFIX_LENGTHS = range(2, 11)
TITLES_PER_TILE = 2_048


def completions(events: DataFrame, limit: int = 5, min_users: int = 3) -> DataFrame:
    """Return the top normalized keywords for each prefix, ranked by distinct users."""
    candidates = (
        search.normalize_keywords(
            search.filter_signed_in(search.search_submits(events))
        )
        .groupBy("keyword")
        .agg(count_distinct("user_id").alias("users"))
        .filter(col("users") >= min_users)
    )
    prefix_candidates = (
        candidates.withColumn("typed", explode(lit(list(PREFIX_LENGTHS))))
        .filter(col("typed") <= length("keyword"))
        .withColumn("prefix", left("keyword", "typed"))
    )
    top_keywords = top_per_group(
        prefix_candidates, ["prefix"], [desc("users"), "keyword"], limit
    )
    return top_keywords.select("prefix", "rank", "keyword", "users")


def reformulations(events: DataFrame, min_users: int = 2) -> DataFrame:
    """Return the consecutive keyword pairs typed by at least ``min_users`` users."""
    pairs = materialize(
        keyword_moves(events)
        .groupBy("from_keyword", "to_keyword")
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            (avg("gap_micros") / MICROS_PER_SECOND).alias("mean_gap_seconds"),
        )
    )
    return (
        with_group_aggregates(
            pairs, "from_keyword", "to_keyword", all_moves=(F.sum, "moves")
        )
        .filter(col("users") >= min_users)
        .withColumn("share", col("moves") / col("all_moves"))
        .select(
            "from_keyword", "to_keyword", "moves", "users", "share", "mean_gap_seconds"
        )
    )


def related_titles(
    events: DataFrame,
    keyword_map: DataFrame,
    limit: int = 5,
    min_shared_users: int = 2,
    titles_per_tile: int = TITLES_PER_TILE,
) -> DataFrame:
    """Return the top related titles per mapped title, by exact Jaccard similarity of their users.

    Each of a user's titles is joined to that user's basket, and co-occurrences are aggregated
    map-side. Only pairs that actually co-occur are counted, and no row per user and title pair is
    shuffled or stored. Baskets are split into tiles to bound their length as the map grows.
    """
    mapped_submits = search.map_keywords(
        search.filter_signed_in(search.search_submits(events)), keyword_map
    )
    user_keywords = materialize(mapped_submits.select("user_id", "keyword").distinct())
    titles = user_keywords.groupBy("keyword").agg(count("*").alias("users"))
    titles = titles.filter(col("users") >= min_shared_users)
    titles = materialize(titles.withColumn("title", monotonically_increasing_id()))
    user_titles = join_skewed(user_keywords, titles, "keyword").select(
        "user_id", "title"
    )

    tile = pmod(xxhash64("title"), lit(titles.count() // titles_per_tile + 1))
    baskets = user_titles.groupBy("user_id", tile).agg(
        collect_list("title").alias("basket")
    )
    cooccurrences = (
        user_titles.join(baskets, "user_id")
        .select("title", explode("basket").alias("related_title"))
        .filter("title <> related_title")
        .groupBy("title", "related_title")
        .agg(count("*").alias("shared_users"))
        .filter(col("shared_users") >= min_shared_users)
    )
    titles = broadcast_if_small(titles)
    union_size = col("users") + col("related_users") - col("shared_users")
    scored_pairs = (
        cooccurrences.join(titles, "title")
        .join(
            titles.toDF(*[f"related_{name}" for name in titles.columns]),
            "related_title",
        )
        .withColumn("jaccard", col("shared_users") / union_size)
    )
    top_pairs = top_per_group(
        scored_pairs, ["keyword"], [desc("jaccard"), "related_keyword"], limit
    )
    return top_pairs.select(
        "keyword", "rank", "related_keyword", "shared_users", "jaccard"
    )
