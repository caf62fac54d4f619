"""Compute keyword popularity and per-user trends between two periods from search events.

In the search log, ``category`` is the action. In the keyword map it is the genre, and it is renamed
to ``genre`` when the map is joined. A *submit* is an 'enter' event with a non-null keyword.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc, lower, trim

from viewlens.functions.text import normalize_keyword
from viewlens.functions.trend import trend_path, trending_type
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.ranking import first_per_group, leader
from viewlens.periods import SEARCH_PERIODS, Period, assign_period

ENTER = "enter"
QUIT = "quit"


def is_action(action: str) -> Column:
    """Return whether an event's action equals ``action``, including case and whitespace."""
    return col("category") == action


def is_submit() -> Column:
    """Return whether an event is a submit. An empty keyword counts; a null keyword does not."""
    return is_action(ENTER) & col("keyword").isNotNull()


def search_submits(events: DataFrame) -> DataFrame:
    """Filter events to submits, without deduplicating."""
    return events.filter(is_submit())


def filter_signed_in(events: DataFrame) -> DataFrame:
    """Keep events with a non-null ``user_id``. An empty string is treated as a valid ID."""
    return events.filter(col("user_id").isNotNull())


def lowercase_keywords(df: DataFrame) -> DataFrame:
    """Lowercase keywords using Unicode rules, preserving whitespace and accents."""
    return df.withColumn("keyword", lower("keyword"))


def normalize_keywords(df: DataFrame) -> DataFrame:
    """Normalize the case, whitespace and Unicode form of keywords."""
    return df.withColumn("keyword", normalize_keyword(col("keyword")))


def period_submits(events: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return the submits that arrived within the periods, with the period name in ``period``."""
    return assign_period(search_submits(events), "folder_date", periods)


def keyword_counts(submits: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``submits`` grouped by ``group_cols`` and keyword."""
    return submits.groupBy(*group_cols, "keyword").agg(count("*").alias("submits"))


def normalized_keyword_counts(events: DataFrame) -> DataFrame:
    """Count submits per non-empty normalized keyword, normalizing each distinct keyword once."""
    variant_counts = normalize_keywords(keyword_counts(search_submits(events)))
    totals = variant_counts.groupBy("keyword").agg(F.sum("submits").alias("submits"))
    return totals.filter(col("keyword") != "")


def popularity(events: DataFrame) -> DataFrame:
    """Count events per lowercased keyword and action. Null keywords get a count of 0."""
    by_action = lowercase_keywords(events).groupBy("keyword", "category")
    return by_action.agg(count("keyword").alias("count"))


def popularity_order() -> list[Column]:
    """Return the ranking's sort order: count descending, with deterministic tie-breakers."""
    return [desc("count"), asc_nulls_last("keyword"), asc_nulls_last("category")]


def normalize_keyword_map(keyword_map: DataFrame) -> DataFrame:
    """Normalize the map's keywords and trim its genres."""
    return normalize_keywords(keyword_map).withColumn("category", trim("category"))


def keyword_genres(keyword_map: DataFrame) -> DataFrame:
    """Deduplicate the map to one row per keyword with its minimum genre, or null if it has none.

    A unique join key prevents duplicate map rows from fanning out the joined searches.
    """
    entries = keyword_map.filter(col("keyword").isNotNull())
    return entries.groupBy("keyword").agg(F.min("category").alias("genre"))


def genre_lookup(keyword_map: DataFrame) -> DataFrame:
    """Return ``keyword_genres`` as a lookup table, broadcast if the map is small enough."""
    return broadcast_if_small(keyword_genres(keyword_map), measured=keyword_map)


def map_keywords(
    df: DataFrame, keyword_map: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``genre`` by exact keyword match. An inner join drops unmapped keywords."""
    return df.join(genre_lookup(keyword_map), "keyword", how)


def with_known_genre(df: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Add ``genre`` by exact keyword match, keeping only rows with a non-null genre."""
    return map_keywords(df, keyword_map.filter(col("category").isNotNull()))


def top_keyword_per_period(counts: DataFrame, period_col: str = "period") -> DataFrame:
    """Return each user's most submitted keyword per period, breaking ties by keyword ascending."""
    return first_per_group(
        counts, ["user_id", period_col], [desc("submits"), "keyword"]
    )


def column_suffixes(periods: Sequence[Period]) -> tuple[str, str]:
    """Return trend column suffixes: each period's start month, or 'a' and 'b' if they match."""
    before, after = (f"month{period.first.month}" for period in periods)
    return (before, after) if before != after else ("a", "b")


def compare_periods(
    counts: DataFrame, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Compare each user's top keyword and genre across two periods, and label the change.

    ``counts`` has user_id, period, keyword, genre and submits. Both top keywords are selected in one
    aggregation, avoiding a ranking and a self-join. Users missing either period are excluded.
    """
    top_keywords = counts.groupBy("user_id").agg(
        *[
            leader(
                "submits", "keyword", "genre", among=col("period") == period.name
            ).alias(side)
            for period, side in zip(periods, ("before", "after"), strict=True)
        ]
    )
    before_suffix, after_suffix = column_suffixes(periods)
    genres = col("before.genre"), col("after.genre")
    return top_keywords.dropna(subset=["user_id", "before", "after"]).select(
        "user_id",
        col("before.keyword").alias(f"most_search_{before_suffix}"),
        col("before.genre").alias(f"category_{before_suffix}"),
        col("after.keyword").alias(f"most_search_{after_suffix}"),
        col("after.genre").alias(f"category_{after_suffix}"),
        trending_type(*genres).alias("Trending_type"),
        trend_path(*genres).alias("Previous"),
    )


def user_trends(
    events: DataFrame,
    keyword_map: DataFrame,
    periods: Sequence[Period] = SEARCH_PERIODS,
    folded: bool = False,
) -> DataFrame:
    """Return each user's top mapped keyword and genre in two periods, and any change of genre.

    Keywords match exactly unless ``folded`` is set, which normalizes case, whitespace and Unicode
    form first.
    """
    submits = filter_signed_in(period_submits(events, periods)).select(
        "user_id", "period", "keyword"
    )
    if folded:
        submits = normalize_keywords(submits)
        keyword_map = normalize_keyword_map(keyword_map)
    mapped = map_keywords(submits, keyword_map)
    return compare_periods(
        keyword_counts(mapped, "user_id", "period", "genre"), periods
    )
