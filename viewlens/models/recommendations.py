"""Recommend titles from a user's genre preferences and each title's popularity within its genre.

The score is the probability that a title is the user's next new one::

    P(genre | user) * P(title | genre)

Both factors are estimated from all users' searches. A user's genre counts are smoothed with a
global prior worth ``prior_weight`` titles, so a user with little history gets popular titles.

Users are not scored against the whole catalogue. A user's best unseen titles are in the top N of
the overall ranking or of one of their genres' rankings, where N is the recommendation limit plus
the titles they have seen in that ranking. Only those ranks are joined, and the result is exact.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    sequence,
    trim,
    when,
)

from viewlens.operators import search
from viewlens.operators.joins import broadcast_if_small
from viewlens.operators.ranking import top_per_group, with_running_totals
from viewlens.storage.workspace import materialize

# Upper case avoids a collision with the genre rankings, whose names are lower case.
OVERALL = "OVERALL"


def searched_titles(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Return the distinct (user_id, keyword, genre) of submits whose keyword is in the map."""
    mapped = search.map_keywords(
        search.filter_signed_in(search.search_submits(events)), keyword_map
    )
    return mapped.select("user_id", "keyword", "genre").distinct()


def _explode_rankings(history: DataFrame) -> DataFrame:
    normalized_genre = coalesce(lower(trim("genre")), lit(""))
    return history.withColumn("chart", explode(array(normalized_genre, lit(OVERALL))))


def rank_titles(history: DataFrame) -> DataFrame:
    """Rank titles by user count, within their genre and overall, in the column ``place``.

    ``genre_pull`` is a title's share of its genre's searches, and ``crowd_pull`` of all searches.
    """
    title_counts = _explode_rankings(history).groupBy("chart", "keyword").count()
    ranked = with_running_totals(
        title_counts,
        ["chart"],
        [desc("count"), "keyword"],
        place=lit(1),
        users=col("count"),
    )
    genre_share = when(col("chart") != OVERALL, col("count") / col("users_total"))
    rankings = ranked.select(
        "chart",
        "place",
        "keyword",
        genre_share.otherwise(0.0).alias("genre_pull"),
        (col("count") / max(history.count(), 1)).alias("crowd_pull"),
    )
    return broadcast_if_small(materialize(rankings))


def recommend(
    history: DataFrame, rankings: DataFrame, limit: int = 10, prior_weight: float = 4.0
) -> DataFrame:
    """Return each user's top ``limit`` titles that are not in their history."""
    candidates = (
        _explode_rankings(history)
        .groupBy("user_id", "chart")
        .agg(count("*").alias("seen"))
        .withColumn("seen_overall", F.max("seen").over(Window.partitionBy("user_id")))
        .withColumn("place", explode(sequence(lit(1), col("seen") + limit)))
        .join(rankings, ["chart", "place"])
    )
    raw_score = col("seen") * col("genre_pull") + prior_weight * col("crowd_pull")
    unseen = (
        candidates.groupBy("user_id", "keyword")
        .agg(F.max(raw_score / (col("seen_overall") + prior_weight)).alias("score"))
        .join(history, ["user_id", "keyword"], "left_anti")
    )
    top_titles = top_per_group(unseen, ["user_id"], [desc("score"), "keyword"], limit)
    return top_titles.select("user_id", "rank", "keyword", "score")


def recommend_popular(
    history: DataFrame, rankings: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the popularity baseline: each user's unseen titles with the highest user counts."""
    return recommend(history, rankings.filter(col("chart") == OVERALL), limit)


def hits(recommended: DataFrame, held_out: DataFrame) -> int:
    """Count the recommendations that the user later searched for."""
    return recommended.join(held_out, ["user_id", "keyword"], "left_semi").count()
