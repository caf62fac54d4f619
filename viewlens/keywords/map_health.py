"""Coverage and data quality checks for the manually maintained keyword map."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lit,
    lower,
    trim,
    when,
)

from viewlens.functions.text import normalize_keyword, nfc
from viewlens.operators import search
from viewlens.operators.joins import fits_broadcast, with_grand_totals
from viewlens.operators.ranking import leader, with_running_totals
from viewlens.storage.workspace import materialize


def rank_unmapped_keywords(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Rank the lowercased keywords missing from the map by search count.

    ``cumulative_share`` is the share of unmapped searches covered by labelling down to that rank.
    """
    unmapped = (
        search.lowercase_keywords(events.filter(col("keyword").isNotNull()))
        .groupBy("keyword")
        .agg(
            count("*").alias("searches"), count_if(search.is_submit()).alias("submits")
        )
        .join(search.genre_lookup(keyword_map), "keyword", "left_anti")
    )
    order_by = [desc("searches"), "keyword"]
    ranked = with_running_totals(
        unmapped, [], order_by, rank=lit(1), covered=col("searches")
    )
    share = col("covered") / col("covered_total")
    return ranked.select(*unmapped.columns, "rank", share.alias("cumulative_share"))


def daily_coverage(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Count daily submits by the minimum normalization needed to match the map, or as unmatched."""
    keyword = col("keyword")
    forms = {
        "exact": keyword,
        "case": lower(keyword),
        "folded": normalize_keyword(keyword),
    }
    can_broadcast = fits_broadcast(keyword_map)

    counts = search.keyword_counts(search.search_submits(events), "folder_date")
    for name, form in forms.items():
        keys = keyword_map.select(
            form.alias("form"), lit(name).alias(f"by_{name}")
        ).distinct()
        lookup = broadcast(keys) if can_broadcast else keys
        counts = counts.withColumn("form", form).join(lookup, "form", "left")
    match_type = coalesce(*[f"by_{name}" for name in forms])

    def sum_submits_if(condition: Column) -> Column:
        return F.sum(when(condition, col("submits")).otherwise(0))

    return (
        counts.groupBy("folder_date")
        .agg(
            F.sum("submits").alias("submits"),
            *[
                sum_submits_if(match_type == name).alias(f"{name}_matches")
                for name in forms
            ],
            sum_submits_if(match_type.isNull()).alias("unmatched"),
        )
        .withColumn("coverage", col("exact_matches") / col("submits"))
    )


def audit_map_entries(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Return duplicate, conflicting or unlikely-to-match map keywords with their submit counts."""
    keyword = col("keyword")
    category = col("category")
    entries = keyword_map.withColumn("is_composed", keyword == nfc(keyword))
    checks = {
        "no_keyword": keyword.isNull(),
        "repeated": count("*") > 1,
        "conflict": F.min(category) != F.max(category),
        "no_category": bool_or(category.isNull()),
        "padded_category": bool_or(category != trim(category)),
        "padded_keyword": keyword != trim(keyword),
        "not_lower": keyword != lower(keyword),
        "not_nfc": ~bool_and("is_composed"),
    }
    issues = concat_ws(
        ",", *[when(condition, name) for name, condition in checks.items()]
    )
    flagged_entries = (
        entries.groupBy("keyword")
        .agg(issues.alias("issues"), count("*").alias("entries"))
        .filter(col("issues") != "")
    )
    submits = search.keyword_counts(
        search.map_keywords(search.search_submits(events), keyword_map)
    )
    return flagged_entries.join(submits, "keyword", "left").fillna(0, ["submits"])


def _audience_genre_shares(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """For each title, compute the ``liked`` genre distribution of its users' other searched titles.

    Each user has one vote, split across their other titles, so heavy users cannot dominate. Titles
    are joined to per-user genre counts, which avoids a self-join on each user's titles.
    """
    submits = search.with_known_genre(
        search.filter_signed_in(search.search_submits(events)), keyword_map
    )
    user_titles = submits.select("user_id", "keyword", "genre").distinct()
    user_genre_counts = (
        user_titles.groupBy("user_id", col("genre").alias("liked"))
        .count()
        .withColumn(
            "other_titles", F.sum("count").over(Window.partitionBy("user_id")) - 1
        )
        .filter("other_titles > 0")
    )
    self_count = (col("liked") == col("genre")).cast("int")
    return (
        user_titles.join(user_genre_counts, "user_id")
        .groupBy("keyword", "genre", "liked")
        .agg(
            F.sum((col("count") - self_count) / col("other_titles")).alias("votes"),
            count("*").alias("voters"),
        )
    )


def _canonicalize_genres(keyword_map: DataFrame) -> DataFrame:
    """Map each keyword to the lexicographically smallest trimmed case variant of its genre."""
    entries = search.keyword_genres(keyword_map).withColumn(
        "plain", lower(trim("genre"))
    )
    canonical_genres = entries.groupBy("plain").agg(
        F.min(trim("genre")).alias("category")
    )
    return entries.join(canonical_genres, "plain").select("keyword", "category")


def find_genre_mismatches(
    events: DataFrame, keyword_map: DataFrame, min_users: int = 10, margin: float = 0.15
) -> DataFrame:
    """Find titles whose audience prefers a genre other than the mapped one.

    Genre affinity (``leaning``) is the genre's share of a title's votes minus its share of all
    votes. A title is flagged if its top affinity exceeds that of its mapped genre by at least
    ``margin``. Genres that differ only in case or surrounding spaces are treated as equal.
    """
    genre_votes = materialize(
        _audience_genre_shares(events, _canonicalize_genres(keyword_map))
    )
    genre_totals = genre_votes.groupBy("liked").agg(F.sum("votes").alias("votes"))
    baseline_shares = with_grand_totals(genre_totals, total=F.sum("votes")).select(
        "liked", (col("votes") / col("total")).alias("usual_share")
    )
    is_mapped_genre = col("liked") == col("genre")
    return (
        genre_votes.join(baseline_shares, "liked")
        .withColumn("users", F.max("voters").over(Window.partitionBy("keyword")))
        .filter(col("users") >= min_users)
        .withColumn("leaning", col("votes") / col("users") - col("usual_share"))
        .groupBy("keyword", "genre", "users")
        .agg(
            F.max(when(is_mapped_genre, col("leaning"))).alias("own_leaning"),
            leader("leaning", "liked")["liked"].alias("suggested_genre"),
            F.max("leaning").alias("suggested_leaning"),
        )
        .filter(col("suggested_leaning") - col("own_leaning") >= margin)
    )
