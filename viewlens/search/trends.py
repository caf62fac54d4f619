"""Period-over-period trends in user searches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from viewlens.functions.times import month_start
from viewlens.operators import search
from viewlens.operators.joins import with_grand_totals
from viewlens.operators.ranking import top_per_group
from viewlens.periods import Period, assign_period

# Funnel stages leading to inclusion in the trend table, from first to last.
FUNNEL_STATES = ("absent", "no_submit", "unmapped", "mapped")
# This z-score threshold gives a false positive rate of about 1 in 370 genres.
SIGNIFICANT_Z = 3


def monthly_submits(events: DataFrame) -> DataFrame:
    """Return submits from signed-in users, with the calendar ``month`` of their folder date."""
    submits = search.filter_signed_in(search.search_submits(events))
    return submits.withColumn("month", month_start("folder_date"))


def monthly_top_keywords(
    events: DataFrame, keyword_map: DataFrame, limit: int = 3
) -> DataFrame:
    """Return each user's most submitted lower-cased keywords per month, with a genre if mapped."""
    group_keys = ["user_id", "month"]
    counts = search.keyword_counts(
        search.lowercase_keywords(monthly_submits(events)), *group_keys
    )
    totals = counts.groupBy(*group_keys).agg(F.sum("submits").alias("all_submits"))
    top_keywords = top_per_group(
        counts, group_keys, [desc("submits"), "keyword"], limit
    )
    share = col("submits") / col("all_submits")
    return search.map_keywords(
        top_keywords.join(totals, group_keys), keyword_map, "left"
    ).select(*group_keys, "rank", "keyword", "submits", share.alias("share"), "genre")


def genre_transitions(trends: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count users per (earlier, later) genre pair, with their share of each genre's users."""
    genre_columns = [f"category_{suffix}" for suffix in search.column_suffixes(periods)]
    transitions = trends.groupBy(*genre_columns).agg(count("*").alias("users"))
    for period, genre_column in zip(periods, genre_columns):
        genre_total = F.sum("users").over(Window.partitionBy(genre_column))
        transitions = transitions.withColumn(
            f"share_of_{period.name.lower()}", col("users") / genre_total
        )
    return transitions


def genre_net_moves(trends: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Count users retained, gained and lost per top genre, and flag significant net changes.

    Under the null hypothesis, a user who switches is equally likely to join or leave a genre.
    ``z_score`` tests the net change against that hypothesis (McNemar's test).
    """
    before, after = (
        col(f"category_{suffix}") for suffix in search.column_suffixes(periods)
    )
    genre = col("genre")
    gained = col("gained")
    lost = col("lost")
    return (
        trends.filter(before.isNotNull() & after.isNotNull())
        .withColumn("genre", explode(array_distinct(array(before, after))))
        .groupBy("genre")
        .agg(
            count_if(before == after).alias("kept"),
            count_if(before != genre).alias("gained"),
            count_if(after != genre).alias("lost"),
        )
        .withColumn("z_score", try_divide(gained - lost, sqrt(gained + lost)))
        .withColumn("significant", F.abs(zeroifnull("z_score")) >= SIGNIFICANT_Z)
    )


def build_user_funnel(
    events: DataFrame, keyword_map: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Count users by the furthest stage in ``FUNNEL_STATES`` they reached in each period."""
    mapped_keywords = search.genre_lookup(keyword_map).select(
        "keyword", lit(True).alias("is_mapped")
    )
    period_events = assign_period(
        search.filter_signed_in(events), "folder_date", periods
    )
    state_index = (
        when(~search.is_submit().eqNullSafe(True), FUNNEL_STATES.index("no_submit"))
        .when(col("is_mapped"), FUNNEL_STATES.index("mapped"))
        .otherwise(FUNNEL_STATES.index("unmapped"))
    )
    state_columns = {
        f"state_{period.name.lower()}": get(
            lit(list(FUNNEL_STATES)),
            F.max(when(col("period") == period.name, state_index).otherwise(0)),
        )
        for period in periods
    }
    funnel = (
        period_events.join(mapped_keywords, "keyword", "left")
        .groupBy("user_id")
        .agg(*[state.alias(name) for name, state in state_columns.items()])
        .groupBy(*state_columns)
        .agg(count("*").alias("users"))
    )
    return with_grand_totals(funnel, everyone=F.sum("users")).select(
        *funnel.columns, (col("users") / col("everyone")).alias("share")
    )
