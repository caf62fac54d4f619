"""Search reports over the archived tables in ``data_dir``.

A *submit* is an event that has a keyword and whose action is exactly 'enter'. Events are dated by
their source folder. A keyword is *mapped* if it has an exact match in the keyword map, and its
*genre* is the smallest one mapped to it. Ties between strings are broken in ascending order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import search
from viewlens.operators.viewing import extract_views
from viewlens.periods import SEARCH_PERIODS, Period
from viewlens.search import (
    baskets,
    demand,
    households,
    look_alikes,
    sessions,
    suggestions,
    trends,
)
from viewlens.sources import tables


def _load_log_and_map(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return tables.search_log(spark, data_dir), tables.keyword_map(spark, data_dir)


def keyword_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per lower-cased keyword and action, most frequent first.

    Includes both signed-in and anonymous events. ``category`` is the raw logged action, not a
    genre. Events without a keyword are listed with a count of 0.
    """
    return search.popularity(tables.search_log(spark, data_dir)).orderBy(
        *search.popularity_order()
    )


def keyword_popularity_top(
    spark: SparkSession, data_dir: str, limit: int = 30
) -> DataFrame:
    """Return the top ``limit`` rows of the popularity ranking without a full sort."""
    return keyword_popularity(spark, data_dir).limit(limit)


def monthly_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submits per user, exact keyword and calendar month.

    ``month`` is the first day of the month, so the same month in different years is not merged.
    """
    submits = trends.monthly_submits(tables.search_log(spark, data_dir))
    return search.keyword_counts(submits, "user_id", "month")


def mapped_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each user's monthly submits per mapped keyword, with its genre.

    Duplicate entries in the keyword map do not inflate the counts.
    """
    events, keyword_map = _load_log_and_map(spark, data_dir)
    mapped_submits = search.map_keywords(trends.monthly_submits(events), keyword_map)
    return search.keyword_counts(mapped_submits, "user_id", "month", "genre")


def top_mapped_keyword(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most submitted mapped keyword per calendar month.

    Unmapped keywords are excluded regardless of their submit count.
    """
    return search.top_keyword_per_period(
        mapped_keyword_counts(spark, data_dir), "month"
    )


def search_trend(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Return each user's top keyword and genre in two periods, and whether the genre changed.

    Includes only users who submitted a mapped keyword in both periods. ``Trending_type`` is
    'Unchanged' if both genres are known and equal, otherwise 'Changed'. ``Previous`` formats a
    change as 'earlier-later', and is null if either genre is unknown.
    """
    return search.user_trends(*_load_log_and_map(spark, data_dir), periods)


def search_trend_folded(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Compute user trends with normalized case, whitespace and Unicode form to match more searches.

    Keywords are normalized in both the log and the map, and are returned in normalized form. Genres
    are trimmed. Otherwise identical to ``search_trend``.
    """
    return search.user_trends(*_load_log_and_map(spark, data_dir), periods, folded=True)


def genre_transition_matrix(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Count users for each transition between top genres.

    Aggregates ``search_trend``, treating an unknown genre as a separate value. The two shares are
    relative to the user totals of the earlier genre and the later genre, respectively.
    """
    return trends.genre_transitions(search_trend(spark, data_dir, periods), periods)


def genre_trend_significance(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Test each genre's net change in users between two periods for statistical significance.

    Most users' top genre is based on only a few searches, so many switches are noise. Counts the
    users retained, gained and lost per genre, and flags a net change of at least three standard
    errors as ``significant``.
    """
    return trends.genre_net_moves(search_trend(spark, data_dir, periods), periods)


def trend_user_funnel(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Count users by funnel state to show why they are missing from the trend report.

    Each user seen in either period is counted once, under their pair of states: 'absent',
    'no_submit', 'unmapped' or 'mapped'. Only users who are 'mapped' in both periods appear in
    ``search_trend``.
    """
    return trends.build_user_funnel(*_load_log_and_map(spark, data_dir), periods)


def top_keywords_per_user_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's three most submitted keywords per month, including unmapped ones.

    Keywords are lower-cased before counting and lookup. ``share`` is the keyword's fraction of the
    user's submits that month, and ``genre`` is null if the map has none.
    """
    return trends.monthly_top_keywords(*_load_log_and_map(spark, data_dir))


def genre_period_summary(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Summarize search demand per genre in two periods.

    For each period, reports the genre's submits (including anonymous ones), distinct users, and
    share of all submits with a genre. ``growth`` is the ratio of later to earlier submits.
    """
    return demand.genre_demand(*_load_log_and_map(spark, data_dir), periods)


def genre_demand_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize search demand per subscription plan and genre.

    A submit counts once for each of its user's plans, or under a null plan if there was none.
    A ``lift`` above 1 means the plan's subscribers search for the genre more than users overall.
    """
    return demand.plan_demand(*_load_log_and_map(spark, data_dir))


def top_keywords_per_genre(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Return the ten most submitted titles per genre and period.

    Comparing ``users`` with ``submits`` shows whether demand comes from many users or a few
    accounts. ``genre_share`` is the title's fraction of its genre's demand.
    """
    return demand.top_titles_by_genre(*_load_log_and_map(spark, data_dir), periods)


def keyword_movers(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Return the keywords with the 50 largest increases and 50 largest decreases in submits.

    Lower-cased keywords are ranked by their ``change`` in submits. Each row includes the keyword's
    overall rank in both periods. Ties share a rank, and the rank is null if there were no submits.
    """
    return demand.top_keyword_movers(tables.search_log(spark, data_dir), periods)


def keyword_daily_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in a keyword's daily submits relative to the preceding week.

    A spike has at least five submits and at least four times the ``baseline``, the keyword's daily
    mean over the days with delivered data in the preceding week. At least three such days are
    required. A low ``users`` count suggests a stuck device rather than real interest.
    """
    return demand.detect_daily_spikes(tables.search_log(spark, data_dir))


def search_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute keyword abandonment rates, overall and per platform.

    A search ends in 'enter' or 'quit', and each row requires at least 20 searches. Compare
    ``quit_rate`` with ``usual_rate``, the rate across all keywords on the platform. ``overall``
    distinguishes the all-platform rows from those with an unknown platform.
    """
    return demand.abandonment_rates(tables.search_log(spark, data_dir))


def search_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's search sessions, split by more than 30 minutes of inactivity.

    Events are deduplicated, and those without a user or timestamp are dropped. Each session has
    start and end times, and counts of events, enters, quits and distinct lower-cased keywords.
    """
    return sessions.sessionize(tables.search_log(spark, data_dir))


def keyword_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five autocomplete suggestions for each prefix of two to ten characters.

    Normalized keywords are ranked by distinct users, so a single account cannot inflate a ranking.
    Keywords require at least three users, which also keeps private searches out of the suggestions.
    """
    return suggestions.completions(tables.search_log(spark, data_dir))


def search_reformulations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find query reformulations made within two minutes, for did-you-mean suggestions.

    A reformulation is a change of lower-cased keyword between a user's consecutive events,
    regardless of action. Pairs require at least two users. ``share`` is the pair's fraction of all
    reformulations of the first keyword.
    """
    return suggestions.reformulations(tables.search_log(spark, data_dir))


def related_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most similar titles for each mapped title, by user overlap.

    ``jaccard`` is the ratio of users who submitted both titles to those who submitted either. Pairs
    require at least two shared users.
    """
    return suggestions.related_titles(*_load_log_and_map(spark, data_dir))


def similar_searchers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to three similar users per user, with a keyword Jaccard similarity of at least 0.2.

    Considers users with three or more distinct lower-cased keywords. Every returned pair is
    verified and has its exact ``jaccard``. Recall is at least 90% of the users who have a match.
    """
    return look_alikes.similar_users(
        look_alikes.keyword_sets(tables.search_log(spark, data_dir))
    )


def genre_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine association rules between the genres that users search for.

    A rule requires a support of at least five users and 5% of those who searched any genre, and
    must hold for at least half of those who searched its ``antecedent``. ``lift`` compares that
    ``confidence`` with the share of all users who searched the ``consequent``.
    """
    return baskets.genre_rules(
        baskets.genre_baskets(*_load_log_and_map(spark, data_dir))
    )


def watch_type_by_search_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize household search demand by genre and most watched content type.

    Each search account is assigned to its most recently linked contract. ``share`` is the genre's
    fraction of all submits from contracts with that most watched type.
    """
    return households.genres_by_favourite_type(
        extract_views(tables.content_log(spark, data_dir)),
        *_load_log_and_map(spark, data_dir),
        tables.user_contracts(spark, data_dir),
    )
