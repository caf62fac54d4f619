"""Track each user's top search genre as a type 2 slowly changing dimension (SCD2)."""

from calendar import SUNDAY
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lag, lead, lit, when

from viewlens.functions.times import week_start
from viewlens.operators import search
from viewlens.operators.ranking import leader
from viewlens.sinks.tables import KeyedTable
from viewlens.storage.workspace import materialize


def weekly_top_genres(events: DataFrame, keyword_map: DataFrame) -> DataFrame:
    """Return each user's most submitted genre per week, as a one-week validity period."""
    return (
        search.with_known_genre(
            search.filter_signed_in(search.search_submits(events)), keyword_map
        )
        .groupBy("user_id", week_start("folder_date").alias("valid_from"), "genre")
        .count()
        .groupBy("user_id", "valid_from")
        .agg(leader("count", "genre")["genre"].alias("genre"), lit(1).alias("weeks"))
        .withColumn("latest_week", col("valid_from"))
    )


def merge_adjacent_periods(periods: DataFrame) -> DataFrame:
    """Merge a user's consecutive periods with the same genre, closing each where the next begins.

    ``latest_week``, the last week contributing to a period, is retained only for the open period.
    """
    user_window = Window.partitionBy("user_id").orderBy("valid_from")
    is_same_genre = col("genre").eqNullSafe(lag("genre").over(user_window))
    return (
        periods.withColumn("new_start", when(~is_same_genre, col("valid_from")))
        .withColumn("valid_from", F.max("new_start").over(user_window))
        .groupBy("user_id", "valid_from", "genre")
        .agg(
            F.sum("weeks").cast("int").alias("weeks"),
            F.max("latest_week").alias("latest_week"),
        )
        .withColumn("valid_to", lead("valid_from").over(user_window))
        .withColumn("latest_week", when(isnull("valid_to"), col("latest_week")))
        .select("user_id", "valid_from", "valid_to", "genre", "weeks", "latest_week")
    )


def _changes(
    history: DataFrame, weekly_genres: DataFrame, open_week: date
) -> DataFrame:
    """Build upserts and deletes by retracting the open week from history and adding new weeks."""
    recent = history.filter(isnull("valid_to") | (col("valid_to") == open_week))
    had_open_week = col("latest_week").eqNullSafe(open_week).cast("int")
    reopened = recent.drop("valid_to").withColumn("weeks", col("weeks") - had_open_week)
    upserts = materialize(
        merge_adjacent_periods(weekly_genres.unionByName(reopened.filter("weeks > 0")))
    )
    deletes = reopened.filter("weeks = 0").join(
        upserts, ["user_id", "valid_from"], "left_anti"
    )
    return upserts.unionByName(
        deletes.withColumn("is_deleted", lit(True)), allowMissingColumns=True
    )


def merge_weeks(
    events: DataFrame, keyword_map: DataFrame, path: str, through: date | None = None
) -> DataFrame:
    """Incrementally merge new weeks into the stored history, and return the history.

    The last merged week may be incomplete, so the next merge recomputes it and must receive all of
    its events. Earlier weeks are final. ``through`` is an inclusive cutoff and must be a Sunday.
    Only the latest periods of users who searched in the merged weeks are updated.
    """
    if through is not None:
        if through.weekday() != SUNDAY:
            raise ValueError(f"{through} is not a Sunday")
        events = events.filter(col("folder_date") <= through)
    table = KeyedTable(events.sparkSession, path, ["user_id", "valid_from"])
    if open_week := table.notes().get("open_week"):
        open_week = date.fromisoformat(open_week)
        events = events.filter(col("folder_date") >= open_week)

    weekly_genres = materialize(weekly_top_genres(events, keyword_map))
    last_week = weekly_genres.agg(F.max("valid_from")).collect()[0][0]
    metadata = {"open_week": last_week.isoformat()} if last_week else {}
    if not open_week:
        table.overwrite(merge_adjacent_periods(weekly_genres), metadata)
    elif last_week:
        table.merge(
            _changes(
                table.read(matching=weekly_genres.select("user_id")),
                weekly_genres,
                open_week,
            ),
            metadata,
        )
    return table.read().drop("latest_week")
