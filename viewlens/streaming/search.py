"""Streaming queries over search events.

Both leaderboards rely on counts increasing monotonically. A keyword absent from a micro-batch
cannot move up in rank, so the new top keywords come from the stored top keywords and the batch's
updated totals. No other counts are read, and replaying a batch is idempotent. The tables are
partitioned by day and by month, and each batch reads only the partitions it can affect.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, desc, lag, when
from pyspark.sql.streaming import StreamingQuery

from viewlens.functions.times import utc_date, utc_hour
from viewlens.functions.trend import trending_type
from viewlens.operators import search
from viewlens.operators.ranking import top_per_group
from viewlens.search.trends import monthly_submits
from viewlens.sinks.tables import KeyedTable
from viewlens.storage.files import join_path
from viewlens.storage.workspace import cached
from viewlens.streaming.running import start, start_foreach_batch

_SUBMIT_SCHEMA = (
    "event_id long, event_time timestamp, user_id string, keyword string, genre string"
)
_LEADERBOARD_SCHEMA = "hour_start timestamp, rank int, keyword string, submits long"
_TREND_SCHEMA = (
    "user_id string, month date, most_search string, genre string, submits long, "
    "Trending_type string"
)


def read_deduplicated_submits(spark: SparkSession, folder: str) -> DataFrame:
    """Read all submits written so far by ``start_search_dedup``."""
    return spark.read.schema(_SUBMIT_SCHEMA).parquet(join_path(folder, "submits"))


def get_leaderboard_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the leaderboard table maintained by ``start_hourly_top_keywords``."""
    day = utc_date(col("hour_start"))
    return KeyedTable(
        spark, join_path(folder, "board"), ["hour_start", "rank"], period=day
    )


def get_trend_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the monthly trend table maintained by ``start_search_trend``."""
    return KeyedTable(
        spark, join_path(folder, "trend"), ["user_id", "month"], period=col("month")
    )


def start_search_dedup(
    events: DataFrame, keyword_map: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream that deduplicates submitted searches and appends them with their genre.

    Writes Parquet to ``<folder>/submits``. Submits are deduplicated on event ID, time, user and
    keyword (null-safe), however late a duplicate arrives. The genre is null for unmapped keywords.
    """
    submits_df = search.search_submits(events).select(
        "event_id", "event_time", "user_id", "keyword"
    )
    enriched_df = search.map_keywords(submits_df.dropDuplicates(), keyword_map, "left")
    writer = enriched_df.select(*submits_df.columns, "genre").writeStream.format(
        "parquet"
    )
    path = join_path(folder, "submits")
    return start(events.sparkSession, writer.option("path", path), folder, interval)


def start_hourly_top_keywords(
    events: DataFrame, folder: str, interval: str | None = None, limit: int = 10
) -> StreamingQuery:
    """Start a stream that ranks the most submitted keywords (lowercased) per UTC hour.

    Writes to ``<folder>/board``, and each micro-batch upserts only the affected hours. Submits are
    bucketed by event time, so an incorrect timestamp does not affect any other hour.
    """
    submits_df = search.lowercase_keywords(search.search_submits(events)).dropna(
        subset=["event_time"]
    )
    hourly_df = submits_df.withColumn("hour_start", utc_hour(col("event_time")))

    def merge_batch(totals_df: DataFrame, _batch_id: int) -> None:
        leaderboard = get_leaderboard_table(totals_df.sparkSession, folder)
        with cached(totals_df):
            hours_df = totals_df.select("hour_start").distinct()
            stored_top_df = leaderboard.read(
                hours_df, leaderboard.periods_of(totals_df)
            ).drop("rank")
            grouped = totals_df.unionByName(stored_top_df).groupBy(
                "hour_start", "keyword"
            )
            candidates_df = grouped.agg(F.max("submits").alias("submits"))
            top_df = top_per_group(
                candidates_df, ["hour_start"], [desc("submits"), "keyword"], limit
            )
            leaderboard.merge(top_df.select("hour_start", "rank", "keyword", "submits"))

    get_leaderboard_table(events.sparkSession, folder).create_if_absent(
        _LEADERBOARD_SCHEMA
    )
    counts_df = search.keyword_counts(hourly_df, "hour_start")
    return start_foreach_batch(counts_df, merge_batch, folder, interval, "board")


def _with_monthly_trend(top_df: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("month")
    is_consecutive = add_months(lag("month").over(user_window), 1) == col("month")
    trend = when(
        is_consecutive, trending_type(lag("genre").over(user_window), col("genre"))
    )
    return top_df.select(
        "user_id",
        "month",
        col("keyword").alias("most_search"),
        "genre",
        "submits",
        trend.alias("Trending_type"),
    )


def start_search_trend(
    events: DataFrame, keyword_map: DataFrame, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Start a stream tracking each user's monthly top mapped keyword and month-over-month trend.

    Writes to ``<folder>/trend``, and each micro-batch upserts only the affected users.
    ``Trending_type`` is null unless the user also has a row for the previous calendar month.

    Counts are independent of the keyword map, so they remain valid after a restart with a corrected
    map. A row's genre is refreshed when its user is next updated for that or the previous month.
    """
    genres_df = search.genre_lookup(keyword_map)

    def merge_batch(totals_df: DataFrame, _batch_id: int) -> None:
        trend_table = get_trend_table(totals_df.sparkSession, folder)
        with cached(totals_df):
            mapped_df = totals_df.join(genres_df, "keyword", "left_semi")
            batch_months = [
                date.fromisoformat(month) for month in trend_table.periods_of(totals_df)
            ]
            months_to_update = {
                *batch_months,
                *(_next_month(month) for month in batch_months),
            }
            months_to_read = {
                *months_to_update,
                *(_previous_month(month) for month in batch_months),
            }
            stored_df = trend_table.read(
                mapped_df.select("user_id").distinct(), months_to_read
            )
            stored_top_df = stored_df.withColumnRenamed(
                "most_search", "keyword"
            ).select(*mapped_df.columns)
            top_df = search.top_keyword_per_period(
                mapped_df.union(stored_top_df), "month"
            )
            trends_df = _with_monthly_trend(top_df.join(genres_df, "keyword", "left"))
            trend_table.merge(trends_df.filter(col("month").isin(months_to_update)))

    get_trend_table(events.sparkSession, folder).create_if_absent(_TREND_SCHEMA)
    counts_df = search.keyword_counts(monthly_submits(events), "user_id", "month")
    return start_foreach_batch(counts_df, merge_batch, folder, interval, "trend")


def _next_month(month: date) -> date:
    return (month + timedelta(days=31)).replace(day=1)


def _previous_month(month: date) -> date:
    return (month - timedelta(days=1)).replace(day=1)
