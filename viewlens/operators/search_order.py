"""Keyword transitions between a user's consecutive searches."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewlens.functions.times import MICROS_PER_SECOND, micros_between
from viewlens.operators.ranking import with_predecessor
from viewlens.operators.search import lowercase_keywords

REFORMULATION_GAP_SECONDS = 120
_SORT_COLUMNS = ("user_id", "event_time", "event_id", "keyword")


def keyword_moves(
    events: DataFrame, max_gap_seconds: int = REFORMULATION_GAP_SECONDS
) -> DataFrame:
    """Return (user_id, from_keyword, to_keyword, gap_micros) per keyword change within the max gap.

    Searches are range-partitioned on the full sort key, which avoids skew from shared accounts,
    even when a stuck clock produces identical timestamps.
    """
    searches = lowercase_keywords(events.select(*_SORT_COLUMNS).dropna()).distinct()
    search_pairs = with_predecessor(searches, _SORT_COLUMNS).filter(
        "previous.user_id = user_id"
    )
    transitions = search_pairs.select(
        "user_id",
        col("previous.keyword").alias("from_keyword"),
        col("keyword").alias("to_keyword"),
        micros_between(col("previous.event_time"), col("event_time")).alias(
            "gap_micros"
        ),
    )
    is_within_gap = col("gap_micros") <= max_gap_seconds * MICROS_PER_SECOND
    return transitions.filter(
        is_within_gap & (col("from_keyword") != col("to_keyword"))
    )
