"""Approximate queries over the archived tables in ``data_dir``.

Sketches are written to ``output``, which defaults to a new folder in the session's shared folder.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewlens.operators import search
from viewlens.operators.viewing import extract_views
from viewlens.periods import SEARCH_PERIODS, Period
from viewlens.sinks.tables import overwrite_table
from viewlens.sketches import audiences, distributions
from viewlens.sources import tables
from viewlens.storage.workspace import resolve_output_folder


def approx_viewer_reach(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct viewers per content type and day, week or month from stored daily sketches.

    Daily counts are not additive because a contract can watch on many days, but sketches can be
    merged. ``grain`` is the period length, and the type 'ALL' is the rollup across all types.
    ``reach`` is typically within 1% of the exact count.
    """
    sketches_df = audiences.viewer_sketches(
        extract_views(tables.content_log(spark, data_dir))
    )
    return audiences.estimate_viewer_reach(
        overwrite_table(
            sketches_df, resolve_output_folder(spark, output, "viewer_sketches")
        )
    )


def approx_genre_audience_overlap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    periods: Sequence[Period] = SEARCH_PERIODS,
) -> DataFrame:
    """Estimate how many of each genre's searchers search for each genre in the next period.

    Returns one row per pair of first-period and second-period genres. All three counts are
    estimated from one stored sketch per genre and period. The error in ``users_both`` is relative
    to the union of the two audiences, so small overlaps between large genres are imprecise.
    """
    submits_df = search.with_known_genre(
        search.period_submits(tables.search_log(spark, data_dir), periods),
        tables.keyword_map(spark, data_dir),
    )
    path = resolve_output_folder(spark, output, "searcher_sketches")
    sketches_df = overwrite_table(audiences.searcher_sketches(submits_df), path)
    return audiences.estimate_audience_overlap(
        sketches_df, *[period.name for period in periods]
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile view duration per day and content type.

    Includes all views with a non-null duration, and ``records`` is their exact count. Each
    percentile is an observed duration with a rank error of at most 0.1% of the records.
    """
    return distributions.estimate_duration_quantiles(
        extract_views(tables.content_log(spark, data_dir))
    )


def approx_frequent_keywords(
    spark: SparkSession, data_dir: str, periods: Sequence[Period] = SEARCH_PERIODS
) -> DataFrame:
    """Find keywords that account for at least 0.5% of a period's submits.

    Keywords are lowercased. All keywords above that share are returned, and none below 0.4%. The
    error in each ``estimate`` is at most 0.1% of ``period_submits``.
    """
    submits_df = search.period_submits(tables.search_log(spark, data_dir), periods)
    return distributions.find_frequent_keywords(search.lowercase_keywords(submits_df))
