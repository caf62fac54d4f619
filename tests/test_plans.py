"""Test the physical plan properties that keep the queries efficient at scale."""

import re

import pytest

from tests.builders import session_settings
from viewlens import catalog

QUERIES = catalog.queries()


def plan(spark, query_name, folder):
    """Return a query's physical plan with auto-broadcast off, so only explicit hints apply."""
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "1000",
    }
    with session_settings(spark, conf):
        return (
            QUERIES[query_name](spark, folder)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("content_classified", 0),
        ("daily_type_duration", 1),
        ("most_watch_shift", 1),
        ("viewing_streaks", 1),
        ("viewing_profile", 2),
        ("keyword_popularity_top", 1),
        ("approx_frequent_keywords", 2),
    ],
)
def test_query_scans_log_once_and_shuffles_only_partial_aggregates(
    spark, sample_dir, name, shuffles
):
    plan_text = plan(spark, name, sample_dir)
    assert plan_text.count("FileScan") == 1
    assert plan_text.count("Exchange") == shuffles
    assert len(re.findall(r"Exchange.*\n.*Aggregate.*partial_", plan_text)) == shuffles


def test_viewing_profile_pushes_down_filters_and_prunes_columns(spark, sample_dir):
    scan = plan(spark, "viewing_profile", sample_dir).split("PushedFilters")[1]
    assert "Not(EqualTo(_source.Contract,0))" in scan
    assert "In(_source.AppName" in scan
    assert "Mac" not in scan and "_id" not in scan


def test_search_trend_scans_log_once_and_pushes_down_submit_and_period_filters(
    spark, sample_dir
):
    plan_text = plan(spark, "search_trend", sample_dir)
    (scan,) = [line for line in plan_text.splitlines() if "search_log.parquet" in line]
    assert "EqualTo(category,enter)" in scan
    assert "GreaterThanOrEqual(folder_date,2022-07-01)" in scan
    assert "client" not in scan and "event_time" not in scan
    assert re.findall(r"\w+Join", plan_text) == ["BroadcastHashJoin"]


def test_keyword_map_over_broadcast_limit_uses_shuffle_join(
    spark, sample_dir, scattered
):
    assert "Broadcast" not in plan(spark, "search_trend", sample_dir)


@pytest.mark.parametrize(
    "name",
    [
        "top_mapped_keyword",
        "top_viewers_per_type",
        "top_keywords_per_user_month",
        "top_keywords_per_genre",
        "keyword_completions",
        "keyword_movers",
    ],
)
def test_top_k_queries_apply_partial_group_limit_before_shuffle(
    spark, sample_dir, name
):
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*Partial", plan(spark, name, sample_dir)
    )


def test_global_top_k_avoids_full_sort(spark, sample_dir):
    assert "TakeOrderedAndProject" in plan(spark, "keyword_popularity_top", sample_dir)
