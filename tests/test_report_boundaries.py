"""Test reports against hand-computed rows on both sides of each rule's threshold."""

import pytest

from tests.builders import (
    april,
    at,
    row_multiset,
    entries,
    make_event,
    july,
    june,
    view,
    write_tables,
)
from viewlens import catalog


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **rows: catalog.queries()[name](
        spark, write_tables(tmp_path, **rows)
    )


def test_session_continues_after_gap_of_exactly_30_minutes(report):
    searches = [
        ("A", "enter", 0),
        ("a", "quit", 1_800),
        (None, "Enter", 3_600),
        ("b", "enter", 5_400.5),
    ]
    events = [
        make_event("u", keyword, action=action, time=at(time))
        for keyword, action, time in searches
    ]
    invalid_events = [make_event(None, "a", time=at(4_500)), make_event("u", "no time")]
    sessions = report("search_sessions", search_log=events * 2 + invalid_events)
    assert row_multiset(sessions.toArrow().to_pandas().values) == row_multiset(
        [
            ("u", at(0), at(3_600), 3, 1, 1, 1),
            ("u", at(5_400.5), at(5_400.5), 1, 1, 0, 1),
        ]
    )


def test_spike_requires_three_baseline_days_five_submits_and_four_times_baseline(
    report,
):
    daily_submits = {"just": (2, 2, 2, 8), "nearly": (2, 2, 2, 7), "new": (0, 0, 0, 5)}
    daily_submits |= {"few": (0, 0, 0, 4), "early": (0, 0, 9, 0)}
    events = [
        make_event(f"u{n % 2}", keyword.upper(), june(day))
        for keyword, counts in daily_submits.items()
        for day, count in zip((1, 2, 5, 8), counts)
        for n in range(count)
    ]
    assert row_multiset(
        report("keyword_daily_spikes", search_log=events)
    ) == row_multiset([("just", june(8), 8, 2, 2.0), ("new", june(8), 5, 2, 0.0)])


def test_outlier_is_more_than_15_deviations_above_median(report):
    daily_seconds = {
        "over": (8, 8, 10, 10, 12, 12, 41),
        "exactly": (8, 8, 10, 10, 12, 12, 40),
        "six days": (8, 8, 10, 12, 12, 999),
        "steady": (10, 10, 10, 10, 10, 10, 999),
        "even": (1, 2, 3, 4, 5, 6, 7, 35),
    }
    records = [
        view(contract, "VOD", day, seconds)
        for contract, durations in daily_seconds.items()
        for day, seconds in enumerate(durations)
    ]
    assert row_multiset(
        report("viewing_day_outliers", content_log=records)
    ) == row_multiset(
        [
            ("over", april(6), 41, 10.0, 2.0, 15.5),
            ("even", april(7), 35, 4.5, 2.0, 15.25),
        ]
    )


def test_rolling_active_windows_span_exactly_7_and_28_days(report):
    records = [
        view("a", "VOD", 1, None),
        view("b", "VOD", 1, 1),
        view("b", "VOD", 30, 1),
    ]
    expected = [
        (april(1), 2, 2, 2, 2, 1.0),
        (april(29), 0, 0, 0, 0, None),
        (april(30), 1, 1, 1, 0, 1.0),
    ]
    expected += [(april(day), 0, 2, 2, 0, 0.0) for day in range(2, 8)]
    expected += [(april(day), 0, 0, 2, 0, 0.0) for day in range(8, 29)]
    assert row_multiset(
        report("rolling_active_contracts", content_log=records)
    ) == row_multiset(expected)


def test_equal_values_get_equal_scores(report):
    daily_seconds = {
        "a": {1: -5},
        "b": {2: 10},
        "c": {1: 5, 2: 5},
        "d": {3: 20},
        "e": {1: 9, 2: 9, 3: 9},
    }
    records = [
        view(contract, "VOD", day, seconds)
        for contract, durations in daily_seconds.items()
        for day, seconds in durations.items()
    ]
    assert row_multiset(
        report("viewer_value_scores", content_log=records)
    ) == row_multiset(
        [
            ("a", 2, 1, -5, 1, 1, 1),
            ("b", 1, 1, 10, 2, 1, 2),
            ("c", 1, 2, 10, 2, 4, 2),
            ("d", 0, 1, 20, 4, 1, 4),
            ("e", 0, 3, 27, 4, 5, 5),
        ]
    )


def test_association_rule_requires_five_users_and_50_percent_confidence(report):
    baskets = ["ab"] * 5 + ["a"] * 5 + ["b"] * 6 + ["cd"] * 4 + ["e"] * 2
    events = [
        make_event(f"u{n}", keyword)
        for n, basket in enumerate(baskets)
        for keyword in basket
    ]
    keyword_map = entries(*[(keyword, keyword.upper()) for keyword in "abcde"])
    rules = report(
        "genre_basket_rules", search_log=events, keyword_category=keyword_map
    )
    assert [tuple(rule) for rule in rules.collect()] == [(["A"], "B", 5, 0.5, 1.0)]


def test_lifecycle_week_ends_on_sunday(report):
    active_days = {"stays": (3, 4, 11), "returns": (3, 11), "leaves": (10,)}
    records = [
        view(contract, "VOD", day, 1)
        for contract, days in active_days.items()
        for day in days
    ]
    assert row_multiset(
        report("viewer_lifecycle", content_log=records)
    ) == row_multiset(
        [
            (april(-3), 2, 2, 0, 0, 0),
            (april(4), 2, 1, 1, 0, 1),
            (april(11), 2, 0, 1, 1, 1),
        ]
    )


def test_net_change_is_significant_at_three_standard_errors(report):
    transitions = ["ab"] * 9 + ["cd"] * 4 + ["aa", "ee"]
    events = [
        make_event(f"u{n}", keyword, day)
        for n, transition in enumerate(transitions)
        for keyword, day in zip(transition, (june(14), july(1)))
    ]
    keyword_map = entries(*[(keyword, keyword.upper()) for keyword in "abcde"])
    result_df = report(
        "genre_trend_significance", search_log=events, keyword_category=keyword_map
    )
    assert row_multiset(result_df) == row_multiset(
        [
            ("A", 1, 0, 9, -3.0, True),
            ("B", 0, 9, 0, 3.0, True),
            ("C", 0, 0, 4, -2.0, False),
            ("D", 0, 4, 0, 2.0, False),
            ("E", 1, 0, 0, None, False),
        ]
    )


def test_genre_spelling_variant_is_not_flagged_as_suspect(report):
    dramas = [("a", "Drama"), ("b", "Drama"), ("c", "drama "), ("wrong", "Quiz")]
    quizzes = [("x", "Quiz"), ("y", "Quiz")]
    events = [
        make_event(f"{titles[0][1]} fan {n}", title)
        for titles in (dramas, quizzes)
        for title, _ in titles
        for n in range(10)
    ]
    keyword_map = entries(*dramas, *quizzes)
    suspects = report(
        "keyword_label_suspects", search_log=events, keyword_category=keyword_map
    )
    assert row_multiset(suspects.select("keyword", "suggested_genre")) == row_multiset(
        [("wrong", "Drama")]
    )
