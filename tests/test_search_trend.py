import unicodedata
from datetime import date

from tests.builders import row_multiset, entries, make_event, make_df, july, june
from viewlens.operators import search
from viewlens.periods import Period

EVENTS = [
    *[make_event("u1", "ninja", june(1))] * 3,
    *[make_event("u1", "detective", june(2))] * 3,
    make_event("u1", "NINJA", june(3)),
    *[make_event("u1", "ballads", july(1))] * 2,
    make_event("u2", "ninja", june(1)),
    make_event("u2", "pirates", july(2)),
    make_event("u3", "ninja", june(1)),
    *[make_event("u4", "zzz", june(1))] * 5,
    make_event("u4", "ghosts", june(2)),
    *[make_event("u4", "ninja", july(1), "quit")] * 4,
    make_event("u4", "sweethearts", july(3)),
    make_event("u5", None, june(1)),
]
KEYWORD_MAP = entries(
    ("ninja", "Anime"),
    ("detective", "Anime"),
    ("pirates", "Anime"),
    ("ballads", "Music"),
    ("ghosts", "Horror "),
    ("sweethearts", "Romantic"),
)
EXPECTED_TRENDS = [
    ("u1", "detective", "Anime", "ballads", "Music", "Changed", "Anime-Music"),
    ("u2", "ninja", "Anime", "pirates", "Anime", "Unchanged", "Unchanged"),
    (
        "u4",
        "ghosts",
        "Horror ",
        "sweethearts",
        "Romantic",
        "Changed",
        "Horror -Romantic",
    ),
]
EXPECTED_RANKING = [
    ("ninja", "enter", 6),
    ("zzz", "enter", 5),
    ("ninja", "quit", 4),
    ("detective", "enter", 3),
    ("ballads", "enter", 2),
    ("ghosts", "enter", 1),
    ("pirates", "enter", 1),
    ("sweethearts", "enter", 1),
    (None, "enter", 0),
]


def compute_trends(spark, events, keyword_map, **options):
    return search.user_trends(
        make_df(spark, "search_log", events),
        make_df(spark, "keyword_category", keyword_map),
        **options
    )


def test_popularity_ignores_case_and_breaks_ties_by_keyword(spark):
    ranking = search.popularity(make_df(spark, "search_log", EVENTS))
    assert (
        list(map(tuple, ranking.orderBy(*search.popularity_order()).collect()))
        == EXPECTED_RANKING
    )


def test_trends_count_only_mapped_submits_from_users_in_both_periods(spark):
    assert row_multiset(compute_trends(spark, EVENTS, KEYWORD_MAP)) == row_multiset(
        EXPECTED_TRENDS
    )


def test_trends_ignore_duplicate_map_rows_anonymous_users_and_other_years(spark):
    noise = [make_event(None, "ninja", june(1)), make_event(None, "ninja", july(1))]
    noise += [make_event("u2", "ballads", date(2021, 6, 5))] * 9
    assert row_multiset(
        compute_trends(spark, EVENTS + noise, KEYWORD_MAP + KEYWORD_MAP[:1] * 3)
    ) == row_multiset(EXPECTED_TRENDS)


def test_null_genre_is_marked_changed_with_null_transition(spark):
    events = [make_event("u", "x", june(1)), make_event("u", "x", july(1))]
    assert row_multiset(
        compute_trends(spark, events, entries(("x", None)))
    ) == row_multiset([("u", "x", None, "x", None, "Changed", None)])


def test_folded_option_normalizes_case_whitespace_and_unicode_and_trims_genres(spark):
    raw_keyword = unicodedata.normalize("NFD", " ĐÈN\u00a0 Đỏ\t")
    events = [make_event("u", raw_keyword, june(1)), make_event("u", "ghosts", july(1))]
    keyword_map = KEYWORD_MAP + entries(("đèn đỏ", "Horror"))
    assert compute_trends(spark, events, keyword_map).collect() == []
    assert row_multiset(
        compute_trends(spark, events, keyword_map, folded=True)
    ) == row_multiset(
        [("u", "đèn đỏ", "Horror", "ghosts", "Horror", "Unchanged", "Unchanged")]
    )


def test_any_two_periods_can_be_compared(spark):
    periods = Period("first", june(1), june(1)), Period("second", june(2), june(2))
    (row,) = compute_trends(spark, EVENTS, KEYWORD_MAP, periods=periods).collect()
    assert (row.user_id, row.most_search_a, row.most_search_b) == (
        "u1",
        "ninja",
        "detective",
    )
