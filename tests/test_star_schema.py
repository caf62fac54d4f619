"""Test the star schema for stable surrogate keys across loads and referential integrity."""

from tests.builders import (
    april,
    at,
    row_multiset,
    entries,
    make_event,
    make_df,
    june,
    view,
)
from viewlens.operators.viewing import extract_views
from viewlens.plans import star_schema
from viewlens.sinks.tables import read_table


def test_upsert_preserves_surrogate_keys_and_assigns_new_keys_sequentially(
    spark, tmp_path, scattered
):
    def upsert(*members):
        members_df = make_df(spark, "name string, label string", members)
        return row_multiset(
            star_schema.upsert_dimension(members_df, tmp_path, "name", "key")
        )

    assert upsert(("m", "old"), ("", None), ("z", "stays")) == row_multiset(
        [("", 1), ("m", 2), ("z", 3)]
    )
    second_load_keys = upsert(("m", "new"), ("b", "x"), ("a", "x"), ("", None))
    assert upsert() == second_load_keys
    assert row_multiset(read_table(spark, tmp_path)) == row_multiset(
        [
            (1, "", None),
            (2, "m", "new"),
            (3, "z", "stays"),
            (4, "a", "x"),
            (5, "b", "x"),
        ]
    )


def test_facts_reference_dimensions_and_date_dimension_has_no_gaps(spark, tmp_path):
    records = [
        view("both", "VOD", 30, 5),
        view("both", "FIMS", 30, 2),
        view("0", "VOD", 1, 9),
    ]
    events = [make_event("u", "Lake"), make_event("u", "lake")]
    events += [make_event("v", "new"), make_event(None, "new", june(2))]
    user_contracts = [
        ("u", "earlier", None),
        ("u", "both", at(0)),
        ("v", "searches only", at(0)),
    ]
    star_schema.load_star_schema(
        extract_views(make_df(spark, "content_log", records)),
        make_df(spark, "search_log", events),
        make_df(
            spark, "keyword_category", entries(("lake", "Drama"), ("lake", "Drama"))
        ),
        make_df(spark, "user_contracts", user_contracts),
        tmp_path,
    )

    def read_rows(table_name):
        return row_multiset(read_table(spark, tmp_path / table_name))

    assert read_rows("dim_contract") == row_multiset(
        [
            (1, "both", "Feature film", "Feature film", "low"),
            (2, "searches only", None, None, None),
        ]
    )
    assert read_rows("dim_keyword") == row_multiset(
        [(1, "lake", "Drama"), (2, "new", None)]
    )
    assert sorted(day for day, *_ in read_rows("dim_date")) == [
        april(n) for n in range(30, 64)
    ]
    assert read_rows("fact_viewing") == row_multiset(
        [(april(30), 1, "Feature film", 7)]
    )
    assert read_rows("fact_search") == row_multiset(
        [(june(1), 1, 1, 2), (june(1), 2, 2, 1), (june(2), None, 2, 1)]
    )
