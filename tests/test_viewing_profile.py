import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.builders import april, row_multiset, make_df, view
from viewlens.functions.content import APP_CODES, TYPE_COLUMNS, content_type
from viewlens.operators import viewing
from viewlens.sources import tables

RECORDS = [
    view("C1", "KPLUS", 1, 5),
    view("C1", "CHANNEL", 2, 5),
    view("C1", "SPORT", 1, 10),
    view("C1", "CHILD", 3, None),
    view("C2", "CHILD", 1, 0),
    view("C3", "VOD", 1, -4),
    view(None, "CHILD", 1, 3),
    view("0", "CHILD", 1, 3),
    view("00", "SPORT", 1, 2),
    view("C4", "kplus", 1, 7),
    view("C4", None, 1, 7),
    *[view("C5", "RELAX", day, 1) for day in range(1, 6)],
    *[view("C6", "RELAX", 1, 1)] * 6,
    {"_id": "empty", "file_date": april(1), "_source": None},
]


def views(spark, records):
    return viewing.extract_views(make_df(spark, "content_log", records))


def test_profiles_handle_ties_zeros_negatives_and_duplicates(spark):
    assert row_multiset(
        viewing.contract_profiles(views(spark, RECORDS))
    ) == row_multiset(
        [
            ("00", 0, 0, 0, 2, 0, "Sport", "Sport", 1, "low"),
            ("C1", 0, 0, 0, 10, 10, "Television", "Sport-Television", 4, "low"),
            ("C2", 0, 0, 0, 0, 0, "Television", "", 1, "low"),
            ("C3", 0, -4, 0, 0, 0, "Television", "Feature film", 1, "low"),
            ("C5", 5, 0, 0, 0, 0, "Entertainment", "Entertainment", 5, "high"),
            ("C6", 6, 0, 0, 0, 0, "Entertainment", "Entertainment", 1, "low"),
        ]
    )


def test_content_type_maps_known_app_codes_and_is_null_otherwise(spark):
    expected = [
        (code, type_name) for type_name, codes in APP_CODES.items() for code in codes
    ]
    expected += [(code, None) for code in ("Kplus", "VOD ", "Error", "", None)]
    apps = make_df(spark, "app string", expected)
    assert row_multiset(apps.select("app", content_type(col("app")))) == row_multiset(
        expected
    )


def test_most_watched_ties_are_broken_by_type_order(spark):
    apps = ["CHANNEL", "VOD", "RELAX", "CHILD", "SPORT"]
    records = [view(str(n + 1), app, 1, 9) for n in range(5) for app in apps[n:]]
    profiles = (
        viewing.contract_profiles(views(spark, records)).orderBy("Contract").collect()
    )
    expected = ["Television", "Feature film", "Entertainment", "Kid", "Sport"]
    assert [row.most_watch for row in profiles] == expected


def test_day_with_only_null_durations_is_retained(spark):
    daily_df = viewing.daily_type_duration(views(spark, RECORDS)).filter(
        "Contract = 'C1'"
    )
    assert ("C1", "Kid", april(3), None) in row_multiset(daily_df)


def test_same_day_in_different_months_and_years_counts_separately(spark):
    days = [0, 1, 30, 31, 61, 366]
    profile = viewing.watch_profile(
        views(spark, [view("C", "VOD", day, 1) for day in days * 2])
    )
    assert profile.first().Log_count == len(days)


@pytest.mark.parametrize(
    ("threshold", "highly_active"), [(3, {"C1", "C5"}), (5, set())]
)
def test_activeness_threshold_is_configurable(spark, threshold, highly_active):
    profiles = viewing.contract_profiles(views(spark, RECORDS), threshold).collect()
    assert {
        row.Contract for row in profiles if row.customer_activeness == "high"
    } == highly_active


def test_single_pass_profile_matches_pivot_joined_with_count(spark, awkward_dir):
    all_views = viewing.extract_views(tables.content_log(spark, awkward_dir))
    daily_df = viewing.daily_type_duration(all_views)
    pivot_df = (
        daily_df.groupBy("Contract")
        .pivot("Type", list(TYPE_COLUMNS))
        .agg(F.sum("TotalDuration"))
    )
    expected = row_multiset(
        pivot_df.na.fill(0).join(daily_df.groupBy("Contract").count(), "Contract")
    )
    assert row_multiset(viewing.watch_profile(all_views)) == expected
    assert row_multiset(viewing.watch_profile(daily_df)) == expected
