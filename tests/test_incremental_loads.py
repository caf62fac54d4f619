"""Test incremental loads for idempotency, failure recovery and equivalence to a full load."""

from contextlib import contextmanager
from unittest import mock

import pytest

from tests.builders import (
    april,
    at,
    row_multiset,
    entries,
    make_event,
    make_df,
    june,
    payload,
    view,
)
from viewlens.operators import viewing
from viewlens.periods import Period
from viewlens.plans import genre_history, late_records, viewing_loads
from viewlens.sinks.tables import KeyedTable, StoredTable
from viewlens.sources import tables
from viewlens.storage import files


@contextmanager
def stopped_before_publishing(table_path):
    """Interrupt the enclosed load after it writes data but before it commits a table version."""
    original_rename = files.rename

    def fail_on_commit(spark, source, target):
        if target.startswith(str(table_path / "versions")):
            raise InterruptedError
        original_rename(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "rename", fail_on_commit)
        yield


def log(spark, *records):
    return make_df(spark, "content_log", records)


def test_reloading_date_range_overwrites_only_its_partitions(spark, tmp_path):
    viewing_loads.load_daily_durations(
        log(spark, *[view("c", "VOD", day, 5) for day in (1, 2, 3)]), tmp_path
    )
    unaffected_partition = StoredTable(spark, tmp_path).folders()["2022-04-01"]
    corrected_df = log(spark, view("c", "VOD", 1, 99), view("c", "VOD", 2, 7))
    reload_period = Period("reloaded", april(2), april(3))
    stored_df = viewing_loads.load_daily_durations(
        corrected_df, tmp_path, reload_period
    )
    assert row_multiset(stored_df.select("Date", "TotalDuration")) == row_multiset(
        [(april(1), 5), (april(2), 7)]
    )
    assert StoredTable(spark, tmp_path).folders()["2022-04-01"] == unaffected_partition


def test_overlapping_interrupted_and_out_of_order_batches_match_full_load(
    spark, tmp_path, awkward_dir
):
    log_df = tables.content_log(spark, awkward_dir)

    def merge(date_filter):
        return viewing_loads.merge_days_into_profile(
            log_df.filter(date_filter), tmp_path
        )

    merge("file_date BETWEEN '2022-04-10' AND '2022-04-22'")
    with stopped_before_publishing(tmp_path):
        merge("file_date <= '2022-04-16'")
    merge("file_date <= '2022-04-16'")
    merge("file_date <= '2022-04-16'")
    expected_df = viewing.contract_profiles(viewing.extract_views(log_df))
    assert row_multiset(merge("file_date > '2022-04-20'")) == row_multiset(expected_df)


def delivery(delivery_id, record_id, day, seconds, hour=0):
    source = None if seconds is None else payload("c", "VOD", seconds)
    return delivery_id, at(3_600 * hour), record_id, april(day), source


def test_late_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    day_by_id = {"kept": 1, "moved": 2, "withdrawn": 3, "corrected": 4}
    records = [
        view("c", "VOD", day, 5, record_id=record_id)
        for record_id, day in day_by_id.items()
    ]
    table = late_records.store_viewing_log(log(spark, *records, *records), tmp_path)
    unaffected_partition = table.folders()["2022-04-01"]
    deliveries = [
        delivery(1, "moved", 5, 5),
        delivery(2, "withdrawn", 1, None),
        delivery(3, "corrected", 4, 7, hour=1),
        delivery(4, "corrected", 1, 8),
        delivery(5, "new", 5, 9),
        delivery(6, "never seen", 1, None),
    ]
    late_df = make_df(spark, "content_late", deliveries)
    with stopped_before_publishing(tmp_path):
        late_records.merge_late_records(table, late_df)
    assert table.read().count() == 8

    late_records.merge_late_records(table, late_df)
    assert row_multiset(
        table.read().select("_id", "Date", "_source.TotalDuration", "origin")
    ) == row_multiset(
        [
            *[("kept", april(1), 5, "log")] * 2,
            ("moved", april(5), 5, "updated"),
            ("corrected", april(4), 7, "updated"),
            ("new", april(5), 9, "inserted"),
        ]
    )
    merged_partitions = table.folders()
    assert merged_partitions["2022-04-01"] == unaffected_partition

    late_records.merge_late_records(table, late_df)
    late_records.merge_late_records(table, late_df.filter("delivery_id = 4"))
    assert table.folders() == merged_partitions


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 0), (1, 0, 2, 1)])
def test_late_merge_is_independent_of_batch_order(spark, tmp_path, order):
    records = [
        view("c", "VOD", 1, 5, record_id=record_id) for record_id in ("gone", "back")
    ]
    table = late_records.store_viewing_log(log(spark, *records), tmp_path)
    batches = [{"gone": 6, "back": 6}, {"gone": None, "back": None}, {"back": 7}]
    for hour in order:
        rows = [
            delivery(hour, record_id, 2, seconds, hour)
            for record_id, seconds in batches[hour].items()
        ]
        late_records.merge_late_records(table, make_df(spark, "content_late", rows))
    assert row_multiset(
        table.read().select("_id", "_source.TotalDuration")
    ) == row_multiset([("back", 7)])


def test_tombstone_recorded_before_interruption_is_applied_on_rerun(spark, tmp_path):
    record = view("c", "VOD", 1, 5, record_id="gone")
    table = late_records.store_viewing_log(log(spark, record), tmp_path)
    late_df = make_df(spark, "content_late", [delivery(1, "gone", 1, None)])
    failing_write = mock.patch.object(
        table, "replace_partitions", side_effect=InterruptedError
    )
    with failing_write, pytest.raises(InterruptedError):
        late_records.merge_late_records(table, late_df)
    assert table.read().count() == 1
    late_records.merge_late_records(table, late_df)
    assert table.read().count() == 0


def test_applying_metric_changes_is_idempotent(spark, tmp_path):
    records = [
        view(contract, "VOD", 1, 5, record_id=contract)
        for contract in ("same", "gone", "less")
    ]
    log_df = log(spark, *records, view("less", "SPORT", 2, 1))
    deliveries = [delivery(1, "gone", 1, 5), delivery(2, "less", 1, None)]
    late_df = make_df(spark, "content_late", deliveries)

    changes_df = late_records.update_key_metrics(log_df, late_df, tmp_path)
    assert row_multiset(changes_df.select("Contract", "change")) == row_multiset(
        [("c", "insert"), ("gone", "delete"), ("less", "update")]
    )
    table = KeyedTable(spark, tmp_path, ["Contract"])
    late_records.apply_metric_changes(table, changes_df)
    assert row_multiset(table.read()) == row_multiset(
        [
            ("same", 5, "Feature film", 1),
            ("c", 5, "Feature film", 1),
            ("less", 1, "Sport", 1),
        ]
    )
    assert late_records.update_key_metrics(log_df, late_df, tmp_path).collect() == []


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_incremental_late_batches_match_single_batch_metrics(spark, tmp_path, order):
    log_df = log(
        spark, *[view(contract, "VOD", 1, 1, record_id=contract) for contract in "abc"]
    )
    batches = [
        ("a", payload("a", "VOD", 100)),
        ("b", None),
        ("b", payload("a", "SPORT", 7)),
    ]
    for hour in order:
        record_id, source = batches[hour]
        late_df = make_df(
            spark,
            "content_late",
            [(hour, at(3_600 * hour), record_id, april(1), source)],
        )
        late_records.update_key_metrics(log_df, late_df, tmp_path)
    metrics_df = KeyedTable(spark, tmp_path, ["Contract"]).read()
    assert row_multiset(metrics_df) == row_multiset(
        [("a", 107, "Feature film", 2), ("c", 1, "Feature film", 1)]
    )


def test_reaggregates_only_contracts_affected_by_batch(spark, tmp_path):
    late_df = make_df(spark, "content_late", [delivery(1, "new", 1, 5)])
    late_records.update_key_metrics(
        log(spark, view("other", "VOD", 1, 1)), late_df.limit(0), tmp_path
    )
    changes_df = late_records.update_key_metrics(
        log(spark, view("other", "VOD", 1, 9)), late_df, tmp_path
    )
    assert row_multiset(changes_df.select("Contract", "change")) == row_multiset(
        [("c", "insert")]
    )


def test_daily_history_merges_match_full_load(spark, tmp_path):
    keyword_map_df = make_df(
        spark, "keyword_category", entries(("a", "Action"), ("d", "Drama"))
    )
    days = [june(1), june(6), june(7), june(9), june(13)]
    searches_by_user = {
        "returns": ["a", "d", "", "aa", ""],
        "leaves": ["a", "a", "dd", "", "d"],
        "wavers": ["a", "a", "dd", "aa", "d"],
        "joins": ["", "", "", "d", ""],
    }
    events = [
        make_event(u, k, day)
        for u, texts in searches_by_user.items()
        for day, t in zip(days, texts)
        for k in t
    ]
    for day in days:
        cumulative_df = make_df(
            spark, "search_log", [row for row in events if row["folder_date"] <= day]
        )
        daily_df = genre_history.merge_weeks(
            cumulative_df, keyword_map_df, tmp_path / "daily"
        )
    assert row_multiset(daily_df) == row_multiset(
        genre_history.merge_weeks(cumulative_df, keyword_map_df, tmp_path / "once")
    )
    assert ("returns", june(-1), None, "Action", 2) in row_multiset(daily_df)


def test_weekly_history_merges_match_full_load(spark, tmp_path, awkward_dir):
    sources = tables.search_log(spark, awkward_dir), tables.keyword_map(
        spark, awkward_dir
    )
    for sunday in (june(5), june(12), june(12), june(5), june(26), None):
        genre_history.merge_weeks(*sources, tmp_path / "weekly", through=sunday)
    weekly_df = genre_history.merge_weeks(*sources, tmp_path / "weekly")
    assert row_multiset(weekly_df) == row_multiset(
        genre_history.merge_weeks(*sources, tmp_path / "once")
    )
    with pytest.raises(ValueError, match="Sunday"):
        genre_history.merge_weeks(*sources, tmp_path / "weekly", through=june(6))
