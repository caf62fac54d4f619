"""Test archive ingestion, downstream reads and customer data erasure."""

import json

import pyarrow.dataset
import pytest

from tests.builders import (
    april,
    at,
    row_multiset,
    make_event,
    make_df,
    july,
    june,
    append_search_events,
    payload,
    view,
    write_lines,
    write_tables,
)
from tests.test_cli import run
from viewlens.periods import Period
from viewlens.plans import archive, erasure
from viewlens.search.queries import search_trend
from viewlens.sinks.tables import StoredTable, read_table
from viewlens.viewing.queries import most_watch_shift


def line(record_id, app, seconds):
    return json.dumps({"_id": record_id, "_source": payload("c", app, seconds)})


@pytest.fixture
def folders(spark, tmp_path):
    """Return the viewing and search landing directories and an archive loaded from them."""
    viewing_dir = tmp_path / "viewing"
    write_lines(
        viewing_dir / "20220401.json",
        line("a", "VOD", 5),
        line(7, "VOD", -1),
        "no JSON",
    )
    write_lines(viewing_dir / "20220420.json", line("b", "SPORT", 3))
    write_lines(viewing_dir / "20220505.json", line("c", "CHILD", 9))
    write_lines(viewing_dir / "20220431.json", line("d", "VOD", 1))
    events = [
        make_event("u", "lake"),
        make_event("u", "lake", july(1)),
        make_event("u", None, june(20)),
    ]
    folders = (
        str(viewing_dir),
        append_search_events(tmp_path / "search", events),
        str(tmp_path / "archive"),
    )
    map_file = write_lines(tmp_path / "map.csv", "category,keyword", "Drama,lake")
    archive.archive_deliveries(spark, *folders, map_file=map_file)
    return folders


def test_reloading_day_overwrites_only_its_partition(spark, tmp_path, folders):
    log_table = archive.archived_table(spark, folders[2], "content_log")
    before = log_table.folders()
    first_day = Period("again", april(1), april(2))
    metrics = archive.archive_deliveries(
        spark, *folders, [first_day], [Period("b", june(1), june(1))]
    )
    assert row_multiset(metrics) == row_multiset(
        [
            ("viewing", april(1), 2, 1, 2, 1, 1, 1, 4, 0),
            ("search", june(1), 1, 0, 1, 1, 0, 1, 0, 1),
        ]
    )
    assert [
        day for day, folder in log_table.folders().items() if before[day] != folder
    ] == ["2022-04-01"]
    assert row_multiset(log_table.read().select("_id", "_source.Mac")) == row_multiset(
        (record_id, "box") for record_id in "a7bc"
    )
    assert (
        read_table(spark, tmp_path / "archive" / archive.QUARANTINE_TABLE).first().line
        == "no JSON"
    )
    misnamed_df = read_table(spark, tmp_path / "archive" / archive.MISNAMED_TABLE)
    assert row_multiset(misnamed_df) == row_multiset([("viewing", "20220431.json")])


def test_archive_reports_prune_date_partitions(spark, tmp_path, folders):
    out_of_range_files = [
        *tmp_path.rglob("*=2022-05-05/*.parquet"),
        *tmp_path.rglob("*=2022-06-20/*.parquet"),
    ]
    assert len(out_of_range_files) == 2
    for file in out_of_range_files:
        file.write_bytes(b"damaged for this test")
    assert {"Feature film", "Sport"} <= set(most_watch_shift(spark, folders[2]).first())
    assert search_trend(spark, folders[2]).first().Trending_type == "Unchanged"


def test_merges_late_records_into_copy_of_archived_log(spark, tmp_path, folders):
    late_dir = write_tables(
        tmp_path / "late", content_late=[(1, at(0), "a", april(1), None)]
    )
    run(
        "merge-late-records",
        "--data",
        folders[2],
        "--late",
        late_dir,
        "--output",
        tmp_path / "merged",
    )
    assert row_multiset(
        read_table(spark, tmp_path / "merged").select("_id")
    ) == row_multiset("7bc")


@pytest.fixture
def customers(spark, tmp_path):
    """Build an archive where every record belonging to contract 'gone' contains that string."""
    user_contracts = [("gone user", "gone", at(1)), ("gone user", "c", at(0))]
    user_contracts += [("moved", "gone", None), ("moved", "c", at(0))]
    rows_by_table = {
        "content_log": [view("gone", "VOD", day, 1) for day in (1, 2)]
        + [view(None, "VOD", 2, 1), view("0", "VOD", 3, 1)],
        "content_late": [(1, at(0), "r", april(1), payload("gone", "VOD", 1))],
        "search_log": [
            make_event(user, "lake") for user in ("gone user", "moved", None)
        ],
        "user_contracts": user_contracts,
    }
    archive.import_tables(
        spark,
        write_tables(tmp_path / "plain", **rows_by_table),
        tmp_path / "archive",
        rows_by_table,
    )
    return tmp_path / "archive"


def requests(spark):
    return make_df(spark, "Contract string", [("gone",), ("gone",), ("0",), (None,)])


def test_erasure_purges_customer_and_preserves_other_data(spark, customers, scattered):
    log_table = StoredTable(spark, customers / "content_log")
    unaffected_partition = log_table.folders()["2022-04-03"]
    result = erasure.erase_customers(customers, requests(spark))
    assert row_multiset(result.account) == row_multiset(
        [
            ("content_log", april(1), 1, 0, 0),
            ("content_log", april(2), 1, 1, 0),
            ("content_log", april(3), 0, 1, 1),
            ("content_late", april(1), 1, 0, 0),
            ("search_log", june(1), 1, 2, 1),
            ("user_contracts", None, 3, 1, 1),
        ]
    )
    assert log_table.folders()["2022-04-03"] == unaffected_partition
    assert result.folders_to_delete == []
    for file in customers.rglob("*.parquet"):
        assert "gone" not in str(pyarrow.dataset.dataset(file).to_table().to_pylist())


def test_interrupted_erasure_completes_on_rerun(spark, customers, monkeypatch):
    def interrupt(*_):
        raise InterruptedError

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "overwrite", interrupt)
        erasure.erase_customers(customers, requests(spark))
    monkeypatch.setattr("viewlens.storage.files._own_folders", set())
    result = erasure.erase_customers(customers, requests(spark))
    user_contracts = StoredTable(spark, customers / "user_contracts")
    assert row_multiset(
        user_contracts.read().select("user_id", "contract")
    ) == row_multiset([("moved", "c")])
    assert result.folders_to_delete == user_contracts.superseded_folders() != []
