import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import count, raise_error

from tests.builders import april, row_multiset, make_df
from viewlens.sinks.tables import KeyedTable, StoredTable, read_table

EDGE_CASE_STRINGS = [None, "", " a ", "a\nb", "a\r\nb", '"', "a\\", '\\"']
EDGE_CASE_STRINGS += ["x,y", "\\N", "#a", "\U0001f3ac", "\uffff"]


def days(spark, *rows):
    return make_df(spark, "Date date, n int", [(april(day), n) for day, n in rows])


def test_replace_partitions_writes_and_clears_only_target_partitions(spark, tmp_path):
    table = StoredTable(spark, tmp_path / "my table", partition_by="Date")
    table.overwrite(days(spark, (1, 1), (2, 2), (3, 3)), {"first": 1})
    snapshot_df = table.read()
    untouched_folder = table.folders()["2022-04-03"]
    table.replace_partitions(
        days(spark, (1, 10), (4, 4)), map(april, (1, 2, 4)), {"second": 2}
    )

    assert row_multiset(table.read()) == row_multiset(
        days(spark, (1, 10), (3, 3), (4, 4))
    )
    assert row_multiset(table.read([april(2), april(3)])) == row_multiset(
        days(spark, (3, 3))
    )
    assert table.folders()["2022-04-03"] == untouched_folder
    assert table.notes() == {"first": 1, "second": 2}
    assert row_multiset(snapshot_df) == row_multiset(
        days(spark, (1, 1), (2, 2), (3, 3))
    )


def test_failed_writes_leave_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, tmp_path, partition_by="Date")
    table.overwrite(days(spark, (1, 1)), {"run": 1})
    error = raise_error("broken").cast("int")
    failing_df = days(spark, (1, 2)).repartition(2).withColumn("n", error)
    with pytest.raises(PySparkException, match="broken"):
        table.overwrite(failing_df, {"run": 2})
    with pytest.raises(ValueError, match="outside"):
        table.replace_partitions(days(spark, (1, 2)), [april(2)])
    assert row_multiset(table.read()) == row_multiset(days(spark, (1, 1)))
    assert table.notes() == {"run": 1}


@pytest.mark.parametrize("partition_by", [None, "Date"])
def test_superseded_folders_contain_exactly_the_unreferenced_files(
    spark, tmp_path, partition_by
):
    table = StoredTable(spark, tmp_path, partition_by)
    table.overwrite(days(spark, (1, 0)))
    table.overwrite(days(spark, (1, 1), (2, 2)))
    if partition_by:
        table.replace_partitions(days(spark, (2, 3)), [april(2)])

    def list_parquet_files(*folders):
        return {
            f"file://{file}"
            for folder in folders
            for file in Path(folder).rglob("*.parquet")
        }

    active_files = set(table.read().inputFiles())
    assert active_files < list_parquet_files(tmp_path)
    assert (
        list_parquet_files(*table.superseded_folders())
        == list_parquet_files(tmp_path) - active_files
    )


def test_remove_superseded_deletes_only_folders_written_by_current_run(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path, partition_by="Date")
    table.overwrite(days(spark, (1, 1), (2, 2)))
    previous_run_folder = str(tmp_path / "data" / table.folders()["2022-04-01"])
    monkeypatch.setattr("viewlens.storage.files._own_folders", set())
    table.replace_partitions(days(spark, (1, 3), (3, 3)), [april(1), april(3)])
    table.replace_partitions(days(spark, (1, 4)), [april(1)])
    assert (
        table.remove_superseded() == table.superseded_folders() == [previous_run_folder]
    )
    assert row_multiset(table.read()) == row_multiset(
        days(spark, (1, 4), (2, 2), (3, 3))
    )


def test_latest_version_is_found_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(spark, tmp_path)
    table.overwrite(spark.range(1))
    manifest = json.loads((tmp_path / "versions" / "00000001.json").read_text())
    monkeypatch.delattr("viewlens.storage.files.list_names")
    for version in range(2, 70):
        text = json.dumps(manifest | {"notes": {"number": version}})
        (tmp_path / "versions" / f"{version:08d}.json").write_text(text)
        assert table.notes() == {"number": version}


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, tmp_path).read()


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    table, expected = KeyedTable(spark, tmp_path, ["key"], compact_after=3), {}
    merges = [
        {"a": 1, "b": 1, None: 1},
        {"a": 2, "b": None},
        {},
        {"b": 3, None: None},
        {"z": None},
    ]
    for changes in merges:
        rows = [(key, n, n is None) for key, n in changes.items()]
        table.merge(make_df(spark, "key string, n int, is_deleted boolean", rows))
        expected = {key: n for key, n in (expected | changes).items() if n is not None}
        assert row_multiset(table.read()) == row_multiset(expected.items())
        assert row_multiset(read_table(spark, tmp_path)) == row_multiset(
            expected.items()
        )
    assert row_multiset(
        table.read(matching=make_df(spark, "key string", [("b",)] * 2))
    ) == row_multiset([("b", 3)])


def test_small_merges_do_not_rewrite_large_keyed_table(spark, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], compact_after=3)
    table.overwrite(spark.range(100_000))
    base_files = set(table.read().inputFiles())
    for row_id in range(4):
        table.merge(make_df(spark, "id long, is_deleted boolean", [(row_id, True)]))
    assert base_files < set(table.read().inputFiles())
    assert len(StoredTable(spark, tmp_path).folders()) == 2
    assert tuple(table.read().agg(F.min("id"), count("*")).first()) == (4, 99_996)
