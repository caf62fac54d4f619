import re

import pytest

from tests.builders import (
    april,
    at,
    row_multiset,
    append_search_events,
    view,
    make_viewing_line,
    write_lines,
    write_tables,
)
from tests.test_jobs import write_keyword_map
from tests.test_search_trend import EVENTS, KEYWORD_MAP, EXPECTED_TRENDS
from viewlens import catalog, cli
from viewlens.sinks.tables import KeyedTable, StoredTable, read_table
from viewlens.streaming.search import get_trend_table

PERIOD_ARGS = ("--before", "20220601", "20220614", "--after", "20220701", "20220714")


def run(*args):
    cli.main([str(arg) for arg in args])


@pytest.fixture
def searches(spark, tmp_path):
    return "--input", append_search_events(tmp_path / "searches", EVENTS)


@pytest.fixture
def archive(spark, tmp_path):
    rows_by_table = {
        "content_log": [
            view("c", "VOD", 1, 5, record_id="withdrawn"),
            view("d", "VOD", 2, 5),
        ],
        "content_late": [(1, at(0), "withdrawn", april(1), None)],
        "search_log": EVENTS,
        "keyword_category": KEYWORD_MAP,
    }
    return "--data", write_tables(tmp_path / "archive", **rows_by_table)


def test_label_keywords_from_files(spark, tmp_path, searches):
    map_file = write_keyword_map(tmp_path / "map.csv")
    command = (
        "label-keywords",
        *searches,
        *PERIOD_ARGS,
        "--map",
        map_file,
        "--output",
        tmp_path,
    )
    run(*command)
    write_lines(tmp_path / "sheets" / "1.csv", "No,keyword,category", "1,zzz,Quiz")
    run(*command, "--sheets", tmp_path / "sheets")
    trends_df = StoredTable(spark, tmp_path / "search_trend").read()
    assert ("Quiz-Romantic",) in row_multiset(trends_df.select("Previous"))


def test_warehouse_profile_and_compaction_commands(spark, tmp_path, searches, archive):
    day_args = "--days", "20220402", "20220430"
    run(
        "refresh-warehouse",
        *archive,
        *day_args,
        *PERIOD_ARGS,
        "--output",
        tmp_path,
        "--run-id",
        "monday"
    )
    run("update-profile", *archive, *day_args, "--output", tmp_path / "profile")
    run("compact-search-log", *searches, "--output", tmp_path / "events")
    assert row_multiset(
        StoredTable(spark, tmp_path / "search_trend").read()
    ) == row_multiset(EXPECTED_TRENDS)
    profile_df = KeyedTable(spark, tmp_path / "profile", ["Contract"]).read()
    assert row_multiset(profile_df) == row_multiset(
        StoredTable(spark, tmp_path / "viewing_profile").read()
    )
    assert StoredTable(spark, tmp_path / "events").read().count() == 12


def test_viewing_load_commands(spark, tmp_path, archive):
    write_lines(
        tmp_path / "viewing" / "20220402.json", make_viewing_line("c", "SPORT", 5), ""
    )
    day_args = "--days", "20220402", "20220402"
    run(
        "ingest-viewing-files",
        "--input",
        tmp_path / "viewing",
        *day_args,
        "--output",
        tmp_path
    )
    run("load-daily-durations", *archive, *day_args, "--output", tmp_path / "daily")
    for _ in range(2):
        run("merge-late-records", *archive, "--output", tmp_path / "log")
    assert row_multiset(read_table(spark, tmp_path / "records")) == row_multiset(
        [(april(2), "ok", "c", "SPORT", 5)]
    )
    assert read_table(spark, tmp_path / "quarantine").first().status == "blank"
    assert row_multiset(read_table(spark, tmp_path / "daily")) == row_multiset(
        [("d", "Feature film", april(2), 5)]
    )
    assert row_multiset(
        read_table(spark, tmp_path / "log").select("_source.Contract")
    ) == row_multiset([("d",)])


def test_search_load_commands(spark, tmp_path, archive):
    run(
        "update-genre-history",
        *archive,
        "--through",
        "20220605",
        "--output",
        tmp_path / "history"
    )
    assert (
        read_table(spark, tmp_path / "history").filter("valid_to IS NULL").count() == 4
    )
    write_lines(tmp_path / "sheets" / "1.csv", "No,keyword,category", "1,ZZZ,Quiz")
    sheet_args = "--sheets", tmp_path / "sheets"
    run(
        "upsert-map",
        "--map",
        write_keyword_map(tmp_path / "map.csv"),
        *sheet_args,
        "--output",
        tmp_path
    )
    assert ("zzz", "Quiz") in row_multiset(read_table(spark, tmp_path / "keyword_map"))


def test_stream_command(spark, tmp_path, searches):
    command = "stream", "search-trend", *searches, "--output", tmp_path
    with pytest.raises(SystemExit, match="--map"):
        run(*command)
    run(*command, "--map", write_keyword_map(tmp_path / "map.csv"))
    assert get_trend_table(spark, tmp_path).read().count() == 7


def test_named_queries_are_listed_and_run(spark, tmp_path, archive, capsys):
    run("list")
    listed_queries = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed_queries.keys() == catalog.queries().keys()
    run("describe", "search_trend")
    assert "Trending_type" in capsys.readouterr().out
    run("query", "search_trend", *archive, "--output", tmp_path)
    assert row_multiset(spark.read.parquet(str(tmp_path / "result"))) == row_multiset(
        EXPECTED_TRENDS
    )


def test_query_derives_column_names_from_custom_periods(spark, tmp_path, archive):
    periods = "periods=July:20220701-20220714,Spring:20220301-20220630"
    run("query", "keyword_movers", *archive, "--set", periods, "--output", tmp_path)
    movers_df = spark.read.parquet(str(tmp_path / "result"))
    assert ("zzz", 0, 5) in row_multiset(
        movers_df.select("keyword", "submits_july", "submits_spring")
    )
    for invalid_setting in ("period=x:20220701-20220714", "periods=20220701"):
        with pytest.raises(SystemExit, match="no setting|not written as"):
            run("query", "keyword_movers", *archive, "--set", invalid_setting)


def test_documented_settings_round_trip_to_defaults():
    for query in catalog.queries().values():
        settings = re.findall(
            r"^--set (.*)", catalog.get_description(query), re.MULTILINE
        )
        defaults = [value for value in query.__defaults__ or () if value is not None]
        assert list(catalog.parse_settings(query, settings).values()) == defaults
