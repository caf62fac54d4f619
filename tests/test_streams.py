"""Test streams with shuffled edge-case rows, a failure after a batch write, and a restart."""

import os
from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    make_arrow_table,
    at,
    row_multiset,
    entries,
    make_event,
    make_df,
    july,
    june,
    append_search_events,
    read_tables,
    session_settings,
    make_viewing_line,
    write_lines,
)
from tests.comparison import fetch_sql_rows
from viewlens import schemas
from viewlens.sinks.tables import StoredTable, read_table
from viewlens.sources import tables
from viewlens.streaming import quits, running, search, sources, viewing


def collect_utc_rows(df):
    """Collect rows into a multiset with timestamps in UTC."""
    return row_multiset(row.values() for row in df.toArrow().to_pylist())


def make_shuffled_batches(folder, table_name, parts=3):
    rows = read_tables(folder)[table_name]
    Random(8).shuffle(rows)
    return [rows[offset::parts] for offset in range(parts)]


def run_with_batch_replay(start_stream, write_input, parts, table_name):
    """Write and process each input batch, failing the second after commit to force a replay."""
    original_replace = StoredTable.replace_partitions

    def commit_then_fail(table, *args, **kwargs):
        original_replace(table, *args, **kwargs)
        if table.path.endswith(table_name):
            raise InterruptedError("stopped after storing")

    for batch_index, batch in enumerate(parts):
        write_input(batch_index, batch)
        if batch_index == 1:
            with pytest.MonkeyPatch.context() as patch:
                patch.setattr(StoredTable, "replace_partitions", commit_then_fail)
                with pytest.raises(
                    StreamingQueryException, match="stopped after storing"
                ):
                    start_stream().awaitTermination()
        else:
            start_stream().awaitTermination()


def run_search_stream(spark, tmp_path, folder, start_stream, table_name):
    landing_dir = tmp_path / "landing"
    run_with_batch_replay(
        lambda: start_stream(sources.search_log(spark, landing_dir)),
        lambda _, batch: append_search_events(landing_dir, batch),
        make_shuffled_batches(folder, "search_log"),
        table_name,
    )


def test_content_ingest(spark, tmp_path, awkward_dir):
    landing_dir = tmp_path / "landing"

    def write_input(batch_index, rows):
        for file_name in {row["file_name"] for row in rows}:
            lines = [row["line"] for row in rows if row["file_name"] == file_name]
            write_lines(landing_dir / file_name / f"part-{batch_index}", *lines)

    run_with_batch_replay(
        lambda: viewing.start_content_ingest(
            sources.viewing_lines(spark, landing_dir), tmp_path
        ),
        write_input,
        make_shuffled_batches(awkward_dir, "content_lines"),
        "daily",
    )
    daily_sql = "SELECT Contract, Type, Date, count(*), sum(TotalDuration) FROM line_views GROUP BY ALL"
    assert row_multiset(
        viewing.get_daily_table(spark, tmp_path).read()
    ) == row_multiset(fetch_sql_rows(daily_sql, awkward_dir))
    quarantine_sql = """
        SELECT file_name, status, line, count(*) FROM line_statuses
        WHERE status <> 'ok' GROUP BY ALL
    """
    quarantine = viewing.get_quarantine_table(spark, tmp_path).read()
    totals = quarantine.groupBy("file_name", "status", "line").sum("lines")
    assert row_multiset(totals) == row_multiset(
        fetch_sql_rows(quarantine_sql, awkward_dir)
    )


def test_viewing_profile(spark, tmp_path, awkward_dir):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_input(batch_index, records):
        pq.write_table(
            make_arrow_table(schemas.CONTENT_LOG, records),
            landing_dir / f"{batch_index}.parquet",
        )

    run_with_batch_replay(
        lambda: viewing.start_viewing_profile(
            sources.viewing_log(spark, landing_dir), tmp_path
        ),
        write_input,
        make_shuffled_batches(awkward_dir, "content_log"),
        "profile",
    )
    sql = """
        SELECT * EXCLUDE (scope, total_seconds) FROM profiles JOIN (
            SELECT Contract, list_sort(list(DISTINCT (Date, Type)))[5][1]
            FROM views GROUP BY Contract
        ) USING (Contract)
        WHERE scope = 'all'
    """
    profiles = viewing.get_profile_table(spark, tmp_path).read()
    assert row_multiset(profiles) == row_multiset(fetch_sql_rows(sql, awkward_dir))


def test_search_dedup(spark, tmp_path, awkward_dir):
    keyword_map = tables.keyword_map(spark, awkward_dir)
    batch_count = 0
    for batch in make_shuffled_batches(awkward_dir, "search_log", parts=2):
        events = sources.search_log(
            spark, append_search_events(tmp_path / "landing", batch), 12
        )
        stream = search.start_search_dedup(events, keyword_map, tmp_path)
        stream.awaitTermination()
        batch_count += len(stream.recentProgress)
    sql = """
        SELECT DISTINCT event_id, event_time, user_id, keyword, genre
        FROM submitted LEFT JOIN genres USING (keyword)
    """
    assert batch_count == 4
    assert collect_utc_rows(
        search.read_deduplicated_submits(spark, tmp_path)
    ) == row_multiset(fetch_sql_rows(sql, awkward_dir))


def test_hourly_top_keywords(spark, tmp_path, awkward_dir):
    def start_stream(events):
        return search.start_hourly_top_keywords(events, tmp_path)

    run_search_stream(spark, tmp_path, awkward_dir, start_stream, "board")
    counts_by_hour = defaultdict(Counter)
    for time, keyword in fetch_sql_rows(
        "SELECT event_time, lowered FROM submitted", awkward_dir
    ):
        if time:
            counts_by_hour[time.replace(minute=0, second=0, microsecond=0)][
                keyword
            ] += 1
    expected = [
        (hour, rank, keyword, counts[keyword])
        for hour, counts in counts_by_hour.items()
        for rank, keyword in enumerate(
            sorted(counts, key=lambda k: (-counts[k], k))[:10], 1
        )
    ]
    assert collect_utc_rows(
        search.get_leaderboard_table(spark, tmp_path).read()
    ) == row_multiset(expected)


def test_search_trend(spark, tmp_path, awkward_dir):
    def start_stream(events):
        return search.start_search_trend(
            events, tables.keyword_map(spark, awkward_dir), tmp_path
        )

    run_search_stream(spark, tmp_path, awkward_dir, start_stream, "trend")
    sql = """
        SELECT user_id, month, keyword, genre, count(*) AS submits
        FROM submitted JOIN genres USING (keyword) WHERE user_id IS NOT NULL GROUP BY ALL
    """
    top_by_user_month = {}
    for row in sorted(
        fetch_sql_rows(sql, awkward_dir), key=lambda row: (-row[4], row[2])
    ):
        top_by_user_month.setdefault(row[:2], row)
    expected = []
    for (user, month), row in top_by_user_month.items():
        previous_row = top_by_user_month.get(
            (user, (month - timedelta(days=1)).replace(day=1))
        )
        same_genre = previous_row and row[3] is not None and row[3] == previous_row[3]
        expected.append(
            (*row, previous_row and ("Unchanged" if same_genre else "Changed"))
        )
    assert row_multiset(search.get_trend_table(spark, tmp_path).read()) == row_multiset(
        expected
    )


def test_unrecovered_quits(spark, tmp_path, awkward_dir):
    def start_stream(events):
        return quits.start_unrecovered_quits(events, tmp_path)

    run_search_stream(spark, tmp_path, awkward_dir, start_stream, "quits")
    sql = """
        SELECT category, event_id, user_id, event_time, keyword FROM search_log
        WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    """
    events = fetch_sql_rows(sql, awkward_dir)
    enter_events = [
        (user, time) for action, _, user, time, _ in events if action == "enter"
    ]
    expected = {
        (event_id, user, time, keyword)
        for action, event_id, user, time, keyword in events
        if action == "quit"
        and not any(
            u == user and 0 <= (t - time).total_seconds() <= 300
            for u, t in enter_events
        )
    }
    assert collect_utc_rows(quits.unrecovered_quits(spark, tmp_path)) == row_multiset(
        expected
    )


def test_running_stream_retracts_quit_on_late_enter_event(spark, tmp_path):
    quit_events = [
        make_event("u", keyword, action="quit", time=at(n))
        for n, keyword in enumerate("ab")
    ]
    landing_dir = append_search_events(tmp_path / "landing", quit_events)
    stream = quits.start_unrecovered_quits(
        sources.search_log(spark, landing_dir), tmp_path, "1 second"
    )
    try:
        stream.processAllAvailable()
        assert quits.unrecovered_quits(spark, tmp_path).count() == 2
        staging_dir = append_search_events(
            tmp_path / "arriving", [make_event("u", None, time=at(301))]
        )
        for file in (tmp_path / "arriving").rglob("*.parquet"):
            file.rename(str(file).replace(staging_dir, landing_dir))
        stream.processAllAvailable()
        assert row_multiset(
            quits.unrecovered_quits(spark, tmp_path).select("keyword")
        ) == row_multiset([("a",)])
    finally:
        stream.stop()


def test_batches_use_aqe_without_changing_session_config(spark, tmp_path):
    landing_dir = append_search_events(
        tmp_path / "landing", [make_event("u", "a"), make_event("u", "a", july(1))]
    )
    counts = (
        sources.search_log(spark, landing_dir, files_per_batch=1)
        .groupBy("keyword")
        .count()
    )
    original_conf = spark.conf.getAll
    recorded_batches = []

    def record_batch(batch_df, _batch_id):
        recorded_batches.append(
            (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled"),
                row_multiset(batch_df),
            )
        )

    stream = running.start_foreach_batch(counts, record_batch, tmp_path, None)
    stream.awaitTermination()
    assert recorded_batches == [
        ("true", row_multiset([("a", 1)])),
        ("true", row_multiset([("a", 2)])),
    ]
    assert "rocksdb" in stream.lastProgress.json
    assert spark.conf.getAll == original_conf


def test_late_file_with_old_modification_time_is_processed(spark, tmp_path):
    def run_stream():
        search.start_hourly_top_keywords(events, tmp_path).awaitTermination()

    landing_dir = tmp_path / "landing"
    events = sources.search_log(
        spark, append_search_events(landing_dir, [make_event("u", "a", time=at(0))])
    )
    run_stream()
    append_search_events(landing_dir, [make_event("u", "a", july(1), time=at(1))])
    for file in (landing_dir / "20220701").iterdir():
        os.utime(file, (at(0).timestamp(),) * 2)
    run_stream()
    assert search.get_leaderboard_table(spark, tmp_path).read().first().submits == 2


def test_table_is_readable_before_first_file_and_schema_is_stable(spark, tmp_path):
    def refresh_leaderboard():
        search.start_hourly_top_keywords(events, tmp_path).awaitTermination()
        return read_table(spark, tmp_path / "board")

    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    events = sources.search_log(spark, landing_dir)
    before_df = refresh_leaderboard()
    append_search_events(landing_dir, [make_event("u", "a", time=at(0))])
    after_df = refresh_leaderboard()
    assert (before_df.count(), after_df.count()) == (0, 1)
    assert before_df.schema == after_df.schema


def assert_untouched_partitions_not_read(
    spark, table_path, ingest, affected_partitions
):
    """Corrupt every data file outside the affected partitions so that reading one would fail."""
    table = StoredTable(spark, table_path)
    untouched_folders = {
        k: v for k, v in table.folders().items() if not k.endswith(affected_partitions)
    }
    assert len(untouched_folders) >= 57
    for folder in untouched_folders.values():
        for file in (table_path / "data" / folder).glob("*.parquet"):
            file.write_bytes(b"damaged for this test")
    ingest()
    assert untouched_folders.items() < table.folders().items()


@pytest.mark.parametrize(
    "start, table",
    [
        (search.start_hourly_top_keywords, "board"),
        (quits.start_unrecovered_quits, "quits"),
    ],
)
def test_search_batch_reads_only_affected_partitions(spark, tmp_path, start, table):
    def ingest(days=(30,)):
        offsets = {"enter": 1_000, "quit": 5_000}
        rows = [
            make_event("u", "a", action=a, time=at(86_400 * d + offsets[a]))
            for d in days
            for a in offsets
        ]
        events = sources.search_log(
            spark, append_search_events(tmp_path / "landing", rows)
        )
        start(events, tmp_path).awaitTermination()

    ingest(range(60))
    assert_untouched_partitions_not_read(spark, tmp_path / table, ingest, "2022-07-01")


def test_viewing_batch_reads_only_affected_partitions(spark, tmp_path):
    def ingest(days=(1,)):
        for day in days:
            file = (
                tmp_path / "landing" / f"{june(day):%Y%m%d}.json" / f"part-{len(days)}"
            )
            write_lines(file, make_viewing_line("c", "VOD", 5))
        lines = sources.viewing_lines(spark, tmp_path / "landing")
        viewing.start_content_ingest(lines, tmp_path).awaitTermination()

    ingest(range(60))
    assert_untouched_partitions_not_read(
        spark, tmp_path / "daily", ingest, "2022-06-01"
    )
    assert (
        viewing.get_daily_table(spark, tmp_path).read(periods=[june(1)]).first().records
        == 2
    )


def test_relabelled_keyword_keeps_count_without_reading_unaffected_months(
    spark, tmp_path
):
    def ingest(rows, genre):
        keyword_map = make_df(
            spark, "keyword_category", entries(("a", genre), ("b", "Quiz"))
        )
        events = sources.search_log(
            spark, append_search_events(tmp_path / "landing", rows)
        )
        search.start_search_trend(events, keyword_map, tmp_path).awaitTermination()

    later_events = [make_event("u", "b", july(1 + 31 * month)) for month in range(60)]
    ingest(
        [*later_events, *[make_event("u", keyword) for keyword in "aaaaabbb"]], "Drama"
    )
    assert_untouched_partitions_not_read(
        spark,
        tmp_path / "trend",
        lambda: ingest([make_event("u", keyword) for keyword in "aabbb"], "Quiz"),
        ("2022-06-01", "2022-07-01"),
    )
    trend = search.get_trend_table(spark, tmp_path).read(periods=[june(1), july(1)])
    assert row_multiset(trend) == row_multiset(
        [
            ("u", june(1), "a", "Quiz", 7, None),
            ("u", july(1), "b", "Quiz", 1, "Unchanged"),
        ]
    )


def test_stream_removes_own_superseded_folders_when_enabled(spark, tmp_path):
    landing_dir = append_search_events(
        tmp_path / "landing", [make_event("u", "a"), make_event("u", "b", july(1))]
    )
    events = sources.search_log(spark, landing_dir, 1)
    table = StoredTable(spark, tmp_path / "latest")

    def overwrite_table(batch_df, _batch_id):
        table.overwrite(batch_df)

    with session_settings(spark, {running.REMOVE_SUPERSEDED_SETTING: "true"}):
        running.start_foreach_batch(
            events, overwrite_table, tmp_path, None, "latest"
        ).awaitTermination()
    assert (
        table.read().count() == len(list((tmp_path / "latest" / "data").iterdir())) == 1
    )
