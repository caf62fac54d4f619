"""End-to-end job tests, from input files to outputs. Malformed input lines are synthetic."""

import pytest

from tests.builders import (
    april,
    at,
    row_multiset,
    entries,
    make_event,
    make_df,
    june,
    append_search_events,
    view,
    make_viewing_line,
    write_lines,
)
from tests.test_search_trend import EVENTS, KEYWORD_MAP
from viewlens.periods import SEARCH_PERIODS, Period
from viewlens.plans import ingest, labelling
from viewlens.sinks.tables import StoredTable, read_table


def write_keyword_map(path):
    lines = [
        f"{n},{row['keyword']},{row['category']}" for n, row in enumerate(KEYWORD_MAP)
    ]
    return write_lines(path, "\ufeffNo,keyword,category", *lines)


def test_labelling_rejects_resume_with_different_periods(spark, tmp_path):
    events = make_df(spark, "search_log", EVENTS)
    keyword_map = make_df(spark, "keyword_category", KEYWORD_MAP)
    labelling.run_labelling(events, keyword_map, tmp_path)
    other_periods = SEARCH_PERIODS[0], Period("later", june(15), june(30))
    with pytest.raises(ValueError, match="another folder"):
        labelling.run_labelling(events, keyword_map, tmp_path, periods=other_periods)


def test_ingest_partitions_valid_lines_by_day_and_quarantines_invalid_lines(
    spark, tmp_path
):
    valid_line = make_viewing_line("c", "VOD", 5)
    lines = [
        (1, "20220401.json", valid_line),
        (2, "20220401.json", " {cut"),
        (3, "x.tmp", valid_line),
    ]
    ingest.ingest_viewing_lines(make_df(spark, "content_lines", lines), tmp_path)
    assert list(StoredTable(spark, tmp_path / "records").folders()) == ["2022-04-01"]
    assert row_multiset(
        StoredTable(spark, tmp_path / "quarantine").read()
    ) == row_multiset(
        [(*lines[1], april(1), "malformed"), (*lines[2], None, "bad_name")]
    )


def test_reingesting_a_day_overwrites_only_its_record_and_quarantine_partitions(
    spark, tmp_path
):
    def ingest_day(day, *raw_lines):
        lines = [
            (n, f"{april(day):%Y%m%d}.json", text) for n, text in enumerate(raw_lines)
        ]
        period = Period("day", april(day), april(day))
        return ingest.ingest_viewing_lines(
            make_df(spark, "content_lines", lines), tmp_path, period
        )

    ingest_day(1, make_viewing_line("c", "VOD", 1), "{cut")
    ingest_day(2, make_viewing_line("c", "VOD", 2), "{cut")
    assert ingest_day(2, make_viewing_line("c", "VOD", 3)).count() == 1
    records = StoredTable(spark, tmp_path / "records").read()
    assert row_multiset(records.select("Date", "TotalDuration")) == row_multiset(
        [(april(1), 1), (april(2), 3)]
    )
    quarantine = StoredTable(spark, tmp_path / "quarantine").read()
    assert row_multiset(quarantine.select("Date")) == row_multiset([(april(1),)])


def test_compaction_deduplicates_events_and_partitions_by_plausible_date(
    spark, tmp_path
):
    def make_delivery(event_id, day, time):
        return make_event(None, "a", june(day), time=time, event_id=event_id)

    deliveries = [make_delivery(1, day, at(86_399)) for day in (8, 8, 9)]
    deliveries += [
        make_delivery(2, 9, at(0)),
        make_delivery(3, 9, None),
        make_delivery(4, 0, at(0)),
    ]
    logs = append_search_events(tmp_path / "logs", deliveries)
    for _ in range(2):
        events = ingest.compact_search_log(spark, logs, tmp_path / "events")
    assert row_multiset(
        events.select("event_id", "first_folder", "event_date", "deliveries")
    ) == row_multiset(
        [
            (1, june(8), june(1), 3),
            (2, june(9), june(9), 1),
            (3, june(9), june(9), 1),
            (4, june(0), june(0), 1),
        ]
    )
    assert len(events.inputFiles()) == 3
