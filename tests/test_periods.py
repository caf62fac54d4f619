from datetime import date

import pytest

from tests.builders import row_multiset, make_df, july, june
from viewlens.periods import (
    JULY,
    JUNE,
    Period,
    assign_period,
    date_spine,
    day_list,
    parse_day,
)


def test_period_bounds_are_inclusive_across_leap_day():
    days = Period.parse("leap", "20240228", "20240301").days()
    assert days == [date(2024, 2, 28), date(2024, 2, 29), date(2024, 3, 1)]


def test_period_with_end_before_start_is_empty(spark):
    reversed_period = Period("backwards", june(2), june(1))
    assert reversed_period.days() == []
    assert date_spine(spark, [reversed_period]).collect() == []


@pytest.mark.parametrize(
    "name", ["20220431", "2022041", "2022-04-01", "202204 1", "20220401.json"]
)
def test_parse_day_rejects_invalid_yyyymmdd_dates(name):
    with pytest.raises(ValueError):
        parse_day(name)


def test_date_spine_deduplicates_days_across_periods(spark):
    periods = [JULY, JUNE, Period("overlap", june(14), june(15))]
    assert len(day_list(periods)) == 29
    assert [row.Date for row in date_spine(spark, periods).collect()] == day_list(
        periods
    )


def test_assign_period_labels_rows_and_drops_out_of_range_dates(spark):
    days = [june(0), june(1), june(14), june(15), july(14), date(2021, 6, 5)]
    df = make_df(spark, "day date", [(day,) for day in days])
    assert row_multiset(assign_period(df, "day", [JUNE, JULY])) == row_multiset(
        [(june(1), "June"), (june(14), "June"), (july(14), "July")]
    )


@pytest.mark.parametrize(
    "other", [Period("x", june(14), june(20)), Period("June", july(1), july(2))]
)
def test_assign_period_rejects_overlaps_and_duplicate_names(spark, other):
    with pytest.raises(ValueError):
        assign_period(make_df(spark, "day date", []), "day", [JUNE, other])
