"""Tests for calendar dimensions and month windows."""

from datetime import date

from tests.support import to_multiset
from tillhouse.operators.calendars import (
    MonthWindow,
    build_date_dimension,
    build_time_dimension,
)


def test_date_dimension_includes_every_day_and_default_row(spark):
    days_by_id = {row.time_day_id: row for row in build_date_dimension(spark).collect()}
    assert len(days_by_id) == 3287 + 1
    assert days_by_id[19000101].day_number_in_week == -1
    new_year_row = days_by_id[20230101]
    assert (new_year_row.day_name, new_year_row.day_number_in_week) == ("Sunday", 0)
    assert (
        new_year_row.year_of_week,
        new_year_row.week_number_in_year,
        new_year_row.week_ending_dt,
    ) == (2022, 52, date(2023, 1, 1))
    leap_year_row = days_by_id[20240210]
    assert (
        leap_year_row.days_in_month,
        leap_year_row.days_in_year,
        leap_year_row.quarter_ending_dt,
    ) == (29, 366, date(2024, 3, 31))


def test_time_dimension_excludes_end_hour(spark):
    rows = build_time_dimension(spark, 11, 13).collect()
    assert len(rows) == 7200
    assert (tuple(rows[0]), tuple(rows[-1])) == (
        (39601, "11:00:00", 11, "11 AM", 0, 0),
        (46800, "12:59:59", 12, "12 PM", 59, 59),
    )


def test_rolling_window_spans_whole_months(spark):
    window = MonthWindow.rolling(date(2024, 1, 31), date(2024, 1, 31), months_back=1)
    assert window == MonthWindow(date(2023, 12, 1), date(2024, 2, 29))
    assert window.labels == ["2023_12", "2024_01", "2024_02"]
    assert to_multiset(window.months(spark))[("2023_12", 20231201, 20240101)] == 1


def test_far_future_watermark_yields_empty_window(spark):
    window = MonthWindow.rolling(date(2042, 3, 1), date(2024, 1, 1), months_back=2)
    assert window.labels == [] and window.months(spark).collect() == []
