"""Study calendar boundaries: which days each filter keeps."""

from __future__ import annotations

import datetime as dt

import pytest

from transitlens.functions.calendar import (
    DEFAULT_CALENDAR,
    StudyCalendar,
    as_date,
    bus_window,
    study_days,
    study_weekdays,
)

from helpers import d


def kept(spark, rows, predicate):
    df = spark.createDataFrame(rows, "day date, month int, day_type string, holiday string")
    return sorted(r.day for r in df.where(predicate).select("day").collect())


def month(day):
    return None if day is None else day.year * 100 + day.month


EDGES = ["2019-10-01", "2019-10-02", "2019-10-31", "2019-11-01", "2021-09-05", "2021-09-06",
         "2021-10-17", "2021-10-18"]


def test_rail_study_days_keep_the_inner_edges(spark):
    rows = [(d(x), month(d(x)), "Weekday", "No") for x in EDGES] + [(None, 201910, "Weekday", "No")]
    got = kept(spark, rows, study_days("month", "day"))
    assert got == [d("2019-10-02"), d("2019-10-31"), d("2021-09-06"), d("2021-10-17")]


def test_bus_window_as_written_lets_2021_weekends_in(spark):
    rows = [(d("2019-10-05"), 201910, "Saturday", "No"), (d("2021-09-11"), 202109, "Saturday", "No"),
            (d("2021-09-06"), 202109, "Weekday", "Yes"), (d("2021-09-07"), 202109, "Weekday", "No"),
            (d("2019-10-02"), 201910, "Weekday", None), (None, None, "Weekday", "No")]
    written = kept(spark, rows, bus_window("day", "day_type", "holiday"))
    corrected = kept(spark, rows, bus_window("day", "day_type", "holiday", corrected=True))
    assert written == [d("2021-09-06"), d("2021-09-07"), d("2021-09-11")]
    assert corrected == [d("2021-09-07")]


def test_calendar_is_a_parameter(spark):
    cal = StudyCalendar(months=(202203,), excluded_dates=(dt.date(2022, 3, 1),),
                        excluded_ranges=((dt.date(2022, 3, 20), dt.date(2022, 3, 31)),),
                        bus_ranges=((dt.date(2022, 3, 2), dt.date(2022, 3, 19)),))
    rows = [(d(x), month(d(x)), "Weekday", "No")
            for x in ["2022-03-01", "2022-03-02", "2022-03-19", "2022-03-20", "2019-10-02"]]
    assert kept(spark, rows, study_weekdays("month", "day", "day_type", "holiday", cal)) == [
        d("2022-03-02"), d("2022-03-19")]
    assert kept(spark, rows, bus_window("day", "day_type", "holiday", cal)) == [
        d("2022-03-02"), d("2022-03-19")]


@pytest.mark.parametrize("text,expected", [("2019-10-02", dt.date(2019, 10, 2)),
                                           ("2021-02-30", None), ("not a date", None), (None, None)])
def test_iso_dates_parse_or_give_null(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(as_date("t")).first()[0] == expected


def test_default_calendar_months_match_ranges():
    months = {r[0].year * 100 + r[0].month for r in DEFAULT_CALENDAR.bus_ranges}
    assert months == set(DEFAULT_CALENDAR.months)
