"""The study calendar and the row filters built from it.

A weekday study keeps regular weekdays (day type 'Weekday', holiday 'No') of
three months, minus days with known data problems. Rail and transfer counts
select them as months minus excluded days; the bus feed selects them as
inclusive date ranges. All filters are plain Column predicates, so Catalyst
pushes them into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

DateRange = tuple[dt.date, dt.date]


def as_date(text: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """ISO date text to a date; text that is not a date gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.try_to_date(col, fmt)


def _d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


@dataclass(frozen=True)
class StudyCalendar:
    """The dates a weekday study covers.

    ``months`` are yyyymm keys; ``excluded_dates`` and ``excluded_ranges`` cut
    bad days out of them (ranges include both ends). ``bus_ranges`` are the same
    study days written as inclusive ranges, the form the bus feed is filtered by.
    """

    months: tuple[int, ...]
    excluded_dates: tuple[dt.date, ...]
    excluded_ranges: tuple[DateRange, ...]
    bus_ranges: tuple[DateRange, ...]
    weekday_label: str = "Weekday"
    regular_holiday_label: str = "No"


# The default study: October 2019 and September-October 2021. 1 October 2019 is
# cut because bus routes are missing that day; 1-5 September 2021 precede a
# service change; 18-31 October 2021 follow a service suspension.
DEFAULT_CALENDAR = StudyCalendar(
    months=(201910, 202109, 202110),
    excluded_dates=(_d("2019-10-01"),),
    excluded_ranges=(
        (_d("2021-09-01"), _d("2021-09-05")),
        (_d("2021-10-18"), _d("2021-10-31")),
    ),
    bus_ranges=(
        (_d("2019-10-02"), _d("2019-10-31")),
        (_d("2021-09-06"), _d("2021-09-30")),
        (_d("2021-10-01"), _d("2021-10-17")),
    ),
)

# Service periods counted as peak.
PEAK_PERIODS = ("AM Peak", "PM Peak")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _all(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, preds, F.lit(True))


def _any(preds: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, preds, F.lit(False))


def regular_weekday(
    day_type: Column | str, holiday: Column | str, cal: StudyCalendar = DEFAULT_CALENDAR
) -> Column:
    """Day type is exactly 'Weekday' and the holiday flag exactly 'No'."""
    return (_col(day_type) == F.lit(cal.weekday_label)) & (
        _col(holiday) == F.lit(cal.regular_holiday_label)
    )


def in_months(month: Column | str, cal: StudyCalendar = DEFAULT_CALENDAR) -> Column:
    return _col(month).isin(list(cal.months))


def not_on(day: Column | str, dates) -> Column:
    """The day differs from every listed date; a null day fails."""
    d = _col(day)
    return _all([d != F.lit(x) for x in dates])


def outside(day: Column | str, ranges) -> Column:
    """The day lies outside every inclusive range; a null day fails."""
    d = _col(day)
    return _all([~d.between(F.lit(lo), F.lit(hi)) for lo, hi in ranges])


def within(day: Column | str, ranges) -> Column:
    """The day lies inside at least one inclusive range; a null day fails."""
    d = _col(day)
    return _any([d.between(F.lit(lo), F.lit(hi)) for lo, hi in ranges])


def study_days(
    month: Column | str,
    day: Column | str,
    cal: StudyCalendar = DEFAULT_CALENDAR,
    *,
    cut_single_dates: bool = True,
) -> Column:
    """Study months minus the excluded days, as the rail and transfer counts use it."""
    preds = [in_months(month, cal), outside(day, cal.excluded_ranges)]
    if cut_single_dates:
        preds.append(not_on(day, cal.excluded_dates))
    return _all(preds)


def study_weekdays(
    month: Column | str,
    day: Column | str,
    day_type: Column | str,
    holiday: Column | str,
    cal: StudyCalendar = DEFAULT_CALENDAR,
) -> Column:
    """Regular weekdays of the study (rail and transfer form)."""
    return regular_weekday(day_type, holiday, cal) & study_days(month, day, cal)


def bus_window(
    day: Column | str,
    day_type: Column | str,
    holiday: Column | str,
    cal: StudyCalendar = DEFAULT_CALENDAR,
    *,
    corrected: bool = False,
) -> Column:
    """The bus study window.

    As the bus reports are written, the weekday and holiday tests bind to the
    first range only, so weekends and holidays of the later ranges stay in.
    ``corrected=True`` applies the weekday test to every range.
    """
    wk = regular_weekday(day_type, holiday, cal)
    first, *rest = cal.bus_ranges
    if corrected:
        return wk & within(day, cal.bus_ranges)
    return (wk & within(day, [first])) | within(day, rest)


def is_peak(period: Column | str) -> Column:
    return _col(period).isin(list(PEAK_PERIODS))
