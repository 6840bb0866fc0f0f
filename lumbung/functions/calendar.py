"""Calendar attributes of a date column, for roll-ups by day, week, month and quarter.

Weeks start on Sunday (`week_*`, `day_of_week` 1 = Sunday) or on Monday
(`iso_*`, ISO 8601 numbering). `week_of_year` counts 7-day blocks from 1 January.
Names are English.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lumbung.functions.literals import ntz


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def day_of_week(d) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(_c(d))


def iso_day_of_week(d) -> Column:
    """Monday 1 to Sunday 7."""
    return F.weekday(_c(d)) + 1


def week_start(d) -> Column:
    """The Sunday on or before the date."""
    return F.date_sub(_c(d), F.dayofweek(_c(d)) - 1)


def week_end(d) -> Column:
    """The Saturday on or after the date."""
    return F.date_add(week_start(d), 6)


def week_of_year(d) -> Column:
    """Seven-day blocks from 1 January: ceil(day of year / 7)."""
    return F.ceil(F.dayofyear(_c(d)) / 7).cast("int")


def iso_week_start(d) -> Column:
    """The Monday on or before the date."""
    return F.date_sub(_c(d), F.weekday(_c(d)))


def iso_week_end(d) -> Column:
    """The Sunday on or after the date."""
    return F.date_add(iso_week_start(d), 6)


def iso_week_of_year(d) -> Column:
    """ISO 8601 week number."""
    return F.weekofyear(_c(d))


def quarter_start(d) -> Column:
    """First day of the date's quarter."""
    return F.trunc(_c(d), "quarter")


def quarter_end(d) -> Column:
    """Last day of the date's quarter."""
    return F.last_day(F.add_months(quarter_start(d), 2))


def year_end(d) -> Column:
    """31 December of the date's year."""
    return F.make_date(F.year(_c(d)), F.lit(12), F.lit(31))


# Attributes that `add_calendar_attributes` can add, by output name.
ATTRIBUTES = {
    "day_of_week": day_of_week,
    "iso_day_of_week": iso_day_of_week,
    "day_name": lambda d: F.date_format(_c(d), "EEE"),
    "day_name_long": lambda d: F.date_format(_c(d), "EEEE"),
    "day_of_month": lambda d: F.dayofmonth(_c(d)),
    "day_of_year": lambda d: F.dayofyear(_c(d)),
    "week_start_date": week_start,
    "week_end_date": week_end,
    "week_of_year": week_of_year,
    "iso_week_start_date": iso_week_start,
    "iso_week_end_date": iso_week_end,
    "iso_week_of_year": iso_week_of_year,
    "month_number": lambda d: F.month(_c(d)),
    "month_name": lambda d: F.date_format(_c(d), "MMM"),
    "month_name_long": lambda d: F.date_format(_c(d), "MMMM"),
    "month_start_date": lambda d: F.trunc(_c(d), "month"),
    "month_end_date": lambda d: F.last_day(_c(d)),
    "quarter": lambda d: F.quarter(_c(d)),
    "quarter_start_date": quarter_start,
    "quarter_end_date": quarter_end,
    "year_number": lambda d: F.year(_c(d)),
    "year_start_date": lambda d: F.trunc(_c(d), "year"),
    "year_end_date": year_end,
}


def add_calendar_attributes(df: DataFrame, col: str, attrs=None) -> DataFrame:
    """Adds the named calendar attributes of `col` (all of them by default); no shuffle."""
    names = list(ATTRIBUTES) if attrs is None else list(attrs)
    return df.withColumns({n: ATTRIBUTES[n](col) for n in names})


def months_between_boundaries(later, earlier) -> Column:
    """Month boundaries crossed from `earlier` to `later` (31 Jan to 1 Feb is 1)."""
    a, b = _c(later), _c(earlier)
    return ((F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))).cast("int")


def periods_since(col, period: str, as_of) -> Column:
    """Whole periods from the date to `as_of`, both truncated to the period first."""
    start = F.date_trunc(period, _c(col)).cast("timestamp_ntz")
    end = F.date_trunc(period, ntz(as_of)).cast("timestamp_ntz")
    return F.timestamp_diff(period, start, end)


def localize(col, source_tz: str, target_tz: str) -> Column:
    """Converts zone-less wall time in `source_tz` to wall time in `target_tz`."""
    return F.convert_timezone(F.lit(source_tz), F.lit(target_tz), _c(col))


def epoch_seconds_utc(col) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a zone-less UTC wall time, fraction dropped.

    Computed from the calendar fields, so it does not depend on the session zone.
    """
    c = _c(col)
    days = F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")).cast("bigint")
    secs = F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)
    return days * 86400 + secs.cast("bigint")


def round_to_day(col) -> Column:
    """The day nearest the time: add 12 hours, then truncate."""
    return F.to_date(_c(col) + F.expr("INTERVAL 12 HOURS"))


_EPOCH_UNITS = {"seconds": "SECOND", "milliseconds": "MILLISECOND", "microseconds": "MICROSECOND"}


def from_epoch(col, unit: str = "seconds") -> Column:
    """Zone-less UTC wall time of an epoch number in seconds, milliseconds or microseconds."""
    step = _EPOCH_UNITS[unit]
    return F.timestamp_add(step, _c(col).cast("bigint"), ntz("1970-01-01 00:00:00"))
