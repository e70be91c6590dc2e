"""Date keys are Julian day numbers: consecutive days have consecutive keys, and multiples of 7 are Mondays."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7

_UNIX_EPOCH_KEY = 2440588
_ORDINAL_OFFSET = _UNIX_EPOCH_KEY - date(1970, 1, 1).toordinal()


def date_to_key(day: date) -> int:
    """Convert a date to a date key."""
    return day.toordinal() + _ORDINAL_OFFSET


_MIN_DATE_KEY = date_to_key(date.min)
_MAX_DATE_KEY = date_to_key(date.max)


def day_of(key: int) -> date:
    """Convert a date key to a date, clamped to the years 1 to 9999."""
    return date.fromordinal(
        min(max(key, _MIN_DATE_KEY), _MAX_DATE_KEY) - _ORDINAL_OFFSET
    )


def to_date_key(date_col: Column) -> Column:
    """Convert a date or timestamp column to a date key."""
    return F.unix_date(date_col.cast("date")).cast("bigint") + _UNIX_EPOCH_KEY


def to_calendar_day(key: Column) -> Column:
    """Convert a date key column to a date, with the same clamping as `day_of`."""
    clamped_key = (
        F.when(key < _MIN_DATE_KEY, _MIN_DATE_KEY)
        .when(key > _MAX_DATE_KEY, _MAX_DATE_KEY)
        .otherwise(key)
    )
    return F.date_from_unix_date((clamped_key - _UNIX_EPOCH_KEY).cast("int"))


def month_number(key: Column) -> Column:
    """Return the month of a date key as a yyyyMM integer, such as 199801."""
    day = to_calendar_day(key)
    return F.year(day) * 100 + F.month(day)


def month_label(year_month: Column) -> Column:
    """Format a yyyyMM integer as a string such as `1998-01`."""
    return F.format_string("%04d-%02d", F.floor(year_month / 100), year_month % 100)


def weekday(key: Column) -> Column:
    """Return the day of the week of a date key, from 0 (Monday) to 6 (Sunday)."""
    return F.pmod(key, F.lit(DAYS_PER_WEEK))
