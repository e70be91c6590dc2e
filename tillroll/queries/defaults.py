"""Default arguments for the built-in reports."""

from datetime import date

from tillroll.functions.dates import date_to_key


def year_range_keys(first_year: int, last_year: int) -> tuple[int, int]:
    """Return the date keys for January 1 of `first_year` and December 31 of `last_year`."""
    return date_to_key(date(first_year, 1, 1)), date_to_key(date(last_year, 12, 31))


DEFAULT_K = 17
FIRST_YEAR = 1998
LAST_YEAR = 2000
START, END = year_range_keys(FIRST_YEAR, LAST_YEAR)

# Forecasts are trained on the full sales history up to the end of the reporting period.
FIRST_TRADING_YEAR = 1997
