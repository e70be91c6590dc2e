"""Locale-independent formatting of report lines. Padding never truncates a value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCIENTIFIC_NOTATION_THRESHOLD = 10_000_000

# Column widths of the text reports.
_RANKING_GAP_WIDTH = 9
_PROFIT_WIDTH = 16


def format_ranking_amount(total: Column) -> Column:
    """Money as the rankings print it: `15.5`, `0.0`, and from ten million in size `1.23456789E7`.

    The digits come from the decimal itself; a double would lose some of a large total.
    """
    digits = F.replace(F.abs(total).cast("string"), F.lit("."))
    formatted = F.when(
        F.abs(total) < _SCIENTIFIC_NOTATION_THRESHOLD, total.cast("string")
    ).otherwise(
        F.concat(
            F.when(total < 0, "-").otherwise(""),
            F.overlay(digits, F.lit("."), 2, 0),
            F.lit("E"),
            (F.length(digits) - 3).cast("string"),
        )
    )
    return F.regexp_replace(formatted, r"(\.[0-9]+?)0+(E|\z)", "$1$2")


def format_ranking_line(
    label: Column, key: Column, formatted_total: Column, key_width: Column
) -> Column:
    """Format a ranking line: the labelled key, a pipe, a tab and the total."""
    formatted_key = key.cast("string")
    return F.concat(
        label,
        formatted_key,
        _padding(formatted_key, key_width),
        F.lit("|"),
        _padding(formatted_key, F.lit(_RANKING_GAP_WIDTH)),
        F.lit("\t"),
        formatted_total,
    )


def format_store_report_line(
    store: Column, profit: Column, employees: Column
) -> Column:
    """Format a store report line: the store key, the profit to two decimal places and the employee count."""
    return F.format_string(
        f"%s\t|    %-{_PROFIT_WIDTH}s |  %s", store, profit.cast("string"), employees
    )


def _padding(text: Column, width: Column) -> Column:
    return F.repeat(F.lit(" "), width - F.length(text))
