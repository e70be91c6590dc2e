r"""Strict parsing of raw text fields.

Spark's casts are lenient: they trim whitespace and accept `NaN`, `5d` and non-ASCII digits. Raw fields
are validated against a regex first, so a numeric field is null unless it is a plain number that fits its type.

The parsers take and return SQL strings, so that a whole record is parsed by one expression instead of
hundreds of calls from Python.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
)

# Only space, tab, carriage return, line feed and form feed count as whitespace.
_WORD_PATTERN = r"[^ \t\r\n\f]+"

_INTEGER_PATTERN = r"[+-]?[0-9]++"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_SCIENTIFIC_PATTERN = f"{_DECIMAL_PATTERN}[eE]{_INTEGER_PATTERN}"
_ISO_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"


def split_words(line: Column | str) -> Column:
    """Split `line` into whitespace-delimited tokens. A blank line yields an empty array."""
    return F.regexp_extract_all(line, F.lit(_WORD_PATTERN), 0)


def build_safe_cast_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the SQL expression `expr` to `data_type`, yielding null for empty, null or malformed input.

    Decimals are rounded to their scale, with ties away from zero. Non-empty strings are left unchanged.
    """
    cast_sql = f"try_cast({expr} AS {data_type.simpleString()})"
    if isinstance(data_type, StringType):
        return f"nullif({expr}, '')"
    if isinstance(data_type, IntegralType):
        return f"CASE WHEN {_build_full_match_sql(expr, _INTEGER_PATTERN)} THEN {cast_sql} END"
    if isinstance(data_type, DateType):
        return f"CASE WHEN {_build_full_match_sql(expr, _ISO_DATE_PATTERN)} THEN {cast_sql} END"
    if isinstance(data_type, DoubleType):
        return f"CASE WHEN {_build_full_match_sql(expr, _DECIMAL_PATTERN)} OR {_build_full_match_sql(expr, _SCIENTIFIC_PATTERN)} THEN {cast_sql} END"
    if isinstance(data_type, DecimalType):
        # Rescaling 1e-999999999 as a decimal would stall the task, so detect near-zero values as doubles first.
        is_near_zero_sql = f"abs(try_cast({expr} AS double)) < 1e-{data_type.scale + 1}"
        return (
            f"CASE WHEN {_build_full_match_sql(expr, _DECIMAL_PATTERN)} THEN {cast_sql}"
            f" WHEN {_build_full_match_sql(expr, _SCIENTIFIC_PATTERN)} THEN if({is_near_zero_sql}, 0BD, {cast_sql}) END"
        )
    raise TypeError(f"Raw text holds no values of type {data_type.simpleString()}.")


def _build_full_match_sql(expr: str, pattern: str) -> str:
    return rf"{expr} RLIKE r'\A{pattern}\z'"
