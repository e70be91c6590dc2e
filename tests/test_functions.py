"""Compare column functions with plain Python results. The malformed fields are synthetic inputs for testing the parsers."""

import math
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, IntegerType

from tests.builders import make_df
from tillroll.functions import dates, money
from tillroll.functions.conditions import matching_condition_names
from tillroll.functions.fields import build_safe_cast_sql, split_words
from tillroll.functions.printing import (
    format_ranking_line,
    format_ranking_amount,
    format_store_report_line,
)
from tillroll.schemas import KEY_TYPE, MONEY_TYPE, TEXT_TYPE


def evaluate_column(spark, column, sql_type, values):
    return [
        row[0]
        for row in make_df(spark, f"x {sql_type}", [(value,) for value in values])
        .select(column)
        .collect()
    ]


def assert_column_results(spark, column, sql_type, expected):
    assert (
        dict(zip(expected, evaluate_column(spark, column, sql_type, expected)))
        == expected
    )


def cents_to_decimal(cents: int) -> Decimal:
    return Decimal(f"{cents}e-2")


def test_split_words_uses_only_five_whitespace_delimiters(spark):
    assert_column_results(
        spark,
        split_words(F.col("x")),
        "string",
        {
            "": [],
            " \t": [],
            " a\tb\rc\nd\fe  ": list("abcde"),
            "a\xa0b\x0bc\x85d": ["a\xa0b\x0bc\x85d"],
        },
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_safe_cast_to_integer(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "007": 7,
        "+7": 7,
        "-0": 0,
        "0" * 60 + "1": 1,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid_inputs = [
        "",
        None,
        "3.5",
        "7.",
        " 7",
        "7 ",
        "7\n",
        "7\x85",
        "٧",
        "1e2",
        "+",
        "--1",
        "7L",
        str(2**63),
    ]
    assert_column_results(
        spark,
        F.expr(build_safe_cast_sql("x", KEY_TYPE)),
        "string",
        valid_cases | dict.fromkeys(invalid_inputs),
    )
    assert_column_results(
        spark,
        F.expr(build_safe_cast_sql("x", IntegerType())),
        "string",
        {"2147483647": 2**31 - 1, "2147483648": None},
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_safe_cast_to_money(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    valid_cases = {
        "1.5E2": 15000,
        "2e-3": 0,
        "5e-3": 1,
        "-0.005": -1,
        "0.00499": 0,
        ".5": 50,
        "1.": 100,
        "+007.10": 710,
    }
    extreme_cases = {
        "9999999999999999.99": 10**18 - 1,
        "1e-999999999": 0,
        "0e999999999999": 0,
        "1." + "3" * 80: 133,
    }
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "12,50",
        "1.2.3",
        "5d",
        "0x10",
        "1e",
        "e5",
        "1.5\xa0",
        "1e16",
        "1e999999999",
    ]
    expected = {
        text: cents_to_decimal(cents)
        for text, cents in (valid_cases | extreme_cases).items()
    } | dict.fromkeys(invalid_inputs)
    assert_column_results(
        spark, F.expr(build_safe_cast_sql("x", MONEY_TYPE)), "string", expected
    )


@given(st.lists(st.text("0123459.eE+- ", max_size=7), min_size=200, max_size=300))
def test_safe_cast_to_money_matches_python_decimal(spark, texts):
    def parse_money(text):
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text)
            and abs(Decimal(text)) < 10**16
        ):
            return Decimal(text).quantize(cents_to_decimal(1), ROUND_HALF_UP)
        return None

    assert_column_results(
        spark,
        F.expr(build_safe_cast_sql("x", MONEY_TYPE)),
        "string",
        {text: parse_money(text) for text in texts},
    )


def test_safe_cast_to_text_date_and_unsupported_type(spark):
    assert_column_results(
        spark,
        F.expr(build_safe_cast_sql("x", TEXT_TYPE)),
        "string",
        {"": None, ' "Süd" ': ' "Süd" '},
    )
    expected = {"1998-02-28": date(1998, 2, 28), "1998-02-30": None, "1998": None}
    assert_column_results(
        spark, F.expr(build_safe_cast_sql("x", DateType())), "string", expected
    )
    with pytest.raises(TypeError):
        build_safe_cast_sql("x", BooleanType())


def test_ties_round_toward_positive_infinity(spark):
    expected_cents = {
        0.125: 13,
        -0.125: -12,
        15.500000000000002: 1550,
        -3.6e-12: 0,
        1.005: 100,
        9e15: 9 * 10**17,
    }
    expected = {
        amount: cents_to_decimal(cents) for amount, cents in expected_cents.items()
    }
    assert_column_results(spark, money.round_float(F.col("x")), "double", expected)
    expected = {
        "1.005": cents_to_decimal(101),
        "-0.125": cents_to_decimal(-12),
        "-0.1251": cents_to_decimal(-13),
    }
    assert_column_results(
        spark, money.round_decimal(F.col("x")), "decimal(20,4)", expected
    )


@given(
    st.lists(
        st.tuples(st.integers(1 - 10**28, 10**28 - 1), st.integers(1, 2**61)),
        max_size=100,
    )
)
def test_divide_and_round_matches_exact_arithmetic(spark, pairs):
    pairs = [
        *pairs,
        (25, 2),
        (-25, 2),
        (10**18 - 1, 2 * 10**18),
        (-(10**18) - 1, 2 * 10**18),
    ]
    df = make_df(
        spark,
        "total decimal(28,2), divisor bigint",
        [(cents_to_decimal(total), divisor) for total, divisor in pairs],
    )
    quotients = df.select(
        money.divide_and_round(F.col("total"), F.col("divisor"))
    ).collect()
    assert [row[0] for row in quotients] == [
        cents_to_decimal(math.floor(Fraction(*pair) + Fraction(1, 2))) for pair in pairs
    ]


def test_format_ranking_amount(spark):
    expected = {
        "0": "0.0",
        "0.05": "0.05",
        "-0.5": "-0.5",
        "100": "100.0",
        "9999999.99": "9999999.99",
        "10000000": "1.0E7",
        "-20000000": "-2.0E7",
        "12345678.9": "1.23456789E7",
        "10000000.01": "1.000000001E7",
        "10000000000": "1.0E10",
        "10200000000": "1.02E10",
        "1234567890123456789.01": "1.23456789012345678901E18",
    }
    assert_column_results(
        spark, format_ranking_amount(F.col("x")), "decimal(28,2)", expected
    )


def test_report_lines_do_not_truncate_long_values(spark):
    line_col = format_ranking_line(F.lit("key_"), F.col("x"), F.lit("1"), F.lit(11))
    assert_column_results(
        spark,
        line_col,
        "bigint",
        {-1: "key_-1         |       \t1", 4000000017: "key_4000000017 |\t1"},
    )
    assert_column_results(
        spark, line_col, "bigint", {2000000000417: "key_2000000000417|\t1"}
    )
    line_col = format_store_report_line(F.lit(7), F.col("x"), F.lit(0))
    assert_column_results(
        spark,
        line_col,
        "decimal(28,2)",
        {"-123456789012345.5": "7\t|    -123456789012345.50 |  0"},
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati"])
def test_date_key_conversions(spark, configure, zone):
    configure("spark.sql.session.timeZone", zone)
    assert dates.date_to_key(date(1998, 1, 1)) == 2450815
    assert dates.day_of(2451910) == date(2000, 12, 31)
    expected_months = {
        2450814: "1997-12",
        2450815: "1998-01",
        2451604: "2000-02",
        -(2**63): "0001-01",
        2**63 - 1: "9999-12",
    }
    assert_column_results(
        spark,
        dates.month_label(dates.month_number(F.col("x"))),
        "bigint",
        expected_months,
    )
    assert_column_results(spark, dates.month_number(F.col("x")), "bigint", {None: None})
    assert_column_results(
        spark,
        dates.weekday(F.col("x")),
        "bigint",
        {2450815: date(1998, 1, 1).weekday(), -1: 6},
    )
    assert_column_results(
        spark,
        dates.to_date_key(F.col("x").cast("timestamp_ntz")),
        "string",
        {"1998-01-01 23:59:59": 2450815},
    )


def test_matching_condition_names(spark):
    names_col = matching_condition_names(
        {"even": F.col("x") % 2 == 0, "large": F.col("x") > 5}
    )
    assert_column_results(
        spark,
        names_col,
        "int",
        {1: None, 2: "even", 7: "large", 8: "even,large", None: None},
    )
