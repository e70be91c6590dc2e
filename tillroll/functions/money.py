"""Exact monetary arithmetic in cents. Report totals round ties toward positive infinity."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.schemas import TOTAL_TYPE

_CENT = Decimal("0.01")
_HALF_CENT = Decimal("0.005")


def to_cents(amount: Column) -> Column:
    """Convert the amount of a single sale to integer cents."""
    return (amount * 100).cast("bigint")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to a `TOTAL_TYPE` amount."""
    return (cents.cast("decimal(28,0)") * F.lit(_CENT)).cast(TOTAL_TYPE)


def round_float(amount: Column) -> Column:
    """Round a floating-point amount to `TOTAL_TYPE`: 0.125 becomes 0.13 and -0.125 becomes -0.12.

    Neither `round` nor `bround` rounds ties toward positive infinity.
    """
    return from_cents(F.floor(amount.cast("double") * 100 + 0.5))


def round_decimal(amount: Column) -> Column:
    """Round a decimal amount of any scale to `TOTAL_TYPE`, using the same rounding mode as `round_float`."""
    return F.floor(amount + F.lit(_HALF_CENT), 2).cast(TOTAL_TYPE)


def divide_and_round(total: Column, divisor: Column) -> Column:
    """Divide `total` by a positive integer `divisor`, using the same rounding mode as `round_float`.

    Plain decimal division would round at its own scale first, which could turn a near tie into an exact tie.
    """
    numerator = (total * 200 + divisor).cast("decimal(30,0)")
    denominator = divisor * 2
    return from_cents((numerator - F.pmod(numerator, denominator)) / denominator)
