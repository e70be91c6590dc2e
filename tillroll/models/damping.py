"""A log-like transform for profit values that reduces the influence of outliers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def signed_log(amount: Column) -> Column:
    """Apply the inverse hyperbolic sine, a log-like transform defined for zero and negatives. Invert with `sinh`.

    Spark's `asinh` returns negative infinity for large negative values, so the sign is applied separately.
    """
    return F.signum(amount) * F.asinh(F.abs(amount))
