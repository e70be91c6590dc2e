"""Data skipping: read only the parts of a large sorted table that a small batch could match."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import any_of

MAX_RANGES = 32

_CELL_BITS = 12


def build_pruning_filter(batch: DataFrame, column: str) -> Column:
    """Build a predicate on an integer `column` that matches every value in `batch`, including null, and few others.

    The predicate has at most `MAX_RANGES` simple ranges, which exclude the widest gaps between values. Parquet
    checks them against its min/max statistics and skips the files and pages that fall outside them.
    """
    value = F.col(column)
    min_value, max_value, has_null = batch.agg(
        F.min(value), F.max(value), F.bool_or(value.isNull())
    ).first()
    conditions = [value.isNull()] if has_null else []
    if min_value is not None:
        bucket = F.shiftright(
            value, max((max_value - min_value).bit_length() - _CELL_BITS, 0)
        )
        bucket_bounds = (
            batch.filter(value.isNotNull())
            .groupBy(bucket)
            .agg(F.min(value), F.max(value))
        )
        gaps = [
            (lower[2], upper[1])
            for lower, upper in pairwise(sorted(bucket_bounds.collect()))
        ]
        widest_gaps = sorted(
            (gap for gap in gaps if gap[1] > gap[0] + 1),
            key=lambda gap: gap[0] - gap[1],
        )
        bounds = sorted(
            [
                min_value,
                max_value,
                *(bound for gap in widest_gaps[: MAX_RANGES - 1] for bound in gap),
            ]
        )
        conditions += [
            value.between(start, end) for start, end in zip(bounds[::2], bounds[1::2])
        ]
    return any_of(conditions)
