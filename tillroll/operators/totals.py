"""Operators for filtering, aggregating and joining per-key totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tillroll.functions.conditions import all_not_null
from tillroll.functions.money import round_decimal, round_float


def filter_date_range(df: DataFrame, column: str, start: int, end: int) -> DataFrame:
    """Keep rows dated from `start` to `end`, inclusive. A null date or a reversed range matches nothing."""
    return df.filter(F.col(column).between(start, end))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all `columns` are non-null. Unlike `dropna`, this filter is pushed down to a Parquet scan."""
    return df.filter(all_not_null(*columns))


def project_measure(df: DataFrame, key: str | Sequence[str], measure: str) -> DataFrame:
    """Select the key and measure columns, each only once. Rows are not deduplicated."""
    return df.select(*dict.fromkeys([*_as_column_list(key), measure]))


def sum_by(
    df: DataFrame,
    key: str | Sequence[str],
    measure: str,
    total_col: str = "total",
    count: str = "",
) -> DataFrame:
    """Return the exact sum of `measure` per key, plus the row count if `count` names an output column.

    Rows with a null key or measure are skipped, so a key whose measures are all null is omitted.
    Partial aggregation before the shuffle prevents hot keys from causing skew.
    """
    keys = _as_column_list(key)
    agg_exprs = [F.sum(measure).alias(total_col)]
    if count:
        agg_exprs.append(F.count("*").alias(count))
    return filter_not_null(df, *keys, measure).groupBy(*keys).agg(*agg_exprs)


def round_cents(df: DataFrame, column: str) -> DataFrame:
    """Round a numeric column to exact cents, with ties rounded toward positive infinity."""
    is_float = isinstance(df.schema[column].dataType, (DoubleType, FloatType))
    round_fn = round_float if is_float else round_decimal
    return df.withColumn(column, round_fn(F.col(column)))


def drop_zero_totals(df: DataFrame, column: str) -> DataFrame:
    """Keep rows with a non-zero total, including negative totals."""
    return df.filter(F.col(column) != 0)


def join_totals(
    left: DataFrame, right: DataFrame, key: str, how: str = "full"
) -> DataFrame:
    """Join two sets of totals, each with one row per key, filling missing values with 0."""
    value_cols = [name for name in (*left.columns, *right.columns) if name != key]
    return left.join(right, key, how).select(
        key, *(F.coalesce(name, F.lit(0)).alias(name) for name in value_cols)
    )


def add_totals(
    totals: DataFrame, increments: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `increments` to `totals`, column by column. Keys new to `totals` are inserted."""
    agg_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in totals.schema
        if field.name not in keys
    ]
    return totals.unionByName(increments).groupBy(*keys).agg(*agg_exprs)


def _as_column_list(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)
