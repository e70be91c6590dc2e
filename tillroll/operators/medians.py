"""Exact medians of decimals. Spark's built-in `median` and `percentile` use floating point."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_lower_median(
    df: DataFrame, key: str, value: Column, output_col: str
) -> DataFrame:
    """Add the median `value` per key as `output_col`, taking the lower middle value when the count is even.

    Values must not be null. Each key is sorted in a window, which can spill to disk and collects no list. Intended
    for pre-aggregated input, such as one row per store and day, so that high-volume keys do not cause skew.
    """
    ordered_window = Window.partitionBy(key).orderBy("_value")
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_lower_half = (
        2 * F.row_number().over(ordered_window).cast("bigint")
        <= F.count("*").over(full_window) + 1
    )
    return (
        df.withColumn("_value", value)
        .withColumn("_lower", F.when(in_lower_half, F.col("_value")))
        .withColumn(output_col, F.max("_lower").over(full_window))
        .drop("_value", "_lower")
    )
