"""Daily profit per store. Sales are pre-aggregated by store and day to avoid skew, so downstream work
per store scales with its number of trading days rather than its sales volume."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.medians import with_lower_median
from tillroll.operators.totals import filter_date_range, sum_by
from tillroll.schemas import DAY, PROFIT, STORE, TOTAL_TYPE


def store_day_profits(sales: DataFrame) -> DataFrame:
    """Return the `day_profit` for each store and day with sales."""
    return sum_by(sales, [STORE, DAY], PROFIT, "day_profit")


def store_running_profit(sales: DataFrame, trailing_days: int = 28) -> DataFrame:
    """Return each store's daily profit, running total and rolling sum over `trailing_days`, including the current day."""
    # Order by a decimal so the range frame cannot underflow at the lowest possible date key.
    store_window = Window.partitionBy(STORE).orderBy("day")
    frames = {
        "running_profit": store_window.rowsBetween(Window.unboundedPreceding, 0),
        "trailing_profit": store_window.rangeBetween(1 - trailing_days, 0),
    }
    window_sums = {
        name: F.sum("day_profit").over(frame).cast(TOTAL_TYPE)
        for name, frame in frames.items()
    }
    return (
        store_day_profits(sales)
        .withColumn("day", F.col(DAY).cast("decimal(20,0)"))
        .withColumns(window_sums)
        .drop("day")
    )


def unusual_store_days(
    sales: DataFrame, start: int, end: int, mad_threshold: int = 6, min_days: int = 10
) -> DataFrame:
    """Return the days more than `mad_threshold` median absolute deviations (MAD) from their store's median profit.

    Stores with fewer than `min_days` days or a MAD of zero are skipped, as they have no usable baseline.
    """
    abs_deviation = F.abs(F.col("day_profit") - F.col("median_profit")).cast(TOTAL_TYPE)
    daily_profits = store_day_profits(filter_date_range(sales, DAY, start, end))
    daily_profits = with_lower_median(
        daily_profits, STORE, F.col("day_profit"), "median_profit"
    )
    daily_profits = with_lower_median(daily_profits, STORE, abs_deviation, "spread")
    return (
        daily_profits.withColumn(
            "trading_days", F.count("*").over(Window.partitionBy(STORE))
        )
        .filter(
            (F.col("trading_days") >= min_days)
            & (F.col("spread") > 0)
            & (abs_deviation > F.col("spread") * mad_threshold)
        )
        .select(STORE, DAY, "day_profit", "median_profit", "spread")
    )


def store_profit_adjusted_for_days(
    sales: DataFrame, start: int, end: int, iterations: int = 10
) -> DataFrame:
    """Return each store's median daily profit, both unadjusted and adjusted for day effects.

    Uses Tukey's median polish. Each iteration sets a store's level to the median of its daily profits minus the
    day effects, and then a day's effect to the median of its store profits minus the store levels.
    """

    def with_median_residual(
        df: DataFrame, offset_col: str, group_col: str, output_col: str
    ) -> DataFrame:
        return with_lower_median(
            df,
            group_col,
            (F.col("day_profit") - F.col(offset_col)).cast(TOTAL_TYPE),
            output_col,
        )

    daily_profits = store_day_profits(filter_date_range(sales, DAY, start, end))
    daily_profits = with_lower_median(
        daily_profits, STORE, F.col("day_profit"), "median_profit"
    )
    daily_profits = daily_profits.withColumn("level", F.col("median_profit"))
    for _ in range(iterations - 1):
        daily_profits = with_median_residual(daily_profits, "level", DAY, "effect")
        daily_profits = with_median_residual(daily_profits, "effect", STORE, "level")
    return daily_profits.groupBy(STORE).agg(
        F.count("*").alias("trading_days"),
        F.max("median_profit").alias("median_profit"),
        F.max("level").alias("adjusted_profit"),
    )
