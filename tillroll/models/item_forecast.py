"""Top-down forecast of quarterly units sold per item.

Most items have sales too sparse to estimate their own seasonality. Growth and seasonality are therefore
fitted at chain level, then allocated to each item from the level and trend of its historical share.
"""

from collections.abc import Sequence
from datetime import date
from itertools import product
from statistics import median

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import date_to_key, to_calendar_day
from tillroll.plans.totals import filter_report_sales
from tillroll.schemas import DAY, ITEM, QUANTITY
from tillroll.workspace import materialize

_QUARTERS_PER_YEAR = 4

# Hyperparameter grids: the per-quarter weight decay, and the fraction of the trend to extrapolate.
_DECAY_GRID = (0.6, 0.75, 0.9)
_MOMENTUM_GRID = (0.0, 0.5, 1.0)


def forecast_item_quantity(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Train on the given years and forecast each quarter of the next year for every item sold in that period."""
    num_train_quarters = (last_year - first_year + 1) * _QUARTERS_PER_YEAR
    items = materialize(
        _aggregate_quarterly_units(sales, first_year, last_year + 1).filter(
            F.col("first_quarter") < num_train_quarters
        )
    )
    totals_row = items.selectExpr(
        *(
            f"greatest(sum(units[{quarter}]), 0)"
            for quarter in range(num_train_quarters)
        )
    ).first()
    chain_totals = list(totals_row)

    shares = items.withColumn(
        "share",
        _forecast_item_share(chain_totals, *_tune_hyperparameters(items, chain_totals)),
    )
    item_quarters = shares.select(
        "*",
        F.posexplode(F.lit(_forecast_chain_units(chain_totals))).alias(
            "quarter", "chain_units"
        ),
    )
    return item_quarters.select(
        ITEM,
        (F.col("quarter") + 1).alias("sold_quarter"),
        F.get("units", F.col("quarter") + num_train_quarters).alias("actual_quantity"),
        (F.col("share") * F.col("chain_units")).alias("forecast_quantity"),
    )


def _aggregate_quarterly_units(
    sales: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per item, with an array of quarterly `units` and the index of its `first_quarter` with a sale."""
    start = date_to_key(date(first_year, 1, 1))
    end = date_to_key(date(last_year, 12, 31))
    sale_date = to_calendar_day(F.col(DAY))
    quarters = range((last_year - first_year + 1) * _QUARTERS_PER_YEAR)
    sums_sql = ", ".join(
        f"sum(if(quarter = {quarter}, {QUANTITY}, 0))" for quarter in quarters
    )
    return (
        filter_report_sales(sales, start, end, ITEM, QUANTITY)
        .withColumn(
            "quarter",
            (F.year(sale_date) - first_year) * _QUARTERS_PER_YEAR
            + F.quarter(sale_date)
            - 1,
        )
        .groupBy(ITEM)
        .agg(
            F.expr(f"array({sums_sql})").alias("units"),
            F.min("quarter").alias("first_quarter"),
        )
    )


def _forecast_chain_units(chain_totals: Sequence[int]) -> list[float]:
    """Forecast chain-wide units for the next four quarters, each as the median of its growth-adjusted history."""
    yoy_ratios = [
        current / previous
        for previous, current in zip(chain_totals, chain_totals[_QUARTERS_PER_YEAR:])
        if previous > 0 and current > 0
    ]
    growth = median(yoy_ratios) if yoy_ratios else 1.0
    forecasts = []
    for quarter in range(_QUARTERS_PER_YEAR):
        latest_first = enumerate(
            reversed(chain_totals[quarter::_QUARTERS_PER_YEAR]), start=1
        )
        adjusted_units = [
            units * growth**age for age, units in latest_first if units > 0
        ]
        forecasts.append(median(adjusted_units) if adjusted_units else 0.0)
    return forecasts


def _forecast_item_share(
    chain_totals: Sequence[int], decay: float, momentum: float
) -> Column:
    """Forecast an item's share of total units in the year following `chain_totals`.

    Fits a linear trend to the item's historical shares by weighted least squares and extrapolates it to
    the middle of that year, damped by `momentum`. This reduces to a weighted sum of the item's units,
    with the same weights for all items.
    """
    ages = np.arange(len(chain_totals))[::-1]
    sample_weights = decay**ages * chain_totals
    if not sample_weights.any():
        return F.lit(0.0)
    weights = decay**ages / sample_weights.sum()
    if np.count_nonzero(sample_weights) > _QUARTERS_PER_YEAR:
        mean_age = np.average(ages, weights=sample_weights)
        slope_weights = (mean_age - ages) / np.average(
            (ages - mean_age) ** 2, weights=sample_weights
        )
        weights *= 1 + momentum * slope_weights * (
            mean_age + (_QUARTERS_PER_YEAR + 1) / 2
        )
    share_sql = " + ".join(
        f"units[{quarter}] * {weight:.17e}" for quarter, weight in enumerate(weights)
    )
    return F.expr(f"greatest({share_sql}, 0)")


def _tune_hyperparameters(
    items: DataFrame, chain_totals: Sequence[int]
) -> tuple[float, float]:
    """Grid-search the decay and momentum that minimize squared error, holding out the last training year."""
    train_totals = chain_totals[:-_QUARTERS_PER_YEAR]
    holdout_quarters = range(len(chain_totals) - _QUARTERS_PER_YEAR, len(chain_totals))
    actual = F.expr(" + ".join(f"units[{quarter}]" for quarter in holdout_quarters))
    holdout_total = sum(chain_totals[-_QUARTERS_PER_YEAR:])
    param_grid = list(product(_DECAY_GRID, _MOMENTUM_GRID))
    squared_errors = (
        F.sum(
            (_forecast_item_share(train_totals, *params) * holdout_total - actual) ** 2
        )
        for params in param_grid
    )
    return min(
        zip((error or 0.0 for error in items.agg(*squared_errors).first()), param_grid)
    )[1]
