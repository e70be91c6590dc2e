"""Forecast chain-wide daily profit from trend, day-of-week and yearly seasonality features."""

import math

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import DAYS_PER_WEEK
from tillroll.measures import DAY_PROFIT
from tillroll.models.damping import signed_log
from tillroll.operators.totals import join_totals
from tillroll.plans.totals import compute_range_totals
from tillroll.schemas import DAY
from tillroll.workspace import materialize

_DAYS_PER_YEAR = 365.25

# Enough yearly Fourier harmonics to capture a seasonal peak lasting a few weeks.
_NUM_HARMONICS = 10

# Days whose absolute residual in the initial fit exceeds this multiple of the median are excluded from the refit.
_OUTLIER_THRESHOLD = 6


def forecast_day_profit(
    sales: DataFrame, start: int, end: int, days_ahead: int = 365
) -> DataFrame:
    """Train on days `start` through `end`, and return actual and forecast profit for the next `days_ahead` days.

    The regression target is the `signed_log` of profit, so weekday, seasonal and trend effects are multiplicative.
    """
    calendar = sales.sparkSession.range(start, end + days_ahead + 1).toDF(DAY)
    profits = compute_range_totals(sales, DAY_PROFIT, start, end + days_ahead)
    features_df = materialize(
        join_totals(calendar, profits, DAY, "left").withColumn(
            "features", _build_calendar_features(end)
        )
    )
    train_df = features_df.filter(F.col(DAY) <= end)
    scale = (
        train_df.agg(F.median(F.nullifzero(F.abs("net_profit")))).first()[0] or 1.0
    ) / 2
    model = _fit_without_outliers(
        train_df.withColumn("label", signed_log(F.col("net_profit") / scale))
    )
    return model.transform(features_df.filter(F.col(DAY) > end)).select(
        DAY,
        F.col("net_profit").alias("actual_profit"),
        F.round(F.sinh("prediction") * scale, 2).alias("forecast_profit"),
    )


def _fit_without_outliers(train_df: DataFrame) -> LinearRegressionModel:
    """Fit, drop outliers and refit, so that price entry errors and store closures do not bias the model."""
    regression = LinearRegression(solver="normal", regParam=1e-4)
    initial_predictions = regression.fit(train_df).transform(train_df)
    residuals = initial_predictions.withColumn(
        "miss", F.abs(F.col("label") - F.col("prediction"))
    ).drop("prediction")
    median_abs_residual = residuals.agg(F.median("miss")).first()[0]
    return regression.fit(
        residuals.filter(F.col("miss") <= _OUTLIER_THRESHOLD * median_abs_residual)
    )


def _build_calendar_features(origin: int) -> Column:
    years = f"double({DAY} - {origin}) / {_DAYS_PER_YEAR}"
    weekday_indicators = [
        f"double(pmod({DAY}, {DAYS_PER_WEEK}) = {weekday})"
        for weekday in range(1, DAYS_PER_WEEK)
    ]
    fourier_terms = [
        f"{trig_fn}({years} * {math.tau * harmonic})"
        for harmonic in range(1, _NUM_HARMONICS + 1)
        for trig_fn in ("sin", "cos")
    ]
    return array_to_vector(
        F.expr(f"array({', '.join([years, *weekday_indicators, *fourier_terms])})")
    )
