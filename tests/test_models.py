"""Tests for model invariants and accuracy on held-out data."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import collect_sorted_rows, make_sale_row, make_sales_df
from tests.warehouse import fetch_sql_rows
from tillroll.models.day_forecast import forecast_day_profit
from tillroll.models.item_forecast import forecast_item_quantity
from tillroll.models.missing_profit import (
    estimate_missing_profit,
    store_ranking_with_estimated_profit,
)
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START
from tillroll.schemas import DAY, PROFIT, STORE
from tillroll.sources.warehouse import read_table

FIRST_DAY = 2450450
TRAINING_FILTER = f"ss_sold_date_sk BETWEEN {FIRST_DAY} AND {END}"

# Maximum allowed forecast error, as a fraction of the naive baseline's error.
FORECAST_ERROR = 0.8


@pytest.fixture(scope="module")
def sample(test_data):
    return str(test_data / "sf0.1")


@pytest.fixture
def sales(spark, sample):
    return read_table(spark, sample, "store_sales")


@pytest.fixture(params=["sf0.001", "sf0.1", "awkward"])
def data_dir(request, test_data, awkward_warehouse):
    return str(
        awkward_warehouse if request.param == "awkward" else test_data / request.param
    )


def column_to_array(rows, index):
    return np.array([row[index] for row in rows], dtype=float)


class TestForecasts:

    def test_day_forecast_is_robust_to_frequent_outliers(self, spark):
        def baseline_profit(day):
            return 300 if day % 7 == 5 else 100

        days = range(FIRST_DAY, END + 1)
        rows = [
            make_sale_row(
                day=day, profit=10**7 if day % 20 == 0 else baseline_profit(day)
            )
            for day in days
        ]
        forecast = collect_sorted_rows(
            forecast_day_profit(make_sales_df(spark, *rows), FIRST_DAY, END)
        )
        assert column_to_array(forecast, 2) == pytest.approx(
            [baseline_profit(row[0]) for row in forecast], rel=0.01
        )

    def test_item_forecast_extrapolates_share_trend(self, spark):
        rows = [
            make_sale_row(
                day=FIRST_DAY + 40 + 91 * quarter,
                item=item,
                quantity=500 + slope * quarter,
            )
            for quarter in range(16)
            for item, slope in [(1, 20), (2, -20)]
        ]
        forecast = collect_sorted_rows(
            forecast_item_quantity(make_sales_df(spark, *rows), 1997, 2000)
        )
        assert column_to_array(forecast, 3) == pytest.approx([850] * 4 + [150] * 4)

    def test_forecasts_ignore_sales_after_training_period(self, sales):
        history_df = sales.filter(F.col(DAY) <= END)
        for forecast_fn, period in [
            (forecast_day_profit, (FIRST_DAY, END)),
            (forecast_item_quantity, (1997, 2000)),
        ]:
            with_future, without_future = (
                column_to_array(collect_sorted_rows(forecast_fn(df, *period)), -1)
                for df in (sales, history_df)
            )
            assert with_future == pytest.approx(without_future)


class TestMissingProfit:

    def test_estimate_does_not_leak_target_profit_or_costs(self, sales):
        is_training = (F.col(DAY) <= END) & F.col(PROFIT).isNotNull()
        masked_columns = (PROFIT, "ss_wholesale_cost", "ss_ext_wholesale_cost")
        masked_df = sales.withColumns(
            {name: F.when(is_training, F.col(name)) for name in masked_columns}
        )
        unmasked_estimates, masked_estimates = (
            collect_sorted_rows(estimate_missing_profit(df, END).drop(PROFIT))
            for df in (sales, masked_df)
        )
        assert unmasked_estimates == masked_estimates

    def test_unseen_items_and_missing_prices_fall_back_to_chain_wide_estimates(
        self, spark, either_size
    ):
        training_row = make_sale_row(
            day=START, item=1, ss_ext_list_price=100, ss_net_paid=80, profit=30
        )
        unlabeled_rows = [
            make_sale_row(ticket=1, item=2, ss_ext_list_price=10, ss_net_paid=9),
            make_sale_row(ticket=2, ss_net_paid=8),
            make_sale_row(ticket=3),
        ]
        assert list(
            column_to_array(
                collect_sorted_rows(
                    estimate_missing_profit(
                        make_sales_df(spark, training_row, *unlabeled_rows), END
                    )
                ),
                5,
            )
        ) == [4, 3, 30]

    def test_imputed_total_is_close_to_actual_for_store_with_all_null_profit(
        self, sales, sample
    ):
        masked_df = sales.withColumn(PROFIT, F.when(F.col(STORE) != 9, F.col(PROFIT)))
        ranking = {
            row[STORE]: row
            for row in store_ranking_with_estimated_profit(
                masked_df, START, END
            ).collect()
        }
        known_profits = {
            store: profit
            for store, profit, _ in fetch_sql_rows(sample, sql.profit_totals_sql(STORE))
            if store != 9
        }
        assert all(
            row.known_profit == known_profits.get(store, 0)
            for store, row in ranking.items()
        )
        store_total_sql = f"SELECT count(*), avg(ss_net_profit) * count(*) FROM store_sales WHERE {sql.IN_DATE_RANGE} AND {STORE} = 9"
        [(row_count, profit)] = fetch_sql_rows(sample, store_total_sql)
        assert ranking[9].estimated_rows == row_count
        assert float(ranking[9].completed_profit) == pytest.approx(profit, rel=0.03)
