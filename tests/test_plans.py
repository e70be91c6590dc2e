"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.builders import get_physical_plan
from tillroll.measures import MEASURES
from tillroll.plans.totals import tally_text
from tillroll.queries.catalog import QUERIES
from tillroll.queries.defaults import END, START
from tillroll.sources.warehouse import read_table


@pytest.fixture
def plan(spark, test_data):
    return lambda name, **kwargs: get_physical_plan(
        QUERIES[name](spark, str(test_data / "sf0.01"), **kwargs)
    )


def parse_plan_operators(plan_text: str) -> list[str]:
    """Return the plan's operator names in bottom-up order, starting at the first scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan_text, re.MULTILINE)


@pytest.mark.parametrize(
    "name, columns",
    [
        ("top_stores_by_profit", 3),
        ("top_items_by_quantity", 3),
        ("top_days_by_profit", 2),
    ],
)
def test_ranking_prunes_columns_pushes_down_filters_and_shuffles_once(
    plan, name, columns
):
    plan_text = plan(name)
    assert f"GreaterThanOrEqual(ss_sold_date_sk,{START})" in plan_text
    assert re.search(r"ReadSchema: (.*)", plan_text)[1].count("ss_") == columns
    assert "HashAggregate Exchange HashAggregate TakeOrderedAndProject" in " ".join(
        parse_plan_operators(plan_text)
    )
    assert parse_plan_operators(plan_text).count("Exchange") == 1


def test_store_report_aggregates_both_sides_before_join(plan):
    operators = parse_plan_operators(plan("store_profit_with_employees"))
    (join_index,) = (
        index for index, operator in enumerate(operators) if operator.endswith("Join")
    )
    assert operators[:join_index].count("HashAggregate") == 4


def test_top_items_per_store_applies_group_limit_before_shuffle(plan):
    assert "WindowGroupLimit Exchange" in " ".join(
        parse_plan_operators(plan("top_items_per_store"))
    )


def test_raw_text_is_scanned_and_split_once_for_all_measures(spark, test_data):
    plan_text = get_physical_plan(
        tally_text(
            read_table(spark, str(test_data / "sf0.01"), "store_sales_text"),
            MEASURES,
            START,
            END,
        )
    )
    assert (
        parse_plan_operators(plan_text).count("Scan"),
        parse_plan_operators(plan_text).count("Exchange"),
        plan_text.count("split("),
    ) == (1, 1, 1)
    assert "Python" not in plan_text


@pytest.mark.parametrize(
    "name", ["report_input_accounting", "delivery_audit", "unusual_store_days"]
)
def test_audits_scan_once_without_joins(plan, name):
    operators = parse_plan_operators(plan(name))
    assert operators.count("Scan") == 1 and not any(
        "Join" in operator for operator in operators
    )


def test_duplicate_sales_are_compared_by_digest(plan):
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", plan("repeated_sales_audit"), re.MULTILINE
    )
    assert "digest" in shuffle_inputs[0] and not any(
        "ss_list_price" in columns for columns in shuffle_inputs
    )


@pytest.mark.parametrize(
    "name", ["unusual_store_days", "store_profit_adjusted_for_days"]
)
def test_median_plan_is_independent_of_date_range(plan, name):
    assert parse_plan_operators(
        plan(name, start=2_440_000, end=2_460_000)
    ) == parse_plan_operators(plan(name, start=0, end=9_999_999))


def test_batched_ranking_requests_run_few_spark_jobs(spark, test_data):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "requests")
    QUERIES["requested_rankings"](spark, str(test_data / "sf0.01"))
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup("requests")) < 20
