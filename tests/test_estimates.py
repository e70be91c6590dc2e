"""Check that approximate results are within their documented error bounds of the exact values."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted_rows
from tests.warehouse import fetch_sql_rows
from tillroll.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    estimate_heavy_hitters,
)
from tillroll.plans import estimates as plans
from tillroll.queries import estimates
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import DEFAULT_K

FILTERED_SALES_SQL = f"store_sales WHERE {sql.IN_DATE_RANGE} AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL"


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, test_data, awkward_warehouse):
    return str(test_data / "sf0.1" if request.param == "sample" else awkward_warehouse)


def index_by_key(rows):
    return {row[0]: row[1:] for row in rows}


def is_close_count(estimate, truth):
    return (
        estimate == 0 if truth == 0 else abs(estimate - truth) <= max(2, 0.05 * truth)
    )


def assert_valid_top_items(top_rows, exact_totals, total_weight):
    assert len(top_rows) == min(DEFAULT_K, len(exact_totals))
    assert top_rows == sorted(top_rows, key=lambda row: (-row[2], str(row[1])))
    assert all(
        abs(estimate - exact_totals[item]) <= 0.001 * total_weight
        for _, item, estimate in top_rows
    )
    top_items = {item for _, item, _ in top_rows}
    min_top_total = min(exact_totals[item] for item in top_items)
    assert all(
        total <= min_top_total + 0.002 * total_weight
        for item, total in exact_totals.items()
        if item not in top_items
    )


def test_approx_top_items_are_within_error_bounds(spark, data_dir):
    exact_rows = fetch_sql_rows(
        data_dir,
        f"""SELECT ss_item_sk, sum(ss_quantity), sum(abs(ss_quantity::BIGINT)) FROM store_sales
            WHERE {sql.IN_DATE_RANGE} AND ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL GROUP BY ALL""",
    )
    top_rows = collect_sorted_rows(estimates.approx_top_items(spark, data_dir))
    assert_valid_top_items(
        top_rows,
        {item: total for item, total, _ in exact_rows},
        sum(row[2] for row in exact_rows),
    )


def test_large_negative_quantities_do_not_displace_low_volume_items(spark):
    sales_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "1 AS ss_sold_date_sk",
        "id AS ss_item_sk",
        "if(id < 40, -5000, 1) AS ss_quantity",
    )
    exact_totals = {item: -5000 if item < 40 else 1 for item in range(60_000)}
    assert_valid_top_items(
        collect_sorted_rows(plans.approx_top_items(sales_df, DEFAULT_K, 1, 1)),
        exact_totals,
        sum(map(abs, exact_totals.values())),
    )


@pytest.mark.parametrize("tasks", [1, 16, 256])
def test_heavy_hitters_sketch_respects_capacity_and_error_bound(
    spark, configure, tasks
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 500)
    df = spark.range(0, 30_000, numPartitions=tasks).selectExpr(
        "if(id % 3 = 0, id % 30, id) AS key", "pmod(hash(id), 30) - 10 AS weight"
    )
    exact_totals, total_weight = Counter(), 0
    for key, weight in df.collect():
        exact_totals[key] += weight
        total_weight += abs(weight)
    estimated_totals = dict(
        estimate_heavy_hitters(df, "key", "weight", "total", capacity=100).collect()
    )
    assert len(estimated_totals) == 100
    assert all(
        abs(estimated_totals.get(key, 0) - total) <= total_weight / 100
        for key, total in exact_totals.items()
    )


def test_approx_customer_and_ticket_counts_are_within_error_bounds(spark, data_dir):
    exact_sql = f"""SELECT ss_store_sk, sum(ss_net_profit), count(DISTINCT ss_customer_sk),
                       count(DISTINCT ss_ticket_number) FROM {FILTERED_SALES_SQL} GROUP BY ALL"""
    expected = index_by_key(fetch_sql_rows(data_dir, exact_sql))
    result = index_by_key(
        estimates.approx_customers_per_store(spark, data_dir).collect()
    )
    assert result.keys() == expected.keys()
    for store, (profit, *counts) in result.items():
        assert profit == expected[store][0]
        assert all(map(is_close_count, counts, expected[store][1:]))


@pytest.mark.parametrize("size", [1_000, 5_000, 300_000])
def test_distinct_estimate_is_independent_of_duplicates_and_partitioning(spark, size):
    unique_df = spark.range(0, size, numPartitions=1)
    with_duplicates_df = spark.range(size).union(spark.range(0, size, 3))
    (estimate,) = {
        df.agg(estimate_distinct_count(distinct_sketch("id"))).first()[0]
        for df in (unique_df, with_duplicates_df)
    }
    assert is_close_count(estimate, size)


def test_approx_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    profits_by_store = dict(
        fetch_sql_rows(
            data_dir,
            f"SELECT ss_store_sk, list_sort(list(ss_net_profit)) FROM {FILTERED_SALES_SQL} GROUP BY ALL",
        )
    )
    result = index_by_key(
        estimates.approx_profit_quantiles_per_store(spark, data_dir).collect()
    )
    assert result.keys() == profits_by_store.keys()
    for store, (count, *quantiles) in result.items():
        assert count == len(profits_by_store[store]) and quantiles == sorted(quantiles)
        for probability, value in zip((0.05, 0.5, 0.95), quantiles):
            ranks = range(
                bisect_left(profits_by_store[store], value) + 1,
                bisect_right(profits_by_store[store], value) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_approx_items_sold_are_computed_from_saved_sketches(spark, data_dir, output):
    exact_sql = """SELECT request_id, coalesce(sum(ss_quantity), 0), count(DISTINCT ss_item_sk) FROM report_requests
               LEFT JOIN (SELECT * FROM store_sales WHERE ss_item_sk IS NOT NULL AND ss_quantity IS NOT NULL)
                   ON ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk GROUP BY ALL"""
    expected = index_by_key(fetch_sql_rows(data_dir, exact_sql))
    result_df = estimates.approx_items_sold_per_request(spark, data_dir, output=output)
    assert not any("store_sales" in path for path in result_df.inputFiles())
    result = index_by_key(result_df.collect())
    assert result.keys() == expected.keys()
    for request_id, (quantity, item_count) in result.items():
        assert quantity == expected[request_id][0] and is_close_count(
            item_count, expected[request_id][1]
        )


def test_sampling_rate_is_ten_percent_even_with_duplicate_rows(spark, data_dir):
    exact_sql = f"""SELECT ss_store_sk, count(*), sum(ss_net_profit), sqrt(sum(ss_net_profit::DOUBLE ** 2))
                FROM {FILTERED_SALES_SQL} GROUP BY ALL"""
    expected = index_by_key(fetch_sql_rows(data_dir, exact_sql))
    result = index_by_key(estimates.sampled_store_profit(spark, data_dir).collect())
    assert result.keys() == expected.keys()
    total_row_count = sum(row[0] for row in expected.values())
    assert abs(
        sum(row[0] for row in result.values()) - total_row_count / 10
    ) <= 1.5 * math.sqrt(total_row_count)
    within_tolerance = [
        abs(result[store][1] - total) <= 15 * scale
        for store, (_, total, scale) in expected.items()
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_sampling_depends_on_seed_but_not_file_layout(spark, test_data, tmp_path):
    data_dir = str(test_data / "sf0.01")
    reordered = pq.read_table(f"{data_dir}/store_sales.parquet").sort_by("ss_item_sk")
    pq.write_to_dataset(
        reordered,
        tmp_path / "store_sales.parquet",
        max_rows_per_file=4_000,
        row_group_size=4_000,
    )
    baseline = collect_sorted_rows(estimates.sampled_store_profit(spark, data_dir))
    assert (
        collect_sorted_rows(estimates.sampled_store_profit(spark, str(tmp_path)))
        == baseline
    )
    assert (
        collect_sorted_rows(estimates.sampled_store_profit(spark, data_dir, seed=1))
        != baseline
    )


def test_each_row_in_large_duplicate_group_is_sampled_once(spark):
    sales_df = spark.range(250_001).selectExpr(
        "1 AS ss_sold_date_sk", "1 AS ss_store_sk", "0.50 AS ss_net_profit"
    )
    assert collect_sorted_rows(
        plans.sampled_store_profit(sales_df, 1, 1, one_in=1)
    ) == [(1, 250_001, "125000.50")]
