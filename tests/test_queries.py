"""Tests that compare each catalog query's result with its reference SQL."""

import pytest

from tests.warehouse import assert_matches_sql, connect_duckdb
from tillroll.queries.catalog import QUERIES, get_reference_sql

WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]

STREAMING_QUERIES = [name for name in QUERIES if name.startswith("stream_")]

RESUMABLE_QUERIES = [
    "all_reports_restartable_job",
    "load_store_sales",
    "merge_saved_totals",
    "apply_sales_changes",
    "top_stores_per_month",
    *STREAMING_QUERIES,
]

# Queries that choose an execution strategy based on input size.
SIZE_DEPENDENT_QUERIES = [
    "top_items_by_quantity",
    "top_items_per_store",
    "full_item_ranking_report",
    "item_rank_changes",
    "item_share_classes",
    "frequent_item_sets",
    "store_profit_with_employees",
    "repeated_sales_audit",
    "sales_version_history",
    "requested_rankings",
    "requested_store_reports",
    "append_new_sales",
    "apply_sales_changes",
    "refresh_store_day_totals",
    "repair_missing_sales_fields",
]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_sample_warehouse(spark, test_data, name):
    data_dir = str(test_data / "sf0.01")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), data_dir, get_reference_sql(name)
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_sql_on_edge_case_warehouse(spark, awkward_warehouse, name):
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_warehouse)),
        awkward_warehouse,
        get_reference_sql(name),
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_query_matches_sql_with_large_input_strategy(
    spark, awkward_warehouse, as_if_large, name
):
    assert_matches_sql(
        QUERIES[name](spark, str(awkward_warehouse)),
        awkward_warehouse,
        get_reference_sql(name),
    )


@pytest.fixture(scope="module")
def partitioned_warehouse(spark, test_data, tmp_path_factory):
    """Copy the smallest sample dataset, partitioning each streaming source table by one column."""
    warehouse_dir = tmp_path_factory.mktemp("partitioned")
    partition_columns = {
        "store_sales": "ss_store_sk",
        "store_sales_text": "file_name",
        "store_sales_changes": "is_deleted",
    }
    with connect_duckdb(test_data / "sf0.001") as connection:
        for table_name in ("store", "store_text", *partition_columns):
            options = (
                f"(PARTITION_BY {partition_columns[table_name]})"
                if table_name in partition_columns
                else ""
            )
            connection.execute(
                f"COPY {table_name} TO '{warehouse_dir}/{table_name}.parquet' {options}"
            )
    return str(warehouse_dir)


@pytest.mark.parametrize(
    "name", ["all_reports_restartable_job", "load_store_sales", *STREAMING_QUERIES]
)
def test_query_matches_sql_on_partitioned_warehouse(
    spark, test_data, partitioned_warehouse, configure, name
):
    configure("spark.sql.files.openCostInBytes", "4k")
    configure("spark.sql.sources.parallelPartitionDiscovery.threshold", 1_000)
    assert_matches_sql(
        QUERIES[name](spark, partitioned_warehouse),
        test_data / "sf0.001",
        get_reference_sql(name),
    )


def test_requests_exceeding_per_scan_limit_are_all_processed(
    spark, awkward_warehouse, monkeypatch
):
    monkeypatch.setattr("tillroll.plans.requests.REQUESTS_PER_SCAN", 20)
    rankings_df = QUERIES["requested_rankings"](spark, str(awkward_warehouse))
    assert_matches_sql(
        rankings_df, awkward_warehouse, get_reference_sql("requested_rankings")
    )
    assert rankings_df.select("request_id").distinct().count() > 20


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_rerun_on_same_output_is_idempotent(spark, test_data, output, name):
    data_dir = str(test_data / "sf0.001")
    QUERIES[name](spark, data_dir, output=output)
    assert_matches_sql(
        QUERIES[name](spark, data_dir, output=output), data_dir, get_reference_sql(name)
    )
