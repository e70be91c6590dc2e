"""Streaming queries. Each processes all available input and then returns its published output."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.queries.rankings import TOP_ITEMS_BY_QUANTITY_SQL
from tillroll.queries.stores import STORE_PROFIT_WITH_EMPLOYEES_SQL
from tillroll.sources.text import stream_lines
from tillroll.sources.warehouse import (
    mirror_append_only_table,
    read_sales_for_range,
    read_table,
    stream_resumable_table,
)
from tillroll.streaming import boards, landing
from tillroll.workspace import new_scratch_path


def stream_store_profit_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    output: str = "",
) -> DataFrame:
    """Incrementally update each store's total profit as raw files arrive."""
    output = output or new_scratch_path(spark, "live_store_profit")
    input_path = sales_path or mirror_append_only_table(
        spark, data_dir, "store_sales_text", f"{output}/landed"
    )
    return landing.maintain_store_profit_totals(
        stream_lines(spark, input_path), start, end, output
    ).catch_up()


STREAM_STORE_PROFIT_TOTALS_SQL = f"""
SELECT ss_store_sk, net_profit, sale_rows AS record_count FROM {sql.profit_totals_sql("ss_store_sk", sql.SALES_RECORDS)}
"""


def stream_day_profit_with_late_records(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Maintain daily profit, separating on-time records from late-arriving ones that restate a day's total."""
    output = output or new_scratch_path(spark, "live_day_profit")
    lines = stream_resumable_table(spark, data_dir, "store_sales_text", output)
    return landing.maintain_day_profit(lines, start, end, output).catch_up()


STREAM_DAY_PROFIT_WITH_LATE_RECORDS_SQL = f"""
SELECT ss_sold_date_sk, sum(if(late, 0, ss_net_profit))::DECIMAL(28,2) AS on_time_profit,
       sum(if(late, ss_net_profit, 0))::DECIMAL(28,2) AS late_profit,
       sum(ss_net_profit)::DECIMAL(28,2) AS net_profit, count(*) FILTER (late) AS late_records
FROM (SELECT *, delivered_at::DATE - DATE '1970-01-01' + 2440588 - 14 > ss_sold_date_sk AS late
      FROM {sql.SALES_RECORDS})
WHERE {sql.IN_DATE_RANGE} AND ss_net_profit IS NOT NULL GROUP BY ALL
"""


def stream_deduplicated_sales(
    spark: SparkSession, data_dir: str, *, sales_path: str = "", output: str = ""
) -> DataFrame:
    """Load incoming files, deduplicating records that are redelivered individually or as a whole file."""
    output = output or new_scratch_path(spark, "distinct_sales")
    input_path = sales_path or mirror_append_only_table(
        spark, data_dir, "store_sales_text", f"{output}/landed"
    )
    return landing.load_distinct_records(
        stream_lines(spark, input_path), output
    ).catch_up()


STREAM_DEDUPLICATED_SALES_SQL = f"""
SELECT DISTINCT record_text, ss_sold_date_sk, ss_item_sk, ss_store_sk, ss_quantity, ss_net_profit
FROM {sql.SALES_RECORDS} WHERE {sql.IS_VALID_RECORD}
"""


def stream_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Maintain a live leaderboard of the top `k` items by units sold."""
    output = output or new_scratch_path(spark, "live_top_items")
    sales = stream_resumable_table(spark, data_dir, "store_sales", output)
    return boards.maintain_top_items(sales, k, start, end, output).catch_up()


STREAM_TOP_ITEMS_SQL = TOP_ITEMS_BY_QUANTITY_SQL


def stream_store_profit_with_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Maintain the store report by joining streaming sales to the static store dimension."""
    output = output or new_scratch_path(spark, "live_store_report")
    sales = stream_resumable_table(spark, data_dir, "store_sales", output)
    store = read_table(spark, data_dir, "store")
    return boards.maintain_store_report(sales, store, k, start, end, output).catch_up()


STREAM_STORE_PROFIT_WITH_EMPLOYEES_SQL = STORE_PROFIT_WITH_EMPLOYEES_SQL


def stream_store_profit_sliding_ranges(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Maintain each store's profit over four-week sliding windows that start every Monday."""
    output = output or new_scratch_path(spark, "live_sliding_profit")
    sales = stream_resumable_table(spark, data_dir, "store_sales", output)
    return boards.maintain_sliding_store_profit(sales, start, end, output).catch_up()


STREAM_STORE_PROFIT_SLIDING_RANGES_SQL = f"""
WITH in_ranges AS (
    SELECT *, ss_sold_date_sk // 7 * 7 - unnest([0, 7, 14, 21]) AS start_date_sk
    FROM store_sales WHERE {sql.IN_DATE_RANGE})
SELECT ss_store_sk, start_date_sk, start_date_sk + 27 AS end_date_sk, net_profit, sale_rows
FROM {sql.profit_totals_sql("ss_store_sk, start_date_sk", "in_ranges")}
"""


def stream_item_totals_under_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Maintain units sold per item as corrections and cancellations arrive out of order."""
    output = output or new_scratch_path(spark, "live_item_totals")
    sales = read_sales_for_range(spark, data_dir, start, end)
    changes = stream_resumable_table(spark, data_dir, "store_sales_changes", output)
    return boards.maintain_item_totals(sales, changes, start, end, output).catch_up()


STREAM_ITEM_TOTALS_UNDER_CHANGES_SQL = (
    f"SELECT * FROM {sql.quantity_totals_sql('ss_item_sk', sql.CORRECTED_SALES)}"
)
