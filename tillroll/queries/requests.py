"""Batch processing of user-submitted report requests."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publications import process_ranking_requests, process_store_requests
from tillroll.queries import sql_parts as sql
from tillroll.sources.warehouse import read_table
from tillroll.workspace import new_scratch_path


def requested_rankings(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Process all ranking requests, each with its own report type, limit and date range, and write their statuses."""
    requests, sales = (
        read_table(spark, data_dir, name) for name in ("report_requests", "store_sales")
    )
    return process_ranking_requests(
        requests, sales, output or new_scratch_path(spark, "requested_rankings")
    )


REQUESTED_RANKINGS_SQL = f"""
SELECT request_id, {sql.place("total", "group_key", "request_id")} AS place, group_key, total
FROM (SELECT request_id, row_limit, group_key, sum(amount)::DECIMAL(28,2) AS total
      FROM report_requests JOIN {sql.unpivot_measures_sql()} USING (report)
      WHERE ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk AND group_key IS NOT NULL AND amount IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= row_limit
"""


def requested_store_reports(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Process all store report requests, each with its own limit and date range."""
    requests, sales, store = (
        read_table(spark, data_dir, name)
        for name in ("report_requests", "store_sales", "store")
    )
    return process_store_requests(
        requests,
        sales,
        store,
        output or new_scratch_path(spark, "requested_store_reports"),
    )


REQUESTED_STORE_REPORTS_SQL = f"""
WITH profits AS (
    SELECT request_id, row_limit, ss_store_sk, sum(ss_net_profit)::DECIMAL(28,2) AS net_profit
    FROM report_requests JOIN store_sales ON ss_sold_date_sk BETWEEN start_date_sk AND end_date_sk
    WHERE report = 'store_employees' AND ss_store_sk IS NOT NULL GROUP BY ALL)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY ss_store_sk) AS place,
       ss_store_sk, net_profit, employees
FROM {sql.with_employees_sql("profits")} WHERE net_profit <> 0 QUALIFY place <= row_limit
"""
