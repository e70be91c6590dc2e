"""The four reports, computed from raw text.

The file-based jobs read `sales_path` and `store_path`. If omitted, the warehouse's text tables are exported first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.all_reports import run_all_reports
from tillroll.jobs.refresh import refresh_warehouse
from tillroll.jobs.reports import run_ranking_report, run_store_report
from tillroll.measures import (
    DAY_PROFIT,
    ITEM_QUANTITY,
    STORE_PROFIT,
    STORE_REPORT,
    Measure,
)
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.queries.loads import APPEND_NEW_SALES_SQL
from tillroll.schemas import SALE_SUMMARY_COLUMNS
from tillroll.sources.warehouse import (
    landed_as_it_stands,
    landed_for_now,
    resolve_table_path,
)
from tillroll.workspace import new_scratch_path


def top_stores_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    output: str = "",
) -> DataFrame:
    """Save the profit per store and report the top `k` stores. Malformed records are quarantined."""
    return _run_ranking_job(
        spark, data_dir, STORE_PROFIT, k, start, end, sales_path, output
    )


TOP_STORES_REPORT_JOB_SQL = f"""
SELECT {sql.place("net_profit", "ss_store_sk")} AS place, ss_store_sk, net_profit,
       {sql.ranking_line_sql("ss_store_sk", sql.format_money_sql("net_profit"), 11)} AS report_line
FROM {sql.profit_totals_sql("ss_store_sk", sql.SALES_RECORDS)} QUALIFY place <= {DEFAULT_K}
"""


def top_items_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    output: str = "",
) -> DataFrame:
    """Save the quantity sold per item and report the top `k` items. Malformed records are quarantined."""
    return _run_ranking_job(
        spark, data_dir, ITEM_QUANTITY, k, start, end, sales_path, output
    )


TOP_ITEMS_REPORT_JOB_SQL = f"""
SELECT {sql.place("quantity", "ss_item_sk")} AS place, ss_item_sk, quantity,
       {sql.ranking_line_sql("ss_item_sk", "quantity", 13)} AS report_line
FROM {sql.quantity_totals_sql("ss_item_sk", sql.SALES_RECORDS)} QUALIFY place <= {DEFAULT_K}
"""


def top_days_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    output: str = "",
) -> DataFrame:
    """Save the profit per day and report the top `k` days. Malformed records are quarantined."""
    return _run_ranking_job(
        spark, data_dir, DAY_PROFIT, k, start, end, sales_path, output
    )


TOP_DAYS_REPORT_JOB_SQL = f"""
SELECT {sql.place("net_profit", "ss_sold_date_sk")} AS place, ss_sold_date_sk, net_profit,
       {sql.ranking_line_sql("ss_sold_date_sk", sql.format_money_sql("net_profit"), 11)} AS report_line
FROM {sql.profit_totals_sql("ss_sold_date_sk", sql.SALES_RECORDS)} QUALIFY place <= {DEFAULT_K}
"""


def store_employees_report_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    store_path: str = "",
    output: str = "",
) -> DataFrame:
    """Save the profit per store and report profit and employee count for the first `k` stores by key."""
    output = output or new_scratch_path(spark, STORE_REPORT)
    with (
        landed_for_now(spark, data_dir, "store_sales_text", sales_path) as sales_input,
        landed_for_now(spark, data_dir, "store_text", store_path) as store_input,
    ):
        return run_store_report(
            spark, k, start, end, sales_input, store_input, output, quarantine=True
        )


STORE_EMPLOYEES_REPORT_JOB_SQL = f"""
SELECT row_number() OVER (ORDER BY ss_store_sk) AS place, ss_store_sk, net_profit, employees,
       ss_store_sk || chr(9) || '|    ' || net_profit || ' ' || repeat(' ', 16 - length(net_profit::VARCHAR))
           || '|  ' || employees AS report_line
FROM {sql.with_employees_sql(sql.profit_totals_sql("ss_store_sk", sql.SALES_RECORDS), sql.STORE_RECORDS)}
WHERE net_profit <> 0 QUALIFY place <= {DEFAULT_K}
"""


def all_reports_restartable_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    store_path: str = "",
    output: str = "",
) -> DataFrame:
    """Generate all four reports in a single scan of the raw text and return the union of their rows."""
    output = output or new_scratch_path(spark, "all_reports")
    sales_input = sales_path or landed_as_it_stands(
        spark, data_dir, "store_sales_text", f"{output}/landed_sales"
    )
    store_input = store_path or landed_as_it_stands(
        spark, data_dir, "store_text", f"{output}/landed_stores"
    )
    return run_all_reports(spark, k, start, end, sales_input, store_input, output)


ALL_REPORTS_RESTARTABLE_JOB_SQL = f"""
WITH records AS {sql.SALES_RECORDS}
SELECT report, {sql.place("total", "group_key", "report")} AS place, group_key, total, NULL::BIGINT AS employees
FROM (SELECT report, group_key, sum(amount)::DECIMAL(28,2) AS total FROM {sql.unpivot_measures_sql("records")}
      WHERE {sql.IN_DATE_RANGE} AND group_key IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
QUALIFY place <= {DEFAULT_K}
UNION ALL
SELECT 'store_employees', place, ss_store_sk, net_profit, employees FROM ({STORE_EMPLOYEES_REPORT_JOB_SQL})
"""


def warehouse_refresh_job(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    sales_path: str = "",
    store_path: str = "",
    output: str = "",
) -> DataFrame:
    """Merge the landed sales into the table, apply the corrections, and generate all four reports from the result."""
    output = output or new_scratch_path(spark, "warehouse")
    export_table = partial(landed_as_it_stands, spark, data_dir)
    sales_path = sales_path or export_table(
        "store_sales_text", f"{output}/landed_in_order", in_order=True
    )
    store_path = store_path or export_table("store_text", f"{output}/landed_stores")
    sales_table, changes_table = (
        resolve_table_path(spark, data_dir, name)
        for name in ("store_sales", "store_sales_changes")
    )
    return refresh_warehouse(
        spark, k, start, end, sales_table, changes_table, sales_path, store_path, output
    )


WAREHOUSE_REFRESH_JOB_SQL = f"""
WITH refreshed AS (
    SELECT {", ".join(SALE_SUMMARY_COLUMNS)} FROM {sql.CORRECTED_SALES}
    UNION ALL
    SELECT * FROM ({APPEND_NEW_SALES_SQL}) ANTI JOIN store_sales_changes USING (ss_ticket_number, ss_item_sk))
SELECT report, {sql.place("total", "group_key", "report")} AS place, group_key, total, NULL::BIGINT AS employees
FROM (SELECT report, group_key, sum(amount)::DECIMAL(28,2) AS total FROM {sql.unpivot_measures_sql("refreshed")}
      WHERE {sql.IN_DATE_RANGE} AND group_key IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
QUALIFY place <= {DEFAULT_K}
UNION ALL
SELECT 'store_employees', row_number() OVER (ORDER BY ss_store_sk) AS place, ss_store_sk, net_profit, employees
FROM {sql.with_employees_sql(sql.profit_totals_sql("ss_store_sk", "refreshed"), sql.STORE_RECORDS)}
WHERE net_profit <> 0 QUALIFY place <= {DEFAULT_K}
"""


def _run_ranking_job(
    spark: SparkSession,
    data_dir: str,
    measure: Measure,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    output: str,
) -> DataFrame:
    output = output or new_scratch_path(spark, measure.report)
    with landed_for_now(spark, data_dir, "store_sales_text", sales_path) as sales_input:
        return run_ranking_report(
            spark, measure, k, start, end, sales_input, output, quarantine=True
        )
