"""Queries that save totals or reuse the totals of earlier runs without reading the sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs import saved_totals as jobs
from tillroll.measures import STORE_PROFIT
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.sources.text import read_lines, restored_as_files
from tillroll.sources.totals_text import read_archive, temporary_archive
from tillroll.sources.warehouse import read_sales_for_range, read_line_table, read_table
from tillroll.workspace import new_scratch_path

_RUN_TOTALS = f"""(
    SELECT run_id, kind, group_key, sum(total)::DECIMAL(28,2) AS total FROM {sql.SAVED_TOTALS} GROUP BY ALL)"""


def save_range_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Save the totals per store, item and day for a date range as text, for later ranking."""
    sales = read_sales_for_range(spark, data_dir, start, end)
    return jobs.save_range_totals(
        sales, start, end, output or new_scratch_path(spark, "range_totals")
    )


SAVE_RANGE_TOTALS_SQL = f"""
SELECT kind, group_key, sum(amount)::DECIMAL(28,2) AS total FROM {sql.unpivot_measures_sql()}
WHERE {sql.IN_DATE_RANGE} AND group_key IS NOT NULL AND amount IS NOT NULL GROUP BY ALL
"""


def read_saved_totals(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Load archived totals as decimals rounded to cents, handling floating-point error and scientific notation."""
    lines = read_line_table(spark, data_dir, "totals_archive")
    return jobs.load_saved_totals(
        lines, output or new_scratch_path(spark, "saved_totals")
    )


READ_SAVED_TOTALS_SQL = f"SELECT * FROM {sql.SAVED_TOTALS}"


def rank_saved_totals(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K, output: str = ""
) -> DataFrame:
    """Rank the saved totals of each earlier run with a new `k`, and write the reports."""
    output = output or new_scratch_path(spark, "saved_rankings")
    with temporary_archive(
        read_table(spark, data_dir, "totals_archive")
    ) as archive_path:
        return jobs.rank_saved_totals(read_archive(spark, archive_path), k, output)


RANK_SAVED_TOTALS_SQL = f"""
SELECT run_id, kind, {sql.place("total", "group_key", "run_id, kind")} AS place, group_key, total
FROM {_RUN_TOTALS} QUALIFY place <= {DEFAULT_K}
"""


def store_report_from_saved_totals(
    spark: SparkSession, data_dir: str, *, k: int = DEFAULT_K, output: str = ""
) -> DataFrame:
    """Write the store report for each earlier run from its saved profits and the store file."""
    output = output or new_scratch_path(spark, "saved_store_reports")
    profits = read_table(spark, data_dir, "totals_archive").filter(
        F.col("kind") == STORE_PROFIT.kind
    )
    with (
        temporary_archive(profits) as archive_path,
        restored_as_files(read_table(spark, data_dir, "store_text")) as store_path,
    ):
        return jobs.write_store_reports_from_saved_totals(
            read_archive(spark, archive_path), read_lines(spark, store_path), k, output
        )


STORE_REPORT_FROM_SAVED_TOTALS_SQL = f"""
WITH profits AS (
    SELECT run_id, group_key AS ss_store_sk, total AS net_profit FROM {_RUN_TOTALS} WHERE kind = 'store_profit')
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY ss_store_sk) AS place,
       ss_store_sk, net_profit, employees
FROM {sql.with_employees_sql("profits", sql.STORE_RECORDS)} WHERE net_profit <> 0 QUALIFY place <= {DEFAULT_K}
"""


def merge_saved_totals(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Aggregate the totals of earlier runs into one all-time total per store, item and day."""
    lines = read_line_table(spark, data_dir, "totals_archive")
    return jobs.merge_saved_totals(
        lines, output or new_scratch_path(spark, "all_time_totals")
    )


MERGE_SAVED_TOTALS_SQL = f"""
SELECT kind, group_key, sum(total)::DECIMAL(28,2) AS total, count(DISTINCT run_id) AS runs
FROM {sql.SAVED_TOTALS} GROUP BY ALL
"""
