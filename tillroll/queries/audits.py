"""Data quality audits of the raw files and the loaded table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import checks
from tillroll.plans import deliveries, quality
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START
from tillroll.sources.warehouse import read_table
from tillroll.workspace import new_scratch_path


def validate_sales_records(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Quarantine every raw record that could make a report fail, and count the errors by type."""
    lines = read_table(spark, data_dir, "store_sales_text")
    return checks.validate_sales_records(
        lines, output or new_scratch_path(spark, "validation")
    ).rows


VALIDATE_SALES_RECORDS_SQL = f"""
SELECT line_id, record_no::INTEGER AS record_no, file_name, record_text, len(f)::INTEGER AS field_count,
       concat_ws(',', if(len(f) < 23, 'short', NULL),
                 if(f[1] <> '' AND ss_sold_date_sk IS NULL, 'date', NULL),
                 if(f[3] <> '' AND ss_item_sk IS NULL, 'item', NULL),
                 if(f[8] <> '' AND ss_store_sk IS NULL, 'store', NULL),
                 if(f[11] <> '' AND ss_quantity IS NULL, 'quantity', NULL),
                 if(f[23] <> '' AND ss_net_profit IS NULL, 'profit', NULL)) AS problems
FROM {sql.SALES_RECORDS} WHERE problems <> ''
"""


def reconcile_text_with_table(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """List the sales that differ between the raw files and the table, and count those present on only one side."""
    lines = read_table(spark, data_dir, "store_sales_text")
    sales = read_table(spark, data_dir, "store_sales")
    return checks.reconcile_text_with_table(
        lines, sales, output or new_scratch_path(spark, "reconciliation")
    ).rows


RECONCILE_TEXT_WITH_TABLE_SQL = f"""
WITH landed AS (
    SELECT ss_ticket_number, ss_item_sk, count(*) AS text_rows, sum(ss_quantity)::BIGINT AS text_quantity,
           sum(ss_net_profit)::DECIMAL(28,2) AS text_profit
    FROM {sql.SALES_RECORDS} GROUP BY ALL),
loaded AS (
    SELECT ss_ticket_number, ss_item_sk, count(*) AS table_rows, sum(ss_quantity)::BIGINT AS table_quantity,
           sum(ss_net_profit)::DECIMAL(28,2) AS table_profit
    FROM store_sales GROUP BY ALL)
SELECT ss_ticket_number, ss_item_sk, text_rows, table_rows, text_quantity, table_quantity, text_profit, table_profit
FROM landed JOIN loaded USING (ss_ticket_number, ss_item_sk)
WHERE text_rows <> table_rows OR text_quantity IS DISTINCT FROM table_quantity
   OR text_profit IS DISTINCT FROM table_profit
"""


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw file's line and record counts, date range, and number of previously delivered records."""
    return deliveries.delivery_audit(read_table(spark, data_dir, "store_sales_text"))


DELIVERY_AUDIT_SQL = f"""
SELECT file_name, any_value(line_count) AS line_count, count(record_text) AS record_count,
       min(ss_sold_date_sk) AS first_date_sk, max(ss_sold_date_sk) AS last_date_sk,
       count(*) FILTER (delivered_at > first_sent) AS resent_records
FROM (SELECT file_name, count(*) AS line_count FROM store_sales_text GROUP BY ALL)
LEFT JOIN (SELECT *, min(delivered_at) OVER (PARTITION BY record_text) AS first_sent FROM {sql.SALES_RECORDS})
    USING (file_name)
GROUP BY file_name
"""


def report_input_accounting(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Summarize the rows that each ranking includes, and those it silently excludes by reason."""
    return quality.report_input_accounting(
        read_table(spark, data_dir, "store_sales"), start, end
    )


REPORT_INPUT_ACCOUNTING_SQL = f"""
SELECT report,
       CASE WHEN ss_sold_date_sk IS NULL THEN 'no_date' WHEN NOT {sql.IN_DATE_RANGE} THEN 'out_of_range'
            WHEN entry.amount IS NULL THEN 'no_measure' WHEN group_key IS NULL THEN 'no_key'
            ELSE 'counted' END AS outcome,
       count(*) AS sale_rows, sum(entry.amount)::DECIMAL(28,2) AS amount
FROM {sql.unpivot_measures_sql()} AS entry GROUP BY ALL
"""


def repeated_sales_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales loaded more than once, and how much the duplicates inflate quantity and profit."""
    return quality.find_duplicate_sales(read_table(spark, data_dir, "store_sales"))


REPEATED_SALES_AUDIT_SQL = """
WITH loaded AS (
    SELECT ss_ticket_number, ss_item_sk, count(*) AS n, sum(ss_quantity) AS units, sum(ss_net_profit) AS profit
    FROM store_sales GROUP BY ALL),
once_each AS (
    SELECT ss_ticket_number, ss_item_sk, count(*) AS n, sum(ss_quantity) AS units, sum(ss_net_profit) AS profit
    FROM (SELECT DISTINCT * FROM store_sales) GROUP BY ALL)
SELECT ss_ticket_number, ss_item_sk, loaded.n AS sale_rows, once_each.n AS variants,
       coalesce(loaded.units - once_each.units, 0)::BIGINT AS surplus_quantity,
       coalesce(loaded.profit - once_each.profit, 0)::DECIMAL(28,2) AS surplus_profit
FROM loaded JOIN once_each USING (ss_ticket_number, ss_item_sk) WHERE loaded.n > 1
"""
