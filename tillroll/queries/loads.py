"""Load and export sales and store data between raw text files and typed tables."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import loads
from tillroll.jobs.archives import archive_deliveries
from tillroll.plans.totals import extract_rows
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START
from tillroll.schemas import (
    HEAD_COUNT,
    STORE_DIM_KEY,
    MONEY_TYPE,
    PROFIT,
    SALE_SUMMARY_COLUMNS,
    SALES_SCHEMA,
    STORE,
)
from tillroll.sources.sales_text import write_store_sales
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines
from tillroll.sources.warehouse import (
    mirror_append_only_table,
    landed_for_now,
    read_line_table,
    read_table,
)
from tillroll.workspace import new_scratch_path


def load_store_sales(
    spark: SparkSession, data_dir: str, *, sales_path: str = "", output: str = ""
) -> DataFrame:
    """Load the raw sales files into a typed, date-partitioned table so that reports avoid reparsing the text."""
    output = output or new_scratch_path(spark, "loaded_sales")
    input_path = sales_path or mirror_append_only_table(
        spark, data_dir, "store_sales_text", f"{output}/landed"
    )
    return loads.load_sales(spark, input_path, output)


_TYPED_FIELDS = ", ".join(
    (sql.money if field.dataType == MONEY_TYPE else sql.integer)(
        f"f[{position}]", field.dataType.simpleString()
    )
    + f" AS {field.name}"
    for position, field in enumerate(SALES_SCHEMA, start=1)
)

LOAD_STORE_SALES_SQL = (
    f"SELECT {_TYPED_FIELDS} FROM {sql.SALES_RECORDS} WHERE {sql.IS_VALID_RECORD}"
)


def load_store(
    spark: SparkSession, data_dir: str, *, store_path: str = "", output: str = ""
) -> DataFrame:
    """Load the raw store file into a typed table, and return the columns that the reports use."""
    with landed_for_now(spark, data_dir, "store_text", store_path) as input_path:
        stores = loads.load_stores(
            spark, input_path, output or new_scratch_path(spark, "loaded_stores")
        )
    return stores.select(
        STORE_DIM_KEY, "s_store_id", "s_store_name", HEAD_COUNT, "s_state"
    )


LOAD_STORE_SQL = f"""
SELECT s_store_sk, nullif(f[2], '') AS s_store_id, nullif(f[6], '') AS s_store_name, s_number_employees,
       nullif(f[25], '') AS s_state
FROM {sql.STORE_RECORDS}
WHERE len(f) >= 7 AND (f[1] = '' OR s_store_sk IS NOT NULL) AND (f[7] = '' OR s_number_employees IS NOT NULL)
"""


def append_new_sales(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Merge the landed files into a copy of the sales table, and return the inserted rows."""
    output = output or new_scratch_path(spark, "merged_sales")
    loads.copy_sales(read_table(spark, data_dir, "store_sales"), output)
    return loads.append_new_sales(
        read_table(spark, data_dir, "store_sales_text"), output
    ).select(*SALE_SUMMARY_COLUMNS)


APPEND_NEW_SALES_SQL = f"""
SELECT {", ".join(SALE_SUMMARY_COLUMNS)}
FROM {sql.SALES_RECORDS} ANTI JOIN store_sales USING (ss_ticket_number, ss_item_sk)
WHERE {sql.IS_VALID_RECORD} AND ss_ticket_number IS NOT NULL AND ss_item_sk IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY line_id, record_no) = 1
"""


def merge_store_export(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Upsert head counts from the newer store export into the loaded ones, and return each store's merge outcome."""
    store = read_table(spark, data_dir, "store")
    export = read_line_table(spark, data_dir, "store_text")
    return loads.merge_store_export(
        store, export, output or new_scratch_path(spark, "head_counts")
    )


MERGE_STORE_EXPORT_SQL = f"""
SELECT s_store_sk, loaded.heads AS old_employees, coalesce(exported.heads, loaded.heads) AS employees,
       CASE WHEN loaded.heads IS NULL THEN 'inserted' WHEN exported.heads IS NULL THEN 'kept'
            WHEN loaded.heads = exported.heads THEN 'unchanged' ELSE 'updated' END AS outcome
FROM {sql.head_counts_sql()} AS loaded FULL JOIN {sql.head_counts_sql(sql.STORE_RECORDS)} AS exported USING (s_store_sk)
"""


def export_store_sales_text(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Export the sales table as raw text for the text-based jobs, and return the written lines."""
    output = output or new_scratch_path(spark, "sales_text")
    write_store_sales(read_table(spark, data_dir, "store_sales"), output)
    return read_lines(spark, output).select("line")


EXPORT_STORE_SALES_TEXT_SQL = "SELECT concat({}, '|') AS line FROM store_sales".format(
    ", '|', ".join(SALES_SCHEMA.names)
)


def archive_landed_files(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Compact the landed files into compressed monthly archives, verify them, and return their manifest."""
    lines = read_table(spark, data_dir, "store_sales_text")
    return archive_deliveries(lines, output or new_scratch_path(spark, "archives"))


ARCHIVE_LANDED_FILES_SQL = f"""
SELECT strftime(lines.delivered_at, '%Y-%m') AS delivery_month, count(record_text) AS record_count,
       min(ss_sold_date_sk) AS first_date_sk, max(ss_sold_date_sk) AS last_date_sk,
       coalesce(sum(ss_quantity), 0)::BIGINT AS quantity, coalesce(sum(ss_net_profit), 0)::DECIMAL(28,2) AS net_profit
FROM store_sales_text AS lines LEFT JOIN {sql.SALES_RECORDS} USING (line_id) GROUP BY ALL
"""


def extract_profit_rows(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    key: str = STORE,
    measure: str = PROFIT,
    output: str = "",
) -> DataFrame:
    """Write the source rows that contribute to a date range's totals to a table, for auditing or downstream tools."""
    rows = extract_rows(
        read_table(spark, data_dir, "store_sales"), key, measure, start, end
    )
    return write_table(rows, output or new_scratch_path(spark, "extract"))


EXTRACT_PROFIT_ROWS_SQL = f"""
SELECT ss_sold_date_sk, ss_store_sk, ss_net_profit FROM store_sales
WHERE {sql.IN_DATE_RANGE} AND ss_store_sk IS NOT NULL AND ss_net_profit IS NOT NULL
"""
