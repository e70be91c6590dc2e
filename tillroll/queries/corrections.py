"""Queries that apply corrections, cancellations and repairs to the loaded sales."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs import corrections
from tillroll.measures import STORE_PROFIT
from tillroll.plans.history import VERSION_COLUMNS
from tillroll.plans.rankings import rank_changes_from_corrections
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START
from tillroll.schemas import SALE_SUMMARY_COLUMNS
from tillroll.sources.warehouse import read_table
from tillroll.workspace import new_scratch_path


def apply_sales_changes(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write the sales table with corrections upserted and cancelled sales removed."""
    output = output or new_scratch_path(spark, "corrected_sales")
    return corrections.apply_sales_changes(
        *_read_sales_and_changes(spark, data_dir), output
    ).select(*SALE_SUMMARY_COLUMNS)


APPLY_SALES_CHANGES_SQL = (
    f"SELECT {', '.join(SALE_SUMMARY_COLUMNS)} FROM {sql.CORRECTED_SALES}"
)


def refresh_store_day_totals(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Refresh the saved profit per store and day, and return the totals that changed."""
    output = output or new_scratch_path(spark, "store_day_totals")
    return corrections.refresh_store_day_totals(
        *_read_sales_and_changes(spark, data_dir), output
    )


REFRESH_STORE_DAY_TOTALS_SQL = f"""
SELECT ss_store_sk, ss_sold_date_sk, saved.net_profit AS old_profit, fresh.net_profit AS new_profit
FROM {sql.profit_totals_sql("ss_store_sk, ss_sold_date_sk", dated="true")} AS saved
FULL JOIN {sql.profit_totals_sql("ss_store_sk, ss_sold_date_sk", sql.CORRECTED_SALES, dated="true")} AS fresh
    USING (ss_store_sk, ss_sold_date_sk)
WHERE saved.net_profit IS DISTINCT FROM fresh.net_profit
"""


def store_rank_changes_after_corrections(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Compare store ranks before and after corrections, to show whether a published report must be reissued."""
    return rank_changes_from_corrections(
        *_read_sales_and_changes(spark, data_dir), STORE_PROFIT, start, end
    )


STORE_RANK_CHANGES_AFTER_CORRECTIONS_SQL = sql.rank_changes_sql(
    sql.profit_totals_sql("ss_store_sk"),
    sql.profit_totals_sql("ss_store_sk", sql.CORRECTED_SALES),
    "ss_store_sk",
    "net_profit",
)


def sales_version_history(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write every version of each sale with its validity interval (SCD Type 2), so past reports can be reproduced."""
    output = output or new_scratch_path(spark, "sales_history")
    history = corrections.publish_version_history(
        *_read_sales_and_changes(spark, data_dir), output
    )
    return history.select(*SALE_SUMMARY_COLUMNS, *VERSION_COLUMNS)


SALES_VERSION_HISTORY_SQL = f"""
WITH effective AS (
    SELECT DISTINCT * FROM store_sales_changes AS own
    WHERE NOT EXISTS (
        FROM store_sales_changes AS other
        WHERE other.ss_ticket_number = own.ss_ticket_number AND other.ss_item_sk = own.ss_item_sk
          AND other.change_id > own.change_id AND other.arrived_at <= own.arrived_at))
SELECT {", ".join(SALE_SUMMARY_COLUMNS)}, change_id, is_deleted, arrived_at AS valid_from,
       lead(arrived_at) OVER (PARTITION BY ss_ticket_number, ss_item_sk ORDER BY arrived_at) AS valid_to
FROM effective
UNION ALL
SELECT {", ".join(SALE_SUMMARY_COLUMNS)}, NULL, false, NULL, first_change
FROM store_sales
LEFT JOIN (SELECT ss_ticket_number, ss_item_sk, min(arrived_at) AS first_change FROM effective GROUP BY ALL)
    USING (ss_ticket_number, ss_item_sk)
"""


def repair_missing_sales_fields(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Fill null dates, stores and profits from the same ticket or row, and return the repaired rows."""
    output = output or new_scratch_path(spark, "repaired_sales")
    repaired = corrections.repair_missing_sales_fields(
        read_table(spark, data_dir, "store_sales"), output
    )
    return repaired.select(*SALE_SUMMARY_COLUMNS, "filled_fields")


REPAIR_MISSING_SALES_FIELDS_SQL = """
WITH tickets AS (
    SELECT ss_ticket_number,
           if(count(DISTINCT ss_sold_date_sk) = 1, min(ss_sold_date_sk), NULL) AS only_date,
           if(count(DISTINCT ss_store_sk) = 1, min(ss_store_sk), NULL) AS only_store
    FROM store_sales GROUP BY ALL),
fills AS (
    SELECT *, if(ss_sold_date_sk IS NULL, only_date, NULL) AS new_date,
           if(ss_store_sk IS NULL, only_store, NULL) AS new_store,
           if(ss_net_profit IS NULL,
              TRY_CAST(ss_net_paid::DECIMAL(28,2) - ss_ext_wholesale_cost AS DECIMAL(18,2)), NULL) AS new_profit
    FROM store_sales LEFT JOIN tickets USING (ss_ticket_number))
SELECT ss_ticket_number, ss_item_sk, coalesce(ss_sold_date_sk, new_date) AS ss_sold_date_sk,
       coalesce(ss_store_sk, new_store) AS ss_store_sk, ss_quantity,
       coalesce(ss_net_profit, new_profit) AS ss_net_profit,
       concat_ws(',', if(new_date IS NULL, NULL, 'date'), if(new_store IS NULL, NULL, 'store'),
                 if(new_profit IS NULL, NULL, 'profit')) AS filled_fields
FROM fills WHERE filled_fields <> ''
"""


def _read_sales_and_changes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "store_sales"), read_table(
        spark, data_dir, "store_sales_changes"
    )
