"""Rankings computed directly from the loaded sales table."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.publications import write_full_ranking, write_monthly_store_rankings
from tillroll.measures import ITEM_QUANTITY
from tillroll.plans import rankings
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, LAST_YEAR, START, DEFAULT_K, year_range_keys
from tillroll.sources.warehouse import read_sales_for_range, read_table
from tillroll.workspace import new_scratch_path


def top_stores_by_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the top `k` stores by net profit in a date range."""
    return rankings.top_stores_by_profit(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


TOP_STORES_BY_PROFIT_SQL = f"""
SELECT {sql.place("net_profit", "ss_store_sk")} AS place, ss_store_sk, net_profit
FROM {sql.profit_totals_sql("ss_store_sk")} QUALIFY place <= {DEFAULT_K}
"""


def top_items_by_quantity(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the top `k` items by units sold in a date range."""
    return rankings.top_items_by_quantity(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


TOP_ITEMS_BY_QUANTITY_SQL = f"""
SELECT {sql.place("quantity", "ss_item_sk")} AS place, ss_item_sk, quantity
FROM {sql.quantity_totals_sql("ss_item_sk")} QUALIFY place <= {DEFAULT_K}
"""


def top_days_by_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the top `k` days by net profit in a date range."""
    return rankings.top_days_by_profit(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


TOP_DAYS_BY_PROFIT_SQL = f"""
SELECT {sql.place("net_profit", "ss_sold_date_sk")} AS place, ss_sold_date_sk, net_profit
FROM {sql.profit_totals_sql("ss_sold_date_sk")} QUALIFY place <= {DEFAULT_K}
"""


def full_item_ranking_report(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Rank all items by units sold and write the result as one report split across multiple files."""
    sales = read_sales_for_range(spark, data_dir, start, end)
    return write_full_ranking(
        sales,
        ITEM_QUANTITY,
        start,
        end,
        output or new_scratch_path(spark, "item_ranking"),
    )


FULL_ITEM_RANKING_REPORT_SQL = f"""
SELECT {sql.place("quantity", "ss_item_sk")} AS place, ss_item_sk, quantity,
       {sql.ranking_line_sql("ss_item_sk", "quantity", 13)} AS report_line
FROM {sql.quantity_totals_sql("ss_item_sk")}
"""


def top_items_per_store(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the top `k` items by units sold for each store."""
    return rankings.top_items_per_store(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


TOP_ITEMS_PER_STORE_SQL = f"""
SELECT ss_store_sk, {sql.place("quantity", "ss_item_sk", "ss_store_sk")} AS place, ss_item_sk, quantity
FROM {sql.quantity_totals_sql("ss_store_sk, ss_item_sk")} QUALIFY place <= {DEFAULT_K}
"""


def top_stores_per_month(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
    output: str = "",
) -> DataFrame:
    """Write the store ranking for each month in a date range; a rerun overwrites only the months it covers."""
    sales = read_sales_for_range(spark, data_dir, start, end)
    return write_monthly_store_rankings(
        sales, k, start, end, output or new_scratch_path(spark, "monthly_rankings")
    )


TOP_STORES_PER_MONTH_SQL = f"""
WITH monthly AS (
    SELECT *, strftime(DATE '1970-01-01' + (ss_sold_date_sk - 2440588)::INTEGER, '%Y-%m') AS sold_month
    FROM store_sales WHERE {sql.IN_DATE_RANGE})
SELECT sold_month, {sql.place("net_profit", "ss_store_sk", "sold_month")} AS place, ss_store_sk, net_profit
FROM {sql.profit_totals_sql("sold_month, ss_store_sk", "monthly")} QUALIFY place <= {DEFAULT_K}
"""


def worst_store_item_losses(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return the `k` store-item pairs with the largest net losses."""
    return rankings.worst_store_item_losses(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


WORST_STORE_ITEM_LOSSES_SQL = f"""
SELECT row_number() OVER (ORDER BY net_profit, ss_store_sk::VARCHAR, ss_item_sk::VARCHAR) AS place, *
FROM {sql.profit_totals_sql("ss_store_sk, ss_item_sk")} WHERE net_profit < 0 QUALIFY place <= {DEFAULT_K}
"""


def item_rank_changes(
    spark: SparkSession,
    data_dir: str,
    *,
    year_before: int = LAST_YEAR - 1,
    year_after: int = LAST_YEAR,
) -> DataFrame:
    """Compare item ranks between two years, including items sold in only one of them."""
    sales = read_table(spark, data_dir, "store_sales")
    return rankings.item_rank_changes(
        sales,
        year_range_keys(year_before, year_before),
        year_range_keys(year_after, year_after),
    )


ITEM_RANK_CHANGES_SQL = sql.rank_changes_sql(
    sql.quantity_totals_sql(
        "ss_item_sk", dated="ss_sold_date_sk BETWEEN 2451180 AND 2451544"
    ),
    sql.quantity_totals_sql(
        "ss_item_sk", dated="ss_sold_date_sk BETWEEN 2451545 AND 2451910"
    ),
    "ss_item_sk",
    "quantity",
)


def item_share_classes(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Classify items by cumulative share of units sold (ABC analysis), with cutoffs at 80% and 95%."""
    return rankings.item_share_classes(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


ITEM_SHARE_CLASSES_SQL = f"""
SELECT place, ss_item_sk, quantity, running::BIGINT AS running_quantity,
       CASE WHEN (running - quantity) * 100 < everything * 80 THEN 'A'
            WHEN (running - quantity) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS share_class
FROM (SELECT *, sum(quantity) OVER (ORDER BY place) AS running, sum(quantity) OVER () AS everything
      FROM (SELECT {sql.place("quantity", "ss_item_sk")} AS place, *
            FROM {sql.quantity_totals_sql("ss_item_sk")} WHERE quantity > 0))
"""
