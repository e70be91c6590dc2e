"""Store profit queries: joins with the store dimension and daily profit analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import store_days, stores
from tillroll.queries import sql_parts as sql
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.sources.tables import write_table
from tillroll.sources.warehouse import read_sales_for_range, read_table
from tillroll.workspace import new_scratch_path

_STORE_TOTALS = sql.with_employees_sql(sql.profit_totals_sql("ss_store_sk"))
_STORE_DAYS = sql.profit_totals_sql("ss_store_sk, ss_sold_date_sk")


def employees_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total head count for each store key."""
    return stores.employees_by_store(read_table(spark, data_dir, "store"))


EMPLOYEES_BY_STORE_SQL = (
    f"SELECT s_store_sk, heads AS employees FROM {sql.head_counts_sql()}"
)


def store_profit_with_employees(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END,
) -> DataFrame:
    """Return profit and head count for the first `k` stores with nonzero profit, ordered by store key."""
    return stores.store_profit_with_employees(
        *_read_sales_and_store(spark, data_dir, start, end), k, start, end
    )


STORE_PROFIT_WITH_EMPLOYEES_SQL = f"""
SELECT row_number() OVER (ORDER BY ss_store_sk) AS place, ss_store_sk, net_profit, employees
FROM {_STORE_TOTALS} WHERE net_profit <> 0 QUALIFY place <= {DEFAULT_K}
"""


def store_profit_employees_outer(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Full outer join store profits to head counts, including stores that the store report filters out."""
    return stores.store_profit_employees_outer(
        *_read_sales_and_store(spark, data_dir, start, end), start, end
    )


STORE_PROFIT_EMPLOYEES_OUTER_SQL = f"""
SELECT coalesce(ss_store_sk, s_store_sk) AS store_sk, coalesce(net_profit, 0) AS net_profit,
       coalesce(heads, 0) AS employees, ss_store_sk IS NOT NULL AS has_sales,
       s_store_sk IS NOT NULL AS has_head_count
FROM {sql.profit_totals_sql("ss_store_sk")} FULL JOIN {sql.head_counts_sql()} ON ss_store_sk = s_store_sk
"""


def store_profit_per_employee(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Rank stores with at least one employee and nonzero profit by profit per employee."""
    return stores.store_profit_per_employee(
        *_read_sales_and_store(spark, data_dir, start, end), start, end
    )


STORE_PROFIT_PER_EMPLOYEE_SQL = f"""
SELECT {sql.place("cents", "ss_store_sk")} AS place, ss_store_sk, net_profit, employees,
       (cents::DECIMAL(28,0) * 0.01)::DECIMAL(28,2) AS profit_per_employee
FROM (SELECT *, above // below - (above % below < 0)::INTEGER AS cents
      FROM (SELECT *, (net_profit * 200)::HUGEINT + employees AS above, 2 * employees AS below
            FROM {_STORE_TOTALS} WHERE net_profit <> 0 AND employees > 0))
"""


def profit_rollup_by_state(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Return profit and head count per store, with state subtotals and a grand total."""
    return stores.profit_rollup_by_state(
        *_read_sales_and_store(spark, data_dir, start, end), start, end
    )


PROFIT_ROLLUP_BY_STATE_SQL = f"""
SELECT CASE grouping(s_state, ss_store_sk) WHEN 0 THEN 'store' WHEN 1 THEN 'state' ELSE 'chain' END AS grain,
       s_state, ss_store_sk, count(*) AS stores, sum(net_profit)::DECIMAL(28,2) AS net_profit,
       sum(employees)::BIGINT AS employees
FROM {_STORE_TOTALS}
LEFT JOIN (SELECT s_store_sk, min(s_state) AS s_state FROM store GROUP BY ALL) ON ss_store_sk = s_store_sk
GROUP BY ROLLUP (s_state, ss_store_sk) HAVING count(*) > 0
"""


def profit_by_physical_store(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Rank physical stores by profit, combining all surrogate keys that share a business key (`s_store_id`)."""
    return stores.profit_by_physical_store(
        *_read_sales_and_store(spark, data_dir, start, end), start, end
    )


PROFIT_BY_PHYSICAL_STORE_SQL = f"""
SELECT {sql.place("net_profit", "s_store_id")} AS place, *
FROM (SELECT s_store_id, count(*) AS store_keys, sum(net_profit)::DECIMAL(28,2) AS net_profit
      FROM {sql.profit_totals_sql("ss_store_sk")}
      JOIN (SELECT s_store_sk, min(s_store_id) AS s_store_id FROM store GROUP BY ALL) ON ss_store_sk = s_store_sk
      WHERE s_store_id IS NOT NULL GROUP BY ALL)
"""


def store_running_profit(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write each store's daily, running and four-week trailing profit as a table."""
    running_profit = store_days.store_running_profit(
        read_table(spark, data_dir, "store_sales")
    )
    return write_table(
        running_profit, output or new_scratch_path(spark, "running_profit")
    )


STORE_RUNNING_PROFIT_SQL = f"""
SELECT ss_store_sk, ss_sold_date_sk, net_profit AS day_profit,
       (sum(net_profit) OVER by_day)::DECIMAL(28,2) AS running_profit,
       (sum(net_profit) OVER (by_day RANGE 27 PRECEDING))::DECIMAL(28,2) AS trailing_profit
FROM {sql.profit_totals_sql("ss_store_sk, ss_sold_date_sk", dated="true")}
WINDOW by_day AS (PARTITION BY ss_store_sk ORDER BY ss_sold_date_sk::HUGEINT)
"""


def unusual_store_days(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Find outliers in each store's daily profit by median absolute deviation, e.g. days with a mistyped price."""
    return store_days.unusual_store_days(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


UNUSUAL_STORE_DAYS_SQL = f"""
SELECT ss_store_sk, ss_sold_date_sk, net_profit AS day_profit, median_profit,
       (quantile_disc(abs(net_profit - median_profit), 0.5) OVER by_store)::DECIMAL(28,2) AS spread
FROM (SELECT *, quantile_disc(net_profit, 0.5) OVER (PARTITION BY ss_store_sk) AS median_profit FROM {_STORE_DAYS})
WINDOW by_store AS (PARTITION BY ss_store_sk)
QUALIFY count(*) OVER by_store >= 10 AND spread > 0 AND abs(net_profit - median_profit) > 6 * spread
"""


def store_profit_adjusted_for_days(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Return each store's typical daily profit, adjusted for chain-wide day effects using median polish."""
    return store_days.store_profit_adjusted_for_days(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


STORE_PROFIT_ADJUSTED_FOR_DAYS_SQL = f"""
WITH RECURSIVE cells AS {_STORE_DAYS},
levels AS (
    SELECT 1 AS sweep, ss_store_sk, quantile_disc(net_profit, 0.5) AS level FROM cells GROUP BY ss_store_sk
    UNION ALL
    SELECT sweep + 1, ss_store_sk, quantile_disc(net_profit - effect, 0.5)
    FROM cells JOIN (SELECT sweep, ss_sold_date_sk, quantile_disc(net_profit - level, 0.5) AS effect
                     FROM cells JOIN levels USING (ss_store_sk) WHERE sweep < 10
                     GROUP BY sweep, ss_sold_date_sk) USING (ss_sold_date_sk)
    GROUP BY sweep, ss_store_sk)
SELECT ss_store_sk, count(*) AS trading_days, quantile_disc(net_profit, 0.5) AS median_profit,
       any_value(level) AS adjusted_profit
FROM cells JOIN levels USING (ss_store_sk) WHERE sweep = 10 GROUP BY ss_store_sk
"""


def _read_sales_and_store(
    spark: SparkSession, data_dir: str, start: int, end: int
) -> tuple[DataFrame, DataFrame]:
    return read_sales_for_range(spark, data_dir, start, end), read_table(
        spark, data_dir, "store"
    )
