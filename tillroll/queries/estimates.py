"""Approximate queries using sketches and samples. They have no reference SQL, so tests check their error bounds."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans import estimates
from tillroll.queries.defaults import END, START, DEFAULT_K
from tillroll.sources.tables import write_table
from tillroll.sources.warehouse import read_sales_for_range, read_table
from tillroll.workspace import new_scratch_path


def approx_top_items(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = DEFAULT_K,
    start: int = START,
    end: int = END
) -> DataFrame:
    """Estimate the top `k` items by units sold from a bounded-size sketch, without aggregating every item."""
    return estimates.approx_top_items(
        read_sales_for_range(spark, data_dir, start, end), k, start, end
    )


def approx_customers_per_store(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Return each store's profit with approximate distinct counts of customers and tickets."""
    return estimates.approx_customers_per_store(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


def approx_profit_quantiles_per_store(
    spark: SparkSession, data_dir: str, *, start: int = START, end: int = END
) -> DataFrame:
    """Estimate each store's quantiles of profit per sale, to distinguish consistent profit from outliers."""
    return estimates.approx_profit_quantiles_per_store(
        read_sales_for_range(spark, data_dir, start, end), start, end
    )


def approx_items_sold_per_request(
    spark: SparkSession, data_dir: str, *, output: str = ""
) -> DataFrame:
    """Write one sketch per day and use them to estimate the distinct items sold in each requested date range."""
    sketches = estimates.build_daily_item_sketches(
        read_table(spark, data_dir, "store_sales")
    )
    saved_sketches = write_table(
        sketches, output or new_scratch_path(spark, "daily_summaries")
    )
    return estimates.estimate_items_sold_per_request(
        saved_sketches, read_table(spark, data_dir, "report_requests")
    )


def sampled_store_profit(
    spark: SparkSession,
    data_dir: str,
    *,
    start: int = START,
    end: int = END,
    seed: int = 0
) -> DataFrame:
    """Estimate profit per store from a deterministic 10% sample of the sales."""
    return estimates.sampled_store_profit(
        read_sales_for_range(spark, data_dir, start, end), start, end, seed=seed
    )
