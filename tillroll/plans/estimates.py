"""Approximate reports with bounded error, based on sketches and samples that stay small as sales grow."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import from_cents, to_cents
from tillroll.operators.joins import range_join
from tillroll.operators.ranking import top_k
from tillroll.operators.sketches import (
    estimate_distinct_count,
    distinct_sketch,
    estimate_heavy_hitters,
)
from tillroll.operators.totals import filter_not_null
from tillroll.plans.requests import DATE_RANGE_COLUMNS
from tillroll.plans.totals import filter_report_sales
from tillroll.schemas import (
    CUSTOMER,
    DAY,
    ITEM,
    MONEY_TYPE,
    PROFIT,
    QUANTITY,
    STORE,
    TICKET,
    TOTAL_TYPE,
)

_ITEM_SKETCH_CAPACITY = 4096

# A KLL sketch of this size has a rank error below 0.3%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 1024
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Large groups of identical rows are sampled in chunks of this size to spread the work across tasks.
_DRAWS_PER_ROW = 100_000


def approx_top_items(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the top `k` items by estimated quantity, with an error of at most 1/4096 of all units sold and returned."""
    report_sales = filter_report_sales(sales, start, end, ITEM, QUANTITY)
    estimates = estimate_heavy_hitters(
        report_sales,
        ITEM,
        QUANTITY,
        "estimated_quantity",
        _ITEM_SKETCH_CAPACITY + max(k, 0),
    )
    return top_k(estimates, ITEM, "estimated_quantity", k)


def approx_customers_per_store(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Return each store's exact profit and approximate distinct customer and ticket counts."""
    return (
        filter_report_sales(sales, start, end, STORE, PROFIT)
        .groupBy(STORE)
        .agg(
            F.sum(PROFIT).alias("net_profit"),
            estimate_distinct_count(distinct_sketch(CUSTOMER)).alias("customers"),
            estimate_distinct_count(distinct_sketch(TICKET)).alias("tickets"),
        )
    )


def approx_profit_quantiles_per_store(
    sales: DataFrame, start: int, end: int
) -> DataFrame:
    """Estimate each store's 5th, 50th and 95th percentile of profit per sale.

    The sketch stores integer cents, so every quantile is the exact profit of one of the store's sales.
    """
    sketch = F.kll_sketch_agg_bigint(to_cents(F.col(PROFIT)), _QUANTILE_SKETCH_SIZE)
    quantiles = F.kll_sketch_get_quantile_bigint(
        sketch, F.lit(list(_QUANTILES.values()))
    )
    store_quantiles = (
        filter_report_sales(sales, start, end, STORE, PROFIT)
        .groupBy(STORE)
        .agg(F.count("*").alias("sale_rows"), quantiles.alias("cents"))
    )
    quantile_cols = (
        from_cents(F.col("cents")[index]).cast(MONEY_TYPE).alias(name)
        for index, name in enumerate(_QUANTILES)
    )
    return store_quantiles.select(STORE, "sale_rows", *quantile_cols)


def build_daily_item_sketches(sales: DataFrame) -> DataFrame:
    """Build each day's total quantity and distinct-item sketch, which can be merged over any date range."""
    sales_by_day = filter_not_null(sales, DAY, ITEM, QUANTITY).groupBy(DAY)
    return sales_by_day.agg(
        F.sum(QUANTITY).alias("quantity"), distinct_sketch(ITEM).alias("items")
    )


def estimate_items_sold_per_request(
    daily_sketches: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return the exact quantity and approximate distinct item count for each request's date range."""
    joined = range_join(
        daily_sketches,
        DAY,
        requests.select(*DATE_RANGE_COLUMNS).distinct(),
        *DATE_RANGE_COLUMNS,
    )
    range_totals = joined.groupBy(*DATE_RANGE_COLUMNS).agg(
        F.sum("quantity").alias("quantity"),
        estimate_distinct_count(F.hll_union_agg("items")).alias("items_sold"),
    )
    return (
        requests.join(range_totals, list(DATE_RANGE_COLUMNS), "left")
        .select("request_id", "quantity", "items_sold")
        .fillna(0)
    )


def sampled_store_profit(
    sales: DataFrame, start: int, end: int, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate each store's profit from a Bernoulli sample that includes each row with probability 1 / `one_in`.

    Rows with the same store and profit are interchangeable for the estimate. Each is sampled by hashing the seed,
    those two values and its index in the group, so the sample is independent of file layout, partitioning and row order.
    """
    group_counts = (
        filter_report_sales(sales, start, end, STORE, PROFIT)
        .groupBy(STORE, PROFIT)
        .agg(F.count("*").alias("rows"))
    )
    chunk_start = F.explode(F.sequence(F.lit(1), "rows", F.lit(_DRAWS_PER_ROW)))
    chunks = group_counts.withColumn("first", chunk_start).repartition(
        STORE, PROFIT, "first"
    )
    row_indices = F.sequence(
        "first", F.least(F.col("first") + (_DRAWS_PER_ROW - 1), "rows")
    )
    sampled_indices = F.filter(
        row_indices,
        lambda index: F.xxhash64(F.lit(seed), STORE, PROFIT, index) % one_in == 0,
    )
    return (
        chunks.withColumn("drawn", F.size(sampled_indices))
        .groupBy(STORE)
        .agg(
            F.sum("drawn").alias("sampled_rows"),
            (F.sum(F.col(PROFIT) * F.col("drawn")).cast(TOTAL_TYPE) * one_in)
            .cast(TOTAL_TYPE)
            .alias("estimated_profit"),
        )
    )
