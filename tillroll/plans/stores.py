"""Store profit joined to the store dimension.

Both sides are aggregated to one row per store key before the join, so duplicate dimension rows
cannot double-count profit and a store with most of the sales does not skew the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import divide_and_round
from tillroll.measures import STORE_PROFIT
from tillroll.operators.ranking import ranking_order, first_k_by_key, with_rank
from tillroll.operators.totals import (
    drop_zero_totals,
    join_totals,
    filter_not_null,
    sum_by,
)
from tillroll.plans.totals import compute_range_totals
from tillroll.schemas import HEAD_COUNT, STORE_DIM_KEY, STORE, TOTAL_TYPE


def employees_by_store(store: DataFrame) -> DataFrame:
    """Return one head count per store key, summing rows that share a key."""
    return sum_by(store, STORE_DIM_KEY, HEAD_COUNT, "employees")


def with_employees(profits: DataFrame, store: DataFrame) -> DataFrame:
    """Join each store's head count to its profit total, defaulting to 0 if it is null or the store is unmatched."""
    head_counts = employees_by_store(store).withColumnRenamed(STORE_DIM_KEY, STORE)
    return profits.join(head_counts, STORE, "left").withColumn(
        "employees", F.coalesce("employees", F.lit(0))
    )


def build_store_report(
    profits: DataFrame, store: DataFrame, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the profit and head count of the `k` lowest store keys with non-zero profit."""
    return first_k_by_key(
        with_employees(drop_zero_totals(profits, "net_profit"), store), STORE, k, groups
    )


def store_profit_with_employees(
    sales: DataFrame, store: DataFrame, k: int, start: int, end: int
) -> DataFrame:
    """Build the store report for a date range."""
    return build_store_report(
        compute_range_totals(sales, STORE_PROFIT, start, end), store, k
    )


def store_profit_employees_outer(
    sales: DataFrame, store: DataFrame, start: int, end: int
) -> DataFrame:
    """Full outer join store profits and head counts, with flags for which of the two each store has."""
    profits = compute_range_totals(sales, STORE_PROFIT, start, end).withColumnRenamed(
        STORE, "store_sk"
    )
    head_counts = employees_by_store(store).withColumnRenamed(STORE_DIM_KEY, "store_sk")
    joined = join_totals(
        profits.withColumn("has_sales", F.lit(1)),
        head_counts.withColumn("has_head_count", F.lit(1)),
        "store_sk",
    )
    flags = (F.col(name).cast("boolean") for name in ("has_sales", "has_head_count"))
    return joined.select("store_sk", "net_profit", "employees", *flags)


def staffed_store_profits(
    sales: DataFrame, store: DataFrame, start: int, end: int
) -> DataFrame:
    """Return the profit and head count of stores with employees and non-zero profit."""
    profits = drop_zero_totals(
        compute_range_totals(sales, STORE_PROFIT, start, end), "net_profit"
    )
    return with_employees(profits, store).filter(F.col("employees") > 0)


def store_profit_per_employee(
    sales: DataFrame, store: DataFrame, start: int, end: int
) -> DataFrame:
    """Rank staffed stores with non-zero profit by profit per employee, rounded to cents."""
    stores = staffed_store_profits(sales, store, start, end).withColumn(
        "profit_per_employee", divide_and_round(F.col("net_profit"), F.col("employees"))
    )
    return with_rank(stores, ranking_order(STORE, "profit_per_employee"))


def profit_rollup_by_state(
    sales: DataFrame, store: DataFrame, start: int, end: int
) -> DataFrame:
    """Roll up profit and head count by store, by state and for the whole chain.

    A key listed in several states gets the first alphabetically; stores with no state are grouped under null.
    """
    store_attributes = store.groupBy(F.col(STORE_DIM_KEY).alias(STORE)).agg(
        F.min("s_state").alias("s_state"), F.sum(HEAD_COUNT).alias("employees")
    )
    grain = (
        F.when(F.grouping("s_state") == 1, "chain")
        .when(F.grouping(STORE) == 1, "state")
        .otherwise("store")
    )
    return (
        compute_range_totals(sales, STORE_PROFIT, start, end)
        .join(store_attributes, STORE, "left")
        .rollup("s_state", STORE)
        .agg(
            grain.alias("grain"),
            F.count("*").alias("stores"),
            F.sum("net_profit").cast(TOTAL_TYPE).alias("net_profit"),
            F.coalesce(F.sum("employees"), F.lit(0)).alias("employees"),
        )
        .select("grain", "s_state", STORE, "stores", "net_profit", "employees")
    )


def profit_by_physical_store(
    sales: DataFrame, store: DataFrame, start: int, end: int
) -> DataFrame:
    """Rank each `s_store_id` by profit across its surrogate keys. A key with several ids maps to the lowest."""
    store_ids = (
        filter_not_null(store, STORE_DIM_KEY, "s_store_id")
        .groupBy(F.col(STORE_DIM_KEY).alias(STORE))
        .agg(F.min("s_store_id").alias("s_store_id"))
    )
    totals = (
        compute_range_totals(sales, STORE_PROFIT, start, end)
        .join(store_ids, STORE)
        .groupBy("s_store_id")
        .agg(
            F.count("*").alias("store_keys"),
            F.sum("net_profit").cast(TOTAL_TYPE).alias("net_profit"),
        )
    )
    return with_rank(totals, ranking_order("s_store_id", "net_profit"))


def upsert_head_counts(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert head counts from a newer export without deleting any keys, recording the action in `outcome`."""
    old = F.col("old_employees")
    new = F.col("employees")
    outcome = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        existing.withColumnRenamed("employees", "old_employees")
        .join(updates, STORE_DIM_KEY, "full")
        .select(
            STORE_DIM_KEY,
            old,
            F.coalesce(new, old).alias("employees"),
            outcome.alias("outcome"),
        )
    )
