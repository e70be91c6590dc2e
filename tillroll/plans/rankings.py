"""Rankings of stores, items and days. Ties are broken by the key as a string, so 10 sorts before 2."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label, month_number
from tillroll.measures import DAY_PROFIT, ITEM_QUANTITY, STORE_PROFIT, Measure
from tillroll.operators.ranking import (
    RANK,
    ranking_order,
    top_k_by_order,
    top_k,
    with_rank,
    with_running_total,
)
from tillroll.operators.totals import filter_date_range, sum_by
from tillroll.plans.changes import apply_changes
from tillroll.plans.totals import compute_range_totals
from tillroll.schemas import DAY, ITEM, PROFIT, QUANTITY, STORE

# An item gets the first class whose threshold exceeds the cumulative percentage of units of the items ranked above it.
_ABC_CLASS_THRESHOLDS = {"A": 80, "B": 95, "C": 100}


def top_k_in_range(
    sales: DataFrame, measure: Measure, k: int, start: int, end: int
) -> DataFrame:
    """Return the `k` keys with the highest totals in a date range; zero and negative totals qualify."""
    return top_k(
        compute_range_totals(sales, measure, start, end), measure.key, measure.total, k
    )


def top_stores_by_profit(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the `k` most profitable stores."""
    return top_k_in_range(sales, STORE_PROFIT, k, start, end)


def top_items_by_quantity(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the `k` items with the most units sold, net of returns."""
    return top_k_in_range(sales, ITEM_QUANTITY, k, start, end)


def top_days_by_profit(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the `k` most profitable days, including sales with a null store."""
    return top_k_in_range(sales, DAY_PROFIT, k, start, end)


def full_ranking(sales: DataFrame, measure: Measure, start: int, end: int) -> DataFrame:
    """Rank every key by its total, with no row limit."""
    return with_rank(
        compute_range_totals(sales, measure, start, end),
        ranking_order(measure.key, measure.total),
    )


def top_items_per_store(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the top `k` items by quantity for each store."""
    totals = sum_by(
        filter_date_range(sales, DAY, start, end), [STORE, ITEM], QUANTITY, "quantity"
    )
    return top_k(totals, ITEM, "quantity", k, groups=[STORE])


def top_stores_per_month(sales: DataFrame, k: int, start: int, end: int) -> DataFrame:
    """Return the top `k` stores by profit for each calendar month in a date range."""
    sales_with_month = filter_date_range(sales, DAY, start, end).withColumn(
        "sold_month", month_number(F.col(DAY))
    )
    totals = sum_by(sales_with_month, ["sold_month", STORE], PROFIT, "net_profit")
    rankings = top_k(totals, STORE, "net_profit", k, groups=["sold_month"])
    return rankings.withColumn("sold_month", month_label(F.col("sold_month")))


def worst_store_item_losses(
    sales: DataFrame, k: int, start: int, end: int
) -> DataFrame:
    """Return the `k` store-item pairs with the largest net loss."""
    totals = sum_by(
        filter_date_range(sales, DAY, start, end),
        [STORE, ITEM],
        PROFIT,
        "net_profit",
        "sale_rows",
    )
    order = [
        F.col("net_profit"),
        F.col(STORE).cast("string"),
        F.col(ITEM).cast("string"),
    ]
    return top_k_by_order(totals.filter(F.col("net_profit") < 0), order, k)


def item_rank_changes(
    sales: DataFrame, before: tuple[int, int], after: tuple[int, int]
) -> DataFrame:
    """Return each item's quantity and rank in two possibly overlapping date ranges, and its change in rank."""
    period_filters = {
        "before": F.col(DAY).between(*before),
        "after": F.col(DAY).between(*after),
    }
    periods = F.explode(
        F.array(
            *(F.when(condition, name) for name, condition in period_filters.items())
        )
    )
    period_sales = sales.filter(
        period_filters["before"] | period_filters["after"]
    ).withColumn("period", periods)
    return _compare_period_ranks(
        sum_by(period_sales, ["period", ITEM], QUANTITY, "quantity"), ITEM_QUANTITY
    )


def rank_changes_from_corrections(
    sales: DataFrame, changes: DataFrame, measure: Measure, start: int, end: int
) -> DataFrame:
    """Return each key's total and rank before and after applying `changes`, and its change in rank."""
    versions = {"before": sales, "after": apply_changes(sales, changes)}
    before, after = (
        compute_range_totals(df, measure, start, end).withColumn(
            "period", F.lit(period)
        )
        for period, df in versions.items()
    )
    return _compare_period_ranks(before.union(after), measure)


def item_share_classes(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Assign ABC classes to items with positive net quantity: A for the first 80% of units, B up to 95%, else C."""
    item_totals = compute_range_totals(sales, ITEM_QUANTITY, start, end).filter(
        F.col("quantity") > 0
    )
    preceding_total = (F.col("running_total") - F.col("quantity")).cast("decimal(20,0)")
    grand_total = F.col("grand_total").cast("decimal(20,0)")
    classes = (
        F.when(preceding_total * 100 < grand_total * percent, name)
        for name, percent in _ABC_CLASS_THRESHOLDS.items()
    )
    return with_running_total(
        item_totals, ranking_order(ITEM, "quantity"), "quantity"
    ).select(
        RANK,
        ITEM,
        "quantity",
        F.col("running_total").alias("running_quantity"),
        F.coalesce(*classes).alias("share_class"),
    )


def _compare_period_ranks(totals: DataFrame, measure: Measure) -> DataFrame:
    """Rank the totals within each `period` and pivot them into before and after columns."""
    ranked = with_rank(
        totals,
        ranking_order(measure.key, measure.total),
        groups=["period"],
        few_groups=True,
    )
    periods = ("before", "after")

    def period_value(column: str, period: str) -> Column:
        return F.max(F.when(F.col("period") == period, F.col(column)))

    pivoted = ranked.groupBy(measure.key).agg(
        *(
            F.zeroifnull(period_value(measure.total, period)).alias(
                f"{measure.total}_{period}"
            )
            for period in periods
        ),
        *(period_value(RANK, period).alias(f"place_{period}") for period in periods),
    )
    return pivoted.withColumn(
        "places_gained", F.col("place_before") - F.col("place_after")
    )
