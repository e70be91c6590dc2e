"""Imputation of a sale's profit without using its cost columns.

Profit is the amount paid minus the cost of goods, and an item's cost is a stable fraction of its list price.
The model estimates that ratio per item, with shrinkage toward the chain-wide mean for items with few sales.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null
from tillroll.models.damping import signed_log
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import ranking_order, with_rank
from tillroll.operators.totals import join_totals, sum_by
from tillroll.plans.totals import filter_report_sales
from tillroll.schemas import DAY, ITEM, PROFIT, QUANTITY, STORE, TICKET, TOTAL_TYPE
from tillroll.workspace import materialize

# A paid amount or cost above this multiple of the list price is a data entry error and is excluded from training.
_MAX_PLAUSIBLE_RATIO = 3.0

# Weight of the chain-wide prior in each item's means, as an equivalent number of sales.
_CHAIN_PRIOR_WEIGHT = 0.1

# Fallback values for when there are no training observations.
_DEFAULT_ESTIMATES = {"cost_share": 1.0, "paid_share": 1.0, "damped_profit": 0.0}


def estimate_missing_profit(sales: DataFrame, trained_through: int) -> DataFrame:
    """Train on sales with a known profit dated up to `trained_through`, and estimate profit for all other sales."""
    is_training = _is_training_row(trained_through)
    estimated = with_estimated_profit(
        sales.filter(~is_training), training=sales.filter(is_training)
    )
    return estimated.select(TICKET, ITEM, DAY, STORE, PROFIT, "estimated_profit")


def store_ranking_with_estimated_profit(
    sales: DataFrame, start: int, end: int
) -> DataFrame:
    """Rank all stores by `completed_profit`: their `known_profit` plus estimates for sales with a null profit."""
    report_sales = filter_report_sales(sales, start, end, STORE)
    estimated = with_estimated_profit(
        report_sales.filter(F.col(PROFIT).isNull()), sales.filter(_is_training_row(end))
    )
    imputed = estimated.withColumn("gap", F.col("estimated_profit").cast(TOTAL_TYPE))
    store_totals = join_totals(
        sum_by(report_sales, STORE, PROFIT, "known_profit"),
        sum_by(imputed, STORE, "gap", "gap", "estimated_rows"),
        STORE,
    )
    completed = store_totals.withColumn(
        "completed_profit", (F.col("known_profit") + F.col("gap")).cast(TOTAL_TYPE)
    )
    return with_rank(completed.drop("gap"), ranking_order(STORE, "completed_profit"))


def with_estimated_profit(sales: DataFrame, training: DataFrame) -> DataFrame:
    """Add a non-null `estimated_profit` column. Rows with no price data fall back to the item's typical profit."""
    item_stats = materialize(_aggregate_item_stats(training))
    global_means = item_stats.agg(
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_rows"))
            for name in _DEFAULT_ESTIMATES
        )
    ).first()
    priors = {
        name: _DEFAULT_ESTIMATES[name] if mean is None else mean
        for name, mean in zip(_DEFAULT_ESTIMATES, global_means)
    }
    model = item_stats.select(
        ITEM,
        *(
            (
                (F.col(f"{name}_sum") + _CHAIN_PRIOR_WEIGHT * mean)
                / (F.col(f"{name}_rows") + _CHAIN_PRIOR_WEIGHT)
            ).alias(name)
            for name, mean in priors.items()
        ),
    )

    paid_amount = F.coalesce("paid", F.col("listed") * F.col("paid_share"))
    list_amount = F.coalesce("listed", F.try_divide("paid", "paid_share"))
    estimate = F.coalesce(
        paid_amount - list_amount * F.col("cost_share"), F.sinh("damped_profit")
    )
    with_model = lookup_join(
        _with_list_and_paid_amounts(sales), model, [ITEM], "left"
    ).fillna(priors)
    return with_model.select(
        *sales.columns, (F.rint(estimate * 100) / 100).alias("estimated_profit")
    )


def _is_training_row(trained_through: int) -> Column:
    return all_not_null(PROFIT, DAY) & (F.col(DAY) <= trained_through)


def _aggregate_item_stats(training: DataFrame) -> DataFrame:
    """Return the per-item sum and observation count for each model parameter."""

    def ratio_to_list_price(amount: Column) -> Column:
        ratio = F.try_divide(amount, F.col("listed"))
        return F.when(ratio.between(0, _MAX_PLAUSIBLE_RATIO), ratio)

    metrics = {
        "cost_share": ratio_to_list_price(F.col("paid") - F.col(PROFIT)),
        "paid_share": ratio_to_list_price(F.col("paid")),
        "damped_profit": signed_log(F.col(PROFIT)),
    }
    observations = _with_list_and_paid_amounts(training).select(
        ITEM, *(value.alias(name) for name, value in metrics.items())
    )
    return observations.groupBy(ITEM).agg(
        *(F.sum(name).alias(f"{name}_sum") for name in metrics),
        *(F.count(name).alias(f"{name}_rows") for name in metrics),
    )


def _with_list_and_paid_amounts(sales: DataFrame) -> DataFrame:
    """Add the extended list price (`listed`) and net amount (`paid`), derived from whichever columns are non-null."""
    coupon_sql = "ifnull(ss_coupon_amt, 0)"
    fallback_exprs = {
        "listed": [
            "ss_ext_list_price",
            f"{QUANTITY} * ss_list_price",
            "ss_ext_sales_price + ss_ext_discount_amt",
        ],
        "paid": [
            "ss_net_paid",
            "ss_net_paid_inc_tax - ss_ext_tax",
            f"ss_ext_sales_price - {coupon_sql}",
            f"{QUANTITY} * ss_sales_price - {coupon_sql}",
        ],
    }
    return sales.withColumns(
        {
            name: F.coalesce(*(F.expr(f"double({expr})") for expr in exprs))
            for name, exprs in fallback_exprs.items()
        }
    )
