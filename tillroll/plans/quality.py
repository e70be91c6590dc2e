"""Data quality of the loaded sales: rows excluded from reports, duplicate rows, and nulls that can be filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null, any_of, matching_condition_names
from tillroll.measures import MEASURES, Measure
from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import filter_not_null
from tillroll.schemas import (
    DAY,
    ITEM,
    MONEY_TYPE,
    PROFIT,
    QUANTITY,
    SALE_KEY,
    STORE,
    TICKET,
    TOTAL_TYPE,
)

# All rows of a ticket share the same date and store.
_TICKET_FIELDS = (DAY, STORE)


def report_input_accounting(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Return the row count and amount that each ranking includes, and those it excludes by reason."""
    null_flags = [
        F.col(name).isNull().alias(f"no_{name}")
        for name in (DAY, STORE, ITEM, QUANTITY, PROFIT)
    ]
    in_range = F.col(DAY).between(start, end).eqNullSafe(True).alias("in_range")
    null_patterns = sales.groupBy(in_range, *null_flags).agg(
        F.count("*").alias("sale_rows"),
        *(F.sum(name).cast(TOTAL_TYPE).alias(name) for name in (PROFIT, QUANTITY)),
    )
    return (
        null_patterns.select(
            "sale_rows", F.inline(F.array(*map(_classify_null_pattern, MEASURES)))
        )
        .groupBy("report", "outcome")
        .agg(
            F.sum("sale_rows").alias("sale_rows"),
            F.sum("amount").cast(TOTAL_TYPE).alias("amount"),
        )
    )


def find_duplicate_sales(sales: DataFrame) -> DataFrame:
    """Return duplicated sale keys with their distinct row count and the quantity and profit added by exact duplicates.

    Duplicate keys are found from the two key columns alone, and only the few matching rows are compared. Rows are
    compared by their SHA-256 hash, so the remaining columns are never shuffled.
    """
    duplicate_keys = (
        filter_not_null(sales, *SALE_KEY)
        .groupBy(*SALE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    row_hash = F.unhex(F.sha2(F.to_json(F.struct("*")), 256)).alias("digest")
    duplicate_rows = lookup_join(
        sales.select(*SALE_KEY, QUANTITY, PROFIT, row_hash),
        duplicate_keys,
        SALE_KEY,
        "semi",
    )
    variants = duplicate_rows.groupBy(*duplicate_rows.columns).agg(
        F.count("*").alias("copies")
    )

    def sum_surplus(column: str) -> Column:
        return F.coalesce(
            F.sum(F.when(F.col("copies") > 1, F.col(column) * (F.col("copies") - 1))),
            F.lit(0),
        )

    return variants.groupBy(*SALE_KEY).agg(
        F.sum("copies").alias("sale_rows"),
        F.count("*").alias("variants"),
        sum_surplus(QUANTITY).alias("surplus_quantity"),
        sum_surplus(PROFIT).cast(TOTAL_TYPE).alias("surplus_profit"),
    )


def repair_sales(sales: DataFrame) -> DataFrame:
    """Fill nulls in the sales where possible and list the filled fields in `filled_fields` (null if there are none).

    A missing date or store is taken from the ticket's other rows if they agree on one value. A missing profit is
    net paid minus wholesale cost. Only rows with a null date or store go through the join.
    """
    needs_lookup = F.col(TICKET).isNotNull() & ~all_not_null(*_TICKET_FIELDS)
    joined = lookup_join(
        sales.filter(needs_lookup), _find_ticket_fill_values(sales), [TICKET], "left"
    )
    all_sales = sales.filter(~needs_lookup).unionByName(
        joined, allowMissingColumns=True
    )

    fill_rules = {
        "date": (DAY, F.col(f"ticket_{DAY}")),
        "store": (STORE, F.col(f"ticket_{STORE}")),
        "profit": (
            PROFIT,
            (F.col("ss_net_paid") - F.col("ss_ext_wholesale_cost")).try_cast(
                MONEY_TYPE
            ),
        ),
    }
    filled_flags = {
        label: F.col(name).isNull() & value.isNotNull()
        for label, (name, value) in fill_rules.items()
    }
    repaired_cols = {
        name: F.coalesce(name, value) for name, value in fill_rules.values()
    }
    return all_sales.withColumns(
        {**repaired_cols, "filled_fields": matching_condition_names(filled_flags)}
    ).select(*sales.columns, "filled_fields")


def _classify_null_pattern(measure: Measure) -> Column:
    """Classify a null pattern as counted by the measure's ranking or excluded for a specific reason."""
    outcome = (
        F.when(F.col(f"no_{DAY}"), "no_date")
        .when(~F.col("in_range"), "out_of_range")
        .when(F.col(f"no_{measure.value}"), "no_measure")
        .when(F.col(f"no_{measure.key}"), "no_key")
        .otherwise("counted")
    )
    amount = F.col(measure.value).alias("amount")
    return F.struct(
        F.lit(measure.report).alias("report"), outcome.alias("outcome"), amount
    )


def _find_ticket_fill_values(sales: DataFrame) -> DataFrame:
    """Return the tickets that have a null date or store and exactly one distinct value to fill it with."""
    fill_values = {
        f"ticket_{name}": F.when(
            (F.count(name) < F.count("*")) & (F.min(name) == F.max(name)), F.min(name)
        )
        for name in _TICKET_FIELDS
    }
    tickets = (
        filter_not_null(sales, TICKET)
        .groupBy(TICKET)
        .agg(*(value.alias(name) for name, value in fill_values.items()))
    )
    return tickets.filter(any_of(F.col(name).isNotNull() for name in fill_values))
