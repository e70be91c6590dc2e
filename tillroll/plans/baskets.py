"""Market basket analysis. A basket is the set of distinct items on one ticket."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.item_sets import find_frequent_itemsets
from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import filter_date_range
from tillroll.schemas import DAY, ITEM, TICKET
from tillroll.workspace import materialize

MIN_BASKETS = 5
MIN_SHARE = Fraction(1, 1000)
MIN_CONFIDENCE = Fraction(1, 2)


def frequent_item_sets(
    sales: DataFrame,
    start: int,
    end: int,
    min_baskets: int = MIN_BASKETS,
    min_support: Fraction = MIN_SHARE,
) -> DataFrame:
    """Return itemsets of any size that occur in at least `min_baskets` baskets and `min_support` of all baskets."""
    itemsets = find_frequent_itemsets(
        filter_date_range(sales, DAY, start, end),
        TICKET,
        ITEM,
        min_baskets,
        min_support,
    )
    return itemsets.select(
        _format_itemset("items").alias("item_keys"),
        F.size("items").alias("set_size"),
        "baskets",
    )


def association_rules(
    sales: DataFrame, start: int, end: int, min_confidence: Fraction = MIN_CONFIDENCE
) -> DataFrame:
    """Derive rules from frequent itemsets, each with an antecedent (`if_items`) and one consequent (`then_item`).

    `confidence` is the fraction of baskets containing the antecedent that also contain the consequent, and
    `lift` is the confidence divided by the consequent's support.
    """
    itemsets = materialize(
        find_frequent_itemsets(
            filter_date_range(sales, DAY, start, end),
            TICKET,
            ITEM,
            MIN_BASKETS,
            MIN_SHARE,
        )
    )
    rules = itemsets.withColumn("then_item", F.explode("items"))
    rules = rules.withColumn("if_items", F.array_remove("items", F.col("then_item")))
    antecedent_counts = itemsets.select("items", "baskets").toDF("if_items", "given")
    consequent_counts = (
        itemsets.filter(F.size("items") == 1)
        .select(F.get("items", 0), "baskets")
        .toDF("then_item", "alone")
    )

    confidence = F.col("baskets") / F.col("given")
    return (
        lookup_join(
            lookup_join(rules, antecedent_counts, ["if_items"]),
            consequent_counts,
            ["then_item"],
        )
        .filter(
            F.col("baskets") * min_confidence.denominator
            >= F.col("given") * min_confidence.numerator
        )
        .select(
            _format_itemset("if_items").alias("if_items"),
            "then_item",
            "baskets",
            confidence.alias("confidence"),
            (confidence * F.col("all_baskets") / F.col("alone")).alias("lift"),
        )
    )


def _format_itemset(items_col: str) -> Column:
    return F.array_join(F.col(items_col).cast("array<string>"), ",")
