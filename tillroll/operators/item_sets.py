"""Exact frequent itemset mining, level by level over projected baskets.

MLlib's FP-growth sends all baskets containing an item to one task and builds a tree as deep as the longest
basket, so a basket with a few hundred frequent items crashes the executor. Here baskets stay in their
partitions. Each is projected onto the frequent itemsets it contains, as a prefix (`start`) and a suffix (`rest`)
of items that could extend it. Candidates are therefore generated and pruned within tasks, exist only if they
occur in some basket, and only their counts are shuffled.
"""

import math
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import filter_not_null
from tillroll.sources.tables import loop_tables
from tillroll.workspace import materialize


def find_frequent_itemsets(
    df: DataFrame,
    basket_col: str,
    item_col: str,
    min_baskets: int,
    min_support: Fraction,
) -> DataFrame:
    """Find all sets of integer items that occur in at least `min_baskets` baskets and `min_support` of all baskets.

    Returns `items` in ascending order, their support count (`baskets`) and the total basket count (`all_baskets`).
    """
    basket_items = filter_not_null(df, basket_col, item_col).select(
        basket_col, F.col(item_col).cast("bigint")
    )
    total_baskets = basket_items.select(basket_col).distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets), 1)

    projected = materialize(
        _build_initial_projection(basket_items, basket_col, item_col, min_count)
    )
    levels = []
    with loop_tables(df.sparkSession) as save:
        while True:
            candidates = projected.select(
                "start", F.explode("rest").alias("last"), "baskets"
            )
            counts = candidates.groupBy("start", "last").agg(
                F.sum("baskets").alias("baskets")
            )
            levels.append(save(counts.filter(F.col("baskets") >= min_count)))
            if levels[-1].isEmpty():
                break
            projected = _extend_prefixes(
                projected
                if len(levels) == 1
                else _prune_infrequent_items(projected, levels[-1])
            )
        itemsets = reduce(DataFrame.union, levels).select(
            F.array_append("start", F.col("last")).alias("items"), "baskets"
        )
        return materialize(itemsets).withColumn(
            "all_baskets", F.lit(total_baskets).cast("bigint")
        )


def _build_initial_projection(
    basket_items: DataFrame, basket_col: str, item_col: str, min_count: int
) -> DataFrame:
    """Project baskets onto the empty prefix, dropping items with under `min_count` rows and merging identical baskets.

    The number of remaining items is at most the average rows per basket divided by the minimum support.
    """
    candidate_items = (
        basket_items.groupBy(item_col)
        .count()
        .filter(F.col("count") >= min_count)
        .select(item_col)
    )
    return (
        lookup_join(basket_items, candidate_items, [item_col], "semi")
        .groupBy(basket_col)
        .agg(F.sort_array(F.collect_set(item_col)).alias("rest"))
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
        .withColumn("start", F.array().cast("array<bigint>"))
    )


def _prune_infrequent_items(projected: DataFrame, level: DataFrame) -> DataFrame:
    """Keep only the suffix items that form a frequent itemset with their prefix in `level`."""
    extensions = (
        level.groupBy("start")
        .agg(F.collect_list("last").alias("endings"))
        .filter(F.size("endings") > 1)
    )
    suffix = F.sort_array(F.array_intersect("endings", "rest")).alias("rest")
    return lookup_join(
        projected.filter(F.size("rest") > 1), extensions, ["start"]
    ).select("start", suffix, "baskets")


def _extend_prefixes(projected: DataFrame) -> DataFrame:
    """Emit one row per suffix item, appending it to the prefix and keeping the items after it as the new suffix."""
    return projected.select("*", F.posexplode("rest").alias("index", "last")).select(
        F.array_append("start", F.col("last")).alias("start"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )
