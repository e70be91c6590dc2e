"""Ranking operators, from small top-K queries to a full ranking of every row.

The rank column, `place`, starts at 1 and has no gaps. The ordering must be unique within each group so that
ranks do not depend on how the rows are partitioned.

Without groups, Spark warns about a single-partition window. That partition only receives a small top-K result,
or one row per range partition.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.workspace import materialize

RANK = "place"

# Up to these limits each task keeps only its local top K rows, which are cheap to merge.
# Above them, rows are ranked by range partition. The second is Spark's default window group limit threshold.
SHORT_LIST = 10_000
SHORT_LIST_PER_GROUP = 1_000

_RANKS_PER_WRITE_GROUP = 100_000


def ranking_order(key: str, total_col: str) -> list[Column]:
    """Return the standard ranking order: total descending, with ties broken by key as a string (10 before 2)."""
    return [F.col(total_col).desc(), F.col(key).cast("string").asc()]


def top_k(
    df: DataFrame, key: str, total_col: str, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` rows with the highest totals, truncating at `k` even within a tie."""
    return top_k_by_order(df, ranking_order(key, total_col), k, groups)


def first_k_by_key(
    df: DataFrame, key: str, k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the `k` rows with the numerically lowest keys."""
    return top_k_by_order(df, [F.col(key).asc()], k, groups)


def top_k_by_order(
    df: DataFrame, order: Sequence[Column], k: int, groups: Sequence[str] = ()
) -> DataFrame:
    """Return the first `k` rows in `order`, per group or globally. The result is empty if `k` is less than 1."""
    if not can_push_down_limit(k, bool(groups)):
        return with_rank(df, order, groups).filter(F.col(RANK) <= k)
    candidates = df if groups else df.orderBy(*order).limit(max(k, 0))
    ranked = candidates.withColumn(
        RANK, F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    )
    return _move_rank_first(ranked.filter(F.col(RANK) <= k), groups, df.columns)


def can_push_down_limit(k: int, in_groups: bool) -> bool:
    """Return whether `top_k_by_order` can apply the limit `k` within each task, before the shuffle."""
    return k <= (SHORT_LIST_PER_GROUP if in_groups else SHORT_LIST)


def with_rank(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str] = (),
    few_groups: bool = False,
) -> DataFrame:
    """Add each row's rank in `order`, per group or globally.

    A window would send an entire group to one task. Instead, rows are range-partitioned and sorted, and the
    rank is the position within the partition plus the row count of the preceding partitions. Set `few_groups`
    when the number of groups is bounded, so that these offsets can be broadcast without a size check.
    """
    return _move_rank_first(
        _rank_range_partitions(df, order, groups, {}, few_groups or not groups),
        groups,
        df.columns,
    )


def with_running_total(
    df: DataFrame, order: Sequence[Column], measure: str
) -> DataFrame:
    """Add each row's rank, the inclusive `running_total` of `measure`, and the `grand_total`."""
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(RANK)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return _rank_range_partitions(
        df, order, groups=(), sums={"_amount": F.sum(measure)}, few_groups=True
    ).select(
        RANK,
        *df.columns,
        (F.col("_amount_ahead") + F.sum(measure).over(running_window)).alias(
            "running_total"
        ),
        F.col("_amount_overall").alias("grand_total"),
    )


def sort_by_rank(df: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Sort ranked rows for writing. Small groups are distributed across tasks intact, and large groups are split."""
    if not groups:
        return df.orderBy(RANK)
    rank_bucket = F.floor(F.col(RANK) / _RANKS_PER_WRITE_GROUP)
    return df.repartitionByRange(
        get_shuffle_partitions(df), *groups, rank_bucket
    ).sortWithinPartitions(*groups, RANK)


def _rank_range_partitions(
    df: DataFrame,
    order: Sequence[Column],
    groups: Sequence[str],
    sums: Mapping[str, Column],
    few_groups: bool,
) -> DataFrame:
    """Add each row's range partition (`_slice`) and rank, plus each of `sums` over preceding and all partitions."""
    # Range boundaries are sampled, so materialize to ensure counting and numbering see the same partitioning.
    partitioned = materialize(
        df.repartitionByRange(*groups, *order)
        .sortWithinPartitions(*groups, *order)
        .withColumn(
            "_slice", F.struct(F.spark_partition_id().alias("_number"), *groups)
        )
        .withColumn("_position", F.monotonically_increasing_id())
    )
    sums = {"_rows": F.count("*"), **sums}
    partition_stats = partitioned.groupBy("_slice").agg(
        F.min("_position").alias("_first_position"),
        *(agg_expr.alias(name) for name, agg_expr in sums.items()),
    )

    group_window = Window.partitionBy(*(f"_slice.{name}" for name in groups)).orderBy(
        "_slice._number"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = partition_stats.select(
        "_slice",
        "_first_position",
        *(
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"{name}_ahead"
            )
            for name in sums
        ),
        *(F.sum(name).over(full_window).alias(f"{name}_overall") for name in sums),
    )
    # The number of offset rows is at most the number of groups plus the number of partitions.
    joined = (
        partitioned.join(F.broadcast(offsets), "_slice")
        if few_groups
        else lookup_join(partitioned, offsets, ["_slice"])
    )
    return joined.withColumn(
        RANK, F.col("_rows_ahead") + F.col("_position") - F.col("_first_position") + 1
    )


def _move_rank_first(
    df: DataFrame, groups: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    other_cols = [name for name in columns if name not in groups]
    return df.select(*groups, F.col(RANK).cast("bigint"), *other_cols)
