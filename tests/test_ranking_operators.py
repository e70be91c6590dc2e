import random
from itertools import accumulate
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tillroll.operators.medians import with_lower_median
from tillroll.operators.ranking import (
    ranking_order,
    first_k_by_key,
    top_k,
    with_rank,
    with_running_total,
)

RNG = random.Random(1)
GROUPS = [None, 1, 2, 3]
ROWS = [
    (RNG.choice([*GROUPS, 3, 3]), key, RNG.choice([-5, 0, 1, 1, 1, 9]))
    for key in range(-20, 700)
]


def sort_by_rank(rows):
    return sorted(rows, key=lambda row: (-row[2], str(row[1])))


@pytest.fixture
def totals(spark):
    return make_df(spark, "shop int, key bigint, total bigint", ROWS).repartition(5)


@pytest.mark.parametrize("k", [-3, 0, 1, 17, 2**31 - 1])
def test_top_k_truncates_ties_at_k(totals, either_size, k):
    expected = [
        (rank, *row)
        for rank, row in enumerate(sort_by_rank(ROWS), start=1)
        if rank <= k
    ]
    assert collect_sorted_rows(top_k(totals, "key", "total", k)) == expected


def test_top_k_returns_rows_in_rank_order_for_small_k(totals):
    assert [row.place for row in top_k(totals, "key", "total", 50).collect()] == list(
        range(1, 51)
    )


def test_first_k_sorts_keys_numerically(totals, either_size):
    assert [
        row[2]
        for row in collect_sorted_rows(
            first_k_by_key(totals.filter("key > 0"), "key", 11)
        )
    ] == list(range(1, 12))


@pytest.mark.parametrize("k", [0, 3, 5000])
def test_top_k_ranks_each_group_independently(totals, either_size, k):
    expected = {
        (shop, rank, key, total)
        for shop in GROUPS
        for rank, (_, key, total) in enumerate(
            sort_by_rank(row for row in ROWS if row[0] == shop)[:k], start=1
        )
    }
    assert (
        set(collect_sorted_rows(top_k(totals, "key", "total", k, ["shop"]))) == expected
    )


def test_running_totals_accumulate_across_partitions(totals, as_if_large):
    amounts = [row[2] for row in sort_by_rank(ROWS)]
    result = collect_sorted_rows(
        with_running_total(totals, ranking_order("key", "total"), "total")
    )
    assert [row[-2:] for row in result] == [
        (running_total, sum(amounts)) for running_total in accumulate(amounts)
    ]


def test_ranking_avoids_skew_when_all_totals_tie(spark, as_if_large):
    ranked_df = with_rank(
        spark.range(40_000).withColumn("total", F.col("id") * 0),
        ranking_order("id", "total"),
    )
    partition_stats = (
        ranked_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("place"))
        .collect()
    )
    assert max(row[1] for row in partition_stats) < 40_000 / 4
    assert sum(row[2] for row in partition_stats) == sum(range(40_001))


def test_lower_medians_are_exact(spark):
    groups = {
        1: [5],
        2: [4, 9],
        3: [7, 7, 1],
        4: [10**25 + n for n in range(100)],
        5: [3] * 50 + [8] * 50,
    }
    rows = sorted((key, value) for key, values in groups.items() for value in values)
    df = make_df(spark, "key int, value decimal(28,0)", rows)
    result = collect_sorted_rows(with_lower_median(df, "key", F.col("value"), "median"))
    assert result == [
        (key, str(value), str(median_low(groups[key]))) for key, value in rows
    ]
