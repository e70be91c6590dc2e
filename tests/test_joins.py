import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tillroll.operators import joins
from tillroll.operators.joins import lookup_join, range_join
from tillroll.sources.tables import write_table

POINT_STRATEGY = st.one_of(
    st.none(), st.integers(-40, 300), st.integers(-(2**63), 2**63 - 1)
)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_matches_plain_join(spark, either_size, how):
    keys = [(1, "x")] * 60 + [
        (None, "x"),
        (None, None),
        (1, None),
        (2, "x"),
        (2, "y"),
        (3, "z"),
    ] * 3
    df = make_df(spark, "a int, b string", keys).repartition(6)
    lookup_rows = [(1, "x", 1), (2, "x", 2), (2, "x", 3), (None, None, 4), (9, "q", 5)]
    lookup_df = make_df(spark, "a int, b string, c int", lookup_rows)
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["a", "b"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["a", "b"], how))


def test_lookup_is_broadcast_only_within_size_limit(spark, configure, monkeypatch):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10_000)
    df = spark.range(100)
    assert "SortMergeJoin" not in get_physical_plan(
        lookup_join(df, spark.range(10), ["id"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(df, spark.range(10_000), ["id"])
    )
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(df, spark.range(10).withColumn("text", F.lit("x" * 5000)), ["id"])
    )


def test_lookup_key_range_is_pushed_down_to_scan(spark, output):
    matched_df = lookup_join(
        write_table(spark.range(1000), output), spark.range(40, 50), ["id"], "semi"
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,49)" in get_physical_plan(
        matched_df
    )


@pytest.mark.parametrize("hot_key", [7, None])
def test_hot_key_is_spread_across_partitions(spark, as_if_large, configure, hot_key):
    configure("spark.sql.shuffle.partitions", 16)
    join_key = (
        F.when(F.col("id") % 3 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    skewed_df = spark.range(0, 90_000, numPartitions=48).select(join_key)
    joined_df = lookup_join(
        skewed_df,
        spark.range(1000).selectExpr("id AS key", "id AS value"),
        ["key"],
        "left",
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 90_000 / 8


@given(
    st.lists(POINT_STRATEGY, max_size=60),
    st.lists(st.tuples(POINT_STRATEGY, POINT_STRATEGY), max_size=30),
)
def test_range_join_matches_filtered_cross_join(spark, points, ranges):
    ranges = [*ranges, (-(2**63), 2**63 - 1), (15, 16), (16, 31)]
    points = [*points, *(bound for bounds in ranges for bound in bounds)]
    joined_df = range_join(
        make_df(spark, "point bigint", [(point,) for point in points]),
        "point",
        make_df(spark, "low bigint, high bigint", ranges),
        "low",
        "high",
    )
    cross_product = ((point, low, high) for point in points for low, high in ranges)
    assert collect_sorted_rows(joined_df) == sorted(
        row for row in cross_product if None not in row and row[1] <= row[0] <= row[2]
    )
