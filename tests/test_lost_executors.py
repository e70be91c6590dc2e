"""Operators that sample data or rely on partition IDs must stay correct when their shuffles are recomputed."""

from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import ranking_order, with_running_total
from tillroll.workspace import materialize


def collect_with_executor_loss(df):
    """Collect one partition at a time, dropping all shuffle output after each to simulate executor loss."""
    spark_env = df.sparkSession.sparkContext._jsc.sc().env()
    rows, seen_partitions = [], set()
    for *row, partition_id in df.select("*", F.spark_partition_id()).toLocalIterator():
        if partition_id not in seen_partitions:
            seen_partitions.add(partition_id)
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        rows.append(tuple(row))
    assert len(seen_partitions) > 1
    return sorted(rows)


def test_ranks_and_running_totals_survive_executor_loss(spark, as_if_large):
    totals_df = spark.range(5000).withColumn("total", F.col("id") % 3)
    ranked_df = with_running_total(totals_df, ranking_order("id", "total"), "total")
    rows = collect_with_executor_loss(ranked_df)
    assert [row[0] for row in rows] == list(range(1, 5001))
    assert rows == sorted(map(tuple, ranked_df.collect()))


def test_salted_join_survives_executor_loss(spark, as_if_large):
    skewed_df = spark.range(3000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    joined_df = lookup_join(skewed_df, spark.range(3000).toDF("key"), ["key"])
    assert sorted(row[1] for row in collect_with_executor_loss(joined_df)) == list(
        range(3000)
    )


def test_materialized_rows_are_not_recomputed(spark, as_if_large):
    random_df = materialize(
        spark.range(100)
        .repartition(4)
        .select(F.reflect(F.lit("java.lang.Math"), F.lit("random")))
    )
    assert collect_with_executor_loss(random_df) == collect_with_executor_loss(
        random_df
    )
