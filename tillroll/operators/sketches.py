"""Mergeable, bounded-size sketches for approximate aggregation."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2^14 registers: a standard error of 0.8%, and nearly exact below about 1,500 distinct values.
_HLL_LG_CONFIG_K = 14

_SUMMARIES_PER_MERGE = 64


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's distinct non-null values into a HyperLogLog sketch of at most 16 KB."""
    return F.hll_sketch_agg(column, _HLL_LG_CONFIG_K)


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the number of distinct values in a sketch.

    The estimate of a sketch that was never merged depends on insertion order. Merging the sketch
    with itself makes the estimate order-independent.
    """
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def estimate_heavy_hitters(
    df: DataFrame, key: str, weight_col: str, total_col: str, capacity: int
) -> DataFrame:
    """Estimate the sum of a signed integer `weight_col` per integer `key`, using a summary of `capacity` keys.

    This is a signed variant of the Misra-Gries summary. When a task exceeds capacity, it keeps the heaviest keys
    and shrinks their sums toward zero by the largest evicted absolute sum. Each such step removes over `capacity`
    times as much absolute weight as it takes from any one key. With W the sum of all absolute weights,
    every estimate is therefore within W / `capacity` of the true sum, treating omitted keys as 0.
    Returns exactly `capacity` keys, or all keys if there are fewer. Neither column may be null.

    A summary is itself a set of weighted rows, so per-task summaries are tree-merged with the same function.
    """
    schema = f"{key} bigint, {total_col} bigint"

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        keys = sums = np.empty(0, dtype=np.int64)
        for batch in batches:
            merged = pa.table(
                {
                    "key": np.concatenate([keys, batch[key].to_numpy()]),
                    "weight": np.concatenate([sums, batch[total_col].to_numpy()]),
                }
            )
            aggregated = merged.group_by("key", use_threads=False).aggregate(
                [("weight", "sum")]
            )
            keys = aggregated["key"].to_numpy()
            sums = aggregated["weight_sum"].to_numpy()
            if len(keys) > capacity:
                by_magnitude = np.argpartition(-np.abs(sums), capacity)
                top_indices = by_magnitude[:capacity]
                max_evicted = abs(sums[by_magnitude[capacity]])
                keys = keys[top_indices]
                sums = sums[top_indices] - np.sign(sums[top_indices]) * max_evicted
        yield pa.record_batch({key: keys, total_col: sums})

    weighted = df.select(key, F.col(weight_col).alias(total_col))
    summaries = weighted.mapInArrow(summarize_partition, schema)
    num_partitions = weighted.rdd.getNumPartitions()
    while num_partitions > 1:
        num_partitions = math.ceil(num_partitions / _SUMMARIES_PER_MERGE)
        summaries = (
            summaries.repartition(num_partitions, key)
            .sortWithinPartitions(key, total_col)
            .mapInArrow(summarize_partition, schema)
        )
    return summaries
