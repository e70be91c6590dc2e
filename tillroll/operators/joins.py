"""Joins of a large, possibly skewed table to a smaller one whose size is not known in advance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StructField

from tillroll.functions.conditions import all_not_null
from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.workspace import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

HOT_KEY_SAMPLE = 0.001
_SALTS_PER_PARTITION = 8

# Range join bins span 1, 16, 256, ... days; each range uses the largest bin size that does not exceed its length.
_BLOCK_BITS = 4
_LONGEST_BLOCK_BITS = 60


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return the same rows as `df.join(lookup, keys, how)`, for an inner, left, semi or anti join.

    `lookup` is materialized and its size estimated. If small, it is broadcast to avoid shuffling `df`.
    Otherwise both sides are shuffled, with the hot keys of `df` salted across many tasks.
    For inner and semi joins, the lookup's min/max on an integer first key is pushed down to the scan of `df`.
    """
    lookup, first_key = materialize(lookup), keys[0]
    row_bytes = sum((_estimate_value_bytes(field) for field in lookup.schema), F.lit(8))
    lookup_bytes, min_key, max_key = lookup.agg(
        F.zeroifnull(F.sum(row_bytes)), F.min(first_key), F.max(first_key)
    ).first()
    if how in ("inner", "semi") and isinstance(min_key, int):
        df = df.filter(F.col(first_key).between(min_key, max_key))
    if lookup_bytes <= BROADCAST_LIMIT_BYTES:
        return df.join(F.broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on the keys plus a salt. Hot keys get salts in proportion to their frequency; other keys get one.

    Sampling affects only how the work is distributed, never the result. The salt is derived from the
    input partition ID, so exact duplicates are also spread out and salts are stable across task retries.
    """
    total_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df)
    # Cast the lookup's keys to their types in `df` so that both sides hash a key identically.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys)
    )
    # Null keys never match, but would all be shuffled to one task unless they were salted too.
    num_salts = F.when(~all_not_null(*keys), total_salts)
    for salt_count, hashes in _find_hot_keys(
        df.select(key_hash.alias("_hash")), total_salts
    ):
        num_salts = num_salts.when(key_hash.isin(hashes), salt_count)
    num_salts = num_salts.otherwise(1)

    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    salted_lookup = lookup.filter(all_not_null(*keys)).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(salted_lookup.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt"
    )


def range_join(
    df: DataFrame,
    point_col: str,
    ranges: DataFrame,
    start: str,
    end: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join each row to every range that contains its `point_col` (bounds inclusive) and has the same `keys`.

    A join on `between` alone would compare every row with every range. Instead, each range is split into
    at most 17 aligned bins regardless of its length, and each row probes one bin per bin size in use.
    """
    length = F.col(end).cast("decimal(20,0)") - F.col(start) + 1
    bin_bits = F.least(
        F.floor(F.log2(length) / _BLOCK_BITS) * _BLOCK_BITS, F.lit(_LONGEST_BLOCK_BITS)
    )
    sized_ranges = ranges.filter(F.col(start) <= F.col(end)).withColumn(
        "_bits", bin_bits.cast("int")
    )
    range_stats = sized_ranges.agg(
        F.collect_set("_bits").alias("bits"),
        F.min(start).alias("low"),
        F.max(end).alias("high"),
    )
    distinct_bits, min_start, max_end = range_stats.first()

    binned_ranges = sized_ranges.withColumn(
        "_block", F.explode(F.sequence(_range_bin(start), _range_bin(end)))
    )
    probes = (
        df.filter(F.col(point_col).between(F.lit(min_start), F.lit(max_end)))
        .withColumn("_bits", F.explode(F.lit(sorted(distinct_bits)).cast("array<int>")))
        .withColumn("_block", _range_bin(point_col))
    )
    candidates = lookup_join(probes, binned_ranges, [*keys, "_bits", "_block"])
    return candidates.filter(F.col(point_col).between(F.col(start), F.col(end))).drop(
        "_bits", "_block"
    )


def _range_bin(column: str) -> Column:
    return F.call_function("shiftright", F.col(column).cast("bigint"), F.col("_bits"))


def _estimate_value_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (NumericType, BooleanType)):
        return 8
    return F.coalesce(F.octet_length(F.col(field.name).cast("string")), F.lit(0)) + 16


def _find_hot_keys(hashes: DataFrame, total_salts: int) -> list[Row]:
    """Return (salt count, key hashes) rows, rounding each key's share of `total_salts` up to a power of two.

    Only keys that need more than one salt are returned, so there are fewer than `total_salts` of them.
    """
    counts = materialize(
        hashes.sample(HOT_KEY_SAMPLE, seed=0)
        .groupBy("_hash")
        .agg(F.count("*").alias("_rows"))
    )
    salts_needed = (
        F.col("_rows") / (counts.agg(F.sum("_rows")).first()[0] or 1) * total_salts
    )
    hot_keys = counts.filter((salts_needed > 1) & (F.col("_rows") > 1))
    return (
        hot_keys.groupBy(F.pow(2.0, F.ceil(F.log2(salts_needed))).cast("int"))
        .agg(F.collect_list("_hash"))
        .collect()
    )
