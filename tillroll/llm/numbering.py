"""Per-group row numbering in a seeded random order that scales to arbitrarily large groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.partitioning import get_shuffle_partitions


def with_random_row_number(
    df: DataFrame,
    keys: Sequence[str],
    id_columns: Sequence[str],
    seed: int,
    group_attributes: DataFrame | None = None,
) -> DataFrame:
    """Add `turn`, a 0-based row number within each group of `keys`, and join `group_attributes` if given.

    Rows are ordered by a hash of `seed` and `id_columns`. The leading bits of the hash split each group into
    slices, and the row number is the position within the slice plus the row count of the preceding slices. This
    avoids sending a whole group to one task and is independent of the partitioning. `df` is read twice; keys
    must not be null.
    """
    row_hash = F.xxhash64(F.lit(seed), *id_columns)
    sliced = df.withColumn(
        "_slice", F.shiftright(row_hash, 64 - get_shuffle_partitions(df).bit_length())
    )
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_offsets = (
        sliced.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            *keys,
            "_slice",
            F.zeroifnull(F.sum("_rows").over(preceding_slices)).alias("_ahead")
        )
    )
    if group_attributes is not None:
        slice_offsets = slice_offsets.join(group_attributes, list(keys))
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(row_hash, *id_columns)
    return (
        sliced.join(slice_offsets.hint("merge"), [*keys, "_slice"])
        .withColumn("turn", F.col("_ahead") + F.row_number().over(slice_window) - 1)
        .drop("_slice", "_ahead")
    )
