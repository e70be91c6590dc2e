"""Version history (SCD Type 2) of the sales, for reproducing reports as they were before a correction."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.schemas import SALE_KEY, SALES_SCHEMA

VERSION_COLUMNS = ("change_id", "is_deleted", "valid_from", "valid_to")

# Each key's changes are sorted in buckets of at most 2^20 ids, so a hot key is still spread across tasks.
_SLICE_BITS = 20


def build_version_history(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the loaded rows and every change that took effect, each valid over [`valid_from`, `valid_to`).

    A change takes effect on arrival, unless a higher `change_id` for the same sale has arrived by then. A null
    bound is open-ended. Cancellations are included and flagged with `is_deleted`.
    """
    bucketed = changes.dropDuplicates(["change_id"]).withColumn(
        "_slice", F.shiftright("change_id", _SLICE_BITS)
    )
    key_window = Window.partitionBy(*SALE_KEY)
    bucket_window = Window.partitionBy(*SALE_KEY, "_slice")
    later_buckets = key_window.orderBy(F.desc("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_changes = bucket_window.orderBy(F.desc("change_id")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    bucket_arrivals = bucketed.groupBy(*SALE_KEY, "_slice").agg(
        F.min("arrived_at").alias("_first")
    )
    superseded_times = bucket_arrivals.select(
        *SALE_KEY, "_slice", F.min("_first").over(later_buckets).alias("_overtaken")
    )
    change_versions = (
        bucketed.join(superseded_times, [*SALE_KEY, "_slice"])
        .withColumn(
            "valid_to", F.least("_overtaken", F.min("arrived_at").over(later_changes))
        )
        .withColumnRenamed("arrived_at", "valid_from")
        .filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
        .select(*SALES_SCHEMA.names, *VERSION_COLUMNS)
    )

    first_changes = changes.groupBy(*SALE_KEY).agg(
        F.min("arrived_at").alias("valid_to")
    )
    initial_versions = lookup_join(sales, first_changes, SALE_KEY, "left").withColumn(
        "is_deleted", F.lit(False)
    )
    return change_versions.unionByName(initial_versions, allowMissingColumns=True)


def sales_as_of(history: DataFrame, timestamp: str) -> DataFrame:
    """Return a snapshot of the sales as of `timestamp` (e.g. `2000-03-01 12:00`), with the changes received by then."""
    as_of = F.to_timestamp_ntz(F.lit(timestamp))
    has_started = F.col("valid_from").isNull() | (F.col("valid_from") <= as_of)
    has_not_ended = F.col("valid_to").isNull() | (F.col("valid_to") > as_of)
    return history.filter(has_started & has_not_ended & ~F.col("is_deleted")).select(
        *SALES_SCHEMA.names
    )
