"""Change data capture for sales corrections and cancellations. Per ticket and item, the highest change ID applies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.schemas import SALE_KEY


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each sale key, regardless of arrival order or duplicates."""
    state = F.struct(*(name for name in changes.columns if name not in SALE_KEY))
    latest = changes.groupBy(*SALE_KEY).agg(F.max_by(state, "change_id").alias("state"))
    return latest.select(*SALE_KEY, "state.*")


def apply_changes(sales: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply upserts and deletes to `sales`. The latest change to a key replaces or deletes all rows with that key."""
    unchanged = lookup_join(
        sales, changes.select(*SALE_KEY).distinct(), SALE_KEY, "anti"
    )
    upserts = latest_changes(changes).filter(~F.col("is_deleted"))
    return unchanged.select(*sales.columns).union(upserts.select(*sales.columns))


def pending_changes(incoming: DataFrame, applied: DataFrame) -> DataFrame:
    """Return the `incoming` changes newer than any `applied` change for their key, attaching that one as `previous`.

    Each input must have at most one change per key.
    """
    joined = incoming.join(
        applied.select(*SALE_KEY, F.struct("*").alias("previous")),
        list(SALE_KEY),
        "left",
    )
    return joined.filter(
        F.col("previous").isNull() | (F.col("change_id") > F.col("previous.change_id"))
    )


def build_signed_deltas(sales: DataFrame, pending: DataFrame) -> DataFrame:
    """Convert the output of `pending_changes` to deltas, with `sign` 1 for inserted rows and -1 for retracted rows.

    The first change to a key retracts its rows in `sales`; a later one retracts the previous change's row.
    """
    first_change_keys = pending.filter(F.col("previous").isNull()).select(*SALE_KEY)
    originals = lookup_join(sales, first_change_keys, SALE_KEY, "semi")
    superseded = pending.select("previous.*").filter(~F.col("is_deleted"))
    upserts = pending.filter(~F.col("is_deleted"))

    def with_sign(df: DataFrame, sign: int) -> DataFrame:
        return df.select(*sales.columns, F.lit(sign).cast("bigint").alias("sign"))

    return (
        with_sign(originals, -1)
        .union(with_sign(superseded, -1))
        .union(with_sign(upserts, 1))
    )


def diff_totals(
    old: DataFrame, new: DataFrame, keys: Sequence[str], total_col: str
) -> DataFrame:
    """Return the keys whose total changed, with `old_` and `new_` values that are null where that side has none."""
    old_col = f"old_{total_col}"
    new_col = f"new_{total_col}"
    joined = old.select(*keys, F.col(total_col).alias(old_col)).join(
        new.select(*keys, F.col(total_col).alias(new_col)), list(keys), "full"
    )
    return joined.filter(~F.col(old_col).eqNullSafe(F.col(new_col)))
