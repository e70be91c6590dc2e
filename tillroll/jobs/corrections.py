"""Apply corrections to the sales table and saved totals. The inputs are never modified."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from tillroll.functions.conditions import all_not_null
from tillroll.operators.pruning import build_pruning_filter
from tillroll.operators.totals import add_totals, sum_by
from tillroll.plans.changes import (
    apply_changes,
    latest_changes,
    pending_changes,
    diff_totals,
    build_signed_deltas,
)
from tillroll.plans.history import sales_as_of, build_version_history
from tillroll.plans.quality import repair_sales
from tillroll.schemas import (
    DAY,
    PROFIT,
    SALE_KEY,
    SALES_CHANGES_SCHEMA,
    STORE,
    TICKET,
    columns,
)
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.sales_table import YEAR, sort_for_write
from tillroll.sources.versions import VersionedTable
from tillroll.workspace import materialize


class IncrementalTotalsTable:
    """A table of sales totals maintained incrementally from change deltas, without re-aggregating the sales.

    Alongside the totals, `<path>/changes` stores the latest change applied to each sale, organized by ticket, so
    replayed changes and those older than the one already applied are ignored. Each batch looks up and upserts only
    its own keys in both tables, and prunes the `sales` scan by its ticket numbers. `sales` must not change after
    the table is initialized.

    Args:
        sales: the base sales, before any changes.
        path: location of the keyed table, with columns `keys`, `total` and the row count `sale_rows`.
        keys: sales columns to group by.
        measure: sales column to sum.
        total: output column name for the sum.
        dated: optional date filter that rows must match to be included.
    """

    def __init__(
        self,
        sales: DataFrame,
        path: str,
        keys: Sequence[str],
        measure: str,
        total: str,
        dated: Column | None = None,
    ):
        self._keys = keys
        self._measure = measure
        self._total = total
        self._counts = all_not_null(*keys, measure) & (
            F.lit(True) if dated is None else dated
        )
        self._sales = sales.filter(self._counts).select(
            *dict.fromkeys([*SALE_KEY, DAY, *keys, measure])
        )
        self._uncorrected = sum_by(self._sales, keys, measure, total, "sale_rows")
        self._change = StructType(
            [
                SALES_CHANGES_SCHEMA[name]
                for name in ("change_id", "is_deleted", *self._sales.columns)
            ]
        )
        self._totals = KeyedTable(
            sales.sparkSession, path, keys, self._uncorrected.schema
        )
        self._applied = KeyedTable(
            sales.sparkSession, f"{path}/changes", SALE_KEY, self._change
        )

    def current(self) -> DataFrame:
        """Return the current totals, excluding keys with no sales left. Writes the uncorrected totals on first use."""
        self._start()
        return self._totals.read().filter(F.col("sale_rows") > 0)

    def apply(self, changes_df: DataFrame) -> None:
        """Update the totals affected by `changes_df`. The changes are committed once those totals are written."""
        self._start()
        version = self._totals.next_version() - 1
        latest_df = materialize(latest_changes(changes_df.select(*self._change.names)))
        pending_df = materialize(
            pending_changes(latest_df, self._applied.look_up(latest_df, before=version))
        )
        if pending_df.isEmpty():
            return
        deltas_df = materialize(
            build_signed_deltas(
                self._sales.filter(build_pruning_filter(pending_df, TICKET)), pending_df
            )
            .filter(self._counts)
            .groupBy(*self._keys)
            .agg(
                F.sum(F.col(self._measure) * F.col("sign")).alias(self._total),
                F.sum("sign").alias("sale_rows"),
            )
        )
        updated_totals_df = add_totals(
            self._totals.look_up(deltas_df, before=version + 1), deltas_df, self._keys
        )
        self._applied.upsert(pending_df, version)
        self._totals.upsert(materialize(updated_totals_df), version + 1)

    def _start(self) -> None:
        if self._totals.next_version() == 0:
            self._totals.upsert(materialize(self._uncorrected), 0)


def apply_sales_changes(
    sales: DataFrame, changes_df: DataFrame, output: str
) -> DataFrame:
    """Publish and return the corrected sales as the next version of `<output>/sales`.

    The output is partitioned by year and sorted by day. It does not track which changes were applied, so pass the
    full change log rather than only the new changes.
    """
    corrected_df = sort_for_write(apply_changes(sales, changes_df))
    return (
        VersionedTable(sales.sparkSession, f"{output}/sales")
        .publish(corrected_df, [YEAR])
        .drop(YEAR)
    )


def refresh_store_day_totals(
    sales: DataFrame, changes_df: DataFrame, output: str
) -> DataFrame:
    """Refresh the profit per store and day in `<output>/totals`, and return the totals that changed."""
    totals_table = IncrementalTotalsTable(
        sales, f"{output}/totals", [STORE, DAY], PROFIT, "profit"
    )
    previous_df = totals_table.current()
    totals_table.apply(changes_df)
    return diff_totals(previous_df, totals_table.current(), [STORE, DAY], "profit")


def repair_missing_sales_fields(sales: DataFrame, output: str) -> DataFrame:
    """Fill missing fields, publish all sales as the next version of `<output>/sales`, and return the changed rows."""
    repaired_df = VersionedTable(sales.sparkSession, f"{output}/sales").publish(
        repair_sales(sales)
    )
    return repaired_df.filter(F.col("filled_fields").isNotNull())


def publish_version_history(
    sales: DataFrame, changes_df: DataFrame, output: str
) -> DataFrame:
    """Publish each sale's history, partitioned by year and sorted by day, as the next version of `<output>/history`."""
    history_df = sort_for_write(build_version_history(sales, changes_df))
    return (
        VersionedTable(sales.sparkSession, f"{output}/history")
        .publish(history_df, [YEAR])
        .drop(YEAR)
    )


def read_sales_as_of(spark: SparkSession, output: str, moment: str) -> DataFrame:
    """Read a point-in-time snapshot of the sales from `<output>/history`, at a timestamp such as "2000-03-01 12:00"."""
    history_schema = StructType(
        [
            *SALES_CHANGES_SCHEMA,
            *columns(valid_from=TimestampNTZType(), valid_to=TimestampNTZType()),
        ]
    )
    return sales_as_of(
        VersionedTable(spark, f"{output}/history", history_schema).read(), moment
    )
