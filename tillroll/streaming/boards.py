"""Streaming leaderboards and totals over typed sales and their change records."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.dates import DAYS_PER_WEEK, weekday
from tillroll.jobs.corrections import IncrementalTotalsTable
from tillroll.measures import ITEM_QUANTITY, STORE_PROFIT
from tillroll.operators.ranking import top_k
from tillroll.operators.totals import filter_date_range, sum_by
from tillroll.plans.stores import build_store_report
from tillroll.plans.totals import filter_report_sales, compute_range_totals
from tillroll.schemas import (
    COUNT_TYPE,
    DAY,
    ITEM,
    KEY_TYPE,
    PROFIT,
    QUANTITY,
    SALE_KEY,
    STORE,
    TOTAL_TYPE,
    columns,
)
from tillroll.sources import folders
from tillroll.sources.keyed import KeyedTable
from tillroll.sources.tables import read_if_written, write_table
from tillroll.sources.versions import VersionedTable
from tillroll.streaming.batches import StreamingJob
from tillroll.workspace import materialize

_TOP_ITEMS_SCHEMA = columns(place=COUNT_TYPE, ss_item_sk=KEY_TYPE, quantity=COUNT_TYPE)
_STORE_REPORT_SCHEMA = columns(
    place=COUNT_TYPE, ss_store_sk=KEY_TYPE, net_profit=TOTAL_TYPE, employees=COUNT_TYPE
)


def maintain_top_items(
    sales_df: DataFrame, k: int, start: int, end: int, output: str
) -> StreamingJob:
    """Publish the top `k` items by quantity sold to `<output>/board` after each batch.

    Each batch contains only the items it updated, which are upserted into `<output>/totals`. Normally only those
    items and the previous top `k` need ranking. All totals are scanned only when returns lower a top item to or
    below the previous cutoff (the lowest total on the leaderboard) and no updated item replaces it.
    """
    _require_positive_k(k)
    spark = sales_df.sparkSession
    quantity_col = ITEM_QUANTITY.total
    totals_df = compute_range_totals(sales_df, ITEM_QUANTITY, start, end)
    totals_table = KeyedTable(spark, f"{output}/totals", [ITEM], totals_df.schema)
    leaderboard_table = VersionedTable(spark, f"{output}/board", _TOP_ITEMS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = updated_df = materialize(batch_df)
        totals_table.upsert(updated_df, batch_id)
        if leaderboard_table.exists():
            previous_top_df = leaderboard_table.read().select(ITEM, quantity_col)
            needs_rerank = _needs_full_rerank(previous_top_df, updated_df, quantity_col)
            candidates_df = (
                totals_table.read()
                if needs_rerank
                else previous_top_df.join(updated_df, ITEM, "anti").union(updated_df)
            )
        leaderboard_table.publish(top_k(candidates_df, ITEM, quantity_col, k))

    arguments = {"job": "top_items", "k": k, "start": start, "end": end}
    return StreamingJob(
        totals_df, process_batch, leaderboard_table.read, output, arguments, "update"
    )


def maintain_store_report(
    sales_df: DataFrame, store_df: DataFrame, k: int, start: int, end: int, output: str
) -> StreamingJob:
    """Publish the store report to `<output>/board` after each batch, joined to the static store dimension."""
    _require_positive_k(k)
    report_table = VersionedTable(
        sales_df.sparkSession, f"{output}/board", _STORE_REPORT_SCHEMA
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        report_table.publish(build_store_report(batch_df, store_df, k))

    totals_df = compute_range_totals(sales_df, STORE_PROFIT, start, end)
    arguments = {"job": "store_report", "k": k, "start": start, "end": end}
    return StreamingJob(
        totals_df, process_batch, report_table.read, output, arguments, "complete"
    )


def maintain_sliding_store_profit(
    sales_df: DataFrame, start: int, end: int, output: str, weeks: int = 4
) -> StreamingJob:
    """Maintain profit per store in `<output>/totals`, over sliding windows of `weeks` weeks starting each Monday."""
    keys = [STORE, "start_date_sk", "end_date_sk"]
    week_start = F.col(DAY) - weekday(F.col(DAY))
    windowed_df = (
        filter_date_range(sales_df, DAY, start, end)
        .withColumn(
            "start_date_sk",
            F.explode(
                F.array(*(week_start - week * DAYS_PER_WEEK for week in range(weeks)))
            ),
        )
        .withColumn("end_date_sk", F.col("start_date_sk") + (weeks * DAYS_PER_WEEK - 1))
    )
    totals_df = sum_by(windowed_df, keys, PROFIT, "net_profit", "sale_rows")
    totals_table = KeyedTable(
        sales_df.sparkSession, f"{output}/totals", keys, totals_df.schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(materialize(batch_df), batch_id)

    arguments = {
        "job": "sliding_store_profit",
        "start": start,
        "end": end,
        "weeks": weeks,
    }
    return StreamingJob(
        totals_df, process_batch, totals_table.read, output, arguments, "update"
    )


def maintain_item_totals(
    sales_df: DataFrame, changes_df: DataFrame, start: int, end: int, output: str
) -> StreamingJob:
    """Maintain quantity per item in `<output>/totals`, from static sales and a stream of changes in any order.

    Each sale's contribution is first written to `<output>/sales_by_ticket`, sorted by ticket. Batches look up
    their tickets there, so `sales_df` is never read again.
    """
    spark = sales_df.sparkSession
    lookup_path = f"{output}/sales_by_ticket"
    report_sales_df = filter_report_sales(sales_df, start, end, ITEM, QUANTITY).select(
        *SALE_KEY, DAY, QUANTITY
    )

    @cache
    def get_totals_table() -> IncrementalTotalsTable:
        if not folders.exists(spark, lookup_path):
            # Salt the sort key with the partition id so that a hot key can be spread across many files.
            write_table(
                report_sales_df.withColumn("task", F.spark_partition_id())
                .sort(*SALE_KEY, "task")
                .drop("task"),
                lookup_path,
            )
        lookup_df = read_if_written(spark, lookup_path, report_sales_df.schema)
        in_date_range = F.col(DAY).between(start, end)
        return IncrementalTotalsTable(
            lookup_df, f"{output}/totals", [ITEM], QUANTITY, "quantity", in_date_range
        )

    arguments = {"job": "item_totals", "start": start, "end": end}
    return StreamingJob(
        changes_df,
        lambda batch_df, _: get_totals_table().apply(batch_df),
        lambda: get_totals_table().current(),
        output,
        arguments,
    )


def _needs_full_rerank(
    previous_top_df: DataFrame, updated_df: DataFrame, total_col: str
) -> bool:
    """Return whether an unchanged item outside the previous top k could enter the leaderboard.

    Such an item's total is at most the cutoff, the lowest total in the previous top k. It therefore ranks below
    any item above the cutoff, and below any previous top item whose total has not decreased.
    """
    cutoff = F.lit(previous_top_df.agg(F.min(total_col)).first()[0])
    current_total = F.col(total_col)
    previous_total = F.col("before")
    fell_to_cutoff = (current_total < previous_total) & (current_total <= cutoff)
    entered_above_cutoff = previous_total.isNull() & (current_total > cutoff)
    comparison_df = updated_df.join(
        previous_top_df.withColumnRenamed(total_col, "before"), ITEM, "left"
    )
    return comparison_df.agg(
        F.count_if(fell_to_cutoff) > F.count_if(entered_above_cutoff)
    ).first()[0]


def _require_positive_k(k: int) -> None:
    """Reject `k` < 1: Spark would skip the aggregation for an empty leaderboard and never commit the stream's state."""
    if k < 1:
        raise ValueError("A live board needs at least one row.")
