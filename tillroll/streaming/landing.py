"""Streaming jobs over incoming raw sales lines.

Malformed records are written to `<output>/quarantine` without failing the stream. These jobs keep their
state in their output tables, so that a single pass over a batch can feed several outputs.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.functions.dates import to_date_key
from tillroll.measures import DAY_PROFIT, STORE_PROFIT
from tillroll.operators.joins import lookup_join
from tillroll.operators.pruning import build_pruning_filter
from tillroll.operators.totals import filter_not_null
from tillroll.plans.totals import rejection_reason, extract_measure_totals, tally_text
from tillroll.schemas import (
    COUNT_TYPE,
    DAY,
    KEY_TYPE,
    PROFIT,
    SALES_SCHEMA,
    STORE,
    TEXT_TYPE,
    TOTAL_TYPE,
    columns,
)
from tillroll.sources import folders
from tillroll.sources.records import (
    QUARANTINE_COLUMNS,
    REASON,
    RECORD,
    get_valid_records,
    get_rejected_records,
)
from tillroll.sources.sales_table import YEAR, append_sales, with_year
from tillroll.sources.sales_text import (
    REPORT_FIELDS,
    SALES_LAYOUT,
    parse_sales_between,
    split_records,
)
from tillroll.sources.tables import append_batch, read_if_written
from tillroll.sources.versions import VersionedTable
from tillroll.streaming.batches import StreamingJob, merge_batch_totals
from tillroll.workspace import cached

_STORE_TOTALS_SCHEMA = columns(
    ss_store_sk=KEY_TYPE, net_profit=TOTAL_TYPE, record_count=COUNT_TYPE
)
_DAY_TOTALS_SCHEMA = columns(
    ss_sold_date_sk=KEY_TYPE,
    on_time_profit=TOTAL_TYPE,
    late_profit=TOTAL_TYPE,
    net_profit=TOTAL_TYPE,
    late_records=COUNT_TYPE,
)
_DISTINCT_RECORDS_SCHEMA = StructType(
    [*columns(record_text=TEXT_TYPE), *(SALES_SCHEMA[name] for name in REPORT_FIELDS)]
)


def maintain_store_profit_totals(
    lines_df: DataFrame, start: int, end: int, output: str
) -> StreamingJob:
    """Maintain running profit totals per store in `<output>/totals`."""
    totals_table = VersionedTable(
        lines_df.sparkSession, f"{output}/totals", _STORE_TOTALS_SCHEMA
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(tally_text(batch_df, [STORE_PROFIT], start, end)) as aggregated_df:
            append_batch(
                get_rejected_records(aggregated_df, "records"),
                f"{output}/quarantine",
                batch_id,
            )
            increments_df = extract_measure_totals(
                aggregated_df, STORE_PROFIT, F.col("records").alias("record_count")
            )
            merge_batch_totals(totals_table, increments_df, [STORE], batch_id)

    return StreamingJob(
        lines_df,
        process_batch,
        totals_table.read,
        output,
        {"job": "store_profit", "start": start, "end": end},
    )


def maintain_day_profit(
    lines_df: DataFrame,
    start: int,
    end: int,
    output: str,
    allowed_lateness_days: int = 14,
) -> StreamingJob:
    """Maintain daily profit in `<output>/totals`, split by whether it arrived within `allowed_lateness_days`.

    Late records still update their day's totals, and are also appended to `<output>/late_records`. Lateness is
    based on each line's `delivered_at`, so it does not depend on processing time.
    """
    totals_table = VersionedTable(
        lines_df.sparkSession, f"{output}/totals", _DAY_TOTALS_SCHEMA
    )
    delay_days = (to_date_key(F.col("delivered_at")) - F.col(DAY)).alias("days_taken")
    is_late = F.col("days_taken") > allowed_lateness_days

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = parse_sales_between(batch_df, [PROFIT], start, end).withColumn(
            REASON, rejection_reason(DAY_PROFIT)
        )
        with cached(
            parsed_df.select(
                *QUARANTINE_COLUMNS, "delivered_at", DAY, PROFIT, delay_days
            )
        ) as records_df:
            valid_df = filter_not_null(records_df, DAY, PROFIT).drop(REASON)
            append_batch(
                get_rejected_records(records_df), f"{output}/quarantine", batch_id
            )
            append_batch(valid_df.filter(is_late), f"{output}/late_records", batch_id)
            increments_df = valid_df.groupBy(DAY).agg(
                F.sum(F.when(is_late, 0).otherwise(F.col(PROFIT))).alias(
                    "on_time_profit"
                ),
                F.sum(F.when(is_late, F.col(PROFIT)).otherwise(0)).alias("late_profit"),
                F.sum(PROFIT).alias("net_profit"),
                F.count_if(is_late).alias("late_records"),
            )
            merge_batch_totals(totals_table, increments_df, [DAY], batch_id)

    arguments = {
        "job": "day_profit",
        "start": start,
        "end": end,
        "days_open": allowed_lateness_days,
    }
    return StreamingJob(lines_df, process_batch, totals_table.read, output, arguments)


def load_distinct_records(lines_df: DataFrame, output: str) -> StreamingJob:
    """Deduplicate records across batches and append them to `<output>/sales`.

    Duplicates can arrive arbitrarily late, so `dropDuplicates` would need unbounded state on the executors.
    Instead, each batch is anti-joined against the table on the SHA-256 `digest` stored with each record's text.
    """
    table_path = f"{output}/sales"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = SALES_LAYOUT.screen(split_records(batch_df), REPORT_FIELDS)
        with cached(
            parsed_df.select(*QUARANTINE_COLUMNS, *REPORT_FIELDS)
        ) as records_df:
            append_batch(
                get_rejected_records(records_df), f"{output}/quarantine", batch_id
            )
            incoming_df = get_valid_records(records_df).select(
                RECORD, *REPORT_FIELDS, F.unhex(F.sha2(RECORD, 256)).alias("digest")
            )
            new_records_df = incoming_df.distinct()
            if folders.exists(batch_df.sparkSession, table_path):
                new_records_df = new_records_df.join(
                    _find_existing_digests(incoming_df, table_path), "digest", "anti"
                )
            append_sales(
                new_records_df.repartitionByRange(DAY, "digest"), table_path, batch_id
            )

    read_result = partial(
        read_if_written, lines_df.sparkSession, table_path, _DISTINCT_RECORDS_SCHEMA
    )
    return StreamingJob(
        lines_df, process_batch, read_result, output, {"job": "distinct_records"}
    )


def _find_existing_digests(incoming_df: DataFrame, table_path: str) -> DataFrame:
    """Return the incoming digests that already exist in the table, without reading the stored record text.

    A duplicate has the same date as its original, so the scan is pruned to the partitions for the incoming
    years and, within those, to the Parquet pages for the incoming days.
    """
    incoming_keys_df = with_year(incoming_df.select(DAY, "digest"))
    years = incoming_keys_df.agg(F.collect_set(YEAR)).first()[0]
    existing_df = read_if_written(
        incoming_df.sparkSession, table_path, incoming_keys_df.schema
    )
    pruned_df = existing_df.filter(
        F.col(YEAR).isin(years) | F.col(YEAR).isNull()
    ).filter(build_pruning_filter(incoming_keys_df, DAY))
    return lookup_join(
        pruned_df.select("digest"),
        incoming_df.select("digest").distinct(),
        ["digest"],
        "semi",
    )
