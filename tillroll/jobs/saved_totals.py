"""Run the two stages of a report separately: save totals first, then rank, report on or merge them later.

Jobs that read totals take the lines of an archive as `lines_df` (see `sources.totals_text`), and write
non-blank lines that fail to parse to `<output>/quarantine`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.measures import MEASURES, STORE_PROFIT
from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import top_k
from tillroll.operators.totals import add_totals, filter_date_range
from tillroll.plans.report_lines import format_rankings_by_kind, format_store_report
from tillroll.plans.stores import build_store_report
from tillroll.plans.totals import to_measure_schema, compute_totals_by_kind
from tillroll.schemas import COUNT_TYPE, DAY, KEY_TYPE, TEXT_TYPE, TOTAL_TYPE, columns
from tillroll.sources import folders
from tillroll.sources.records import get_valid_records, get_rejected_records
from tillroll.sources.store_text import parse_head_counts
from tillroll.sources.tables import batch_path, write_table
from tillroll.sources.text import REPORT_LINE, write_report
from tillroll.sources.totals_text import (
    RUN_KEY,
    parse_totals,
    with_path_safe_kind,
    write_totals,
)
from tillroll.sources.versions import VersionedTable
from tillroll.workspace import cached, materialize

_ALL_TIME_TOTALS_SCHEMA = columns(
    kind=TEXT_TYPE, group_key=KEY_TYPE, total=TOTAL_TYPE, runs=COUNT_TYPE
)


def save_range_totals(
    sales_df: DataFrame, start: int, end: int, output: str
) -> DataFrame:
    """Write a date range's totals as text to `<output>/kind=<kind>`, and return them. Fails if `output` exists.

    Pass `<archive>/run_id=<n>` as the output to add a run to an archive.
    """
    with folders.publishing(sales_df.sparkSession, output) as staging_dir:
        totals_df = materialize(
            compute_totals_by_kind(
                filter_date_range(sales_df, DAY, start, end), MEASURES
            )
        )
        for measure in MEASURES:
            measure_totals_df = to_measure_schema(
                totals_df.filter(F.col("kind") == measure.kind), measure
            )
            write_totals(measure_totals_df, f"{staging_dir}/kind={measure.kind}")
    return totals_df


def load_saved_totals(lines_df: DataFrame, output: str) -> DataFrame:
    """Write the passthrough columns, key and total of every valid line to the table `<output>/totals`."""
    folders.fail_if_exists(lines_df.sparkSession, f"{output}/totals")
    passthrough_cols = [
        name for name in lines_df.columns if name not in ("line", "file_name")
    ]
    with cached(parse_totals(lines_df)) as parsed_df:
        write_table(
            get_rejected_records(parsed_df, *passthrough_cols),
            f"{output}/quarantine",
            replace=True,
        )
        return write_table(
            get_valid_records(parsed_df).select(
                *passthrough_cols, "group_key", "total"
            ),
            f"{output}/totals",
        )


def rank_saved_totals(lines_df: DataFrame, k: int, output: str) -> DataFrame:
    """Re-rank each run's totals, write them to `<output>/reports/run_id=<n>/kind=<kind>`, and return them."""
    folders.fail_if_exists(lines_df.sparkSession, f"{output}/reports")
    with cached(parse_totals(lines_df)) as parsed_df:
        write_table(
            get_rejected_records(parsed_df, *RUN_KEY),
            f"{output}/quarantine",
            replace=True,
        )
        rankings_df = materialize(
            top_k(
                _aggregate_run_totals(parsed_df),
                "group_key",
                "total",
                k,
                groups=RUN_KEY,
            )
        )
    write_report(
        with_path_safe_kind(format_rankings_by_kind(rankings_df)),
        f"{output}/reports",
        RUN_KEY,
    )
    return rankings_df


def write_store_reports_from_saved_totals(
    lines_df: DataFrame, store_lines_df: DataFrame, k: int, output: str
) -> DataFrame:
    """Write a store report for each store profit run to `<output>/reports/run_id=<n>`, and return the reports."""
    folders.fail_if_exists(lines_df.sparkSession, f"{output}/reports")
    stores_df = parse_head_counts(store_lines_df)
    with cached(
        parse_totals(lines_df.filter(F.col("kind") == STORE_PROFIT.kind))
    ) as parsed_df:
        rejected_df = get_rejected_records(parsed_df, *RUN_KEY).unionByName(
            get_rejected_records(stores_df), allowMissingColumns=True
        )
        write_table(rejected_df, f"{output}/quarantine", replace=True)
        profits_df = to_measure_schema(
            _aggregate_run_totals(parsed_df), STORE_PROFIT, F.col("run_id")
        )
        reports_df = materialize(
            format_store_report(
                build_store_report(
                    profits_df, get_valid_records(stores_df), k, groups=["run_id"]
                )
            )
        )
    write_report(reports_df, f"{output}/reports", ["run_id"])
    return reports_df.drop(REPORT_LINE)


def merge_saved_totals(lines_df: DataFrame, output: str) -> DataFrame:
    """Merge runs into the all-time totals in the versioned table `<output>/totals`, and return the table.

    The merge is idempotent: the table tracks each run and kind it has merged, and skips them if resubmitted.
    """
    table = VersionedTable(
        lines_df.sparkSession, f"{output}/totals", _ALL_TIME_TOTALS_SCHEMA
    )
    merged_runs_df = table.recorded_inputs(lines_df.select(*RUN_KEY).schema)
    with cached(
        parse_totals(lookup_join(lines_df, merged_runs_df, RUN_KEY, "anti"))
    ) as parsed_df:
        increments_df = _aggregate_run_totals(parsed_df).select(
            "kind", "group_key", "total", F.lit(1).cast("bigint").alias("runs")
        )
        current_df = table.read()
        if table.exists() and parsed_df.isEmpty():
            return current_df
        write_table(
            get_rejected_records(parsed_df, *RUN_KEY),
            batch_path(f"{output}/quarantine", table.next_version()),
            replace=True,
        )
        table.record_inputs(parsed_df.select(*RUN_KEY).distinct())
        return table.publish(
            add_totals(current_df, increments_df, ["kind", "group_key"])
        )


def _aggregate_run_totals(parsed_df: DataFrame) -> DataFrame:
    """Sum totals by run and key, since a run may format the same key in several ways or span multiple files."""
    return (
        get_valid_records(parsed_df)
        .groupBy(*RUN_KEY, "group_key")
        .agg(F.sum("total").cast(TOTAL_TYPE).alias("total"))
    )
