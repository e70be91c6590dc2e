"""The four report jobs. Each reads raw text and writes totals to `out1` and formatted report lines to `out2`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.measures import STORE_PROFIT, Measure
from tillroll.plans.report_lines import format_store_report, format_top_k
from tillroll.plans.stores import build_store_report
from tillroll.plans.totals import extract_measure_totals, tally_text
from tillroll.sources import folders
from tillroll.sources.records import (
    get_valid_records,
    fail_if_quarantined,
    get_rejected_records,
)
from tillroll.sources.store_text import parse_head_counts
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines, write_report
from tillroll.sources.totals_text import write_totals
from tillroll.workspace import materialize

TOTALS_DIR = "out1"
REPORT_DIR = "out2"
QUARANTINE_DIR = "quarantine"


def run_ranking_report(
    spark: SparkSession,
    measure: Measure,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    output: str,
    quarantine: bool = False,
) -> DataFrame:
    """Rank stores, items or days from raw sales text, and return the report's rows.

    Raises:
        FileExistsError: `output` already contains results from a previous run.
        UnreadableInput: a field required by the report cannot be parsed; nothing has been written.
            With `quarantine`, such records are written to `<output>/quarantine` instead and the run continues.
    """
    _fail_if_output_exists(spark, output)
    aggregated_df = materialize(
        tally_text(read_lines(spark, sales_path), [measure], start, end)
    )
    _quarantine_or_fail(
        get_rejected_records(aggregated_df, "records"), output, quarantine
    )
    totals_df = extract_measure_totals(aggregated_df, measure)
    return _write_totals_and_report(
        totals_df, format_top_k(totals_df, measure, k), output
    )


def run_store_report(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    store_path: str,
    output: str,
    quarantine: bool = False,
) -> DataFrame:
    """List the first `k` stores with profit and head count from raw text. Raises as `run_ranking_report` does."""
    _fail_if_output_exists(spark, output)
    stores_df = materialize(parse_head_counts(read_lines(spark, store_path)))
    aggregated_df = materialize(
        tally_text(read_lines(spark, sales_path), [STORE_PROFIT], start, end)
    )
    _quarantine_or_fail(
        get_rejected_records(aggregated_df, "records").union(
            get_rejected_records(stores_df).withColumn("records", F.lit(1))
        ),
        output,
        quarantine,
    )
    totals_df = extract_measure_totals(aggregated_df, STORE_PROFIT)
    return _write_totals_and_report(
        totals_df,
        format_store_report(
            build_store_report(totals_df, get_valid_records(stores_df), k)
        ),
        output,
    )


def _fail_if_output_exists(spark: SparkSession, output: str) -> None:
    folders.fail_if_exists(spark, f"{output}/{TOTALS_DIR}", f"{output}/{REPORT_DIR}")


def _quarantine_or_fail(rejected_df: DataFrame, output: str, quarantine: bool) -> None:
    if quarantine:
        write_table(rejected_df, f"{output}/{QUARANTINE_DIR}", replace=True)
    else:
        fail_if_quarantined(rejected_df)


def _write_totals_and_report(
    totals_df: DataFrame, report_df: DataFrame, output: str
) -> DataFrame:
    write_totals(totals_df, f"{output}/{TOTALS_DIR}")
    write_report(report_df, f"{output}/{REPORT_DIR}")
    return report_df
