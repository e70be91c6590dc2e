"""Build reports from the loaded tables and write them out for downstream consumers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillroll.functions.dates import day_of
from tillroll.measures import STORE_PROFIT, STORE_REPORT, Measure
from tillroll.operators.ranking import RANK
from tillroll.plans import requests as request_plans
from tillroll.plans.rankings import full_ranking, top_stores_per_month
from tillroll.plans.report_lines import format_ranking
from tillroll.sources import folders
from tillroll.sources.tables import write_table
from tillroll.sources.text import write_report
from tillroll.workspace import materialize


def write_full_ranking(
    sales_df: DataFrame, measure: Measure, start: int, end: int, output: str
) -> DataFrame:
    """Write a ranking of every key to `output`, and return its rows. Fails if the report already exists."""
    folders.fail_if_exists(sales_df.sparkSession, output)
    ranking_df = full_ranking(sales_df, measure, start, end)
    report_df = format_ranking(
        ranking_df, measure.key, measure.total, measure.label, measure.key_width
    )
    write_report(report_df, output)
    return report_df


def write_monthly_store_rankings(
    sales_df: DataFrame, k: int, start: int, end: int, output: str
) -> DataFrame:
    """Write each month's store ranking to `<output>/sold_month=<YYYY-MM>`, and return the rankings.

    Existing partitions for the months from `start` to `end` are superseded, even if a month now has no sales.
    Other partitions are left unchanged. A partially covered month is ranked only on the days in the range.
    """
    spark = sales_df.sparkSession
    partition_prefix = "sold_month="
    first_partition, last_partition = (
        f"{partition_prefix}{day.year:04d}-{day.month:02d}"
        for day in map(day_of, (start, end))
    )
    rankings_df = materialize(top_stores_per_month(sales_df, k, start, end))
    report_df = format_ranking(
        rankings_df, STORE_PROFIT.key, STORE_PROFIT.total, STORE_PROFIT.label
    )
    with folders.scratch_in(spark, output) as staging_dir:
        write_report(report_df, staging_dir, ["sold_month"])
        for partition_dir in folders.list_names(spark, output, partition_prefix):
            if start <= end and first_partition <= partition_dir <= last_partition:
                folders.archive_existing(spark, f"{output}/{partition_dir}")
        for partition_dir in folders.list_names(spark, staging_dir, partition_prefix):
            folders.move(
                spark, f"{staging_dir}/{partition_dir}", f"{output}/{partition_dir}"
            )
    return rankings_df


def process_ranking_requests(
    requests_df: DataFrame, sales_df: DataFrame, output: str
) -> DataFrame:
    """Write each result to `<output>/answers/request_id=<n>`, then one status row per request to `<output>/status`.

    The status table also covers requests with empty results. `<output>/status/status=refused` lists the rejected
    requests with their reasons.
    """
    folders.fail_if_exists(sales_df.sparkSession, f"{output}/status")
    return _write_request_results(
        requests_df,
        request_plans.requested_rankings(requests_df, sales_df),
        request_plans.MEASURES_BY_REPORT,
        output,
    )


def process_store_requests(
    requests_df: DataFrame, sales_df: DataFrame, store_df: DataFrame, output: str
) -> DataFrame:
    """Write each requested store report to `<output>/answers/request_id=<n>`, then write `<output>/status`."""
    folders.fail_if_exists(sales_df.sparkSession, f"{output}/status")
    results_df = request_plans.requested_store_reports(requests_df, sales_df, store_df)
    return _write_request_results(requests_df, results_df, [STORE_REPORT], output)


def _write_request_results(
    requests_df: DataFrame,
    results_df: DataFrame,
    report_names: Iterable[str],
    output: str,
) -> DataFrame:
    sorted_df = results_df.sortWithinPartitions("request_id", RANK)
    written_df = write_table(
        sorted_df, f"{output}/answers", ["request_id"], replace=True
    )
    write_table(
        request_plans.get_request_statuses(requests_df, written_df, list(report_names)),
        f"{output}/status",
        ["status"],
    )
    return written_df
