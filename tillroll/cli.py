"""Command-line interface: jobs on raw files, and `query` for running catalog queries on a warehouse directory."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tillroll.jobs.all_reports import ReportsFailedError, run_all_reports
from tillroll.jobs.archives import ArchiveMismatchError, archive_deliveries
from tillroll.jobs.checks import validate_sales_records
from tillroll.jobs.corrections import read_sales_as_of
from tillroll.jobs.loads import load_sales, load_stores
from tillroll.jobs.refresh import refresh_warehouse
from tillroll.jobs.reports import run_ranking_report, run_store_report
from tillroll.jobs.saved_totals import (
    merge_saved_totals,
    rank_saved_totals,
    write_store_reports_from_saved_totals,
)
from tillroll.measures import DAY_PROFIT, ITEM_QUANTITY, STORE_PROFIT
from tillroll.queries.catalog import QUERIES
from tillroll.session import build_session
from tillroll.sources.folders import ArgumentMismatchError
from tillroll.sources.records import MalformedRecordError
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines, read_numbered_lines, stream_lines
from tillroll.sources.totals_text import read_archive, read_runs
from tillroll.streaming import landing

_EXPECTED_FAILURES = (
    FileExistsError,
    ArchiveMismatchError,
    ArgumentMismatchError,
    ReportsFailedError,
    MalformedRecordError,
    PySparkException,
)

_log = logging.getLogger(__name__)


def _rank_saved_folders(
    spark: SparkSession, k: int, kind: str, folders: list[str], output: str
) -> DataFrame:
    """Re-rank saved totals of one kind, such as the out1 directories of earlier runs, with a new K."""
    return rank_saved_totals(read_runs(spark, kind, folders), k, output)


def _rank_archive(spark: SparkSession, k: int, archive: str, output: str) -> DataFrame:
    """Re-rank each run in an archive of saved totals with a new K."""
    return rank_saved_totals(read_archive(spark, archive), k, output)


def _print_archive_store_reports(
    spark: SparkSession, k: int, archive: str, store_path: str, output: str
) -> DataFrame:
    """Write the store report for each run in an archive of saved totals."""
    return write_store_reports_from_saved_totals(
        read_archive(spark, archive), read_lines(spark, store_path), k, output
    )


def _merge_archive(spark: SparkSession, archive: str, output: str) -> DataFrame:
    """Merge the runs in an archive of saved totals into the all-time totals."""
    return merge_saved_totals(read_archive(spark, archive), output)


def _validate_sales_files(
    spark: SparkSession, sales_path: str, output: str
) -> DataFrame:
    """Count the raw sales records that could make a report fail, and list them by file and line."""
    return validate_sales_records(read_numbered_lines(spark, sales_path), output).rows


def _stream_store_profit(
    spark: SparkSession, start: int, end: int, folder: str, output: str
) -> DataFrame:
    """Incrementally update profit per store from files that arrived since the last run."""
    return landing.maintain_store_profit_totals(
        stream_lines(spark, folder), start, end, output
    ).catch_up()


def _stream_day_profit(
    spark: SparkSession, start: int, end: int, folder: str, output: str
) -> DataFrame:
    """Incrementally update daily profit from files that arrived since the last run, and list late records.

    A file's modification time is its delivery time. Preserve timestamps when copying old files, or they count as late.
    """
    return landing.maintain_day_profit(
        stream_lines(spark, folder), start, end, output
    ).catch_up()


def _load_deduplicated(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load records from newly arrived files, dropping duplicates of records already seen."""
    return landing.load_distinct_records(stream_lines(spark, folder), output).catch_up()


def _archive_sales_files(
    spark: SparkSession, sales_path: str, output: str
) -> DataFrame:
    """Compact raw sales files into compressed archives, partitioned by file modification month."""
    return archive_deliveries(read_lines(spark, sales_path), output)


FILE_JOBS: dict[str, Callable[..., DataFrame]] = {
    "top-stores": partial(run_ranking_report, measure=STORE_PROFIT),
    "top-items": partial(run_ranking_report, measure=ITEM_QUANTITY),
    "top-days": partial(run_ranking_report, measure=DAY_PROFIT),
    "store-employees": run_store_report,
    "all-reports": run_all_reports,
    "refresh-warehouse": refresh_warehouse,
    "rank-totals": _rank_saved_folders,
    "rank-archive": _rank_archive,
    "store-employees-archive": _print_archive_store_reports,
    "merge-archive": _merge_archive,
    "validate-sales": _validate_sales_files,
    "load-sales": load_sales,
    "load-stores": load_stores,
    "load-distinct": _load_deduplicated,
    "archive-sales": _archive_sales_files,
    "sales-as-of": read_sales_as_of,
    "follow-stores": _stream_store_profit,
    "follow-days": _stream_day_profit,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, show the first rows of its result, and return the exit code."""
    arguments = vars(_build_parser().parse_args(argv))
    job, num_rows, save_path = (arguments.pop(name) for name in ("job", "show", "save"))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("tillroll").setLevel(logging.INFO)
    try:
        result_df = job(SparkSession.getActiveSession() or build_session(), **arguments)
        if save_path:
            result_df = write_table(result_df, save_path)
        if num_rows > 0:
            result_df.show(num_rows, truncate=False)
    except _EXPECTED_FAILURES as error:
        _log.error("tillroll: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillroll", description="Retail sales analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in FILE_JOBS.items():
        _add_job_arguments(subparsers.add_parser(name, help=_get_job_summary(job)), job)
    query_parser = subparsers.add_parser(
        "query", help="Run a standing query over a warehouse folder."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, job in QUERIES.items():
        _add_job_arguments(
            query_subparsers.add_parser(name, help=_get_job_summary(job)), job
        )
    return parser


def _get_job_summary(job: Callable[..., DataFrame]) -> str:
    if isinstance(job, partial):
        measure = job.keywords["measure"]
        return f"Rank {measure.key} by {measure.total} from raw sales text."
    return inspect.getdoc(job).splitlines()[0].replace("%", "%%")


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a job's required parameters as positional arguments, and those with defaults as options."""
    parser.description = (
        _get_job_summary(job) if isinstance(job, partial) else inspect.getdoc(job)
    )
    for name, parameter in inspect.signature(job).parameters.items():
        option = f"--{name.replace('_', '-')}"
        if parameter.annotation is bool:
            parser.add_argument(option, action="store_true")
        elif parameter.annotation == list[str]:
            parser.add_argument(name, nargs="+")
        elif (
            parameter.annotation in (int, str) and parameter.default is parameter.empty
        ):
            parser.add_argument(name, type=parameter.annotation)
        elif parameter.annotation in (int, str):
            parser.add_argument(
                option, type=parameter.annotation, default=parameter.default
            )
    parser.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="also write the result rows as a Parquet table"
    )
    parser.set_defaults(job=job)
