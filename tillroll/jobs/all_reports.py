"""Restartable job that builds all four reports from a single scan of the sales.

After each output directory is written, it gets a completion marker recording the arguments and input
fingerprints used to build it. A restart skips directories whose marker matches and rebuilds the rest.
"""

import json
import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.reports import QUARANTINE_DIR, REPORT_DIR, TOTALS_DIR
from tillroll.measures import MEASURES, STORE_PROFIT, STORE_REPORT, Measure
from tillroll.operators.ranking import RANK
from tillroll.plans.report_lines import format_store_report, format_top_k
from tillroll.plans.stores import build_store_report
from tillroll.plans.totals import (
    to_measure_schema,
    extract_measure_totals,
    tally_text,
    compute_totals_by_kind,
)
from tillroll.schemas import TOTAL_TYPE
from tillroll.sources import folders
from tillroll.sources.records import REASON, get_valid_records, get_rejected_records
from tillroll.sources.sales_table import read_sales_between
from tillroll.sources.store_text import parse_head_counts
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines, write_report
from tillroll.sources.totals_text import read_totals, write_totals
from tillroll.workspace import materialize

FINISHED_NOTE = "_FINISHED"

_MEASURE_OF = {
    **{measure.report: measure for measure in MEASURES},
    STORE_REPORT: STORE_PROFIT,
}

_log = logging.getLogger(__name__)


class ReportsFailedError(RuntimeError):
    """Raised when one or more reports fail. The others are complete and are reused on restart."""


def run_all_reports(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_path: str,
    store_path: str,
    output: str,
) -> DataFrame:
    """Bring `<output>/<report>/{out1,out2,quarantine}` up to date, and return the rows of all reports."""
    sales_metadata = {
        "start": start,
        "end": end,
        "sales": folders.fingerprint(spark, sales_path),
    }
    run = _Run(
        spark, k, store_path, output, sales_metadata, (QUARANTINE_DIR, TOTALS_DIR)
    )
    return _run_pending_reports(
        run,
        lambda measures: tally_text(
            read_lines(spark, sales_path), measures, start, end
        ),
    )


def run_reports_from_table(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    table: str,
    store_path: str,
    output: str,
) -> DataFrame:
    """Run all reports from a typed sales table, which has no malformed records to quarantine."""

    def aggregate_sales(measures: Sequence[Measure]) -> DataFrame:
        totals_df = compute_totals_by_kind(
            read_sales_between(spark, table, start, end), measures
        )
        return totals_df.withColumn(REASON, F.lit(None).cast("string"))

    sales_metadata = {
        "start": start,
        "end": end,
        "table": folders.fingerprint(spark, table),
    }
    return _run_pending_reports(
        _Run(spark, k, store_path, output, sales_metadata, (TOTALS_DIR,)),
        aggregate_sales,
    )


def _run_pending_reports(
    run: "_Run", aggregate_sales: Callable[[Sequence[Measure]], DataFrame]
) -> DataFrame:
    pending_measures = {
        measure for name, measure in _MEASURE_OF.items() if run.needs_sales(name)
    }
    measures = [measure for measure in MEASURES if measure in pending_measures]
    aggregated_df = materialize(aggregate_sales(measures)) if measures else None

    with ThreadPoolExecutor(len(_MEASURE_OF)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(run.spark)(run.finish), name, aggregated_df
            )
            for name in _MEASURE_OF
        }
    failures = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    for name, failure in failures.items():
        _log.error("Report %s failed.", name, exc_info=failure)
    if failures:
        raise ReportsFailedError(
            f"These reports failed: {', '.join(failures)}."
        ) from next(iter(failures.values()))
    return reduce(DataFrame.union, (future.result() for future in futures.values()))


@dataclass(frozen=True)
class _Run:
    """A single job run. `sales_basis` is the marker metadata for the sales: the date range and input fingerprint."""

    spark: SparkSession
    k: int
    store_path: str
    output: str
    sales_basis: dict
    from_sales: Sequence[str]

    def needs_sales(self, name: str) -> bool:
        """Return whether the report has a missing or stale output that requires scanning the sales."""
        return not all(
            self._is_finished(f"{name}/{subdir}", self.sales_basis)
            for subdir in self.from_sales
        )

    def finish(self, name: str, aggregated_df: DataFrame | None) -> DataFrame:
        """Write the report's missing or stale outputs, and return its rows computed from the saved totals."""
        measure = _MEASURE_OF[name]
        if self.needs_sales(name):
            if QUARANTINE_DIR in self.from_sales:
                rejected_df = get_rejected_records(
                    aggregated_df.filter(F.col("kind") == measure.kind), "records"
                )
                self._ensure(
                    f"{name}/{QUARANTINE_DIR}",
                    self.sales_basis,
                    write_table,
                    rejected_df,
                )
            self._ensure(
                f"{name}/{TOTALS_DIR}",
                self.sales_basis,
                write_totals,
                extract_measure_totals(aggregated_df, measure),
            )

        totals_df = to_measure_schema(
            read_totals(
                self.spark, f"{self.output}/{name}/{TOTALS_DIR}", measure.total_type
            ),
            measure,
        )
        report_metadata = {**self.sales_basis, "k": self.k}
        if name == STORE_REPORT:
            store_metadata = {
                "stores": folders.fingerprint(self.spark, self.store_path)
            }
            stores_df = materialize(
                parse_head_counts(read_lines(self.spark, self.store_path))
            )
            self._ensure(
                f"{name}/store_{QUARANTINE_DIR}",
                store_metadata,
                write_table,
                get_rejected_records(stores_df),
            )
            report_df = format_store_report(
                build_store_report(totals_df, get_valid_records(stores_df), self.k)
            )
            report_metadata.update(store_metadata)
        else:
            report_df = format_top_k(totals_df, measure, self.k).withColumn(
                "employees", F.lit(None).cast("bigint")
            )
        self._ensure(f"{name}/{REPORT_DIR}", report_metadata, write_report, report_df)

        return report_df.select(
            F.lit(name).alias("report"),
            RANK,
            F.col(measure.key).alias("group_key"),
            F.col(measure.total).cast(TOTAL_TYPE).alias("total"),
            "employees",
        )

    def _is_finished(self, subdir: str, metadata: dict) -> bool:
        return folders.read_small_file(
            self.spark, f"{self.output}/{subdir}/{FINISHED_NOTE}"
        ) == json.dumps(metadata)

    def _ensure(
        self,
        subdir: str,
        metadata: dict,
        write_fn: Callable[..., object],
        df: DataFrame,
    ) -> None:
        if not self._is_finished(subdir, metadata):
            write_fn(df, f"{self.output}/{subdir}", replace=True)
            folders.write_note(
                self.spark,
                f"{self.output}/{subdir}/{FINISHED_NOTE}",
                json.dumps(metadata),
            )
