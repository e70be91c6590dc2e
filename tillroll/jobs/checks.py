"""Data quality checks for a delivery. Each reads its input once and writes the failing rows and a `summary.json`."""

import json
import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillroll.plans.deliveries import (
    RECONCILIATION_STATUSES,
    VALIDATION_ERRORS,
    compare_text_with_table,
    find_invalid_records,
)
from tillroll.sources import folders
from tillroll.sources.sales_text import split_records
from tillroll.sources.tables import write_table

SUMMARY_FILE = "summary.json"

_log = logging.getLogger(__name__)


class ValidationResult(NamedTuple):
    """The rows that failed a check, and summary counts over all checked rows."""

    rows: DataFrame
    counts: dict[str, int]


def validate_sales_records(lines_df: DataFrame, output: str) -> ValidationResult:
    """Write every record that could make a report fail to `<output>/quarantine`, with its location and errors."""
    observation = Observation()
    records_df = split_records(lines_df).observe(
        observation, F.count("*").alias("checked")
    )
    invalid_df = write_table(find_invalid_records(records_df), f"{output}/quarantine")
    errors = F.split("problems", ",")
    error_counts_df = invalid_df.agg(
        *(
            F.count_if(F.array_contains(errors, error)).alias(error)
            for error in VALIDATION_ERRORS
        )
    )
    return _write_summary(
        ValidationResult(
            invalid_df, observation.get | error_counts_df.first().asDict()
        ),
        output,
    )


def reconcile_text_with_table(
    lines_df: DataFrame, sales_df: DataFrame, output: str
) -> ValidationResult:
    """Write the sale keys whose raw text and table rows differ to `<output>/differences`."""
    observation = Observation()
    comparison_df = compare_text_with_table(lines_df, sales_df).observe(
        observation,
        *(
            F.count_if(F.col("agreement") == status).alias(status)
            for status in RECONCILIATION_STATUSES
        ),
    )
    differences_df = write_table(
        comparison_df.filter(F.col("agreement") == "differ").drop("agreement"),
        f"{output}/differences",
    )
    return _write_summary(ValidationResult(differences_df, observation.get), output)


def _write_summary(result: ValidationResult, output: str) -> ValidationResult:
    summary = json.dumps(result.counts)
    folders.write_note(result.rows.sparkSession, f"{output}/{SUMMARY_FILE}", summary)
    _log.info("%s: %s", output, summary)
    return result
