"""End-to-end warehouse refresh: merge the landed sales, apply corrections, and run the reports."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.jobs.all_reports import run_reports_from_table
from tillroll.jobs.reports import QUARANTINE_DIR
from tillroll.plans.changes import apply_changes
from tillroll.plans.deliveries import find_new_sales, validate_for_merge
from tillroll.schemas import SALES_SCHEMA, SALES_CHANGES_SCHEMA
from tillroll.sources import folders
from tillroll.sources.records import get_valid_records, get_rejected_records
from tillroll.sources.sales_table import YEAR, sort_for_write
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_numbered_lines
from tillroll.workspace import cached


def refresh_warehouse(
    spark: SparkSession,
    k: int,
    start: int,
    end: int,
    sales_table: str,
    changes_table: str,
    sales_path: str,
    store_path: str,
    output: str,
) -> DataFrame:
    """Write the merged and corrected sales to `<output>/sales`, and all four reports alongside it.

    Landed sales missing from the table are deduplicated, keeping the first valid record by file path and position;
    invalid records go to `<output>/quarantine`. Changes are applied last, so a delivery cannot restore a cancelled
    sale. The inputs are not modified. Each output is computed in full from the inputs and reused until they change,
    so the job is idempotent and safe to restart.
    """
    table_path = f"{output}/sales"

    def write_corrected_sales(staging_dir: str) -> None:
        sales_df = (
            spark.read.schema(SALES_SCHEMA)
            .parquet(sales_table)
            .select(*SALES_SCHEMA.names)
        )
        changes_df = spark.read.schema(SALES_CHANGES_SCHEMA).parquet(changes_table)
        lines_df = read_numbered_lines(spark, sales_path).withColumn(
            "line_id", F.struct("file_path", "line_id")
        )
        with cached(validate_for_merge(lines_df)) as records_df:
            write_table(
                get_rejected_records(records_df, "line_id.line_id", "record_no"),
                f"{output}/{QUARANTINE_DIR}",
                replace=True,
            )
            corrected_df = apply_changes(
                sales_df.union(find_new_sales(get_valid_records(records_df), sales_df)),
                changes_df,
            )
            sort_for_write(corrected_df).write.partitionBy(YEAR).parquet(staging_dir)

    input_fingerprint = json.dumps(
        [
            folders.fingerprint(spark, path)
            for path in (sales_table, changes_table, sales_path)
        ]
    )
    folders.publish_if_stale(
        spark, table_path, input_fingerprint, write_corrected_sales
    )
    return run_reports_from_table(spark, k, start, end, table_path, store_path, output)
