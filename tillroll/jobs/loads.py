"""Load raw text into typed tables. Every record is written either to the table or to its quarantine."""

from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.plans.deliveries import find_new_sales, validate_for_merge
from tillroll.plans.stores import employees_by_store, upsert_head_counts
from tillroll.schemas import STORE_DIM_KEY, SALES_SCHEMA, STORE_SCHEMA
from tillroll.sources import folders
from tillroll.sources.records import (
    REASON,
    RECORD,
    get_valid_records,
    get_rejected_records,
)
from tillroll.sources.sales_table import YEAR, append_sales, sort_for_write, read_sales
from tillroll.sources.sales_text import REPORT_FIELDS, SALES_LAYOUT, split_records
from tillroll.sources.store_text import parse_head_counts, parse_stores
from tillroll.sources.tables import (
    append_batch,
    batch_path,
    read_if_written,
    write_table,
)
from tillroll.sources.text import read_lines, stream_lines
from tillroll.sources.versions import VersionedTable
from tillroll.streaming.batches import StreamingJob
from tillroll.workspace import cached, materialize


def load_sales(spark: SparkSession, folder: str, output: str) -> DataFrame:
    """Load the raw files in `folder` into the sales table `<output>/sales`, and return the table.

    Processed files are checkpointed, so a rerun loads only new files.
    """
    table_path = f"{output}/sales"

    def load_batch(lines_df: DataFrame, batch_id: int) -> None:
        batch_name = f"load-{batch_id}"
        if not folders.exists(spark, batch_path(table_path, batch_name)):
            _load_lines(lines_df, output, batch_name)

    read_loaded_sales = partial(read_if_written, spark, table_path, SALES_SCHEMA)
    return StreamingJob(
        stream_lines(spark, folder),
        load_batch,
        read_loaded_sales,
        output,
        {"job": "load_sales"},
    ).catch_up()


def _load_lines(lines_df: DataFrame, output: str, batch_name: str) -> None:
    """Load one batch, parsing the text once: a single write partitions the records into accepted and rejected.

    Each row keeps its source file name, and its raw text if any field failed to parse.
    """
    spark = lines_df.sparkSession
    parsed_df = SALES_LAYOUT.screen(
        split_records(lines_df), REPORT_FIELDS, also=SALES_SCHEMA.names
    ).select(
        *SALES_SCHEMA.names,
        "file_name",
        F.when(SALES_LAYOUT.unreadable(*SALES_SCHEMA.names), F.col(RECORD)).alias(
            RECORD
        ),
        F.col(REASON).isNull().alias("accepted"),
    )
    with folders.scratch_in(spark, output) as staging_dir:
        sort_for_write(parsed_df, "accepted").write.partitionBy(
            "accepted", YEAR
        ).parquet(staging_dir)
        rejected_df = read_if_written(
            spark,
            f"{staging_dir}/accepted=false",
            parsed_df.select("file_name", RECORD).schema,
        )
        append_batch(
            get_rejected_records(SALES_LAYOUT.screen(rejected_df, REPORT_FIELDS)),
            f"{output}/quarantine",
            batch_name,
        )
        if folders.exists(spark, f"{staging_dir}/accepted=true"):
            folders.move(
                spark,
                f"{staging_dir}/accepted=true",
                batch_path(f"{output}/sales", batch_name),
            )


def load_stores(spark: SparkSession, path: str, output: str) -> DataFrame:
    """Load a raw store file into the table `<output>/stores`, and return it. Fails if the table already exists."""
    folders.fail_if_exists(spark, f"{output}/stores")
    stores_df = parse_stores(read_lines(spark, path))
    write_table(get_rejected_records(stores_df), f"{output}/quarantine", replace=True)
    return write_table(
        get_valid_records(stores_df).select(*STORE_SCHEMA.names), f"{output}/stores"
    )


def copy_sales(sales_df: DataFrame, output: str) -> None:
    """Initialize the sales table `<output>/sales` from already typed sales. Repeated calls are no-ops."""
    append_sales(sales_df, f"{output}/sales", "copy")


def append_new_sales(lines_df: DataFrame, output: str) -> DataFrame:
    """Append the delivered sales that are not yet in `<output>/sales`, and return the appended rows.

    The append is atomic, so a rerun sees either all of the rows or none.
    Invalid records are written to `<output>/quarantine`, unless already quarantined.
    """
    spark = lines_df.sparkSession
    batch_name = f"merge-{uuid4().hex}"
    table_path = f"{output}/sales"
    quarantine_path = f"{output}/quarantine"
    with cached(validate_for_merge(lines_df)) as records_df:
        rejected_df = get_rejected_records(records_df, "line_id", "record_no")
        quarantined_df = read_if_written(spark, quarantine_path, rejected_df.schema)
        append_batch(
            rejected_df.join(
                quarantined_df, ["file_name", "line_id", "record_no"], "anti"
            ),
            quarantine_path,
            batch_name,
        )
        append_sales(
            find_new_sales(
                get_valid_records(records_df), read_sales(spark, table_path)
            ),
            table_path,
            batch_name,
        )
    return read_sales(spark, batch_path(table_path, batch_name))


def merge_store_export(
    store_df: DataFrame, export_lines_df: DataFrame, output: str
) -> DataFrame:
    """Upsert an export into the versioned table `<output>/head_counts`, and return the merge outcome for each key.

    The first merge uses the head counts in `store_df` as its base; later merges use the existing table.
    """
    spark = store_df.sparkSession
    table = VersionedTable(spark, f"{output}/head_counts")
    export_df = parse_head_counts(export_lines_df)
    current_df = table.read() if table.exists() else employees_by_store(store_df)
    merged_df = materialize(
        upsert_head_counts(current_df, employees_by_store(get_valid_records(export_df)))
    )
    VersionedTable(spark, f"{output}/quarantine").publish(
        get_rejected_records(export_df)
    )
    table.publish(merged_df.select(STORE_DIM_KEY, "employees"))
    return merged_df
