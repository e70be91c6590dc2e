"""Readers for warehouse tables, whether supplied externally or written by the load and correction jobs."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillroll.schemas import TABLE_SCHEMAS
from tillroll.sources import folders
from tillroll.sources.sales_table import read_sales_between
from tillroll.sources.tables import create_file_stream_reader
from tillroll.sources.text import mirror_as_files, restored_as_files, escape_trailing_cr
from tillroll.sources.versions import VersionedTable

# Maps each table name to its subfolder in a job's output folder.
_OUTPUT_FOLDER_NAMES = {"store_sales": "sales", "store": "stores"}


def resolve_table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the file or folder `<data_dir>/<name>.parquet`, falling back to a job's output under `data_dir`."""
    supplied_path = f"{data_dir}/{name}.parquet"
    if name not in _OUTPUT_FOLDER_NAMES or folders.exists(spark, supplied_path):
        return supplied_path
    output_path = f"{data_dir}/{_OUTPUT_FOLDER_NAMES[name]}"
    return VersionedTable(spark, output_path).current_folder() or (
        output_path if folders.exists(spark, output_path) else supplied_path
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the warehouse table `name`, which may be partitioned by any of its columns."""
    return (
        spark.read.schema(TABLE_SCHEMAS[name])
        .parquet(resolve_table_path(spark, data_dir, name))
        .selectExpr(*TABLE_SCHEMAS[name].names)
    )


def read_sales_for_range(
    spark: SparkSession, data_dir: str, start: int, end: int
) -> DataFrame:
    """Read sales for a report on `start` to `end`, pruning year partitions if any. Callers must still filter by date."""
    path = resolve_table_path(spark, data_dir, "store_sales")
    if path.endswith(".parquet"):
        return spark.read.schema(TABLE_SCHEMAS["store_sales"]).parquet(path)
    return read_sales_between(spark, path, start, end)


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw lines that has no source file column, adding each row's Parquet file as `file_name`."""
    return read_table(spark, data_dir, name).select("*", "_metadata.file_name")


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a warehouse table as a stream: existing files first, then new files as they arrive."""
    path = resolve_table_path(spark, data_dir, name)
    # The file source accepts a single file only as a glob, but partition discovery requires a plain path.
    source_path = (
        f"{data_dir}/{{{name}.parquet}}" if folders.is_file(spark, path) else path
    )
    return (
        create_file_stream_reader(spark)
        .schema(TABLE_SCHEMAS[name])
        .parquet(source_path)
        .selectExpr(*TABLE_SCHEMAS[name].names)
    )


def stream_resumable_table(
    spark: SparkSession, data_dir: str, name: str, output: str
) -> DataFrame:
    """Stream a table for a job that resumes from `output`. Raise if the previous run used a different table."""
    table_path = folders.qualify_path(spark, resolve_table_path(spark, data_dir, name))
    folders.require_same_arguments(spark, f"{output}/input", {"table": table_path})
    return stream_table(spark, data_dir, name)


@contextmanager
def landed_for_now(
    spark: SparkSession, data_dir: str, name: str, files: str = ""
) -> Iterator[str]:
    """Yield `files` if given, otherwise a temporary folder with the table's lines exported as text files."""
    if files:
        yield files
    else:
        with restored_as_files(read_table(spark, data_dir, name)) as folder:
            yield folder


def landed_as_it_stands(
    spark: SparkSession, data_dir: str, name: str, folder: str, in_order: bool = False
) -> str:
    """Export a table's lines as text files in `folder`, rewriting the whole export if any source file has changed.

    With `in_order`, reading the files in name order yields the lines sorted by `line_id`.
    """

    def write_lines(staging_path: str) -> None:
        lines_df = read_table(spark, data_dir, name)
        (lines_df.orderBy("line_id") if in_order else lines_df).select(
            escape_trailing_cr()
        ).write.text(staging_path)

    folders.publish_if_stale(
        spark,
        folder,
        folders.fingerprint(spark, resolve_table_path(spark, data_dir, name)),
        write_lines,
    )
    return folder


def mirror_append_only_table(
    spark: SparkSession, data_dir: str, name: str, folder: str
) -> str:
    """Mirror an append-only table's lines as text files under `folder`. Raise if it mirrors a different table."""
    return mirror_as_files(
        stream_resumable_table(spark, data_dir, name, folder), folder
    )
