"""Readers and writers for directories of headerless UTF-8 text files."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import lookup_join
from tillroll.operators.ranking import sort_by_rank
from tillroll.sources import folders
from tillroll.sources.tables import create_file_stream_reader
from tillroll.workspace import materialize, get_shared_folder

# Lines end with LF or CRLF. Any other carriage return is treated as data.
LINE_END = "\n"
_CARRIAGE_RETURN = "\r"

REPORT_LINE = "report_line"


def read_lines(spark: SparkSession, path: str, *metadata_fields: str) -> DataFrame:
    """Read each `line` and its `file_name` from a file, directory or glob pattern, plain or compressed.

    `delivered_at` is the file's modification time. `metadata_fields` selects extra fields from Spark's `_metadata`.
    """
    text_df = spark.read.text(path, lineSep=LINE_END, recursiveFileLookup=True)
    return _with_file_metadata(
        text_df, *(f"_metadata.{name}" for name in metadata_fields)
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines like `read_lines`, adding `file_path` and the 1-based line number within the file as `line_id`.

    Large files are split across tasks, so the lines in each split are counted first. The lines are materialized
    because a second read could produce different splits if the cluster has been resized.
    """
    split_keys = ["file_path", "file_block_start"]
    lines = materialize(
        read_lines(spark, path, *split_keys).withColumn(
            "_position", F.monotonically_increasing_id()
        )
    )
    preceding_window = (
        Window.partitionBy("file_path")
        .orderBy("file_block_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.zeroifnull(F.sum("_lines").over(preceding_window)) - F.col("_first") + 1
    split_stats_df = lines.groupBy(*split_keys).agg(
        F.min("_position").alias("_first"), F.count("*").alias("_lines")
    )
    joined_df = lookup_join(
        lines, split_stats_df.select(*split_keys, offset.alias("_shift")), split_keys
    )
    line_id = (F.col("_position") + F.col("_shift")).alias("line_id")
    return joined_df.select("file_path", "file_name", "delivered_at", line_id, "line")


def stream_lines(spark: SparkSession, directory: str) -> DataFrame:
    """Read lines like `read_lines`, but as a stream that ingests new files as they arrive."""
    return _with_file_metadata(
        create_file_stream_reader(spark).text(
            directory, lineSep=LINE_END, recursiveFileLookup=True
        )
    )


def write_lines(
    lines: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> None:
    """Atomically write the single non-partition column of `lines` as text files."""
    with folders.publishing(lines.sparkSession, path, replace) as staging_path:
        lines.write.partitionBy(*partition_by).text(staging_path)


def write_report(
    report: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    replace: bool = False,
) -> None:
    """Atomically write `report_line` so that each directory's files, read in name order, are sorted by `place`."""
    lines = sort_by_rank(report, partition_by).select(*partition_by, REPORT_LINE)
    write_lines(lines, path, partition_by, replace)


@contextmanager
def restored_as_files(
    lines: DataFrame, partition_by: Sequence[str] = ()
) -> Iterator[str]:
    """Export the `line` column to temporary text files and yield their directory, which is deleted on exit.

    The warehouse stores landed files as tables of lines; this lets file-based jobs run on those tables.
    """
    spark = lines.sparkSession
    with folders.scratch_in(spark, get_shared_folder(spark)) as temp_dir:
        lines.select(*partition_by, escape_trailing_cr()).write.partitionBy(
            *partition_by
        ).text(temp_dir)
        yield temp_dir


def mirror_as_files(lines: DataFrame, directory: str) -> str:
    """Incrementally export the `line` column of a streaming table as text under `directory` and return the output path.

    This is for jobs that track which files they have processed: later calls append only the table's new lines.
    """
    writer = lines.select(escape_trailing_cr()).writeStream.trigger(availableNow=True)
    writer.start(
        f"{directory}/files", "text", checkpointLocation=f"{directory}/checkpoint"
    ).awaitTermination()
    return f"{directory}/files"


def escape_trailing_cr() -> Column:
    """Return `line` with a trailing carriage return doubled, so that it survives a write/read round trip."""
    line = F.col("line")
    return F.when(
        line.endswith(_CARRIAGE_RETURN), F.concat(line, F.lit(_CARRIAGE_RETURN))
    ).otherwise(line)


def _with_file_metadata(text_df: DataFrame, *extra_columns: str) -> DataFrame:
    line = F.col("value")
    return text_df.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("delivered_at"),
        F.when(line.endswith(_CARRIAGE_RETURN), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
        *extra_columns,
    )
