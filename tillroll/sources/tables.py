"""Parquet tables that are written once or appended in batches."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tillroll.sources import folders
from tillroll.workspace import get_shared_folder

# A stream processes its backlog in micro-batches of this size, so completed batches survive an interruption.
STREAM_BATCH_BYTES = 256 * 1024**3


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that accepts files of any age. By default, Spark skips files a week older than the newest."""
    return spark.readStream.options(
        maxBytesPerTrigger=STREAM_BATCH_BYTES, maxFileAge="36500d"
    )


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), replace: bool = False
) -> DataFrame:
    """Atomically write `df` to `path` and return a DataFrame that reads it back."""
    _publish(df, path, partition_by, replace)
    written_df = df.sparkSession.read.schema(df.schema).parquet(path)
    return written_df.select(*df.columns) if partition_by else written_df


@contextmanager
def loop_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that materializes a loop iteration as a table in the shared directory, deleted on exit.

    A checkpoint would retain Spark's size estimate. Each join multiplies these estimates, so after a few iterations
    computing them takes longer than the job itself. Reading from a table resets the statistics to the actual size.
    """
    with folders.scratch_in(spark, get_shared_folder(spark)) as temp_dir:
        paths = (f"{temp_dir}/{iteration}" for iteration in count())

        def save_iteration(df: DataFrame) -> DataFrame:
            df.write.parquet(path := next(paths))
            return spark.read.schema(df.schema).parquet(path)

        yield save_iteration


def batch_path(table_path: str, batch_id: str | int) -> str:
    """Return the partition directory for one batch of an append-only table."""
    return f"{table_path}/batch={batch_id}"


def append_batch(
    df: DataFrame,
    table_path: str,
    batch_id: str | int,
    partition_by: Sequence[str] = (),
) -> None:
    """Append `df` to the table idempotently, skipping the write if the batch already exists."""
    path = batch_path(table_path, batch_id)
    if not folders.exists(df.sparkSession, path):
        _publish(df, path, partition_by, replace=False)


def read_if_written(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of `schema` from the table at `path`, or return an empty DataFrame if it does not exist."""
    if not folders.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so that it can eliminate joins and unions with it."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def _publish(
    df: DataFrame, path: str, partition_by: Sequence[str], replace: bool
) -> None:
    with folders.publishing(df.sparkSession, path, replace) as staging_path:
        df.write.partitionBy(*partition_by).parquet(staging_path)
