"""The typed sales table, appended in batches. Each batch is partitioned by year, and its files are sorted by day.

Date range filters skip years through partition pruning and days through Parquet statistics. With so few
partitions, each task can write its own rows without creating many small files. Loading therefore needs
no shuffle, and a day with a third of all sales causes no task skew.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from tillroll.functions.dates import day_of, to_calendar_day
from tillroll.operators.totals import filter_date_range
from tillroll.schemas import DAY, SALES_SCHEMA
from tillroll.sources.tables import append_batch

YEAR = "sold_year"

_STORAGE_SCHEMA = StructType([*SALES_SCHEMA, StructField(YEAR, IntegerType())])


def with_year(sales_df: DataFrame) -> DataFrame:
    """Add the year partition column."""
    return sales_df.withColumn(YEAR, F.year(to_calendar_day(F.col(DAY))))


def sort_for_write(sales_df: DataFrame, *outer_partition_columns: str) -> DataFrame:
    """Add the year column and sort within partitions by `outer_partition_columns`, year and day."""
    return with_year(sales_df).sortWithinPartitions(*outer_partition_columns, YEAR, DAY)


def append_sales(sales_df: DataFrame, table_path: str, batch_id: str | int) -> None:
    """Append dated sales to the table, unless the batch already exists."""
    append_batch(sort_for_write(sales_df), table_path, batch_id, [YEAR])


def read_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """Read all sales from the table, or from one of its batch directories."""
    return _read_with_year(spark, table_path).drop(YEAR)


def read_sales_between(
    spark: SparkSession, table_path: str, start: int, end: int
) -> DataFrame:
    """Read the sales dated `start` to `end`, pruning year partitions if the table has them."""
    year_filter = (
        F.col(YEAR).between(day_of(start).year, day_of(end).year) | F.col(YEAR).isNull()
    )
    return filter_date_range(
        _read_with_year(spark, table_path).filter(year_filter), DAY, start, end
    ).drop(YEAR)


def _read_with_year(spark: SparkSession, table_path: str) -> DataFrame:
    return (
        spark.read.schema(_STORAGE_SCHEMA)
        .parquet(table_path)
        .select(*_STORAGE_SCHEMA.names)
    )
