"""Raw store files. Each line is one record, and fields may contain spaces."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.schemas import HEAD_COUNT, STORE_DIM_KEY, STORE_SCHEMA
from tillroll.sources.records import RECORD, RecordLayout, require_valid_records
from tillroll.sources.text import read_lines

STORE_LAYOUT = RecordLayout(
    STORE_SCHEMA, {STORE_DIM_KEY: "store", HEAD_COUNT: "head_count"}
)

_REPORT_FIELDS = (STORE_DIM_KEY, HEAD_COUNT)


def parse_stores(
    lines_df: DataFrame, columns: Sequence[str] = tuple(STORE_SCHEMA.names)
) -> DataFrame:
    """Parse each line into typed `columns`, with a rejection `reason` if the key or employee count is malformed."""
    return STORE_LAYOUT.screen(
        lines_df.withColumnRenamed("line", RECORD), _REPORT_FIELDS, also=columns
    )


def parse_head_counts(lines_df: DataFrame) -> DataFrame:
    """Parse and validate only the store key and employee count.

    The reports skip empty lines and lines with an empty employee count, regardless of their key.
    """
    stores_df = parse_stores(_drop_empty_lines(lines_df), _REPORT_FIELDS)
    return stores_df.filter(
        F.col(HEAD_COUNT).isNotNull() | STORE_LAYOUT.unreadable(HEAD_COUNT)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read stores from a raw text file or directory. Reading fails if a key or employee count is malformed."""
    return require_valid_records(
        parse_stores(_drop_empty_lines(read_lines(spark, path)))
    ).select(*STORE_SCHEMA.names)


def _drop_empty_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter(F.col("line") != "")
