"""Test helpers for building small tables and files and for reading job output."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from tillroll.schemas import (
    DAY,
    HEAD_COUNT,
    ITEM,
    STORE_DIM_KEY,
    PROFIT,
    QUANTITY,
    SALES_SCHEMA,
    STORE,
    TICKET,
)

_COLUMN_ALIASES = {
    "day": DAY,
    "item": ITEM,
    "store": STORE,
    "ticket": TICKET,
    "quantity": QUANTITY,
    "profit": PROFIT,
}


def make_sale_row(**values: object) -> dict:
    """Build a sales or change row. The six main columns accept short aliases, and omitted columns are null."""
    return {_COLUMN_ALIASES.get(name, name): value for name, value in values.items()}


def make_store_row(
    store_key: int | None, head_count: int | None, **values: object
) -> dict:
    """Build a row of the store dimension table."""
    return {STORE_DIM_KEY: store_key, HEAD_COUNT: head_count, **values}


def make_raw_record(**values: object) -> str:
    """Build a pipe-delimited sales record with the given fields written verbatim and the rest empty."""
    row = make_sale_row(**values)
    return "".join(f"{row.get(name, '')}|" for name in SALES_SCHEMA.names)


def make_arrow_table(schema: StructType, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from rows. Decimal values may be given as strings or integers."""
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    converted_rows = [
        {
            name: (
                Decimal(value) if name in decimal_cols and value is not None else value
            )
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(converted_rows, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, schema: StructType | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Build a DataFrame from rows given as dicts or tuples."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(make_arrow_table(schema, dict_rows), schema)


def make_sales_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return make_df(spark, SALES_SCHEMA, list(rows))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in ascending order, nulls first, with decimals as strings so that their scale is checked too."""
    sorted_rows = sorted(
        df.collect(), key=lambda row: [(value is not None, value) for value in row]
    )
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in sorted_rows
    ]


def write_text_file(directory: Path, file_name: str, lines: list[str]) -> str:
    """Write a text file into a directory and return the directory path."""
    directory.mkdir(parents=True, exist_ok=True)
    (directory / file_name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_output_lines(output_dir: Path | str) -> list[str]:
    """Read the lines of all part files in an output directory, in file name order."""
    assert Path(output_dir).is_dir()
    return [
        line
        for part_file in sorted(Path(output_dir).glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def list_files(directory: Path | str) -> set[Path]:
    """List part files recursively. Spark uses new names on each write, so an equal set means nothing was rewritten."""
    return set(Path(directory).rglob("part-*"))


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan without truncation."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
