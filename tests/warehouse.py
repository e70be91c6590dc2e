"""Helpers for running SQL on a warehouse directory in DuckDB and comparing the results with Spark's."""

from collections import Counter
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPE_NAMES = {
    "integer": "int",
    "varchar": "string",
    "timestamp": "timestamp_ntz",
}


def connect_duckdb(data_dir: Path | str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def fetch_sql_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(statement).fetchall()


def assert_matches_sql(
    result_df: DataFrame, data_dir: Path | str, statement: str
) -> None:
    """Assert that the schema and rows match the SQL result: floats to nine significant digits, the rest exactly."""
    sql_schema = fetch_sql_rows(data_dir, f"DESCRIBE {statement}")
    expected_dtypes = [
        (name, _SPARK_TYPE_NAMES.get(sql_type.lower(), sql_type.lower()))
        for name, sql_type, *_ in sql_schema
    ]
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"

    actual = _to_multiset(result_df.collect())
    expected = _to_multiset(fetch_sql_rows(data_dir, statement))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"


def _to_multiset(rows: list[tuple]) -> Counter:
    return Counter(
        tuple(f"{value:.9g}" if isinstance(value, float) else value for value in row)
        for row in rows
    )
