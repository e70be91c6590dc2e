"""Saved totals, stored as one tab-separated key and total per line.

An archive partitions them by run and kind, for example `run_id=7/kind=store_profit`.
"""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

from tillroll.functions.conditions import matching_condition_names
from tillroll.functions.fields import build_safe_cast_sql, split_words
from tillroll.operators.partitioning import get_shuffle_partitions
from tillroll.operators.totals import round_cents
from tillroll.schemas import KEY_TYPE, MONEY_TYPE, TEXT_TYPE, TOTAL_TYPE, columns
from tillroll.sources.folders import exists, list_names
from tillroll.sources.records import (
    REASON,
    RECORD,
    MalformedRecordError,
    with_columns_evaluated_once,
)
from tillroll.sources.tables import create_empty_df
from tillroll.sources.text import LINE_END, read_lines, restored_as_files, write_lines

RUN_KEY = ("run_id", "kind")


def write_totals(totals: DataFrame, path: str, replace: bool = False) -> None:
    """Atomically write a two-column DataFrame of keys and totals as tab-separated text."""
    key, total = (F.col(name).cast("string") for name in totals.columns)
    write_lines(totals.select(F.concat_ws("\t", key, total)), path, replace=replace)


def read_totals(
    spark: SparkSession, path: str, total_type: DataType = TOTAL_TYPE
) -> DataFrame:
    """Read the exact `group_key` and `total` written by `write_totals`. Reading fails on a malformed line."""
    return spark.read.csv(
        path, columns(group_key=KEY_TYPE, total=total_type), sep="\t", mode="FAILFAST"
    )


def parse_totals(lines_df: DataFrame) -> DataFrame:
    """Parse non-blank lines into `group_key` and `total`, adding the raw text and rejection reason if malformed.

    Legacy runs summed in floating point and produced totals such as `15.500000000000002` and `-3.6E-12`,
    so totals are parsed as doubles and then rounded to cents. Tokens after the second are ignored.
    """
    key_expr = "get(words, 0)"
    total_expr = "get(words, 1)"
    parsed_df = with_columns_evaluated_once(
        lines_df.withColumn("words", split_words("line")),
        "size(words) = 0 AS blank",
        f"{build_safe_cast_sql(key_expr, KEY_TYPE)} AS group_key",
        f"{build_safe_cast_sql(total_expr, DoubleType())} AS total",
    )
    # Amounts must be below 10^16 in magnitude. A double is too imprecise only at that boundary, so check the decimal there.
    is_in_range = F.expr(
        f"abs(total) < 1e16 OR {build_safe_cast_sql(total_expr, MONEY_TYPE)} IS NOT NULL"
    )
    reason = matching_condition_names(
        {"key": F.col("group_key").isNull(), "total": F.col("total").isNull()}
    )
    validated_df = (
        parsed_df.filter(~F.col("blank"))
        .withColumn("total", F.when(is_in_range, F.col("total")))
        .withColumns(
            {REASON: reason, RECORD: F.when(reason.isNotNull(), F.col("line"))}
        )
    )
    return round_cents(validated_df.drop("line", "words", "blank"), "total")


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read every `line` of an archive, with its `run_id`, `kind` and `file_name`."""
    if exists(spark, archive_path) and not list_names(spark, archive_path, "run_id="):
        if not read_lines(spark, archive_path).isEmpty():
            raise MalformedRecordError(
                f"{archive_path} holds no folders such as run_id=7/kind=store_profit."
            )
        return create_empty_df(
            spark,
            columns(
                run_id=KEY_TYPE, kind=TEXT_TYPE, file_name=TEXT_TYPE, line=TEXT_TYPE
            ),
        )
    text_df = spark.read.schema("value string, run_id bigint, kind string").text(
        archive_path, lineSep=LINE_END
    )
    return text_df.select(
        "run_id",
        F.coalesce(F.url_decode("kind"), F.lit("")).alias("kind"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )


def read_runs(spark: SparkSession, kind: str, run_paths: Sequence[str]) -> DataFrame:
    """Read standalone directories of one `kind` into the `read_archive` schema, numbering the runs from 1."""
    run_dfs = (
        read_lines(spark, run_path).select(
            F.lit(run_id).cast(KEY_TYPE).alias("run_id"),
            F.lit(kind).alias("kind"),
            "file_name",
            "line",
        )
        for run_id, run_path in enumerate(run_paths, start=1)
    )
    return reduce(DataFrame.union, run_dfs)


def with_path_safe_kind(df: DataFrame) -> DataFrame:
    """URL-encode `kind` so that it is a safe partition value on any file system. The standard kinds are unchanged."""
    return df.withColumn("kind", F.url_encode("kind"))


def temporary_archive(lines_df: DataFrame) -> AbstractContextManager[str]:
    """Return a context manager that exports a table of saved totals lines as a temporary archive.

    Small runs are written as one file and large runs as many. Embedded line feeds count as whitespace
    and are replaced with spaces so that they do not split the line.
    """
    sanitized_df = lines_df.withColumn(
        "line", F.replace("line", F.lit(LINE_END), F.lit(" "))
    )
    repartitioned_df = sanitized_df.repartitionByRange(
        get_shuffle_partitions(lines_df), *RUN_KEY, "line_id"
    )
    return restored_as_files(with_path_safe_kind(repartitioned_df), RUN_KEY)
