"""Raw sales files. Records are separated by whitespace, so a line may contain zero or hundreds of them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import build_safe_cast_sql, split_words
from tillroll.schemas import (
    DAY,
    ITEM,
    KEY_TYPE,
    PROFIT,
    QUANTITY,
    SALES_SCHEMA,
    STORE,
    TICKET,
)
from tillroll.sources.records import (
    RECORD,
    RecordLayout,
    require_valid_records,
    with_columns_evaluated_once,
)
from tillroll.sources.text import read_lines, write_lines

SALES_LAYOUT = RecordLayout(
    SALES_SCHEMA,
    {
        DAY: "date",
        ITEM: "item",
        STORE: "store",
        TICKET: "ticket",
        QUANTITY: "quantity",
        PROFIT: "profit",
    },
)

# Fields used by at least one report. A record is valid for loading if each of them is empty or parseable.
REPORT_FIELDS = (DAY, ITEM, STORE, QUANTITY, PROFIT)

FIRST_FIELD = f"substring_index({RECORD}, '|', 1)"


def split_records(lines_df: DataFrame) -> DataFrame:
    """Explode lines into one row per record, with `record_text`, a 1-based `record_no` and the line's other columns."""
    records_df = lines_df.select(
        "*", F.posexplode(split_words("line")).alias("record_no", RECORD)
    ).drop("line")
    return records_df.withColumn("record_no", F.col("record_no") + 1)


def parse_sales(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse lines into records with `columns` as typed values. Other fields are never cast."""
    return SALES_LAYOUT.parse(split_records(lines_df), columns)


def parse_sales_between(
    lines_df: DataFrame, columns: Sequence[str], start: int, end: int
) -> DataFrame:
    """Parse the records dated `start` to `end`, plus those with a malformed date.

    The date is parsed first so that other records are filtered out before being split into fields.
    """
    day_expr = build_safe_cast_sql(FIRST_FIELD, KEY_TYPE)
    dated_df = with_columns_evaluated_once(
        split_records(lines_df), f"{day_expr} AS {DAY}"
    )
    date_filter = F.coalesce(F.col(DAY).between(start, end), F.expr(FIRST_FIELD) != "")
    return SALES_LAYOUT.parse(
        dated_df.filter(date_filter), [name for name in columns if name != DAY]
    )


def read_store_sales(
    spark: SparkSession, path: str, columns: Sequence[str] = tuple(SALES_SCHEMA.names)
) -> DataFrame:
    """Read sales from a raw text file or directory, for ad hoc analysis.

    Reading fails if a report field in `columns` is malformed. Other malformed values become null.
    """
    validated_columns = [name for name in REPORT_FIELDS if name in columns]
    validated_df = SALES_LAYOUT.screen(
        split_records(read_lines(spark, path)), validated_columns, also=columns
    )
    return require_valid_records(validated_df).select(*columns)


def write_store_sales(sales_df: DataFrame, path: str) -> None:
    """Atomically write sales as raw text that round-trips through `read_store_sales`. Fails if `path` exists."""
    write_lines(sales_df.select(SALES_LAYOUT.render().alias("line")), path)
