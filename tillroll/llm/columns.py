"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sanitize_text(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def select_with_non_null_id(docs: DataFrame, *columns: Column) -> DataFrame:
    """Select `doc_id` and the given columns, dropping rows with a null id."""
    return docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), *columns
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda it would be evaluated per element."""
    return F.transform(F.array(value), func)[0]


def pack_row() -> Column:
    """Pack all columns into a struct named `row` to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def unpack_row(names: Sequence[str]) -> list[Column]:
    """Extract the given columns from the struct built by `pack_row`, restoring their original names."""
    return [F.col("row")[name].alias(name) for name in names]


def with_struct_fields(
    df: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the given fields of `struct_col` as columns, replacing existing columns with the same names."""
    passthrough_cols = [name for name in df.columns if name.lower() not in names]
    packed_df = df.select(pack_row(), struct_col.alias("record"))
    return packed_df.select(
        *unpack_row(passthrough_cols),
        *(F.col("record")[name].alias(name) for name in names)
    )
