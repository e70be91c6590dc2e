"""Text formatting of report rows, added as a `report_line` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.printing import (
    format_ranking_line,
    format_ranking_amount,
    format_store_report_line,
)
from tillroll.measures import ITEM_QUANTITY, MEASURES, STORE_PROFIT, Measure
from tillroll.operators.ranking import top_k
from tillroll.schemas import STORE
from tillroll.sources.text import REPORT_LINE


def format_ranking(
    df: DataFrame, key_col: str, total_col: str, label: str, width: int = 11
) -> DataFrame:
    """Format ranked rows. Decimal totals drop their trailing zeros, and integer totals are cast to strings."""
    is_money = isinstance(df.schema[total_col].dataType, DecimalType)
    formatted_total = (
        format_ranking_amount(F.col(total_col))
        if is_money
        else F.col(total_col).cast("string")
    )
    return df.withColumn(
        REPORT_LINE,
        format_ranking_line(
            F.lit(label), F.col(key_col), formatted_total, F.lit(width)
        ),
    )


def format_store_report(df: DataFrame) -> DataFrame:
    """Format the rows of a store report."""
    return df.withColumn(
        REPORT_LINE,
        format_store_report_line(F.col(STORE), F.col("net_profit"), F.col("employees")),
    )


def format_top_k(totals: DataFrame, measure: Measure, k: int) -> DataFrame:
    """Select and format the top `k` of a measure's totals. This is the second stage of a ranking."""
    ranked = top_k(totals, measure.key, measure.total, k)
    return format_ranking(
        ranked, measure.key, measure.total, measure.label, measure.key_width
    )


def format_rankings_by_kind(df: DataFrame) -> DataFrame:
    """Format `group_key` and `total` according to each row's `kind`. An unknown kind is used as the label."""
    kind, total = F.col("kind"), F.col("total")
    labels = [F.when(kind == measure.kind, measure.label) for measure in MEASURES]
    widths = [F.when(kind == measure.kind, measure.key_width) for measure in MEASURES]
    line = format_ranking_line(
        F.coalesce(*labels, F.concat(kind, F.lit("_"))),
        F.col("group_key"),
        F.coalesce(to_integer_quantity(kind, total), format_ranking_amount(total)),
        F.coalesce(*widths, F.lit(STORE_PROFIT.key_width)),
    )
    return df.withColumn(REPORT_LINE, line)


def to_integer_quantity(kind: Column, total: Column) -> Column:
    """Return a decimal total as an integer string if it is a whole-number item quantity, otherwise null."""
    is_integer_quantity = (kind == ITEM_QUANTITY.kind) & (total == F.floor(total))
    return F.when(is_integer_quantity, F.floor(total).cast("string"))
