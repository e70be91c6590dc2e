"""The first stage of every report: totals per key, aggregated from the sales table or directly from raw text."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_not_null, matching_condition_names
from tillroll.measures import Measure
from tillroll.operators.totals import (
    filter_date_range,
    project_measure,
    filter_not_null,
    sum_by,
)
from tillroll.schemas import DAY, MONEY_TYPE
from tillroll.sources.records import REASON, RECORD, get_valid_records
from tillroll.sources.sales_text import SALES_LAYOUT, parse_sales_between


def filter_report_sales(
    sales: DataFrame, start: int, end: int, *required_cols: str
) -> DataFrame:
    """Filter to sales in the date range with no nulls in `required_cols`."""
    return filter_not_null(filter_date_range(sales, DAY, start, end), *required_cols)


def extract_rows(
    sales: DataFrame, key: str, measure: str, start: int, end: int
) -> DataFrame:
    """Return the date, key and measure of the rows that contribute to a date range's totals."""
    return project_measure(
        filter_report_sales(sales, start, end, key, measure), [DAY, key], measure
    )


def compute_range_totals(
    sales: DataFrame, measure: Measure, start: int, end: int
) -> DataFrame:
    """Sum a measure per key over a date range. `sales` may be a streaming DataFrame."""
    return sum_by(
        filter_date_range(sales, DAY, start, end),
        measure.key,
        measure.value,
        measure.total,
    )


def compute_totals_by_kind(
    sales: DataFrame, measures: Sequence[Measure], *extra_group_cols: str
) -> DataFrame:
    """Compute the `total` per `kind` and `group_key` for several measures in one scan."""
    unpivoted_measures = F.inline(
        F.array(*(_measure_struct(measure) for measure in measures))
    )
    return sum_by(
        sales.select(*extra_group_cols, unpivoted_measures),
        [*extra_group_cols, "kind", "group_key"],
        "value",
    )


def tally_text(
    lines: DataFrame, measures: Sequence[Measure], start: int, end: int
) -> DataFrame:
    """Aggregate raw sales text into totals and rejected records in a single scan.

    Rows with a null `reason` hold the `total` and number of `records` for a `kind` and `group_key`.
    Other rows hold a `record_text` that is malformed for that kind, and its number of occurrences in `file_name`.
    """
    fields = dict.fromkeys(
        name for measure in measures for name in (measure.key, measure.value)
    )
    measure_structs = [
        _measure_struct(measure, rejection_reason(measure).alias(REASON))
        for measure in measures
    ]
    is_rejected = F.col(REASON).isNotNull()
    return (
        parse_sales_between(lines, list(fields), start, end)
        .select("file_name", RECORD, F.inline(F.array(*measure_structs)))
        .filter(is_rejected | all_not_null("group_key", "value"))
        .groupBy(
            "kind",
            F.when(~is_rejected, F.col("group_key")).alias("group_key"),
            F.when(is_rejected, F.col("file_name")).alias("file_name"),
            F.when(is_rejected, F.col(RECORD)).alias(RECORD),
            REASON,
        )
        .agg(F.sum("value").alias("total"), F.count("*").alias("records"))
    )


def rejection_reason(measure: Measure) -> Column:
    """List the malformed required fields: the date, the value if the date is non-null, and the key if both are."""
    required_when = {
        measure.key: all_not_null(DAY, measure.value),
        measure.value: all_not_null(DAY),
        DAY: F.lit(True),
    }
    return matching_condition_names(
        {
            SALES_LAYOUT.labels[name]: is_required & SALES_LAYOUT.unreadable(name)
            for name, is_required in required_when.items()
        }
    )


def extract_measure_totals(
    tally: DataFrame, measure: Measure, *extra_cols: Column
) -> DataFrame:
    """Extract one measure's totals from the output of `tally_text`."""
    return to_measure_schema(
        get_valid_records(tally).filter(F.col("kind") == measure.kind),
        measure,
        *extra_cols,
    )


def to_measure_schema(
    totals: DataFrame, measure: Measure, *extra_cols: Column
) -> DataFrame:
    """Rename `group_key` and `total`, and cast the total, to match the measure's report schema."""
    total = F.col("total").cast(measure.total_type).alias(measure.total)
    return totals.select(F.col("group_key").alias(measure.key), total, *extra_cols)


def _measure_struct(measure: Measure, *extra_cols: Column) -> Column:
    return F.struct(
        F.lit(measure.kind).alias("kind"),
        F.col(measure.key).alias("group_key"),
        F.col(measure.value).cast(MONEY_TYPE).alias("value"),
        *extra_cols,
    )
