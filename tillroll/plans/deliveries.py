"""Checks on landed sales files: validation, resend detection, new sales, and reconciliation with the table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.conditions import all_of
from tillroll.functions.fields import build_safe_cast_sql, split_words
from tillroll.operators.joins import lookup_join
from tillroll.operators.totals import filter_not_null
from tillroll.schemas import (
    KEY_TYPE,
    PROFIT,
    QUANTITY,
    SALE_KEY,
    SALE_SUMMARY_COLUMNS,
    SALES_SCHEMA,
)
from tillroll.sources.records import REASON, RECORD, TOO_FEW_FIELDS
from tillroll.sources.sales_text import (
    FIRST_FIELD,
    REPORT_FIELDS,
    SALES_LAYOUT,
    parse_sales,
    split_records,
)

RECONCILIATION_STATUSES = ("agree", "differ", "only_in_text", "only_in_table")
VALIDATION_ERRORS = (
    TOO_FEW_FIELDS,
    *(SALES_LAYOUT.labels[name] for name in REPORT_FIELDS),
)


def find_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their position, field count and `VALIDATION_ERRORS`."""
    validated = SALES_LAYOUT.screen(records, REPORT_FIELDS)
    return validated.filter(F.col(REASON).isNotNull()).select(
        "line_id",
        "record_no",
        "file_name",
        RECORD,
        (F.regexp_count(RECORD, F.lit(r"\|")) + 1).alias("field_count"),
        F.col(REASON).alias("problems"),
    )


def validate_for_merge(lines: DataFrame) -> DataFrame:
    """Return each record's position, raw text and sale key, with a rejection `reason` if it cannot be merged."""
    validated = SALES_LAYOUT.screen(
        split_records(lines), SALE_SUMMARY_COLUMNS, required=SALE_KEY
    )
    return validated.select(
        "file_name", "line_id", "record_no", RECORD, *SALE_KEY, REASON
    )


def find_new_sales(valid_records: DataFrame, sales: DataFrame) -> DataFrame:
    """Return the earliest valid record for each sale key not in `sales`, parsed to the full sales schema.

    The large table is only probed for the delivery's keys, and only the new records are parsed in full.
    """
    existing_keys = lookup_join(
        sales.select(*SALE_KEY),
        valid_records.select(*SALE_KEY).distinct(),
        SALE_KEY,
        "semi",
    )
    deduplicated = valid_records.groupBy(*SALE_KEY).agg(
        F.min_by(RECORD, F.struct("line_id", "record_no")).alias(RECORD)
    )
    new_records = deduplicated.join(existing_keys.distinct(), list(SALE_KEY), "anti")
    return SALES_LAYOUT.parse(new_records.select(RECORD), SALES_SCHEMA.names).select(
        *SALES_SCHEMA.names
    )


def compare_text_with_table(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Reconcile row count, quantity and profit per sale key, setting `agreement` to one of `RECONCILIATION_STATUSES`.

    The two sources are unioned and aggregated rather than joined, which needs only one shuffle.
    """
    columns = [*SALE_KEY, QUANTITY, PROFIT]
    metrics = ("rows", "quantity", "profit")

    def select_metrics(prefix: str, df: DataFrame) -> DataFrame:
        keyed = filter_not_null(df, *SALE_KEY).select(
            *SALE_KEY, F.lit(1), QUANTITY, PROFIT
        )
        return keyed.toDF(*SALE_KEY, *(f"{prefix}_{metric}" for metric in metrics))

    combined = select_metrics("text", parse_sales(lines, columns)).unionByName(
        select_metrics("table", sales), allowMissingColumns=True
    )
    totals = combined.groupBy(*SALE_KEY).agg(
        *(F.count(name).alias(name) for name in ("text_rows", "table_rows")),
        *(
            F.sum(name).alias(name)
            for name in (
                "text_quantity",
                "table_quantity",
                "text_profit",
                "table_profit",
            )
        ),
    )
    metrics_match = all_of(
        F.col(f"text_{metric}").eqNullSafe(F.col(f"table_{metric}"))
        for metric in metrics
    )
    status = (
        F.when(F.col("table_rows") == 0, "only_in_text")
        .when(F.col("text_rows") == 0, "only_in_table")
        .when(metrics_match, "agree")
        .otherwise("differ")
    )
    return totals.withColumn("agreement", status)


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Return each file's line count, record count, date range, and number of records resent from earlier deliveries.

    Records are compared by SHA-256 digest, which is a quarter of their size. Duplicates within a delivery are
    aggregated before the shuffle, so each distinct record has one row per delivery however often it repeats.
    """
    records = lines.select(
        "file_name",
        "delivered_at",
        F.posexplode_outer(split_words("line")).alias("index", RECORD),
    )
    date_key = F.expr(build_safe_cast_sql(FIRST_FIELD, KEY_TYPE))
    digest_counts = records.groupBy(
        "file_name", "delivered_at", F.unhex(F.sha2(RECORD, 256)).alias("digest")
    ).agg(
        F.count_if(F.coalesce("index", F.lit(0)) == 0).alias("lines"),
        F.count(RECORD).alias("records"),
        F.min(date_key).alias("day"),
    )
    # Blank lines have a null digest and never count as resent, so partition them by file to avoid skew.
    digest_window = Window.partitionBy(
        "digest", F.when(F.col("digest").isNull(), F.col("file_name"))
    )
    first_delivered_at = F.first("delivered_at").over(
        digest_window.orderBy("delivered_at")
    )
    resent_count = F.when(
        F.col("delivered_at") > first_delivered_at, F.col("records")
    ).otherwise(0)
    return (
        digest_counts.withColumn("resent", resent_count)
        .groupBy("file_name")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("records").alias("record_count"),
            F.min("day").alias("first_date_sk"),
            F.max("day").alias("last_date_sk"),
            F.sum("resent").alias("resent_records"),
        )
    )
