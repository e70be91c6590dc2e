"""Compact landed sales files into compressed monthly archives that the text reports can read instead."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.fields import split_words
from tillroll.schemas import DAY, PROFIT, QUANTITY, TOTAL_TYPE
from tillroll.sources import folders
from tillroll.sources.records import RECORD
from tillroll.sources.sales_text import SALES_LAYOUT
from tillroll.sources.tables import write_table
from tillroll.sources.text import read_lines

MONTH = "delivery_month"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


class ArchiveMismatchError(RuntimeError):
    """Raised when an archive would not contain exactly the expected records. No archive has been modified."""


def get_archive_glob(archives: str) -> str:
    """Return a glob matching every archived text file under `archives`, for use as a report's sales path."""
    return f"{archives}/{MONTH}=*/*.gz"


def archive_deliveries(lines_df: DataFrame, output: str) -> DataFrame:
    """Archive the landed records in `lines_df` to `<output>/archives/delivery_month=<YYYY-MM>`, one per line.

    Each new monthly archive is read back and published only if it matches the landed records. Archives that are
    already up to date, and those of other months, are left unchanged. An archive containing records that are no
    longer in the landed data is never replaced. Returns `<output>/manifest`, which summarizes every archive as
    read back from storage.

    Raises:
        ArchiveMismatchError: a written month does not match the landed records, or replacing it would lose records.
    """
    spark = lines_df.sparkSession
    archives = f"{output}/archives"
    month_col = F.format_string(
        "%04d-%02d", F.year("delivered_at"), F.month("delivered_at")
    )
    landed_df = _extract_records(lines_df.withColumn(MONTH, month_col))
    archived_df = _read_archived_records(spark, archives) or landed_df.limit(0)
    landed_checksums = _compute_monthly_checksums(landed_df)
    archived_checksums = _compute_monthly_checksums(archived_df)
    stale_months = [
        month
        for month, checksum in landed_checksums.items()
        if archived_checksums.get(month) != checksum
    ]

    is_stale = F.col(MONTH).isin(stale_months)
    if (
        archived_checksums.keys() & stale_months
        and not archived_df.filter(is_stale).dropna().exceptAll(landed_df).isEmpty()
    ):
        raise ArchiveMismatchError(
            f"{archives} holds records of these months that are no longer among the landed files."
        )
    with folders.scratch_in(spark, output) as staging_dir:
        if stale_months:
            _write(landed_df.filter(is_stale), staging_dir)
            if _compute_monthly_checksums(
                _read_archived_records(spark, staging_dir)
            ) != {month: landed_checksums[month] for month in stale_months}:
                raise ArchiveMismatchError(
                    "The archives do not read back as the records that landed."
                )
        for partition_dir in (f"{MONTH}={month}" for month in stale_months):
            folders.archive_existing(spark, f"{archives}/{partition_dir}")
            folders.move(
                spark, f"{staging_dir}/{partition_dir}", f"{archives}/{partition_dir}"
            )
    return write_table(
        _build_manifest(_read_archived_records(spark, archives) or archived_df),
        f"{output}/manifest",
        replace=True,
    )


def _extract_records(lines_df: DataFrame) -> DataFrame:
    """Split lines into records. A blank line yields a null record, so an all-blank month still gets an archive."""
    return lines_df.select(MONTH, F.explode_outer(split_words("line")).alias(RECORD))


def _write(records: DataFrame, path: str) -> None:
    """Write gzipped text partitioned by month, rebalanced so small months get one file and large ones are split."""
    record = F.coalesce(RECORD, F.lit(""))
    # Readers strip a byte order mark at the start of a file, so prefix a space to preserve it.
    line = F.when(
        record.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), record)
    ).otherwise(record)
    records.select(MONTH, line).hint("rebalance", MONTH).write.partitionBy(MONTH).text(
        path, compression="gzip"
    )


def _read_archived_records(spark: SparkSession, archives: str) -> DataFrame | None:
    if not folders.list_names(spark, archives, MONTH):
        return None
    lines_df = read_lines(spark, get_archive_glob(archives), "file_path")
    return _extract_records(
        lines_df.withColumn(MONTH, F.regexp_extract("file_path", "=([^/=]*)/[^/]*$", 1))
    )


def _compute_monthly_checksums(records: DataFrame) -> dict[str, Row]:
    """Return an order-independent checksum of each month's records. Collisions are possible but very unlikely."""
    checksums_df = records.groupBy(MONTH).agg(
        F.count(RECORD),
        F.sum(F.crc32(RECORD).cast("decimal(20,0)")),
        F.sum(
            F.when(F.col(RECORD).isNotNull(), F.xxhash64(RECORD)).cast("decimal(20,0)")
        ),
    )
    return {row[MONTH]: row for row in checksums_df.collect()}


def _build_manifest(records: DataFrame) -> DataFrame:
    return (
        SALES_LAYOUT.parse(records, [DAY, QUANTITY, PROFIT])
        .groupBy(MONTH)
        .agg(
            F.count(RECORD).alias("record_count"),
            F.min(DAY).alias("first_date_sk"),
            F.max(DAY).alias("last_date_sk"),
            F.zeroifnull(F.sum(QUANTITY)).alias("quantity"),
            F.zeroifnull(F.sum(PROFIT)).cast(TOTAL_TYPE).alias("net_profit"),
        )
    )
