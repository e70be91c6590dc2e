"""Line-level deduplication: remove boilerplate lines that appear on too large a fraction of a site's pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WHITESPACE,
    bind_once,
    unpack_row,
    sanitize_text,
    pack_row,
)
from tillroll.operators.joins import lookup_join

MAX_PAGE_FRACTION = 0.01
MIN_PAGES = 3

_COUNT_COLUMNS = ("n_lines", "n_lines_dropped")


def extract_host(url_col: str) -> Column:
    """Return the lowercase host of a URL column without `www.`, or null if the URL is null or malformed."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url_col, F.lit("HOST"))), r"^www\.", ""
    )


def drop_boilerplate_lines(
    pages: DataFrame,
    host: Column,
    max_share: float = MAX_PAGE_FRACTION,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from `text` that appear on more than `max_share` of the pages of their `host`.

    A line must also appear on at least `min_pages` pages, otherwise small sites would lose all their text. Lines are
    split on line feeds, trimmed and compared by 64-bit hash within each host. Adds `n_lines` (the count before
    filtering) and `n_lines_dropped`. Blank lines are never dropped.

    Counting shuffles only hashes, partitioned by host and line, so large hosts do not cause skew. Regardless of page
    count, the length of a host's boilerplate list is bounded by its mean lines per page divided by `max_share`.

    A line at exactly `max_share` is kept. A line counts once per page, and duplicate rows count as separate pages.
    Pages with a null host are treated as one site. Null and empty texts count as pages with zero lines and are left
    unchanged. Empty input yields empty output. Other columns pass through; the two count columns are overwritten.
    """
    # Wrap the host in a struct to make the join key null-safe.
    site = F.struct(host.alias("host")).alias("site")
    page_counts = pages.groupBy(site).agg(F.count("*").alias("site_pages"))
    frequent_lines = (
        pages.select(
            site,
            F.explode(
                F.array_distinct(
                    F.transform(F.split(sanitize_text(), "\n"), _line_dedup_key)
                )
            ).alias("line"),
        )
        .filter(F.col("line").isNotNull())
        .groupBy("site", "line")
        .agg(F.count("*").alias("pages"))
        .filter(F.col("pages") >= min_pages)
    )
    boilerplate = (
        lookup_join(frequent_lines, page_counts, ["site"])
        .filter(F.col("pages") / F.col("site_pages") > max_share)
        .groupBy("site")
        .agg(F.sort_array(F.collect_list("line")).alias("boilerplate"))
    )

    lines = F.when(
        F.col("row.text") != "", F.split(sanitize_text("row.text"), "\n")
    ).otherwise(F.array())
    # Use a generator (`inline`) to stop the optimizer from duplicating this expression in downstream conditions.
    cleaned = lookup_join(
        pages.select(site, pack_row()), boilerplate, ["site"], "left"
    ).select("row", F.inline(F.array(bind_once(lines, _filter_lines))))
    num_dropped = F.col("n_lines") - F.size("kept")
    text = F.when(num_dropped > 0, F.array_join("kept", "\n")).otherwise(
        F.col("row.text")
    )
    return cleaned.withColumn("row", F.col("row").withField("text", text)).select(
        *unpack_row(
            [name for name in pages.columns if name.lower() not in _COUNT_COLUMNS]
        ),
        "n_lines",
        num_dropped.alias("n_lines_dropped"),
    )


def _line_dedup_key(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    return F.when(
        F.ltrim(line, F.lit(WHITESPACE)) != "",
        F.xxhash64(F.btrim(line, F.lit(WHITESPACE))),
    )


def _filter_lines(lines: Column) -> Column:
    """Return a struct of the original line count and the lines not in the row's `boilerplate`."""
    filtered_lines = F.filter(
        lines, lambda line: ~bind_once(_line_dedup_key(line), _is_boilerplate)
    )
    kept_lines = F.when(F.col("boilerplate").isNull(), lines).otherwise(filtered_lines)
    return F.struct(
        F.size(lines).cast("bigint").alias("n_lines"), kept_lines.alias("kept")
    )


def _is_boilerplate(key: Column) -> Column:
    """Binary search the row's sorted `boilerplate` for `key`. A linear scan would be quadratic in lines per page."""

    def search_step(index: Column, bit: Column) -> Column:
        next_index = index + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(F.get("boilerplate", next_index) <= key, next_index).otherwise(
            index
        )

    bits = F.sequence(F.ceil(F.log2(F.size("boilerplate"))).cast("int"), F.lit(0))
    return F.get("boilerplate", F.aggregate(bits, F.lit(0), search_step)).eqNullSafe(
        key
    )
