"""Two-pass exact deduplication using a Bloom filter."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import might_be_duplicate
from tillroll.llm.columns import WHITESPACE, sanitize_text
from tillroll.operators.joins import salted_join
from tillroll.workspace import materialize


def mark_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = 64 << 20
) -> DataFrame:
    """Group documents with identical text, ignoring whitespace, and mark one per group to keep.

    The longest text is kept, with ties broken by smallest id. Returns one row per input row with `doc_id`,
    `keep_id`, `group_size`, `kept` and `text_sha256`, the hash of the text with whitespace removed.

    Texts are read once and never shuffled. The first pass builds a Bloom filter of at most `max_filter_bytes`
    from the digests that may be duplicated. The second pass groups only the rows that match the filter, by their
    full digest; all other rows skip the aggregation.

    Null, empty and blank texts are treated as equal. Rows with the same id and text each count towards `group_size`
    and get the same `kept` value. Null ids sort last. Other columns are ignored. Empty input yields empty output.
    """
    digest = F.unhex(
        F.sha2(F.regexp_replace(sanitize_text(), f"[{WHITESPACE}]+", ""), 256)
    )
    digests = docs.select(
        F.col("doc_id").cast("bigint"),
        digest.alias("digest"),
        F.length(sanitize_text()).alias("length"),
    )
    digests = materialize(digests).withColumn("hash", F.xxhash64("digest"))

    flagged = materialize(
        digests.withColumn(
            "suspect", might_be_duplicate(digests, "hash", max_filter_bytes)
        ).drop("hash")
    )
    candidates = flagged.filter("suspect")
    canonical = F.min(F.struct(-F.col("length"), F.isnull("doc_id"), "doc_id"))
    groups = candidates.groupBy("digest").agg(
        canonical["doc_id"].alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_docs = flagged.filter(~F.col("suspect")).withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1)}
    )
    return (
        salted_join(candidates, groups, ["digest"])
        .unionByName(unique_docs)
        .select(
            "doc_id",
            "keep_id",
            "group_size",
            F.equal_null("doc_id", "keep_id").alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
