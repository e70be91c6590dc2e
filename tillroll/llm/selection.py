"""Filter documents using keep/drop decisions keyed by `doc_id`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import unpack_row, pack_row
from tillroll.llm.shared_ids import deduplicate_by_keys
from tillroll.operators.joins import lookup_join
from tillroll.workspace import materialize


def filter_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `decisions`, preserving all columns.

    `decisions` has one row per row of `docs`. Since most rows are kept, only dropped or duplicate ids are joined.
    If any row with a duplicate id is kept, one row per distinct text is retained for that id. Rows with a
    null id cannot match a decision, so they are always retained.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    dropped_or_duplicate_ids = materialize(
        decisions_by_id.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    packed_rows = docs.select(F.col("doc_id").cast("bigint"), pack_row())
    unique_id_rows = lookup_join(
        packed_rows, dropped_or_duplicate_ids.select("doc_id"), ["doc_id"], "anti"
    )
    duplicate_id_rows = lookup_join(
        packed_rows,
        dropped_or_duplicate_ids.filter("kept").select("doc_id"),
        ["doc_id"],
        "semi",
    )
    deduplicated_rows = deduplicate_by_keys(
        duplicate_id_rows, "doc_id", F.sha2("row.text", 256)
    ).select("doc_id", "row")
    return unique_id_rows.union(deduplicated_rows).select(*unpack_row(docs.columns))
