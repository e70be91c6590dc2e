"""Helpers for duplicate `doc_id` values, which can skew a shuffle by sending any number of rows to one task."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import select_with_non_null_id
from tillroll.operators.joins import lookup_join
from tillroll.workspace import materialize


class DuplicateIds:
    """The ids that occur more than once in `docs`. Only the id column is read and shuffled to find them."""

    def __init__(self, docs: DataFrame) -> None:
        self._ids = materialize(
            select_with_non_null_id(docs)
            .groupBy("doc_id")
            .count()
            .filter(F.col("count") > 1)
            .select("doc_id")
        )
        self._are_none = self._ids.count() == 0

    def treat(
        self, df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to the rows of `df` that have a duplicate id. Other rows pass through unchanged."""
        if self._are_none:
            return df
        transformed = transform(lookup_join(df, self._ids, ["doc_id"], "semi"))
        return lookup_join(df, self._ids, ["doc_id"], "anti").unionByName(transformed)


def deduplicate_by_keys(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Return one `row` per combination of `keys`, choosing the one that sorts first as a string for determinism."""
    return df.groupBy(*keys).agg(
        F.min_by("row", F.col("row").cast("string")).alias("row")
    )
