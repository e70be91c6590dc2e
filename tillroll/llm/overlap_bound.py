"""Pruning of near-duplicate candidates with a per-text similarity bound, before any pairwise comparison.

Texts generated from the same template collide in the same buckets without being near duplicates. They differ in
their unique shingles, which occur in no text of another class. Define a text's `odds` as the weight of its unique
shingles divided by the weight of its shared ones. The probability Jaccard similarity of texts a and b from different
classes is then at most 1 / (1 + odds(a) + odds(b)). The bound always holds, so no match is lost, and it costs one
aggregation over the shingles.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets, iter_batch_slices
from tillroll.llm.prob_minhash import MAX_BATCH_BYTES, build_shingle_bags
from tillroll.operators.joins import lookup_join
from tillroll.shipping import ship_library
from tillroll.workspace import materialize


def prune_by_overlap_bound(
    members: DataFrame, texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return the `members` that could reach `threshold` similarity with a member of another class in their `bucket`.

    `texts` provides the `text` for each member's `doc_id`. Buckets and shingles are only aggregated to their extreme
    values, so a hot key does not cause a large task, however many texts share it.
    """
    ship_library(members.sparkSession)
    candidates = materialize(_filter_multi_class_keys(members, "bucket"))
    candidate_texts = lookup_join(
        texts, candidates.select("doc_id", "class_id").distinct(), ["doc_id"]
    )
    shared_shingles = _filter_multi_class_keys(
        _compute_shingle_weights(candidate_texts, shingle_words), "shingle"
    )
    # Shares are summed across different texts with the same id, which only loosens the bound.
    odds = shared_shingles.groupBy("doc_id").agg((1 / F.sum("share") - 1).alias("odds"))
    scored = materialize(candidates.join(odds.hint("merge"), "doc_id"))

    min_other_odds = F.when(
        F.col("class_id") == F.col("best.class_id"), F.col("runner_up")
    ).otherwise(F.col("best.odds"))
    can_match = threshold * (1 + F.col("odds") + min_other_odds) <= 1
    return (
        lookup_join(scored, _top_two_classes_per_bucket(scored), ["bucket"])
        .filter(can_match)
        .select(*members.columns)
    )


def _filter_multi_class_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose `key` occurs in more than one class."""
    key_flags = df.groupBy(key).agg(
        (F.min("class_id") < F.max("class_id")).alias("is_shared")
    )
    return lookup_join(df, key_flags.filter("is_shared").select(key), [key], "semi")


def _compute_shingle_weights(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per distinct `shingle` of each text, with its `share` of the text's total weight."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], MAX_BATCH_BYTES)
        ):
            bags = build_shingle_bags(rows["text"], shingle_words)
            shingles = np.concatenate([bag.shingles for bag in bags]).view(np.int64)
            shares = np.concatenate([bag.weights / bag.weights.sum() for bag in bags])
            entries = pa.StructArray.from_arrays(
                [shingles, shares], ["shingle", "share"]
            )
            entries_per_text = pa.ListArray.from_arrays(
                lengths_to_offsets([len(bag.shingles) for bag in bags]), entries
            )
            yield rows.select(["doc_id", "class_id"]).append_column(
                "bag", entries_per_text
            )

    schema = "doc_id bigint, class_id bigint, bag array<struct<shingle: bigint, share: double>>"
    return texts.mapInArrow(shingle_batches, schema).select(
        "doc_id", "class_id", F.inline("bag")
    )


def _top_two_classes_per_bucket(scored: DataFrame) -> DataFrame:
    """Return each bucket's lowest odds and their class (`best`), and the lowest odds of any other class (`runner_up`).

    Buckets with fewer than two remaining classes are dropped.
    """
    class_odds = scored.groupBy("bucket", "class_id").agg(F.min("odds").alias("odds"))
    # Spark also applies this top-2 limit within each task before the shuffle.
    rank = F.row_number().over(Window.partitionBy("bucket").orderBy("odds", "class_id"))
    best = F.min(F.struct("odds", "class_id")).alias("best")
    return (
        class_odds.withColumn("place", rank)
        .filter(F.col("place") <= 2)
        .groupBy("bucket")
        .agg(best, F.max(F.when(F.col("place") == 2, F.col("odds"))).alias("runner_up"))
        .filter(F.col("runner_up").isNotNull())
    )
