"""A blocked Bloom filter of the hashes that occur more than once in a table.

Each hash sets one bit in each byte of a single 64-bit word. Two filters are maintained: `seen` for all hashes,
and `again` for the bits that were already set when a hash was inserted. Filter pairs merge losslessly, so each
task builds its own and they are merged by shard on the executors. The merged pair has at least one word per row
and is never collected on one node. Only the `again` words with a bit set in every byte can match a hash, so only
those are kept and folded into a smaller filter.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import parcels
from tillroll.llm.arrays import mix64
from tillroll.shipping import ship_library
from tillroll.workspace import materialize

_WORDS_PER_SHARD = 1 << 21
_BATCHES_PER_FILTER = 100
_FILTER_WORD_DTYPE = np.dtype(
    [("place", np.uint64), ("seen", np.uint64), ("again", np.uint64)]
)


def might_be_duplicate(df: DataFrame, hash_col: str, max_bytes: int) -> Column:
    """Return a predicate matching every duplicated value of the 64-bit `hash_col`, with few false positives.

    The broadcast filter takes at most `max_bytes`. A filter that is too small for the number of duplicated
    values has a higher false positive rate, but never produces false negatives.
    """
    ship_library(df.sparkSession)
    words_df = materialize(
        _build_duplicate_filter_words(df.select(F.col(hash_col).alias("hash")))
    )
    num_words = min(
        _next_power_of_two(words_df.count()), _next_power_of_two(max_bytes // 16)
    )
    folded_words = (
        words_df.groupBy((F.col("place") % num_words).alias("place"))
        .agg(F.bit_or("again").alias("again"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.uint64)
    bitset[folded_words["place"].to_numpy()] = (
        folded_words["again"].to_numpy().view(np.uint64)
    )
    broadcast_bitset = df.sparkSession.sparkContext.broadcast(bitset)

    @F.arrow_udf("boolean")
    def might_contain(values: pa.Array) -> pa.Array:
        hashes = values.to_numpy().view(np.uint64)
        masks = _compute_bit_masks(hashes)
        return pa.array((broadcast_bitset.value[hashes % num_words] & masks) == masks)

    return might_contain(hash_col)


def _build_duplicate_filter_words(hashes_df: DataFrame) -> DataFrame:
    """Build the `again` filter for the whole table, and return its words that have a bit set in every byte."""
    num_words = _next_power_of_two(hashes_df.count())
    num_shards = max(
        num_words // _WORDS_PER_SHARD,
        hashes_df.sparkSession.sparkContext.defaultParallelism,
    )

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        while chunk := [
            batch["hash"].to_numpy() for batch in islice(batches, _BATCHES_PER_FILTER)
        ]:
            words = _build_nonzero_words(
                np.concatenate(chunk).view(np.uint64), num_words
            )
            yield from parcels.build_messages(
                TaskContext.get().partitionId(), words["place"] % num_shards, words
            ).to_batches()

    def merge_shard(messages: pa.Table) -> pa.Table:
        seen, again = np.zeros((2, num_words // num_shards + 1), np.uint64)
        for words in parcels.decode_messages(messages, _FILTER_WORD_DTYPE):
            local_indices = words["place"] // num_shards
            again[local_indices] |= words["again"] | (
                seen[local_indices] & words["seen"]
            )
            seen[local_indices] |= words["seen"]
        candidate_indices = np.flatnonzero(
            again.view(np.uint8).reshape(-1, 8).all(axis=1)
        )
        return pa.table(
            {
                "place": candidate_indices * num_shards
                + messages["address"][0].as_py(),
                "again": again[candidate_indices].view(np.int64),
            }
        )

    return (
        hashes_df.mapInArrow(build_partial_filters, parcels.MESSAGE_SCHEMA)
        .groupBy("address")
        .applyInArrow(merge_shard, "place bigint, again bigint")
    )


def _build_nonzero_words(hashes: np.ndarray, num_words: int) -> np.ndarray:
    """Insert `hashes` into an empty pair of filters of `num_words` words, and return the nonzero words."""
    hashes, counts = np.unique(hashes, return_counts=True)
    word_indices, slots = np.unique(hashes % num_words, return_inverse=True)
    words = np.zeros(len(word_indices), _FILTER_WORD_DTYPE)
    masks = _compute_bit_masks(hashes)
    words["place"] = word_indices
    np.bitwise_or.at(words["again"], slots[counts > 1], masks[counts > 1])
    # Hashes that map to the same word must be checked against each other's bits, so insert one per word per pass.
    while len(slots):
        unique_slots, first_indices = np.unique(slots, return_index=True)
        words["again"][unique_slots] |= (
            words["seen"][unique_slots] & masks[first_indices]
        )
        words["seen"][unique_slots] |= masks[first_indices]
        slots = np.delete(slots, first_indices)
        masks = np.delete(masks, first_indices)
    return words


def _compute_bit_masks(hashes: np.ndarray) -> np.ndarray:
    return (np.uint8(1) << (mix64(hashes).view(np.uint8) & 7)).view(np.uint64)


def _next_power_of_two(number: int) -> int:
    return 1 << number.bit_length()
