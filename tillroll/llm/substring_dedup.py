"""Exact substring deduplication across documents, using a suffix array built with prefix-free parsing.

Suffixes that match for the minimum duplicate length share their first trigger. The suffix array can therefore be
partitioned by trigger, and no task needs more than one partition. Documents are shuffled once, into blocks,
and each block sends two rounds of requests to the partitions:

1. Find the triggers that occur in more than one document. Phrases ending in any other trigger cannot be duplicates.
2. In the remaining phrases, find the suffixes that also occur in a document with a smaller id.

Hashes are used only for prefiltering and routing. Duplicates are confirmed by comparing bytes, so the result is exact.
"""

from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm import parcels
from tillroll.llm.arrays import (
    ROW_BYTES,
    lengths_to_offsets,
    unflatten_texts,
    flatten_texts,
)
from tillroll.llm.prefix_free import PrefixFreeParser, distinct_rows, hash_strings
from tillroll.llm.shared_ids import DuplicateIds
from tillroll.shipping import ship_library
from tillroll.workspace import materialize

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, remaining binary"

_TRIGGER_DTYPE = np.dtype([("tag", np.uint32), ("weight", np.uint16)])
_TRIGGER_CLASS_DTYPE = np.dtype(np.uint8)
_UNIQUE, _SHARED, _HOT = range(3)

_TEXT_BYTES_PER_MESSAGE = 4 << 10
_MIN_BLOCK_BYTES = 4 << 20
_MAX_BLOCK_BYTES = 128 << 20
_CONTEXTS_PER_SORT = 1 << 13
_DOC_ID_SENTINEL = np.iinfo(np.int64).max


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int | None = None,
    hot_trigger: int = 5_000,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_bytes`, the maximal removed `spans` as half-open byte ranges, and the `remaining` bytes
    for each row. Text is processed as UTF-8 bytes, so a span may end in the middle of a character.
    Matches never cross document boundaries and are computed on the original input, not on the deduplicated text.

    The other arguments only affect partitioning. To avoid skew, suffixes of a trigger that occurs more than
    `hot_trigger` times are partitioned by their own bytes. Each task processes about `block_bytes` of text at a time.
    The default scales with the corpus from 4 MB up to 128 MB; lower it if Python workers run out of memory.

    Null text is treated as empty. Duplicates within a document are retained. Rows with the same id are not
    deduplicated against each other, and each gets its own result. Rows with a null id have no ordering, so they are
    returned unchanged and do not affect other rows. Other columns are ignored, and empty input gives empty output.
    """
    ship_library(docs.sparkSession)
    parser = PrefixFreeParser(min_bytes)
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    texts = docs.select(F.col("doc_id").cast("bigint"), text.alias("text"))
    n_bytes = F.length("text").cast("bigint")
    has_id = F.col("doc_id").isNotNull()
    corpus_bytes, null_id_count = texts.agg(
        F.zeroifnull(F.sum(n_bytes + ROW_BYTES)), F.count_if(~has_id)
    ).first()
    block_bytes = block_bytes or default_block_bytes(corpus_bytes)
    num_partitions = max(
        corpus_bytes // block_bytes + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )
    # This grouping appears three times in one plan, so Spark shuffles the texts once and reuses the exchange.
    blocks = _assign_blocks(texts.filter(has_id), num_partitions).groupBy("block")

    def emit_triggers(rows: pa.Table) -> pa.Table:
        return _ParsedBlock(parser, rows, num_partitions).trigger_parcels()

    def classify_triggers(messages: pa.Table) -> pa.Table:
        return parcels.build_replies(
            messages, _TRIGGER_DTYPE, partial(_classify_triggers, hot_trigger)
        )

    def emit_contexts(rows: pa.Table, trigger_classes: pa.Table) -> pa.Table:
        return _SharedPhrases(
            _ParsedBlock(parser, rows, num_partitions), trigger_classes
        ).context_parcels()

    def match_contexts(messages: pa.Table) -> pa.Table:
        return parcels.build_replies(
            messages,
            _context_record_dtype(parser),
            partial(_flag_earlier_occurrences, parser),
        )

    def remove_duplicates(rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _ParsedBlock(parser, rows, num_partitions)
        phrases = _SharedPhrases(block, replies.filter(replies["is_verdict"]))
        return block.without(
            phrases.repeat_starts(replies.filter(pc.invert(replies["is_verdict"])))
        )

    triggers = blocks.applyInArrow(emit_triggers, parcels.MESSAGE_SCHEMA)
    trigger_classes = triggers.groupBy("address").applyInArrow(
        classify_triggers, parcels.MESSAGE_SCHEMA
    )
    contexts = blocks.cogroup(trigger_classes.groupBy("address")).applyInArrow(
        emit_contexts, parcels.MESSAGE_SCHEMA
    )
    matches = contexts.groupBy("address").applyInArrow(
        match_contexts, parcels.MESSAGE_SCHEMA
    )
    replies = trigger_classes.withColumn("is_verdict", F.lit(True)).union(
        matches.withColumn("is_verdict", F.lit(False))
    )
    results = blocks.cogroup(replies.groupBy("address")).applyInArrow(
        remove_duplicates, _RESULT_SCHEMA
    )
    return (
        results.union(
            texts.filter(~has_id).select("doc_id", n_bytes, F.array(), "text")
        )
        if null_id_count
        else results
    )


def default_block_bytes(corpus_bytes: int) -> int:
    """Return the default block size for a corpus of `corpus_bytes` bytes.

    Each block sends a message to each partition, and there are as many partitions as blocks. A fixed block size would
    make the message count quadratic in corpus size, so block size scales with its square root, up to a memory cap.
    """
    return min(
        max(isqrt(corpus_bytes * _TEXT_BYTES_PER_MESSAGE), _MIN_BLOCK_BYTES),
        _MAX_BLOCK_BYTES,
    )


def _assign_blocks(texts: DataFrame, num_blocks: int) -> DataFrame:
    """Add a `block` column by hashing `doc_id`. Rows with duplicate ids are spread across all blocks to avoid skew."""

    def with_block(df: DataFrame, key: Column) -> DataFrame:
        return df.withColumn("block", F.pmod(F.xxhash64(key), F.lit(num_blocks)))

    # Checkpoint the nondeterministic row ids so that a retried task sees the same rows in its block.
    bucketed_by_id = with_block(texts, F.col("doc_id"))
    return DuplicateIds(texts).treat(
        bucketed_by_id,
        lambda df: materialize(with_block(df, F.monotonically_increasing_id())),
    )


class _ParsedBlock:
    """Prefix-free parse of a block of whole documents. It is deterministic and cheaper to recompute than to store."""

    def __init__(
        self, parser: PrefixFreeParser, rows: pa.Table, num_partitions: int
    ) -> None:
        self.parser, self.parts = parser, num_partitions
        self.number = rows["block"][0].as_py()
        self.doc_ids = rows["doc_id"].to_numpy()
        self.data, self.bounds = flatten_texts(rows["text"])
        starts = parser.find_triggers(self.data)
        doc_indices = self._owners(starts)
        within_doc = starts + parser.trigger <= self.bounds[1:][doc_indices]
        self.starts = starts[within_doc]
        self.owners = doc_indices[within_doc]
        self.hashes, self.kinds = np.unique(
            hash_strings(self.data, self.starts, parser.trigger), return_inverse=True
        )

    def trigger_parcels(self) -> pa.Table:
        """Build messages with each distinct trigger's occurrence count, or 1 if it occurs in only one document."""
        representative_doc = np.empty(len(self.hashes), np.int64)
        representative_doc[self.kinds] = self.owners
        multi_doc_triggers = self.kinds[representative_doc[self.kinds] != self.owners]
        records = np.ones(len(self.hashes), _TRIGGER_DTYPE)
        records["tag"] = self.hashes >> 32
        records["weight"][multi_doc_triggers] = np.minimum(
            np.bincount(self.kinds)[multi_doc_triggers], np.iinfo(np.uint16).max
        )
        return parcels.build_messages(self.number, self.hashes % self.parts, records)

    def without(self, duplicate_starts: np.ndarray) -> pa.Table:
        """Return the documents with the duplicate substrings at these sorted block offsets removed."""
        min_bytes = self.parser.depth
        doc_indices = self._owners(duplicate_starts)
        is_span_start = (np.diff(doc_indices, prepend=-1) > 0) | (
            np.diff(duplicate_starts, prepend=0) > min_bytes
        )
        starts = duplicate_starts[is_span_start]
        ends = duplicate_starts[np.roll(is_span_start, -1)] + min_bytes
        doc_indices = doc_indices[is_span_start]
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))

        span_bounds = np.searchsorted(starts, self.bounds)
        spans = pa.StructArray.from_arrays(
            [starts - self.bounds[doc_indices], ends - self.bounds[doc_indices]],
            ["start", "end"],
        )
        remaining = unflatten_texts(
            self.data[keep_mask],
            self.bounds - lengths_to_offsets(ends - starts)[span_bounds],
            pa.large_binary(),
        )
        return pa.table(
            {
                "doc_id": self.doc_ids,
                "n_bytes": np.diff(self.bounds),
                "spans": pa.ListArray.from_arrays(span_bounds, spans),
                "remaining": remaining.cast(pa.binary()),
            }
        )

    def _owners(self, sorted_offsets: np.ndarray) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.doc_ids)),
            np.diff(np.searchsorted(sorted_offsets, self.bounds)),
        )


class _SharedPhrases:
    """A block's phrases that end in a shared trigger. Identical contexts are sent once, with their minimum doc id."""

    def __init__(self, block: _ParsedBlock, replies: pa.Table) -> None:
        self.block, parser = block, block.parser
        trigger_classes = parcels.gather_replies(
            replies, block.hashes % block.parts, _TRIGGER_CLASS_DTYPE
        )
        shared_indices = np.flatnonzero(trigger_classes[block.kinds] != _UNIQUE)
        doc_indices = block.owners[shared_indices]
        self.starts = block.starts[shared_indices]
        bytes_before = self.starts - np.maximum(
            np.append(0, block.starts + 1)[shared_indices], block.bounds[doc_indices]
        )
        bytes_after = block.bounds[doc_indices + 1] - self.starts - parser.trigger
        self.contexts, self.context_of = distinct_rows(
            parser.contexts(block.data, self.starts, bytes_before, bytes_after)
        )
        self.doc_ids = block.doc_ids[doc_indices]
        self.least_ids = _min_doc_id_per_group(self.doc_ids, self.context_of)

        trigger_indices = np.empty(len(self.contexts), np.int64)
        trigger_indices[self.context_of] = block.kinds[shared_indices]
        self.is_cold = trigger_classes[trigger_indices] != _HOT
        self.hot_rows, self.hot_columns = np.nonzero(
            parser.has_suffix(self.contexts) & ~self.is_cold[:, None]
        )
        hot_suffixes = parser.single_suffixes(
            self.contexts[self.hot_rows], self.hot_columns
        )
        self.singles, self.single_of = distinct_rows(hot_suffixes)
        self.single_ids = _min_doc_id_per_group(
            self.least_ids[self.hot_rows], self.single_of
        )
        width = parser.context_bytes
        suffix_hashes = hash_strings(
            self.singles.ravel(), np.arange(len(self.singles)) * width, width
        )
        self.routes = np.concatenate(
            [block.hashes[trigger_indices[self.is_cold]], suffix_hashes]
        )

    def context_parcels(self) -> pa.Table:
        records = np.empty(len(self.routes), _context_record_dtype(self.block.parser))
        records["context"] = np.concatenate([self.contexts[self.is_cold], self.singles])
        records["doc_id"] = np.concatenate(
            [self.least_ids[self.is_cold], self.single_ids]
        )
        records["lane"] = self.routes >> 56
        return parcels.build_messages(
            self.block.number, self.routes % self.block.parts, records
        )

    def repeat_starts(self, replies: pa.Table) -> np.ndarray:
        """Return the sorted block offsets of substrings that also occur in an earlier document."""
        parser = self.block.parser
        bitmask_dtype = np.dtype((np.uint8, (parser.reach // 8 + 1,)))
        packed_flags = parcels.gather_replies(
            replies, self.routes % self.block.parts, bitmask_dtype
        )
        flags = np.unpackbits(packed_flags, axis=1, count=parser.reach + 1).view(bool)
        cold_flags, hot_flags = np.split(flags, [np.count_nonzero(self.is_cold)])
        occurs_earlier = np.zeros((len(self.contexts), parser.reach + 1), bool)
        occurs_earlier[self.is_cold] = cold_flags
        earlier_in_other_context = (
            self.single_ids[self.single_of] < self.least_ids[self.hot_rows]
        )
        occurs_earlier[self.hot_rows, self.hot_columns] = (
            hot_flags[self.single_of, self.hot_columns] | earlier_in_other_context
        )

        is_duplicate = occurs_earlier[self.context_of]
        is_duplicate_in_block = self.doc_ids > self.least_ids[self.context_of]
        is_duplicate[is_duplicate_in_block] = parser.has_suffix(self.contexts)[
            self.context_of[is_duplicate_in_block]
        ]
        phrase_indices, columns = np.nonzero(is_duplicate)
        return self.starts[phrase_indices] - parser.reach + columns


def _classify_triggers(hot_trigger: int, triggers: np.ndarray) -> np.ndarray:
    trigger_indices = np.unique(triggers["tag"], return_inverse=True)[1]
    weights = np.bincount(trigger_indices, triggers["weight"])
    return np.select(
        [weights == 1, weights <= hot_trigger], [_UNIQUE, _SHARED], _HOT
    ).astype(_TRIGGER_CLASS_DTYPE)[trigger_indices]


def _flag_earlier_occurrences(
    parser: PrefixFreeParser, records: np.ndarray
) -> np.ndarray:
    """Return a bitmask per context, with a column's bit set if its suffix array run contains a smaller doc id."""
    occurs_earlier = np.empty((len(records), parser.reach + 1), bool)
    batch_ids = records["lane"].astype(np.int64) % (
        len(records) // _CONTEXTS_PER_SORT + 1
    )
    for batch_id in np.unique(batch_ids):
        batch_indices = np.flatnonzero(batch_ids == batch_id)
        contexts, context_indices = distinct_rows(records["context"][batch_indices])
        doc_ids = records["doc_id"][batch_indices]
        rows, columns, is_run_start = parser.suffix_array(contexts)
        run_ids = np.cumsum(is_run_start) - 1
        min_doc_ids = np.full((len(contexts), parser.reach + 1), _DOC_ID_SENTINEL)
        min_doc_ids[rows, columns] = _min_doc_id_per_group(
            _min_doc_id_per_group(doc_ids, context_indices)[rows], run_ids
        )[run_ids]
        occurs_earlier[batch_indices] = min_doc_ids[context_indices] < doc_ids[:, None]
    return np.packbits(occurs_earlier, axis=1)


def _context_record_dtype(parser: PrefixFreeParser) -> np.dtype:
    """Return the dtype of a context record. `lane` is a sub-partition key that keeps each sort small."""
    return np.dtype(
        [
            ("context", np.uint8, parser.context_bytes),
            ("lane", np.uint8),
            ("doc_id", np.int64),
        ]
    )


def _min_doc_id_per_group(doc_ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_doc_ids = np.full(groups.max(initial=-1) + 1, _DOC_ID_SENTINEL)
    np.minimum.at(min_doc_ids, groups, doc_ids)
    return min_doc_ids
