"""Sequence packing for training data. Only documents longer than a sequence are split."""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    lengths_to_offsets,
    unflatten_texts,
    expand_run_lengths,
    iter_batch_slices,
)
from tillroll.llm.bin_packing import BinPattern, plan_bins
from tillroll.llm.columns import unpack_row, sanitize_text, pack_row
from tillroll.llm.numbering import with_random_row_number
from tillroll.llm.tokenizer import RUN_BYTES, TOKEN_DTYPE, broadcast_encoder
from tillroll.workspace import materialize

_SLOT_COLUMNS = (
    "length",
    "first_turn",
    "turns",
    "first_sequence",
    "bins",
    "first_offset",
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_file: str, capacity: int, eos_id: int
) -> DataFrame:
    """Tokenize each full text, append `eos_id`, and split it into pieces of `capacity` tokens; the last may be shorter.

    Returns `doc_id`, the 0-based `piece` index, the piece's `start` token offset in its document, its `length`, and
    its `ids` as little-endian unsigned 32-bit integers. A null or empty text yields one piece with only `eos_id`.
    Every row is processed, including duplicates and rows with a null id. Other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[span]
            for batch in batches
            for span in iter_batch_slices(batch["text"], RUN_BYTES)
        ):
            token_ids, offsets = get_encoder().encode(rows["text"])
            token_ids = np.insert(token_ids, offsets[1:], eos_id)
            doc_lengths = np.diff(offsets) + 1
            doc_indices, piece_indices = expand_run_lengths(-(-doc_lengths // capacity))
            lengths = np.minimum(
                doc_lengths[doc_indices] - piece_indices * capacity, capacity
            )
            piece_bytes = unflatten_texts(
                token_ids.view(np.uint8),
                lengths_to_offsets(lengths) * TOKEN_DTYPE.itemsize,
                pa.large_binary(),
            )
            yield pa.record_batch(
                {
                    "doc_id": rows["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": lengths,
                    "ids": piece_bytes.cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


def assign_pieces_to_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add each piece's 0-based `sequence_id` and its `offset` in that sequence, heuristically minimizing sequences.

    Only a histogram of piece lengths is collected to the driver. Combinations of pieces that dominate all
    alternatives are fixed first, and the rest are packed by best-fit decreasing, giving the same result as packing
    the whole corpus on one machine. The plan has at most a few patterns per length and is broadcast.

    Pieces of equal length are ordered by a hash of `doc_id` and `piece`, so the result is deterministic. Duplicate
    pieces each get their own slot, and empty input gives empty output. Other columns are passed through unless
    their names collide with the new columns.
    """
    packed_rows = materialize(pieces.select("doc_id", "piece", "length", pack_row()))
    length_or_zero = F.when(
        F.col("length").between(1, capacity), F.col("length")
    ).otherwise(0)
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in packed_rows.groupBy(length_or_zero).count().collect():
        length_counts[length] = count
    if length_counts[0]:
        raise ValueError(
            f"{length_counts[0]} pieces are not between 1 and {capacity} tokens long."
        )

    slots = F.broadcast(
        pieces.sparkSession.createDataFrame(_build_slot_table(plan_bins(length_counts)))
    )
    slot_index = F.col("turn") - F.col("first_turn")
    return (
        with_random_row_number(packed_rows, ["length"], ["doc_id", "piece"], seed=0)
        .join(slots, "length")
        .filter((slot_index >= 0) & (slot_index < F.col("turns")))
        .select(
            *unpack_row(
                [
                    name
                    for name in pieces.columns
                    if name.lower() not in ("sequence_id", "offset")
                ]
            ),
            (F.col("first_sequence") + slot_index % F.col("bins")).alias("sequence_id"),
            (
                F.col("first_offset")
                + F.floor(slot_index / F.col("bins")) * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, the concatenated `ids`, and its pieces' `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return assigned_pieces.groupBy("sequence_id").agg(
        F.aggregate(
            pieces["ids"], F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_slot_table(patterns: list[BinPattern]) -> pa.Table:
    """Map each run of each pattern to the range of row numbers (`turn`) that fill it, among pieces of its length."""
    slots = []
    assigned_counts = Counter()
    sequence_id = 0
    for runs, num_bins in patterns:
        offset = 0
        for length, num_items in runs:
            slots.append(
                dict(
                    zip(
                        _SLOT_COLUMNS,
                        (
                            length,
                            assigned_counts[length],
                            num_items * num_bins,
                            sequence_id,
                            num_bins,
                            offset,
                        ),
                    )
                )
            )
            assigned_counts[length] += num_items * num_bins
            offset += num_items * length
        sequence_id += num_bins
    return pa.Table.from_pylist(
        slots, pa.schema(dict.fromkeys(_SLOT_COLUMNS, pa.int64()))
    )
