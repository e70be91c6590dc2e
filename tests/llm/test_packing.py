import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
    make_docs_with_edge_case_ids,
)
from tillroll.llm import queries, recipe
from tillroll.llm.bin_packing import best_fit_decreasing, fix_dominant_sets, plan_bins
from tillroll.llm.packing import (
    assemble_sequences,
    tokenize_and_split,
    assign_pieces_to_sequences,
)
from tillroll.llm.tokenizer import get_tokenizer_path

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(get_tokenizer_path(recipe.TOKENIZER_FILENAME))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
    )


def make_length_histogram(lengths, capacity):
    return np.bincount(np.array(lengths, int), minlength=capacity + 1)


def expand_patterns(patterns):
    return [
        [length for length, num_items in runs for _ in range(num_items)]
        for runs, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(lengths, capacity, loads=()):
    """Return the optimal bin count by exhaustively trying every bin for every item."""
    if not lengths:
        return len(loads)
    candidates = (
        (*loads[:i], load + lengths[-1], *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    )
    return min(
        fewest_bins(lengths[:-1], capacity, tuple(sorted(new_loads)))
        for new_loads in candidates
        if max(new_loads) <= capacity
    )


def check_and_count_sequences(placements, capacity):
    """Assert that sequences are numbered from 0 and have no gaps or overflow, then return their count."""
    end_offsets = defaultdict(int)
    for row in sorted(placements, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert (
        sorted(end_offsets) == list(range(len(end_offsets)))
        and max(end_offsets.values()) <= capacity
    )
    return len(end_offsets)


def test_dominance_reduction_preserves_optimal_bin_count():
    rng, fixed_set_sizes = random.Random(1), set()
    for _ in range(600):
        lengths = sorted(
            rng.choices(range(rng.randint(1, 9), rng.randint(12, 31)), k=8)
        )
        fixed_patterns, remaining_counts = fix_dominant_sets(
            make_length_histogram(lengths, 30)
        )
        remaining_lengths = np.repeat(np.arange(31), remaining_counts).tolist()
        assert sorted(
            sum(expand_patterns(fixed_patterns), remaining_lengths)
        ) == lengths and all(
            sum(bin_items) <= 30 for bin_items in expand_patterns(fixed_patterns)
        )
        assert len(expand_patterns(fixed_patterns)) + fewest_bins(
            tuple(remaining_lengths), 30
        ) == fewest_bins(tuple(lengths), 30)
        fixed_set_sizes.update(map(len, expand_patterns(fixed_patterns)))
    assert fixed_set_sizes == {1, 2, 3}


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(2)
    for _ in range(100):
        lengths, loads = rng.choices(rng.sample(range(1, 51), 6), k=80), [0] * 80
        for length in sorted(lengths, reverse=True):
            loads[
                loads.index(max(load for load in loads if load + length <= 50))
            ] += length
        assert sorted(
            map(
                sum,
                expand_patterns(
                    best_fit_decreasing(make_length_histogram(lengths, 50))
                ),
            )
        ) == sorted(filter(None, loads))


def test_plan_size_is_bounded_for_large_corpus():
    counts = np.append(
        0, np.random.default_rng(3).integers(10**11, size=512) // np.arange(1, 513)
    )
    plan, packed_counts = plan_bins(counts), Counter()
    for runs, num_bins in plan:
        for length, num_items in runs:
            packed_counts[length] += num_items * num_bins
    assert (
        len(plan) < 4 * 512
        and [packed_counts[length] for length in range(513)] == counts.tolist()
    )


def test_sample_pieces_match_reference_tokenizer_and_pack_efficiently(
    spark, sample, sample_documents, encode
):
    placements = queries.packed_pieces(spark, sample).collect()
    expected = []
    for doc in sample_documents:
        token_ids = encode(doc["text"])
        for piece_index, piece_tokens in enumerate(
            np.split(token_ids, range(2048, len(token_ids), 2048))
        ):
            expected.append(
                (
                    doc["doc_id"],
                    piece_index,
                    2048 * piece_index,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens.tobytes()),
                )
            )
    assert sorted(row[:5] for row in placements) == expected
    assert (
        check_and_count_sequences(placements, 2048)
        <= 1.005 * sum(row.length for row in placements) / 2048 + 1
    )


def test_sequences_preserve_all_tokens_of_edge_case_texts(spark, encode):
    texts = [*EDGE_CASE_TEXTS, "a " * 63, "a " * 64]
    placements_df = assign_pieces_to_sequences(
        tokenize_and_split(
            make_documents_df(spark, texts),
            get_tokenizer_path(recipe.TOKENIZER_FILENAME),
            64,
            0,
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(placements_df).collect()
    }
    pieces_by_doc = defaultdict(list)
    for row in sorted(placements_df.collect()):
        pieces_by_doc[row.doc_id].append(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    assert [np.concatenate(pieces).tolist() for pieces in pieces_by_doc.values()] == [
        encode(text).tolist() for text in texts
    ]
    assert [list(map(len, pieces)) for pieces in pieces_by_doc.values()][-2:] == [
        [64],
        [64, 1],
    ]


def test_placements_are_independent_of_partitioning(spark, configure):
    pieces_df = add_conflicting_columns(
        make_df(
            spark,
            PIECES_SCHEMA,
            [
                (doc_id, 0, 7 if doc_id % 3 else doc_id % 50 + 1)
                for doc_id in range(3_000)
            ],
        )
    )
    placements_df = assign_pieces_to_sequences(pieces_df, 50)
    assert_extra_columns_preserved(placements_df, "length", "offset")
    baseline = sorted(placements_df.collect())
    check_and_count_sequences(baseline, 50)
    configure("spark.sql.shuffle.partitions", 3)
    assert (
        sorted(assign_pieces_to_sequences(pieces_df.repartition(5), 50).collect())
        == baseline
    )


def test_duplicate_rows_null_ids_empty_input_and_invalid_lengths(spark):
    assert (
        check_and_count_sequences(
            placements := recipe.build_packing_manifest(
                make_docs_with_edge_case_ids(spark, "a b")
            ).collect(),
            2048,
        )
        == 1
    )
    assert len(placements) == 4
    assert (
        collect_sorted_rows(recipe.build_packing_manifest(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        assign_pieces_to_sequences(
            make_df(spark, PIECES_SCHEMA, [(1, 0, 51), (2, 0, None), (3, 0, 50)]), 50
        )
