import hashlib
import random
import re

import numpy as np
import pytest

from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    make_docs_with_edge_case_ids,
)
from tests.test_lost_executors import collect_with_executor_loss
from tillroll.llm import queries
from tillroll.llm.prefix_free import PrefixFreeParser
from tillroll.llm.substring_dedup import (
    _assign_blocks,
    default_block_bytes,
    remove_duplicate_substrings,
)


def brute_force_dedup(texts, length=50):
    """Return each text's byte size, removed spans and remaining bytes, using a set of all substrings in earlier texts."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        substrings, removal_mask = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ], bytearray(len(data))
        for start, substring in enumerate(substrings):
            if substring in seen:
                removal_mask[start : start + length] = b"x" * length
        seen.update(substrings)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def make_overlapping_texts(seed, count):
    """Generate texts by concatenating random substrings of a few sources, some of them highly repetitive."""
    rng = random.Random(seed)
    sources = [
        make_random_text(1, 300),
        "".join(rng.choices("ab\0", k=900)),
        "\0" * 200,
        "abc" * 80,
        "日本語é" * 40,
    ]

    def sample_substring():
        source = rng.choice(sources)
        return source[
            (start := rng.randrange(len(source))) : start + rng.randint(1, 90)
        ]

    return [
        "".join(sample_substring() for _ in range(rng.randint(0, 6)))
        for _ in range(count)
    ]


def collect_results(result_df):
    rows = sorted(result_df.collect(), key=lambda row: (row.doc_id is not None, row))
    return [
        (row.n_bytes, list(map(tuple, row.spans)), bytes(row.remaining)) for row in rows
    ]


def test_sample_matches_brute_force(spark, sample, sample_documents):
    result_df = queries.repeated_passages(spark, sample)
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (size, size - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for size, spans, remaining in brute_force_dedup(
            doc["text"] for doc in sample_documents
        )
    ]
    final_plan = get_physical_plan(result_df).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == 1


@pytest.mark.parametrize(
    "length, hot_trigger", [(50, 5_000), (50, 3), (17, 20), (80, 1)]
)
def test_edge_case_and_repetitive_texts_match_brute_force(spark, length, hot_trigger):
    texts = [*EDGE_CASE_TEXTS, *make_overlapping_texts(length, 300), *EDGE_CASE_TEXTS]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, texts), length, 30_000, hot_trigger
    )
    assert collect_results(result_df) == brute_force_dedup(texts, length)


def test_matches_require_50_bytes_and_do_not_cross_document_boundaries(spark):
    text = "".join(map(chr, range(40, 120)))
    docs_df = make_documents_df(
        spark, [text[:40], text[40:], text, f"!{text[:49]}!", f"!{text[10:60]}!"]
    )
    assert [
        spans for _, spans, _ in collect_results(remove_duplicate_substrings(docs_df))
    ] == [[], [], [], [], [(1, 51)]]


def test_prefix_free_parse_produces_sorted_corpus_suffixes():
    text = "".join(make_overlapping_texts(3, 60)).encode()
    parser = PrefixFreeParser(50)
    data = np.frombuffer(text, np.uint8)
    triggers = parser.find_triggers(data)
    contexts = parser.contexts(
        data,
        triggers,
        np.diff(triggers, prepend=-1) - 1,
        len(data) - triggers - parser.trigger,
    )
    rows, columns, differs_from_previous = parser.suffix_array(contexts)
    suffixes = [
        text[start : start + 50] for start in triggers[rows] - parser.reach + columns
    ]
    assert suffixes == sorted(
        text[start : start + 50] for start in range(len(text) - 49)
    )
    assert differs_from_previous.tolist() == [
        suffix != previous for previous, suffix in zip([None, *suffixes], suffixes)
    ]


def test_shuffle_recomputation_is_deterministic_after_executor_loss(
    spark, as_if_large, configure
):
    configure("spark.sql.shuffle.partitions", 2)
    texts = make_overlapping_texts(4, 60)
    result_df = remove_duplicate_substrings(make_documents_df(spark, texts)).select(
        "doc_id", "remaining"
    )
    assert [row[1] for row in collect_with_executor_loss(result_df)] == [
        row[2] for row in brute_force_dedup(texts)
    ]


def test_skewed_doc_id_is_distributed_across_blocks(spark):
    first_passage = make_random_text(1, 20)
    second_passage = make_random_text(2, 20)
    rows = [
        (0, first_passage, None, None),
        *[(1, f"{first_passage}|{second_passage}", None, None)] * 400,
        (2, second_passage, None, None),
    ]
    docs_df = make_df(spark, DOCUMENTS_SCHEMA, rows)
    assert (
        max(
            count
            for _, count in _assign_blocks(docs_df, 8)
            .groupBy("block")
            .count()
            .collect()
        )
        < 100
    )
    expected_first, expected_skewed, expected_last = brute_force_dedup(
        [first_passage, f"{first_passage}|{second_passage}", second_passage]
    )
    assert collect_results(
        remove_duplicate_substrings(docs_df, block_bytes=20_000)
    ) == [expected_first, *[expected_skewed] * 400, expected_last]


def test_block_pair_count_scales_linearly_and_block_size_is_bounded():
    small_corpus_pairs, large_corpus_pairs = (
        (size / default_block_bytes(size)) ** 2 for size in (10**10, 10**12)
    )
    assert large_corpus_pairs / small_corpus_pairs == pytest.approx(100, rel=1e-3)
    assert [default_block_bytes(size) >> 20 for size in (0, 10**9, 10**14)] == [
        4,
        4,
        128,
    ]


def test_edge_case_ids_and_empty_input(spark):
    text = "x" * 60
    extreme_ids_df = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(2**63 - 1, text, None, None), (-(2**63), "y" * 60, None, None)],
    )
    result_df = remove_duplicate_substrings(
        make_docs_with_edge_case_ids(spark, text).union(extreme_ids_df)
    )
    assert [spans for _, spans, _ in collect_results(result_df)] == [
        [],
        [],
        [],
        [],
        [(0, 60)],
        [(0, 60)],
    ]
    assert collect_results(result_df)[0] == (60, [], text.encode())
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []
