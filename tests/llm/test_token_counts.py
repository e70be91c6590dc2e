import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_docs_with_edge_case_ids,
)
from tillroll.llm.token_counts import apply_edits, count_tokens, make_edit
from tillroll.llm.tokenizer import SpanEncoder, get_tokenizer_path

EDITS_TYPE = "array<struct<start: bigint, length: bigint, replacement: string>>"

# Fragments that affect how adjacent text is split into pre-tokens.
FRAGMENTS = [
    *"   \n\t.,'s1aZé\u00a0\u2003\u0301日",
    "ll",
    "the",
    " word",
    "<|endoftext|>",
]


def make_fragment_text(rng, max_fragments):
    return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def vocabulary(request):
    return get_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def byte_vocabulary():
    return get_tokenizer_path("byte_bpe_50k.json")


def test_span_encoding_matches_full_text_encoding(vocabulary, encode, monkeypatch):
    monkeypatch.setattr("tillroll.llm.tokenizer._REMEMBERED_BYTES", 500)
    rng = random.Random(1)
    encoder = SpanEncoder(Path(vocabulary).read_text())
    for texts in (
        EDGE_CASE_TEXTS[1:],
        [],
        [""],
        *([make_fragment_text(rng, 25) for _ in range(1_000)] for _ in range(3)),
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets)[1:-1]
        ] == list(map(encode, texts))


def test_rejects_context_dependent_tokenizer(byte_vocabulary):
    tokenizer = Tokenizer.from_file(byte_vocabulary)
    tokenizer.normalizer = normalizers.Prepend("_")
    with pytest.raises(ValueError, match="independently"):
        SpanEncoder(tokenizer.to_str())


def test_token_counts_remain_exact_after_successive_edits(
    spark, vocabulary, encode, tmp_path
):
    rng = random.Random(2)
    texts = [*EDGE_CASE_TEXTS, *(make_fragment_text(rng, 300) for _ in range(400))]
    counts_df = count_tokens(
        make_documents_df(spark, texts).select("doc_id", "text"), vocabulary
    )
    assert collect_sorted_rows(counts_df.select("doc_id", "n_tokens")) == [
        (doc_id, len(encode(text))) for doc_id, text in enumerate(texts)
    ]

    for step in range(3):
        edits = []
        for doc_id, text in enumerate(text or "" for text in texts):
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.randint(0, 8)))
            gaps = [
                next_start - start
                for start, next_start in zip(starts, [*starts[1:], len(text)])
            ]
            lengths = [min(gap, rng.choice([0, 1, 1, 400])) for gap in gaps]
            edits.append(
                (
                    doc_id,
                    [
                        (*span, make_fragment_text(rng, rng.choice([1, 1, 2, 300])))
                        for span in zip(starts, lengths)
                    ],
                )
            )
            for start, length, replacement in reversed(edits[-1][1]):
                text = text[:start] + replacement + text[start + length :]
            texts[doc_id] = text
        with_edits_df = counts_df.join(
            make_df(spark, f"doc_id bigint, edits {EDITS_TYPE}", edits), "doc_id"
        )
        apply_edits(with_edits_df, "edits", vocabulary).drop("edits").write.parquet(
            f"{tmp_path}/{step}"
        )
        counts_df = spark.read.parquet(f"{tmp_path}/{step}")
        expected = [
            (doc_id, text, len(encode(text))) for doc_id, text in enumerate(texts)
        ]
        assert (
            collect_sorted_rows(counts_df.select("doc_id", "text", "n_tokens"))
            == expected
        )


def test_token_counts_are_exact_for_edits_near_leaf_boundary(spark, vocabulary, encode):
    text = "so  it's, " * 30
    edits = [
        (start, length, replacement)
        for start in range(120, 140)
        for length in (0, 1, 2)
        for replacement in ("", " ", "!", "x")
    ]
    df = make_df(
        spark, f"text string, edits {EDITS_TYPE}", [(text, [edit]) for edit in edits]
    )
    edited_rows = apply_edits(
        count_tokens(df, vocabulary), "edits", vocabulary
    ).collect()
    assert [row.n_tokens for row in edited_rows] == [
        len(encode(row.text)) for row in edited_rows
    ]


def test_small_edit_reencodes_only_small_part_of_long_text(spark, byte_vocabulary):
    counts_df = count_tokens(make_documents_df(spark, [LONG_TEXT]), byte_vocabulary)
    edited_df = apply_edits(
        counts_df, F.array(make_edit(100_000, 3, "x")), byte_vocabulary
    )
    assert 0 < edited_df.first().n_reencoded < 300
    assert_extra_columns_preserved(edited_df, "n_tokens")


def test_null_overlapping_and_out_of_range_edits(spark, byte_vocabulary):
    cases = [
        (None, "abcdef"),
        ([None, (None, 1, "x")], "abcdef"),
        ([(1, None, "x"), (1, 1, None), (1, 0, "y")], "axycdef"),
        ([(3, 9, "Y"), (1, 3, "X")], "aXY"),
        ([(-2, 3, "<"), (99, 1, ">")], "<bcdef>"),
        ([(0, 6, "")], ""),
    ]
    df = make_df(spark, f"edits {EDITS_TYPE}, expected string", cases).withColumn(
        "text", F.lit("abcdef")
    )
    edited_rows = apply_edits(
        count_tokens(df, byte_vocabulary), "edits", byte_vocabulary
    ).collect()
    assert [row.text for row in edited_rows] == [row.expected for row in edited_rows]


def test_duplicate_rows_null_ids_and_empty_input(spark, byte_vocabulary):
    assert (
        collect_sorted_rows(
            count_tokens(
                make_docs_with_edge_case_ids(spark, "a b"), byte_vocabulary
            ).select("n_tokens")
        )
        == [(2,)] * 4
    )
    empty_df = count_tokens(make_documents_df(spark, []), byte_vocabulary)
    assert (
        apply_edits(empty_df, F.array(make_edit(0, 0, "x")), byte_vocabulary).collect()
        == []
    )
