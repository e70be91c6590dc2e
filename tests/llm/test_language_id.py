import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    add_conflicting_columns,
    make_docs_with_edge_case_ids,
)
from tillroll.llm import queries, recipe
from tillroll.llm.arrays import flatten_texts
from tillroll.llm.byte_cnn import WINDOW_BYTES
from tillroll.llm.language_id import (
    identify_languages,
    filter_by_language,
    train_language_model,
)

# Two synthetic languages that use the same letters and differ only in letter order.
SYLLABLES = {"open": ["ka", "lo", "mi"], "shut": ["ak", "ol", "im"]}


def make_language_text(language, num_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (i, make_language_text(language, 40, i), language, None)
        for i, language in enumerate(["open"] * 500 + ["shut"] * 5)
    ]
    invalid_rows = [
        (None, "kalo", None, None),
        (900, None, "mute", None),
        (901, "123", "mute", None),
    ]
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + invalid_rows)
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_language_model(labelled, max_documents=20, steps=100)


def test_classifies_held_out_documents_accurately(spark, sample, sample_documents):
    rows = collect_sorted_rows(queries.document_languages(spark, sample))
    assert [row[1] for row in rows] == [
        zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2 for doc in sample_documents
    ]
    is_correct = [
        row[2] == doc["lang"] for row, doc in zip(rows, sample_documents) if row[1]
    ]
    assert np.mean(is_correct) > 0.97 and all(0 <= row[3] <= 1 for row in rows)


def test_held_out_labels_do_not_leak_into_training(labelled):
    relabelled_df = labelled.withColumn(
        "lang", F.when(recipe.is_held_out(), "secret").otherwise("open")
    )
    assert recipe.fit_language_id_model(relabelled_df).labels == ["open"]


def test_small_training_sample_includes_rare_language(model):
    assert model.labels == ["open", "shut"]


def test_lookup_tables_match_naive_convolution(model):
    window = np.frombuffer(b"kalo akol imka".ljust(WINDOW_BYTES, b"\0"), np.uint8)
    pooled = [
        np.max(
            [
                bank[range(len(bank)), window[i : i + len(bank)]].sum(0)
                for i in range(WINDOW_BYTES - len(bank) + 1)
            ],
            0,
        )
        for bank in model.banks
    ]
    exp_logits = np.exp(np.concatenate(pooled) @ model.weights + model.bias)
    assert model.predict(*flatten_texts(pa.array(["kalo akol imka"])))[
        0
    ] == pytest.approx(exp_logits / exp_logits.sum(), rel=0.01)


def test_prediction_uses_full_text(spark, model):
    docs = make_documents_df(
        spark,
        [
            f"{make_language_text('open', 3_000)} {make_language_text('shut', 7_000)}",
            make_language_text("open", 3).upper(),
            "42",
        ],
    )
    mixed_row, uppercase_row, _ = collect_sorted_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred", "score")
    )
    assert (mixed_row[1:], uppercase_row[1]) == (
        ("shut", pytest.approx(0.7, abs=0.02)),
        "open",
    )
    assert collect_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [
        (0,),
        (1,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, min_score=0.8).select("doc_id")
    ) == [(1,)]
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["shut"]).select("doc_id")
    ) == [(0,)]


def test_keeps_bilingual_text(spark, model):
    assert (
        filter_by_language(
            make_documents_df(
                spark,
                [
                    f"{make_language_text('open', 500)} {make_language_text('shut', 500)}"
                ],
            ),
            model,
        ).count()
        == 1
    )


def test_handles_edge_case_rows(spark, model):
    result_df = identify_languages(make_documents_df(spark, EDGE_CASE_TEXTS), model)
    assert collect_sorted_rows(
        result_df.filter("lang_pred = 'und'").select("doc_id", "score")
    ) == [(0, 0), (1, 0), (2, 0), (4, 0)]
    assert_extra_columns_preserved(result_df, "Score")
    duplicates_df = identify_languages(
        make_docs_with_edge_case_ids(spark, "kalomi"), model
    )
    assert collect_sorted_rows(duplicates_df.select("lang_pred")) == [
        ("open",)
    ] * 4 and "Exchange" not in get_physical_plan(duplicates_df)
    assert identify_languages(make_documents_df(spark, []), model).count() == 0


def test_model_without_labels_predicts_undetermined(spark):
    empty_model = train_language_model(make_documents_df(spark, []))
    assert collect_sorted_rows(
        identify_languages(make_documents_df(spark, ["kalomi"]), empty_model).select(
            "lang_pred"
        )
    ) == [("und",)]
