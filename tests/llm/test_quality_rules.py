import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.builders import make_df, get_physical_plan, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_preserved,
    make_documents_df,
    make_random_text,
    add_conflicting_columns,
    make_docs_with_edge_case_ids,
)
from tillroll.llm import queries
from tillroll.llm.decision_list import (
    DecisionList,
    Rule,
    Threshold,
    learn_decision_list,
)
from tillroll.llm.quality_rules import apply_quality_rules, learn_quality_rules

BASE_RULE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_statistics(text):
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_sample_matches_reference_without_python_udfs_or_shuffles(
    spark, sample, sample_documents
):
    result_df = queries.quality_verdicts(spark, sample)
    assert collect_sorted_rows(result_df.select("doc_id", *BASE_RULE_COLUMNS)) == [
        (doc["doc_id"], *compute_reference_statistics(doc["text"]))
        for doc in sample_documents
    ]
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(result_df))


def test_learned_rules_generalize_to_held_out_labels(spark, sample):
    docs_df, labels_df = (
        queries.read_corpus_table(spark, sample, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    predictions = dict(
        apply_quality_rules(docs_df, rules).select("doc_id", "kept").collect()
    )
    held_out_labels = [
        label
        for label in pq.read_table(f"{sample}/labels.parquet").to_pylist()
        if label["doc_id"] % 2
    ]
    for quality, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    predictions[label["doc_id"]] == quality
                    for label in held_out_labels
                    if label["quality"] == quality
                ]
            )
            >= min_recall
        )


def test_edge_case_texts_and_base_rule_boundaries(spark):
    repeated_ngram = make_random_text(1, 5)
    boundary_texts = [
        make_random_text(2, 9),
        make_random_text(2, 10),
        f"{repeated_ngram} {make_random_text(3, 40)} {repeated_ngram}",
        f"{repeated_ngram} {make_random_text(3, 39)} {repeated_ngram}",
    ]
    texts = [*boundary_texts, *EDGE_CASE_TEXTS, "a a a a a", "a a a a a a"]
    result_df = apply_quality_rules(make_documents_df(spark, texts), DecisionList())
    assert collect_sorted_rows(result_df.select("doc_id", *BASE_RULE_COLUMNS)) == [
        (doc_id, *compute_reference_statistics(text))
        for doc_id, text in enumerate(texts)
    ]
    decisions = [
        row[1:]
        for row in collect_sorted_rows(result_df.select("doc_id", "kept", "rule"))
    ]
    assert decisions[:4] == [
        (False, "base"),
        (True, None),
        (True, None),
        (False, "base"),
    ]
    assert_extra_columns_preserved(result_df, "kept", "n_words", "n_lines")


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)
    features = {name: rng.random(4_000) for name in "abcd"}
    is_bad = ((features["a"] > 0.7) & (features["b"] <= 0.4)) | (features["c"] > 0.9)
    decision_list = learn_decision_list(features, ~is_bad ^ (rng.random(4_000) < 0.03))
    is_rejected = np.any([rule.holds(features) for rule in decision_list.rules], axis=0)
    assert decision_list.default and np.mean(is_rejected == is_bad) > 0.99
    assert sum(len(rule.thresholds) for rule in decision_list.rules) <= 10


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            Rule((Threshold("x", True, 2),), True),
            Rule((Threshold("x", True, 1),), False),
        )
    )
    decisions_df = (
        spark.range(1, 4)
        .select("id", rules.decide({"x": F.col("id")}).alias("by"))
        .select("id", "by.*")
    )
    assert collect_sorted_rows(decisions_df) == [
        (1, True, None),
        (2, False, "x > 1"),
        (3, True, "x > 2"),
    ]


def test_uninformative_labels_duplicate_rows_and_empty_input(spark):
    docs_df = add_conflicting_columns(
        make_docs_with_edge_case_ids(spark, make_random_text(1, 20))
    )
    labels_df = make_df(
        spark,
        "doc_id bigint, quality int",
        [(7, 1), (7, 1), (9, None), (None, 0), (5, 0), (6, 0)],
    )
    rules = learn_quality_rules(docs_df, add_conflicting_columns(labels_df))
    assert (
        rules
        == DecisionList()
        == learn_quality_rules(make_documents_df(spark, []), labels_df)
    )
    assert (
        collect_sorted_rows(apply_quality_rules(docs_df, rules).select("kept"))
        == [(True,)] * 4
    )
    assert apply_quality_rules(make_documents_df(spark, []), rules).count() == 0
