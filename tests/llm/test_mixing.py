from collections import Counter
from itertools import product

import numpy as np
import pytest

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    assert_extra_columns_preserved,
    make_documents_df,
    make_docs_with_edge_case_ids,
)
from tillroll.llm import queries, recipe
from tillroll.llm.mixing import apply_mix, plan_mix, weights_by_source
from tillroll.llm.subset_sum import sample_to_budget, solve_bounded_knapsack


def compute_reference_targets(sizes):
    """Allocate 1.5x the corpus size by cyclic weights 5:2:1, capping each source at 2x and redistributing the excess."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        budget = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        shares = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        sources_over_cap = [
            source for source, share in shares.items() if share > 2 * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | shares
        for source in sources_over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def check_plan_and_get_deviations(plan_rows, texts, sources):
    """Validate sizes, targets and copy counts, and return each source's absolute deviation from its target in words."""
    sizes, sampled_words = Counter(), Counter()
    for row, text, source in zip(plan_rows, texts, sources, strict=True):
        assert row.size == len((text or "").encode().split()) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sizes[source] += row.size
        sampled_words[source] += row.taken
    targets = compute_reference_targets(sizes)
    assert [row.source_size for row in plan_rows] == [
        sizes[source] for source in sources
    ]
    assert [row.target for row in plan_rows] == pytest.approx(
        [targets[source] for source in sources]
    )
    return {
        source: abs(sampled_words[source] - target)
        for source, target in targets.items()
    }


def test_sample_mix_meets_targets_to_nearest_word(spark, sample, sample_documents):
    texts, sources = (
        [doc[name] for doc in sample_documents] for name in ("text", "source")
    )
    assert (
        max(
            check_plan_and_get_deviations(
                sorted(queries.source_mix(spark, sample).collect()), texts, sources
            ).values()
        )
        <= 0.5
    )


def test_handles_edge_case_and_skewed_sources(spark, configure):
    edge_case_rows = [
        (None, "mute"),
        (" ", "mute"),
        ("", "Z"),
        (LONG_TEXT, "\U0001f600"),
        ("a\u00a0b", ""),
    ]
    regular_rows = [
        ("w " * (i % 97 + 1), ["Z", "a", None, "～"][i % 4]) for i in range(800)
    ]
    texts, sources = map(
        list, zip(*edge_case_rows, *regular_rows, *[("w " * 50, "é")] * 900)
    )
    docs = make_documents_df(spark, texts, sources)
    plan_df = recipe.build_mix_plan(docs)
    rows = sorted(plan_df.collect())
    deviations = check_plan_and_get_deviations(rows, texts, sources)
    assert (
        deviations.pop("\U0001f600") <= 15_000
        and deviations.pop("é") <= 25
        and max(deviations.values()) <= 0.5
    )

    mixed_df = apply_mix(docs, plan_df)
    assert Counter(collect_sorted_rows(mixed_df.select("doc_id"))) == Counter(
        {(row.doc_id,): row.copies for row in rows}
    )
    assert_extra_columns_preserved(mixed_df)
    configure("spark.sql.shuffle.partitions", 3)
    assert sorted(recipe.build_mix_plan(docs.repartition(5)).collect()) == rows


def test_seed_controls_sampling_of_equal_size_documents(spark):
    docs = make_documents_df(spark, ["a b"] * 100, ["kept", None] * 50)
    plan_dfs = (
        plan_mix(docs, weights_by_source({"kept": 1}), 0.2, 1, seed=seed)
        for seed in (0, 1)
    )
    first_ids, second_ids = (
        {row.doc_id for row in plan_df.filter("copies = 1").collect()}
        for plan_df in plan_dfs
    )
    assert (
        len(first_ids) == len(second_ids) == 20
        and first_ids != second_ids
        and all(doc_id % 2 == 0 for doc_id in first_ids)
    )


def test_knapsack_finds_total_closest_to_budget():
    rng = np.random.default_rng(1)
    for _ in range(300):
        sizes, counts = rng.choice(np.arange(1, 60), 3, replace=False), rng.integers(
            0, 6, 3
        )
        budget = rng.random() * (sizes @ counts)
        min_deviation = min(
            abs(sizes @ candidate - budget)
            for candidate in product(*(range(count + 1) for count in counts))
        )
        quotas = solve_bounded_knapsack(sizes, counts, budget, rng)
        assert (
            abs(sizes @ quotas - budget) == min_deviation and (quotas <= counts).all()
        )


def test_meets_large_budget_exactly_with_uniform_sampling_rate():
    sizes = np.arange(1, 3_001)
    counts = 10**10 // sizes
    quotas = sample_to_budget(
        sizes, counts, budget := int(sizes @ counts) // 3, np.random.default_rng(2)
    )
    assert sizes @ quotas == budget and np.allclose(quotas / counts, 1 / 3, atol=0.001)


def test_applies_plan_per_row_with_duplicate_or_null_ids(spark):
    rows = [
        (doc_id, text, None, source)
        for doc_id in (None, 0)
        for text in ("a", "b")
        for source in ("in", "out")
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    mixed_df = apply_mix(docs, plan_mix(docs, weights_by_source({"in": 1}), 1, 2))
    assert Counter(collect_sorted_rows(mixed_df)) == {
        row: 2 for row in rows if row[3] == "in"
    }


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    docs = make_docs_with_edge_case_ids(spark, "a b")
    plan_df = plan_mix(docs, weights_by_source({None: 1}), 2, 2)
    assert collect_sorted_rows(plan_df.select("doc_id", "taken")) == [
        (None, 4),
        (7, 4),
        (7, 4),
        (9, 4),
    ]
    assert apply_mix(docs, plan_df).count() == 8
    assert recipe.build_mix_plan(make_documents_df(spark, [])).collect() == []
