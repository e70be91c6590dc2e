"""Quality filtering with interpretable rules learned from labelled documents and evaluated as Spark expressions."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.columns import (
    WHITESPACE,
    WORD_PATTERN,
    bind_once,
    sanitize_text,
    with_struct_fields,
)
from tillroll.llm.decision_list import (
    DecisionList,
    make_decision_struct,
    learn_decision_list,
)

STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_non_letters",
)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"
_NGRAM_SIZE = 5


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the `STATISTIC_COLUMNS`, computed over the full `text`. All are 0 for a null or blank text.

    Words are separated by ASCII whitespace, and `word_chars` counts their characters. Blank lines are ignored,
    and `n_dup_lines` counts the lines equal to an earlier line. `n_repeat_words` counts the words covered by a
    5-gram that occurs more than once in the text.
    """
    words = F.regexp_extract_all(sanitize_text(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(sanitize_text(), "\n"),
        lambda line: F.ltrim(line, F.lit(WHITESPACE)) != "",
    )
    statistics = bind_once(
        words,
        lambda words: bind_once(lines, lambda lines: _compute_statistics(words, lines)),
    )
    # A generator (explode) stops the optimizer from inlining the whole expression into each downstream condition.
    return with_struct_fields(docs, F.explode(F.array(statistics)), STATISTIC_COLUMNS)


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> DecisionList:
    """Learn a decision list from `labels`, which assign `quality` 1 (keep) or 0 (drop) to a subset of `doc_id` values.

    The rules are fitted on the statistics of at most `max_examples` labelled documents, sampled by a hash of the id
    and `seed`. Null labels, labels with no matching document and documents that fail the base rule are excluded.
    Conflicting labels resolve to the lowest. With no examples, the resulting list keeps every document.
    """
    sampled_labels = (
        labels.filter(F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") > 0).alias("is_good"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(max_examples)
    )
    labelled_stats = with_statistics(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    features = _build_features()
    example = F.struct("is_good", F.array(*features.values()).alias("values"))
    deduplicated = (
        labelled_stats.filter(~_fails_base_rule())
        .groupBy("doc_id")
        .agg(F.min(example).alias("example"))
    )
    examples = [row.example for row in sorted(deduplicated.collect())]
    feature_matrix = np.array([example["values"] for example in examples]).reshape(
        -1, len(features)
    )
    is_good = np.array([example["is_good"] for example in examples], bool)
    return learn_decision_list(
        dict(zip(features, feature_matrix.T)), is_good, seed=seed
    )


def apply_quality_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Add the `STATISTIC_COLUMNS`, `base_failed`, `kept`, and the matching `rule`, which is null if none matched.

    The base rule takes precedence over the learned rules. It rejects texts with fewer than `MIN_WORDS` words,
    including null and empty ones, and texts in which more than `MAX_REPEAT_PERCENT` percent of the words repeat.
    A value equal to a learned threshold does not exceed it. Rows are evaluated independently, in the JVM and without
    a shuffle, so duplicates are preserved and empty input gives empty output. Other columns, null or not, are passed
    through unless their names collide with the new columns.
    """
    decision = F.when(
        _fails_base_rule(), make_decision_struct(False, "base")
    ).otherwise(rules.decide(_build_features()))
    result = F.struct(
        _fails_base_rule().alias("base_failed"),
        decision["verdict"].alias("kept"),
        decision["rule"].alias("rule"),
    )
    return with_struct_fields(
        with_statistics(docs), result, ["base_failed", "kept", "rule"]
    )


def _fails_base_rule() -> Column:
    n_words = F.col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )


def _build_features() -> dict[str, Column]:
    """Return the features available to rules. If several split the examples equally well, the first is chosen."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(denominator, F.lit(1))

    return {
        "non_letter_share": ratio("n_non_letters", "word_chars"),
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "dup_line_share": ratio("n_dup_lines", "n_lines"),
        "distinct_word_share": ratio("n_distinct_words", "n_words"),
        "chars_per_word": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "n_words": F.col("n_words").cast("double"),
    }


def _compute_statistics(words: Column, lines: Column) -> Column:
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(sanitize_text(), F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.size(words) > _NGRAM_SIZE,
            bind_once(_build_ngrams(words), _count_repeated_words),
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_distinct_words": F.size(F.array_distinct(words)),
        "n_capitals": F.regexp_count(sanitize_text(), F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(sanitize_text(), F.lit(r"[^\p{L}\p{M}\s]")),
    }
    return F.struct(
        *(counts[name].cast("bigint").alias(name) for name in STATISTIC_COLUMNS)
    )


def _build_ngrams(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE)
    return F.transform(
        starts,
        lambda start: F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(_NGRAM_SIZE))
        ),
    )


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a repeated n-gram in `windows`.

    Sorting makes duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_ngrams, i - 1)["window"],
                F.get(sorted_ngrams, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_ngrams = F.sort_array(
        F.transform(
            windows, lambda ngram, i: F.struct(ngram.alias("window"), i.alias("start"))
        )
    )
    has_duplicates = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_duplicates,
        bind_once(bind_once(sorted_ngrams, find_duplicate_starts), count_covered_words),
    ).otherwise(0)
