"""Small synthetic corpora for the tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' intermediate and output columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "row record size length hash digest class_id bucket block site line kept Score origin copies turn _salt "
    "n_words n_lines n_tokens offset weight a.b `c"
).split()


def make_random_text(seed: int, num_words: int) -> str:
    """Generate a text of random words with very few duplicates."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyzéß", k=6))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the word at each given position with a new word."""
    return " ".join(
        f"new{i}" if i in positions else word for i, word in enumerate(text.split())
    )


LONG_TEXT = make_random_text(0, 30_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "12 ## !!",
    "a\u00a0b \u2003 c\u0085 d \u3000\u3000e",
    "ΟΔΟΣ. İstanbul, e\u0301 \u0301 日本語の 文 😀\x00",
    "it's  <|endoftext|> said,<|startoftext|>. 'tis\n\n  so ",
    "one line\r\none line\r\n\none line\none line\n",
    "a" * 3_000,
    "to and fro " * 300,
    LONG_TEXT,
]


def make_documents_df(
    spark: SparkSession,
    texts: list[str | None],
    sources: list[str | None] | None = None,
) -> DataFrame:
    """Build a documents DataFrame with ids from 0, three partitions, and extra columns with conflicting names."""
    rows = [(i, text, None, sources and sources[i]) for i, text in enumerate(texts)]
    return add_conflicting_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def make_docs_with_edge_case_ids(spark: SparkSession, text: str) -> DataFrame:
    """Build four rows with the same text: two duplicates with id 7, one with id 9, and one with a null id."""
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text, None, None) for doc_id in (7, 7, 9, None)],
    )


def assert_extra_columns_preserved(
    result_df: DataFrame, *overwritten_cols: str
) -> None:
    """Assert that column names are unique and that all extra columns except `overwritten_cols` are unchanged."""
    row = result_df.first().asDict()
    assert len({name.lower() for name in result_df.columns}) == len(result_df.columns)
    assert {
        name for name in CONFLICTING_COLUMN_NAMES if row.get(name) != "extra"
    } == set(overwritten_cols)
