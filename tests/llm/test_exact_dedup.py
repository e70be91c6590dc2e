import hashlib

import pytest
from pyspark.sql import functions as F

from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    LONG_TEXT,
    assert_extra_columns_preserved,
    make_documents_df,
    make_docs_with_edge_case_ids,
)
from tests.warehouse import assert_matches_sql
from tillroll.llm import queries
from tillroll.llm.bloom import might_be_duplicate
from tillroll.llm.exact_dedup import mark_exact_duplicates
from tillroll.llm.selection import filter_kept_docs


def test_sample_matches_reference_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample), sample, queries.EXACT_DUPLICATES_SQL
    )


@pytest.mark.parametrize("filter_bytes", [1 << 20, 8])
def test_keeps_longest_text_and_breaks_ties_by_lowest_id(spark, filter_bytes):
    docs = make_documents_df(
        spark,
        [
            None,
            "",
            " \n",
            "ab c",
            "a bc",
            "abc",
            "a\u00a0bc",
            "Abc",
            LONG_TEXT,
            f"{LONG_TEXT}\v",
        ],
    )
    marked_df = mark_exact_duplicates(docs, filter_bytes)
    rows = collect_sorted_rows(marked_df)
    assert [row[1:3] for row in rows] == [
        *[(2, 3)] * 3,
        *[(3, 3)] * 3,
        (6, 1),
        (7, 1),
        (9, 2),
        (9, 2),
    ]
    assert [rows[0][4], rows[3][4]] == [
        hashlib.sha256(text).hexdigest() for text in (b"", b"abc")
    ]
    deduped_df = filter_kept_docs(docs, marked_df)
    assert collect_sorted_rows(deduped_df.select("doc_id")) == [
        (2,),
        (3,),
        (6,),
        (7,),
        (9,),
    ]
    assert_extra_columns_preserved(deduped_df)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(0, 50_000, numPartitions=5).selectExpr(
        "id", "if(id % 3 = 0, 0, id % 49000) AS value"
    )
    hashed_df = values_df.withColumn("hash", F.xxhash64("value"))
    candidates = {
        row.value
        for row in hashed_df.filter(
            might_be_duplicate(hashed_df, "hash", 1 << 20)
        ).collect()
    }
    duplicates = {
        row.value
        for row in values_df.groupBy("value").count().filter("count > 1").collect()
    }
    assert (
        len(duplicates) > 300
        and duplicates <= candidates
        and len(candidates - duplicates) < 100
    )


def test_keeps_distinct_texts_with_duplicate_or_null_ids(spark):
    rows = [
        (1, "a", "fr"),
        (1, "a", "de"),
        (1, "b", None),
        (2, "b", None),
        (None, "c", None),
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    deduped_df = filter_kept_docs(docs, mark_exact_duplicates(docs)).drop("source")
    assert collect_sorted_rows(deduped_df) == [
        (None, "c", None),
        (1, "a", "de"),
        (1, "b", None),
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark):
    marked_df = mark_exact_duplicates(make_docs_with_edge_case_ids(spark, "x")).drop(
        "text_sha256"
    )
    assert collect_sorted_rows(marked_df) == [
        (None, 7, 4, False),
        (7, 7, 4, True),
        (7, 7, 4, True),
        (9, 7, 4, False),
    ]
    assert mark_exact_duplicates(make_documents_df(spark, [])).count() == 0
