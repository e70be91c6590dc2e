from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_words,
)

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
    | dict.fromkeys(CONFLICTING_COLUMN_NAMES, pa.string())
)
FOOTER = "All rights reserved by the site."


def run_pipeline_on_rows(spark, data_dir, rows):
    """Run the pipeline on the given rows and return the table written by each stage."""
    pq.write_table(pa.Table.from_pylist(rows, SCHEMA), data_dir / "documents.parquet")
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        pq.read_table(data_dir / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]


def test_pipeline_applies_every_stage(spark, sample_documents, tmp_path):
    bodies = [
        " ".join(doc["text"].split()[::-1])
        for doc in sample_documents
        if doc["lang"] == "en"
    ]
    bodies = [body for body in bodies if len(set(body.split())) > 200][:4]
    texts = [
        *(f"{body}\n{FOOTER}" for body in bodies),
        FOOTER,
        replace_words(bodies[0], 50),
        "12 34",
        *EDGE_CASE_TEXTS,
    ]
    synthetic_docs = [
        {"doc_id": 5_000 + i, "text": text, "n_lines": "extra"}
        for i, text in enumerate(texts)
    ]
    *tables, packed = run_pipeline_on_rows(
        spark,
        tmp_path,
        [
            *sample_documents[:300],
            *synthetic_docs,
            synthetic_docs[1],
            {"text": bodies[2]},
        ],
    )
    assert all(table.column_names == SCHEMA.names for table in tables)
    language_filtered, cleaned, deduplicated, _ = (
        {row["doc_id"]: row for row in table.to_pylist()} for table in tables
    )

    assert {5_000, 5_004, 5_005} <= language_filtered.keys() and not {
        5_006,
        5_007,
        5_008,
    } & language_filtered.keys()
    assert all(
        doc["doc_id"] in language_filtered
        for doc in sample_documents[:300]
        if doc["n_chars"] > 100
    )
    assert [cleaned[5_000][name] for name in ("text", "n_chars", "n_lines")] == [
        bodies[0],
        len(bodies[0]),
        "extra",
    ]
    assert 5_004 not in cleaned and 5_005 in cleaned
    assert (
        {5_000, 5_001} <= deduplicated.keys()
        and 5_005 not in deduplicated
        and len(deduplicated) == len(tables[2])
    )

    copy_counts = Counter(tables[3]["doc_id"].to_pylist())
    words_before, words_after = (
        sum(len(text.encode().split()) for text in table["text"].to_pylist())
        for table in tables[2:]
    )
    assert (
        copy_counts.keys() < deduplicated.keys()
        and abs(words_after / words_before - 1.5) < 0.15
    )
    assert (
        Counter(row["doc_id"] for row in packed.to_pylist() if row["piece"] == 0)
        == copy_counts
    )


def test_empty_input_produces_empty_outputs_and_preserves_session_config(
    spark, tmp_path, configure
):
    configure(config_key := "spark.sql.execution.arrow.maxBytesPerBatch", "32m")
    assert [len(table) for table in run_pipeline_on_rows(spark, tmp_path, [])] == [
        0
    ] * 5
    assert spark.conf.get(config_key) == "32m"


def test_language_filter_keeps_all_documents_when_none_are_labeled(spark):
    assert (
        corpus_pipeline.keep_known_languages(
            spark, make_documents_df(spark, ["some words", None]), ""
        ).count()
        == 2
    )
