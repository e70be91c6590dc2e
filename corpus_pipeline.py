"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All but the last
return the columns of `documents`. Each stage's output is checkpointed to Parquet and read back, so losing an
executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation and returns empty output for empty input. All but
the last pass extra columns through unchanged, regardless of their names.

    python corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import recipe
from tillroll.llm.columns import WORD_PATTERN, unpack_row, pack_row
from tillroll.llm.language_id import filter_by_language
from tillroll.llm.mixing import apply_mix
from tillroll.llm.near_dedup import mark_near_duplicates
from tillroll.llm.queries import read_corpus_table
from tillroll.llm.selection import filter_kept_docs
from tillroll.session import build_session
from tillroll.sources.tables import write_table
from tillroll.workspace import new_scratch_path

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Nulls in other columns and duplicate rows have
    no effect. If there are no labels to train on, nothing can be classified, so all rows are kept.
    """
    _limit_arrow_batch_size(spark)
    model = recipe.fit_language_id_model(docs)
    return filter_by_language(docs, model) if model.labels else docs


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, drop boilerplate-only documents, and recompute `n_chars`.

    Null sources are grouped as one site, and each duplicate row counts as a separate page of its site.
    Null and empty texts pass through unchanged.
    """
    cleaned_df = recipe.remove_boilerplate(docs.select("source", "text", pack_row()))
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text").cast("bigint"))
    )
    filtered_df = cleaned_df.filter(
        (F.col("n_lines_dropped") == 0) | F.col("text").rlike(WORD_PATTERN)
    )
    return filtered_df.select(updated_row.alias("row")).select(
        *unpack_row(docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster.

    Null and blank texts form one cluster. Duplicate rows are kept once, and rows with a null id are always kept.
    """
    _limit_arrow_batch_size(spark)
    return filter_kept_docs(docs, mark_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Upsampled copies keep their `doc_id`.

    Null is treated as its own source and sorts last. Rows with no words are dropped. Every other row counts as
    a document, including duplicates and rows with a null id.
    """
    return apply_mix(docs, recipe.build_mix_plan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of every document, including duplicates, a position in a training sequence.

    A null or empty text yields one chunk containing only the end token. Rows with a null id are also packed.
    """
    _limit_arrow_batch_size(spark)
    return recipe.build_packing_manifest(docs)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB, as the JVM and Python each hold several copies. `run` restores the setting."""
    spark.conf.set(_BATCH_BYTES, "8m")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each stage writes to a new directory under `output_dir`."""
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    original_batch_bytes = spark.conf.get(_BATCH_BYTES)
    try:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    finally:
        spark.conf.set(_BATCH_BYTES, original_batch_bytes)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder, which gets one table per stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output).show()
