"""Corpus queries that run the operators with production settings on the tables in a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and `pages`
(page_id, url, html), each stored as `<name>.parquet`. Queries that can be expressed in SQL are followed by an
equivalent DuckDB statement, which the tests use as the reference implementation.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import recipe
from tillroll.llm.exact_dedup import mark_exact_duplicates
from tillroll.llm.html_extraction import extract_main_text
from tillroll.llm.language_id import identify_languages
from tillroll.llm.near_dedup import mark_near_duplicates
from tillroll.llm.quality_rules import apply_quality_rules, learn_quality_rules
from tillroll.llm.substring_dedup import remove_duplicate_substrings


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from the file or directory `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_corpus_table(spark, data_dir, "documents"))


EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS length,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER (PARTITION BY text_sha256 ORDER BY length DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size, doc_id = keep_id AS kept, text_sha256
FROM digests
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    texts = docs.select("doc_id", recipe.is_held_out().alias("held_out"), "text")
    return identify_languages(texts, recipe.fit_language_id_model(docs)).drop("text")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on substrings of 50+ bytes found in an earlier document, and a hash of the rest."""
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("remaining")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and the results of the base rule and the rules learned from `labels`."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    rules = learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    return apply_quality_rules(docs, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "rule",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return recipe.build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return recipe.build_mix_plan(read_corpus_table(spark, data_dir, "documents"))


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the lines that occur frequently across its source's pages."""
    cleaned = recipe.remove_boilerplate(read_corpus_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


TEXTS_WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
          FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''))
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY source
), judged AS (
    SELECT doc_id, line, position, count(DISTINCT doc_id) OVER (PARTITION BY lines.source, content) AS holders,
           content <> '' AND holders >= 3 AND 100 * holders > pages AS dropped
    FROM lines JOIN sites ON lines.source IS NOT DISTINCT FROM sites.source
)
SELECT doc_id, source,
       CASE WHEN text IS NOT NULL
            THEN coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '') END AS text,
       count(line) AS n_lines, count(*) FILTER (dropped) AS n_lines_dropped
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, source, documents.text
"""


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using five-word shingles and a similarity of at least 0.8."""
    return mark_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
