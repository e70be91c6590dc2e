"""Language identification using a byte-level CNN trained on the corpus's own labels."""

from collections.abc import Collection

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import flatten_texts, iter_batch_slices
from tillroll.llm.byte_cnn import ByteCnn, train_byte_cnn
from tillroll.llm.columns import sanitize_text, with_struct_fields
from tillroll.operators.joins import lookup_join
from tillroll.shipping import ship_library

UNDETERMINED = "und"
EXCERPT_CHARS = 512

_LETTER_PATTERN = r"\p{L}"
_MAX_BATCH_BYTES = 1 << 20


def train_language_model(
    labelled_docs: DataFrame,
    max_documents: int = 4_000,
    num_filters: int = 16,
    steps: int = 500,
    seed: int = 0,
) -> ByteCnn:
    """Train a classifier to predict `lang` from `text`. Increase `num_filters` and `steps` for many languages.

    Training uses at most `max_documents` documents, balanced across languages and sampled by a hash of `doc_id`
    and `seed`. Each contributes a random excerpt of `EXCERPT_CHARS` characters.
    Rows with a null language or no letters are skipped; if none remain, the model has no labels.
    """
    labelled_docs = labelled_docs.filter(F.col("lang").isNotNull()).select(
        "doc_id", "lang", "text"
    )
    lang_counts = labelled_docs.groupBy("lang").agg(F.count("*").alias("documents"))
    # About n documents per language have a sample rank below n, so the lowest ranks form a balanced sample.
    sample_rank = (F.xxhash64(F.lit(seed), "doc_id") / 2.0**64 + 0.5) * F.col(
        "documents"
    )
    start = (
        F.pmod(
            F.xxhash64("doc_id"),
            F.greatest(F.length("text") - EXCERPT_CHARS + 1, F.lit(1)),
        )
        + 1
    )
    sample = (
        lookup_join(labelled_docs, lang_counts, ["lang"])
        .filter(sample_rank < max_documents)
        .select(
            sample_rank.alias("turn"),
            "lang",
            F.substring(sanitize_text(), start.cast("int"), EXCERPT_CHARS).alias(
                "text"
            ),
        )
        .orderBy("turn", "lang", "text")
        .limit(max_documents)
        .filter(F.col("text").rlike(_LETTER_PATTERN))
        .toArrow()
    )
    return train_byte_cnn(
        *flatten_texts(pc.utf8_lower(sample["text"])),
        sample["lang"].to_pylist(),
        num_filters,
        steps,
        seed,
    )


def identify_languages(docs: DataFrame, model: ByteCnn) -> DataFrame:
    """Add `lang_pred` and its confidence `score` (0 to 1), predicted from the full `text` and no other column.

    Null texts and texts with no letters get `und` and a score of 0, as do all texts if the model has no labels.
    Ties go to the language that sorts first. Rows are scored independently without a shuffle, so duplicates are
    preserved and empty input yields empty output. Other columns pass through; the two output columns are overwritten.
    """
    return with_struct_fields(
        docs, _predict_language(docs, model), ["lang_pred", "score"]
    )


def filter_by_language(
    docs: DataFrame,
    model: ByteCnn,
    min_score: float = 0.4,
    languages: Collection[str] | None = None,
) -> DataFrame:
    """Return, unchanged, the rows scoring at least `min_score` in one of `languages` (default: all model labels).

    A valid text split evenly between two languages scores just under 0.5, so the default threshold is below that.
    """
    prediction = _predict_language(docs, model)
    allowed_languages = list(model.labels if languages is None else languages)
    return docs.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def _predict_language(docs: DataFrame, model: ByteCnn) -> Column:
    ship_library(docs.sparkSession)

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.labels)))
        for batch_slice in (
            iter_batch_slices(texts, _MAX_BATCH_BYTES) if model.labels else ()
        ):
            probs[batch_slice, 1:] = model.predict(
                *flatten_texts(pc.utf8_lower(texts[batch_slice]))
            )
        probs[
            ~pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
        ] = 0
        predicted_langs = pa.array([UNDETERMINED, *model.labels]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(probs.max(axis=1))], ["lang_pred", "score"]
        )

    return predict(sanitize_text())
