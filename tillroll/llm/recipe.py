"""Production corpus settings shared by the standard queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.byte_cnn import ByteCnn
from tillroll.llm.language_id import train_language_model
from tillroll.llm.line_dedup import drop_boilerplate_lines
from tillroll.llm.mixing import plan_mix, round_robin_weights
from tillroll.llm.packing import tokenize_and_split, assign_pieces_to_sequences
from tillroll.llm.tokenizer import get_tokenizer_path

TOKENIZER_FILENAME = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
EOD_TOKEN_ID = 0

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out to evaluate the language ID model."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def fit_language_id_model(docs: DataFrame) -> ByteCnn:
    """Train a language ID model on the documents that are not held out."""
    return train_language_model(docs.filter(~is_held_out()))


def remove_boilerplate(docs: DataFrame) -> DataFrame:
    """Remove boilerplate lines. Documents have no URL, so `source` is used as the host."""
    return drop_boilerplate_lines(docs, F.col("source"))


def build_mix_plan(docs: DataFrame) -> DataFrame:
    """Compute how many times each document is sampled into the training mix."""
    return plan_mix(docs, round_robin_weights(*SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS)


def build_packing_manifest(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each piece's position in the training sequences, replacing its token ids with a checksum."""
    pieces = tokenize_and_split(
        docs,
        tokenizer_file or get_tokenizer_path(TOKENIZER_FILENAME),
        SEQUENCE_TOKENS,
        EOD_TOKEN_ID,
    )
    return assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )
