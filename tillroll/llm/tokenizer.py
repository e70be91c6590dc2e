"""Cached batch tokenization with a pretrained BPE vocabulary, several times faster than encoding each text separately.

A BPE tokenizer splits text into pre-tokens and encodes each independently. Some positions are pre-token boundaries
regardless of anything more than `CONTEXT_CHARS` characters away. Texts are split into spans at those positions, and
since a small set of spans makes up most of any corpus, each worker encodes a span once and caches its token ids.
"""

import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillroll.llm.arrays import unflatten_texts, flatten_texts
from tillroll.shipping import ship_library

CONTEXT_CHARS = 2
RUN_BYTES = 3 << 20
TOKEN_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 5 << 20
_SPANS_PER_CALL = 1_000

# UTF-8 lead bytes of whitespace characters.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PROBE_TEXT = "It's a  test, i.e. of 12 cuts.\n Ünïcode  too,  \t said Dr. No. "


class SpanEncoder:
    """Batch encoder that produces the same token ids as the underlying tokenizer, without adding special tokens."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special_lead_bytes = [
            token.content.encode()[0]
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._opens_word = ~np.isin(
            np.arange(256), _WHITESPACE_LEAD_BYTES + special_lead_bytes
        )
        self._spans = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_binary())
        if (
            self.encode(pa.array([_PROBE_TEXT]))[0].tolist()
            != self._tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        ):
            raise ValueError(
                "This tokenizer does not encode the words of a text independently."
            )

    def borders(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return byte offsets no token crosses: text bounds, a word's leading space, and "." or "," after a letter."""
        is_split_point = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_split_point[spaces[self._opens_word[data[spaces + 1]]]] = True
        # The lookahead from a text's last byte reads the next text's first byte, so discard that result.
        is_split_point[np.maximum(bounds - 1, 0)] = False
        before_punctuation = np.flatnonzero(
            (data[1:] == ord(".")) | (data[1:] == ord(","))
        )
        is_split_point[
            before_punctuation[(data[before_punctuation] | 0x20) - ord("a") < 26] + 1
        ] = True
        is_split_point[bounds] = True
        return np.flatnonzero(is_split_point)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, bounds = flatten_texts(texts)
        split_points = self.borders(data, bounds)
        spans = unflatten_texts(
            data, split_points, pa.large_string()
        ).dictionary_encode()
        ids, id_bounds = flatten_texts(
            self._ids_of(spans.dictionary).take(spans.indices)
        )
        # Otherwise Arrow's memory pool retains several times the memory the worker is still using.
        pa.default_memory_pool().release_unused()
        return (
            ids.view(TOKEN_DTYPE),
            id_bounds[np.searchsorted(split_points, bounds)] // TOKEN_DTYPE.itemsize,
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.encode(texts)[1])

    def _ids_of(self, spans: pa.Array) -> pa.Array:
        """Return token ids for distinct spans, moving them to the front of the LRU cache and evicting the oldest."""
        request_indices = pc.index_in(self._spans, spans).fill_null(-1).to_numpy()
        hits = np.flatnonzero(request_indices >= 0)
        unused = np.flatnonzero(request_indices < 0)
        misses = np.delete(np.arange(len(spans)), request_indices[hits])
        output_order = np.empty(len(spans), np.int64)
        output_order[np.concatenate([request_indices[hits], misses])] = np.arange(
            len(spans)
        )

        batches = (
            spans.take(misses[start : start + _SPANS_PER_CALL])
            for start in range(0, len(misses), _SPANS_PER_CALL)
        )
        ids = pa.concat_arrays(
            [self._ids.take(hits), *map(self._encode_each, batches)]
        ).take(output_order)
        retained = unused[
            np.cumsum(pc.binary_length(self._spans).to_numpy()[unused])
            <= _REMEMBERED_BYTES
        ]
        self._spans = pa.concat_arrays([spans, self._spans.take(retained)])
        self._ids = pa.concat_arrays([ids, self._ids.take(retained)])
        return ids

    def _encode_each(self, spans: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            spans.to_pylist(), add_special_tokens=False
        )
        id_lists = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        ids = id_lists.values.to_numpy().astype(TOKEN_DTYPE)
        return unflatten_texts(
            ids.view(np.uint8),
            id_lists.offsets.to_numpy() * TOKEN_DTYPE.itemsize,
            pa.large_binary(),
        )


def get_tokenizer_path(name: str) -> str:
    """Return the path of a tokenizer file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], SpanEncoder]:
    """Return a getter for the worker's cached encoder. The file is broadcast, so executors need no local copy."""
    ship_library(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    return lambda: _get_worker_encoder(definition.value)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> SpanEncoder:
    # Spark already runs one worker per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return SpanEncoder(definition)
