"""Exact token counts that are updated incrementally after edits, without re-encoding whole documents.

`count_tokens` builds a segment tree over each document's pre-tokens, as a regular column that can be persisted
with the document. `apply_edits` finds the leaves affected by an edit, re-encodes only those and updates the sums.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import unflatten_texts, flatten_texts, iter_batch_slices
from tillroll.llm.columns import sanitize_text, with_struct_fields
from tillroll.llm.segment_tree import SegmentTree
from tillroll.llm.tokenizer import (
    CONTEXT_CHARS,
    RUN_BYTES,
    SpanEncoder,
    broadcast_encoder,
)

# Approximate initial leaf size. Edits can grow a leaf to twice this size before it is split.
LEAF_BYTES = 128

_TREE_SCHEMA = "struct<chars: array<int>, tokens: array<int>>"
_TREE_ARROW_TYPE = pa.struct(
    {"chars": pa.list_(pa.int32()), "tokens": pa.list_(pa.int32())}
)
_COUNT_RESULT_TYPE = pa.struct({"n_tokens": pa.int64(), "token_tree": _TREE_ARROW_TYPE})
_EDIT_RESULT_TYPE = pa.struct(
    {
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "token_tree": _TREE_ARROW_TYPE,
        "n_reencoded": pa.int64(),
    }
)


@dataclass
class _EditRegion:
    """Adjacent leaves affected by edits, with their range in the original text and the fragments of their new text."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    parts: list[str]


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add `n_tokens`, the token count of `text`, and the `token_tree` column required by `apply_edits`.

    Null or empty text has 0 tokens. Rows are processed independently, without a shuffle, so duplicates are preserved
    and empty input gives empty output. Other columns pass through, null or not, unless named like a new column.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    @F.arrow_udf(f"struct<n_tokens: bigint, token_tree: {_TREE_SCHEMA}>")
    def count_tokens_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _count_tokens_batch(get_encoder(), texts[batch])
                for batch in iter_batch_slices(texts, RUN_BYTES)
            ]
        )

    return with_struct_fields(
        docs, count_tokens_udf(sanitize_text()), _COUNT_RESULT_TYPE.names
    )


def make_edit(
    start: Column | int, length: Column | int, replacement: Column | str
) -> Column:
    """Build an edit struct that replaces `length` characters at the zero-based offset `start` with `replacement`."""
    return F.struct(
        F.lit(start).cast("bigint").alias("start"),
        F.lit(length).cast("bigint").alias("length"),
        F.lit(replacement).cast("string").alias("replacement"),
    )


def apply_edits(
    counted_docs: DataFrame, edits: Column | str, tokenizer_file: str
) -> DataFrame:
    """Apply each row's array of `make_edit` structs and update `text`, `n_tokens` and `token_tree`.

    `counted_docs` must be the output of `count_tokens` or of this function, with the same tokenizer. The added
    `n_reencoded` column is the number of characters that were re-encoded.

    All offsets refer to the original text and are clamped to its bounds. Edits are applied in order of start, with
    ties broken by array order; an edit that overlaps an earlier one removes only the characters not yet removed.
    A null array, edit or start is a no-op, a null length is treated as 0, and a null replacement or text as empty.
    Rows and other columns are handled as in `count_tokens`.
    """
    get_encoder = broadcast_encoder(counted_docs.sparkSession, tokenizer_file)

    @F.arrow_udf(
        f"struct<text: string, n_tokens: bigint, token_tree: {_TREE_SCHEMA}, n_reencoded: bigint>"
    )
    def apply_edits_udf(
        texts: pa.Array, trees: pa.Array, edit_lists: pa.Array
    ) -> pa.Array:
        batches = iter_batch_slices(texts, RUN_BYTES)
        return pa.concat_arrays(
            [
                _apply_edits_batch(
                    get_encoder(), texts[batch], trees[batch], edit_lists[batch]
                )
                for batch in batches
            ]
        )

    return with_struct_fields(
        counted_docs,
        apply_edits_udf(sanitize_text(), "token_tree", edits),
        _EDIT_RESULT_TYPE.names,
    )


def _split_into_leaves(
    encoder: SpanEncoder, texts: pa.Array, leaf_bytes: int
) -> Iterator[tuple[list[int], list[int]]]:
    """Split each text between pre-tokens about every `leaf_bytes`, yielding its per-leaf character and token counts."""
    data, bounds = flatten_texts(texts)
    split_points = encoder.borders(data, bounds)
    offsets = split_points[:-1] - np.repeat(
        bounds[:-1], np.diff(np.searchsorted(split_points, bounds))
    )
    is_leaf_start = (offsets == 0) | (np.diff(offsets // leaf_bytes, prepend=0) > 0)
    leaf_bounds = split_points[np.append(is_leaf_start, True)]
    leaves = unflatten_texts(data, leaf_bounds, pa.large_string())
    chars = pc.utf8_length(leaves).to_numpy().tolist()
    tokens = encoder.count(leaves).tolist()
    return (
        (chars[low:high], tokens[low:high])
        for low, high in pairwise(np.searchsorted(leaf_bounds, bounds).tolist())
    )


def _count_tokens_batch(encoder: SpanEncoder, texts: pa.Array) -> pa.Array:
    trees = (
        SegmentTree.over(*leaves)
        for leaves in _split_into_leaves(encoder, texts, LEAF_BYTES)
    )
    return pa.array(
        [(tree.tokens[1], vars(tree)) for tree in trees], _COUNT_RESULT_TYPE
    )


def _apply_edits_batch(
    encoder: SpanEncoder, texts: pa.Array, tree_structs: pa.Array, edits: pa.Array
) -> pa.Array:
    chars, tokens = (
        field.to_numpy(zero_copy_only=False) for field in tree_structs.flatten()
    )
    trees = [
        SegmentTree(char_counts.tolist(), token_counts.tolist())
        for char_counts, token_counts in zip(chars, tokens)
    ]
    texts = texts.to_pylist()
    regions_per_doc = [
        _find_edit_regions(*row) for row in zip(texts, trees, edits.to_pylist())
    ]
    region_texts = pa.array(
        ["".join(region.parts) for regions in regions_per_doc for region in regions],
        pa.large_string(),
    )
    new_leaves = _split_into_leaves(encoder, region_texts, 2 * LEAF_BYTES)

    rows = []
    for text, tree, regions in zip(texts, trees, regions_per_doc):
        leaves = [next(new_leaves) for _ in regions]
        # Iterate in reverse so that a region that gains leaves does not shift the leaf indices of the remaining ones.
        for region, (char_counts, token_counts) in zip(
            reversed(regions), reversed(leaves)
        ):
            tree.replace(region.first_leaf, region.last_leaf, char_counts, token_counts)
        parts, cursor = [], 0
        for region in regions:
            parts += [text[cursor : region.start], *region.parts]
            cursor = region.end
        n_reencoded = sum(sum(char_counts) for char_counts, _ in leaves)
        rows.append(
            ("".join([*parts, text[cursor:]]), tree.tokens[1], vars(tree), n_reencoded)
        )
    return pa.array(rows, _EDIT_RESULT_TYPE)


def _find_edit_regions(
    text: str, tree: SegmentTree, edits: list[dict | None] | None
) -> list[_EditRegion]:
    """Group edits by the leaves within `CONTEXT_CHARS` of them, so that region ends remain pre-token boundaries."""
    regions, cursor = [], 0
    valid_edits = (edit for edit in edits or () if edit and edit["start"] is not None)
    for edit in sorted(valid_edits, key=lambda edit: edit["start"]):
        start = min(max(edit["start"], cursor), len(text))
        end = min(max(edit["start"] + (edit["length"] or 0), start), len(text))
        first_leaf, leaf_start, _ = tree.locate(start - CONTEXT_CHARS)
        if regions and first_leaf <= regions[-1].last_leaf:
            regions[-1].parts[-1] = text[cursor:start]
        else:
            regions.append(
                _EditRegion(
                    first_leaf,
                    first_leaf,
                    leaf_start,
                    leaf_start,
                    [text[leaf_start:start]],
                )
            )
        region, cursor = regions[-1], end
        region.last_leaf, _, region.end = tree.locate(end + CONTEXT_CHARS - 1)
        region.parts += [edit["replacement"] or "", text[end : region.end]]
    return regions
