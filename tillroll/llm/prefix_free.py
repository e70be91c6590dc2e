"""Prefix-free parsing (Boucher et al., 2019) and sorting of corpus suffixes to a fixed depth.

A trigger is a short string selected by a rolling hash of its content alone. A phrase extends from just after the
start of one trigger to the end of the next. Every corpus suffix begins with a phrase suffix that contains exactly
one trigger, at its end, so these phrase suffixes form a prefix-free set. Two corpus suffixes are therefore ordered
by their phrase suffixes in the dictionary of distinct phrases, with ties broken by the parse that follows.
"""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import GOLDEN_GAMMA, mix64

_HASHED_BYTES = 4
_HASH_BASE = 0x01000193
_HASH_MULTIPLIER = 0x9E3779B1
_CHUNK_BYTES = 1 << 15


@dataclass(frozen=True)
class PrefixFreeParser:
    """Parses texts so that every substring of `depth` bytes contains a complete trigger.

    A phrase is encoded as a context: a row of bytes with its closing trigger in the middle and `reach` bytes on each
    side, followed by the number of bytes used before the trigger (the phrase's head) and after it (its lookahead).
    The `depth` bytes starting at each of the first `reach + 1` columns are the prefix of a corpus suffix.
    """

    depth: int

    def __post_init__(self) -> None:
        if not 16 <= self.depth <= 500:
            raise ValueError(
                "The least length of a repeat must be between 16 and 500 bytes."
            )

    @property
    def trigger(self) -> int:
        return (self.depth + _HASHED_BYTES + 1) // 2

    @property
    def reach(self) -> int:
        return self.depth - self.trigger

    @property
    def context_bytes(self) -> int:
        return self.depth + self.reach + 2

    def find_triggers(self, data: np.ndarray) -> np.ndarray:
        """Return the trigger start offsets: windows whose minimum rolling hash is first or last (closed syncmers).

        The usual rule, a hash equal to 0 modulo p, would produce phrases of unbounded length in repetitive text.
        """
        hashes_per_window = self.trigger - _HASHED_BYTES + 1
        trigger_starts = [np.empty(0, np.int64)]
        for chunk_start in range(0, len(data) - self.trigger + 1, _CHUNK_BYTES):
            hashes = data[
                chunk_start : chunk_start + _CHUNK_BYTES + self.trigger - 1
            ].astype(np.uint32)
            hashes = hashes[:-1] * _HASH_BASE + hashes[1:]
            hashes = (
                hashes[:-2] * (_HASH_BASE**2 % 2**32) + hashes[2:]
            ) * _HASH_MULTIPLIER
            minima, window_size = hashes, 1
            while window_size < hashes_per_window:
                step = min(window_size, hashes_per_window - window_size)
                minima = np.minimum(minima[:-step], minima[step:])
                window_size = window_size + step
            trigger_starts.append(
                chunk_start
                + np.flatnonzero(
                    (hashes[: len(minima)] == minima)
                    | (hashes[-len(minima) :] == minima)
                )
            )
        return np.concatenate(trigger_starts)

    def contexts(
        self,
        data: np.ndarray,
        triggers: np.ndarray,
        head_lengths: np.ndarray,
        lookahead_lengths: np.ndarray,
    ) -> np.ndarray:
        """Build the contexts of the phrases that end with the given triggers."""
        padded = np.pad(data, (self.reach, self.context_bytes))
        return self._trimmed(
            sliding_window_view(padded, self.context_bytes)[triggers],
            head_lengths,
            lookahead_lengths,
        )

    def single_suffixes(self, contexts: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Trim each context to the single suffix that starts at its given column."""
        return self._trimmed(contexts, self.reach - columns, columns)

    def has_suffix(self, contexts: np.ndarray) -> np.ndarray:
        """Return a mask of the columns in each context that start `depth` bytes from a single text."""
        columns = np.arange(self.reach + 1, dtype=np.uint8)
        return (columns >= self.reach - contexts[:, -2:-1]) & (
            columns <= contexts[:, -1:]
        )

    def suffix_array(
        self, contexts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sort the contexts' suffixes and return each one's row, column, and whether it differs from the previous one.

        Up to `depth`, the parse suffix that follows a phrase is given by the phrase's lookahead bytes.
        """
        dictionary, phrase_ids = distinct_rows(
            np.column_stack([contexts[:, : self.depth], contexts[:, -2]])
        )
        lookaheads, parse_ranks = distinct_rows(contexts[:, self.depth : -2])
        rows, columns = np.nonzero(self.has_suffix(contexts))
        ranks = self._dictionary_ranks(dictionary)[phrase_ids[rows], columns]
        order = np.argsort(ranks * len(lookaheads) + parse_ranks[rows])
        rows, columns = rows[order], columns[order]

        # Adjacent suffixes with the same phrase suffix are equal if their lookaheads match for the remaining depth.
        differs = np.diff(ranks[order], prepend=-1) != 0
        ties = np.flatnonzero(~differs)
        mismatches = (
            lookaheads[parse_ranks[rows[ties]]]
            != lookaheads[parse_ranks[rows[ties - 1]]]
        )
        differs[ties] = (
            mismatches & (np.arange(self.reach) < columns[ties, None])
        ).any(axis=1)
        return rows, columns, differs

    def _dictionary_ranks(self, dictionary: np.ndarray) -> np.ndarray:
        """Return the dictionary's inverse suffix array, indexed by phrase and column. Equal suffixes share a rank."""
        rows, columns = np.nonzero(
            np.arange(self.reach + 1) >= self.reach - dictionary[:, -1:]
        )
        padded = np.pad(dictionary[:, :-1], ((0, 0), (0, self.reach)))
        ranks = np.zeros((len(dictionary), self.reach + 1), np.int64)
        ranks[rows, columns] = distinct_rows(
            sliding_window_view(padded, self.depth, axis=1)[rows, columns]
        )[1]
        return ranks

    def _trimmed(
        self,
        contexts: np.ndarray,
        head_lengths: np.ndarray,
        lookahead_lengths: np.ndarray,
    ) -> np.ndarray:
        lookahead_lengths = np.minimum(lookahead_lengths, self.reach)
        prefix_masks = np.tri(self.context_bytes, k=-1, dtype=bool)
        trimmed = contexts * (
            prefix_masks[self.depth + lookahead_lengths]
            ^ prefix_masks[self.reach - head_lengths]
        )
        trimmed[:, -2], trimmed[:, -1] = head_lengths, lookahead_lengths
        return trimmed


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct rows of a byte matrix, and each input row's rank among them."""
    width = rows.shape[1]
    values, ranks = np.unique(
        np.ascontiguousarray(rows).view(f"S{width}").ravel(), return_inverse=True
    )
    return values.view(np.uint8).reshape(-1, width), ranks


def hash_strings(data: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of the `length` bytes at each offset in `starts`. `length` must be at least 8."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, length - 8, 8), length - 8):
        hashes = (hashes ^ hashes >> 29 ^ words[starts + offset]) * GOLDEN_GAMMA
    return mix64(hashes)
