"""Bin packing on a histogram of lengths, so that the cost scales with bin capacity rather than the number of items."""

from bisect import bisect_left, insort
from collections import Counter
from typing import NamedTuple

import numpy as np


class BinPattern(NamedTuple):
    """A packing pattern: `runs` holds the (length, item count) pairs in one bin, and `bins` is how many bins use it."""

    runs: tuple[tuple[int, int], ...]
    bins: int


def plan_bins(counts: np.ndarray) -> list[BinPattern]:
    """Pack `counts[n]` items of each length n >= 1 into bins of capacity `len(counts) - 1`."""
    fixed_patterns, remaining_counts = fix_dominant_sets(counts)
    return fixed_patterns + best_fit_decreasing(remaining_counts)


def fix_dominant_sets(counts: np.ndarray) -> tuple[list[BinPattern], np.ndarray]:
    """Apply the Martello and Toth (1990) reduction, returning bins of some optimal packing and the remaining counts.

    Removing items only removes alternatives, so a dominant set stays dominant while enough of its items remain.
    """
    counts, patterns = counts.copy(), []
    while True:
        num_patterns_before = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while counts[length] and (
                dominant_set := _find_dominant_set(counts, length)
            ):
                runs = Counter(map(int, dominant_set))
                num_bins = min(
                    int(counts[item_length]) // items_per_bin
                    for item_length, items_per_bin in runs.items()
                )
                np.subtract.at(counts, list(dominant_set), num_bins)
                patterns.append(BinPattern(tuple(runs.items()), num_bins))
        if len(patterns) == num_patterns_before:
            return patterns, counts


def best_fit_decreasing(counts: np.ndarray) -> list[BinPattern]:
    """Place each item, longest first, in the fullest bin it fits in. Identical bins are processed as a group."""
    # (free space, runs, number of bins), sorted by free space. Start with enough empty bins for every item.
    bin_groups = [(len(counts) - 1, (), int(counts.sum()))]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining_items = int(counts[length])
        while remaining_items:
            free_space, runs, num_bins = bin_groups.pop(
                bisect_left(bin_groups, (length,))
            )
            items_per_bin = min(free_space // length, remaining_items)
            bins_used = min(num_bins, remaining_items // items_per_bin)
            remaining_items -= items_per_bin * bins_used
            insort(
                bin_groups,
                (
                    free_space - items_per_bin * length,
                    (*runs, (length, items_per_bin)),
                    bins_used,
                ),
            )
            if bins_used < num_bins:
                insort(bin_groups, (free_space, runs, num_bins - bins_used))
    return [BinPattern(runs, num_bins) for _, runs, num_bins in bin_groups if runs]


def _find_dominant_set(counts: np.ndarray, length: int) -> tuple[int, ...]:
    """Return a dominant set of up to three lengths starting with `length`, or an empty tuple if none is found.

    A set is dominant if the contents of any other feasible bin containing `length` would fit into its items.
    """
    free_space = len(counts) - 1 - length
    candidate_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(candidate_counts, 3))
    max_extra_items = np.count_nonzero(np.cumsum(candidates[:3]) <= free_space)
    if max_extra_items == 0:
        return (length,)
    if max_extra_items == 1 or candidates[-1] == free_space:
        return length, candidates[-1]
    if max_extra_items == 3:
        return ()

    # For each candidate, find the index of the longest preceding candidate that fits in the bin with it.
    pair_indices = (
        np.minimum(
            np.searchsorted(candidates, free_space - candidates, side="right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_indices >= 0]
    shorter = candidates[pair_indices[pair_indices >= 0]]
    if (longer + shorter).max() <= candidates[-1]:
        return length, candidates[-1]
    if longer[-1] == candidates[-1] and shorter[-1] == shorter.max():
        return length, longer[-1], shorter[-1]
    return ()
