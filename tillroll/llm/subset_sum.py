"""Subset-sum sampling: choose how many documents of each length to take so that their total meets a budget."""

import numpy as np

# Budgets up to this size are solved entirely by exact search. Larger ones reserve at least this much for it.
MAX_SEARCH_BUDGET = 1 << 16


def sample_to_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Choose at most `counts[i]` documents of each positive length `sizes[i]`, totalling `budget` or close to it.

    Most of a large budget is filled by proportional sampling, which preserves the length distribution.
    A bounded knapsack over the remaining documents then finds the total closest to the remainder. The remainder is
    `MAX_SEARCH_BUDGET` or about twice the longest document, so the DP table does not grow with the corpus.
    """
    proportional_budget = max(
        budget - max(MAX_SEARCH_BUDGET, 2 * int(sizes.max(initial=0))), 0
    )
    quotas = _sample_proportionally(sizes, counts, proportional_budget, rng)
    return quotas + solve_bounded_knapsack(
        sizes, counts - quotas, budget - int(quotas @ sizes), rng
    )


def solve_bounded_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Return the document counts per length whose total is closest to `budget`. Ties go to the lower total."""
    target = int(np.ceil(budget - 0.5))
    limit = target + min(target + 1, int(sizes.max(initial=0)))
    size_indices, item_counts = _binary_split_counts(np.minimum(counts, limit // sizes))
    weights = sizes[size_indices] * item_counts

    # For backtracking, record the item that first made each total reachable from an already reachable total.
    reachable = np.arange(limit + 1) == 0
    last_item = np.zeros(limit + 1, np.int32)
    for item in rng.permutation(len(item_counts)):
        if reachable[target]:
            break
        weight = weights[item]
        new_totals = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_totals], last_item[new_totals] = True, item

    totals = np.flatnonzero(reachable)
    total = totals[np.abs(totals - budget).argmin()]
    quotas = np.zeros_like(counts)
    while total:
        item = last_item[total]
        quotas[size_indices[item]] += item_counts[item]
        total -= weights[item]
    return quotas


def _binary_split_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each count into 1, 2, 4, ... and a remainder, so that any number up to the count is a subset sum."""
    powers = 1 << np.arange(int(counts.max(initial=0)).bit_length())
    item_counts = np.clip(counts[:, None] - (powers - 1), 0, powers)
    return np.nonzero(item_counts)[0], item_counts[item_counts > 0]


def _sample_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: float, rng: np.random.Generator
) -> np.ndarray:
    """Take the same fraction of each count, randomly rounding up as many quotas as `budget` allows."""
    fractional_quotas = counts * (budget / max(int(sizes @ counts), 1))
    quotas = fractional_quotas.astype(np.int64)
    round_up_order = np.argsort(
        (quotas - fractional_quotas) / (1 - rng.random(len(sizes))), kind="stable"
    )
    quotas[
        round_up_order[np.cumsum(sizes[round_up_order]) <= budget - quotas @ sizes]
    ] += 1
    return np.minimum(quotas, counts)
