"""Subset-sum solver that selects a number of documents of each length to meet a budget."""

import numpy as np

# Portion of the budget reserved for dynamic programming, which handles smaller budgets in full.
EXACT_SOLVER_BUDGET = 1 << 16


def _allocate_proportionally(
    lengths: np.ndarray, counts: np.ndarray, budget: int
) -> np.ndarray:
    """Select the same fraction of each length, carrying rounding remainders to shorter lengths."""
    total, carry = int(lengths @ counts), 0
    selected = np.zeros_like(counts)
    for idx in np.argsort(-lengths):
        length = int(lengths[idx])
        count = int(counts[idx])
        carry += length * count * budget
        selected[idx] = min(count, carry // (length * total))
        carry -= int(selected[idx]) * length * total
    return selected


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve a bounded knapsack by binary splitting: items of 1, 2, 4, ... documents per length."""
    table_size = 2 * budget + 1
    items = [
        (idx, min(1 << power, count - (1 << power) + 1))
        for idx, count in enumerate(
            np.minimum(counts, (table_size - 1) // lengths).tolist()
        )
        for power in range(count.bit_length())
    ]
    # The search stops at the first exact fit, so shuffle to avoid bias towards some lengths.
    np.random.default_rng(seed % 2**64).shuffle(items)
    reachable = np.arange(table_size) == 0
    last_item = np.zeros(table_size, np.int32)
    for item_idx, (idx, num_docs) in enumerate(items):
        if reachable[budget]:
            break
        weight = lengths[idx] * num_docs
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], last_item[new_sums] = True, item_idx

    sums = np.flatnonzero(reachable)
    selected = np.zeros_like(counts)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        idx, num_docs = items[last_item[remaining]]
        selected[idx] += num_docs
        remaining -= lengths[idx] * num_docs
    return selected


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents of each length to select so that their total meets ``budget``.

    ``lengths`` must be positive, and ``counts`` gives the documents available for each length.
    All but ``EXACT_SOLVER_BUDGET`` is allocated proportionally, which preserves the length
    distribution and bounds the dynamic programming table. The rest is met exactly if the remaining
    documents allow it, and otherwise as closely as possible, preferring the lower total on a tie.
    """
    selected = _allocate_proportionally(
        lengths, counts, max(0, budget - EXACT_SOLVER_BUDGET)
    )
    return selected + _solve_bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )
