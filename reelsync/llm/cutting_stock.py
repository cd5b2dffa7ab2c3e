"""Bin packing over a length histogram, using the configuration linear program (Gilmore and Gomory, 1961).

A configuration is a way to fill one bin. The LP relaxation minimizes the fractional number of bins needed to cover
the demand for every length. Problem size and running time depend only on the capacity, not on the number of items.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# (length, copies) pairs, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# The maximum fraction of a length's demand covered per step, and the rate at which its price decays with coverage.
STEP, LEARNING_RATE = 0.5, 0.02
# Initial prices are slightly superlinear in length, because long items are harder to place.
PRICE_EXPONENT = 1.02
MAX_PRICED_LENGTHS = 12


def plan_bins(demand: np.ndarray) -> Counter[Configuration]:
    """Return bin counts per configuration to pack exactly ``demand[length]`` items; capacity is ``len(demand) - 1``."""
    lp_solution = solve_relaxation(demand)
    return min(
        (
            round_solution(lp_solution, demand, max_waste)
            for max_waste in (len(demand), 0)
        ),
        key=Counter.total,
    )


def solve_relaxation(demand: np.ndarray) -> Counter[Configuration]:
    """Approximate the LP relaxation with multiplicative weights (Plotkin, Shmoys and Tardos, 1995; Young, 2001).

    Each length has a price. Every step adds the highest-value configuration and decays the prices of its lengths
    exponentially in the fraction of demand covered. The price of a fully covered length is set to zero.
    """
    prices = np.linspace(0, 1, len(demand)) ** PRICE_EXPONENT * (demand > 0)
    remaining = demand.astype(float)
    solution = Counter()
    while prices.any():
        config = solve_pricing_knapsack(
            prices, np.ceil(remaining).astype(np.int64), len(solution)
        )
        num_bins = min(
            min(max(STEP * demand[length], 1), remaining[length]) / copies
            for length, copies in config
        )
        solution[config] += num_bins
        for length, copies in config:
            remaining[length] -= num_bins * copies
            prices[length] *= math.exp(
                -LEARNING_RATE * num_bins * copies / demand[length]
            ) * (remaining[length] > 1e-3)
    return solution


def solve_pricing_knapsack(
    prices: np.ndarray, available: np.ndarray, sample_offset: int = 0
) -> Configuration:
    """Solve the pricing subproblem, a bounded knapsack, by dynamic programming over the capacity.

    Uses partial pricing when there are many lengths: the DP considers only those with the highest unit price, plus
    an evenly spaced sample shifted by ``sample_offset``. One final item may use any of the other lengths.
    """
    capacity = len(prices) - 1
    lengths = np.flatnonzero(prices)
    candidates = lengths
    sample_size = MAX_PRICED_LENGTHS
    while 2 * sample_size < len(lengths):
        top_priced = lengths[
            np.argpartition(prices[lengths] / lengths, -sample_size // 2)[
                -sample_size // 2 :
            ]
        ]
        sampled = lengths[
            sample_offset % (len(lengths) // sample_size) :: len(lengths) // sample_size
        ]
        if sampled @ available[sampled] >= 2 * capacity:
            candidates = np.union1d(top_priced, sampled)
            break
        sample_size *= 2

    best_values, bundles = np.zeros(capacity + 1), []
    for length in candidates.tolist():
        remaining = min(int(available[length]), capacity // length)
        copies = 1
        while remaining:
            copies = min(copies, remaining)
            size = copies * length
            with_bundle = best_values[:-size] + copies * prices[length]
            bundles.append((length, copies, with_bundle > best_values[size:]))
            np.maximum(best_values[size:], with_bundle, out=best_values[size:])
            remaining, copies = remaining - copies, 2 * copies

    last_prices = prices.copy()
    last_prices[candidates] = 0
    last_length = int(np.argmax(last_prices + best_values[::-1]))
    item_counts = Counter({last_length: 1} if last_length else {})
    free_space = capacity - last_length
    for length, copies, is_selected in reversed(bundles):
        if free_space >= copies * length and is_selected[free_space - copies * length]:
            item_counts[length] += copies
            free_space -= copies * length
    return _to_configuration(item_counts)


def round_solution(
    lp_solution: Counter[Configuration], demand: np.ndarray, max_waste: int
) -> Counter[Configuration]:
    """Round bin counts down, then up by largest remainder as demand allows, and pack the rest by best-fit decreasing.

    Configurations in ``lp_solution`` with more than ``max_waste`` unused capacity are skipped.
    """
    capacity, remaining, bins = len(demand) - 1, demand.tolist(), Counter()
    eligible = {
        config: amount
        for config, amount in lp_solution.items()
        if _remaining_capacity(config, capacity) <= max_waste
    }
    rounded_up = [
        (config, 1)
        for config in sorted(eligible, key=lambda config: -(eligible[config] % 1))
    ]
    for config, amount in [*eligible.items(), *rounded_up]:
        num_bins = min(
            int(amount), *(remaining[length] // copies for length, copies in config)
        )
        bins[config] += num_bins
        for length, copies in config:
            remaining[length] -= num_bins * copies

    # Fill identical bins as a group. Start with one empty bin per remaining item to cover the worst case.
    groups = sorted(
        (_remaining_capacity(config, capacity), config, num_bins)
        for config, num_bins in [*(+bins).items(), ((), sum(remaining))]
    )
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space, config, num_bins = groups.pop(bisect_left(groups, (length,)))
            copies = min(free_space // length, remaining[length])
            num_filled = min(num_bins, remaining[length] // copies)
            remaining[length] -= num_filled * copies
            new_config = _to_configuration(
                Counter(dict(config)) + Counter({length: copies})
            )
            insort(groups, (free_space - copies * length, new_config, num_filled))
            if num_bins > num_filled:
                insort(groups, (free_space, config, num_bins - num_filled))
    bins = Counter()
    for _, config, num_bins in groups:
        bins[config] += num_bins * bool(config)
    return +bins


def _to_configuration(item_counts: Counter[int]) -> Configuration:
    return tuple(sorted(item_counts.items(), reverse=True))


def _remaining_capacity(config: Configuration, capacity: int) -> int:
    return capacity - sum(length * copies for length, copies in config)
