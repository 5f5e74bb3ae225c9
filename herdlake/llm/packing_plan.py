"""Plan how many sequences to pack with each combination of chunk lengths.

The configuration linear program has a variable for every multiset of lengths that fits a sequence,
and minimises the number of sequences needed to cover the length histogram. It is solved by
multiplicative weights: each length has a price, and each iteration solves a knapsack for the
highest-value configuration, adds a small amount of it to the solution, and lowers the prices of the
lengths it covers. The running time depends only on the capacity.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
from numpy.lib.stride_tricks import as_strided

Configuration = tuple[int, ...]

# One iteration covers at most this fraction of any length's demand, or a quarter chunk if larger.
STEP_SIZE = 1 / 16
_FINEST_PIECES = 1 / 4
# Covering a length's entire demand multiplies its price by exp(-RATE).
RATE = 1.0
_EPSILON = 1e-9


def plan_sequences(demand: np.ndarray) -> Counter[Configuration]:
    """Return sequence counts per configuration, with exactly ``demand[n]`` chunks of length ``n``."""
    return round_plan(solve_relaxation(demand), demand)


def solve_relaxation(
    demand: np.ndarray, step_size: float = STEP_SIZE, decay_rate: float = RATE
) -> dict[Configuration, float]:
    """Solve the LP relaxation, returning fractional configuration counts that cover the demand."""
    prices = np.where(demand > 0, np.arange(len(demand), dtype=float), 0)
    uncovered = (demand > 0).astype(float)
    fractional_plan: dict[Configuration, float] = {}
    while prices.any():
        configuration = solve_knapsack(prices)
        lengths, copies = np.unique(configuration, return_counts=True)
        unit_coverage = copies / demand[lengths]
        max_coverage = np.minimum(
            uncovered[lengths], np.maximum(step_size, _FINEST_PIECES / demand[lengths])
        )
        amount = (max_coverage / unit_coverage).min()
        fractional_plan[configuration] = fractional_plan.get(configuration, 0) + amount
        uncovered[lengths] -= amount * unit_coverage
        prices[lengths] *= np.exp(-decay_rate * amount * unit_coverage) * (
            uncovered[lengths] > _EPSILON
        )
    return fractional_plan


def solve_knapsack(prices: np.ndarray) -> Configuration:
    """Solve the unbounded knapsack for capacity ``len(prices) - 1`` and return the chosen lengths.

    ``best[c]`` is the maximum total price for capacity ``c``. The solved range doubles each step:
    a packing of up to twice that range is two solved packings plus one chunk spanning the midpoint.
    """
    capacity = len(prices) - 1
    best_single = np.maximum.accumulate(prices).astype(np.float32)
    best = best_single.copy()
    solved = 1
    while solved < capacity:
        step = min(solved, capacity - solved)
        best_spanning = _max_plus_convolve(best_single[1:], best[: solved + 1], step)
        padded = np.concatenate(
            [np.zeros(step - 1, np.float32) - np.inf, best_spanning]
        )
        best[solved + 1 : solved + 1 + step] = _max_plus_convolve(
            padded, best[:step], step
        )
        solved += step

    chosen, free_space = [], capacity
    masked_prices = np.where(prices > 0, prices, -np.inf)
    while best[free_space] > 0:
        chosen.append(
            int(np.argmax(masked_prices[: free_space + 1] + best[free_space::-1]))
        )
        free_space -= chosen[-1]
    return tuple(sorted(chosen, reverse=True))


def _max_plus_convolve(
    values: np.ndarray, kernel: np.ndarray, count: int
) -> np.ndarray:
    """Return the first ``count`` max-plus convolution terms where ``kernel`` overlaps fully."""
    windows = as_strided(values, (len(kernel), count), values.strides * 2)
    return (windows + kernel[::-1, None]).max(axis=0)


def round_plan(
    fractional_plan: dict[Configuration, float], demand: np.ndarray
) -> Counter[Configuration]:
    """Round the fractional plan down, then pack the remaining chunks with best-fit decreasing."""
    capacity = len(demand) - 1
    remaining = demand.tolist()
    by_free_space: list[Counter[Configuration]] = [
        Counter() for _ in range(capacity + 1)
    ]
    for configuration, amount in fractional_plan.items():
        copies = Counter(configuration)
        num_sequences = min(
            int(amount + _EPSILON),
            *(remaining[length] // n for length, n in copies.items()),
        )
        if num_sequences:
            by_free_space[capacity - sum(configuration)][configuration] += num_sequences
            for length in configuration:
                remaining[length] -= num_sequences

    by_free_space[capacity][()] = sum(remaining)
    for length in range(capacity, 0, -1):
        while remaining[length]:
            free_space = next(
                space for space in range(length, capacity + 1) if by_free_space[space]
            )
            configuration, available = by_free_space[free_space].popitem()
            chunks_per_sequence = min(free_space // length, remaining[length])
            filled = min(available, remaining[length] // chunks_per_sequence)
            by_free_space[free_space - chunks_per_sequence * length][
                configuration + (length,) * chunks_per_sequence
            ] += filled
            if filled < available:
                by_free_space[free_space][configuration] = available - filled
            remaining[length] -= filled * chunks_per_sequence
    return Counter(
        {
            key: count
            for plans in by_free_space[:capacity]
            for key, count in plans.items()
        }
    )
