"""Plan the bin packing of pieces into sequences using only their length histogram.

A *pattern* is a multiset of lengths that fit into one sequence. The configuration linear program
(Gilmore and Gomory, 1961) chooses how often to use each pattern so that all pieces are covered by
the fewest sequences. It is solved with multiplicative weights: under-covered lengths gain weight
and over-covered lengths lose it. The weights act as dual prices for column generation, in which a
knapsack dynamic program finds the highest-value patterns. The fractional solution is then rounded.
The cost depends only on the capacity, not on the corpus size.
"""

from collections import Counter
from itertools import chain
from typing import NamedTuple

import numpy as np

Pattern = tuple[int, ...]

_PRICING_ROUNDS = 24
_STEPS_PER_ROUND = 150
# Exponent on the demand-to-coverage ratio in each weight update. Decays every round.
_LEARNING_RATES = np.geomspace(0.2, 0.01, _PRICING_ROUNDS)
# Rate at which usage shifts to patterns whose value exceeds their cost of one sequence.
_DRIFT = 0.2
_TOLERANCE = 1e-3
# Pricing also returns the best patterns of up to this many pieces, which have less rounding loss.
_FEW_PIECES = 3


class Relaxation(NamedTuple):
    """Fractional pattern usage and a proven lower bound on any packing's sequence count."""

    patterns: list[Pattern]
    uses: np.ndarray
    lower_bound: float


def find_best_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[list[Pattern], float]:
    """Return the best patterns containing each of the ascending ``lengths``, and the top value."""
    best_values = np.zeros(capacity + 1)
    best_patterns = [()] * (capacity + 1)
    num_fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    sizes, patterns = range(lengths[0], capacity + 1), []
    # A descending sweep adds at most one piece per knapsack size; an ascending sweep is unbounded.
    for sweep in [sizes[::-1]] * (_FEW_PIECES - 1) + [sizes]:
        for size in sweep:
            values = (
                best_values[size - lengths[: num_fitting[size]]]
                + prices[: num_fitting[size]]
            )
            length = int(lengths[best_idx := values.argmax()])
            best_values[size], best_patterns[size] = values[best_idx], (
                length,
                *best_patterns[size - length],
            )
        patterns += [
            (length, *best_patterns[capacity - length]) for length in lengths.tolist()
        ]
    return [tuple(sorted(pattern, reverse=True)) for pattern in patterns], float(
        best_values[capacity]
    )


def _apply_multiplicative_updates(
    usage: np.ndarray,
    prices: np.ndarray,
    entries: np.ndarray,
    demand: np.ndarray,
    rate: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Update usage and prices for fixed patterns, given as (pattern, length, copies) entries."""
    pattern_indices, length_indices, copies = entries
    values = np.bincount(pattern_indices, copies * prices[length_indices])
    for _ in range(_STEPS_PER_ROUND):
        coverage = np.bincount(length_indices, copies * usage[pattern_indices])
        prices = np.clip(prices * (demand / coverage) ** rate, _TOLERANCE**2, 2)
        prev_values = values
        values = np.bincount(pattern_indices, copies * prices[length_indices])
        # Using the change in value as well as the value itself damps usage and price oscillation.
        growth = (values - prev_values) / rate + np.minimum(
            _DRIFT * (values - 1) / rate, _DRIFT
        )
        usage = np.maximum(usage * np.exp(growth), _TOLERANCE**2)
    return usage, prices


def solve_relaxation(histogram: dict[int, int], capacity: int) -> Relaxation:
    """Approximately solve the LP relaxation. The histogram must not be empty."""
    lengths, demand = (np.array(values) for values in zip(*sorted(histogram.items())))
    prices = lengths / capacity
    pool = dict(best_fit_decreasing(Counter(), histogram, capacity))
    lower_bound = float(demand @ prices)
    # Jitter the prices so that each round finds different patterns among near-ties.
    rng = np.random.default_rng(0)
    for rate in _LEARNING_RATES:
        jittered_prices = prices * (1 + 0.05 * rate * rng.random(len(prices)))
        candidates, max_value = find_best_patterns(lengths, jittered_prices, capacity)
        lower_bound = max(lower_bound, float(demand @ jittered_prices) / max_value)
        for pattern in candidates:
            pool.setdefault(
                pattern, 0.05 * min(map(histogram.get, pattern)) / len(pattern)
            )
        patterns = list(pool)
        pattern_indices = np.repeat(
            np.arange(len(patterns)), [len(pattern) for pattern in patterns]
        )
        length_indices = np.searchsorted(lengths, list(chain.from_iterable(patterns)))
        flat_indices, copies = np.unique(
            pattern_indices * len(lengths) + length_indices, return_counts=True
        )
        entries = np.array([*np.divmod(flat_indices, len(lengths)), copies])
        usage, prices = _apply_multiplicative_updates(
            np.array(list(pool.values())), prices, entries, demand, rate
        )
        pool = {
            pattern: count
            for pattern, count in zip(patterns, usage)
            if count > _TOLERANCE
        }
    return Relaxation(patterns, usage, lower_bound)


def best_fit_decreasing(
    plan: Counter, histogram: dict[int, int], capacity: int
) -> Counter:
    """Add pieces to a plan, longest first, placing each in the fullest sequence it fits into."""
    by_free_space = [Counter() for _ in range(capacity + 1)]
    for pattern, count in plan.items():
        by_free_space[capacity - sum(pattern)][pattern] = count
    by_free_space[capacity][()] = sum(histogram.values())
    for length, remaining in sorted(histogram.items(), reverse=True):
        free_space = length
        while remaining:
            while not by_free_space[free_space]:
                free_space += 1
            pattern, available = by_free_space[free_space].popitem()
            copies = min(free_space // length, remaining)
            count = min(available, remaining // copies)
            if count < available:
                by_free_space[free_space][pattern] = available - count
            by_free_space[free_space - copies * length][
                pattern + (length,) * copies
            ] += count
            remaining -= count * copies
    return Counter(
        {p: count for patterns in by_free_space for p, count in patterns.items() if p}
    )


def plan_sequences(histogram: dict[int, int], capacity: int) -> Counter:
    """Return the number of sequences per pattern, such that every piece has exactly one slot.

    Fractional usage is rounded down, then up in largest-remainder order while enough pieces
    remain. The few leftover pieces are placed with best-fit decreasing.
    """
    if not histogram:
        return Counter()
    patterns, usage, _ = solve_relaxation(histogram, capacity)
    floor_counts = [(idx, int(usage[idx])) for idx in np.flatnonzero(usage >= 1)]
    round_ups = [(idx, 1) for idx in np.argsort(-(usage % 1), kind="stable")]
    plan, remaining = Counter(), Counter(histogram)
    for idx, target_count in floor_counts + round_ups:
        required = Counter(patterns[idx])
        if count := min(
            target_count,
            *(remaining[length] // copies for length, copies in required.items()),
        ):
            plan[patterns[idx]] += count
            remaining.subtract(
                {length: count * copies for length, copies in required.items()}
            )
    return best_fit_decreasing(plan, remaining, capacity)
