"""Cutting-stock solver for a histogram of item sizes, using Gilmore-Gomory column generation.

Sizes range from 1 to the bin capacity, and arrays have one entry per size. Runtime depends only on the capacity, not
on the number of items in the histogram.
"""

import numpy as np

_TOLERANCE = 1e-7
# Stopping criteria: the relative optimality gap and the maximum number of generated columns per size.
_OPTIMALITY_GAP = 1e-4
_COLUMNS_PER_SIZE = 40


def plan_patterns(demand: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Return patterns (item counts per size) and their repeat counts that pack exactly ``demand`` into few bins.

    The LP solution is rounded down, then up wherever enough demand remains. The last few items are packed
    greedily, largest first.
    """
    patterns, lp_solution = solve_relaxation(demand)
    remaining = demand.astype(np.int64)
    repeats = np.zeros(len(patterns), np.int64)
    for rounded in (
        np.floor(lp_solution + _TOLERANCE),
        np.ceil(lp_solution - _TOLERANCE),
    ):
        for i in np.argsort(np.floor(lp_solution) - lp_solution, kind="stable"):
            increment = max(
                min(
                    int(rounded[i]) - repeats[i],
                    _max_pattern_repeats(patterns[i], remaining),
                ),
                0,
            )
            repeats[i] += increment
            remaining -= increment * patterns[i]
    plan = [
        (pattern, int(count))
        for pattern, count in zip(patterns, repeats, strict=True)
        if count
    ]
    while remaining.any():
        pattern = _greedy_pattern(remaining)
        plan.append((pattern, _max_pattern_repeats(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning patterns and fractional counts that meet ``demand`` with the fewest bins.

    Uses the revised simplex method. The initial basis has one pattern per size, and ``best_pattern`` solves the
    pricing subproblem to find the entering column.
    """
    capacity = len(demand)
    active = np.flatnonzero(demand)
    patterns = np.zeros((len(active), capacity), np.int64)
    patterns[np.arange(len(active)), active] = capacity // (active + 1)
    basis_inverse = np.diag(1 / (capacity // (active + 1)))
    solution = basis_inverse @ demand[active]
    lower_bound = demand @ np.arange(1, capacity + 1) / capacity
    dual_prices = np.zeros(capacity)
    for _ in range(_COLUMNS_PER_SIZE * len(active)):
        dual_prices[active] = basis_inverse.sum(axis=0)
        entering = best_pattern(dual_prices)
        lower_bound = max(lower_bound, solution.sum() / (entering @ dual_prices))
        if solution.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        direction = basis_inverse @ entering[active]
        candidates = np.flatnonzero(direction > _TOLERANCE)
        leaving = candidates[
            np.argmin((solution[candidates] + _TOLERANCE) / direction[candidates])
        ]
        pivot_row = basis_inverse[leaving] / direction[leaving]
        basis_inverse -= np.outer(direction, pivot_row)
        basis_inverse[leaving], patterns[leaving] = pivot_row, entering
        solution = np.maximum(basis_inverse @ demand[active], 0)
    return patterns, solution


def best_pattern(dual_prices: np.ndarray) -> np.ndarray:
    """Return the highest-value pattern for one bin by solving an unbounded knapsack with dynamic programming."""
    capacity = len(dual_prices)
    best_value = np.zeros(capacity + 1)
    last_size = np.zeros(capacity + 1, np.int64)
    # Sizes with a non-positive price represent unused capacity.
    item_values = np.maximum(dual_prices, 0)
    for free_space in range(1, capacity + 1):
        candidate_values = best_value[free_space - 1 :: -1] + item_values[:free_space]
        best_index = candidate_values.argmax()
        best_value[free_space], last_size[free_space] = (
            candidate_values[best_index],
            best_index + 1,
        )
    pattern = np.zeros(capacity, np.int64)
    free_space = capacity
    while free_space:
        pattern[last_size[free_space] - 1] += 1
        free_space -= last_size[free_space]
    return pattern * (dual_prices > 0)


def _greedy_pattern(remaining: np.ndarray) -> np.ndarray:
    pattern = np.zeros_like(remaining)
    free_space = len(remaining)
    for size in np.flatnonzero(remaining)[::-1] + 1:
        pattern[size - 1] = min(remaining[size - 1], free_space // size)
        free_space -= pattern[size - 1] * size
    return pattern


def _max_pattern_repeats(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())
