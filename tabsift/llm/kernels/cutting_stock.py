"""A column generation solver for the cutting-stock problem (Gilmore and Gomory, 1961).

``demand[s]`` is the number of items of size ``s + 1``, and the bin capacity is ``len(demand)``. A pattern
gives the number of items of each size in one bin. Runtime depends on the capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_TOLERANCE = 1e-7
# Maximum relative gap between the solution's bin count and a proven lower bound.
_OPTIMALITY_GAP = 1e-4
_PIVOTS_PER_PRICING, _MAX_PRICINGS = 32, 400


def solve_relaxation(demand: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return patterns (one per row) and fractional counts that meet ``demand`` exactly with the fewest bins.

    Solves the LP relaxation with the revised simplex method, starting from a greedy basis. The pricing
    step solves a knapsack over the dual values to find patterns whose value exceeds their cost of one bin.
    """
    sizes = np.flatnonzero(demand) + 1
    capacity = len(demand)
    nonzero_demand = demand[sizes - 1].astype(float)
    # Perturb each demand by a different amount so the simplex does not stall at a degenerate vertex.
    perturbed_demand = nonzero_demand + np.random.default_rng(0).uniform(
        1e-6, 1e-5, len(sizes)
    )
    basis = _greedy_basis(sizes, perturbed_demand, capacity)
    inverse = np.linalg.inv(basis.T)
    counts = inverse @ perturbed_demand
    lower_bound = sizes @ nonzero_demand / capacity
    for _ in range(_MAX_PRICINGS):
        columns = find_best_patterns(sizes, inverse.sum(axis=0), capacity).astype(float)
        column_values = columns @ inverse.sum(axis=0)
        lower_bound = max(lower_bound, counts.sum() / column_values.max(initial=1))
        if counts.sum() <= lower_bound * (1 + _OPTIMALITY_GAP):
            break
        for _ in range(_PIVOTS_PER_PRICING):
            gain = column_values.max() - 1
            entering_column = columns[column_values.argmax()]
            if gain <= _TOLERANCE:
                break
            leaving = _pivot(inverse, counts, entering_column)
            basis[leaving] = entering_column
            column_values -= gain * np.einsum("ij,j", columns, inverse[leaving])
    patterns = np.zeros((len(sizes), capacity), np.int64)
    patterns[:, sizes - 1] = basis
    return patterns, np.maximum(inverse @ nonzero_demand, 0)


def find_best_patterns(
    sizes: np.ndarray, values: np.ndarray, capacity: int
) -> np.ndarray:
    """Solve one unbounded knapsack to find the highest-value pattern containing each of the ascending ``sizes``."""
    best = np.zeros(capacity + 1)
    patterns = np.zeros((capacity + 1, len(sizes)), np.int64)
    for space, n_fitting in enumerate(
        np.searchsorted(sizes, np.arange(capacity + 1), "right")
    ):
        totals = values[:n_fitting] + best[space - sizes[:n_fitting]]
        if n_fitting and totals[item := totals.argmax()] > 0:
            best[space], patterns[space] = totals[item], patterns[space - sizes[item]]
            patterns[space, item] += 1
    return patterns[capacity - sizes] + np.eye(len(sizes), dtype=np.int64)


def round_patterns(
    demand: np.ndarray, patterns: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Round ``counts`` down, then round up the largest fractional parts without exceeding ``demand``."""
    rounded = np.zeros(len(counts), np.int64)
    remaining_demand = demand.copy()
    for increments in (
        np.floor(counts + _TOLERANCE).astype(np.int64),
        np.ones_like(rounded),
    ):
        for index in np.argsort(rounded - counts, kind="stable"):
            used = patterns[index] > 0
            n = min(
                increments[index],
                (remaining_demand[used] // patterns[index, used]).min(),
            )
            rounded[index] += n
            remaining_demand -= n * patterns[index]
    return rounded


def _greedy_basis(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> np.ndarray:
    """Build an initial basis with fractional first-fit decreasing.

    Each pattern exhausts the demand for one size, which makes the patterns linearly independent.
    """
    basis = np.zeros((len(sizes), len(sizes)), np.int64)
    remaining_demand = demand.copy()
    active_items = np.arange(len(sizes))
    for pattern in basis:
        space = capacity
        while n_fitting := np.searchsorted(sizes[active_items], space, "right"):
            item = active_items[n_fitting - 1]
            pattern[item], space = divmod(space, sizes[item])
        used = np.flatnonzero(pattern)
        limiting_item = used[(remaining_demand[used] / pattern[used]).argmin()]
        remaining_demand -= (
            pattern * remaining_demand[limiting_item] / pattern[limiting_item]
        )
        active_items = active_items[active_items != limiting_item]
    return basis


def _pivot(inverse: np.ndarray, counts: np.ndarray, column: np.ndarray) -> int:
    """Pivot ``column`` into the basis, updating ``inverse`` and ``counts`` in place, and return the leaving row index."""
    nonzero = np.flatnonzero(column)
    direction = inverse[:, nonzero] @ column[nonzero]
    candidates = np.flatnonzero(direction > _TOLERANCE)
    leaving = candidates[(counts[candidates] / direction[candidates]).argmin()]
    step_size = counts[leaving] / direction[leaving]
    pivot_row = inverse[leaving] / direction[leaving]
    changed = np.flatnonzero(direction)
    counts -= step_size * direction
    inverse[changed] -= direction[changed, None] * pivot_row
    counts[leaving], inverse[leaving] = step_size, pivot_row
    return leaving
