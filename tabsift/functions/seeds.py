"""Executor-side k-means initialization, which compares rows with a small set of candidate centers per group."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

from tabsift.functions.vectors import Block, nearest_clusters

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# An odd 64-bit multiplier with good bit dispersion.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CANDIDATE_ITERATIONS = 30


class Candidates:
    """Candidate centers for any number of groups, sorted so that their order does not depend on the input order."""

    def __init__(self, rows: Block):
        slots = rows.slots()
        self.order = np.lexsort([*rows.numbers, *slots, rows.group])
        self.group, self.weight = rows.group[self.order], rows.weight[self.order]
        self.numbers, self.slots = rows.numbers[:, self.order], slots[:, self.order]

    def nearest(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the original index of each row's nearest candidate in its group, and the squared distance to it."""
        groups = block.group[:1] if np.ptp(block.group) == 0 else block.group
        start = np.searchsorted(self.group, groups)
        end = np.searchsorted(self.group, groups, "right")
        nearest_indices = np.zeros(len(block.group), np.int64)
        min_distances = np.full(len(block.group), np.inf)
        slots = block.slots()
        is_set = (slots >= 0).astype(np.int8)
        for offset in range((end - start).max()):
            candidate_indices = np.minimum(start + offset, end - 1)
            diffs = block.numbers - self.numbers[:, candidate_indices]
            candidate_slots = self.slots[:, candidate_indices]
            distances = (
                (slots != candidate_slots) * (is_set + (candidate_slots >= 0))
            ).sum(axis=0) + sum(np.square(diffs, out=diffs))
            np.copyto(
                nearest_indices, candidate_indices, where=distances < min_distances
            )
            np.minimum(min_distances, distances, out=min_distances)
        return self.order[nearest_indices], min_distances


def sample_candidates(
    block: Block, distances: np.ndarray, n_buckets: int, salt: tuple[int, int]
) -> tuple[np.ndarray, ...]:
    """Sample one row per group and hash bucket, returning the row indices, buckets and sampling keys.

    A hash of the vector and ``salt`` determines its bucket and an exponentially distributed key whose rate is
    its distance. Taking the smallest key per bucket across all blocks therefore samples a vector with
    probability proportional to its distance, regardless of row order or duplicates.
    """
    hashes = np.zeros(len(block.group), np.uint64)
    for component in [
        *np.array(salt),
        *(block.numbers + 0.0),
        *block.slots(),
        *np.array(salt),
    ]:
        hashes = (hashes + component.view(np.uint64) + np.uint64(1)) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    row_indices = np.flatnonzero(distances > 0)
    buckets = (hashes[row_indices] % np.uint64(n_buckets)).astype(np.int64)
    sampling_keys = (
        -np.log(((hashes[row_indices] >> np.uint64(11)) + 0.5) / 2.0**53)
        / distances[row_indices]
    )
    order = np.argsort(sampling_keys)
    selected = order[
        np.unique(
            (block.group[row_indices] * n_buckets + buckets)[order], return_index=True
        )[1]
    ]
    return row_indices[selected], buckets[selected], sampling_keys[selected]


def choose_initial_centers(
    candidates: Candidates, k: int, seed: int, attempts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Choose initial centers from the lowest-cost of ``attempts`` k-means++ runs on one group's weighted candidates.

    Returns the dimensions used by the candidates and up to ``k`` centers over those dimensions, in ascending order.
    """
    n_numeric = len(candidates.numbers)
    slots = np.unique(candidates.slots[candidates.slots >= 0])
    points = np.hstack(
        [candidates.numbers.T, [np.isin(slots, row) for row in candidates.slots.T]]
    )
    rng = np.random.default_rng(seed)
    fits = [
        _run_lloyd_iterations(
            points,
            candidates.weight,
            _kmeans_plus_plus(points, candidates.weight, k, rng),
        )
        for _ in range(attempts)
    ]
    _, centers = min(fits, key=lambda fit: fit[0])
    return np.concatenate([np.arange(n_numeric), n_numeric + slots]), np.array(
        sorted(centers.tolist())
    )


def _kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample up to ``k`` distinct points, in proportion to weight times squared distance to the nearest chosen point."""
    centers = []
    min_distances = np.inf
    sampling_weights = weights
    while len(centers) < k and sampling_weights.sum() > 0:
        centers.append(
            points[
                rng.choice(
                    len(sampling_weights), p=sampling_weights / sampling_weights.sum()
                )
            ]
        )
        min_distances = np.minimum(
            min_distances, np.square(points - centers[-1]).sum(axis=1)
        )
        sampling_weights = weights * min_distances
    return np.array(centers)


def _run_lloyd_iterations(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    for _ in range(_CANDIDATE_ITERATIONS):
        distances = np.array(
            [np.square(points - center).sum(axis=1) for center in centers]
        )
        membership_weights = (
            nearest_clusters(distances) == np.arange(len(centers))[:, None]
        ) * weights
        sizes = membership_weights.sum(axis=1, keepdims=True)
        centers, previous_centers = (
            np.divide(
                membership_weights @ points, sizes, out=centers.copy(), where=sizes > 0
            ),
            centers,
        )
        if np.array_equal(centers, previous_centers):
            break
    return weights @ distances.min(axis=0), centers
