"""SimHash fingerprinting and near-duplicate search using pivot distance tables."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import xxhash

from tabsift.llm.kernels.batches import mix64

_HASH_SEED = 42
_VOTE_BATCH_SIZE = 0xFFFF


def simhash_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the bitwise strict majority of the shingles' XXH64 hashes as a signed 64-bit integer."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, skip, None)
                for skip in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        votes += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * votes > len(hashes)).tobytes(), "little", signed=True
    )


def pivot_distances(fingerprints: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return each fingerprint's Hamming distances to ``n_pivots`` fixed pseudo-random fingerprints."""
    pivots = mix64(np.arange(1, n_pivots + 1))
    return np.bitwise_count(fingerprints.view(np.uint64)[:, None] ^ pivots).astype(
        np.int8
    )


def find_spanning_edges(
    cells: np.ndarray, fingerprints: np.ndarray, max_distance: int, n_pivots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges spanning the connected components formed by near-duplicate pairs within each cell.

    Each fingerprint has at most one outgoing edge, which points to the root of its component.

    By the triangle inequality, the distances from two near-duplicates to any pivot differ by at most
    ``max_distance``. Rows are sorted by distance to the first pivot and scanned while that bound holds.
    Pairs that exceed the bound for any pivot are pruned, and the remaining candidates are verified.
    """
    distances = pivot_distances(fingerprints, n_pivots)
    order = np.lexsort((distances[:, 0], cells))
    cells = cells[order]
    fingerprints = fingerprints[order]
    distances = distances[order]
    distinct, nodes = np.unique(fingerprints, return_inverse=True)
    roots = np.arange(len(distinct))
    bits = fingerprints.view(np.uint64)
    sort_keys = distances[:, 0].copy()
    rows, offset = np.arange(len(cells)), 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(cells)]
        rows = rows[
            (cells[rows] == cells[rows + offset])
            & (sort_keys[rows + offset] - sort_keys[rows] <= max_distance)
        ]
        unmerged = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
        candidates = unmerged[
            np.abs(distances[unmerged] - distances[unmerged + offset]).max(axis=1)
            <= max_distance
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset])
            <= max_distance
        ]
        roots = _union_roots(roots, nodes[matches], nodes[matches + offset])
    has_parent = roots != np.arange(len(distinct))
    return distinct[has_parent], distinct[roots[has_parent]]


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
