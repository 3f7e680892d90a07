"""Brute-force reference implementations in plain Python, used to verify the library's results."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np

_TRIM_CHARS = "".join(map(chr, range(33)))
_DECIMAL_PATTERN = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[dDfF]?", re.ASCII)


def trim(cell):
    return "" if cell is None else str(cell).strip(_TRIM_CHARS)


def number(cell):
    text = trim(cell)
    value = float(text.rstrip("dDfF")) if _DECIMAL_PATTERN.fullmatch(text) else math.nan
    return value if math.isfinite(value) else None


def filter_complete_rows(rows, numeric_names):
    return [
        row
        for row in rows
        if all(number(row[name]) is not None for name in numeric_names)
    ]


def numeric_columns(rows, columns):
    return [
        name for name in columns if len(filter_complete_rows(rows, [name])) == len(rows)
    ]


def encode(rows, columns, categorical=(), learned_from=None):
    """Return a dense feature vector per row, min-max scaling numeric columns and one-hot encoding the rest."""
    training_rows, features = learned_from or rows, []
    for name in columns:
        if name not in categorical and numeric_columns(training_rows, [name]):
            low, high = (
                agg_fn(number(row[name]) for row in training_rows)
                for agg_fn in (min, max)
            )
            features.append(
                [
                    (number(row[name]) - low) / (high - low) if high > low else 0.0
                    for row in rows
                ]
            )
        else:
            cells = [trim(row[name]) for row in rows]
            features += [
                [cell == level for cell in cells]
                for level in sorted({trim(row[name]) for row in training_rows})
            ]
    return np.array(features, float).T


def select_top_variance_axes(rows, columns):
    if len(numeric_names := numeric_columns(rows, columns)) >= 2:
        return np.array(
            [[number(row[name]) for name in numeric_names[:2]] for row in rows]
        )
    vectors = encode(rows, columns)
    return vectors[:, np.argsort(-vectors.var(axis=0).round(12), kind="stable")[:2]]


def parse_dataset_rows(lines, dataset_path):
    """Return a dataset's data rows as lists of cells, padded or truncated to the header's width."""
    header, *data_lines = [
        line["line_text"]
        for line in sorted(lines, key=lambda line: line["line_id"])
        if line["dataset_path"] == dataset_path
    ]
    width = header.count(",") + 1
    return [
        (text.split(",") + [""] * width)[:width]
        for text in data_lines
        if text != header
    ]


def squared_distances(vectors, centers):
    return np.array([((vectors - center) ** 2).sum(axis=1) for center in centers]).T


def cluster_means(vectors, labels):
    return np.array(
        [
            vectors[np.equal(labels, label)].mean(axis=0)
            for label in range(max(labels) + 1)
        ]
    )


def scatter(vectors, labels):
    """Return the within-cluster sum of squared distances to the cluster means."""
    return ((vectors - cluster_means(vectors, labels)[labels]) ** 2).sum()


def nearest_center_fraction(vectors, labels, centers):
    """Return the fraction of vectors that are assigned to their nearest center."""
    distances = squared_distances(vectors, centers)
    return (
        distances[np.arange(len(vectors)), labels] <= distances.min(axis=1) + 1e-12
    ).mean()


def assert_kmeans_labels(vectors, labels, k=5, min_share=0.95):
    """Assert that identical vectors share a cluster, no cluster is empty, and the clustering has converged."""
    n_distinct = len(set(map(bytes, vectors)))
    assert len(set(zip(map(bytes, vectors), labels))) == n_distinct
    assert set(labels) == set(range(min(k, n_distinct)))
    assert (
        nearest_center_fraction(vectors, labels, cluster_means(vectors, labels))
        >= min_share
    )


def count_frequent_itemsets(baskets, min_count=1):
    """Count the non-empty itemsets that occur in at least ``min_count`` baskets by enumerating all subsets."""
    counts = Counter()
    for basket, weight in Counter(
        tuple(sorted(set(basket))) for basket in baskets
    ).items():
        for size in range(1, len(basket) + 1):
            counts.update(dict.fromkeys(combinations(basket, size), weight))
    return {items: count for items, count in counts.items() if count >= min_count}
