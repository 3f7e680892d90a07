"""Extract the main text of web pages, removing boilerplate with a minimum cut."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, posexplode, xxhash64

from tabsift.llm.frames import repartition_if_small, text_or_empty, with_text_columns
from tabsift.llm.kernels.html_blocks import Block, parse_blocks, tree_distance
from tabsift.llm.kernels.min_cut import min_cut_source_side
from tabsift.llm.kernels.page_features import (
    N_MARKUP_FEATURES,
    Features,
    extract_block_features,
)
from tabsift.llm.spans import decode_utf8

# Each feature's prior contribution to the log-odds that a block is content, before any training.
PRIOR_WEIGHTS = Features(
    furniture=-12,
    in_article=8,
    beside_article=-5,
    in_densest=4,
    linked=-2,
    length=1.5,
    title=5,
    heading=1,
    paragraph=0.5,
    sentence=0.5,
    notice=-3,
    constant=-3,
)

_CAPACITY_UNITS = 1000
_MAX_TREE_DISTANCE = 8
_NEWTON_STEPS = 25


def extract_main_text(
    pages: DataFrame, weights: Features, smoothness: float = 2.5
) -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    The full ``html`` is split into text blocks, with character references decoded and whitespace collapsed.
    A block's source capacity is the classifier's cost of labelling it boilerplate, and its sink capacity
    is the cost of labelling it content. Blocks that are adjacent in the page or the element tree are
    connected by edges scaled by ``smoothness``. Blocks on the source side of the minimum cut are joined
    with newlines; a block is dropped if both labels cost the same.

    A page that is null, empty or all boilerplate produces empty text. Rows are processed independently,
    without a shuffle, so duplicate rows and null ids pass through and empty input produces empty output.
    Existing ``text`` and ``n_chars`` columns are replaced.
    """

    def extract_texts(html_batch: pa.Array) -> list[list]:
        texts = [
            _extract_page_text(page, weights, smoothness)
            for page in decode_utf8(html_batch)
        ]
        return [texts, list(map(len, texts))]

    return with_text_columns(
        repartition_if_small(pages),
        text_or_empty("html"),
        "text string, n_chars bigint",
        extract_texts,
    )


def fit_block_classifier(
    pages: DataFrame,
    n_pages: int = 2000,
    max_blocks: int = 50_000,
    prior_strength: float = 0.05,
) -> Features:
    """Fit logistic regression weights on a sample of about ``n_pages`` pages and at most ``max_blocks`` blocks.

    Labels come from pages with article markup. Each block is also included with its markup features
    masked, so the classifier generalizes to pages without such markup. The weights are regularized towards
    `PRIOR_WEIGHTS`, which are returned unchanged if no page has article markup.
    """

    def extract_features(html_batch: pa.Array) -> list[list]:
        page_features = (
            extract_block_features(*parse_blocks(page))
            for page in decode_utf8(html_batch)
        )
        return [
            [
                (
                    np.array(page, float).tolist()
                    if any(f.in_article for f in page)
                    else []
                )
                for page in page_features
            ]
        ]

    sampled_pages = pages.where(
        pmod(xxhash64("html"), lit(max(1, pages.count()))) < n_pages
    )
    features_df = with_text_columns(
        repartition_if_small(sampled_pages),
        text_or_empty("html"),
        "blocks array<array<double>>",
        extract_features,
    )
    blocks = features_df.select(
        xxhash64("html").alias("page"), posexplode("blocks").alias("place", "features")
    )
    sample = (
        blocks.distinct()
        .orderBy("page", "place")
        .limit(max_blocks)
        .toArrow()["features"]
    )
    features = (
        sample.combine_chunks().flatten().to_numpy().reshape(-1, len(PRIOR_WEIGHTS))
    )
    masked_features = features * (np.arange(len(PRIOR_WEIGHTS)) >= N_MARKUP_FEATURES)
    labels = features[:, Features._fields.index("in_article")] > 0
    return Features(
        *_fit_logistic_regression(
            np.vstack([features, masked_features]), np.tile(labels, 2), prior_strength
        ).tolist()
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, prior_strength: float
) -> np.ndarray:
    """Fit the weights with Newton steps that use an upper bound on the Hessian, so they never overshoot."""
    prior = weights = np.array(PRIOR_WEIGHTS, float)
    n = max(1, len(labels))
    hessian_bound = features.T @ features / (4 * n) + prior_strength * np.eye(
        len(prior)
    )
    for _ in range(_NEWTON_STEPS):
        errors = (1 + np.tanh(features @ weights / 2)) / 2 - labels
        weights = weights - np.linalg.solve(
            hessian_bound, features.T @ errors / n + prior_strength * (weights - prior)
        )
    return weights


def _extract_page_text(html: str, weights: Features, smoothness: float) -> str:
    blocks, elements = parse_blocks(html)
    if not blocks:
        return ""
    # Only the difference between a block's two label costs affects the cut, and that difference is its log-odds.
    log_odds = np.array(extract_block_features(blocks, elements), float) @ weights
    terminal_capacities = np.rint(log_odds * _CAPACITY_UNITS).astype(int).tolist()
    is_content = min_cut_source_side(
        terminal_capacities,
        _build_smoothness_edges(blocks, round(smoothness * _CAPACITY_UNITS)),
    )
    return "\n".join(block.text for block in compress(blocks, is_content))


def _build_smoothness_edges(
    blocks: Sequence[Block], base_capacity: int
) -> Iterator[tuple[int, int, int]]:
    """Yield edges between consecutive blocks, with capacity decaying by tree distance, and between same-tag siblings."""
    containers = [block.element.container for block in blocks]
    for index, (left, right) in enumerate(pairwise(containers)):
        yield index, index + 1, 2 * base_capacity // max(
            2, tree_distance(left, right, _MAX_TREE_DISTANCE)
        )
    last_sibling: dict[tuple, int] = {}
    for index, container in enumerate(containers):
        sibling_key = container.parent, container.tag
        if sibling_key in last_sibling:
            yield last_sibling[sibling_key], index, base_capacity // 4
        last_sibling[sibling_key] = index
