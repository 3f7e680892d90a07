"""Tests for suffix arrays (against naive sorting) and substring deduplication (against a sliding-window reference)."""

import os
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabsift.llm import substring_dedup
from tabsift.llm.kernels.suffix_arrays import (
    compute_lcp,
    merge_sorted_runs,
    build_suffix_array,
)
from tabsift.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import reference_substring_dedup

BYTE_STRATEGY = st.sampled_from([0, 1, 97, 255])


@settings(deadline=None, database=None)
@given(
    st.lists(BYTE_STRATEGY, max_size=120),
    st.lists(BYTE_STRATEGY, max_size=6),
    st.integers(1, 60),
)
def test_suffix_array_and_lcp_match_brute_force(repeated_bytes, separators, max_length):
    text = b"".join(bytes([*repeated_bytes, separator]) for separator in separators)
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data, max_length)
    order = suffixes.order.tolist()
    starts = range(len(text) + 1)
    assert sorted(order) == list(starts)
    assert [text[start : start + max_length] for start in order] == sorted(
        text[start : start + max_length] for start in starts
    )
    expected_lcp = {
        b: min(max_length, len(os.path.commonprefix([text[a:], text[b:]])))
        for a, b in pairwise(order)
    }
    assert compute_lcp(data, suffixes, max_length).tolist() == [
        expected_lcp[start] for start in suffixes.alike
    ]
    assert {
        start
        for pair in pairwise(order)
        if expected_lcp[pair[1]] == max_length
        for start in pair
    } <= set(suffixes.alike)


def test_suffix_array_on_shard_too_large_for_packed_sort():
    data = np.random.default_rng(0).integers(0, 2, 2_200_000, np.uint8)
    order = build_suffix_array(data, 50).order[1:]
    text = data.tobytes()
    assert np.array_equal(np.sort(order), np.arange(len(data)))
    assert all(
        text[left : left + 99] < text[right : right + 99]
        for left, right in zip(order[::50], order[1::50])
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sets(st.tuples(BYTE_STRATEGY, BYTE_STRATEGY), min_size=1),
        min_size=1,
        max_size=9,
    )
)
def test_merged_runs_are_sorted_and_distinct(runs):
    keys = np.array([key for run in runs for key in sorted(run)], np.uint8)
    merged, inverse_indices = merge_sorted_runs(
        keys, np.repeat(np.arange(len(runs)), list(map(len, runs)))
    )
    assert list(map(tuple, merged.tolist())) == sorted(set().union(*runs))
    assert np.array_equal(merged[inverse_indices], keys)


def assert_matches_reference_dedup(spark, rows, min_length, **options):
    results = remove_repeated_passages(
        create_documents_df(spark, rows), min_length, **options
    ).collect()
    assert Counter(row[:2] for row in results) == Counter(rows)
    for row, (removed_spans, kept_bytes) in zip(
        results, reference_substring_dedup([row[:2] for row in results], min_length)
    ):
        assert (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes)) == (
            removed_spans,
            kept_bytes,
        )
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(kept_bytes)
        )
    assert any(row.n_removed for row in results)


def rows_with_repeated_passages():
    rng = Random(4)
    source_text = generate_text(400, "source")
    rows = []
    for doc_id in rng.sample(range(500), 120):
        passages = [
            source_text[(start := rng.randrange(2500)) : start + rng.randint(40, 200)]
            for _ in range(2)
        ]
        rows.append(
            (
                doc_id,
                generate_text(rng.randrange(40), doc_id).join([*passages, passages[0]]),
            )
        )
    duplicates = [(doc_id, rows[0][1]) for doc_id in [*range(600, 660), None, None]]
    return [
        *rows,
        *duplicates,
        (700, "a" * 5000),
        (701, "a" * 50),
        (702, "a" * 49),
        (703, "ab" * 900),
        (704, "ba" * 900),
    ]


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 1 << 20), (50, 6000), (7, 20_000)]
)
def test_deduplication_matches_reference(spark, length, shard_bytes):
    assert_matches_reference_dedup(
        spark,
        rows_with_repeated_passages() + edge_case_rows(),
        length,
        shard_bytes=shard_bytes,
    )


def test_matches_reference_with_skewed_anchors_and_shuffle_joins(
    spark, nothing_is_small, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "_HOT_SAMPLE", 1.0)
    monkeypatch.setattr(substring_dedup, "_HOT_COUNT", 10)
    assert_matches_reference_dedup(
        spark, rows_with_repeated_passages(), 50, shard_bytes=3000
    )


def test_matches_do_not_cross_document_boundaries(spark):
    left = generate_text(30, 1)
    right = generate_text(30, 2)
    docs_df = create_documents_df(
        spark, [(1, left), (2, right), (3, left[-30:] + right[:30])]
    )
    assert [row.n_removed for row in remove_repeated_passages(docs_df).collect()] == [
        0,
        0,
        0,
    ]


def test_empty_input_and_conflicting_columns(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, "short")]))
    assert_other_columns_preserved(remove_repeated_passages(docs_df), ["n_bytes"])
