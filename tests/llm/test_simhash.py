"""Tests for SimHash near-duplicate grouping against reference fingerprints and brute-force Hamming distances."""

from random import Random

import pytest

from tabsift.llm.components import connected_components
from tabsift.llm.simhash import (
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from tabsift.operators.lookup import SizedTable
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import (
    find_pairs_within_distance,
    find_connected_components,
    reference_simhash,
)
from tests.support import assert_same_rows, collect_sorted_rows


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_groups_match_all_pairs_comparison(spark):
    base_words = generate_text(300, "base").split()
    variants = [
        " ".join([*base_words[:i], "changed", *base_words[i + 1 :]])
        for i in range(0, 300, 6)
    ]
    texts = [
        *variants,
        " ".join(base_words).upper(),
        "One two",
        "one\ttwo",
        *(generate_text(30, seed) for seed in range(30)),
    ]
    rows = [*enumerate(texts), *edge_case_rows()]
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    assert max(map(len, groups.values())) > 5

    def get_min_doc_id(group):
        return min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in group and row[0] is not None
            ),
            default=None,
        )

    expected = [
        (row[0], to_signed_int64(fingerprint), get_min_doc_id(groups[fingerprint]))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert_same_rows(
        group_near_duplicates(
            with_conflicting_columns(create_documents_df(spark, rows))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("assumed_rows", "slice_rows"), [(600, 1024), (600, 16), (10**9, 64)]
)
def test_slicing_and_finer_blocking_preserve_components(
    spark, assumed_rows, slice_rows
):
    rng = Random(2)
    centers = [rng.getrandbits(64) for _ in range(4)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        for _ in range(600)
    )
    fingerprints = {to_signed_int64(rng.choice(centers) ^ mask) for mask in flip_masks}
    table = SizedTable(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint bigint"),
        assumed_rows,
        0,
    )
    edges = collect_sorted_rows(link_fingerprints(table, 4, slice_rows=slice_rows))
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )


def test_connected_components_on_path_and_star_graphs(spark, either_size):
    edges = [(node, node + 1) for node in range(20)] + [
        (1000, node) for node in range(500, 800)
    ]
    labels = dict(
        collect_sorted_rows(
            connected_components(
                create_local_dataframe(spark, edges, "a bigint, b bigint")
            )
        )
    )
    groups = find_connected_components(labels, edges)
    assert len(labels) == 322 and len(set(labels.values())) == 2
    assert all(label in groups[node] for node, label in labels.items())


def test_deduplication_keeps_one_row_per_group(spark, either_size):
    text_a, text_b, text_c = (generate_text(40, seed) for seed in range(3))
    rows = [
        (7, text_a),
        (3, text_a),
        (None, text_a),
        *[(3, text_b), (None, text_c)] * 2,
        (8, None),
        (9, ""),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        [(3, text_a), (3, text_b), (None, text_c), (8, None)],
    )
    assert_other_columns_preserved(deduplicated_df, [])


def test_empty_input(spark):
    assert group_near_duplicates(create_documents_df(spark, [])).collect() == []
    assert drop_near_duplicates(create_documents_df(spark, [])).collect() == []
