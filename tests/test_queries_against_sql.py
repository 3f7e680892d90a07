"""Tests that compare each deterministic query with its reference SQL, run in DuckDB."""

import os

import duckdb
import pytest

from tabsift.queries import (
    deliveries,
    features,
    fitting,
    itemsets,
    jobs,
    patterns,
    profiles,
    segments,
    streams,
)
from tests.support import assert_same_rows, assert_scalable_plans

TABLES = (
    "claims",
    "csv_lines",
    "job_requests",
    "lab_panels",
    "member_updates",
    "members",
    "personas",
    "surveys",
    "watch_patterns",
)

QUERIES = {
    name: (query, getattr(module, f"{name.upper()}_SQL"))
    for module in (
        deliveries,
        features,
        fitting,
        itemsets,
        jobs,
        patterns,
        profiles,
        segments,
        streams,
    )
    for name, query in vars(module).items()
    if hasattr(module, f"{name.upper()}_SQL")
}

# Together, these queries exercise every size check in the library.
SIZE_SENSITIVE = (
    "category_dictionary",
    "cluster_silhouette",
    "encode_new_rows",
    "itemsets_per_provider",
    "mine_every_dataset",
    "one_hot_encode",
    "pattern_support",
    "rule_suggestions",
    "stream_csv_ingest",
    "stream_kmeans",
    "stream_pattern_support",
    "top_variance_dims",
)

CASES = [
    *[
        (name, dataset, "broadcast")
        for name in QUERIES
        for dataset in ("small", "odd", "empty")
    ],
    *[
        (name, "dirty", "broadcast")
        for name in QUERIES
        if os.environ.get("TEST_DIRTY_TABLES")
    ],
    *[(name, "odd", "distributed") for name in SIZE_SENSITIVE],
]


def assert_query_matches_sql(spark, name, data_dir):
    query, reference_sql = QUERIES[name]
    with duckdb.connect(config={"threads": 2}) as conn:
        for table in TABLES:
            conn.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = conn.sql(reference_sql)
        with assert_scalable_plans():
            result_df = query(spark, data_dir)
            assert result_df.columns == expected.columns
            assert_same_rows(result_df, expected.fetchall())


@pytest.fixture(scope="module")
def comparisons(request, pool, sessions, data_dirs):
    """Submit all selected cases to the pool and return their futures, keyed by case."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        (name, dataset, mode): pool.submit(
            assert_query_matches_sql, sessions[mode], name, data_dirs[dataset]
        )
        for name, dataset, mode in selected_cases
    }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_reference_sql(comparisons, case):
    comparisons[case].result()
