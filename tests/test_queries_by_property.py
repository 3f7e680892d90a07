"""Property tests for randomized and sketch-based queries, using brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from tabsift.queries import features, fitting, itemsets, jobs, profiles, segments
from tabsift.queries.inputs import (
    ANSWER_COLUMNS,
    CLAIM_ITEM_COLUMNS,
    MEMBER_CATEGORICAL_COLUMNS,
    MEMBER_COLUMNS,
    MEMBER_NUMERIC_COLUMNS,
    QUESTION_COLUMNS,
    LAB_READING_COLUMNS,
)
from tests import brute_force as plain
from tests.support import read_records, assert_scalable_plans

FILE_JOBS = (
    jobs.cluster_csv,
    jobs.cluster_csv_variance_axes,
    jobs.mine_clustered_csv,
    jobs.serve_clustering_requests,
)
TABLE_QUERIES = (
    features.plot_axes_pca,
    fitting.cluster_table,
    fitting.kmeans_choose_k,
    fitting.kmeans_fit,
    fitting.kmeans_many_levels,
    fitting.kmeans_merge_nodes,
    fitting.kmeans_on_sample,
    fitting.kmeans_per_node,
    fitting.kmeans_score_new_rows,
    fitting.kmeans_stability,
    fitting.kmodes_surveys,
    itemsets.approx_frequent_itemsets,
    jobs.cluster_every_dataset,
    profiles.approx_column_cardinality,
    profiles.approx_numeric_quantiles,
    segments.cluster_plot_sample,
)


@pytest.fixture(scope="module")
def run(pool, sessions, data_dirs):
    """Return a function that collects a query's rows. Most results are prefetched in the background."""

    def collect_rows(query, data_dir, mode):
        with assert_scalable_plans():
            return query(sessions[mode], data_dir).collect()

    prefetch_queries = [
        (fitting.kmeans_many_levels, "distributed"),
        *product(FILE_JOBS + TABLE_QUERIES, ["broadcast"]),
    ]
    cases = [
        (query, data_dirs[tables], mode)
        for query, mode in prefetch_queries
        for tables in ("small", "odd")
    ]
    futures = {case: pool.submit(collect_rows, *case) for case in cases}

    def get_rows(query, data_dir, mode="broadcast"):
        future = futures.get((query, data_dir, mode))
        return (
            future.result()
            if future and not future.cancel()
            else collect_rows(query, data_dir, mode)
        )

    return get_rows


@pytest.fixture(params=["small", "odd"])
def data_dir(request, data_dirs):
    return data_dirs[request.param]


def align_to_input(result, input_rows, key):
    """Return the result rows in the order of ``input_rows``, asserting a one-to-one match on ``key``."""
    assert sorted(row[key] for row in result) == sorted(row[key] for row in input_rows)
    result_by_key = {row[key]: row for row in result}
    return [result_by_key[row[key]] for row in input_rows]


def load_complete_panels(data_dir):
    panels = plain.filter_complete_rows(
        read_records(data_dir, "lab_panels"), LAB_READING_COLUMNS
    )
    return panels, plain.encode(panels, LAB_READING_COLUMNS)


def load_complete_members(data_dir):
    members = plain.filter_complete_rows(
        read_records(data_dir, "members"), MEMBER_NUMERIC_COLUMNS
    )
    return members, plain.encode(members, MEMBER_COLUMNS, MEMBER_CATEGORICAL_COLUMNS)


def group_row_indices(rows, *key_columns):
    indices_by_key = defaultdict(list)
    for i, row in enumerate(rows):
        indices_by_key[tuple(row[column] for column in key_columns)].append(i)
    return indices_by_key.values()


def assert_valid_kmeans_model(model_rows, vectors, k):
    model_rows = sorted(model_rows, key=lambda row: row.cluster)
    centers = [[row[column] for column in LAB_READING_COLUMNS] for row in model_rows]
    distances = plain.squared_distances(vectors, np.array(centers))
    labels = distances.argmin(axis=1)
    assert [row.cluster for row in model_rows] == list(range(k))
    assert centers == sorted(centers)
    assert [row.n_rows for row in model_rows] == np.bincount(labels).tolist()
    assert [row.wssse for row in model_rows] == pytest.approx(
        np.bincount(labels, distances.min(axis=1))
    )
    assert plain.scatter(vectors, labels) >= 0.99 * distances.min(axis=1).sum()


@pytest.mark.parametrize(
    ("query", "dataset"),
    [
        (jobs.cluster_csv, "policies.csv"),
        (jobs.cluster_csv_variance_axes, "lifestyle.csv"),
    ],
)
def test_clustered_csv_contains_every_row_with_plot_coordinates(
    run, data_dir, query, dataset
):
    result = run(query, data_dir)
    rows = [row.cells.split(",") for row in result]
    columns = range(len(rows[0]))
    assert sorted(rows) == sorted(
        plain.parse_dataset_rows(read_records(data_dir, "csv_lines"), dataset)
    )
    assert np.allclose(
        [row[1:3] for row in result], plain.select_top_variance_axes(rows, columns)
    )
    plain.assert_kmeans_labels(
        plain.encode(rows, columns), [row.cluster for row in result]
    )


def test_each_dataset_is_clustered_with_its_own_encoding(run, data_dir):
    lines = read_records(data_dir, "csv_lines")
    result = sorted(run(jobs.cluster_every_dataset, data_dir))
    for dataset in {line["dataset_path"] for line in lines}:
        rows = plain.parse_dataset_rows(lines, dataset)
        labels = [row.cluster for row in result if row[1] == dataset]
        assert len(labels) == len(rows)
        if rows:
            plain.assert_kmeans_labels(plain.encode(rows, range(len(rows[0]))), labels)


def test_clustered_itemsets_are_a_superset_of_unclustered_itemsets(run, data_dir):
    result = run(jobs.mine_clustered_csv, data_dir)
    assert {tuple(row) for row in run(jobs.mine_csv, data_dir)} <= {
        row[:2] for row in result
    }
    cluster_sizes = {
        row.cluster: row.frequency
        for row in result
        if row.itemset == f"cluster_{row.cluster}"
    }
    assert cluster_sizes
    for row in result:
        cluster_items = [
            item for item in row.itemset.split(";") if item.startswith("cluster_")
        ]
        assert cluster_items == (
            [] if row.cluster is None else [f"cluster_{row.cluster}"]
        )
        assert row.cluster_share == (
            None if row.cluster is None else row.frequency / cluster_sizes[row.cluster]
        )


def test_clustering_responses_match_requested_datasets(run, data_dir):
    lines = read_records(data_dir, "csv_lines")
    requests = [
        request
        for request in read_records(data_dir, "job_requests")
        if request["service"] == "cluster"
    ]
    responses = align_to_input(
        run(jobs.serve_clustering_requests, data_dir), requests, "request_id"
    )
    for request, response in zip(requests, responses):
        if request["dataset_path"] not in {line["dataset_path"] for line in lines}:
            assert response[1:] == ("missing", None, None, None, None)
        elif not (rows := plain.parse_dataset_rows(lines, request["dataset_path"])):
            assert response[1:] == ("empty", None, None, None, None)
        elif any(
            plain.encode(rows, [col_index]).shape[1] > 1000
            for col_index in range(len(rows[0]))
        ):
            assert response[1:] == ("too_wide", None, None, None, None)
        else:
            vectors = plain.encode(rows, range(len(rows[0])))
            assert response[1:5] == (
                "ok",
                f"{request['algorithm']}_{request['dataset_name']}.csv",
                *vectors.shape,
            )
            assert 0 <= response.wssse < plain.scatter(vectors, [0] * len(rows))


def test_cluster_table(run, data_dir):
    members = read_records(data_dir, "members")
    result = align_to_input(run(fitting.cluster_table, data_dir), members, "member_id")
    assert np.allclose(
        [(row.plot_x, row.plot_y) for row in result],
        plain.select_top_variance_axes(members, MEMBER_COLUMNS),
    )
    plain.assert_kmeans_labels(
        plain.encode(members, MEMBER_COLUMNS), [row.cluster for row in result]
    )


def test_kmeans_fit(run, data_dir):
    assert_valid_kmeans_model(
        run(fitting.kmeans_fit, data_dir), load_complete_panels(data_dir)[1], k=5
    )


def test_kmeans_choose_k(run, data_dir):
    result, (_, vectors) = run(fitting.kmeans_choose_k, data_dir), load_complete_panels(
        data_dir
    )
    assert len(result) == sum(range(2, 9))
    for k in range(2, 9):
        model_rows = [row for row in result if row.k == k]
        assert_valid_kmeans_model(model_rows, vectors, k)
        assert [row.total_wssse for row in model_rows] == pytest.approx(
            [sum(row.wssse for row in model_rows)] * k
        )


def test_kmeans_stability(run, data_dir):
    panels, vectors = load_complete_panels(data_dir)
    result = align_to_input(run(fitting.kmeans_stability, data_dir), panels, "panel_id")
    labels_by_run = [
        [row[column] for row in result] for column in ("run1", "run2", "run3")
    ]
    for labels in labels_by_run:
        plain.assert_kmeans_labels(vectors, labels)
    costs = [round(plain.scatter(vectors, labels), 9) for labels in labels_by_run]
    assert costs == sorted(costs)
    joint_counts = Counter(zip(*labels_by_run))
    cluster_sizes = Counter(labels_by_run[0])
    assert [row.stability for row in result] == [
        joint_counts[labels] / cluster_sizes[labels[0]]
        for labels in zip(*labels_by_run)
    ]


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_kmeans_on_sample_generalizes_to_unsampled_rows(run, data_dirs, tables):
    panels, vectors = load_complete_panels(data_dirs[tables])
    result = align_to_input(
        run(fitting.kmeans_on_sample, data_dirs[tables]), panels, "panel_id"
    )
    labels = [row.cluster for row in result]
    plain.assert_kmeans_labels(vectors, labels, min_share=0.9)
    assert (
        1 - 1e-9
        <= sum(row.sq_distance for row in result) / plain.scatter(vectors, labels)
        <= 1.05
    )


@pytest.mark.parametrize("size", ["broadcast", "distributed"])
def test_kmeans_many_levels(run, data_dir, size):
    claims = read_records(data_dir, "claims")
    columns = ("provider_id", *CLAIM_ITEM_COLUMNS)
    result = align_to_input(
        run(fitting.kmeans_many_levels, data_dir, size), claims, "claim_id"
    )
    vectors = plain.encode(claims, columns, categorical=columns)
    assert {row.n_slots for row in result} == {vectors.shape[1]}
    plain.assert_kmeans_labels(vectors, [row.cluster for row in result])


def test_kmeans_per_node(run, data_dir):
    members = read_records(data_dir, "members")
    result = align_to_input(
        run(fitting.kmeans_per_node, data_dir), members, "member_id"
    )
    assert [row.node_name for row in result] == [
        member["node_name"] for member in members
    ]
    for indices in group_row_indices(members, "node_name"):
        vectors = plain.encode([members[i] for i in indices], MEMBER_COLUMNS)
        assert {result[i].n_slots for i in indices} == {vectors.shape[1]}
        plain.assert_kmeans_labels(vectors, [result[i].cluster for i in indices])


def test_kmeans_merge_nodes(run, data_dir):
    members, vectors = load_complete_members(data_dir)
    result = align_to_input(
        run(fitting.kmeans_merge_nodes, data_dir), members, "member_id"
    )
    assert [row.node_name for row in result] == [
        member["node_name"] for member in members
    ]
    for indices in group_row_indices(result, "node_name"):
        plain.assert_kmeans_labels(
            vectors[indices], [result[i].local_cluster for i in indices]
        )
    local_means = vectors.copy()
    for indices in group_row_indices(result, "node_name", "local_cluster"):
        local_means[indices] = vectors[indices].mean(axis=0)
    plain.assert_kmeans_labels(local_means, [row.global_cluster for row in result])


def test_kmeans_score_new_rows(run, data_dir):
    members, vectors = load_complete_members(data_dir)
    updates = {
        row["update_id"]: row
        for row in plain.filter_complete_rows(
            read_records(data_dir, "member_updates"), MEMBER_NUMERIC_COLUMNS
        )
    }
    result = run(fitting.kmeans_score_new_rows, data_dir)
    clusters = {(row.origin, row.row_id): row.cluster for row in result}
    assert len(result) == len(members) + len(updates)
    labels = [clusters["member", member["member_id"]] for member in members]
    plain.assert_kmeans_labels(vectors, labels)
    update_vectors = plain.encode(
        list(updates.values()),
        MEMBER_COLUMNS,
        MEMBER_CATEGORICAL_COLUMNS,
        learned_from=members,
    )
    update_labels = [clusters["update", update_id] for update_id in updates]
    assert (
        plain.nearest_center_fraction(
            update_vectors, update_labels, plain.cluster_means(vectors, labels)
        )
        >= 0.95
    )


def test_kmodes(run, data_dir):
    surveys = read_records(data_dir, "surveys")
    result = align_to_input(run(fitting.kmodes_surveys, data_dir), surveys, "survey_id")
    answers = np.array(
        [[plain.trim(row[column]) for column in QUESTION_COLUMNS] for row in surveys]
    )
    labels = np.array([row.cluster for row in result])
    assert set(labels) == set(range(5))
    modes = [
        [
            max(sorted(set(values)), key=list(values).count)
            for values in answers[labels == cluster].T
        ]
        for cluster in range(5)
    ]
    mismatches = (answers[:, None] != np.array(modes)).sum(axis=2)
    assigned_mismatches = mismatches[np.arange(len(answers)), labels]
    assert [row.mismatches for row in result] == assigned_mismatches.tolist()
    assert (assigned_mismatches == mismatches.min(axis=1)).mean() >= 0.95


def test_principal_components(run, data_dir):
    panels, vectors = load_complete_panels(data_dir)
    result = align_to_input(run(features.plot_axes_pca, data_dir), panels, "panel_id")
    centered = vectors - vectors.mean(axis=0)
    axes = [
        axis * np.sign(axis[np.abs(axis).argmax()])
        for axis in np.linalg.svd(centered).Vh[:2]
    ]
    assert np.allclose(
        [(row.pc1, row.pc2) for row in result], centered @ np.transpose(axes)
    )


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_plot_sample_is_representative_of_each_segment(run, data_dirs, tables):
    population = run(segments.clustered_csv_sink, data_dirs[tables])
    sample = run(segments.cluster_plot_sample, data_dirs[tables])
    assert len({row.member_id for row in sample}) == len(sample)
    for cluster in {row.cluster for row in population}:
        points = {
            row.member_id: (row.plot_x, row.plot_y)
            for row in population
            if row.cluster == cluster
        }
        cluster_sample = [row for row in sample if row.persona_id == cluster]
        assert len(cluster_sample) == min(200, len(points))
        assert all(
            row[2:] == (*points[row.member_id], len(points) / len(cluster_sample))
            for row in cluster_sample
        )
        cluster_coords = np.array(list(points.values()))
        sample_coords = np.array([row[2:4] for row in cluster_sample])
        assert (
            abs(sample_coords.mean(axis=0) - cluster_coords.mean(axis=0))
            <= 0.35 * cluster_coords.std(axis=0) + 1e-9
        ).all()


def test_approx_cardinality(run, data_dir):
    lines = read_records(data_dir, "csv_lines")
    result = run(profiles.approx_column_cardinality, data_dir)
    columns = run(profiles.infer_column_kinds, data_dir)
    assert sorted(row[:3] for row in result) == sorted(row[:3] for row in columns)
    for row in result:
        values = [
            plain.trim(fields[row.col_index])
            for fields in plain.parse_dataset_rows(lines, row.dataset_path)
        ]
        assert row.n_rows == len(values)
        assert row.approx_distinct == pytest.approx(len(set(values)), rel=0.05)


@pytest.mark.parametrize("tables", ["medium", "odd"])
def test_approx_quantiles(run, data_dirs, tables):
    panels = read_records(data_dirs[tables], "lab_panels")
    result = run(profiles.approx_numeric_quantiles, data_dirs[tables])
    assert len(result) == 5 * len(LAB_READING_COLUMNS)
    for row in result:
        values = sorted(
            panel[row.col_name]
            for panel in plain.filter_complete_rows(panels, [row.col_name])
        )
        ranks = [
            rank
            for rank, value in enumerate(values, start=1)
            if value == row.approx_value
        ]
        assert row.n_values == len(values)
        assert (
            min(abs(rank - row.pct * len(values) / 100) for rank in ranks)
            <= 0.002 * len(values) + 1
        )


def test_approx_itemsets_are_exact_for_small_table(run, data_dirs):
    surveys = read_records(data_dirs["odd"], "surveys")
    baskets = [
        {f"{column}_{plain.trim(survey[column])}" for column in ANSWER_COLUMNS}
        for survey in surveys
    ]
    result = dict(run(itemsets.approx_frequent_itemsets, data_dirs["odd"]))
    assert set(result) == {
        row.itemset for row in run(itemsets.mine_wide_table, data_dirs["odd"])
    }
    for itemset, support in result.items():
        assert math.isclose(
            support,
            sum(basket.issuperset(itemset.split(";")) for basket in baskets)
            / len(surveys),
        )


@pytest.mark.parametrize("query", TABLE_QUERIES)
def test_empty_input_returns_no_rows(run, data_dirs, query):
    assert run(query, data_dirs["empty"]) == []
