"""Tests for the responses and output files produced by mining and clustering requests."""

import json

import pytest
from pyspark.sql.functions import col, raise_error, when

from tabsift.cli import main
from tabsift.plans.requests import serve_clustering_requests, serve_mining_requests
from tabsift.sources.line_archive import LineArchive
from tabsift.sources.tables import create_local_dataframe
from tests.support import create_line_archive, collect_sorted_rows, read_csv_output

HEADER = ["Itemset", "Frequency"]


@pytest.fixture
def archive(spark):
    return create_line_archive(
        spark,
        {
            "one": ["a", "1"],
            "two": ["b,c", "1,5", "2,6"],
            "bare": ["h"],
            "ids": ["id", *"xyz"],
        },
    )


def create_requests_df(spark, *request_specs):
    """Create a requests DataFrame from (service, dataset_path, dataset_name, output_path) tuples."""
    rows = [
        (request_id, "north", "km", *spec)
        for request_id, spec in enumerate(request_specs)
    ]
    columns_ddl = "node_name string, algorithm string, service string, dataset_path string, dataset_name string"
    return create_local_dataframe(
        spark, reversed(rows), f"request_id bigint, {columns_ddl}, output_path string"
    )


def test_shared_output_path_holds_latest_successful_clustering_result(
    spark, archive, tmp_path
):
    request_specs = [
        ("cluster", dataset, "trial", "")
        for dataset in ("one", "two", "bare", "ids", "unknown")
    ]
    responses_df = serve_clustering_requests(
        create_requests_df(spark, *request_specs), archive, str(tmp_path), max_levels=2
    )
    assert [row[1] for row in collect_sorted_rows(responses_df)] == [
        "ok",
        "ok",
        "empty",
        "too_wide",
        "missing",
    ]
    assert [path.name for path in tmp_path.iterdir()] == ["km_trial.csv"]
    assert read_csv_output(tmp_path / "km_trial.csv")[1] == [
        ["1", "5", "1.0", "5.0", "0"],
        ["2", "6", "2.0", "6.0", "1"],
    ]


@pytest.mark.parametrize("serve", [serve_clustering_requests, serve_mining_requests])
def test_unknown_datasets_and_empty_request_table_write_no_output(
    spark, archive, tmp_path, serve
):
    requests_df = create_requests_df(
        spark, ("cluster", "unknown", "x", ""), ("mine", "unknown", "x", "")
    )
    assert [
        row.status for row in serve(requests_df, archive, str(tmp_path)).collect()
    ] == ["missing"]
    assert serve(create_requests_df(spark), archive, str(tmp_path)).collect() == []
    assert not list(tmp_path.iterdir())


def test_mining_prevents_path_traversal_and_overwrites_partial_output(
    spark, archive, tmp_path
):
    result_dir = tmp_path / "out" / "reports" / "north_x_FP_Growth.dat"
    (result_dir / "_temporary").mkdir(parents=True)
    # Simulate partial output from an interrupted run.
    (result_dir / "part-0.csv").write_text("Itemset,Freq")
    requests_df = create_requests_df(
        spark,
        ("mine", "two", "x.1.csv", "reports"),
        ("mine", "one", "x.2.csv", "reports"),
        ("mine", "unknown", "x", "reports"),
        ("mine", "bare", "y", ".."),
    )
    assert collect_sorted_rows(
        serve_mining_requests(requests_df, archive, str(tmp_path / "out")).drop(
            "reason"
        )
    ) == [
        (0, "ok", "reports/north_x_FP_Growth.dat", 2, 6, False),
        (1, "ok", "reports/north_x_FP_Growth.dat", 1, 1, True),
        (2, "missing", None, None, None, None),
        (3, "ok", "../north_y_FP_Growth.dat", 0, 0, True),
    ]
    assert read_csv_output(result_dir) == (HEADER, [["a_1", "1"]])
    assert read_csv_output(tmp_path / "out" / "%2E." / "north_y_FP_Growth.dat") == (
        HEADER,
        [],
    )
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_unreadable_dataset_does_not_block_other_requests(spark, archive, tmp_path):
    archive.lines.write.parquet(str(tmp_path / "lines"))
    line_text_col = when(
        col("dataset_path") == "two", raise_error("unreadable")
    ).otherwise(col("line_text"))
    faulty_archive = LineArchive(
        spark.read.parquet(str(tmp_path / "lines")).withColumn(
            "line_text", line_text_col
        )
    )
    request_specs = [
        (service, dataset, dataset, "")
        for service in ("mine", "cluster")
        for dataset in ("two", "one")
    ]
    for serve in (serve_mining_requests, serve_clustering_requests):
        responses_df = serve(
            create_requests_df(spark, *request_specs),
            faulty_archive,
            str(tmp_path / "out"),
        )
        assert [row[1] for row in collect_sorted_rows(responses_df)] == ["failed", "ok"]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "km_one.csv",
        "north_one_FP_Growth.dat",
    ]


def test_write_error_fails_only_the_affected_request(spark, archive, tmp_path, capsys):
    (tmp_path / "blocked").write_text("a file where a folder is needed")
    requests_df = create_requests_df(
        spark, ("mine", "one", "x", "blocked"), ("mine", "one", "x", "free")
    )
    requests_df.write.parquet(str(tmp_path / "requests"))
    archive.lines.write.parquet(str(tmp_path / "lines"))
    assert (
        main(
            [
                "serve",
                str(tmp_path / "requests"),
                str(tmp_path / "lines"),
                str(tmp_path),
            ],
            spark,
        )
        == 1
    )
    assert [
        json.loads(line)["status"] for line in capsys.readouterr().out.splitlines()
    ] == ["failed", "ok"]
    assert read_csv_output(tmp_path / "free" / "north_x_FP_Growth.dat") == (
        HEADER,
        [["a_1", "1"]],
    )


def test_csv_path_requests_report_failure_reasons(spark, tmp_path, capsys):
    (tmp_path / "good.csv").write_text("b,c\n1,5\n2,6\n")
    (tmp_path / "bare.csv").write_text("b,c\n")
    # Simulate a corrupt file: plain text with a .gz extension.
    (tmp_path / "broken.csv.gz").write_text("not compressed")
    paths = [
        *(
            str(tmp_path / name)
            for name in ("good.csv", "absent.csv", "broken.csv.gz", "bare.csv")
        ),
        "",
    ]
    request_specs = [
        (service, path, f"set{i}", "")
        for service in ("cluster", "mine")
        for i, path in enumerate(paths)
    ]
    create_requests_df(spark, *request_specs).write.parquet(str(tmp_path / "requests"))
    assert (
        main(
            [
                "serve",
                str(tmp_path / "requests"),
                str(tmp_path / "out"),
                "--tolerance",
                "0.01",
            ],
            spark,
        )
        == 1
    )
    responses = [json.loads(line) for line in capsys.readouterr().out.splitlines()]
    statuses = " ".join(response["status"] for response in responses)
    assert statuses == "ok missing failed empty missing ok missing failed ok missing"
    assert all(
        (response["reason"] is None) == (response["status"] == "ok")
        for response in responses
    )
    assert (
        "absent.csv" in responses[1]["reason"]
        and "broken.csv.gz" in responses[2]["reason"]
    )
    assert len(read_csv_output(tmp_path / "out" / "km_set0.csv")[1]) == 2
    assert (
        len(read_csv_output(tmp_path / "out" / "north_set0_FP_Growth.dat")[1])
        == responses[5]["n_itemsets"]
        == 6
    )
