"""Tests for the file-based jobs, run through the Python API and the CLI."""

import hashlib
from collections import Counter
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from tabsift.cli import main
from tabsift.operators.mining.baskets import table_baskets
from tabsift.plans.audit_job import audit_files
from tabsift.plans.cluster_job import NoRowsError, TooManyLevelsError, cluster_csv
from tabsift.plans.mine_job import mine_csv, mine_every_dataset
from tabsift.plans.nodes import merge_node_itemsets
from tabsift.plans.refresh_job import MinedTable
from tabsift.sources.tables import create_local_dataframe
from tests.support import create_line_archive, collect_sorted_rows, read_csv_output

ITEMSET_HEADER = ["Itemset", "Frequency"]

PLANS_CSV = """age,plan,charge
20,basic,100
22, basic ,120
24,basic,110
age,plan,charge
56,gold,880
58,gold,900
60,gold,890
"""

# Synthetic counts for 1,340 insured people. Each line holds region and children, followed by the counts for
# gender (female, male) by diabetic (No, Yes) by smoker (No, Yes).
INSURED_CSV = """southeast,0,36,8,47,11,28,13,35,8
southeast,1,26,4,20,3,26,9,20,6
southeast,2,15,2,18,4,16,6,14,5
southeast,3,10,3,10,1,10,4,7,4
southeast,4,4,0,2,0,5,0,3,0
northwest,0,33,10,22,7,45,4,30,3
northwest,1,18,2,15,1,18,3,16,3
northwest,2,11,3,14,3,13,3,11,5
northwest,3,8,2,9,1,10,3,7,5
northwest,4,3,0,2,0,3,0,3,0
southwest,0,30,4,30,5,22,10,21,6
southwest,1,21,2,15,2,19,2,14,2
southwest,2,11,3,13,1,12,6,9,3
southwest,3,9,1,8,2,8,3,5,3
southwest,4,3,1,1,0,3,0,2,2
northeast,0,20,2,18,6,18,8,23,10
northeast,1,12,3,6,8,8,6,9,5
northeast,2,8,3,7,3,6,2,7,3
northeast,3,5,2,4,2,4,1,4,2
northeast,4,1,0,2,0,1,0,1,1
,0,0,0,0,0,1,0,2,0
"""

# SHA-256 of the 165 frequent itemsets in that dataset, as sorted "item;item,count" lines.
INSURED_DIGEST = "1be362f9eb338e02bd951f71f30a52e20b6f7d87ed1a86f01b25ac52c541af80"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def csv_file(tmp_path):
    def write_csv(text):
        (tmp_path / "in.csv").write_text(text)
        return str(tmp_path / "in.csv")

    return write_csv


def test_mining_writes_expected_itemsets(spark, csv_file, output, capsys):
    lines = ["region,children,gender,diabetic,smoker"]
    for region, children, *counts in (
        line.split(",") for line in INSURED_CSV.splitlines()
    ):
        for attributes, count in zip(
            product(["female", "male"], ["No", "Yes"], ["No", "Yes"]), counts
        ):
            lines += [",".join([region, children, *attributes])] * int(count)
    assert main(["mine", csv_file("\n".join(lines)), str(output)], spark) == 0
    assert capsys.readouterr().out.startswith("165 itemsets")
    header, rows = read_csv_output(output / "itemsets")
    assert header == ITEMSET_HEADER
    assert Counter(itemset.count(";") + 1 for itemset, _ in rows) == {
        1: 14,
        2: 63,
        3: 69,
        4: 19,
    }
    assert (
        hashlib.sha256("\n".join(sorted(map(",".join, rows))).encode()).hexdigest()
        == INSURED_DIGEST
    )


def test_mining_rerun_overwrites_only_its_own_output(spark, csv_file, output):
    mine_csv(spark, csv_file('a\n"x, ""y"""\n'), str(output), dialect="quoted")
    assert read_csv_output(output / "itemsets") == (ITEMSET_HEADER, [['a_x, "y"', "1"]])
    (output / "notes.txt").write_text("keep")
    mine_csv(spark, csv_file("a\n"), str(output))
    assert read_csv_output(output / "itemsets") == (ITEMSET_HEADER, [])
    assert (output / "notes.txt").read_text() == "keep"


def test_mining_decodes_invalid_utf8_as_replacement_characters(spark, tmp_path, output):
    # Simulate a Latin-1 export in a partition directory.
    (tmp_path / "in" / "year=2025").mkdir(parents=True)
    (tmp_path / "in" / "year=2025" / "a.csv").write_text(
        "tür,b\ncafé,x\n", encoding="latin-1"
    )
    mine_csv(spark, str(tmp_path / "in"), str(output))
    item = "t\N{REPLACEMENT CHARACTER}r_caf\N{REPLACEMENT CHARACTER}"
    assert read_csv_output(output / "itemsets")[1] == [
        ["b_x", "1"],
        [f"b_x;{item}", "1"],
        [item, "1"],
    ]


def test_mining_propagates_read_and_write_errors(spark, csv_file, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        mine_csv(spark, str(output / "absent.csv"), str(output))
    with pytest.raises(Py4JJavaError):
        mine_csv(spark, csv_file(PLANS_CSV), csv_file(PLANS_CSV))


def test_job_refuses_to_overwrite_its_input(spark, output):
    with pytest.raises(ValueError, match="would replace the input"):
        mine_csv(spark, f"file:{output}/itemsets/in.csv", str(output))


def test_clustering_writes_rows_centers_and_cost(spark, csv_file, output):
    assert main(["cluster", csv_file(PLANS_CSV), str(output), "--k", "2"], spark) == 0
    header, rows = read_csv_output(output / "clusters")
    assert header == ["age", "plan", "charge", "plot_x", "plot_y", "cluster"]
    assert rows[1] == ["22", " basic ", "120", "22.0", "120.0", "0"]
    assert [row[-1] for row in rows] == list("000111")
    _, centers = read_csv_output(output / "centers")
    assert [feature for _, _, feature, _ in centers] == [
        "age",
        "plan=basic",
        "plan=gold",
        "charge",
    ] * 2
    assert [float(row[-1]) for row in centers] == pytest.approx(
        [0.05, 1, 0, 0.0125, 0.95, 0, 1, 0.9875]
    )
    _, (summary,) = read_csv_output(output / "summary")
    assert list(map(float, summary)) == pytest.approx([6, 4, 0.010625])


def test_clustering_rerun_overwrites_output_and_preserves_duplicate_and_blank_headers(
    spark, csv_file, output
):
    cluster_csv(spark, csv_file(PLANS_CSV), str(output))
    cluster_csv(spark, csv_file("x,x,,cluster\n1,a\n2,b,,,cut\n"), str(output))
    assert read_csv_output(output / "clusters") == (
        ["x", "x", "", "cluster", "dim1", "dim2", "cluster"],
        [["1", "a", "", "", "0.0", "1.0", "0"], ["2", "b", "", "", "1.0", "0.0", "1"]],
    )


@pytest.mark.parametrize(
    ("text", "error", "message"),
    [
        ("a,b\na,b\n", NoRowsError, "no data rows"),
        ("", NoRowsError, "no data rows"),
        ("id\na\nb\nc", TooManyLevelsError, "'id'"),
    ],
)
def test_invalid_datasets_fail_before_writing_output(
    spark, csv_file, output, text, error, message
):
    with pytest.raises(error, match=message):
        cluster_csv(spark, csv_file(text), str(output), max_levels=2)
    assert not output.exists()


def test_cli_reports_errors_on_one_line(spark, csv_file, output, capsys):
    assert main(["cluster", csv_file("a,b\n"), str(output)], spark) == 1
    assert (
        capsys.readouterr().err
        == "tabsift: The dataset with header 'a,b' has no data rows\n"
    )


def test_mining_writes_a_partition_for_every_dataset(spark, output):
    mine_every_dataset(
        create_line_archive(spark, {"full.csv": ["a", "1"], "bare.csv": ["a"]}),
        str(output),
    )
    assert read_csv_output(output / "itemsets" / "dataset_path=full.csv") == (
        ITEMSET_HEADER,
        [["a_1", "1"]],
    )
    assert read_csv_output(output / "itemsets" / "dataset_path=bare.csv") == (
        ITEMSET_HEADER,
        [],
    )


def test_node_merge_writes_per_node_and_merged_itemsets(spark, output):
    df = create_local_dataframe(
        spark,
        [("a", "x"), ("b", "x"), ("b", "y"), ("b", "y"), ("b", "y")],
        "node string, c string",
    )
    merge_node_itemsets(
        table_baskets(df, ["c"], ["node"]), "node", str(output), min_support=0.5
    )
    assert read_csv_output(output / "node_itemsets" / "node=b") == (
        ITEMSET_HEADER,
        [["c_y", "3"]],
    )
    _, merged_rows = read_csv_output(output / "merged_itemsets")
    assert merged_rows == [
        ["c_x", "1", "1", "2", "false"],
        ["c_y", "1", "3", "3", "true"],
    ]


def test_audit_quarantines_blank_and_ragged_lines(spark, output):
    report_df = audit_files(
        create_line_archive(spark, {"d": ["a,b", "1,2", " ", "1", '1,"2,3"', "a,b"]}),
        str(output),
    )
    assert collect_sorted_rows(report_df) == [("d", "only.csv", 2, 1, 1, 1, 1, 1, True)]
    quarantine_df = spark.read.parquet(str(output / "quarantine"))
    assert collect_sorted_rows(quarantine_df.select("line_id", "reason")) == [
        (2, "blank"),
        (3, "short"),
        (4, "long"),
    ]


def test_refresh_upserts_idempotently(spark, output):
    base_df = create_local_dataframe(
        spark, [(1, "x"), (2, "x"), (3, "y")], "id int, c string"
    )
    updates_df = create_local_dataframe(
        spark, [(1, 5, "y"), (1, 4, "late"), (4, 1, None)], "id int, at int, c string"
    )

    def open_table():
        return MinedTable(base_df, str(output), "id", "at int", ["c"], min_support=0.5)

    assert collect_sorted_rows(open_table().refresh(updates_df)) == [
        (["c_x"], 2, 1, "dropped"),
        (["c_y"], 1, 2, "added"),
    ]
    assert collect_sorted_rows(open_table().refresh(updates_df)) == [
        (["c_y"], 2, 2, "kept")
    ]
    assert collect_sorted_rows(open_table().rows.read()) == [
        (1, "y", 5),
        (2, "x", None),
        (3, "y", None),
        (4, None, 1),
    ]
    assert collect_sorted_rows(open_table().itemsets.read()) == [(["c_y"], 2, 4)]
