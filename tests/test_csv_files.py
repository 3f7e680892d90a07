"""Tests for reading CSV datasets and writing results."""

import csv
import gzip
import io
import itertools

import pytest

from tabsift.sources.csv_files import (
    read_csv,
    read_csv_result,
    write_csv,
    write_csv_per_group,
)
from tabsift.sources.paths import safe_join_path
from tabsift.sources.tables import create_local_dataframe
from tests.support import (
    create_line_archive,
    assert_same_rows,
    collect_sorted_rows,
    read_csv_output,
)

# Synthetic data with missing and extra fields, a blank line, a quoted field and a repeated header.
RAGGED_CSV = 'a,b,c\n1, x ,p\na,b,c\n2,,\n3\n4,y,q,extra\n\n5,"u,v",w\n,,\n'


def generate_all_strings(alphabet, max_length):
    return [
        "".join(chars)
        for length in range(max_length + 1)
        for chars in itertools.product(alphabet, repeat=length)
    ]


@pytest.mark.parametrize("suffix", ["csv", "csv.gz"])
def test_byte_order_mark_is_part_of_header_in_every_file(spark, tmp_path, suffix):
    header = "\ufeffage,bmi"
    files = [
        [header, "1,5", "2,6", header, "3,7"],
        [header, "age,bmi", "\ufeff4,8"],
        [header],
    ]
    for i, lines in enumerate(files):
        data = "".join(f"{line}\n" for line in lines).encode()
        (tmp_path / f"{i}.{suffix}").write_bytes(
            gzip.compress(data) if suffix.endswith("gz") else data
        )
    archive = create_line_archive(
        spark, {"set": [line for lines in files for line in lines]}
    )
    restored_path = archive.restore("set", str(tmp_path / "restored"))
    for table in (
        read_csv(spark, f"{tmp_path}/*.{suffix}"),
        read_csv(spark, restored_path),
        archive.tables(["set"])["set"],
    ):
        assert table.names == ("\ufeffage", "bmi")
        assert_same_rows(
            table.rows,
            [("1", "5"), ("2", "6"), ("3", "7"), ("age", "bmi"), ("\ufeff4", "8")],
        )


def test_plain_dialect_splits_at_every_comma_and_keeps_blank_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(RAGGED_CSV)
    table = read_csv(spark, str(tmp_path / "in.csv"))
    assert table.names == ("a", "b", "c")
    complete_rows = [
        ("1", " x ", "p"),
        ("2", "", ""),
        ("4", "y", "q"),
        ("5", '"u', 'v"'),
        ("", "", ""),
    ]
    assert_same_rows(table.rows, [*complete_rows, ("3", None, None), ("", None, None)])


def test_quoted_dialect_honours_quotes_and_skips_blank_lines(spark, tmp_path):
    (tmp_path / "in.csv").write_text(RAGGED_CSV)
    rows_with_nulls = [("2", None, None), ("3", None, None), (None, None, None)]
    df = read_csv(spark, str(tmp_path), "quoted").rows
    assert_same_rows(
        df, [("1", " x ", "p"), ("4", "y", "q"), ("5", "u,v", "w"), *rows_with_nulls]
    )


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_quoted_dialect_reads_csv_writer_output(spark, tmp_path, quoting):
    rows = [
        (text, str(i), text)
        for i, text in enumerate(generate_all_strings('a ,"\\#\x00', 3))
    ]
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerows([("wait.min", " b", "c,d"), *rows])
    (tmp_path / "in.csv").write_text(buffer.getvalue(), newline="")
    table = read_csv(spark, str(tmp_path), "quoted")
    assert table.named().columns == ["wait.min", " b", "c,d"]
    assert_same_rows(table.rows, [[cell or None for cell in row] for row in rows])


def test_header_is_read_from_first_non_empty_file(spark, tmp_path):
    (tmp_path / "0.csv").write_text("")
    (tmp_path / "1 [copy] 50%.csv.gz").write_bytes(
        gzip.compress("\ufeffx,y\r\n1,2\r\n".encode())
    )
    (tmp_path / "2.csv").write_text("x,y,z\n" + "3,4,5\n" * 500)
    table = read_csv(spark, str(tmp_path))
    assert table.names == ("\ufeffx", "y")
    assert collect_sorted_rows(table.rows.distinct()) == [
        ("1", "2"),
        ("3", "4"),
        ("x", "y"),
    ]


def test_unknown_dialect_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="dialect"):
        read_csv(spark, str(tmp_path), "tabs")


def test_round_trip_preserves_cell_values(spark, tmp_path):
    rows = [
        (text, str(i), text)
        for i, text in enumerate(generate_all_strings('é ,"\\\r\n#\x00', 3))
    ]
    schema = "a string, place string, b string"
    path = str(tmp_path / "out [1]")
    write_csv(create_local_dataframe(spark, rows, schema), path)
    assert read_csv_output(path) == (["a", "place", "b"], sorted(map(list, rows)))
    assert_same_rows(
        read_csv_result(spark, path, schema, multi_line=True).fillna(""), rows
    )


def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_writes_one_partition_per_group_and_removes_stale_partitions(spark, tmp_path):
    def write_and_read(rows, groups):
        keys_df = create_local_dataframe(
            spark, [(group,) for group in groups], "node string"
        )
        write_csv_per_group(
            create_local_dataframe(spark, rows, "node string, n int"),
            keys_df,
            str(tmp_path / "out"),
        )
        return {
            partition_dir.name: read_csv_output(partition_dir)
            for partition_dir in (tmp_path / "out").glob("node=*")
        }

    write_and_read([("old", 0)], ["old"])
    assert write_and_read([("a", 1), ("", 2), (None, 3)], ["a", "", None, "idle"]) == {
        "node=a": (["n"], [["1"]]),
        "node=__EMPTY__": (["n"], [["2"]]),
        "node=__HIVE_DEFAULT_PARTITION__": (["n"], [["3"]]),
        "node=idle": (["n"], []),
    }


def test_restored_files_match_archived_table(spark, tmp_path):
    archive = create_line_archive(
        spark, {"other.csv": ["z", "1"], "ragged.csv": RAGGED_CSV.splitlines()}
    )
    restored = read_csv(spark, archive.restore("ragged.csv", str(tmp_path / "files")))
    (archived,) = archive.tables(["ragged.csv", "unknown.csv"]).values()
    assert (restored.names, collect_sorted_rows(restored.rows)) == (
        archived.names,
        collect_sorted_rows(archived.rows),
    )


def test_archive_handles_many_datasets(spark):
    archive = create_line_archive(
        spark, {f"{i}.csv": [f"h{i}", "h0"] for i in range(1500)}
    )
    assert archive.data_lines().count() == 1499


@pytest.mark.parametrize(
    ("name", "path"),
    [
        ("reports/x y.dat", "/out/reports/x y.dat"),
        ("/etc//x", "/out/etc/x"),
        ("../../x", "/out/%2E./%2E./x"),
        ("./..x", "/out/%2E/..x"),
        ("file:/x%", "/out/file%3A/x%25"),
    ],
)
def test_safe_join_path_prevents_path_traversal(name, path):
    assert safe_join_path("/out/", name) == path


def test_safe_join_path_percent_encodes_non_ascii_only_when_requested():
    assert safe_join_path("/out", "fjäll 1.dat") == "/out/fjäll 1.dat"
    assert (
        safe_join_path("/out", "fjäll 1.dat", ascii_only=True)
        == "/out/fj%C3%A4ll 1.dat"
    )
