"""Test helpers for building inputs and comparing results."""

import csv
import threading
from collections import namedtuple
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tabsift.sources.line_archive import LineArchive
from tabsift.sources.tables import create_local_dataframe

LINES_SCHEMA = "line_id bigint, dataset_path string, file_name string, line_text string"

Shuffle = namedtuple("Shuffle", "n_rows task_bytes")

_recording = threading.local()


def collect_sorted_rows(df):
    """Collect a DataFrame's rows as a sorted list of tuples."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(df, expected):
    """Assert that ``df`` has the expected rows in any order, within floating-point tolerance."""
    approx_rows = [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in sorted(map(tuple, expected), key=_sort_key)
    ]
    assert collect_sorted_rows(df) == approx_rows


def read_records(data_dir, table_name):
    """Read a Parquet table as a list of dictionaries, without Spark."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def create_line_archive(spark, datasets):
    """Create a line archive from a mapping of dataset names to their lines."""
    rows = [
        (name, "only.csv", line) for name, lines in datasets.items() for line in lines
    ]
    return LineArchive(
        create_local_dataframe(
            spark, [(line_id, *row) for line_id, row in enumerate(rows)], LINES_SCHEMA
        )
    )


def read_csv_output(output_dir):
    """Read the header and sorted rows of a CSV output directory, without Spark. All files must share the header."""
    rows_per_file = []
    for path in Path(output_dir).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            rows_per_file.append(list(csv.reader(file)))
    (header,) = {tuple(rows[0]) for rows in rows_per_file}
    return list(header), sorted(row for rows in rows_per_file for row in rows[1:])


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_shuffle_stats(df):
    """Execute ``df`` and return the row count and bytes per task of each shuffle, last shuffle first."""

    def walk_plan(node):
        if node.nodeName() == "ShuffleQueryStage":
            n_rows = node.shuffle().metrics().apply("shuffleRecordsWritten").value()
            yield Shuffle(n_rows, list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            yield from walk_plan(node.plan())
        for i in range(node.children().size()):
            yield from walk_plan(node.children().apply(i))

    df.collect()
    return list(walk_plan(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def capture_plans():
    """Yield a list that captures the physical plan of every DataFrame this thread checkpoints, collects or writes."""
    _recording.plans = plans = []
    try:
        yield plans
    finally:
        del _recording.plans


@contextmanager
def assert_scalable_plans():
    """Assert that no plan in the block uses a Cartesian product, nested loop join or row-at-a-time Python UDF.

    Plans upstream of a checkpoint are checked too.
    """
    with capture_plans() as plans:
        yield
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not [plan for plan in plans if node in plan], node


def install_plan_capture(monkeypatch):
    """Patch DataFrame actions to report their physical plans to `capture_plans`."""

    def with_plan_capture(action):
        def wrapper(df, *args, **kwargs):
            if hasattr(_recording, "plans") and not df.isStreaming:
                _recording.plans.append(get_physical_plan(df))
            return action(df, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            DataFrame, name, with_plan_capture(getattr(DataFrame, name))
        )
    monkeypatch.setattr(
        DataFrame, "write", property(with_plan_capture(DataFrame.write.fget))
    )


@contextmanager
def override_conf(spark, name, value):
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def _sort_key(row):
    return [
        (value is None, round(value, 7) if isinstance(value, float) else value)
        for value in row
    ]
