"""Tests that streaming jobs produce the same output regardless of batching and recover from a crash at any point."""

import re
from datetime import date
from itertools import product
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tabsift.queries.inputs import (
    MEMBER_COLUMNS,
    UPDATE_ORDER_SCHEMA,
    load_line_archive,
    load_members_and_personas,
)
from tabsift.queries.streams import CLAIM_RECORDS
from tabsift.sources.tables import create_local_dataframe, read_table, stream_table
from tabsift.streaming.clusters import ClusterAssignmentStream, MonthlyKMeans
from tabsift.streaming.ingest import CsvIngest
from tabsift.streaming.itemsets import DailyPatternSupport, MonthlyItemsets, RecordSpec
from tabsift.streaming.profile import ColumnProfileStream
from tests.support import assert_same_rows, collect_sorted_rows

SOURCES = {
    "ingest": "csv_lines",
    "profile": "member_updates",
    "current clusters": "member_updates",
    "monthly k-means": "member_updates",
    "monthly itemsets": "claims",
    "pattern support": "claims",
}

MAY, JUNE = date(2025, 5, 1), date(2025, 6, 1)
EDGE_CASE_RECORDS = RecordSpec("id", "day", ["weight", "c"])


@pytest.fixture(scope="module")
def new_job(spark, data_dirs):
    data_dir = data_dirs["odd"]
    archive, (_, personas) = load_line_archive(
        spark, data_dir
    ), load_members_and_personas(spark, data_dir)
    patterns_df = read_table(spark, data_dir, "watch_patterns")
    update_schema = f"member_id bigint, {UPDATE_ORDER_SCHEMA}"
    factories = {
        "ingest": lambda job_dir: CsvIngest(archive, job_dir),
        "profile": lambda job_dir: ColumnProfileStream(
            spark, job_dir, "update_id", MEMBER_COLUMNS
        ),
        "current clusters": lambda job_dir: ClusterAssignmentStream(
            personas, job_dir, update_schema
        ),
        "monthly k-means": lambda job_dir: MonthlyKMeans(
            personas, job_dir, "update_id", "received_at"
        ),
        "monthly itemsets": lambda job_dir: MonthlyItemsets(
            spark, job_dir, CLAIM_RECORDS
        ),
        "pattern support": lambda job_dir: DailyPatternSupport(
            patterns_df, job_dir, CLAIM_RECORDS
        ),
    }
    return lambda name, job_dir: factories[name](str(job_dir))


def append_feed_file(data_dir, table):
    """Append a Parquet file to the streaming source table ``feed`` in ``data_dir``."""
    feed_dir = Path(data_dir) / "feed.parquet"
    feed_dir.mkdir(exist_ok=True)
    pq.write_table(table, feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet")


def make_edge_case_records():
    """Build two days of records, including a duplicate, a null date, blank values and synthetic invalid UTF-8."""
    rows = [
        (1, MAY, b" x ", 70),
        (1, MAY, b" x ", 70),
        (2, MAY, b"x", None),
        (3, MAY, b"X", 70),
        (4, MAY, b"\t", None),
        (None, MAY, None, 70),
        (5, None, b"x", 70),
        (6, JUNE, b"\xff", None),
        (7, JUNE, "\ufffd".encode(), None),
        (8, JUNE, b"x\x1f70", None),
    ]
    ids, days, values, weights = map(list, zip(*rows))
    return pa.table(
        {
            "id": ids,
            "day": days,
            "c": pa.array(values).view(pa.string()),
            "weight": weights,
        }
    )


def get_dedup_shuffle_columns(job, data_dir):
    """Run ``job`` on the ``feed`` table and return the columns it shuffles for stateful deduplication."""
    query = job.start(stream_table(job._spark, str(data_dir), "feed"))
    query.awaitTermination()
    (columns,) = re.findall(
        r"MapInArrow drop_copies\((.*?)\)", query._jsq.explainInternal(False)
    )
    return re.findall(r"(\w+)#", columns)


def simulate_crash_before_commit(job_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash after the batch was written but before Spark committed it."""
    for path in (job_dir / "progress" / "commits").glob(f"*{batch_id}*"):
        path.unlink()


@pytest.mark.parametrize("name", SOURCES)
def test_out_of_order_batches_with_crash_recovery_match_single_batch(
    spark, data_dirs, new_job, tmp_path, name
):
    single_batch_df = new_job(name, tmp_path / "at once").catch_up(
        stream_table(spark, data_dirs["odd"], SOURCES[name])
    )
    unordered_table = pq.read_table(f"{data_dirs['odd']}/{SOURCES[name]}.parquet")
    batch_size = len(unordered_table) // 3 + 1
    for batch_id in range(3):
        append_feed_file(
            tmp_path, unordered_table.slice(batch_id * batch_size, batch_size)
        )
        if batch_id == 2:
            simulate_crash_before_commit(tmp_path / "job", 1)
        resumed_df = new_job(name, tmp_path / "job").catch_up(
            stream_table(spark, str(tmp_path), "feed")
        )
    assert_same_rows(resumed_df, single_batch_df.collect())


def test_ingest_fails_on_unknown_dataset_instead_of_dropping_lines(
    spark, new_job, tmp_path
):
    append_feed_file(
        tmp_path,
        pa.table(
            {
                "line_id": [1],
                "dataset_path": ["new.csv"],
                "file_name": ["a"],
                "line_text": ["x"],
            }
        ),
    )
    with pytest.raises(StreamingQueryException, match="No header is known for new.csv"):
        new_job("ingest", tmp_path / "job").catch_up(
            stream_table(spark, str(tmp_path), "feed")
        )


def test_in_order_rows_do_not_recompute_centers_of_past_months(
    spark, data_dirs, new_job, tmp_path
):
    updates = pq.read_table(f"{data_dirs['odd']}/member_updates.parquet")
    in_last_batch = (pc.month(pc.field("received_at")) == 6) & (
        pc.field("smoker") == "1"
    )
    job = new_job("monthly k-means", tmp_path / "job")
    for batch in (updates.filter(~in_last_batch), updates.filter(in_last_batch)):
        append_feed_file(tmp_path, batch)
        result_df = job.catch_up(stream_table(spark, str(tmp_path), "feed"))
    version_counts = [
        len(list((tmp_path / "job" / "centers" / f"month={month}").iterdir()))
        for month in job.months()
    ]
    assert version_counts == [1, 1, 1, 2]
    single_batch_job = new_job("monthly k-means", tmp_path / "at once")
    assert_same_rows(
        result_df,
        single_batch_job.catch_up(stream_table(spark, str(tmp_path), "feed")).collect(),
    )
    assert (
        0
        < sum(row.n_rows for row in job.result("2025-01").collect())
        < sum(row.n_rows for row in result_df.collect())
    )


def test_itemsets_below_min_support_are_removed_even_after_crash(spark, tmp_path):
    class CrashingMonthlyItemsets(MonthlyItemsets):
        def _store(self, batch_df, version):
            super()._store(batch_df, version)
            raise RuntimeError("stopped")

    def run_job(job_cls):
        job = job_cls(
            spark,
            str(tmp_path / "job"),
            RecordSpec("id", "day", ["c"]),
            min_support=0.5,
        )
        return collect_sorted_rows(
            job.catch_up(stream_table(spark, str(tmp_path), "feed"))
        )

    may, june = date(2025, 5, 1), date(2025, 6, 1)
    append_feed_file(
        tmp_path, pa.table({"id": [1, 2], "day": [may, june], "c": ["x", "x"]})
    )
    assert run_job(MonthlyItemsets) == [
        ("2025-05", ["c_x"], 1, 1),
        ("2025-06", ["c_x"], 1, 1),
    ]
    append_feed_file(
        tmp_path, pa.table({"id": [1, 3, 4], "day": [may] * 3, "c": ["x", "", None]})
    )
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_job(CrashingMonthlyItemsets)
    assert run_job(MonthlyItemsets) == [("2025-06", ["c_x"], 1, 1)]
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_pattern_support_shuffles_item_ids_instead_of_raw_values(spark, tmp_path):
    append_feed_file(tmp_path, make_edge_case_records())
    patterns_df = create_local_dataframe(
        spark, [(1, ["weight_70", "c_x"])], "pattern_id bigint, wanted array<string>"
    )
    job = DailyPatternSupport(patterns_df, str(tmp_path / "job"), EDGE_CASE_RECORDS)
    assert get_dedup_shuffle_columns(job, tmp_path) == ["id", "period", "items"]
    prepared_df = job._prepare(read_table(spark, str(tmp_path), "feed")).where("id < 5")
    assert collect_sorted_rows(prepared_df.select("id", "items")) == [
        (1, [0, 1]),
        (2, [0]),
        (3, [1]),
        (4, []),
    ]


@pytest.mark.parametrize(
    "max_vocabulary", [100, 2], ids=["numbered", "too many to number"]
)
def test_pattern_support_handles_edge_case_patterns_and_records(
    spark, tmp_path, monkeypatch, max_vocabulary
):
    monkeypatch.setattr(
        "tabsift.operators.mining.baskets.MAX_VOCABULARY", max_vocabulary
    )
    append_feed_file(tmp_path, make_edge_case_records())
    patterns = [
        None,
        ["c_x"],
        ["weight_70", None, "c_x", "weight_70"],
        ["c_\ufffd"],
        ["c_x", "other"],
        [""],
    ]
    patterns_df = create_local_dataframe(
        spark, enumerate(patterns), "pattern_id bigint, wanted array<string>"
    )
    job = DailyPatternSupport(
        patterns_df, str(tmp_path / "job"), EDGE_CASE_RECORDS, min_support=0.4
    )
    assert collect_sorted_rows(
        job.catch_up(stream_table(spark, str(tmp_path), "feed"))
    ) == [
        (0, MAY, 5, 5, True),
        (0, JUNE, 3, 3, True),
        (1, MAY, 2, 5, True),
        (2, MAY, 1, 5, False),
        (3, JUNE, 1, 3, False),
    ]


def test_monthly_itemsets_shuffle_each_record_as_one_serialized_line(spark, tmp_path):
    append_feed_file(tmp_path, make_edge_case_records())
    job = MonthlyItemsets(spark, str(tmp_path / "job"), EDGE_CASE_RECORDS)
    assert get_dedup_shuffle_columns(job, tmp_path) == ["id", "period", "_line"]


@pytest.mark.parametrize("columns", [["a"], ["a", "a_b", "c"]])
def test_baskets_from_serialized_lines_match_baskets_from_columns(spark, columns):
    values = [None, "", " ", ",", "b_x", " x,\ny ", "x", "%", "%2C", "%252C", "\u00a0"]
    df = create_local_dataframe(
        spark,
        [
            (row_id, "2025-05", *row)
            for row_id, row in enumerate(product(values, repeat=3))
        ],
        "id int, period string, a string, a_b string, c string",
    )
    spec = RecordSpec("id", "day", columns)
    line_baskets = spec.line_baskets(spec.as_lines(df))
    assert collect_sorted_rows(
        line_baskets.merged(["period"]).rows
    ) == collect_sorted_rows(spec.baskets(df).merged(["period"]).rows)


def test_monthly_itemsets_preserve_items_of_edge_case_records(spark, tmp_path):
    append_feed_file(tmp_path, make_edge_case_records())
    job = MonthlyItemsets(spark, str(tmp_path / "job"), EDGE_CASE_RECORDS)
    itemsets_df = job.catch_up(stream_table(spark, str(tmp_path), "feed"))
    assert collect_sorted_rows(
        itemsets_df.withColumn("items", itemsets_df["items"].cast("array<binary>"))
    ) == [
        ("2025-05", [b"c_X"], 1, 5),
        ("2025-05", [b"c_X", b"weight_70"], 1, 5),
        ("2025-05", [b"c_x"], 2, 5),
        ("2025-05", [b"c_x", b"weight_70"], 1, 5),
        ("2025-05", [b"weight_70"], 3, 5),
        ("2025-06", [b"c_x\x1f70"], 1, 3),
        ("2025-06", ["c_\ufffd".encode()], 1, 3),
        ("2025-06", [b"c_\xff"], 1, 3),
    ]
