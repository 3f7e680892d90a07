"""Tests for benchmark decontamination, checked against a brute-force all-pairs containment search."""

import re
from random import Random

import pytest

from tabsift.llm.decontamination import drop_contaminated, find_contamination
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import reference_contamination
from tests.support import assert_same_rows, capture_plans


def create_benchmark_df(spark, rows):
    return create_local_dataframe(spark, rows, "item_id bigint, text string")


@pytest.mark.parametrize("item_lengths", [(5, 14, 40), (14, 29, 60), (150, 400)])
def test_contamination_matches_all_pairs_reference(spark, item_lengths):
    rng = Random(3)
    benchmark_rows = [
        (item_id, generate_text(rng.choice(item_lengths), f"item {item_id}"))
        for item_id in range(12)
    ]
    doc_rows = []
    for doc_id in range(80):
        words = rng.choice(benchmark_rows)[1].split()
        passage = " ".join(words[: round(len(words) * rng.choice([0.6, 0.8, 0.86, 1]))])
        filler = generate_text(rng.choice([0, 20, 300, 9000]), doc_id)
        doc_rows.append(
            (
                doc_id,
                f"{filler} {passage.upper().replace(' ', ', ') if doc_id % 4 else passage}",
            )
        )
    doc_rows += [*edge_case_rows(), doc_rows[0], (None, benchmark_rows[0][1])]
    benchmark_rows += [
        (20, None),
        (21, ""),
        (22, "x"),
        (None, benchmark_rows[1][1]),
        benchmark_rows[2],
        (3, generate_text(60, "one")),
    ]
    expected = reference_contamination(doc_rows, benchmark_rows)
    assert len(expected) > 25
    assert_same_rows(
        find_contamination(
            create_documents_df(spark, doc_rows),
            create_benchmark_df(spark, benchmark_rows),
        ),
        expected,
    )


def test_threshold_is_inclusive_and_only_contaminated_rows_are_dropped(
    spark, either_size
):
    words = generate_text(14, "item").split()
    at_threshold = " ".join(words[:12])
    below_threshold = " ".join(words[:11])
    docs_df = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, at_threshold),
                (1, below_threshold),
                (1, below_threshold),
                (None, at_threshold),
                (2, None),
            ],
        )
    )
    clean_df = drop_contaminated(
        docs_df,
        with_conflicting_columns(create_benchmark_df(spark, [(1, " ".join(words))])),
    )
    assert_same_rows(
        clean_df.select("doc_id", "text"),
        [(1, below_threshold), (1, below_threshold), (2, None)],
    )
    assert_other_columns_preserved(clean_df, [])


def test_items_shorter_than_a_shingle_require_full_match(spark, either_size):
    benchmark_df = create_benchmark_df(
        spark,
        [
            (1, "Zebra"),
            (2, "two plus two equals"),
            (3, "今天天气很好，我们去公园"),
            (4, "?!"),
        ],
    )
    contaminated_rows = [
        (1, "zebra"),
        (2, f"{generate_text(500, 2)} Two, plus TWO equals a zebra."),
        (None, "他说今天天气很好，我们去公园吧"),
    ]
    clean_rows = [
        (4, "zebras: two plus two never equals"),
        (5, "今天天气很好，我们回家"),
        (6, "?!"),
        (7, None),
    ]
    docs_df = create_documents_df(
        spark, [*contaminated_rows, contaminated_rows[0], *clean_rows]
    )
    with capture_plans() as plans:
        assert_same_rows(
            find_contamination(docs_df, benchmark_df),
            [(*pair, 1, 1, 1.0) for pair in [(1, 1), (2, 1), (2, 2), (None, 3)]],
        )
    assert not re.search("Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans))
    assert_same_rows(drop_contaminated(docs_df, benchmark_df), clean_rows)


def test_empty_tables(spark):
    text = generate_text(20, 1)
    assert (
        find_contamination(
            create_documents_df(spark, []), create_benchmark_df(spark, [(1, text)])
        ).collect()
        == []
    )
    assert (
        drop_contaminated(
            create_documents_df(spark, [(1, text)]), create_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_plans_have_no_python_udfs_or_cross_joins(spark):
    with capture_plans() as plans:
        find_contamination(
            create_documents_df(spark, [(1, generate_text(20, 1))]),
            create_benchmark_df(spark, [(1, generate_text(9, 1))]),
        ).collect()
    assert len(plans) > 3 and not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", "".join(plans)
    )
