"""Tests for the quality filter, with repetition metrics checked against a reference implementation."""

from random import Random

from tabsift.llm.quality import drop_low_quality, evaluate_quality
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import reference_quality_metrics
from tests.support import get_physical_plan, collect_sorted_rows


def test_metrics_match_reference(spark):
    rng = Random(1)
    fragments = ["a ", "a ", "é# ", "<b> ", "𝔘\t", "\n", "\n", " ", "\r", "c "]
    rows = [
        (
            doc_id,
            "".join(rng.choices(fragments, k=rng.randrange(80))) * rng.randint(1, 2),
        )
        for doc_id in range(200)
    ]
    results = evaluate_quality(
        create_documents_df(spark, rows + edge_case_rows())
    ).collect()
    assert len(results) == len(rows + edge_case_rows())
    for row in results:
        expected = reference_quality_metrics(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
        assert not (row.base_failed and row.kept)


def test_each_rule_rejects_independently(spark):
    passage = generate_text(20, "passage")
    banner = "=" * 300
    texts = {
        "clean": generate_text(50, 1),
        "short": generate_text(49, 2),
        "a small refrain": f"{passage} {generate_text(200, 3)} {passage}",
        "long n-grams": f"{passage} {generate_text(60, 4)} {passage}",
        "one-word lines": f"{banner}\n{generate_text(60, 5)}\n{banner}",
    }
    quality_df = evaluate_quality(create_documents_df(spark, enumerate(texts.values())))
    assert collect_sorted_rows(quality_df.select("doc_id", "base_failed", "kept")) == [
        (0, False, True),
        (1, True, False),
        (2, False, True),
        (3, False, False),
        (4, False, False),
    ]


def test_ratio_equal_to_threshold_passes(spark):
    docs_df = create_documents_df(spark, [(1, "a b c d e f g h i a b c")])
    assert drop_low_quality(docs_df, min_words=1, ngram_limits={3: 0.5}).count() == 1
    assert drop_low_quality(docs_df, min_words=1, ngram_limits={3: 0.49}).count() == 0


def test_empty_input_and_conflicting_columns(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [(1, generate_text(60, 1))])
    )
    assert_other_columns_preserved(evaluate_quality(docs_df), ["kept", "n_words"])
    assert_other_columns_preserved(drop_low_quality(docs_df), [])


def test_filter_evaluates_udf_once(spark):
    assert (
        get_physical_plan(
            drop_low_quality(create_documents_df(spark, [(1, "a")]))
        ).count("ArrowEvalPython")
        == 1
    )
