"""Tests for the toxicity model against reference counts and held-out labels. The toxic terms are synthetic."""

import math
from collections import Counter
from random import Random

import numpy as np
import pytest

from tabsift.llm.toxicity import (
    ToxicityModel,
    fit_toxicity,
    hashed_ngrams,
    score_toxicity,
)
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def is_toxic(doc_id):
    return int(doc_id % 6 == 0)


def generate_comment(doc_id):
    rng = Random(doc_id)
    words = generate_text(rng.randint(10, 300), doc_id).split()
    for _ in range(is_toxic(doc_id) * (2 + len(words) // 50)):
        words.insert(
            rng.randrange(len(words)),
            rng.choice(["grubnog", "SNORFLE!", "plonkwit,", "dweezil"]),
        )
    return " ".join(words)


@pytest.fixture(scope="module")
def docs(spark):
    return create_documents_df(
        spark,
        [(doc_id, generate_comment(doc_id)) for doc_id in range(600)]
        + edge_case_rows(),
    )


@pytest.fixture(scope="module")
def model(spark, docs):
    edge_case_labels = [(None, 1), (500, None), (501, 7), (6, 0), (6, 1), (777, 1)]
    labels_df = create_labels_df(
        spark, [(doc_id, is_toxic(doc_id)) for doc_id in range(400)] + edge_case_labels
    )
    return fit_toxicity(
        with_conflicting_columns(docs),
        with_conflicting_columns(labels_df),
        n_features=300,
    )


def test_log_count_ratios_match_reference(model):
    counts = Counter(
        (is_toxic(doc_id), feature)
        for doc_id in range(400)
        for feature in hashed_ngrams(generate_comment(doc_id), (4, 6, 8))
    )
    # There are 67 toxic and 333 clean documents. Laplace smoothing adds 1 to each count and 2 to each class total.
    expected = [
        math.log((counts[1, feature] + 1) / 69 / ((counts[0, feature] + 1) / 335))
        for feature in model.features
    ]
    assert len(expected) == 300 and model.ratios == pytest.approx(expected)


def test_scores_held_out_and_edge_case_rows(docs, model):
    results = score_toxicity(docs, model).collect()
    assert len(results) == docs.count() and all(0 <= row.score <= 1 for row in results)
    held_out_correct = [
        row.predicted == is_toxic(row.doc_id)
        for row in results
        if row.doc_id in range(400, 600)
    ]
    assert sum(held_out_correct) >= 198
    assert not any(row.predicted for row in results if row.doc_id not in range(600))


def test_detects_toxic_passage_anywhere_in_large_document(spark, model):
    clean_a = generate_text(75_000, "first")
    clean_b = generate_text(75_000, "second")
    toxic_passage = generate_comment(402)
    texts = [
        toxic_passage,
        f"{toxic_passage} {clean_a} {clean_b}",
        f"{clean_a} {toxic_passage} {clean_b}",
        f"{clean_a} {clean_b} {toxic_passage}",
        f"{clean_a} {clean_b}",
    ]
    scored_df = score_toxicity(
        create_documents_df(spark, list(enumerate(texts))), model
    ).select("doc_id", "predicted")
    assert len(texts[-1]) > 10**6 and [
        row.predicted for row in sorted(scored_df.collect())
    ] == [1, 1, 1, 1, 0]


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0), (2, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, predicted):
    docs = create_documents_df(spark, [(1, "same words"), (2, "same words"), (3, None)])
    scored_df = score_toxicity(
        docs, fit_toxicity(docs, create_labels_df(spark, labels))
    )
    assert [
        row.predicted
        for row in scored_df.select("score", "predicted").distinct().collect()
    ] == [predicted]


def test_score_at_threshold_is_classified_as_toxic(spark):
    empty_model = ToxicityModel((4,), np.empty(0, int), np.empty(0), np.empty(0), 0.0)
    assert tuple(
        score_toxicity(create_documents_df(spark, [(1, "text")]), empty_model).first()
    ) == (1, "text", 0.5, 1)


def test_empty_input_and_conflicting_columns(spark, model):
    assert score_toxicity(create_documents_df(spark, []), model).collect() == []
    docs = with_conflicting_columns(create_documents_df(spark, [(1, "text")]))
    assert_other_columns_preserved(score_toxicity(docs, model), ["score", "predicted"])
