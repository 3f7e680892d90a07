"""Tests for the PII patterns (against a reference) and the tagger (gradient checks, Viterbi and held-out texts).

All addresses and numbers in this module are synthetic.
"""

from itertools import product
from random import Random

import numpy as np
import pytest

from tabsift.llm.kernels import crf, lstm
from tabsift.llm.kernels.tagger import likelihood_gradients
from tabsift.llm.pii import (
    KINDS,
    find_pii,
    fit_tagger,
    label_spans,
    mask_pii,
    pattern_spans,
)
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import passes_luhn, reference_pii_spans
from tests.support import assert_same_rows


def generate_pii_value(kind, rng):
    def random_digits(n):
        return "".join(rng.choices("0123456789", k=n))

    def random_name():
        return "".join(rng.choices("abdeiklmnorstu", k=rng.randint(3, 8)))

    if kind == "email":
        return f"{random_name()}{rng.choice(['', '.' + random_name(), random_digits(2)])}@{random_name()}.example.org"
    if kind == "ip":
        return ".".join(str(rng.randrange(256)) for _ in range(4))
    if kind == "card":
        return next(
            number
            for number in iter(lambda: random_digits(16), None)
            if passes_luhn(number)
        )
    return f"+1 ({random_digits(3)}) 555-{random_digits(4)}"


def embed_in_text(value, seed):
    prefix = generate_text(Random(seed).randint(1, 120), seed) + " "
    return (
        f"{prefix}{value} {generate_text(20, -seed)}",
        len(prefix),
        len(prefix) + len(value),
    )


@pytest.fixture(scope="module")
def tagger(spark):
    rng = Random(8)
    texts = [
        embed_in_text(generate_pii_value(kind, rng), seed)[0]
        for seed, kind in enumerate(KINDS * 100)
    ]
    texts += [generate_text(30, seed) for seed in range(99)]
    return fit_tagger(
        label_spans(create_documents_df(spark, [*enumerate(texts), *edge_case_rows()]))
    )


def test_pattern_spans_match_reference():
    rng, seen_kinds = Random(9), set()
    fragments = [
        *"@@...  --+()_é٣",
        "a",
        "b.c",
        "1",
        "25",
        "256",
        "007",
        "4111",
        "1.2",
        "+1 ",
        "4111 1111 1111 1111",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(25)))
        assert pattern_spans(text) == reference_pii_spans(text)
        seen_kinds.update(kind for kind, _, _ in pattern_spans(text))
    assert seen_kinds == set(KINDS)


def test_patterns_avoid_catastrophic_backtracking():
    assert pattern_spans("a" * 10**6 + " @ " + "7" * 10**6 + ".1.1.1") == []


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = lstm.init_weights(rng.normal(size=(3, 6)), 4, 3, rng)
    weights["transitions"] = rng.normal(size=(3, 3))
    weights = {name: value.astype(float) for name, value in weights.items()}
    symbols = rng.integers(0, 6, (5, 1))
    tags = rng.integers(0, 3, (5, 1))

    def loss(params):
        scores = lstm.forward(params, symbols)[:, :, 0]
        path_scores = [
            path_score(scores, params["transitions"], path)
            for path in product(range(3), repeat=5)
        ]
        return np.logaddexp.reduce(path_scores) - path_score(
            scores, params["transitions"], tags[:, 0]
        )

    for name, gradient in likelihood_gradients(weights, symbols, tags).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss(weights | {name: weights[name] + step}) - loss(
            weights | {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_predict_matches_training_forward_pass():
    rng = np.random.default_rng(1)
    weights = lstm.init_weights(rng.normal(size=(3, 6)), 4, 3, rng)
    symbols = rng.integers(0, 6, (30, 5))
    assert lstm.predict(weights, symbols, 4) == pytest.approx(
        lstm.forward(weights, symbols)[4:-4], abs=1e-5
    )


def test_transfer_matrices_match_viterbi_from_each_start_tag():
    rng = np.random.default_rng(2)
    scores = rng.normal(size=(30, 3, 200))
    transitions = 3 * np.eye(3) + rng.normal(size=(3, 3))
    best_scores = transitions + scores[0].T[:, None]
    for step_scores in scores[1:]:
        best_scores = (best_scores[..., None] + transitions).max(
            axis=2
        ) + step_scores.T[:, None]
    assert crf.transfer_matrices(scores, transitions) == pytest.approx(best_scores)


def path_score(scores, transitions, path):
    return scores[range(len(path)), path].sum() + transitions[path[:-1], path[1:]].sum()


@pytest.mark.parametrize("seed", range(5))
def test_windowed_decoding_finds_globally_optimal_path(seed):
    rng = np.random.default_rng(seed)
    scores = rng.normal(size=(2, 3, 6))
    transitions = 2 * rng.normal(size=(3, 3))
    offsets = np.array([0, 4, 4, 6])
    tags = crf.viterbi_decode(
        scores,
        transitions,
        *crf.resolve_boundary_tags(crf.transfer_matrices(scores, transitions), offsets),
    )
    for windows in (slice(0, 4), slice(4, 6)):
        doc_scores = scores[:, :, windows].transpose(2, 0, 1).reshape(-1, 3)
        paths = product(range(3), repeat=len(doc_scores))
        best_path = max(
            paths,
            key=lambda path: transitions[0, path[0]]
            + path_score(doc_scores, transitions, path),
        )
        assert tuple(tags[:, windows].T.ravel()) == best_path


def test_tagger_finds_held_out_spans_across_window_boundaries(tagger):
    rng = Random(10)
    kinds = list(enumerate(KINDS, 1))
    cases = [
        (tag, *embed_in_text(generate_pii_value(kind, rng), 1000 + seed))
        for seed in range(60)
        for tag, kind in kinds
    ]
    assert (
        sum(
            start // tagger.stride != end // tagger.stride for _, _, start, end in cases
        )
        > 5
    )
    predictions = tagger.spans([text for _, text, _, _ in cases])
    assert (
        np.mean(
            [
                spans == [(tag, start, end)]
                for spans, (tag, _, start, end) in zip(predictions, cases)
            ]
        )
        > 0.9
    )


def test_tagger_masks_alternate_formats_and_ignores_non_pii_numbers(spark, tagger):
    pii_values = {
        "marie [at] example [dot] org": "EMAIL",
        "(212) 555-0199": "PHONE",
        "10[.]20[.]30[.]40": "IP",
    }
    non_pii_values = ["1987", "2024-05-06", "12.50", "1,250,000", "3.11.4", "12:30"]
    rows = [
        (doc_id, embed_in_text(value, 7)[0])
        for doc_id, value in enumerate([*pii_values, *non_pii_values])
    ]
    expected = [
        embed_in_text(value, 7)[0]
        for value in [*(f"<{kind}>" for kind in pii_values.values()), *non_pii_values]
    ]
    masked_df = mask_pii(create_documents_df(spark, rows + edge_case_rows()), tagger)
    assert_same_rows(masked_df, [*enumerate(expected), *edge_case_rows()])


def test_overlapping_spans_with_same_start(spark):
    row = find_pii(
        create_documents_df(spark, [(1, "𝔘 1.2.3.4@a.example, +1 212 555 0199")]), None
    ).first()
    assert list(map(tuple, row.spans)) == [
        ("email", 2, 19),
        ("ip", 2, 9),
        ("phone", 21, 36),
    ]
    assert row.masked_text == "𝔘 <EMAIL>, <PHONE>"


def test_empty_input_and_conflicting_columns(spark, tagger):
    assert fit_tagger(label_spans(create_documents_df(spark, []))) is None
    assert find_pii(create_documents_df(spark, []), tagger).collect() == []
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, "")]))
    assert_other_columns_preserved(
        find_pii(docs_df, tagger), ["spans", "pattern_spans", "masked_text"]
    )
    assert_other_columns_preserved(mask_pii(docs_df, tagger), [])
