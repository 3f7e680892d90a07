"""Tests for the secret patterns (against a reference) and learned credential formats (on held-out keys).

All credentials in this module are synthetic.
"""

import string
from random import Random

import pytest

from tabsift.llm.kernels.automata import learn_automaton
from tabsift.llm.secret_scan import (
    KINDS,
    ORDINARY,
    find_secrets,
    fit_formats,
    label_credentials,
    pattern_spans,
)
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import reference_secret_spans


def generate_secret(kind, rng):
    def random_string(alphabet, n):
        return "".join(rng.choices(alphabet, k=n))

    return {
        "access": "AKIA" + random_string(string.ascii_uppercase + string.digits, 16),
        "hex": random_string("0123456789abcdef", 40),
        "service": "demo_" + random_string(string.ascii_letters + string.digits, 30),
        "chat": f"bot-{random_string(string.digits, 10)}-{random_string(string.ascii_letters, 20)}",
        ORDINARY: rng.choice(
            [
                random_string("inter nation al isation over -".split(), 9),
                random_string(string.digits, 18),
            ]
        ),
    }[kind]


def test_pattern_spans_match_reference():
    fragments = [
        *" =:\"'é",
        "Token",
        "API_KEY",
        "ſecret",
        "passwd=",
        "abc",
        "AKIA",
        "0123456789",
        "ZZZZZZ",
        "deadbeef",
    ]
    rng, seen_kinds = Random(11), set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(15)))
        expected = reference_secret_spans(text)
        assert pattern_spans(text) == expected
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(KINDS)


def test_state_merging_preserves_fixed_prefix_and_generalizes_random_suffix():
    rng = Random(12)
    automaton = learn_automaton(generate_secret("access", rng) for _ in range(300))
    assert 6 <= len(automaton.moves) <= 30
    assert all(
        sum(2**log_prob for _, log_prob in state.values()) == pytest.approx(1)
        for state in automaton.moves
    )
    held_out_key = generate_secret("access", rng)
    assert (
        automaton.log_likelihood(held_out_key)
        > automaton.log_likelihood("BXYC" + held_out_key[4:]) + 20
    )


def test_formats_classify_held_out_candidates(spark):
    rng = Random(13)
    kinds = ["access", "hex", "service", "chat", ORDINARY]
    examples = [(kind, generate_secret(kind, rng)) for kind in kinds * 200] + [
        (None, "x"),
        ("hex", None),
        ("hex", "é é"),
    ]
    formats = fit_formats(
        create_local_dataframe(spark, examples, "kind string, value string")
    )
    is_correct = [
        (formats.kind_of(generate_secret(kind, rng)) or ORDINARY) == kind
        for kind in kinds * 200
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_learned_formats_detect_secrets_missed_by_patterns(spark):
    rng = Random(14)
    rows = enumerate(
        f"see {generate_secret(kind, rng)} here"
        for kind in ["access", "hex", ORDINARY] * 100
    )
    text = "é ASIAQ7X2MZ4K9WTB3RNV and internationalisation, token=abcdef"
    docs_df = create_documents_df(spark, [*rows, *edge_case_rows(), (800, text)])
    results = find_secrets(docs_df, fit_formats(label_credentials(docs_df))).collect()
    (row,) = [row for row in results if row.spans != row.pattern_spans]
    assert list(map(tuple, row.spans)) == [("access", 2, 22), ("assign", 49, 61)]
    assert row.masked_text == "é <ACCESS> and internationalisation, <ASSIGN>"
    assert len(results) == docs_df.count() and all(
        row.masked_text == row.text for row in results if not row.spans
    )


@pytest.mark.parametrize("layout", ["pk_######", "QZ.########.########.######"])
def test_short_and_dotted_credentials_are_fully_masked(spark, layout):
    rng = Random(15)
    # Generate synthetic keys by replacing each # in the layout with a random digit.
    *training_keys, held_out_key = [
        "".join(rng.choice(string.digits) if c == "#" else c for c in layout)
        for _ in range(301)
    ]
    rows = [
        (doc_id, f"{generate_text(20, doc_id)}. token={key} at www.example.org")
        for doc_id, key in enumerate(training_keys)
    ]
    template = "Please use {0} or rather {0}. Nothing else at docs.example.org changed since 20240131, version 1.22.333."
    formats = fit_formats(label_credentials(create_documents_df(spark, rows)))
    results = find_secrets(
        create_documents_df(spark, [*rows, (800, template.format(held_out_key))]),
        formats,
    ).collect()
    assert [row.masked_text for row in results if row.spans != row.pattern_spans] == [
        template.format("<ASSIGN>")
    ]


def test_empty_input_and_conflicting_columns(spark):
    formats = fit_formats(label_credentials(create_documents_df(spark, [])))
    assert find_secrets(create_documents_df(spark, []), formats).collect() == []
    docs_df = with_conflicting_columns(create_documents_df(spark, [(1, "z" * 300_000)]))
    assert_other_columns_preserved(
        find_secrets(docs_df, formats), ["spans", "pattern_spans", "masked_text"]
    )
