"""Tests that sequence packing is lossless and that the cutting-stock solver reaches known optima."""

import os
from collections import Counter, defaultdict
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tabsift.llm.kernels.cutting_stock import (
    find_best_patterns,
    round_patterns,
    solve_relaxation,
)
from tabsift.llm.kernels.tokenizing import tokenize_texts
from tabsift.llm.packing import pack_documents
from tabsift.llm.queries import get_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def assert_round_trip(rows, packing):
    """Assert that each token is in exactly one piece and that sequences have no gaps. Return the padding ratio."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    pieces = packing.pieces.orderBy("offset").collect()
    encoded = [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in rows
    ]
    packed = [
        (row.doc_id, row.doc_tokens, *token)
        for row in pieces
        for token in enumerate(unpack_token_ids(row), row.start)
    ]
    expected = [
        (doc_id, len(ids), *token)
        for doc_id, ids in encoded
        for token in enumerate(ids)
    ]
    assert Counter(packed) == Counter(expected)
    sequences = defaultdict(list)
    for row in pieces:
        assert (row.offset, row.length) == (
            len(sequences[row.sequence_id]),
            len(unpack_token_ids(row)),
        ) and row.length > 0
        sequences[row.sequence_id] += unpack_token_ids(row)
    assert sorted(sequences) == list(range(len(sequences)))
    for row in packing.sequences(pad_id=7).collect():
        ids = sequences[row.sequence_id]
        assert row.n_tokens == len(ids) <= packing.sequence_length
        assert unpack_token_ids(row) == ids + [7] * (
            packing.sequence_length - len(ids)
        ) * (len(ids).bit_count() > 1)
    return 1 - sum(map(len, sequences.values())) / (
        len(sequences) * packing.sequence_length
    )


def test_round_trip_with_low_padding(spark, either_size):
    rng = Random(5)
    rows = [
        (doc_id, generate_text(int(rng.lognormvariate(4.5, 1)), doc_id))
        for doc_id in range(300)
    ] + edge_case_rows()
    packing = pack_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), get_tokenizer_path()
    )
    assert assert_round_trip(rows, packing) < 0.012


def test_short_documents_are_rarely_split(spark):
    rng = Random(6)
    rows = [(doc_id, " a" * rng.randint(5, 40)) for doc_id in range(2000)]
    packing = pack_documents(
        create_documents_df(spark, rows), get_tokenizer_path(), sequence_length=64
    )
    assert assert_round_trip(rows, packing) < 0.003
    assert packing.pieces.count() < 1.01 * len(rows)


def test_splits_documents_that_fit_no_pattern(spark):
    rows = [(doc_id, " a" * 39) for doc_id in range(80)]
    assert (
        assert_round_trip(
            rows,
            pack_documents(
                create_documents_df(spark, rows),
                get_tokenizer_path(),
                sequence_length=64,
            ),
        )
        == 0
    )
    unsplit_packing = pack_documents(
        create_documents_df(spark, rows),
        get_tokenizer_path(),
        sequence_length=64,
        max_padding=1,
    )
    assert unsplit_packing.pieces.count() == len(rows)


def test_empty_input(spark):
    packing = pack_documents(create_documents_df(spark, []), get_tokenizer_path())
    assert packing.pieces.collect() == packing.sequences().collect() == []


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_tokenization_matches_per_text_encoding(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = Random(7)
    fragments = [
        *"  \n\n\t.,!?%)'ast1é𝔘-",
        "the",
        "'ll",
        " ",
        " ",
        "　",
        "\x85",
        "\x1f",
        "<|endoftext|>",
    ]
    cache = {}
    for _ in range(3):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
        ]
        ids, offsets = tokenize_texts(tokenizer, pa.array(texts, pa.binary()), cache)
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_column_generation_reaches_known_optimum():
    # Cutting rolls of width 100 into four widths: the LP relaxation needs 452.25 rolls (Chvátal, "Linear Programming").
    demand = np.zeros(100, np.int64)
    demand[[44, 35, 30, 13]] = 97, 610, 395, 211
    patterns, counts = solve_relaxation(demand)
    assert counts.sum() == pytest.approx(452.25) and counts @ patterns == pytest.approx(
        demand
    )
    rounded_counts = round_patterns(demand, patterns, counts)
    assert (rounded_counts @ patterns <= demand).all() and rounded_counts.sum() >= 450


def test_pricing_finds_best_pattern_for_each_size():
    sizes = np.array([3, 5, 7, 11])
    values = np.array([0.1, 0.26, -0.2, 0.55])
    feasible_patterns = [
        pattern
        for pattern in map(np.array, product(range(8), repeat=4))
        if pattern @ sizes <= 23
    ]
    best_values = [
        max(pattern @ values for pattern in feasible_patterns if pattern[item])
        for item in range(4)
    ]
    patterns = find_best_patterns(sizes, values, 23)
    assert (
        patterns @ values == pytest.approx(best_values)
        and (patterns @ sizes <= 23).all()
    )
