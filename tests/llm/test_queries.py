"""End-to-end tests for the corpus queries and pipeline, checked against results computed without Spark."""

import hashlib
import html
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tabsift.llm import queries
from tabsift.sources.tables import create_local_dataframe
from tests.llm.corpus import (
    assert_other_columns_preserved,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.direct import (
    find_pairs_within_distance,
    find_connected_components,
    reference_simhash,
    reference_contamination,
    reference_quality_metrics,
    reference_substring_dedup,
    reference_pii_spans,
    reference_secret_spans,
)
from tests.support import read_records, collect_sorted_rows, assert_scalable_plans

QUERIES = (
    queries.personal_data,
    queries.toxicity_scores,
    queries.repeated_passages,
    queries.packed_pieces,
    queries.near_duplicate_groups,
    queries.benchmark_leaks,
    queries.url_verdicts,
    queries.main_texts,
    queries.secrets,
    queries.quality_verdicts,
)
DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


@pytest.fixture(scope="module")
def result(spark, pool, data_dirs):
    def run_query(query):
        with assert_scalable_plans():
            return sorted(query(spark, data_dirs["medium"]).collect())

    futures = {query: pool.submit(run_query, query) for query in QUERIES}
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def table(data_dirs):
    return lambda name, *columns: sorted(
        tuple(map(row.get, columns)) for row in read_records(data_dirs["medium"], name)
    )


@pytest.fixture(scope="module")
def docs(table):
    return table("documents", "doc_id", "text")


@pytest.mark.parametrize(
    ("query", "plain", "kinds"),
    [
        (queries.personal_data, reference_pii_spans, ["email", "ip", "card", "phone"]),
        (queries.secrets, reference_secret_spans, ["assign", "access", "hex"]),
    ],
)
def test_spans_match_reference(result, docs, query, plain, kinds):
    n_model_only_docs = 0
    for row, (doc_id, text) in zip(result(query), docs, strict=True):
        spans = sorted(plain(text), key=lambda span: (span[1], kinds.index(span[0])))
        expected_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        counts = [sum(span[0] == kind for span in spans) for kind in kinds]
        assert row[:-1] == (
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        )
        assert [
            span for span in row.spans.split(",") if span in expected_spans
        ] == expected_spans
        n_model_only_docs += bool(row.spans and not expected_spans)
    assert n_model_only_docs <= 2


def test_benchmark_leaks(result, docs, table):
    expected = reference_contamination(docs, table("benchmark", "item_id", "text"))
    assert expected and list(map(tuple, result(queries.benchmark_leaks))) == sorted(
        expected
    )


def test_main_texts(result, table):
    pages = table("pages", "page_id", "url", "html")
    for row, (page_id, url, page) in zip(
        result(queries.main_texts), pages, strict=True
    ):
        parts = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", page, re.DOTALL)[1].replace("<b>", ""),
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert tuple(row) == (page_id, url, text, len(text))


def test_packed_pieces(result, docs):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path())
    pieces = result(queries.packed_pieces)
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in docs
    }
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in pieces)
        == n_tokens
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_quality_verdicts(result, docs, table):
    rows = result(queries.quality_verdicts)
    labels = dict(table("labels", "doc_id", "quality"))
    for row, (_, text) in zip(rows, docs, strict=True):
        assert reference_quality_metrics(text).items() <= row.asDict().items()
    assert (
        np.mean(
            [
                row.kept
                for row in rows
                if labels.get(row.doc_id) == 1 and not row.base_failed
            ]
        )
        > 0.98
    )


def test_near_duplicate_groups(result, docs):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    min_doc_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    groups = find_connected_components(
        min_doc_ids, find_pairs_within_distance(min_doc_ids, 4)
    )
    expected = [
        (doc_id, f"{fingerprint:016x}", min(map(min_doc_ids.get, groups[fingerprint])))
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert list(map(tuple, result(queries.near_duplicate_groups))) == expected


def test_toxicity_scores(result, docs, table):
    rows = result(queries.toxicity_scores)
    labels = dict(table("labels", "doc_id", "toxic"))
    assert [row[:2] for row in rows] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id, _ in docs
    ]
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.95
    )


def test_url_verdicts(result, table):
    rows = result(queries.url_verdicts)
    assert [row[:1] for row in rows] == table("pages", "page_id")
    assert {row.verdict for row in rows if row.rule is None} == {"allow", "block"}
    assert all(
        "-" in row.host for row in rows if row.rule is None and row.verdict == "block"
    )


def test_repeated_passages(result, docs):
    for row, (removed_spans, kept_bytes) in zip(
        result(queries.repeated_passages),
        reference_substring_dedup(docs, 50),
        strict=True,
    ):
        n_removed = sum(end - start for start, end in removed_spans)
        assert row[1:] == (
            len(kept_bytes) + n_removed,
            n_removed,
            len(removed_spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )


def write_corpus(spark, data_dir, rows, benchmark_text):
    doc_rows = [(doc_id, text, None, "web", len(text or "")) for doc_id, text in rows]
    with_conflicting_columns(
        create_local_dataframe(spark, doc_rows, DOCUMENTS_SCHEMA)
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_local_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_pipeline_stage_takes_effect(spark, tmp_path):
    # The email address is synthetic.
    clean_text = generate_text(900, 1)
    benchmark_text = generate_text(20, 2)
    pii_text = f"{generate_text(60, 3)} ann@example.org {generate_text(9, 4)}"
    texts = [
        clean_text,
        f"{clean_text} more",
        f"{generate_text(99, 5)} {benchmark_text}",
        pii_text,
        "again and " * 40,
    ]
    rows = [*enumerate(texts, 1), *edge_case_rows()]
    data_dir = write_corpus(spark, tmp_path, rows, benchmark_text)
    docs_df, ids_by_stage = spark.read.parquet(f"{data_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        schema, docs_df = docs_df.dtypes, stage(spark, docs_df, data_dir).checkpoint()
        assert docs_df.dtypes == schema
        assert_other_columns_preserved(docs_df, [])
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))]
        )
    edge_case_ids = [903, 904, 905, 905, None]
    assert ids_by_stage == [
        [1, 2, 3, 4, 903, 904, *edge_case_ids[1:]],
        [1, 3, 4, *edge_case_ids],
        [1, 4, *edge_case_ids],
        [1, 4, *edge_case_ids],
    ]

    masked_text = pii_text.replace("ann@example.org", "<EMAIL>")
    assert collect_sorted_rows(
        docs_df.where("doc_id = 4").select("text", "n_chars")
    ) == [(masked_text, len(masked_text))]
    pieces = (
        corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
        .where("doc_id = 4")
        .orderBy("start")
        .collect()
    )
    token_ids = np.frombuffer(b"".join(row.ids for row in pieces), "<u4").tolist()
    assert (
        Tokenizer.from_file(queries.get_tokenizer_path()).decode(token_ids[:-1])
        == masked_text
    )


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    pieces_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, [(1, None), (2, "too short")], None)
    )
    assert pieces_df.collect() == [] and pieces_df.columns[:3] == [
        "doc_id",
        "start",
        "length",
    ]
