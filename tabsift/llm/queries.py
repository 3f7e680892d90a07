"""Queries that apply the operators to a corpus.

Every query is a function of ``(spark, data_dir)``, where ``data_dir`` contains the Parquet tables
``documents``, ``pages``, ``benchmark`` and ``labels``.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, sha2, size

from tabsift.llm import pii, secret_scan
from tabsift.llm.decontamination import find_contamination
from tabsift.llm.extraction import extract_main_text, fit_block_classifier
from tabsift.llm.packing import pack_documents
from tabsift.llm.quality import evaluate_quality
from tabsift.llm.simhash import group_near_duplicates
from tabsift.llm.spans import count_spans, spans_as_text
from tabsift.llm.substring_dedup import remove_repeated_passages
from tabsift.llm.toxicity import fit_toxicity, score_toxicity
from tabsift.llm.url_filter import (
    ALLOW,
    BLOCK,
    ListedRule,
    filter_urls,
    label_urls,
    mine_url_rules,
)
from tabsift.sources.tables import read_table

# The crawl's allowlist and blocklist.
LISTED_RULES = (
    ListedRule(ALLOW, "org", "/"),
    ListedRule(BLOCK, "example.org", "/es/"),
    ListedRule(BLOCK, "example.org", "/en/1"),
    ListedRule(ALLOW, "com", "/fr/"),
    ListedRule(BLOCK, "com", "/de/"),
)

# Keywords that flag a host as an adult, gambling, pharmacy or advertising site.
UNWANTED_HOST_WORDS = (
    "adult",
    "porn",
    "xxx",
    "bets",
    "betting",
    "casino",
    "poker",
    "pills",
    "viagra",
    "ads",
    "spam",
)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII spans in each document using regex patterns and a tagger trained on their matches."""
    docs = read_table(spark, data_dir, "documents")
    return _describe_spans(
        pii.find_pii(docs, pii.fit_tagger(pii.label_spans(docs))), pii.KINDS
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document and benchmark item where the document contains 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, fit_block_classifier(pages)).select(
        "page_id", "url", "text", "n_chars"
    )


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credential spans in each document using regex patterns and formats inferred from their matches."""
    docs = read_table(spark, data_dir, "documents")
    formats = secret_scan.fit_formats(secret_scan.label_credentials(docs))
    return _describe_spans(secret_scan.find_secrets(docs, formats), secret_scan.KINDS)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack tokenized documents into 2,048-token sequences and return each piece's position and token id checksum."""
    packing = pack_documents(
        read_table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return describe_pieces(packing.pieces).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word counts, repetition metrics and whether it passes the quality filter."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return quality_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        quality_df.colRegex("`dup_.*_chars`"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hex and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, excluding the labels of the 20% ``held_out`` split from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the listed rules, falling back to rules mined from labelled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    mined_rules = mine_url_rules(label_urls(pages, LISTED_RULES, UNWANTED_HOST_WORDS))
    return filter_urls(pages, LISTED_RULES, mined_rules).select(
        "page_id", "host", "path", "rule", "verdict", "mined_rule"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ bytes found in an earlier document and return removal counts and a hash of the rest."""
    return remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def get_tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the tokenizer's path in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` env variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Return the packed pieces with a CRC-32 checksum of their token ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _describe_spans(spans_df: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return spans_df.select(
        "doc_id",
        *(count_spans("pattern_spans", kind).alias(f"n_{kind}") for kind in kinds),
        sha2(spans_as_text("pattern_spans"), 256).alias("base_sha256"),
        spans_as_text("spans").alias("spans"),
    )
