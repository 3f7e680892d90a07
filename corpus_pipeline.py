"""Pipeline that turns raw documents into packed training sequences.

Every stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory.
All stages except the last preserve their input columns, including any extra ones. See the underlying
operators for how nulls, empty and long texts, ties, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from tabsift.llm.decontamination import drop_contaminated
from tabsift.llm.packing import pack_documents
from tabsift.llm.pii import fit_tagger, label_spans, mask_pii
from tabsift.llm.quality import drop_low_quality
from tabsift.llm.queries import describe_pieces, get_tokenizer_path
from tabsift.llm.simhash import drop_near_duplicates
from tabsift.sources.tables import read_parquet, read_table
from tabsift.workspace import new_workspace_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repetitive documents and those under 50 words, including null and empty texts."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the smallest id in each connected component of near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of the five-word shingles of any item in the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_pii(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. No rows are dropped, and null texts stay null."""
    masked_df = mask_pii(docs, fit_tagger(label_spans(docs)))
    if "n_chars" not in docs.columns:
        return masked_df
    return masked_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks, with their token ``ids`` and position in a 2,048-token sequence."""
    return describe_pieces(pack_documents(docs, get_tokenizer_path()).pieces)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", redact_pii),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared workspace."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, sf_dir)
        output_path = new_workspace_path(spark, name)
        result_df.write.parquet(output_path)
        docs = read_parquet(spark, result_df.schema, output_path)
    return docs
