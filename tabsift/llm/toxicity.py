"""A toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams", ACL 2012.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, try_divide

from tabsift.functions.arrays import sparse_vector
from tabsift.llm.frames import (
    sample_per_class,
    repartition_if_small,
    text_or_empty,
    with_text_columns,
)
from tabsift.llm.kernels.batches import HASH_BASE, from_flat_bytes, run_start_mask
from tabsift.llm.spans import decode_utf8
from tabsift.workspace import checkpoint

_FEATURE_BITS, _BLOCK_BITS = 24, 12
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_COUNT_TYPE = np.dtype([("place", "<u2"), ("count", "<u4")])
# Window vectors are length-normalized to this many distinct n-grams, roughly the count in a full window.
_TYPICAL_NGRAM_COUNT = 3000
_WINDOW_CHARS = 1024
_TEXTS_PER_TASK = 2000
# Chi-squared critical value for p = 0.001.
_CHI_SQUARED_THRESHOLD = 10.83


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram hashes in ascending order, with their log-count ratios and regression weights."""

    ngram_lengths: Sequence[int]
    features: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    intercept: float

    def vectors(
        self, texts: pa.Array, weights: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield feature indices and length-normalized ratios for each text's top-scoring window under ``weights``."""
        is_feature = np.zeros(1 << _FEATURE_BITS, bool)
        is_feature[self.features] = True

        def vectorize(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            indices = np.searchsorted(self.features, ngrams[is_feature[ngrams]]).astype(
                np.int32
            )
            return indices, self.ratios[indices] * math.sqrt(
                _TYPICAL_NGRAM_COUNT / max(len(ngrams), 1)
            )

        for text in decode_utf8(texts):
            windows = map(vectorize, _window_ngrams(text, self.ngram_lengths))
            yield max(windows, key=lambda window: window[1] @ weights[window[0]])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 and a ``predicted`` label, which is 1 when ``score >= 0.5``.

    The score is the maximum over 1,024-character sliding windows that overlap by half and cover the full
    text, so clean text outside a toxic passage's window does not dilute it.

    The score depends only on the text. Null or empty text has no n-grams and gets the model's base rate.
    Rows are processed independently, without a shuffle, so duplicate rows and null ids pass through and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        margins = np.array(
            [
                values @ model.weights[indices]
                for indices, values in model.vectors(texts, model.weights)
            ]
        )
        return [(1 + np.tanh((margins + model.intercept) / 2)) / 2]

    scored_df = with_text_columns(
        repartition_if_small(docs),
        text_or_empty(),
        "score double",
        score_batch,
        slice_bytes=4 << 20,
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 20_000,
    ngram_lengths: Sequence[int] = (4, 6, 8),
    n_features: int = 4096,
    regularisation: float = 1e-4,
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    At most ``max_per_label`` ids are sampled per label, which bounds the size of the broadcast join that fetches
    their texts. Feature selection keeps the top ``n_features`` n-grams with a significant chi-squared statistic,
    counted over full texts. To match inference, the regression is then trained on each text's most toxic
    window, as ranked by the log-count ratios.

    Null ids and null or invalid labels are ignored, and an id with both labels is treated as toxic. Unless both
    classes are present, the model predicts a constant score, which is below 0.5 if there are no toxic examples.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    deduped_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled_labels = checkpoint(
        sample_per_class(deduped_labels, "label", max_per_label)
    )
    joined_df = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("label", "text")
    )
    class_counts = {0: 0, 1: 0} | dict(joined_df.groupBy("label").count().collect())
    train_df = checkpoint(
        joined_df.repartition(1 + sum(class_counts.values()) // _TEXTS_PER_TASK)
    )
    features, ratios = _log_count_ratios(
        train_df, class_counts, ngram_lengths, n_features
    )
    prior_log_odds = math.log((class_counts[1] + 0.5) / (class_counts[0] + 1))
    model = ToxicityModel(
        tuple(ngram_lengths), features, ratios, np.zeros(len(features)), prior_log_odds
    )
    if not len(features):
        return model

    def vectorize_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*model.vectors(texts, np.ones(len(features)))))

    schema = "places array<int>, ratios array<double>"
    featurized_df = with_text_columns(
        train_df, text_or_empty(), schema, vectorize_batch, slice_bytes=4 << 20
    )
    feature_vector = sparse_vector(len(features), col("places"), col("ratios"))
    vectors_df = featurized_df.select("label", feature_vector.alias("features"))
    lr = LogisticRegression(
        regParam=regularisation, standardization=False, maxIter=40, tol=1e-4
    )
    lr_model = lr.fit(checkpoint(vectors_df))
    return replace(
        model, weights=lr_model.coefficients.toArray(), intercept=lr_model.intercept
    )


def hashed_ngrams(text: str, lengths: Sequence[int]) -> np.ndarray:
    """Return the distinct character n-gram hashes of a text, lowercased and with one space around every word."""
    return _deduplicate_hashes(
        list(_ngrams_by_length(_normalized_code_points(text), lengths).values())
    )


def _window_ngrams(text: str, lengths: Sequence[int]) -> Iterator[np.ndarray]:
    """Yield `hashed_ngrams` for each sliding window.

    The last window is aligned to the end of the text, since length normalization would inflate a short remainder.
    """
    chars = _normalized_code_points(text)
    ngrams = _ngrams_by_length(chars, lengths)
    last_start = max(len(chars) - _WINDOW_CHARS, 0)
    for start in [*range(0, last_start, _WINDOW_CHARS // 2), last_start]:
        yield _deduplicate_hashes(
            [
                hashes[start : start + _WINDOW_CHARS - n + 1]
                for n, hashes in ngrams.items()
            ]
        )


def _normalized_code_points(text: str) -> np.ndarray:
    words = text.lower().encode().translate(_PUNCTUATION_TO_SPACE).split()
    return np.frombuffer(
        b" ".join([b"", *words, b""]).decode().encode("utf-32-le"), "<u4"
    ).astype(np.uint64)


def _ngrams_by_length(
    chars: np.ndarray, lengths: Sequence[int]
) -> dict[int, np.ndarray]:
    rolling_hash = np.zeros_like(chars)
    hashes_by_length = {}
    for n in range(1, max(lengths) + 1):
        rolling_hash = (
            rolling_hash[: max(0, len(chars) - n + 1)] + chars[n - 1 :]
        ) * HASH_BASE
        if n in lengths:
            hashes_by_length[n] = (
                rolling_hash >> np.uint64(64 - _FEATURE_BITS)
            ).astype(np.int32)
    return hashes_by_length


def _deduplicate_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    hashes = np.sort(np.concatenate(hash_arrays))
    return hashes[run_start_mask(hashes)]


def _log_count_ratios(
    train_df: DataFrame,
    class_counts: dict[int, int],
    lengths: Sequence[int],
    n_features: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Select the top features by chi-squared and return them with their smoothed toxic-to-clean log-count ratios."""
    n_clean = float(class_counts[0])
    n_toxic = float(class_counts[1])
    clean, toxic = col("clean"), col("toxic")
    doc_freq = clean + toxic
    n_total = n_clean + n_toxic
    marginal_product = n_clean * n_toxic * doc_freq * (n_total - doc_freq)
    chi_squared = try_divide(
        n_total * F.pow(toxic * n_clean - clean * n_toxic, 2), marginal_product
    )
    significant_df = (
        _count_document_frequencies(train_df, lengths)
        .where(chi_squared >= _CHI_SQUARED_THRESHOLD)
        .orderBy(chi_squared.desc(), "feature")
    )
    top_features = significant_df.limit(n_features).toArrow().sort_by("feature")
    probs = [
        (top_features[name].to_numpy() + 1) / (n + 2)
        for name, n in (("toxic", n_toxic), ("clean", n_clean))
    ]
    return top_features["feature"].to_numpy(), np.log(probs[0] / probs[1])


def _count_document_frequencies(
    train_df: DataFrame, lengths: Sequence[int]
) -> DataFrame:
    """Return the ``clean`` and ``toxic`` document frequencies of each ``feature`` found in more than one text."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_label = np.zeros((2, 1 << _FEATURE_BITS), np.uint32)
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"]):
                counts_by_label[label][hashed_ngrams(text.as_py(), lengths)] += 1
        for label, counts in enumerate(counts_by_label):
            features = np.flatnonzero(counts > 0)
            entries = np.empty(len(features), _COUNT_TYPE)
            entries["place"], entries["count"] = (
                features % (1 << _BLOCK_BITS),
                counts[features],
            )
            block_starts = np.flatnonzero(run_start_mask(features >> _BLOCK_BITS))
            packed = from_flat_bytes(
                entries.view(np.uint8),
                entries.itemsize * np.append(block_starts, len(entries)),
            )
            columns = [
                features[block_starts] >> _BLOCK_BITS,
                np.full(len(block_starts), label),
                packed,
            ]
            yield pa.record_batch(columns, ["block", "label", "entries"])

    def merge_counts(block: pa.Table) -> pa.Table:
        totals = np.zeros((2, 1 << _BLOCK_BITS), np.int64)
        for label, packed in zip(
            block["label"].to_pylist(), block["entries"].to_pylist()
        ):
            entries = np.frombuffer(packed, _COUNT_TYPE)
            totals[label][entries["place"]] += entries["count"]
        indices = np.flatnonzero(totals.sum(axis=0) > 1)
        features = (block["block"][0].as_py() << _BLOCK_BITS) + indices
        return pa.table(
            [features, totals[0][indices], totals[1][indices]],
            ["feature", "clean", "toxic"],
        )

    texts = train_df.select("label", text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, "block bigint, label bigint, entries binary"
    )
    return partial_counts.groupBy("block").applyInArrow(
        merge_counts, "feature bigint, clean bigint, toxic bigint"
    )
