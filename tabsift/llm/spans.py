"""Helpers for labelled text spans. Offsets are in code points and the end is exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, coalesce, concat_ws, size, transform

from tabsift.llm.frames import repartition_if_small, text_or_empty, with_text_columns

Span = tuple[str, int, int]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def decode_utf8(texts: pa.Array) -> list[str]:
    """Decode an Arrow array of UTF-8 bytes into Python strings."""
    return texts.cast(pa.large_string()).to_pylist()


def drop_overlapping_spans(
    spans: Iterable[Span], existing_spans: Sequence[Span]
) -> list[Span]:
    """Return the spans that do not overlap any of ``existing_spans``."""
    covered = bytearray(max((end for _, _, end in existing_spans), default=0))
    for _, start, end in existing_spans:
        covered[start:end] = b"\1" * (end - start)
    return [
        (kind, start, end)
        for kind, start, end in spans
        if covered.find(1, start, end) < 0
    ]


def mask_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace the sorted spans with ``<KIND>`` placeholders. Overlapping spans merge and use the first one's kind."""
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            parts += [text[cursor:start], f"<{kind.upper()}>"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_spans(
    docs: DataFrame,
    match_fn: Callable[[str], list[Span]],
    predict_fn: Callable[[list[str]], list[list[Span]]],
) -> DataFrame:
    """Add the ``pattern_spans``, ``spans`` and ``masked_text`` columns.

    ``pattern_spans`` comes from ``match_fn``, and ``spans`` adds the ``predict_fn`` spans that do not overlap them.
    Spans are sorted by start offset, and ties keep the order returned by ``match_fn``.
    """

    def sort_by_start(spans: Iterable[Span]) -> list[Span]:
        return sorted(spans, key=lambda span: span[1])

    def annotate_batch(batch: pa.Array) -> list[list]:
        texts = decode_utf8(batch)
        matched = [sort_by_start(match_fn(text)) for text in texts]
        merged = [
            sort_by_start(base + drop_overlapping_spans(predicted, base))
            for base, predicted in zip(matched, predict_fn(texts), strict=True)
        ]
        return [
            matched,
            merged,
            [
                mask_spans(text, spans) if spans else None
                for text, spans in zip(texts, merged)
            ],
        ]

    schema = f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, masked_text string"
    annotated_df = with_text_columns(
        repartition_if_small(docs),
        text_or_empty(),
        schema,
        annotate_batch,
        slice_bytes=4 << 20,
    )
    return annotated_df.withColumn("masked_text", coalesce("masked_text", "text"))


def count_spans(spans_col: str, kind: str) -> Column:
    """Count the spans of the given kind in ``spans_col``."""
    return size(F.filter(spans_col, lambda span: span["kind"] == kind)).cast("bigint")


def spans_as_text(spans_col: str) -> Column:
    """Format the spans in ``spans_col`` as a comma-separated string of ``kind:start:end``."""
    formatted = transform(
        spans_col, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
