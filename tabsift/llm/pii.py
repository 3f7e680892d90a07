"""PII detection and masking using strict regexes, plus a character tagger for the formats they miss."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, inline, left, length, lit, right, struct

from tabsift.llm.frames import (
    sample_per_class,
    repartition_if_small,
    text_or_empty,
    unpack_row,
    with_text_columns,
)
from tabsift.llm.kernels.tagger import CharacterTagger, train_tagger
from tabsift.llm.spans import Span, drop_overlapping_spans, decode_utf8, with_spans

KINDS = ("email", "ip", "card", "phone")

# A match counts only if its capture group matched. Failed candidates are still consumed, which keeps the search linear.
_PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"),
    "ip": re.compile(r"[0-9]++((?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9]((?:[ -]?[0-9])++)"),
    "phone": re.compile(r"\+[0-9]([ ().0-9-]+[0-9])"),
}
_TRIGGER_CHARS = "@" + string.digits
_HARD_NEGATIVE_PATTERN = re.compile(r"[@0-9]\S*")
_NON_DIGITS = re.compile("[^0-9]+")
_SPELLED_AT = re.compile(r"@|\Wat\W", re.IGNORECASE)
_SPELLED_DOT = re.compile(r"\w(?:\.|\W{1,2}dot\W{1,2})\w", re.IGNORECASE)
_PLAUSIBLE_DIGITS = {"ip": range(4, 13), "card": range(13, 20), "phone": range(9, 16)}

_CONTEXT = 48
_LONGEST_VALUE = 60
_TRAINING_WINDOW = 80
_BATCH_SIZE = 48
# Years, dates, times, prices and versions that replace PII as hard negatives. The tagger treats all digits the same.
_NON_PII_NUMBERS = (
    "9",
    "99",
    "1999",
    "2099-09-19",
    "19.09.2099",
    "19:39",
    "99.99",
    "9,999,999",
    "9.9.9",
    "99%",
)
_COMMON_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es")
_CONTEXT_TEMPLATES = ("{}", "{}", "{}", "{}.", "{},", "({})", "<{}>", '"{}"', ": {}")


def find_pii(docs: DataFrame, tagger: CharacterTagger | None) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in the full text of each row.

    The ``pattern_spans`` column holds the regex matches from `pattern_spans`. ``spans`` also includes
    non-overlapping ``tagger`` predictions, such as ``ann [at] example [dot] org`` or a phone number without
    a country code, if their separators or digit count are plausible for their kind. ``masked_text`` replaces
    each span with a placeholder such as ``<EMAIL>``. The tagger scans every character; pass None to use
    only the regexes.

    A null or empty text has no spans and is left unchanged. Spans with the same start are ordered by
    `KINDS`. Rows are processed independently, without a shuffle, so duplicate rows and null ids are preserved
    and empty input produces empty output. Existing columns with the output names are overwritten.
    """

    def predict(texts: list[str]) -> list[list[Span]]:
        runs_by_text = tagger.spans(texts) if tagger else [[] for _ in texts]
        return [
            list(_filter_plausible_spans(text, runs))
            for text, runs in zip(texts, runs_by_text)
        ]

    return with_spans(docs, pattern_spans, predict)


def mask_pii(docs: DataFrame, tagger: CharacterTagger | None) -> DataFrame:
    """Replace ``text`` with the ``masked_text`` from `find_pii`, leaving other columns unchanged."""
    pii_df = find_pii(docs.select(struct("*").alias("row"), "text"), tagger)
    return unpack_row(pii_df, {"text": col("masked_text")})


def pattern_spans(text: str) -> list[Span]:
    """Return the leftmost regex matches of each kind that pass validation.

    IP octets must be at most 255, card numbers must pass the Luhn check, and phone numbers need 10 to 15 digits.
    """
    return [
        (kind, start, end)
        for kind, start, end in _find_pattern_matches(text)
        if _is_valid(kind, text[start:end])
    ]


def label_spans(docs: DataFrame) -> DataFrame:
    """Build weakly labeled examples for `fit_tagger`: regex matches as positives, unmatched spans as negatives."""

    def extract_batch_examples(texts: pa.Array) -> list[list]:
        return [[list(_extract_examples(text)) for text in decode_utf8(texts)]]

    schema = "examples array<struct<kind: string, before: string, value: string, after: string>>"
    return with_text_columns(
        repartition_if_small(docs), text_or_empty(), schema, extract_batch_examples
    ).select(inline("examples"))


def fit_tagger(
    examples: DataFrame, max_per_kind: int = 1000, n_steps: int = 500, seed: int = 42
) -> CharacterTagger | None:
    """Train the tagger on labeled spans, each with a ``kind``, a ``value`` and the context ``before`` and ``after`` it.

    In addition to `KINDS`, the kinds ``lookalike`` and ``prose`` label negative examples. At most ``max_per_kind``
    distinct examples are sampled per kind, and training augments them with other common formats.
    Returns None if there are no positive examples.
    """
    valid_df = examples.where(
        col("kind").isin(*KINDS, "lookalike", "prose")
        & (length("value") <= _LONGEST_VALUE)
    )
    truncated_df = valid_df.select(
        "kind",
        right(text_or_empty("before"), lit(_CONTEXT)).alias("before"),
        "value",
        left(text_or_empty("after"), lit(_CONTEXT)).alias("after"),
    )
    examples_by_kind: dict[str, list[Row]] = {}
    for example in sorted(
        sample_per_class(truncated_df, "kind", max_per_kind).collect()
    ):
        examples_by_kind.setdefault(example.kind, []).append(example)
    if examples_by_kind.keys().isdisjoint(KINDS):
        return None
    rng = Random(seed)
    strata = list(examples_by_kind.values())
    return train_tagger(
        lambda: _sample_batch(strata, rng), len(KINDS) + 1, n_steps, seed
    )


def _find_pattern_matches(text: str) -> list[Span]:
    if not _has_trigger_char(text):
        return []
    kinds = KINDS if "@" in text else KINDS[1:]
    return [
        (kind, *match.span())
        for kind in kinds
        for match in _PATTERNS[kind].finditer(text)
        if match[1]
    ]


def _has_trigger_char(text: str) -> bool:
    return any(char in text for char in _TRIGGER_CHARS)


def _is_valid(kind: str, value: str) -> bool:
    digits = _NON_DIGITS.sub("", value)
    if kind == "ip":
        return all(
            len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
            for octet in value.split(".")
        )
    if kind == "card":
        return 14 <= len(digits) <= 19 and _luhn_sum(digits) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _luhn_sum(digits: str) -> int:
    return sum(
        sum(divmod(int(digit) << index % 2, 10))
        for index, digit in enumerate(reversed(digits))
    )


def _filter_plausible_spans(
    text: str, runs: Sequence[tuple[int, int, int]]
) -> Iterator[Span]:
    """Expand the tagger's runs to word boundaries and yield those that are plausible for their kind."""
    prev_end = 0
    for tag, start, end in runs:
        if start < prev_end:
            continue
        while start > prev_end and text[start - 1 : start + 1].isalnum():
            start -= 1
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        prev_end = end
        if _is_plausible(KINDS[tag - 1], text[start:end]):
            yield KINDS[tag - 1], start, end


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "email":
        at_match = _SPELLED_AT.search(value, 1)
        return bool(at_match and _SPELLED_DOT.search(value, at_match.end()))
    has_plausible_digit_count = (
        len(_NON_DIGITS.sub("", value)) in _PLAUSIBLE_DIGITS[kind]
    )
    return (
        has_plausible_digit_count
        and not any(map(str.isalpha, value))
        and (kind != "ip" or value.count(".") == 3)
    )


def _extract_examples(text: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield (kind, before, value, after) training examples from a text.

    Context stops at the adjacent match. Matches that are plausible but fail validation are skipped as ambiguous.
    """
    valid = pattern_spans(text)
    plausible = [
        ("", start, end)
        for kind, start, end in _find_pattern_matches(text)
        if _is_plausible(kind, text[start:end])
    ]
    matches = valid + drop_overlapping_spans(plausible, valid)
    negatives = [("prose", len(text) // 2, len(text) // 2 + 1)] if text else []
    if _has_trigger_char(text):
        negatives = [
            ("lookalike", *match.span())
            for match in _HARD_NEGATIVE_PATTERN.finditer(text)
        ]
    spans = [
        ("", 0, 0),
        *sorted(
            matches + drop_overlapping_spans(negatives, matches),
            key=lambda span: span[1],
        ),
        ("", len(text), 0),
    ]
    for (_, _, prev_end), (kind, start, end), (_, next_start, _) in zip(
        spans, spans[1:], spans[2:]
    ):
        if kind:
            yield kind, text[max(prev_end, start - _CONTEXT) : start], text[
                start:end
            ], text[end : min(next_start, end + _CONTEXT)]


def _sample_batch(
    strata: Sequence[Sequence[Row]], rng: Random
) -> tuple[list[str], np.ndarray]:
    texts = []
    tags = np.zeros((_BATCH_SIZE, _TRAINING_WINDOW), np.intp)
    for example_tags in tags:
        kind, before, value, after = rng.choice(rng.choice(strata))
        if kind in KINDS:
            prefix, suffix = rng.choice(_CONTEXT_TEMPLATES).split("{}")
            before, after = before + prefix, suffix + after
            if rng.random() < 0.2:
                kind = "lookalike"
                value = rng.choice(_NON_PII_NUMBERS)
            elif rng.random() < 0.6:
                value = _augment_value(kind, value, rng)[:_TRAINING_WINDOW]
        start = rng.randint(0, _TRAINING_WINDOW - len(value))
        left_context = before.rjust(start)
        texts.append(
            (left_context[len(left_context) - start :] + value + after).ljust(
                _TRAINING_WINDOW
            )[:_TRAINING_WINDOW]
        )
        example_tags[start : start + len(value)] = (
            KINDS.index(kind) + 1 if kind in KINDS else 0
        )
    return texts, tags


def _augment_value(kind: str, value: str, rng: Random) -> str:
    digits = _NON_DIGITS.sub("", value)
    if kind == "email":
        separator_format = rng.choice([" [{}] ", "[{}]", " ({}) ", "({})"])
        local_part, _, domain = value.partition("@")
        domain = rng.choice(
            [domain, f"{rng.choice(domain.split('.'))}.{rng.choice(_COMMON_DOMAINS)}"]
        )
        dot, at = rng.choice(
            [
                (".", "@"),
                (".", separator_format.format("at")),
                (separator_format.format("dot"), separator_format.format("at")),
            ]
        )
        return f"{local_part}{at}{domain}".replace(".", dot)
    if kind == "ip":
        return value.replace(".", rng.choice([".", "[.]"]))
    if kind == "card":
        return rng.choice(["", " ", "-", "."]).join(re.findall("..?.?.?", digits))
    phone_format = rng.choice(
        ["({}) {}-{}", "{}-{}-{}", "{}.{}.{}", "0{} {} {}", "+1 {} {} {}"]
    )
    return phone_format.format(digits[-10:-7], digits[-7:-4], digits[-4:])
