"""Secret detection using strict regex patterns, plus formats inferred from labelled credentials to improve recall."""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from statistics import median

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline, isnotnull, when

from tabsift.llm.frames import (
    sample_per_class,
    repartition_if_small,
    text_or_empty,
    with_text_columns,
)
from tabsift.llm.kernels.automata import Automaton, learn_automaton
from tabsift.llm.spans import Span, drop_overlapping_spans, decode_utf8, with_spans

KINDS = ("assign", "access", "hex")
ORDINARY = "ordinary"

_ASSIGNMENT = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_ACCESS_KEY = re.compile("(AKIA[A-Z0-9]{16,})")
_HEX_KEY = re.compile("([0-9a-f][0-9a-f]{23,})")
_MIN_VALUE_LENGTH = 6
_TOKEN = re.compile(f"[A-Za-z0-9+/_.-]{{{_MIN_VALUE_LENGTH},}}={{0,2}}")
_KEY_CHARS = frozenset(string.ascii_letters + string.digits + "+/_-")
_LONG_TOKEN_LENGTH = 16
_MAX_EXAMPLE_LENGTH = 256
# Non-secret tokens are grouped by the first pattern they match, so that short words do not dominate training.
_ORDINARY_TOKEN_PATTERNS = {
    ORDINARY: re.compile(f"[A-Za-z0-9+/_-]{{{_LONG_TOKEN_LENGTH},}}={{0,2}}"),
    f"{ORDINARY} short": re.compile("[A-Za-z0-9+/_-]+={0,2}"),
    f"{ORDINARY} punctuated": re.compile("[!-~]*"),
}


@dataclass(frozen=True)
class SecretFormats:
    """Learned automata: one per credential kind, with its median bits per character, and one per non-secret shape.

    ``runs`` holds the candidate regexes, each paired with the punctuation to strip from both ends of a match.
    """

    formats: dict[str, tuple[Automaton, float]]
    ordinary: dict[str, Automaton]
    runs: set[tuple[re.Pattern, str]]
    min_evidence: float
    max_surprise: float

    def candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each candidate token, excluding surrounding sentence punctuation."""
        for pattern, punctuation in self.runs:
            for match in pattern.finditer(text):
                if pattern.fullmatch(stripped := match[0].strip(punctuation)):
                    start = match.end() - len(match[0].lstrip(punctuation))
                    yield start, start + len(stripped)

    def kind_of(self, candidate: str) -> str | None:
        """Return the most likely kind if the candidate is typical of it and far less likely to be a non-secret."""
        shape = next(
            name
            for name, pattern in _ORDINARY_TOKEN_PATTERNS.items()
            if pattern.fullmatch(candidate)
        )
        best_kind = None
        threshold = self.ordinary[shape].log_likelihood(candidate) + self.min_evidence
        for kind, (automaton, median_bits) in self.formats.items():
            log_likelihood = automaton.log_likelihood(candidate)
            if log_likelihood > threshold and -log_likelihood <= (
                median_bits + self.max_surprise
            ) * len(candidate):
                best_kind, threshold = kind, log_likelihood
        return best_kind


def find_secrets(docs: DataFrame, formats: SecretFormats) -> DataFrame:
    """Scan the full text of each document for credentials and add span and masked text columns.

    ``pattern_spans`` holds the regex matches from `pattern_spans`. ``spans`` also includes every other
    candidate that ``formats`` recognises, and ``masked_text`` replaces each span with a placeholder such as
    ``<HEX>``. A candidate may be as short as the credentials a format was trained on, and may contain any of
    their characters. When candidates overlap, the longest is reported.

    Null or empty text has no spans and is left unchanged. Ties between formats go to the first by name.
    Rows are processed independently, without a shuffle, so duplicate rows and null ids pass through and
    empty input gives empty output. Existing columns with the output names are overwritten.
    """

    def predict_spans(texts: list[str]) -> Iterator[list[Span]]:
        classify = cache(formats.kind_of)
        for text in texts:
            candidates = formats.candidates(text)
            spans = [
                (kind, start, end)
                for start, end in candidates
                if (kind := classify(text[start:end]))
            ]
            yield (
                _select_longest_spans(
                    drop_overlapping_spans(spans, pattern_spans(text)), len(text)
                )
                if spans
                else []
            )

    return with_spans(docs, pattern_spans, lambda texts: list(predict_spans(texts)))


def pattern_spans(text: str) -> list[Span]:
    """Find assignments of 6+ characters to a name like ``password``, access key ids, and strings of 24+ hex digits."""
    return [(kind, *match.span()) for kind, match in _find_pattern_matches(text)]


def label_credentials(docs: DataFrame) -> DataFrame:
    """Build weakly labelled examples for `fit_formats`: regex matches as positives and other tokens as negatives."""

    def extract_examples(text: str, seen: set[str]) -> list[tuple[str, str]]:
        matches = list(_find_pattern_matches(text))
        tokens = set()
        secret_spans = [(kind, *match.span()) for kind, match in matches]
        for pattern in (_TOKEN, _ORDINARY_TOKEN_PATTERNS[ORDINARY]):
            if secret_spans:
                negatives = drop_overlapping_spans(
                    [(ORDINARY, *match.span()) for match in pattern.finditer(text)],
                    secret_spans,
                )
                tokens.update(text[start:end] for _, start, end in negatives)
            else:
                tokens.update(pattern.findall(text))
        new_tokens = tokens - seen
        seen |= new_tokens
        return [(kind, match[1]) for kind, match in matches] + [
            (ORDINARY, token) for token in sorted(new_tokens)
        ]

    def label_batch(texts: pa.Array) -> list[list]:
        seen: set[str] = set()
        return [[extract_examples(text, seen) for text in decode_utf8(texts)]]

    schema = "examples array<struct<kind: string, value: string>>"
    return with_text_columns(
        repartition_if_small(docs), text_or_empty(), schema, label_batch
    ).select(inline("examples"))


def fit_formats(
    examples: DataFrame,
    max_per_kind: int = 1000,
    min_evidence: float = 16,
    max_surprise: float = 1,
) -> SecretFormats:
    """Infer a format for each ``kind`` from at most ``max_per_kind`` of its distinct ``value`` strings.

    The `ORDINARY` kind holds non-secret tokens. A candidate's log-likelihood under a format must exceed that
    under the non-secret model by ``min_evidence`` bits, and its surprisal may be at most ``max_surprise`` bits
    per character above the median of the format's examples. Valid examples have a non-null kind and 1 to 256
    printable ASCII characters without spaces. Without any credential examples, the model detects nothing.
    """
    valid_df = examples.where(
        isnotnull("kind") & col("value").rlike(rf"\A[!-~]{{1,{_MAX_EXAMPLE_LENGTH}}}\z")
    )
    shape_cases = [
        when(col("value").rlike(rf"\A{regex.pattern}\z"), name)
        for name, regex in _ORDINARY_TOKEN_PATTERNS.items()
    ]
    kind_col = (
        when(col("kind") == ORDINARY, coalesce(*shape_cases))
        .otherwise(col("kind"))
        .alias("kind")
    )
    values_by_kind: dict[str, list[str]] = {}
    for kind, value in sorted(
        sample_per_class(
            valid_df.select(kind_col, "value"), "kind", max_per_kind
        ).collect()
    ):
        values_by_kind.setdefault(kind, []).append(value)
    negatives_by_shape = {
        name: values_by_kind.pop(name, []) for name in _ORDINARY_TOKEN_PATTERNS
    }
    all_negatives = [
        value for values in negatives_by_shape.values() for value in values
    ]
    ordinary_automata = {
        name: learn_automaton(values or all_negatives)
        for name, values in negatives_by_shape.items()
    }
    formats, candidate_patterns = {}, set()
    for kind, values in values_by_kind.items():
        automaton = learn_automaton(values)
        formats[kind] = automaton, median(
            -automaton.log_likelihood(value) / len(value) for value in values
        )
        candidate_patterns |= _build_candidate_patterns(values)
    return SecretFormats(
        formats, ordinary_automata, candidate_patterns, min_evidence, max_surprise
    )


def _build_candidate_patterns(values: Sequence[str]) -> set[tuple[re.Pattern, str]]:
    """Build regexes for tokens like these credentials: one that includes their punctuation, one that splits on it."""
    unpadded = [re.sub("={1,2}$", "", value) or value for value in values]
    min_length = min(_LONG_TOKEN_LENGTH, *map(len, unpadded))
    boundary_chars = {value[index] for value in values for index in (0, -1)}
    patterns = set()
    for punctuation in ("", "".join(sorted(set("".join(unpadded)) - _KEY_CHARS))):
        char_class = f"[{re.escape(''.join(sorted(_KEY_CHARS)) + punctuation)}]"
        pattern = re.compile(f"(?<!{char_class}){char_class}{{{min_length},}}={{0,2}}")
        # If a credential starts or ends with a punctuation character, try both stripping and keeping it.
        patterns |= {
            (pattern, punctuation),
            (pattern, "".join(sorted(set(punctuation) - boundary_chars))),
        }
    return patterns


def _select_longest_spans(spans: Sequence[Span], n_chars: int) -> list[Span]:
    """Greedily select non-overlapping spans, longest first."""
    selected, covered = [], bytearray(n_chars)
    for kind, start, end in sorted(
        spans, key=lambda span: (span[1] - span[2], span[1])
    ):
        if covered.find(1, start, end) < 0:
            covered[start:end] = b"\1" * (end - start)
            selected.append((kind, start, end))
    return selected


def _find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    """Yield ``(kind, match)`` for each regex match. The first capture group is the credential itself."""
    if ":" in text or "=" in text:
        yield from (
            ("assign", match)
            for match in _ASSIGNMENT.finditer(text)
            if len(match[1]) >= _MIN_VALUE_LENGTH
        )
    yield from (("access", match) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", match) for match in _HEX_KEY.finditer(text))
