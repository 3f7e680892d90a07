"""Reference implementations of the corpus operators, written for clarity rather than performance."""

import re
from collections import Counter
from itertools import combinations

import numpy as np
import regex
import xxhash


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def find_repeated_ngram_words(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }
    return [words[position] for position in positions]


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    duplicate_lines = [
        line for index, line in enumerate(lines) if line in lines[:index]
    ]
    return {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": len("".join(split_words(" ".join(duplicate_lines)))),
        "n_repeat_words": len(find_repeated_ngram_words(words, 3)),
        **{
            f"dup_{n}gram_chars": len("".join(find_repeated_ngram_words(words, n)))
            for n in (3, 5, 7, 10)
        },
    }


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        pair
        for pair in combinations(fingerprints, 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= max_distance
    ]


def shingles(text, widths=(5,)):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    return {
        tuple(words[start : start + n])
        for n in widths
        for start in range(max(len(words) - n + 1, 1))
        if words
    }


def reference_contamination(doc_rows, benchmark_rows):
    item_shingle_sets = [
        (item_id, shingles(text)) for item_id, text in set(benchmark_rows)
    ]
    widths = {
        len(shingle)
        for _, item_shingles in item_shingle_sets
        for shingle in item_shingles
    }
    return [
        (
            doc_id,
            item_id,
            len(item_shingles),
            len(item_shingles & doc_shingles),
            len(item_shingles & doc_shingles) / len(item_shingles),
        )
        for doc_id, doc_shingles in [
            (doc_id, shingles(text, widths)) for doc_id, text in set(doc_rows)
        ]
        for item_id, item_shingles in item_shingle_sets
        if item_shingles
        and 5 * len(item_shingles & doc_shingles) >= 4 * len(item_shingles)
    ]


def passes_luhn(digits):
    doubled = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
    return (
        sum(map(int, digits[-1::-2]))
        + sum(doubled[int(digit)] for digit in digits[-2::-2])
    ) % 10 == 0


def reference_pii_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 10 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def reference_secret_spans(text):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]


def reference_substring_dedup(rows, min_length):
    """Yield the byte spans to remove and the remaining bytes for each row."""
    ranked_docs = [
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, data in sorted(ranked_docs):
        for start in range(len(data) - min_length + 1):
            min_rank_by_window.setdefault(data[start : start + min_length], rank)
    for rank, data in ranked_docs:
        removal_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if min_rank_by_window[data[start : start + min_length]] < rank:
                removal_mask[start : start + min_length] = True
        boundaries = np.flatnonzero(
            np.diff(removal_mask, prepend=False, append=False)
        ).tolist()
        yield list(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(
            data, np.uint8
        )[~removal_mask].tobytes()
