"""Brute-force reference implementations of the operators."""

from __future__ import annotations

import itertools
import re
from collections import Counter
from collections.abc import Callable


def flags_to_spans(flags) -> tuple[tuple[int, int], ...]:
    return tuple(match.span() for match in re.finditer(b"\x01+", bytes(flags)))


def remove_repeated_substrings(texts: list[str | None], window: int) -> list[tuple]:
    """Return the removed spans and the remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + window] for text in encoded for i in range(len(text) - window + 1)
    )
    results = []
    for text in encoded:
        mask = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                mask[i : i + window] = b"\x01" * window
        results.append(
            (
                flags_to_spans(mask),
                bytes(byte for byte, is_removed in zip(text, mask) if not is_removed),
            )
        )
    return results


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    )


def is_similar(left: frozenset, right: frozenset, threshold_pct: int) -> bool:
    n_shared = len(left & right)
    return n_shared > 0 and 100 * n_shared >= threshold_pct * (
        len(left) + len(right) - n_shared
    )


def classes(
    ids: list[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple]:
    """Return each row's degree and the smallest ID in its connected component."""
    n_links = [0] * len(ids)
    components = [{row} for row in range(len(ids))]
    for i, j in itertools.combinations(range(len(ids)), 2):
        if is_linked(i, j):
            n_links[i] += 1
            n_links[j] += 1
            if components[i] is not components[j]:
                merged = components[i] | components[j]
                for row in merged:
                    components[row] = merged
    min_ids = (
        min((ids[row] for row in component if ids[row] is not None), default=None)
        for component in components
    )
    return list(zip(n_links, min_ids))


def find_base_secrets(
    text: str | None, whole_match: bool = False
) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each value, or whole match, found by the three trusted rules, sorted by start."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    secrets = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def contamination(text: str | None, items: list[tuple], window: int = 13) -> tuple:
    """Return the text's word count, its contaminated word spans and the IDs of the matching benchmark items."""

    def tokenize(raw_text: str | None) -> tuple:
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
            )
        )

    ngram_index = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for i in range(max(len(words) - window + 1, bool(words))):
            ngram_index.setdefault(words[i : i + window], set()).add(item_id)
    words = tokenize(text)
    match_mask = bytearray(len(words))
    matched_ids = set()
    for size in set(map(len, ngram_index)):
        for i in range(len(words) - size + 1):
            if words[i : i + size] in ngram_index:
                match_mask[i : i + size] = b"\x01" * size
                matched_ids |= ngram_index[words[i : i + size]]
    return len(words), flags_to_spans(match_mask), tuple(sorted(matched_ids - {None}))
