from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.chunk_dedup import GEARS, Chunker, remove_repeated_chunks
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, edge_case_documents, make_text


def chunked(text: bytes, chunker: Chunker = Chunker()) -> list[bytes]:
    ((offsets, _),) = chunker.chunks([text])
    return [text[start:end] for start, end in pairwise(offsets)]


def test_chunk_boundaries_match_bytewise_gear_hash():
    text = make_text(2000, 1).encode()
    expected = [b""]
    rolling_hash = 0
    for byte in text:
        if len(expected[-1]) >= 16 and rolling_hash >> 12 == 0:
            expected.append(b"")
        expected[-1] += bytes([byte])
        rolling_hash = (2 * rolling_hash + int(GEARS[byte])) % 2**16
    assert chunked(text) == expected


@settings(max_examples=100, deadline=None, database=None)
@given(st.lists(st.text("aé中😀 ", max_size=200), min_size=1, max_size=4))
def test_chunks_are_valid_utf8_size_bounded_and_batch_independent(texts):
    chunker = Chunker(max_bytes=24)
    encoded = [text.encode() for text in texts]
    for text, (offsets, _) in zip(encoded, chunker.chunks(encoded)):
        unbatched_chunks = chunked(text, chunker)
        assert "".join(chunk.decode() for chunk in unbatched_chunks) == text.decode()
        assert np.diff(offsets).tolist() == [len(chunk) for chunk in unbatched_chunks]
        assert all(16 <= len(chunk) <= 24 for chunk in unbatched_chunks[:-1])


def test_insertion_changes_only_nearby_chunks():
    text = make_text(2000, 1).encode()
    assert (
        len(set(chunked(text[:500] + b"inserted" + text[500:])) - set(chunked(text)))
        <= 4
    )


def test_dedup_matches_brute_force_and_keeps_first_occurrences_and_short_phrases(spark):
    passage = make_text(55, "passage")
    phrase = make_text(15, "phrase")
    rows = [
        (i, f"{make_text(i, i)} {passage} {make_text(40, -i - 1)}")
        for i in range(1, 30)
    ]
    rows += [
        (100 + i, f"{make_text(30, f'a{i}')} {phrase} {make_text(30, f'b{i}')}")
        for i in range(5)
    ]
    rows += [
        (200, f"{make_text(70, 'twice')} é {make_text(70, 'twice')}"),
        (None, passage),
        *edge_case_documents(),
    ]

    def rank(doc_id: int | None) -> float:
        return float("inf") if doc_id is None else doc_id

    min_ranks, expected = {}, Counter()
    for doc_id, text in sorted(rows, key=lambda row: rank(row[0])):
        data, seen, flags = (text or "").encode(), set(), bytearray()
        for chunk in chunked(data):
            flags += bytes(
                [
                    min_ranks.setdefault(chunk, rank(doc_id)) < rank(doc_id)
                    or chunk in seen
                ]
            ) * len(chunk)
            seen.add(chunk)
        removed = tuple(
            span
            for span in brute_force.flags_to_spans(flags)
            if span[1] - span[0] >= 150
        )
        for start, end in reversed(removed):
            data = data[:start] + data[end:]
        expected[doc_id, text and data.decode(), removed, "theirs"] += 1

    result = to_multiset(
        remove_repeated_chunks(documents(spark, rows)),
        "doc_id",
        "text",
        "removed",
        "digest",
    )
    assert result == expected
    assert {doc_id for doc_id, _, removed, _ in result if removed} == {
        *range(2, 30),
        200,
        None,
        -3,
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_chunks(documents(spark, [])).collect() == []
