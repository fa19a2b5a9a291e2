from __future__ import annotations

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skytally.llm.induced_sorting import sorted_suffixes
from skytally.llm.spilling import SpillingQueue, Workspace, sort_by_key
from skytally.llm.suffix_dedup import (
    ShardingConfig,
    split_at_anchors,
    remove_repeated_strings,
)
from tests.llm import brute_force
from tests.llm.corpora import to_multiset, documents, edge_case_documents, make_text


class MeteredWorkspace(Workspace):
    """Workspace that counts spilled bytes before compression."""

    spilled_bytes = 0

    def spill(self, arrays):
        self.spilled_bytes += sum(array.nbytes for array in arrays)
        return super().spill(arrays)


def collect_sorted_suffixes(
    text: bytes, max_common: int, workspace: Workspace
) -> tuple[list[int], list[int]]:
    _, batches = sorted_suffixes(
        [np.frombuffer(text, np.uint8)], 256, max_common, workspace
    )
    return tuple(np.concatenate(parts).tolist() for parts in zip(*batches))


def assert_sorted_with_common_prefixes(
    text: bytes, max_common: int, positions: list[int], lcp_lengths: list[int]
) -> None:
    assert positions == sorted(
        range(len(text) + 1), key=lambda start: text[start:], reverse=True
    )
    prefixes = [text[start : start + max_common] for start in positions]
    assert lcp_lengths[1:] == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(
    unit=st.lists(st.sampled_from(b"ab\x00\xff"), max_size=50).map(bytes),
    repeats=st.integers(1, 4),
    max_common=st.sampled_from([3, 40, 200]),
    memory_bytes=st.sampled_from([400, 2000, 1 << 20]),
)
def test_suffix_and_lcp_arrays_match_naive_sort(
    tmp_path_factory, unit, repeats, max_common, memory_bytes
):
    with Workspace(tmp_path_factory.mktemp("sort").as_uri(), memory_bytes) as workspace:
        result = collect_sorted_suffixes(unit * repeats, max_common, workspace)
    assert_sorted_with_common_prefixes(unit * repeats, max_common, *result)


def test_sort_spills_above_memory_limit_and_removes_spill_files(tmp_path):
    text = (make_text(1500, 1) + make_text(700, 1)).encode()
    with MeteredWorkspace(tmp_path.as_uri(), memory_bytes=len(text) // 2) as workspace:
        result = collect_sorted_suffixes(text, 200, workspace)
        assert workspace.spilled_bytes > 10 * workspace.memory_bytes
        assert not list(tmp_path.glob("*/*"))
    assert_sorted_with_common_prefixes(text, 200, *result)
    assert not list(tmp_path.iterdir())


def test_queue_spills_and_preserves_insertion_order_for_equal_keys(tmp_path):
    tuples = np.array(
        [np.random.default_rng(0).integers(20, size=5000), np.arange(5000)]
    )
    with MeteredWorkspace(tmp_path.as_uri(), memory_bytes=4000) as workspace:
        queue = SpillingQueue(workspace, np.array([0, 1, 2, 10, 20]), batch_size=100)
        popped = []
        for batch in np.split(tuples, 50, axis=1):
            queue.push(sort_by_key(batch))
        assert workspace.spilled_bytes >= tuples.nbytes - 4000 and list(
            tmp_path.glob("*/*")
        )
        while queue:
            popped.append(queue.pop()[0])
        assert not list(tmp_path.glob("*/*"))
    assert np.hstack(popped).T.tolist() == sorted(tuples.T.tolist())


def test_every_window_lies_in_exactly_one_segment():
    texts = [
        b"",
        make_text(300, 1).encode(),
        b"short",
        b"ab" * 200,
        b"z" * 64,
        make_text(100, 2).encode(),
    ]
    for text, segments in zip(texts, split_at_anchors(texts, 64).to_pylist()):
        starts = [
            segment["at"] + offset
            for segment in segments
            for offset in range(segment["length"] - 63)
        ]
        assert starts == list(range(len(text) - 63))


def build_corpus() -> list[tuple]:
    passage = make_text(80, "passage")
    exact_window = make_text(50, "exact")[:200]
    too_short = make_text(50, "short")[:199]
    split_text = make_text(60, "split")
    texts = [
        *(
            f"{make_text(20 + i, i)} {passage[i * 7 :]} {make_text(30, -i)}"
            for i in range(12)
        ),
        f"<{exact_window}>",
        f"[{exact_window}]",
        f"<{too_short}>",
        f"[{too_short}]",
        too_short,
        f"{make_text(50, 'twice')} and {make_text(50, 'twice')}",
        "abc" * 67 + "ab",
        "xyz" * 67 + "x",
        split_text,
        split_text[:180],
        split_text[180:360],
        "é" + "ü" * 50 + make_text(20, "bytes"),
        "©" + "ü" * 50 + make_text(20, "bytes"),
    ]
    return [*enumerate(texts), *edge_case_documents()]


@pytest.mark.parametrize(
    "window, sharding",
    [
        (200, ShardingConfig()),
        (200, ShardingConfig(shard_bytes=900, memory_bytes=4000)),
        (40, ShardingConfig()),
    ],
    ids=["default", "hot anchors and spills", "short window"],
)
def test_removed_bytes_match_brute_force(spark, window, sharding):
    rows = build_corpus()
    expected = brute_force.remove_repeated_substrings(
        [text for _, text in rows], window
    )
    actual = to_multiset(
        remove_repeated_strings(documents(spark, rows), window, sharding),
        "doc_id",
        "removed",
        "kept",
    )
    assert sorted(actual.elements(), key=repr) == sorted(
        ((row[0], *result) for row, result in zip(rows, expected)), key=repr
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
