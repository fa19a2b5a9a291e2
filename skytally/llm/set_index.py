"""A per-task inverted index for set similarity joins that shares computation between similar sets.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging set relations in exact set similarity join" (2017).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from skytally.llm.arrays import change_mask, distinct, lengths_to_offsets, ranges

# Maximum Jaccard distance, in percent, at which a set's matches are derived from another set's probe.
MAX_DERIVED_DISTANCE = 15


class SetIndex:
    """An inverted index from tokens to the sets that contain them.

    Set ``i`` has ``sizes[i]`` tokens, but only the ``lengths[i]`` it shares with other sets appear in ``tokens``.
    All sets use the same global token order, in which the omitted tokens come first. Each token's posting list
    is split into blocks by set size, and each block is sorted by the token's position within the set.
    """

    def __init__(self, sizes: np.ndarray, lengths: np.ndarray, tokens: np.ndarray):
        self._sizes = sizes
        self._lengths = lengths
        self._offsets = lengths_to_offsets(lengths)
        vocabulary, self._tokens = np.unique(tokens, return_inverse=True)
        self._marks = np.zeros(len(vocabulary), bool)

        set_ids = np.repeat(np.arange(len(sizes)), lengths)
        positions = ranges(sizes - lengths, lengths)
        block_keys = (self._tokens << 32) | sizes[set_ids]
        order = np.lexsort((positions, block_keys))
        block_keys = block_keys[order]
        is_block_start = change_mask(block_keys)
        self._entries = set_ids[order]
        self._entry_keys = ((np.cumsum(is_block_start) - 1) << 32) | positions[order]
        self._block_starts = np.append(np.flatnonzero(is_block_start), len(order))
        self._block_sizes = block_keys[is_block_start] & 0xFFFFFFFF
        self._first_block = np.searchsorted(
            block_keys[is_block_start] >> 32, np.arange(len(vocabulary) + 1)
        )

    def answers(
        self, queries: list[int], min_percent: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each query with the other sets whose Jaccard similarity to it is at least ``min_percent``.

        Jaccard distance satisfies the triangle inequality, so probing with the threshold lowered by some distance
        also finds all matches for the sets within that distance of the pivot. Those sets need no separate probe.
        """
        distance = min(MAX_DERIVED_DISTANCE, min_percent - 1)
        is_pending = np.zeros(len(self._sizes), bool)
        is_pending[queries] = True
        for pivot in queries:
            if not is_pending[pivot]:
                continue
            candidates = self.probe(pivot, min_percent - distance)
            overlaps = self._overlaps(pivot, candidates)
            is_derivable = self._similar(
                pivot, candidates, overlaps, 100 - distance
            ) | (candidates == pivot)
            for query in candidates[is_derivable & is_pending[candidates]]:
                is_pending[query] = False
                derived = (
                    overlaps
                    if query == pivot
                    else overlaps + self._overlap_changes(pivot, query)[candidates]
                )
                yield query, candidates[
                    self._similar(query, candidates, derived, min_percent)
                    & (candidates != query)
                ]

    def probe(self, query: int, min_percent: int) -> np.ndarray:
        """Return ``query`` and the candidate sets that pass the prefix, length and positional filters."""
        size = self._sizes[query]
        tokens = self._tokens_of(query)
        suffix_lengths = np.arange(len(tokens), 0, -1)
        prefix = tokens[100 * suffix_lengths >= min_percent * size]
        n_blocks = self._first_block[prefix + 1] - self._first_block[prefix]
        blocks = ranges(self._first_block[prefix], n_blocks)
        min_overlap = -(
            -min_percent * (size + self._block_sizes[blocks]) // (100 + min_percent)
        )
        max_position = self._block_sizes[blocks] - min_overlap
        can_match = (
            min_overlap <= np.repeat(suffix_lengths[: len(prefix)], n_blocks)
        ) & (max_position >= 0)
        blocks = blocks[can_match]
        max_position = max_position[can_match]
        # Each block is sorted by token position, so skip all entries past max_position.
        starts = self._block_starts[blocks]
        ends = np.searchsorted(
            self._entry_keys, (blocks << 32) | max_position, side="right"
        )
        return distinct(np.append(self._entries[ranges(starts, ends - starts)], query))

    def _tokens_of(self, set_id: int) -> np.ndarray:
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def _held_by(self, set_id: int, tokens: np.ndarray) -> np.ndarray:
        self._marks[self._tokens_of(set_id)] = True
        in_set = self._marks[tokens]
        self._marks[self._tokens_of(set_id)] = False
        return in_set

    def _overlaps(self, set_id: int, other_ids: np.ndarray) -> np.ndarray:
        in_set = self._held_by(
            set_id,
            self._tokens[ranges(self._offsets[other_ids], self._lengths[other_ids])],
        )
        return np.add.reduceat(
            in_set, lengths_to_offsets(self._lengths[other_ids])[:-1], dtype=np.int64
        )

    def _overlap_changes(self, pivot: int, query: int) -> np.ndarray:
        """Return each set's overlap with ``query`` minus its overlap with ``pivot``, using only the differing tokens."""

        def count_difference_overlaps(left: int, right: int) -> np.ndarray:
            difference = self._tokens_of(left)[
                ~self._held_by(right, self._tokens_of(left))
            ]
            starts, ends = (
                self._block_starts[self._first_block[token]]
                for token in (difference, difference + 1)
            )
            return np.bincount(
                self._entries[ranges(starts, ends - starts)], minlength=len(self._sizes)
            )

        return count_difference_overlaps(query, pivot) - count_difference_overlaps(
            pivot, query
        )

    def _similar(
        self, set_id: int, other_ids: np.ndarray, overlaps: np.ndarray, min_percent: int
    ) -> np.ndarray:
        return 100 * overlaps >= min_percent * (
            self._sizes[set_id] + self._sizes[other_ids] - overlaps
        )
