"""External-memory induced suffix sorting (SA-IS) with longest common prefix (LCP) lengths.

A suffix is *S-type* if it is smaller than the next suffix in the text, and *L-type* otherwise. An *LMS* (leftmost
S-type) suffix, or valley, is an S-type suffix preceded by an L-type one. Given the sorted LMS suffixes, an
ascending scan places all L-type suffixes and a descending scan all S-type ones, with each suffix inducing its
predecessor (Nong, Zhang and Chan, 2009). The LMS suffixes are sorted by the same two scans, recursing to break ties.

As in Bingmann, Fischer and Osipov (2013), a scan does not write into a suffix array. It pops (key, position, LCP)
tuples from a disk-backed priority queue and pushes the tuples that they induce.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from skytally.llm.arrays import change_mask
from skytally.llm.spilling import SpillingQueue, Workspace, sort_by_key, stable_argsort

_KEY, _POSITION, _COMMON = range(3)
_UNKNOWN = -1
_INITIAL_COMPARE_LENGTH = 16
_WORKING_BYTES_PER_TUPLE = 128


def sorted_suffixes(
    blocks: Iterable[np.ndarray],
    alphabet_size: int,
    max_common: int,
    workspace: Workspace,
) -> tuple[int, Iterator[tuple[np.ndarray, np.ndarray]]]:
    """Return the length of a text and its suffixes in descending order, ending with the empty suffix.

    The text is given as blocks of symbols less than ``alphabet_size``. Suffixes are yielded in batches of
    positions and LCP lengths, each relative to the previous suffix in the output and capped at ``max_common``.
    """

    def iter_blocks_with_sentinel() -> Iterator[np.ndarray]:
        yield from (block.astype(np.uint16) + 1 for block in blocks)
        yield np.zeros(1 + max_common)

    symbols = workspace.concatenate(iter_blocks_with_sentinel(), np.uint16)
    length = len(symbols) - max_common
    level = _RecursionLevel(
        symbols, length, np.arange(2 * alphabet_size + 3), max_common, workspace
    )
    return length - 1, (
        (tuples[_POSITION], tuples[_COMMON]) for tuples in level.suffixes()
    )


class _RecursionLevel:
    """One SA-IS recursion level over ``symbols[:length]``, in which only the last symbol is the sentinel 0.

    A suffix's key is twice its first symbol, plus one if it is S-type. ``bands`` range-partition the keys for the
    queue. LCP lengths are tracked only if ``max_common`` is positive, in which case each key needs its own band.
    """

    def __init__(
        self,
        symbols: np.ndarray,
        length: int,
        bands: np.ndarray,
        max_common: int,
        workspace: Workspace,
    ):
        self._symbols = symbols
        self._length = length
        self._bands = bands
        self._max_common = max_common
        self._workspace = workspace
        self._batch_size = max(workspace.memory_bytes // _WORKING_BYTES_PER_TUPLE, 1)
        self._dtype = np.int32 if length < 2**30 else np.int64
        self._keys = self._classify()

    def suffixes(self) -> Iterator[np.ndarray]:
        """Return batches of tuples for all suffixes, in descending order."""
        lms_positions = self._workspace.concatenate(
            (
                self._valleys_among(np.arange(block.start, block.stop))
                for block in self._blocks(self._length)
            ),
            self._dtype,
        )
        return self._induce(
            self._in_order(lms_positions), with_common=self._max_common > 0
        )

    def _blocks(self, length: int) -> list[slice]:
        return [
            slice(start, min(start + self._batch_size, length))
            for start in range(0, length, self._batch_size)
        ]

    def _classify(self) -> np.ndarray:
        keys = self._workspace.zeros(
            self._length, np.int16 if self._bands[-1] < 2**15 else self._dtype
        )
        keys[-1] = 1
        for block in reversed(self._blocks(self._length - 1)):
            symbols = self._symbols[block]
            next_symbols = self._symbols[block.start + 1 : block.stop + 1]
            # Within a run of equal symbols, every suffix has the same type as the last one.
            run_ends = np.append(np.flatnonzero(symbols != next_symbols), len(symbols))
            is_s_type = np.append(symbols < next_symbols, keys[block.stop] & 1)[
                run_ends
            ]
            keys[block] = (
                2 * symbols + np.repeat(is_s_type, np.diff(run_ends, prepend=-1))[:-1]
            )
        return keys

    def _valleys_among(self, positions: np.ndarray) -> np.ndarray:
        return positions[self._is_valley(positions)]

    def _is_valley(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._keys.take(positions) & ~self._keys.take(positions - 1) & 1 == 1
        ) | (positions == self._length - 1)

    def _in_order(self, lms_positions: np.ndarray) -> np.ndarray:
        """Sort the LMS suffixes by ranking their LMS substrings, recursing on the string of ranks if there are ties."""
        batches = (
            self._valleys_among(tuples[_POSITION])
            for tuples in self._induce(lms_positions, with_common=False)
        )
        sorted_lms = self._workspace.concatenate(batches, self._dtype)[::-1]

        ranks = self._workspace.zeros(self._length // 2 + 1, self._dtype)
        last_rank, bands = 0, {0}
        for block in self._blocks(len(sorted_lms) - 1):
            positions = sorted_lms[1:][block]
            block_ranks = last_rank + np.cumsum(
                ~self._agree_to_next_valley(sorted_lms[block], positions)
            )
            ranks[positions // 2] = block_ranks
            last_rank = int(block_ranks[-1])
            # A rank that may continue into the next block gets its own bands, so no multi-key band exceeds a block.
            bands.update(range(2 * last_rank, 2 * last_rank + 3))
        if last_rank == len(sorted_lms) - 1:
            return sorted_lms

        rank_batches = (
            ranks[lms_positions[block] // 2]
            for block in self._blocks(len(lms_positions))
        )
        reduced = self._workspace.concatenate(rank_batches, self._dtype)
        next_level = _RecursionLevel(
            reduced, len(reduced), np.array(sorted(bands)), 0, self._workspace
        )
        descending = (
            lms_positions[tuples[_POSITION]] for tuples in next_level.suffixes()
        )
        return self._workspace.concatenate(descending, self._dtype)[::-1]

    def _agree_to_next_valley(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_equal = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        prev_is_l_type = np.zeros(len(left), bool)
        while len(pairs):
            key = self._keys.take(left)
            keys_match = key == self._keys.take(right)
            is_s_type = key & 1 == 1
            is_equal[pairs[keys_match & prev_is_l_type & is_s_type]] = True
            active = np.flatnonzero(keys_match & ~(prev_is_l_type & is_s_type))
            pairs = pairs[active]
            left = left[active] + 1
            right = right[active] + 1
            prev_is_l_type = ~is_s_type[active]
        return is_equal

    def _induce(
        self, lms_positions: np.ndarray, with_common: bool
    ) -> Iterator[np.ndarray]:
        """Run both induction scans. The descending scan uses complemented keys, so both pop the smallest key first."""
        n_fields = 3 if with_common else 2

        def iter_lms_seeds() -> Iterator[np.ndarray]:
            for block in self._blocks(len(lms_positions)):
                tuples = np.full(
                    (n_fields, block.stop - block.start), _UNKNOWN, self._dtype
                )
                tuples[_KEY], tuples[_POSITION] = (
                    self._keys.take(lms_positions[block]),
                    lms_positions[block],
                )
                yield sort_by_key(tuples)

        l_type = (
            tuples.compress(tuples[_KEY] & 1 == 0, axis=1)
            for tuples in self._scan(iter_lms_seeds(), self._bands, 0)
        )
        reversed_l_type = self._workspace.last_first(
            tuples for tuples in l_type if tuples.size
        )

        def iter_descending_seeds() -> Iterator[np.ndarray]:
            for ascending in reversed_l_type:
                tuples = ascending[:, ::-1].copy()
                tuples[_KEY] = ~tuples[_KEY]
                if with_common:
                    tuples[_COMMON] = np.where(
                        change_mask(tuples[_KEY]), _UNKNOWN, np.roll(tuples[_COMMON], 1)
                    )
                yield tuples
            yield np.array([[~1], [self._length - 1], [0]][:n_fields], self._dtype)

        return self._scan(iter_descending_seeds(), -self._bands[::-1], ~0)

    def _scan(
        self, seeds: Iterable[np.ndarray], bands: np.ndarray, xor_mask: int
    ) -> Iterator[np.ndarray]:
        """Yield the seeds and all induced tuples in sorted order. A suffix is induced if ``key ^ xor_mask`` is even."""
        queue = SpillingQueue(self._workspace, bands, self._batch_size)
        for tuples in seeds:
            queue.push(tuples)
        prev_position = None
        while queue:
            tuples, min_open_key = queue.pop()
            if min_open_key > tuples[_KEY, 0]:
                tuples = self._with_induced_below(min_open_key, tuples, xor_mask)
            if len(tuples) > _COMMON:
                self._measure_unknown(tuples, prev_position)
                prev_position = tuples[_POSITION, -1]
            yield tuples
            induced = self._induced_by(tuples, xor_mask)
            queue.push(induced[:, np.searchsorted(induced[_KEY], min_open_key) :])

    def _induced_by(self, tuples: np.ndarray, xor_mask: int) -> np.ndarray:
        """Return the suffixes induced by ``tuples``, each one position before its source, in sorted order.

        The LCP of two induced suffixes with the same key is one more than the minimum LCP between their sources.
        """
        keys = self._keys.take(tuples[_POSITION] - 1) ^ xor_mask
        sources = np.flatnonzero((keys & 1 == 0) & (tuples[_POSITION] > 0))
        sources = sources[stable_argsort(keys[sources])]
        induced = np.empty((len(tuples), len(sources)), self._dtype)
        induced[_KEY], induced[_POSITION] = (
            keys[sources],
            tuples[_POSITION][sources] - 1,
        )
        if len(tuples) > _COMMON and len(sources):
            min_lcp = np.minimum.reduceat(np.roll(tuples[_COMMON], -1), sources)
            induced[_COMMON, 1:] = np.minimum(min_lcp[:-1] + 1, self._max_common)
            induced[_COMMON, change_mask(induced[_KEY])] = _UNKNOWN
        return induced

    def _with_induced_below(
        self, end_key: int, tuples: np.ndarray, xor_mask: int
    ) -> np.ndarray:
        """Extend a multi-key band with all suffixes that its tuples transitively induce within the same band.

        The sorted suffixes with at least k induction steps remaining are the input tuples with at least k steps
        remaining, merged with the suffixes induced by those with at least k + 1. The band is therefore built
        starting from the longest induction chains.
        """
        layers = [tuples]
        while layers[-1].size:
            positions = layers[-1][_POSITION] - len(layers)
            keys = self._keys.take(positions) ^ xor_mask
            layers.append(
                layers[-1].compress(
                    (keys & 1 == 0) & (keys < end_key) & (positions >= 0), axis=1
                )
            )
        merged = layers[-2]
        for layer in layers[-3::-1]:
            merged = sort_by_key(np.hstack([layer, self._induced_by(merged, xor_mask)]))
        return merged

    def _measure_unknown(self, tuples: np.ndarray, prev_position: int | None) -> None:
        """Fill in unknown LCP lengths in place by comparing symbols directly.

        Induction leaves them unknown between LMS suffixes and at the boundaries between pushed batches.
        """
        positions = tuples[_POSITION]
        lcp = tuples[_COMMON]
        if prev_position is None:
            lcp[0] = prev_position = 0
        pairs = np.flatnonzero(lcp == _UNKNOWN)
        left = positions[pairs]
        right = np.where(pairs > 0, positions[pairs - 1], prev_position)
        offset = 0
        while offset < self._max_common:
            width = min(3 * offset + _INITIAL_COMPARE_LENGTH, self._max_common - offset)
            windows = sliding_window_view(self._symbols[offset:], width)
            mismatches = windows[left] != windows[right]
            first_mismatch = mismatches.argmax(axis=1)
            lcp[pairs] = offset + first_mismatch
            active = np.flatnonzero((first_mismatch == 0) & ~mismatches[:, 0])
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            offset = offset + width
        lcp[pairs] = self._max_common
