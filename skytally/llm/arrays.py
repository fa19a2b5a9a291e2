"""Vectorized NumPy and Arrow helpers for processing batches of rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sized so that arrays with one element per byte of text fit in the CPU cache.
SLICE_BYTES = 1 << 17

# SplitMix64 generator constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Yield ``(start_row, texts)`` slices of about ``SLICE_BYTES`` from a binary column, never splitting a text."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    start_row = 0
    while start_row < len(texts):
        end_row = int(
            np.searchsorted(end_offsets, end_offsets[start_row] + SLICE_BYTES)
        )
        yield start_row, texts[start_row:end_row].to_pylist()
        start_row = end_row


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from the previous one."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For hashes, sorting is several times faster than ``np.unique``."""
    sorted_values = np.sort(values)
    return sorted_values[change_mask(sorted_values)]


def to_list_array(rows: list[np.ndarray], dtype=np.int64) -> pa.ListArray:
    """Convert NumPy arrays to an Arrow ``ListArray`` with one integer list per input array."""
    values = np.concatenate([np.empty(0, dtype), *rows], dtype=dtype, casting="unsafe")
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(row) for row in rows]), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function, to 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def chain(*hash_arrays: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise into one order-sensitive hash per position."""
    combined = hash_arrays[0].copy()
    for hashes in hash_arrays[1:]:
        combined *= _GOLDEN_GAMMA
        combined += hashes
    return mix64(combined)


def ngram_hashes(hashes: np.ndarray, size: int, stride: int = 1) -> np.ndarray:
    """Hash every complete n-gram of ``size`` elements spaced ``stride`` apart."""
    n_ngrams = max(len(hashes) - (size - 1) * stride, 0)
    return chain(
        *(hashes[shift : shift + n_ngrams] for shift in range(0, size * stride, stride))
    )


def sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``window_size`` values."""
    current_size = 1
    while current_size < window_size:
        shift = min(current_size, window_size - current_size)
        values = np.minimum(values[:-shift], values[shift:])
        current_size += shift
    return values


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of ``data``, zero-padded past the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))


def span_hashes(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each span of ``data``. Spans must be non-empty."""
    words = sliding_uint64(data)
    hashes = (
        mix64(words[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    if len(long_spans):
        tail_counts = (lengths[long_spans] - 1) // 8
        offsets = 8 * ranges(np.ones_like(tail_counts), tail_counts)
        span_ids = np.repeat(long_spans, tail_counts)
        tail_words = (
            words[starts[span_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - offsets, 8)]
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_words + offsets.astype(np.uint64) * _GOLDEN_GAMMA),
            lengths_to_offsets(tail_counts)[:-1],
        )
    return mix64(hashes)
