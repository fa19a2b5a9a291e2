"""Arrays, a stack and a priority queue that spill to files when they exceed a task's memory limit."""

from __future__ import annotations

import itertools
import uuid
import weakref
from collections import deque
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from skytally.llm.storage import open_folder

_CODEC = "zstd"


class SpilledArray(NamedTuple):
    """The location, shape and dtype of a compressed array in a run file."""

    run: str
    offset: int
    n_bytes: int
    shape: tuple[int, ...]
    dtype: np.dtype


class Workspace:
    """A spill directory under ``uri`` that is private to one task attempt.

    Files are deleted once consumed, and the directory is deleted when the ``with`` block exits.

    Each array, stack or queue keeps at most ``memory_bytes`` in memory. Larger arrays are memory-mapped,
    which requires a mounted file system; on an object store only stacks and queues spill.
    """

    def __init__(self, uri: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self._store = open_folder(uri)
        self._can_map = isinstance(self._store.base_fs, fs.LocalFileSystem)
        self._folder = f"task-{uuid.uuid4().hex}"
        self._names = (f"{self._folder}/{index}" for index in itertools.count())
        self._unread: dict[str, int] = {}

    def __enter__(self) -> Workspace:
        self._store.create_dir(self._folder)
        return self

    def __exit__(self, *exc_info) -> None:
        self._store.delete_dir(self._folder)

    def zeros(self, length: int, dtype) -> np.ndarray:
        step = max(self.memory_bytes // np.dtype(dtype).itemsize, 1)
        return self.concatenate(
            (
                np.zeros(min(step, length - start), dtype)
                for start in range(0, length, step)
            ),
            dtype,
        )

    def concatenate(self, blocks: Iterable[np.ndarray], dtype) -> np.ndarray:
        """Concatenate a stream of blocks, spilling to a memory-mapped file if needed and supported."""
        blocks = (np.ascontiguousarray(block, dtype) for block in blocks)
        buffered, buffered_bytes = [np.empty(0, dtype)], 0
        for block in blocks:
            buffered.append(block)
            buffered_bytes += block.nbytes
            if self._can_map and buffered_bytes > self.memory_bytes:
                path = Path(self._store.base_path, next(self._names))
                with path.open("wb") as file:
                    file.writelines(itertools.chain(buffered, blocks))
                mapped = np.memmap(path, dtype)
                weakref.finalize(mapped.base, path.unlink, missing_ok=True)
                return np.asarray(mapped)
        return np.concatenate(buffered)

    def last_first(self, blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Eagerly push all blocks onto a stack and return an iterator over them in reverse order."""
        stack, buffered, buffered_bytes = [], [], 0
        for block in blocks:
            buffered.append(block)
            buffered_bytes += block.nbytes
            if buffered_bytes > self.memory_bytes:
                stack += self.spill(buffered)
                buffered, buffered_bytes = [], 0
        stack += buffered
        return (self.take_back(stack.pop()) for _ in range(len(stack)))

    def spill(self, arrays: list[np.ndarray]) -> list[SpilledArray]:
        """Write the arrays to a single run file. Each can be read once with :meth:`take_back`."""
        run, handles = next(self._names), []
        self._unread[run] = len(arrays)
        with self._store.open_output_stream(run, compression=None) as file:
            for array in arrays:
                # Split the values into byte planes so their unused high bytes compress to almost nothing.
                data = pa.compress(
                    array.ravel().view(np.uint8).reshape(-1, array.itemsize).T.ravel(),
                    _CODEC,
                )
                handles.append(
                    SpilledArray(run, file.tell(), len(data), array.shape, array.dtype)
                )
                file.write(data)
        return handles

    def take_back(self, block: np.ndarray | SpilledArray) -> np.ndarray:
        if not isinstance(block, SpilledArray):
            return block
        with self._store.open_input_file(block.run) as file:
            data = file.read_at(block.n_bytes, block.offset)
        self._unread[block.run] -= 1
        if not self._unread[block.run]:
            self._store.delete_file(block.run)
        array = np.empty(block.shape, block.dtype)
        planes = np.frombuffer(
            pa.decompress(data, array.nbytes, _CODEC), np.uint8
        ).reshape(array.itemsize, array.size)
        np.stack(planes, axis=1, out=array.reshape(-1, 1).view(np.uint8))
        return array


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable ``argsort``. Packing each key and its index into one integer sorts several times faster."""
    index_bits = len(keys).bit_length()
    dtype = (
        np.int32
        if int(np.abs(keys).max(initial=0)).bit_length() + index_bits < 32
        else np.int64
    )
    packed = np.arange(len(keys), dtype=dtype) | (keys.astype(dtype) << index_bits)
    packed.sort()
    return packed & ((1 << index_bits) - 1)


def sort_by_key(tuples: np.ndarray) -> np.ndarray:
    """Sort the columns of a matrix by its first row, keeping the order of ties."""
    return tuples.take(stable_argsort(tuples[0]), axis=1)


class SpillingQueue:
    """A priority queue of tuples, stored as matrix columns with the key in the first row. Ties pop in FIFO order.

    ``bounds`` range-partitions the keys into bands, each a queue of blocks. When the in-memory blocks exceed the
    workspace's limit, they are spilled to a run file in band order. A single-key band can be any size;
    a multi-key band must fit in memory.
    """

    def __init__(self, workspace: Workspace, bounds: np.ndarray, batch_size: int):
        self._workspace = workspace
        self._bounds = bounds
        self._batch_size = batch_size
        self._bands: dict[int, deque[np.ndarray | SpilledArray]] = {}
        self._held_bytes = 0

    def __bool__(self) -> bool:
        return bool(self._bands)

    def push(self, tuples: np.ndarray) -> None:
        """Add tuples, which must already be sorted by key."""
        offsets = np.searchsorted(tuples[0], self._bounds)
        for band in np.flatnonzero(np.diff(offsets)).tolist():
            self._bands.setdefault(band, deque()).append(
                tuples[:, offsets[band] : offsets[band + 1]].copy()
            )
        self._held_bytes += tuples.nbytes
        if self._held_bytes > self._workspace.memory_bytes:
            self._spill()

    def pop(self) -> tuple[np.ndarray, int]:
        """Pop the next batch in key order and return it with the smallest key that may still be pushed.

        The batch is the entire lowest band, or about ``batch_size`` tuples if that band has a single key.
        """
        band = min(self._bands)
        first_key, end_key = self._bounds[band : band + 2].tolist()
        is_single_key = end_key - first_key == 1
        queue, blocks, count = self._bands[band], [], 0
        while queue and not (is_single_key and count >= self._batch_size):
            self._held_bytes -= (
                0 if isinstance(queue[0], SpilledArray) else queue[0].nbytes
            )
            blocks.append(self._workspace.take_back(queue.popleft()))
            count += blocks[-1].shape[1]
        if not queue:
            del self._bands[band]
        tuples = np.concatenate(blocks, axis=1)
        return (tuples, first_key) if is_single_key else (sort_by_key(tuples), end_key)

    def _spill(self) -> None:
        buffered = {}
        for band, queue in sorted(self._bands.items()):
            while queue and not isinstance(queue[-1], SpilledArray):
                buffered.setdefault(band, deque()).appendleft(queue.pop())
        for band, handle in zip(
            buffered,
            self._workspace.spill([np.hstack(blocks) for blocks in buffered.values()]),
        ):
            self._bands[band].append(handle)
        self._held_bytes = 0
