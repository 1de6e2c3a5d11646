"""Arrays and priority queues that spill to disk when they exceed a task's memory budget."""

from __future__ import annotations

import os
import tempfile
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, starmap
from typing import IO

import numpy as np

# Memory overhead per array, excluding its elements.
_ARRAY_BYTES = 128


@dataclass(frozen=True)
class SpillManager:
    """Manages a memory budget by spilling to anonymous, task-local temporary files that are deleted on close."""

    memory_bytes: int = 128 << 20

    @property
    def block(self) -> int:
        """Number of elements processed per block. Each needs a few hundred bytes of working memory."""
        return max(self.memory_bytes >> 11, 4)

    def blocks(self, start: int, stop: int) -> list[tuple[int, int]]:
        return [
            (offset, min(offset + self.block, stop))
            for offset in range(start, stop, self.block)
        ]

    def zeros(self, length: int, dtype: np.dtype | type) -> np.ndarray:
        """Allocate a zero-filled array, memory-mapped if it would take more than an eighth of the budget."""
        if length * np.dtype(dtype).itemsize <= self.memory_bytes // 8:
            return np.zeros(length, dtype)
        with self.file() as file:
            return np.asarray(np.memmap(file, dtype, "w+", shape=length))

    def file(self) -> IO[bytes]:
        """Open a temporary file, in Spark's local spill directory if available."""
        spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
        return tempfile.TemporaryFile(
            dir=spill_dir if os.path.isdir(spill_dir) else None
        )


class SpillableArray:
    """An append-only, disk-backed array whose length is not known in advance."""

    def __init__(self, space: SpillManager, dtype: np.dtype | type):
        self.file = space.file()
        self.dtype = dtype

    def append(self, values: np.ndarray) -> None:
        self.file.write(values.astype(self.dtype, copy=False).tobytes())

    def finish(self) -> np.ndarray:
        with self.file as file:
            file.flush()
            return (
                np.asarray(np.memmap(file, self.dtype, "r"))
                if file.tell()
                else np.zeros(0, self.dtype)
            )


class MonotoneQueue:
    """A disk-backed priority queue of 64-bit items. Items with equal keys are popped in insertion order.

    A pushed key must not be less than the last key popped. This allows one FIFO bucket per key range instead of a
    heap: ``bounds`` partitions the keys into ranges that either contain a single key or fit in memory.
    """

    def __init__(self, space: SpillManager, bounds: np.ndarray):
        self.space = space
        self.bounds = bounds
        self.held: list[deque[np.ndarray]] = [deque() for _ in bounds[1:]]
        self.spilled: list[deque[tuple[int, int]]] = [deque() for _ in bounds[1:]]
        self.held_bytes = 0
        self.file: IO[bytes] | None = None

    def push(self, keys: np.ndarray, items: np.ndarray) -> None:
        """Enqueue items. ``keys`` must be sorted in ascending order."""
        offsets = np.searchsorted(keys, self.bounds)
        nonempty = np.flatnonzero(offsets[1:] > offsets[:-1])
        for bucket, start, stop in zip(
            nonempty.tolist(),
            offsets[nonempty].tolist(),
            offsets[nonempty + 1].tolist(),
            strict=True,
        ):
            self.held[bucket].append(items[start:stop].copy())
        self.held_bytes += items.nbytes + _ARRAY_BYTES * len(nonempty)
        if self.held_bytes > self.space.memory_bytes // 4:
            self._spill()

    def drain(self) -> Iterator[tuple[np.ndarray, range]]:
        """Yield blocks with their key ranges until the queue is empty, including items pushed during iteration.

        A single-key range is yielded in blocks of bounded size. A multi-key range is yielded as one block, still in
        insertion order, and nothing may be pushed into it afterwards.
        """
        for bucket, key_range in enumerate(
            starmap(range, pairwise(self.bounds.tolist()))
        ):
            while self.spilled[bucket] or self.held[bucket]:
                chunks, count = [], 0
                while (self.spilled[bucket] or self.held[bucket]) and (
                    len(key_range) > 1 or count < self.space.block
                ):
                    chunks.append(self._pop(bucket))
                    count += len(chunks[-1])
                yield np.concatenate(chunks), key_range
        if self.file is not None:
            self.file.close()

    def _pop(self, bucket: int) -> np.ndarray:
        if self.spilled[bucket]:
            offset, size = self.spilled[bucket].popleft()
            return np.frombuffer(os.pread(self.file.fileno(), size, offset), np.int64)
        self.held_bytes -= self.held[bucket][0].nbytes + _ARRAY_BYTES
        return self.held[bucket].popleft()

    def _spill(self) -> None:
        self.file = self.file or self.space.file()
        for buffered, spilled in zip(self.held, self.spilled, strict=True):
            if buffered:
                items = np.concatenate(buffered)
                for start, stop in self.space.blocks(0, len(items)):
                    spilled.append(
                        (self.file.tell(), self.file.write(items[start:stop]))
                    )
                buffered.clear()
        self.file.flush()
        self.held_bytes = 0
