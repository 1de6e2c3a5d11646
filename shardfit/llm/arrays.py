"""NumPy and Arrow helpers used by the text operators inside Spark tasks."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Maximum bytes of text that a task processes per batch. Its intermediate arrays are about 30x larger.
MAX_BATCH_BYTES = 1 << 21

# Per-row overhead added to the text size, so that batches of very short texts are also bounded.
_ROW_BYTES = 32


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Yield ``(start, count)`` slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield start, stop - start
        start = stop


def byte_sizes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).to_numpy()


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch],
    limit: int = MAX_BATCH_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that each batch has at most ``limit`` bytes in ``column``, or a single row."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *full_batches, last_batch = (
            rows.slice(*span)
            for span in split_by_size(byte_sizes(rows[column]) + _ROW_BYTES, limit)
        )
        yield from full_batches
        pending = [last_batch]
    yield from pending
    release_memory()


def release_memory() -> None:
    """Release unused memory to the OS, so Arrow and NumPy do not retain a task's peak in a reused or idle worker."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total size."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=offsets[1:])
    return offsets


def span_indices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices ``start, ..., start + size - 1`` of all spans."""
    offsets = sizes_to_offsets(sizes)
    indices = np.repeat(starts - offsets[:-1], sizes)
    indices += np.arange(offsets[-1])
    return indices


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first row and every row that differs from the previous one in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the row count."""
    return np.append(np.flatnonzero(run_start_mask(*columns)), len(columns[0]))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Pack slices of a numeric array into binary values, which Spark transfers without per-element processing."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary_array(
    column: pa.Array, dtype: np.dtype | type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat numeric array and row offsets. The column must have no nulls."""
    column = column.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words of a batch of texts. Text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> WordBatch:
        """Tokenize on ASCII whitespace: space and the characters from tab to carriage return."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        offsets = tokens.offsets.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and first word index of every sliding window of ``width`` words within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return np.repeat(np.arange(len(window_counts)), window_counts), span_indices(
            self.offsets[:-1], window_counts
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        return np.diff(sizes_to_offsets(values)[self.offsets])


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Return two independent 64-bit hashes per string, as an array of shape ``(2, len(strings))``."""
    digests = b"".join(
        map(
            xxhash.xxh3_128_digest,
            strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False),
        )
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).T.copy()


def splitmix64_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to well-mixed 64-bit values using the SplitMix64 finalizer."""
    mixed = values.astype(np.uint64) + np.uint64(
        (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
    )
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def sort_with_indices(
    keys: np.ndarray, indices: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort keys in [0, 2**31) with their indices. Packing each pair in an int64 is much faster than argsort."""
    packed = keys.astype(np.int64) << 32
    packed |= np.arange(len(keys)) if indices is None else indices
    packed.sort()
    return packed >> 32, packed & 0xFFFFFFFF


def find_duplicate_candidates(hashes: np.ndarray, min_count: int = 2) -> np.ndarray:
    """Return the indices of all 64-bit hashes that occur at least ``min_count`` times, plus a few false positives."""
    hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
    sorted_hashes = np.sort(hashes)
    duplicates = sorted_hashes[min_count - 1 :][
        sorted_hashes[min_count - 1 :] == sorted_hashes[: 1 - min_count]
    ]
    prefix_bits = len(duplicates).bit_length() + 5
    bitmap = np.zeros(1 << prefix_bits, bool)
    bitmap[duplicates >> (64 - prefix_bits)] = True
    return np.flatnonzero(bitmap.take((hashes >> (64 - prefix_bits)).view(np.int64)))


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals. ``starts`` must be sorted in ascending order."""
    max_stops = np.maximum.accumulate(stops)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_stops[:-1]
    return starts[is_start], max_stops[np.roll(is_start, -1)]
