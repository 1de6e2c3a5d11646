"""Re-Pair grammar compression (Larsson and Moffat, 2000) of token sequences, with random access."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from shardfit.llm.arrays import (
    sizes_to_offsets,
    run_offsets,
    run_start_mask,
    span_indices,
)

# Symbols between seek index entries. Each entry stores a token offset, so reads need not sum lengths from the start.
SEEK_INDEX_STRIDE = 256

# A rule stores two symbols and a length, so it only saves space if used at least four times.
_MIN_PAIR_COUNT = 4

# Each pass replaces all pairs whose count is at least this fraction of the highest pair count.
_FREQUENCY_BAND = 1 / 256

# Stop when a pass in which every useful pair was eligible shrinks the sequence by less than this fraction.
_MIN_GAIN = 0.03

# Switch to 32-bit symbols at this count, since too few 16-bit values remain for another pass.
_MAX_UINT16_SYMBOLS = (1 << 16) - (1 << 10)


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols that expands to token ids.

    A symbol ``s`` below ``len(terminals)`` encodes the token id ``terminals[s]``. All other symbols are nonterminals:
    the ``r``-th encodes the pair ``rules[2 * r]``, ``rules[2 * r + 1]`` and expands to ``lengths[r]`` token ids.
    """

    terminals: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray
    marks: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray) -> Grammar:
        """Build a grammar by repeatedly replacing the most frequent adjacent pairs with new symbols.

        Symbols are stored in 16 bits and widened to 32 bits when that range is nearly exhausted.
        """
        is_used = np.bincount(ids) > 0
        terminals = np.flatnonzero(is_used)
        symbol_dtype = np.dtype(
            "<u2" if len(terminals) < _MAX_UINT16_SYMBOLS else "<u4"
        )
        sequence = (np.cumsum(is_used) - 1).astype(symbol_dtype)[ids]
        rules = [np.zeros(0, symbol_dtype)]
        lengths = np.ones(len(terminals), np.int64)
        while len(sequence) > _MIN_PAIR_COUNT:
            if len(lengths) >= _MAX_UINT16_SYMBOLS:
                sequence = sequence.astype("<u4", copy=False)
            previous_length = len(sequence)
            max_new_symbols = np.iinfo(sequence.dtype).max - len(lengths)
            sequence, pairs, is_exhaustive = _replace_frequent_pairs(
                sequence, len(lengths), max_new_symbols
            )
            rules.append(pairs.ravel())
            lengths = np.append(lengths, lengths[pairs].sum(axis=1))
            if not len(pairs) or (
                is_exhaustive
                and previous_length - len(sequence) < _MIN_GAIN * previous_length
            ):
                break
        seek_index = sizes_to_offsets(lengths[sequence])[:-1:SEEK_INDEX_STRIDE]
        return cls(
            terminals,
            np.concatenate(rules),
            lengths[len(terminals) :],
            sequence,
            seek_index,
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, expanding only the symbols between the enclosing seek index entries."""
        first_block = int(np.searchsorted(self.marks, start, "right")) - 1
        symbols = self.sequence[
            first_block
            * SEEK_INDEX_STRIDE : int(np.searchsorted(self.marks, stop))
            * SEEK_INDEX_STRIDE
        ]
        lengths = np.append(np.ones(len(self.terminals), np.int64), self.lengths)
        distinct_symbols = np.flatnonzero(np.bincount(symbols))
        offsets = np.zeros(len(lengths), np.int64)
        offsets[distinct_symbols] = sizes_to_offsets(lengths[distinct_symbols])[:-1]
        ids = self._expand(distinct_symbols, lengths)[
            span_indices(offsets[symbols], lengths[symbols])
        ]
        return ids[
            start - int(self.marks[first_block]) : stop - int(self.marks[first_block])
        ]

    def _expand(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expand symbols to token ids breadth-first, using the stored lengths to compute each right child's offset."""
        offsets = sizes_to_offsets(lengths[symbols])
        ids = np.empty(offsets[-1], "<u4")
        positions = offsets[:-1]
        while len(symbols):
            is_terminal = symbols < len(self.terminals)
            ids[positions[is_terminal]] = self.terminals[symbols[is_terminal]]
            left, right = self.rules.reshape(-1, 2)[
                symbols[~is_terminal] - len(self.terminals)
            ].T
            symbols = np.append(left, right)
            positions = np.append(
                positions[~is_terminal], positions[~is_terminal] + lengths[left]
            )
        return ids


def _replace_frequent_pairs(
    sequence: np.ndarray, next_symbol: int, max_new_symbols: int
) -> tuple[np.ndarray, np.ndarray, bool]:
    """Run one pass and return the compressed sequence, the replaced pairs, and whether every useful pair was eligible."""
    pair_dtype = np.dtype(f"<u{2 * sequence.itemsize}")
    pairs = sequence[:-1] | (sequence[1:].astype(pair_dtype) << (8 * sequence.itemsize))
    sorted_pairs = np.sort(pairs)
    offsets = run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    min_count = max(_MIN_PAIR_COUNT, int(counts.max() * _FREQUENCY_BAND))
    frequent_runs = np.flatnonzero(counts >= min_count)
    candidates = sorted_pairs[
        offsets[
            frequent_runs[
                np.argsort(counts[frequent_runs], kind="stable")[-max_new_symbols:]
            ]
        ]
    ]
    priority = _lookup_pair_ranks(pairs, candidates)
    positions = _select_non_overlapping_positions(priority)
    is_repeated = np.bincount(priority[positions], minlength=len(candidates) + 1) > 1
    positions = positions[is_repeated[priority[positions]]]
    compressed = sequence.copy()
    compressed[positions] = (next_symbol - 1 + np.cumsum(is_repeated))[
        priority[positions]
    ]
    is_exhaustive = (
        min_count == _MIN_PAIR_COUNT and len(frequent_runs) <= max_new_symbols
    )
    return (
        np.delete(compressed, positions + 1),
        candidates[is_repeated[1:]].view(sequence.dtype).reshape(-1, 2),
        is_exhaustive,
    )


def _lookup_pair_ranks(pairs: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Return each pair's 1-based index in ``candidates``, or 0 if absent.

    On a hash collision, the less frequent pair gets 0 and is deferred to the next pass.
    """
    pair_bits = 8 * pairs.itemsize
    hash_bits = len(candidates).bit_length() + 3
    multiplier = pairs.dtype.type(0x9E3779B97F4A7C15 >> (64 - pair_bits) | 1)
    hash_table = np.zeros(1 << hash_bits, np.int32)
    np.maximum.at(
        hash_table,
        (candidates * multiplier) >> (pair_bits - hash_bits),
        np.arange(1, len(candidates) + 1, dtype=np.int32),
    )
    ranks = hash_table.take(
        ((pairs * multiplier) >> (pair_bits - hash_bits)).astype(np.intp)
    )
    ranks *= np.append(pairs[:1], candidates).take(ranks) == pairs
    return ranks


def _select_non_overlapping_positions(priority: np.ndarray) -> np.ndarray:
    """Return the positions of non-overlapping pairs to replace.

    Overlaps are resolved in favour of the more frequent pair. In a run of one symbol, every second pair is selected.
    """
    is_selected = priority > 0
    is_selected[1:] &= priority[1:] >= priority[:-1]
    is_selected[:-1] &= priority[:-1] >= priority[1:]
    overlaps = np.flatnonzero(is_selected[1:] & is_selected[:-1]) + 1
    run_starts = np.maximum.accumulate(
        np.where(run_start_mask(overlaps - np.arange(len(overlaps))), overlaps, 0)
    )
    is_selected[overlaps[(overlaps - run_starts) % 2 == 0]] = False
    return np.flatnonzero(is_selected)
