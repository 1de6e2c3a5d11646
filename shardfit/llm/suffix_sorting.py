"""Suffix and longest common prefix (LCP) arrays by external induced sorting (after Bingmann, Fischer and Osipov, 2013).

A suffix is *S-type* if it sorts before the next one, otherwise *L-type*; an S-type suffix that follows an L-type one is
*LMS* (leftmost S-type). Once the LMS suffixes are sorted, an ascending scan induces the order of the L-type suffixes
and a descending scan that of all suffixes: whenever a suffix is popped from a priority queue, its predecessor is
pushed, keyed by its first symbol. Each queue entry stores its LCP with the previous entry, so the LCP array is induced
along with the order. The LMS suffixes are sorted recursively on a reduced text of at most half the length, made up of
the ranks of the LMS substrings, which run from one LMS position to the next.

Scans process one block at a time. Queues spill to disk and large arrays are memory-mapped, so memory usage does not
grow with the text. Symbols are looked up in the mapped text, which is slow if the text exceeds the page cache.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from shardfit.llm.arrays import (
    sizes_to_offsets,
    run_start_mask,
    sort_with_indices,
    span_indices,
)
from shardfit.llm.spilling import MonotoneQueue, SpillManager

MAX_PREFIX = (1 << 16) - 2

Block = tuple[np.ndarray, np.ndarray]


def build_suffix_array(
    text: np.ndarray, alphabet_size: int, cap: int, space: SpillManager
) -> Block:
    """Return the suffix array and each suffix's LCP with the previous one, capped at ``cap``.

    Symbols must be less than ``alphabet_size``, and the text must end with a unique 0 sentinel.
    """
    if len(text) == 1:
        return np.zeros(1, np.int32), np.zeros(1, np.uint16)
    level = _RecursionLevel(text, alphabet_size, space)
    lms_positions = level.valleys
    ranks, num_distinct = level.name_stretches()
    if num_distinct < len(ranks):
        suffix_array, lcp = build_suffix_array(ranks, num_distinct, cap, space)
    else:
        suffix_array, lcp = space.zeros(len(ranks), lms_positions.dtype), space.zeros(
            len(ranks), np.uint16
        )
        for start, stop in space.blocks(0, len(ranks)):
            suffix_array[ranks[start:stop]] = np.arange(start, stop)

    def iter_sorted_lms() -> Iterator[Block]:
        yield lms_positions[-1:], lcp[:1]
        for start, stop in space.blocks(1, len(suffix_array)):
            positions = lms_positions.take(suffix_array[start - 1 : stop]).astype(
                np.int64
            )
            known_lcp = (
                lms_positions.take(suffix_array[start:stop] + lcp[start:stop])
                - positions[1:]
            )
            yield positions[1:], _common_prefix_lengths(
                text, positions[:-1], positions[1:], known_lcp, cap
            )

    return level.induce(iter_sorted_lms(), cap)


class _RecursionLevel:
    """The text at one recursion level. A position's key is twice its symbol, plus 1 if its suffix is S-type."""

    def __init__(self, text: np.ndarray, alphabet_size: int, space: SpillManager):
        self.text, self.space = text, space
        self.index_type = np.int32 if len(text) < 1 << 30 else np.int64
        self.keys = space.zeros(
            len(text), np.int16 if alphabet_size < 1 << 14 else self.index_type
        )
        self.key_count = 2 * alphabet_size
        counts = space.zeros(self.key_count, np.int64)
        self.keys[-1] = counts[1] = 1
        for start, stop in reversed(space.blocks(0, len(text) - 1)):
            symbols = text[start : stop + 1].astype(self.keys.dtype)
            is_s_type = np.append(symbols[:-1] < symbols[1:], self.keys[stop] & 1 == 1)
            # In a run of equal symbols, every suffix has the same type as the last one.
            ties = np.flatnonzero(symbols[:-1] == symbols[1:])
            is_run_start = run_start_mask(ties - np.arange(len(ties)))
            is_s_type[ties] = is_s_type[ties[np.roll(is_run_start, -1)] + 1][
                np.cumsum(is_run_start) - 1
            ]
            self.keys[start:stop] = 2 * symbols[:-1] + is_s_type[:-1]
            np.add.at(counts, self.keys[start:stop].astype(np.intp), 1)
        self.bounds = _key_ranges(counts, space)
        lms_positions = space.zeros(len(text) // 2 + 1, self.index_type)
        num_lms = 0
        for start, stop in space.blocks(1, len(text)):
            positions = start + np.flatnonzero(
                (self.keys[start:stop] & 1) > (self.keys[start - 1 : stop - 1] & 1)
            )
            lms_positions[num_lms : (num_lms := num_lms + len(positions))] = positions
        self.valleys = lms_positions[:num_lms]

    def name_stretches(self) -> tuple[np.ndarray, int]:
        """Return the dense rank of each LMS substring and the number of distinct substrings."""
        space, lms_positions = self.space, self.valleys
        blocks = [
            lms_positions[start:stop]
            for start, stop in space.blocks(0, len(lms_positions))
        ]
        order, _ = self.induce(
            ((block, np.zeros(len(block), np.uint16)) for block in blocks), 0
        )
        # LMS positions are never adjacent, so position // 2 is a unique slot. It first holds the substring's length and
        # the position's lowest bit, and is then overwritten with the negated rank.
        slots = space.zeros(len(self.text) // 2 + 1, self.index_type)
        for start, stop in space.blocks(0, len(lms_positions) - 1):
            slots[lms_positions[start:stop] >> 1] = (
                np.diff(lms_positions[start : stop + 1]) + 1
            ) << 1 | lms_positions[start:stop] & 1
        last_rank = 0
        last_position = len(self.text) - 1
        last_length = 0
        for start, stop in space.blocks(1, len(order)):
            entries = slots.take(order[start:stop] >> 1)
            lms_indices = np.flatnonzero(
                (entries > 0) & ((entries ^ order[start:stop]) & 1 == 0)
            )
            positions = np.append(last_position, order[start:stop][lms_indices])
            lengths = np.append(last_length, entries[lms_indices] >> 1)
            ranks = last_rank + sizes_to_offsets(
                ~self._equal_neighbours(positions, lengths)
            )
            slots[positions[1:] >> 1] = -ranks[1:]
            last_rank = ranks[-1]
            last_position = positions[-1]
            last_length = lengths[-1]
        reduced_text = space.zeros(len(lms_positions), self.index_type)
        for start, stop in space.blocks(0, len(lms_positions)):
            reduced_text[start:stop] = -slots.take(lms_positions[start:stop] >> 1)
        return reduced_text, int(last_rank) + 1

    def induce(self, lms_blocks: Iterable[Block], cap: int) -> Block:
        """Run both scans. With unsorted LMS seeds and ``cap`` 0, suffixes are sorted up to their next LMS position."""
        size = len(self.text)
        suffix_array = self.space.zeros(size, self.index_type)
        lcp = self.space.zeros(size + 1, np.uint16)
        count = 0
        for keys, positions, block_lcp in _InductionScan(self, False, cap).run(
            lms_blocks
        ):
            l_type = np.flatnonzero(keys & 1 == 0)
            (
                suffix_array[count : count + len(l_type)],
                lcp[count : count + len(l_type)],
            ) = (positions[l_type], block_lcp[l_type])
            count += len(l_type)
        reversed_blocks = reversed(self.space.blocks(0, count))
        seeds = (
            (suffix_array[start:stop][::-1], lcp[start + 1 : stop + 1][::-1])
            for start, stop in reversed_blocks
        )
        write_stop = size
        for _, positions, block_lcp in _InductionScan(self, True, cap).run(seeds):
            write_start = write_stop - len(positions)
            (
                suffix_array[write_start:write_stop],
                lcp[write_start + 1 : write_stop + 1],
            ) = (positions[::-1], block_lcp[::-1])
            write_stop = write_start
        suffix_array[0], lcp[:2] = size - 1, 0
        return suffix_array, lcp[:size]

    def _equal_neighbours(
        self, positions: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        is_equal = lengths[1:] == lengths[:-1]
        pairs = np.flatnonzero(is_equal)
        left = span_indices(positions[pairs], lengths[pairs])
        right = left + np.repeat(np.diff(positions)[pairs], lengths[pairs])
        mismatches = np.flatnonzero(self.keys.take(left) != self.keys.take(right))
        is_equal[
            pairs[
                np.searchsorted(sizes_to_offsets(lengths[pairs]), mismatches, "right")
                - 1
            ]
        ] = False
        return is_equal


class _InductionScan:
    """One induced-sorting pass over a priority queue. In either direction, induced keys are even and seed keys odd."""

    def __init__(self, level: _RecursionLevel, descending: bool, cap: int):
        self.level = level
        self.descending = descending
        self.cap = cap
        self.queue = MonotoneQueue(
            level.space,
            level.key_count - level.bounds[::-1] if descending else level.bounds,
        )
        # For each key, the minimum LCP among the suffixes popped since that key was last pushed.
        self.least_since = level.space.zeros(level.key_count if cap else 0, np.uint16)

    def run(
        self, seeds: Iterable[Block]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the seeds and the suffixes they induce in order, as blocks of keys, positions and LCP values."""
        for positions, lcp in seeds:
            keys = self._keys(positions)
            if (keys[1:] < keys[:-1]).any():
                keys, order = sort_with_indices(keys)
                positions, lcp = positions[order], lcp[order]
            self._push(keys, positions, lcp)
        # Nothing precedes the first suffix, so use any suffix with a different first symbol as a placeholder.
        last_key = -1
        last_position = len(self.level.text) - 2 + self.descending
        for items, key_range in self.queue.drain():
            keys = np.full(len(items), key_range.start)
            positions = items >> 16
            lcp = items.astype(np.uint16)
            induced = sources = np.zeros(0, np.int64)
            key_limit = key_range.stop if len(key_range) > 1 else 0
            if key_limit:
                keys, positions, lcp, induced, sources = self._close_range(
                    positions, lcp, key_limit
                )
            if self.cap and (key_limit or last_key != key_range.start):
                self._complete_prefixes(
                    np.append(last_key, keys),
                    np.append(last_position, positions),
                    lcp,
                    induced,
                    sources,
                )
            self._push_predecessors(positions, lcp, key_limit)
            last_key, last_position = keys[-1], positions[-1]
            yield keys, positions, lcp

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        keys = self.level.keys.take(positions)
        return self.level.key_count - 1 - keys if self.descending else keys

    def _push(
        self, keys: np.ndarray, positions: np.ndarray, lcp: np.ndarray | int
    ) -> None:
        self.queue.push(keys, positions.astype(np.int64, copy=False) << 16 | lcp)

    def _close_range(
        self, positions: np.ndarray, lcp: np.ndarray, key_limit: int
    ) -> tuple[np.ndarray, ...]:
        """Sort a multi-key range together with the suffixes it induces within that same range.

        Returns keys, positions, LCP values, the indices of the induced suffixes, and the indices of their sources.
        """
        num_queued = len(positions)
        generations = [positions]
        parent_chunks = []
        total = len(positions)
        while len(generations[-1]):
            keys = self._keys(generations[-1] - 1)
            sources = np.flatnonzero(
                (keys < key_limit) & (keys & 1 == 0) & (generations[-1] > 0)
            )
            parent_chunks.append(total - len(generations[-1]) + sources)
            generations.append(generations[-1][sources] - 1)
            total += len(sources)
        positions = np.concatenate(generations)
        parents = np.concatenate(parent_chunks)
        keys = self._keys(positions)
        sorted_keys, order = sort_with_indices(keys)
        ranks = np.empty(total, np.int64)
        ranks[order] = np.arange(total)
        induced = np.flatnonzero(order >= num_queued)
        # Induced suffixes with equal keys follow their parents' order. Each iteration resolves one more generation.
        induced_keys = keys[num_queued:].astype(np.int64) * total
        while not np.array_equal(
            induced_order := num_queued + np.argsort(induced_keys + ranks[parents]),
            order[induced],
        ):
            order[induced], ranks[induced_order] = induced_order, induced
        lcp = np.append(lcp, np.full(total - num_queued, self.cap, np.uint16))
        return (
            sorted_keys,
            positions[order],
            lcp[order],
            induced,
            ranks[parents[induced_order - num_queued]],
        )

    def _complete_prefixes(
        self,
        keys: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
        induced: np.ndarray,
        sources: np.ndarray,
    ) -> None:
        """Fill in LCP values the queue could not supply. ``keys`` and ``positions`` start one item before the block."""
        is_new_key = keys[1:] != keys[:-1]
        key_starts = np.flatnonzero(is_new_key)
        lcp[key_starts] = _common_prefix_lengths(
            self.level.text,
            positions[key_starts],
            positions[key_starts + 1],
            0 * key_starts,
            self.cap,
        )
        follows_queued = run_start_mask(keys[induced + 1])
        starts = np.where(follows_queued, 0, np.roll(sources, 1) + 1)
        max_lcp = np.minimum(
            np.where(follows_queued, self.least_since[keys[induced + 1]], self.cap),
            self.cap - 1,
        )
        induced, starts, sources, max_lcp = (
            column[~is_new_key[induced]]
            for column in (induced, starts, sources, max_lcp)
        )
        while len(induced):
            induced_lcp = (
                np.minimum(_range_minima(lcp, starts, sources + 1), max_lcp) + 1
            )
            if np.array_equal(induced_lcp, lcp[induced]):
                break
            lcp[induced] = induced_lcp

    def _push_predecessors(
        self, positions: np.ndarray, lcp: np.ndarray, key_limit: int
    ) -> None:
        """Push the induced predecessors. The LCP of two suffixes with the same key is that of their sources plus 1."""
        predecessors = positions - 1
        keys = self._keys(predecessors)
        sources = np.flatnonzero(
            (keys >= key_limit) & (keys & 1 == 0) & (positions > 0)
        )
        keys, sources = sort_with_indices(keys.take(sources), sources)
        if not self.cap:
            return self._push(keys, predecessors.take(sources), 0)
        key_starts = np.flatnonzero(run_start_mask(keys))
        starts = np.roll(sources, 1) + 1
        tail_starts = np.roll(starts[key_starts], -1)
        starts[key_starts] = 0
        stops = np.append(sources + 1, np.full(len(tail_starts), len(lcp) + 1))
        min_lcp = _range_minima(
            np.append(lcp, np.uint16(self.cap)), np.append(starts, tail_starts), stops
        )
        min_lcp[key_starts] = np.minimum(
            min_lcp[key_starts], self.least_since[keys[key_starts]]
        )
        np.minimum(self.least_since, lcp.min(), out=self.least_since)
        self.least_since[keys[key_starts]] = min_lcp[len(sources) :]
        return self._push(
            keys,
            predecessors.take(sources),
            np.minimum(min_lcp[: len(sources)] + 1, self.cap),
        )


def _key_ranges(counts: np.ndarray, space: SpillManager) -> np.ndarray:
    """Partition keys into ranges of about one block of positions. A frequent key on a boundary gets its own range."""
    target_size = min(space.block, max(int(counts.sum()) // 16, 1024))
    bounds = [np.array([0, len(counts)])]
    running_total = 0
    for start, stop in space.blocks(0, len(counts)):
        offsets = running_total + sizes_to_offsets(counts[start:stop])
        boundary_keys = np.flatnonzero(np.diff(offsets // target_size))
        bounds += [
            start + boundary_keys,
            start
            + boundary_keys[counts[start:stop][boundary_keys] > target_size // 4]
            + 1,
        ]
        running_total = offsets[-1]
    return np.unique(np.concatenate(bounds))


def _common_prefix_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    known_lcp: np.ndarray,
    cap: int,
) -> np.ndarray:
    """Compute the capped LCP of pairs of distinct suffixes, comparing symbol by symbol from offset ``known_lcp``."""
    lcp = np.minimum(known_lcp, cap)
    active = np.flatnonzero(lcp < cap)
    while len(active):
        offsets = lcp.take(active)
        active = active[
            (
                text.take(left.take(active) + offsets)
                == text.take(right.take(active) + offsets)
            )
            & (offsets < cap)
        ]
        lcp[active] += 1
    return lcp.astype(np.uint16)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Answer range minimum queries over non-empty half-open ranges using a sparse table."""
    levels = ((stops - starts).astype(np.float64).view(np.int64) >> 52) - 1023
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + stops - (1 << levels)),
    )
