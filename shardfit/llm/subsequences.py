"""Longest common subsequence (LCS): exact length, weighted score, and vectorized upper bounds for many pairs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shardfit.llm.arrays import sizes_to_offsets, sort_with_indices, span_indices
from shardfit.llm.passages import SLOT_BITS

# Maximum terms per pattern in batch comparisons, where each term takes one bit of a machine word.
PATTERN_TERMS = 64

_BUCKETS_PER_TERM = 16
_PAIR_BATCH_SIZE = 1 << 12

# Number of full text spans looked up per batch, small enough to fit in the CPU cache.
_STRETCHES_AT_ONCE = 1 << 9


def lcs_length(pattern: Sequence[int], text: Sequence[int]) -> int:
    """Return the LCS length, computed bit-parallel with one bit per pattern term (Crochemore et al., 2001)."""
    position_masks: dict[int, int] = {}
    for position, term in enumerate(pattern):
        position_masks[term] = position_masks.get(term, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for mask in filter(None, map(position_masks.get, text)):
        matched = unmatched & mask
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full_mask
    return len(pattern) - unmatched.bit_count()


def weighted_lcs_score(
    pattern: np.ndarray, weights: np.ndarray, text: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence. The pattern's ``weights`` must be non-negative."""
    scores = np.zeros(len(text) + 1)
    for term, weight in zip(pattern, weights.tolist(), strict=True):
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + weight * (text == term))
        )
    return float(scores[-1])


class Patterns:
    """Short patterns, each ``slots[start:start + length]``, to be matched against spans of a long text.

    Each pattern has a small hash table that maps a term to a bitmask of its positions. Colliding terms are treated as
    equal, so the results are upper bounds.
    """

    def __init__(self, slots: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.slots = slots[span_indices(starts, lengths)]
        self.lengths = lengths
        self.sizes = _BUCKETS_PER_TERM * lengths
        self.tables = sizes_to_offsets(self.sizes)

    @cached_property
    def _bits(self) -> np.ndarray:
        pattern_ids = np.repeat(np.arange(len(self.lengths)), self.lengths)
        buckets = self.tables[pattern_ids] + (
            self.slots * self.sizes[pattern_ids] >> SLOT_BITS
        )
        masks = np.zeros(self.tables[-1], np.uint64)
        np.bitwise_or.at(
            masks,
            buckets,
            np.uint64(1)
            << span_indices(0 * self.lengths, self.lengths).astype(np.uint64),
        )
        return masks

    def present(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return each pair's bitmask of pattern terms found anywhere in the span. May include false positives."""
        masks = np.zeros(len(pattern_ids), np.uint64)
        widths, order = sort_with_indices(stops - starts)
        max_width = widths.max(initial=0)
        windows = sliding_window_view(np.pad(text, (0, max_width)), max_width)
        for offset in range(0, len(order), _STRETCHES_AT_ONCE):
            batch = slice(offset, offset + _STRETCHES_AT_ONCE)
            pairs = order[batch]
            buckets = windows[starts[pairs], : widths[batch][-1]]
            buckets *= self.sizes[pattern_ids[pairs], None]
            buckets >>= SLOT_BITS
            buckets += self.tables[pattern_ids[pairs], None]
            masks[pairs] = np.bitwise_or.reduce(self._bits.take(buckets), axis=1)
        return masks

    def bounds(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return two rows: each pair's LCS upper bound, and a bitmask of pattern positions ending a shared trigram."""
        result = np.zeros((2, len(pattern_ids)), np.uint64)
        widths, order = (column[::-1] for column in sort_with_indices(stops - starts))
        for offset in range(0, len(order), _PAIR_BATCH_SIZE):
            batch = slice(offset, offset + _PAIR_BATCH_SIZE)
            result[:, order[batch]] = self._scan(
                text, pattern_ids[order[batch]], starts[order[batch]], widths[batch]
            )
        return result

    def _scan(
        self,
        text: np.ndarray,
        pattern_ids: np.ndarray,
        starts: np.ndarray,
        widths: np.ndarray,
    ) -> list[np.ndarray]:
        """Scan all spans in lockstep. They are sorted by descending width, so the active spans form a prefix."""
        table_offsets = self.tables[pattern_ids]
        sizes = self.sizes[pattern_ids]
        unmatched = np.full(len(pattern_ids), ~np.uint64(0))
        trigrams = np.zeros(len(pattern_ids), np.uint64)
        unigrams = bigrams = np.zeros(len(pattern_ids), np.uint64)
        for step, count in enumerate(
            np.searchsorted(-widths, -np.arange(widths[0])).tolist()
        ):
            masks = self._bits.take(
                table_offsets[:count]
                + (text[step:].take(starts[:count]) * sizes[:count] >> SLOT_BITS)
            )
            active = unmatched[:count]
            matched = active & masks
            np.bitwise_or(active + matched, active - matched, out=active)
            trigrams[:count] |= (bigrams[:count] << 1) & masks
            unigrams, bigrams = masks, (unigrams[:count] << 1) & masks
        return [np.bitwise_count(~unmatched), trigrams]
