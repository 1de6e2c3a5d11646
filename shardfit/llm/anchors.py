"""An exact-match n-gram index for finding verbatim quotes with no false negatives."""

from __future__ import annotations

import numpy as np

from shardfit.llm.arrays import run_offsets, run_start_mask, span_indices
from shardfit.llm.passages import NUM_SLOTS, hashes_to_slots
from shardfit.llm.rolling import RollingHash


class AnchorIndex:
    """An index of the n-grams of ``length`` terms at ``starts``, deduplicated to the first occurrence per owner."""

    def __init__(
        self, terms: np.ndarray, length: int, starts: np.ndarray, owner_ids: np.ndarray
    ):
        self.length, self.hasher = length, RollingHash()
        hashes = RollingHash().of_ranges(terms, starts, starts + length)
        order = np.lexsort((starts, hashes))
        order = order[run_start_mask(hashes[order], owner_ids[order])]
        self.starts = starts[order]
        self.offsets = run_offsets(hashes[order])
        self.hashes = hashes[order[self.offsets[:-1]]]
        self.occupied = np.zeros(NUM_SLOTS, bool)
        self.occupied[hashes_to_slots(hashes)] = True

    def hits(self, query_terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of every anchor match, both in ``query_terms`` and in the indexed terms."""
        hashes = (
            self.hasher.of_windows(query_terms, self.length)
            if len(self.hashes)
            else self.hashes
        )
        positions = np.flatnonzero(self.occupied.take(hashes_to_slots(hashes)))
        entries = np.minimum(
            np.searchsorted(self.hashes, hashes[positions]), len(self.hashes) - 1
        )
        is_match = self.hashes[entries] == hashes[positions]
        positions = positions[is_match]
        entries = entries[is_match]
        counts = self.offsets[entries + 1] - self.offsets[entries]
        return (
            np.repeat(positions, counts),
            self.starts[span_indices(self.offsets[entries], counts)],
        )
