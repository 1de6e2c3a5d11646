"""Tokenize texts into hashed terms and split them into overlapping passages."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shardfit.llm.arrays import (
    byte_sizes,
    split_by_size,
    sizes_to_offsets,
    splitmix64_hash,
    span_indices,
)
from shardfit.llm.rolling import RollingHash

SLOT_BITS = 20
NUM_SLOTS = 1 << SLOT_BITS

# A passage spans two strides of terms, so consecutive passages overlap by half.
STRIDE = 8
PASSAGE_TERMS = 2 * STRIDE

# Bytes of text per chunk, small enough for the working arrays to fit in the CPU cache.
READ_BYTES = 1 << 17

# Code point ranges of kana and Han characters, which are written without spaces.
_UNSPACED_SCRIPT_RANGES = (
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
    (0xF900, 0xFAFF),
    (0xFF66, 0xFF9F),
    (0x20000, 0x323AF),
)


def hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    """Map each 64-bit hash to a slot. Slot 0 is reserved for padding."""
    return np.maximum(hashes >> (64 - SLOT_BITS), 1).view(np.int64)


def deduplicate_within_rows(slots: np.ndarray) -> np.ndarray:
    """Sort each row and replace duplicates with padding."""
    slots = np.sort(slots, axis=1)
    slots[:, 1:] *= slots[:, 1:] != slots[:, :-1]
    return slots


@dataclass(frozen=True)
class Passages:
    """Passages of a batch of texts. The 64-bit term hashes of text ``i`` are ``terms[offsets[i]:offsets[i + 1]]``.

    Passage ``p`` begins at term ``starts[p]`` of text ``owners[p]``. Row ``p`` of ``slots`` holds its distinct terms,
    hashed into ``NUM_SLOTS`` slots and padded with 0.
    """

    terms: np.ndarray
    offsets: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    slots: np.ndarray

    def terms_of(self, text_index: int) -> np.ndarray:
        return self.terms[self.offsets[text_index] : self.offsets[text_index + 1]]


class PassageReader:
    """Split texts into passages of terms: lowercased runs of letters and digits, ignoring punctuation and whitespace.

    Scripts without spaces yield character n-grams: each Han or kana character is a term, and Thai and related scripts
    are split at vowel and tone marks.
    """

    def __init__(self) -> None:
        self.hasher = RollingHash()
        self.folded = np.arange(0x110000, dtype=np.uint32)
        self.folded[: 1 << 16] = [
            ord(char.lower()[0]) if char.isalnum() else 0
            for char in map(chr, range(1 << 16))
        ]
        self.unspaced = np.zeros(len(self.folded), bool)
        for first, last in _UNSPACED_SCRIPT_RANGES:
            self.unspaced[first : last + 1] = True

    def terms(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of term hashes and the offset of each text into it."""
        hashes = [np.zeros(0, np.uint64)]
        term_counts = [np.zeros(0, np.int64)]
        for chunk in split_by_size(byte_sizes(texts) + 1, READ_BYTES):
            decoded = [
                text.decode(errors="replace")
                for text in texts.slice(*chunk).cast(pa.large_binary()).to_pylist()
            ]
            code_points = self.folded.take(
                np.frombuffer(" ".join(decoded).encode("utf-32-le"), np.uint32)
            )
            term_bounds = self._edges(code_points)
            hashes.append(
                splitmix64_hash(
                    self.hasher.of_ranges(
                        code_points, term_bounds[::2], term_bounds[1::2]
                    )
                )
            )
            text_offsets = sizes_to_offsets(
                np.fromiter(map(len, decoded), np.int64) + 1
            )
            term_counts.append(np.diff(np.searchsorted(term_bounds[::2], text_offsets)))
        return np.concatenate(hashes), sizes_to_offsets(np.concatenate(term_counts))

    def read(self, texts: pa.Array) -> Passages:
        terms, offsets = self.terms(texts)
        term_counts = np.diff(offsets)
        passage_counts = np.maximum(-(-term_counts // STRIDE) - 1, term_counts > 0)
        stride_offsets = sizes_to_offsets(passage_counts + 1)
        strides = np.zeros((stride_offsets[-1], STRIDE), np.int32)
        strides.ravel()[span_indices(STRIDE * stride_offsets[:-1], term_counts)] = (
            hashes_to_slots(terms)
        )
        text_indices = np.repeat(np.arange(len(term_counts)), passage_counts)
        rows = span_indices(stride_offsets[:-1], passage_counts)
        slots = np.hstack([strides.take(rows, axis=0), strides.take(rows + 1, axis=0)])
        return Passages(
            terms,
            offsets,
            text_indices,
            STRIDE * (rows - stride_offsets[text_indices]),
            deduplicate_within_rows(slots),
        )

    def _edges(self, code_points: np.ndarray) -> np.ndarray:
        """Return the interleaved start and end offsets of all terms."""
        is_term_char = code_points != 0
        term_bounds = np.flatnonzero(np.diff(is_term_char, prepend=False, append=False))
        if code_points.max(initial=0) < _UNSPACED_SCRIPT_RANGES[0][0]:
            return term_bounds
        is_unspaced = self.unspaced.take(code_points)
        split_points = (
            np.flatnonzero(
                is_term_char[:-1]
                & is_term_char[1:]
                & (is_unspaced[:-1] | is_unspaced[1:])
            )
            + 1
        )
        return np.sort(np.concatenate([term_bounds, split_points, split_points]))
