"""Latent semantic retrieval: index short windows of benchmark items and match passages by cosine similarity."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from shardfit.llm.cells import IVFIndex, normalize_rows
from shardfit.llm.latent import TermSpace, project
from shardfit.llm.passages import PASSAGE_TERMS, NUM_SLOTS, deduplicate_within_rows

# A probe's threshold is this fraction of its weakest match's cosine similarity, averaged over random contexts.
_TOLERANCE = 0.68
_NUM_RANDOM_CONTEXTS = 3

# Passages per search batch. The members of each IVF cell are fetched once per batch.
_SEARCH_BATCH_PASSAGES = 1 << 15


@dataclass(frozen=True)
class Probes:
    """Windows over a sequence of terms. A match must contain at least ``needed`` of a window's terms."""

    starts: np.ndarray
    stops: np.ndarray
    needed: np.ndarray


class ProbeIndex:
    """Index of probes embedded as unit vectors in a latent space, each with its own similarity threshold.

    A term's embedding is its row of the singular vectors, so co-occurring terms have similar embeddings, and a passage
    that lacks an item's rare words is still close to that item. Rows are rescaled to the term's weight, because the
    truncated SVD would otherwise shrink rare terms to almost zero.

    The worst-case match contains only a probe's most common terms, along with other terms sampled by corpus frequency.
    Such matches are simulated for every probe to calibrate its threshold and the overlap between IVF cells.
    """

    def __init__(
        self,
        slots: np.ndarray,
        probes: Probes,
        space: TermSpace,
        singular_vectors: np.ndarray,
        idf: np.ndarray,
        min_cosine: float,
        recall: float,
    ):
        self.columns = space.columns()
        self.term_vectors = (
            normalize_rows(singular_vectors.astype(np.float32, order="C"))
            * space.column_weights()[:, None]
        )
        positions = probes.starts[:, None] + np.arange(PASSAGE_TERMS)
        windows = np.where(
            positions < probes.stops[:, None], slots.take(positions, mode="clip"), 0
        )
        probe_vectors = self.embed(deduplicate_within_rows(windows))
        mean_cosines = 0.0
        for matches in _simulate_weakest_matches(windows, probes.needed, idf):
            match_vectors = self.embed(matches)
            mean_cosines += (
                np.einsum("ij,ij->i", probe_vectors, match_vectors)
                / _NUM_RANDOM_CONTEXTS
            )
        self.gates = np.maximum(_TOLERANCE * mean_cosines, min_cosine)
        self.cells = IVFIndex(probe_vectors, match_vectors, recall)

    def embed(self, slots: np.ndarray) -> np.ndarray:
        return normalize_rows(project(self.columns.take(slots), self.term_vectors))

    def search(
        self, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each batch, yield the passage indices, probe indices and cosines of pairs that meet their threshold."""
        for start in range(0, len(slots), _SEARCH_BATCH_PASSAGES):
            rows, probe_indices, cosines = self.cells.search(
                self.embed(slots[start : start + _SEARCH_BATCH_PASSAGES]), self.gates
            )
            yield start + rows, probe_indices, cosines


def _simulate_weakest_matches(
    windows: np.ndarray, min_terms: np.ndarray, idf: np.ndarray
) -> Iterator[np.ndarray]:
    terms_by_idf = np.take_along_axis(
        windows,
        np.argsort(np.where(windows, idf[windows], np.inf), kind="stable"),
        axis=1,
    )
    frequencies = np.exp(idf.max() - idf, dtype=np.float64) - 1
    frequencies[0] = 1
    rng = np.random.default_rng(0)
    for _ in range(_NUM_RANDOM_CONTEXTS):
        random_terms = rng.choice(
            NUM_SLOTS, windows.shape, p=frequencies / frequencies.sum()
        )
        yield deduplicate_within_rows(
            np.where(
                np.arange(PASSAGE_TERMS) < min_terms[:, None],
                terms_by_idf,
                random_terms,
            )
        )
