"""An inverted file (IVF) index for cosine search over unit vectors, optimised for far more queries than vectors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from shardfit.llm.arrays import run_offsets, sort_with_indices

_CELLS_PER_SQRT_ROWS = 5
_TRAINING_ROWS_PER_CELL = 64
_KMEANS_ITERATIONS = 6

# Output values per matrix multiplication block, small enough to fit in the CPU cache.
_MATMUL_BLOCK_VALUES = 1 << 17


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise the rows in place. All-zero rows are left unchanged."""
    vectors *= (
        1 / np.sqrt(np.maximum(np.einsum("ij,ij->i", vectors, vectors), 1e-30))[:, None]
    )
    return vectors


class IVFIndex:
    """An IVF index with overlapping spherical k-means cells. Each query probes only its nearest cell.

    The number of cells is a small multiple of the square root of the number of vectors. Each vector is assigned to its
    nearest cell and to every other cell that is close enough, which moves the cost of multi-probe search to index time.

    :param examples: one representative query per vector that should retrieve that vector.
    :param recall: target recall on ``examples``. The cells overlap just enough to reach it.
    """

    def __init__(self, vectors: np.ndarray, examples: np.ndarray, recall: float):
        self.vectors = vectors
        self.centres = _fit_centroids(
            vectors,
            min(
                _CELLS_PER_SQRT_ROWS * math.isqrt(len(vectors)), len(vectors) // 16 + 1
            ),
        )
        probed_centroids = self.centres[_find_nearest_centroids(examples, self.centres)]
        min_cosine = (
            np.quantile(
                np.einsum("ij,ij->i", vectors, probed_centroids),
                1 - recall,
                method="lower",
            )
            - 1e-5
        )
        assignments = [
            offset * len(self.centres)
            + np.flatnonzero(
                cosines >= np.minimum(cosines.max(axis=1), min_cosine)[:, None]
            )
            for offset, cosines in _blockwise_dot_products(vectors, self.centres)
        ]
        vector_ids, cell_ids = np.divmod(np.concatenate(assignments), len(self.centres))
        cell_ids, vector_ids = sort_with_indices(cell_ids, vector_ids)
        self.members = np.split(
            vector_ids.astype(np.int32),
            np.searchsorted(cell_ids, np.arange(1, len(self.centres))),
        )

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query indices, vector indices and cosines of retrieved pairs that meet the per-vector threshold."""
        matches = [
            (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.float32))
        ]
        cell_ids, order = sort_with_indices(
            _find_nearest_centroids(queries, self.centres)
        )
        for start, stop in pairwise(run_offsets(cell_ids).tolist()):
            query_ids = order[start:stop]
            vector_ids = self.members[cell_ids[start]]
            cell_thresholds = thresholds.take(vector_ids)
            for offset, cosines in _blockwise_dot_products(
                queries.take(query_ids, axis=0), self.vectors.take(vector_ids, axis=0)
            ):
                hits = np.flatnonzero(cosines >= cell_thresholds)
                hit_rows, hit_columns = np.divmod(hits, len(vector_ids))
                matches.append(
                    (
                        query_ids.take(offset + hit_rows),
                        vector_ids.take(hit_columns),
                        cosines.take(hits),
                    )
                )
        return tuple(map(np.concatenate, zip(*matches, strict=True)))


def _fit_centroids(vectors: np.ndarray, num_centroids: int) -> np.ndarray:
    sample = vectors[
        np.random.default_rng(0).permutation(len(vectors))[
            : num_centroids * _TRAINING_ROWS_PER_CELL
        ]
    ]
    centroids = sample[:num_centroids].copy()
    for _ in range(_KMEANS_ITERATIONS):
        cell_ids, order = sort_with_indices(_find_nearest_centroids(sample, centroids))
        cell_starts = run_offsets(cell_ids)[:-1]
        centroids[cell_ids[cell_starts]] = normalize_rows(
            np.add.reduceat(sample[order], cell_starts)
        )
    return centroids


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int64)
    for offset, cosines in _blockwise_dot_products(points, centroids):
        nearest[offset : offset + len(cosines)] = cosines.argmax(axis=1)
    return nearest


def _blockwise_dot_products(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    block_size = max(_MATMUL_BLOCK_VALUES // max(len(right), 1), 64)
    return (
        (offset, left[offset : offset + block_size] @ right.T)
        for offset in range(0, len(left), block_size)
    )
