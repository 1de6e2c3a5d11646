"""Latent semantic analysis of passages: TF-IDF weights and a distributed randomized SVD (Halko et al., 2011)."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardfit.llm.arrays import (
    sizes_to_offsets,
    rebatch_by_bytes,
    run_offsets,
    sort_with_indices,
    span_indices,
)
from shardfit.llm.passages import READ_BYTES, NUM_SLOTS, PassageReader
from shardfit.llm.staging import broadcast_object
from shardfit.llm.sums import sum_over_tasks

_OVERSAMPLING = 16

# Eigenvalues below this fraction of the largest are float32 rounding error.
_NOISE_FLOOR = 1e-6

# Passages per projection batch, small enough for their sums to stay in the CPU cache.
_PROJECTION_BATCH_ROWS = 64

# Number of leading columns whose co-occurrences are accumulated in a dense matrix, which takes 32 MB.
_PAIRED_COLUMNS = 2048

# Passages per scatter-add batch, and a text size that usually stays under that row limit.
_SCATTER_BATCH_ROWS = 1 << 13
_SCATTER_BATCH_BYTES = 3 << 17

# Number of a term's products summed in each step of the tree reduction.
_SUM_FAN_IN = 4


@dataclass(frozen=True)
class TermSpace:
    """TF-IDF space for passages, with binary term frequencies. Only the slots in ``vocabulary`` get a column.

    The decomposition is fastest if the vocabulary begins with its most frequent terms.
    """

    weights: np.ndarray
    vocabulary: np.ndarray

    @property
    def width(self) -> int:
        return len(self.vocabulary) + 1

    def columns(self) -> np.ndarray:
        """Map each slot to its column index. Out-of-vocabulary slots map to column 0, which is always zero."""
        columns = np.zeros(NUM_SLOTS, np.int32)
        columns[self.vocabulary] = np.arange(1, self.width)
        return columns

    def column_weights(self) -> np.ndarray:
        return np.append(np.float32(0), self.weights[self.vocabulary])

    def norms(self, slots: np.ndarray) -> np.ndarray:
        """Return the L2 norm of each passage vector, including out-of-vocabulary terms."""
        weights = self.weights.take(slots)
        return np.sqrt(np.einsum("ij,ij->i", weights, weights))


def compute_idf(
    texts: DataFrame, reader: Callable[[], PassageReader]
) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each slot over all passages in ``text``, and the number of passages."""

    def count_slots(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(NUM_SLOTS, np.int64)
        n_passages = 0
        for batch in rebatch_by_bytes(batches, READ_BYTES):
            slots = reader().read(batch["text"]).slots
            np.add.at(counts, slots.ravel().astype(np.intp), 1)
            n_passages += len(slots)
        counts[0] = n_passages
        return counts

    counts = sum_over_tasks(
        texts, count_slots, (NUM_SLOTS,), tasks=texts.rdd.getNumPartitions()
    )
    idf = 1 + np.log((counts[0] + 1) / (counts + 1))
    idf[0] = 0
    return idf.astype(np.float32), int(counts[0])


def right_singular_vectors(
    texts: DataFrame,
    reader: Callable[[], PassageReader],
    space: TermSpace,
    rank: int,
    seed: int = 0,
) -> np.ndarray:
    """Return the top ``rank`` right singular vectors of the passage-term matrix A.

    Each row of A is a passage of ``text``, normalized to unit length and scaled by ``weight``. A is never
    materialized: tasks multiply their rows by a tall-skinny matrix, and Spark sums the results. A random subspace is
    multiplied by A^T A twice, with one scan each. The Nystrom method then recovers the vectors without another scan.
    """
    spark = texts.sparkSession
    n_tasks = texts.rdd.getNumPartitions()
    broadcast_space = broadcast_object(spark, space)

    def multiply_by_gram(matrix: np.ndarray) -> np.ndarray:
        broadcast_matrix = broadcast_object(spark, matrix.astype(np.float32))

        def multiply_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return _gram_product(
                batches, reader(), broadcast_space(), broadcast_matrix()
            )

        return sum_over_tasks(texts, multiply_partition, matrix.shape, n_tasks)

    random_basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((space.width, rank + _OVERSAMPLING))
    ).Q
    basis = np.linalg.qr(multiply_by_gram(random_basis)).Q
    product = multiply_by_gram(basis)
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    gram_factor = product @ (
        eigenvectors
        / np.sqrt(np.maximum(eigenvalues, _NOISE_FLOOR * eigenvalues[-1] or 1.0))
    )
    return np.linalg.svd(gram_factor, full_matrices=False).U[:, :rank]


def project(columns: np.ndarray, term_vectors: np.ndarray) -> np.ndarray:
    """Sum the term vectors of each passage."""
    sums = np.empty((len(columns), term_vectors.shape[1]), np.float32)
    ones = np.ones(columns.shape[1], np.float32)
    for start in range(0, len(columns), _PROJECTION_BATCH_ROWS):
        rows = slice(start, start + _PROJECTION_BATCH_ROWS)
        np.matmul(ones, term_vectors.take(columns[rows], axis=0), out=sums[rows])
    return sums


def _gram_product(
    batches: Iterator[pa.RecordBatch],
    reader: PassageReader,
    space: TermSpace,
    matrix: np.ndarray,
) -> np.ndarray:
    """Compute A^T A times ``matrix`` for one task's rows, in time proportional to their term count.

    Passages made of frequent terms repeat the same term pairs, so those are aggregated first and multiplied once.
    """
    slot_to_column = space.columns()
    weights = space.column_weights()[:, None]
    weighted = weights * matrix
    total = np.zeros(matrix.shape)
    n_dense = min(space.width, _PAIRED_COLUMNS)
    pairs = np.zeros((n_dense, n_dense))
    for batch in rebatch_by_bytes(batches, _SCATTER_BATCH_BYTES):
        passages = reader.read(batch["text"])
        scales = (
            batch["weight"].to_numpy()[passages.owners] / space.norms(passages.slots)
        ).astype(np.float32)
        for start in range(0, len(scales), _SCATTER_BATCH_ROWS):
            rows = slice(start, start + _SCATTER_BATCH_ROWS)
            columns = np.sort(slot_to_column.take(passages.slots[rows]))[:, ::-1]
            squared_scales = scales[rows] ** 2
            has_rare = columns[:, 0] >= n_dense
            _add_pairs(pairs, columns[~has_rare], squared_scales[~has_rare])
            _scatter_add(
                total,
                columns[has_rare],
                project(columns[has_rare], weighted) * squared_scales[has_rare, None],
            )
    total[:n_dense] += (
        pairs @ weighted[:n_dense]
        + pairs.T @ weighted[:n_dense]
        - pairs.diagonal()[:, None] * weighted[:n_dense]
    )
    return weights * total


def _add_pairs(pairs: np.ndarray, columns: np.ndarray, weights: np.ndarray) -> None:
    """Add weighted term co-occurrences to the upper triangle. Each row of ``columns`` must be sorted descending."""
    order = np.argsort(-np.count_nonzero(columns, axis=1))
    terms_by_position = columns[order].T.astype(np.intp, order="C")
    weights = weights[order].astype(pairs.dtype)
    for position, count in enumerate(np.count_nonzero(terms_by_position, axis=1)):
        flat_indices = (
            terms_by_position[position, :count] * len(pairs)
            + terms_by_position[: position + 1, :count]
        )
        np.add.at(
            pairs.ravel(), flat_indices.ravel(), np.tile(weights[:count], position + 1)
        )


def _scatter_add(total: np.ndarray, columns: np.ndarray, products: np.ndarray) -> None:
    """Add each passage's product to the rows of ``total`` for its terms.

    Each term's products are summed by a tree reduction over small zero-padded groups, far faster than ``reduceat``.
    """
    nonzero_indices = np.flatnonzero(columns)
    terms, source_rows = sort_with_indices(
        columns.take(nonzero_indices), nonzero_indices // columns.shape[1]
    )
    while len(terms):
        offsets = run_offsets(terms)
        run_lengths = np.diff(offsets)
        group_counts = -(-run_lengths // _SUM_FAN_IN)
        groups = np.full((group_counts.sum(), _SUM_FAN_IN), len(products))
        groups.ravel()[
            span_indices(_SUM_FAN_IN * sizes_to_offsets(group_counts)[:-1], run_lengths)
        ] = source_rows
        products = project(groups, np.vstack([products, np.zeros_like(products[:1])]))
        terms = np.repeat(terms[offsets[:-1]], group_counts)
        is_reduced = np.repeat(group_counts == 1, group_counts)
        total[terms[is_reduced]] += products[is_reduced]
        terms = terms[~is_reduced]
        source_rows = np.flatnonzero(~is_reduced)
