"""Dense and sparse feature matrices for one block, with the two matrix-vector products used by gradient descent.

``grouped`` gives each group of consecutive rows (a shard or a tiny batch) its own local weights. A sparse matrix has
local weights only for the features that each group uses, so local models cost no more than the rows themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_LONG_RUN_THRESHOLD = 100


def run_starts(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, given the run lengths."""
    return np.cumsum(sizes) - sizes


def _offsets(sizes: np.ndarray) -> np.ndarray:
    return np.append(0, np.cumsum(sizes)).astype(np.int32)


def _sum_by_slot(slots: np.ndarray, terms: np.ndarray, length: int) -> np.ndarray:
    return np.bincount(slots, terms, length).astype(float, copy=False)


class DenseMatrix:
    """A dense feature matrix with one row per example."""

    def __init__(self, values: np.ndarray):
        self.values = values
        self.columns = np.arange(values.shape[1], dtype=np.int32)

    @classmethod
    def from_arrow(cls, vectors: pa.ListArray) -> DenseMatrix:
        return cls(vectors.flatten().to_numpy().reshape(len(vectors), -1))

    def to_arrow(self) -> pa.ListArray:
        num_rows, num_cols = self.values.shape
        return pa.ListArray.from_arrays(
            _offsets(np.full(num_rows, num_cols)), self.values.ravel()
        )

    @property
    def operand(self) -> np.ndarray:
        """The representation passed to a custom loss function."""
        return self.values

    def runs(self, sizes: np.ndarray) -> Iterator[DenseMatrix]:
        return (
            DenseMatrix(self.values[start : start + size])
            for start, size in zip(run_starts(sizes), sizes)
        )

    def take(self, mask: np.ndarray) -> DenseMatrix:
        return DenseMatrix(self.values.compress(mask, axis=0))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return self.values @ weights

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return slopes @ self.values

    def grouped(self, sizes: np.ndarray) -> DenseGroups:
        return (
            LongDenseGroups if sizes.mean() >= _LONG_RUN_THRESHOLD else DenseGroups
        )(self.values, sizes)


class DenseGroups:
    """Groups of consecutive dense rows. Local weights are a matrix with one model per group."""

    def __init__(self, values: np.ndarray, sizes: np.ndarray):
        self.values = values
        self.sizes = sizes

    def spread(self, weights: np.ndarray) -> np.ndarray:
        return np.tile(weights, (len(self.sizes), 1))

    def margins(self, local_weights: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ij,ij->i", self.values, np.repeat(local_weights, self.sizes, axis=0)
        )

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * slopes[:, None], run_starts(self.sizes))

    def fold(self, local_weights: np.ndarray, group_scales: np.ndarray) -> np.ndarray:
        """Sum the local weights per column, scaling each group by its entry in ``group_scales``."""
        return group_scales @ local_weights


class LongDenseGroups(DenseGroups):
    """Dense groups large enough to justify a separate matrix product per group."""

    def margins(self, local_weights: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                rows @ model
                for rows, model in zip(
                    self._runs(self.values), local_weights, strict=True
                )
            ]
        )

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return np.array(
            [
                group_slopes @ rows
                for group_slopes, rows in zip(
                    self._runs(slopes), self._runs(self.values), strict=True
                )
            ]
        )

    def _runs(self, row_values: np.ndarray) -> list[np.ndarray]:
        return np.split(row_values, run_starts(self.sizes)[1:])


class SparseMatrix:
    """A sparse matrix in coordinate (COO) format.

    Entries are ``(row, slot, value)``, sorted by slot, then row. A slot is an index into the sorted ``columns``.
    """

    # Make NumPy defer ``array @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __init__(
        self,
        height: int,
        columns: np.ndarray,
        rows: np.ndarray,
        slots: np.ndarray,
        values: np.ndarray,
    ):
        self.height = height
        self.columns = columns
        self.rows = rows
        self.slots = slots
        self.values = values

    @classmethod
    def from_arrow(cls, vectors: pa.StructArray) -> SparseMatrix:
        indices = vectors.field("indices")
        values = vectors.field("vals").flatten().to_numpy()
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        # Pack the feature index and entry position into one int64 key for a fast, stable sort by feature.
        keys = np.sort(
            indices.flatten().to_numpy().astype(np.int64) << 32 | np.arange(len(rows))
        )
        features, order = keys >> 32, keys & 0xFFFFFFFF
        is_first = np.diff(features, prepend=-1) != 0
        return cls(
            len(vectors),
            features[is_first].astype(np.int32),
            rows[order],
            np.cumsum(is_first) - 1,
            values[order],
        )

    def to_arrow(self) -> pa.StructArray:
        order = np.argsort(self.rows, kind="stable")
        offsets = _offsets(np.bincount(self.rows, minlength=self.height))
        lists = [
            pa.ListArray.from_arrays(offsets, array[order])
            for array in (self.columns[self.slots], self.values)
        ]
        return pa.StructArray.from_arrays(lists, ["indices", "vals"])

    @property
    def operand(self) -> SparseMatrix:
        """The representation passed to a custom loss function."""
        return self

    def widened(self, columns: np.ndarray) -> SparseMatrix:
        """Reindex the entries against ``columns``, a sorted superset of the current columns."""
        slots = np.searchsorted(columns, self.columns)[self.slots]
        return SparseMatrix(self.height, columns, self.rows, slots, self.values)

    def runs(self, sizes: np.ndarray) -> Iterator[SparseMatrix]:
        group_ids = np.repeat(np.arange(len(sizes)), sizes)[self.rows]
        group_entries = np.split(
            np.argsort(group_ids, kind="stable"),
            np.cumsum(np.bincount(group_ids, minlength=len(sizes))),
        )
        for start, size, entries in zip(run_starts(sizes), sizes, group_entries):
            yield SparseMatrix(
                size,
                self.columns,
                self.rows[entries] - start,
                self.slots[entries],
                self.values[entries],
            )

    def take(self, mask: np.ndarray) -> SparseMatrix:
        entries = np.flatnonzero(mask[self.rows])
        rows = (np.cumsum(mask) - 1)[self.rows[entries]]
        return SparseMatrix(
            int(mask.sum()),
            self.columns,
            rows,
            self.slots[entries],
            self.values[entries],
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return _sum_by_slot(self.rows, self.values * weights[self.slots], self.height)

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return _sum_by_slot(
            self.slots, self.values * slopes[self.rows], len(self.columns)
        )

    __matmul__, __rmatmul__ = margins, gradient

    def grouped(self, sizes: np.ndarray) -> SparseGroups:
        return SparseGroups(self, sizes)


class SparseGroups:
    """Groups of consecutive sparse rows.

    Local weights are a flat array with one cell for each (group, feature) pair present in the data.
    """

    def __init__(self, matrix: SparseMatrix, sizes: np.ndarray):
        group_ids = np.repeat(np.arange(len(sizes)), sizes)[matrix.rows]
        is_first = (np.diff(matrix.slots, prepend=-1) != 0) | (
            np.diff(group_ids, prepend=-1) != 0
        )
        self.width = len(matrix.columns)
        self.cell_runs = group_ids[is_first]
        self.cell_slots = matrix.slots[is_first]
        self.by_cell = SparseMatrix(
            matrix.height,
            self.cell_slots,
            matrix.rows,
            np.cumsum(is_first) - 1,
            matrix.values,
        )

    def spread(self, weights: np.ndarray) -> np.ndarray:
        return weights[self.cell_slots]

    def margins(self, local_weights: np.ndarray) -> np.ndarray:
        return self.by_cell.margins(local_weights)

    def gradient(self, slopes: np.ndarray) -> np.ndarray:
        return self.by_cell.gradient(slopes)

    def fold(self, local_weights: np.ndarray, group_scales: np.ndarray) -> np.ndarray:
        """Sum the local weights per column, scaling each group by its entry in ``group_scales``."""
        return _sum_by_slot(
            self.cell_slots, local_weights * group_scales[self.cell_runs], self.width
        )
