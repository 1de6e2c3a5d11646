"""Single-pass least squares.

The squared loss and its gradient over all rows depend on the data ``A = [X, y]`` only through its second moments, the
Gram matrix ``A^T A``. For low-dimensional dense features, one scan computes the moments, which can then be reused for
any number of full-batch iterations, penalties and warm starts.

The moments are stored as the triangular factor ``R`` of a QR decomposition, where ``R^T R = A^T A``. Accumulating the
Gram matrix directly would square the data, so a loss that is small relative to the targets would be lost to rounding
error. With ``R``, residuals are computed before squaring, so the results are as accurate as a full pass over the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

from shardfit.limits import BROADCAST_VALUES
from shardfit.training.blocks import Block
from shardfit.training.layout import TrainingSet
from shardfit.training.objectives import SQUARED
from shardfit.training.settings import MINIBATCH, Settings
from shardfit.training.transport import BLOCK_BATCH_BYTES, arrow_batch_limit

# Up to this many features, computing a row's pairwise products is cheaper than reading the row again.
_MAX_DIMENSION = 256

# Number of tasks whose factors are merged at each node of the tree aggregation.
_FAN_IN = 32

_FACTOR_SCHEMA = "selection long, factor binary"

# The SQL predicate that selects the blocks, and the index of the target label.
Selection = tuple[str, int]


def can_use_moments(data: TrainingSet, settings: Settings) -> bool:
    """Return whether the fit can be computed from second moments alone."""
    dimension = data.space.dimension
    is_narrow = (
        not data.space.sparse
        and dimension <= _MAX_DIMENSION
        and (dimension + 1) ** 2 <= BROADCAST_VALUES.of(data.spark)
    )
    return (
        is_narrow
        and settings.loss is SQUARED
        and settings.optimizer == MINIBATCH
        and settings.fraction == 1.0
    )


def collect_moments(data: TrainingSet, selections: Iterable[Selection]) -> None:
    """Compute and cache the ``R`` factor of each selection that is not yet in ``data.moments``."""
    num_cols = data.space.dimension + 1
    missing = sorted(set(selections) - set(data.moments))
    for chunk in batched(
        missing, max(1, BROADCAST_VALUES.of(data.spark) // (_FAN_IN * num_cols**2))
    ):
        data.moments.update(
            (chunk[idx], factor)
            for idx, factor in _compute_factors(data, chunk, num_cols).items()
        )


def squared_loss_sums(
    factor: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return the gradient sum and the loss sum at ``weights``."""
    residuals = factor @ np.append(weights, -1.0)
    return residuals @ factor[:, :-1], float(residuals @ residuals) / 2.0


def _compute_factors(
    data: TrainingSet, selections: Sequence[Selection], num_cols: int
) -> dict[int, np.ndarray]:
    targets = [target for _, target in selections]

    def unpack_blocks(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for row_idx, matches in enumerate(batch["meets"].to_pylist()):
                block = Block.unpack(batch, row_idx)
                for selection_idx in np.flatnonzero(matches).tolist():
                    yield selection_idx, np.column_stack(
                        [block.matrix.values, block.labels[targets[selection_idx]]]
                    )

    def unpack_factors(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return (
            (row["selection"], np.frombuffer(row["factor"]).reshape(-1, num_cols))
            for row in rows
        )

    matches = expr(f"array({', '.join(condition for condition, _ in selections)})")
    factors_df = data.blocks.withColumn("meets", matches).mapInArrow(
        lambda batches: _packed(unpack_blocks(batches)), _FACTOR_SCHEMA
    )
    num_tasks = data.partitions
    while num_tasks > _FAN_IN:
        num_tasks = math.ceil(num_tasks / _FAN_IN)
        factors_df = factors_df.repartition(num_tasks).mapInArrow(
            lambda batches: _packed(unpack_factors(batches)), _FACTOR_SCHEMA
        )
    data.work["sweeps"] += 1
    with arrow_batch_limit(data.spark, BLOCK_BATCH_BYTES):
        return _merge_factors(unpack_factors(factors_df.toArrow().to_batches()))


def _merge_factors(chunks: Iterable[tuple[int, np.ndarray]]) -> dict[int, np.ndarray]:
    """Reduce the chunks to one ``R`` factor per selection.

    A factor has the same second moments as its source rows, so it can be stacked with more rows or other factors.
    """
    factors: dict[int, np.ndarray] = {}
    for selection_idx, rows in chunks:
        factors[selection_idx] = np.linalg.qr(
            np.vstack([factors.get(selection_idx, rows[:0]), rows]), mode="r"
        )
    return factors


def _packed(chunks: Iterable[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    for selection_idx, factor in _merge_factors(chunks).items():
        yield pa.record_batch(
            {"selection": [selection_idx], "factor": [factor.tobytes()]}
        )
