"""Local kernels for user-defined functions that need a model's full weight vector.

They compute the same results as their counterparts in :mod:`shardfit.training.kernels`, but take the full vector and
process the local models sequentially at full width. Only a few models are in memory at once; runtime grows with width.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from shardfit.training.blocks import Block
from shardfit.training.kernels import SweepStats, split_into_batches, draw
from shardfit.training.matrices import DenseMatrix, SparseMatrix, run_starts
from shardfit.training.settings import Settings


def step_whole_shards(
    block: Block,
    weights: np.ndarray,
    *,
    settings: Settings,
    target: int,
    first_shard: int,
    iteration: int,
    batch: float,
) -> tuple[np.ndarray, SweepStats]:
    baselines = _zero_gradient_models(weights, settings, iteration)
    sample_masks = [
        draw(block, settings, iteration, step)
        for step in range(1, settings.local_steps + 1)
    ]
    deltas = np.zeros_like(weights)
    initial_loss = 0.0
    running_loss = 0.0
    for rows, matrix in _runs(block, block.shard_sizes):
        local_weights = weights
        for step, sampled in enumerate((mask[rows] for mask in sample_masks), 1):
            loss, gradient = settings.loss.totals(
                matrix.take(sampled), block.labels[target, rows][sampled], local_weights
            )
            initial_loss += loss if step == 1 else 0.0
            if block.shard_id == first_shard and rows.start == 0:
                running_loss += loss / batch + _excess_penalty(
                    local_weights, baselines[step - 1], settings
                )
            local_weights = settings.update(
                local_weights, gradient / batch, iteration, step
            )
        deltas += local_weights - baselines[-1]
    return deltas, SweepStats(sample_masks[0].sum(), initial_loss, running_loss)


def step_tiny_batches(
    block: Block,
    weights: np.ndarray,
    *,
    settings: Settings,
    target: int,
    iteration: int,
    passed: dict,
) -> tuple[np.ndarray, SweepStats]:
    block, sizes, batch_weights = split_into_batches(block, settings, iteration, passed)
    baselines = _zero_gradient_models(weights, settings, iteration)
    deltas = np.zeros_like(weights)
    stats = SweepStats()
    for (rows, matrix), batch_weight in zip(
        _runs(block, sizes), batch_weights, strict=True
    ):
        if not batch_weight:
            continue
        local_weights = weights
        labels = block.labels[target, rows]
        penalty = 0.0
        loss, gradient = settings.loss.totals(matrix, labels, weights)
        for step in range(1, settings.local_steps + 1):
            if settings.refresh_gradient and step > 1:
                _, gradient = settings.loss.totals(matrix, labels, local_weights)
            local_weights = settings.update(
                local_weights, gradient / len(labels), iteration, step
            )
            penalty += _excess_penalty(local_weights, baselines[step], settings)
        deltas += batch_weight * (local_weights - baselines[-1])
        running_loss = batch_weight * (
            loss / len(labels) + penalty / settings.local_steps
        )
        stats = stats.plus(SweepStats(len(labels), loss, running_loss, batch_weight))
    return deltas, stats


def _runs(
    block: Block, sizes: np.ndarray
) -> Iterator[tuple[slice, DenseMatrix | SparseMatrix]]:
    return zip(
        map(slice, run_starts(sizes), np.cumsum(sizes)),
        block.matrix.runs(sizes),
        strict=True,
    )


def _zero_gradient_models(
    weights: np.ndarray, settings: Settings, iteration: int
) -> list[np.ndarray]:
    """Return the initial weights, followed by the weights after each local step with a zero gradient."""
    steps = range(1, settings.local_steps + 1)
    return list(
        accumulate(
            steps,
            lambda model, step: settings.idle(model, iteration, step),
            initial=weights,
        )
    )


def _excess_penalty(
    local_weights: np.ndarray, baseline: np.ndarray, settings: Settings
) -> float:
    return float(np.sum(settings.penalty(local_weights) - settings.penalty(baseline)))
