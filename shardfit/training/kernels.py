"""Per-block kernels that tasks run during a sweep.

The *baseline* model (see ``Settings.idle``) takes the same steps as a local model but with a zero gradient. The two
differ only in the features present in the local model's rows, so the local kernels return the sum of these deltas and
the optimizer adds it to the baseline. Tasks never materialize a full-width model for sparse data.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shardfit.functions.draws import sample_mask
from shardfit.training.blocks import Block
from shardfit.training.matrices import run_starts
from shardfit.training.settings import Settings


class SweepStats(NamedTuple):
    """Scalar totals aggregated over a sweep.

    :param rows: the number of sampled examples.
    :param loss: their total loss at the sweep's input weights.
    :param running_loss: the sweep's contribution to the loss reported by a local optimizer.
    :param shards: the number of shards in a tiny-batch mean or, for a gradient sum, the first shard's block count.
    """

    rows: float = 0.0
    loss: float = 0.0
    running_loss: float = 0.0
    shards: float = 0.0

    def plus(self, other: SweepStats) -> SweepStats:
        return SweepStats(
            *(left + right for left, right in zip(self, other, strict=True))
        )


def draw(block: Block, settings: Settings, iteration: int, step: int = 0) -> np.ndarray:
    """Return a boolean mask of the block's rows sampled for the given iteration and step."""
    if settings.fraction == 1.0:
        return np.ones(len(block), dtype=bool)
    return sample_mask(block.keys, settings.fraction, settings.seed, iteration, step)


def sum_gradient(
    block: Block,
    weights: np.ndarray,
    *,
    settings: Settings,
    target: int,
    first_shard: int,
    iteration: int,
    step: int,
) -> tuple[np.ndarray, SweepStats]:
    """Sum the gradient and loss over the sampled rows."""
    block = block.take(draw(block, settings, iteration, step))
    loss, gradient = settings.loss.totals(block.matrix, block.labels[target], weights)
    is_first = block.shard_id == first_shard
    return gradient, SweepStats(
        len(block), loss, loss if is_first else 0.0, float(is_first)
    )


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
    """Run all local SGD steps for each shard in the block, dividing its gradient sums by ``batch``."""
    shards = block.matrix.grouped(block.shard_sizes)
    labels = block.labels[target]
    is_first = np.arange(len(block.shard_sizes)) == 0
    local_weights = baseline = shards.spread(weights)
    stats, running_loss = SweepStats(), 0.0
    for step in range(1, settings.local_steps + 1):
        mask = draw(block, settings, iteration, step)
        margins = shards.margins(local_weights)
        if step == 1:
            stats = SweepStats(
                mask.sum(), settings.loss.value(margins, labels).sum(where=mask)
            )
        if block.shard_id == first_shard:
            shard_slice = slice(block.shard_sizes[0])
            running_loss += (
                settings.loss.value(margins[shard_slice], labels[shard_slice]).sum(
                    where=mask[shard_slice]
                )
                / batch
            )
            running_loss += shards.fold(
                settings.penalty(local_weights) - settings.penalty(baseline), is_first
            ).sum()
        slopes = np.where(mask, settings.loss.slope(margins, labels), 0.0)
        local_weights = settings.update(
            local_weights, shards.gradient(slopes) / batch, iteration, step
        )
        baseline = settings.idle(baseline, iteration, step)
    return shards.fold(
        local_weights - baseline, np.ones(len(is_first))
    ), stats._replace(running_loss=running_loss)


def step_tiny_batches(
    block: Block,
    weights: np.ndarray,
    *,
    settings: Settings,
    target: int,
    iteration: int,
    passed: dict,
) -> tuple[np.ndarray, SweepStats]:
    """Run the local steps for each batch fully contained in the block. A shard's averaging coefficients sum to 1."""
    block, sizes, avg_coeffs = split_into_batches(block, settings, iteration, passed)
    if not len(block):
        return np.zeros_like(weights), SweepStats()
    batches = block.matrix.grouped(sizes)
    labels = block.labels[target]
    row_batch_sizes = np.repeat(sizes, sizes)
    margins = block.matrix.margins(weights)
    losses = np.add.reduceat(settings.loss.value(margins, labels), run_starts(sizes))
    gradient = batches.gradient(settings.loss.slope(margins, labels) / row_batch_sizes)
    local_weights = baseline = batches.spread(weights)
    penalty = 0.0
    for step in range(1, settings.local_steps + 1):
        if settings.refresh_gradient and step > 1:
            gradient = batches.gradient(
                settings.loss.slope(batches.margins(local_weights), labels)
                / row_batch_sizes
            )
        local_weights = settings.update(local_weights, gradient, iteration, step)
        baseline = settings.idle(baseline, iteration, step)
        penalty += batches.fold(
            settings.penalty(local_weights) - settings.penalty(baseline), avg_coeffs
        ).sum()
    running_loss = avg_coeffs @ (losses / sizes) + penalty / settings.local_steps
    stats = SweepStats(
        sizes[avg_coeffs > 0].sum(),
        losses[avg_coeffs > 0].sum(),
        running_loss,
        avg_coeffs.sum(),
    )
    return batches.fold(local_weights - baseline, avg_coeffs), stats


def split_into_batches(
    block: Block, settings: Settings, iteration: int, passed: dict
) -> tuple[Block, np.ndarray, np.ndarray]:
    """Return the block's sampled rows, and each batch's size and averaging coefficient.

    A batch that crosses a block boundary has a coefficient of 0.
    """
    block = block.take(draw(block, settings, iteration))
    if not block.is_split or not len(block):
        return block, *_batch_whole_shards(block, settings.batch_size)
    offset = advance_shard_offset(
        passed, (iteration, block.shard_id), block.place, len(block)
    )
    sizes, is_complete = split_shard_range(
        offset, len(block), block.shard_rows, settings.batch_size
    )
    return block, sizes, is_complete / -(-block.shard_rows // settings.batch_size)


def advance_shard_offset(
    passed: dict, shard: tuple, segment_offset: int, rows: int
) -> int:
    """Return the current row offset for a shard segment and advance it in ``passed`` by ``rows``.

    Assumes the task processes the segment's blocks in order.
    """
    offset = passed.get((shard, segment_offset), segment_offset)
    passed[shard, segment_offset] = offset + rows
    return offset


def split_shard_range(
    place: int, rows: int, shard_rows: int, batch_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split a shard's row range ``[place, place + rows)`` at batch boundaries.

    Return each batch's row count within the range and whether the batch is fully contained in it.
    """
    starts = np.arange(place - place % batch_size, place + rows, batch_size)
    ends = np.minimum(starts + batch_size, shard_rows)
    sizes = np.minimum(ends, place + rows) - np.maximum(starts, place)
    return sizes, sizes == ends - starts


def _batch_whole_shards(block: Block, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each batch's size and its averaging coefficient within its shard."""
    batch_counts = -(-block.shard_sizes // batch_size)
    batch_indices = np.arange(batch_counts.sum()) - np.repeat(
        run_starts(batch_counts), batch_counts
    )
    sizes = np.minimum(
        np.repeat(block.shard_sizes, batch_counts) - batch_indices * batch_size,
        batch_size,
    )
    return sizes, np.repeat(1.0 / batch_counts, batch_counts)
