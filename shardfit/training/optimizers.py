"""A single iteration of each of the three optimizers, expressed as sweeps (passes over the data).

With ``n`` examples in ``P`` shards, sample fraction ``f`` and ``K`` local steps:

``minibatch``
    Takes one step using a sample's gradient sum divided by the expected sample size ``n*f``.
``local_sgd``
    Each shard takes ``K`` steps on fresh samples of its own rows, dividing by ``n*f/P`` regardless of its size. The
    new model is the unweighted mean of the local models (McDonald, Hall and Mann 2010; Stich 2019).
``tiny_batch``
    Each shard's sampled rows are split into small batches in row order. Each batch takes ``K`` steps from the
    iteration's weights. The new model is the unweighted mean within each shard, then across shards that have a batch.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial, reduce
from types import ModuleType
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shardfit.training import kernels, whole_models
from shardfit.training.kernels import SweepStats, sum_gradient
from shardfit.training.layout import Scope, TrainingSet
from shardfit.training.moments import squared_loss_sums
from shardfit.training.objectives import SQUARED, ModelLoss
from shardfit.training.seams import align_blocks_to_batches
from shardfit.training.settings import LOCAL_SGD, MINIBATCH, TINY_BATCH, Settings
from shardfit.training.sweeps import Procedure, Sweep, combine_procedures
from shardfit.training.transport import PrepickledFunction
from shardfit.training.weights import ArrayWeights, Weights


class IterationResult(NamedTuple):
    """The result of an iteration.

    :param loss: the optimizer-specific running loss, or None if no local model contributed.
    :param tally: the sample size and loss sum, evaluated at the iteration's input weights.
    """

    weights: Weights
    loss: float | None
    tally: SweepStats


@dataclass(frozen=True, eq=False)
class Problem:
    """The training data, settings and target of a single fit.

    :param target: the index of the target label in the training set's labels.
    :param start_penalty: the penalty of the initial weights, included in the local optimizers' running losses.
    """

    data: TrainingSet
    settings: Settings
    scope: Scope
    target: int
    start_penalty: float = 0.0
    _kernels: dict = field(default_factory=dict, init=False, repr=False)

    @property
    def local_kernels(self) -> ModuleType:
        """The kernel module to use for local steps.

        The default kernels receive only the weights for a block's columns. For dense data with one weight per
        column, that is already the full model.
        """
        has_full_model = not self.data.space.sparse and not isinstance(
            self.settings.loss, ModelLoss
        )
        return (
            whole_models
            if self.settings.needs_whole_model and not has_full_model
            else kernels
        )

    def sweep(
        self,
        kernel: Callable,
        weights: Weights,
        block_filter: str | None = None,
        sources: tuple[DataFrame, ...] = (),
        **kwargs: Any,
    ) -> Procedure[tuple[Weights, SweepStats]]:
        """Sum a kernel's output over the fit's blocks, optionally restricted by the SQL predicate ``block_filter``."""
        if kernel not in self._kernels:
            self._kernels[kernel] = PrepickledFunction(
                partial(kernel, settings=self.settings, target=self.target)
            )
        bound_kernel = partial(self._kernels[kernel], **kwargs)
        condition = (
            self.scope.condition
            if block_filter is None
            else f"({self.scope.condition}) AND {block_filter}"
        )
        whole_model = self.local_kernels is whole_models
        [(vector, stats)] = yield [
            Sweep(
                bound_kernel,
                weights,
                sources or (self.data.blocks,),
                condition,
                whole_model,
            )
        ]
        return vector, SweepStats(*stats)

    def gradient_sum(
        self,
        weights: Weights,
        iteration: int,
        step: int = 0,
        block_filter: str | None = None,
    ) -> Procedure[tuple[Weights, SweepStats]]:
        """Sum the gradient and loss over one sample. Skips the sweep if cached moments cover these rows."""
        moments = self.data.moments.get((self.scope.condition, self.target))
        is_full_batch = block_filter is None and self.settings.fraction == 1.0
        if (
            moments is not None
            and is_full_batch
            and self.settings.loss is SQUARED
            and isinstance(weights, ArrayWeights)
        ):
            gradient, loss = squared_loss_sums(moments, weights.values)
            return ArrayWeights(weights.features, gradient), SweepStats(
                self.scope.examples, loss
            )
        kwargs = {
            "first_shard": self.scope.first_shard,
            "iteration": iteration,
            "step": step,
        }
        return (yield from self.sweep(sum_gradient, weights, block_filter, **kwargs))

    def idle_penalties(self, weights: Weights, iteration: int, num_steps: int) -> float:
        """Sum the model's penalty after each of the first ``num_steps`` local steps, assuming a zero gradient."""
        settings = self.settings

        def sum_penalties(values: np.ndarray) -> np.ndarray:
            total = 0.0
            for step in range(1, num_steps + 1):
                values = settings.idle(values, iteration, step)
                total = total + settings.penalty(values)
            return total

        return weights.total(sum_penalties) if num_steps else 0.0

    def idle(
        self, iteration: int, num_steps: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that applies the first ``num_steps`` local steps with a zero gradient."""
        settings = self.settings
        return partial(
            reduce,
            lambda values, step: settings.idle(values, iteration, step),
            range(1, num_steps + 1),
        )


def minibatch(
    problem: Problem, weights: Weights, iteration: int
) -> Procedure[IterationResult]:
    """Run one iteration of mini-batch gradient descent.

    The running loss is the sample's loss sum divided by ``n*f``, plus the penalty, both evaluated before the step.
    """
    settings = problem.settings
    batch_size = problem.scope.examples * settings.fraction
    gradient, stats = yield from problem.gradient_sum(weights, iteration)
    new_weights = weights.apply(
        lambda w, g: settings.update(w, g / batch_size, iteration), gradient
    )
    return IterationResult(
        new_weights, stats.loss / batch_size + weights.total(settings.penalty), stats
    )


def local_sgd(
    problem: Problem, weights: Weights, iteration: int
) -> Procedure[IterationResult]:
    """Run one iteration of local SGD.

    Unsplit shards take all their steps in one sweep; split shards share one sweep per step.

    The running loss comes from the first shard: its loss sum divided by ``n*f/P``, plus the penalty, averaged over
    its steps. The first step uses the penalty of the fit's initial weights.
    """
    settings = problem.settings
    data = problem.data
    num_shards = problem.scope.shards
    batch_size = problem.scope.examples * settings.fraction / num_shards
    procedures = []
    if data.split_shards < num_shards:
        kwargs = {
            "first_shard": problem.scope.first_shard,
            "iteration": iteration,
            "batch": batch_size,
        }
        unsplit_filter = "NOT is_split" if data.split_shards else None
        procedures.append(
            problem.sweep(
                problem.local_kernels.step_whole_shards,
                weights,
                unsplit_filter,
                **kwargs,
            )
        )
    if data.split_shards:
        procedures.append(_step_split_shards(problem, weights, iteration, batch_size))
    deltas, partial_stats = zip(
        *(yield from combine_procedures(procedures)), strict=True
    )
    stats = reduce(SweepStats.plus, partial_stats)

    penalties = problem.start_penalty + problem.idle_penalties(
        weights, iteration, settings.local_steps - 1
    )
    zero_grad_update = problem.idle(iteration, settings.local_steps)
    new_weights = weights.apply(
        lambda w, *delta_sums: zero_grad_update(w) + sum(delta_sums) / num_shards,
        *deltas,
    )
    return IterationResult(
        new_weights, (stats.running_loss + penalties) / settings.local_steps, stats
    )


def _step_split_shards(
    problem: Problem, weights: Weights, iteration: int, batch_size: float
) -> Procedure[tuple[Weights, SweepStats]]:
    """Run the local steps for split shards; the counterpart of :func:`~shardfit.training.kernels.step_whole_shards`."""
    delta_sum, stats = None, SweepStats()
    full_width = problem.settings.needs_whole_model or not problem.data.space.sparse
    for local, block_filter in weights.per_shard(problem.data, full_width):
        delta, wave_stats = yield from _step_wave(
            problem, weights, local, block_filter, iteration, batch_size
        )
        delta_sum = (
            delta
            if delta_sum is None
            else weights.apply(lambda _, acc, x: acc + x, delta_sum, delta)
        )
        stats = stats.plus(wave_stats)
    return delta_sum, stats


def _step_wave(
    problem: Problem,
    weights: Weights,
    local: Weights,
    block_filter: str,
    iteration: int,
    batch_size: float,
) -> Procedure[tuple[Weights, SweepStats]]:
    settings = problem.settings
    initial_stats, running_loss = SweepStats(), 0.0
    for step in range(1, settings.local_steps + 1):
        gradients, stats = yield from problem.gradient_sum(
            local, iteration, step, block_filter
        )
        running_loss += stats.running_loss / batch_size
        if step == 1:
            initial_stats = stats
        elif stats.shards:
            excess_penalty = partial(
                _excess_penalty, settings, problem.idle(iteration, step - 1)
            )
            running_loss += local.of_shard(problem.scope.first_shard).total(
                excess_penalty, weights
            )
        local = local.apply(
            lambda v, g, step=step: settings.update(v, g / batch_size, iteration, step),
            gradients,
        )
    zero_grad_update = problem.idle(iteration, settings.local_steps)
    deltas = local.apply(lambda v, w: v - zero_grad_update(w), weights)
    return deltas.sum_over_shards(), initial_stats._replace(running_loss=running_loss)


def _excess_penalty(
    settings: Settings, idle: Callable, local: np.ndarray, shared: np.ndarray
) -> np.ndarray:
    return settings.penalty(local) - settings.penalty(idle(shared))


def tiny_batch(
    problem: Problem, weights: Weights, iteration: int
) -> Procedure[IterationResult]:
    """Run one tiny-batch iteration. If no rows are sampled, the weights are unchanged and the loss is None.

    The running loss is averaged the same way as the models. Each batch contributes its mean loss before the steps
    plus a penalty term: the summed penalties of the fit's initial weights and of the batch's model after each step,
    divided by ``K``.
    """
    settings = problem.settings
    sources = align_blocks_to_batches(problem.data, settings, iteration)
    kernel = problem.local_kernels.step_tiny_batches
    # Each task gets its own copy of ``passed``, where it keeps running counts across its blocks.
    delta, stats = yield from problem.sweep(
        kernel, weights, sources=sources, iteration=iteration, passed={}
    )
    num_shards = round(stats.shards)
    if not num_shards:
        return IterationResult(weights, None, stats)
    penalties = problem.start_penalty + problem.idle_penalties(
        weights, iteration, settings.local_steps
    )
    zero_grad_update = problem.idle(iteration, settings.local_steps)
    new_weights = weights.apply(
        lambda w, delta_sum: zero_grad_update(w) + delta_sum / num_shards, delta
    )
    return IterationResult(
        new_weights,
        stats.running_loss / num_shards + penalties / settings.local_steps,
        stats,
    )


ITERATION_FUNCTIONS = {
    MINIBATCH: minibatch,
    LOCAL_SGD: local_sgd,
    TINY_BATCH: tiny_batch,
}
