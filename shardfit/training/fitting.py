"""Model fitting, for a single model or for multiple models that share scans of one training set."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from itertools import batched
from typing import NamedTuple, TypeVar

import numpy as np

from shardfit.functions.vectors import FeatureSpace
from shardfit.limits import BROADCAST_VALUES
from shardfit.model import LinearModel, IterationMetrics, TrainingSummary
from shardfit.sources.examples import Examples
from shardfit.training.layout import Scope, TrainingSet, training_set
from shardfit.training.moments import collect_moments, can_use_moments
from shardfit.training.objectives import ModelLoss
from shardfit.training.optimizers import ITERATION_FUNCTIONS, Problem
from shardfit.training.seams import can_broadcast_offsets
from shardfit.training.settings import LOCAL_SGD, MINIBATCH, TINY_BATCH, Settings
from shardfit.training.sweeps import Procedure, run, combine_procedures
from shardfit.training.weights import (
    ArrayWeights,
    InitialWeights,
    TableWeights,
    Weights,
    as_array,
    as_weights,
    pad_weights,
)

log = logging.getLogger(__name__)

T = TypeVar("T")

# Maximum number of rounds for broadcasting the local models of split shards. More would underutilize the cluster.
_MAX_WAVES = 8


class DivergenceError(ArithmeticError):
    """Raised when training produces non-finite weights."""


@dataclass(frozen=True, eq=False)
class Fit:
    """Specification of one model to fit on a training set.

    :param start: the initial weights. Defaults to zeros.
    :param label: the name of the target label in the training set.
    :param scope: the subset to train on. Defaults to the full training set.
    :param resume: a model to resume from, produced by an interrupted run of the same fit.
    :param after_iteration: a callback invoked with the model after each iteration. Return true to stop early.
    """

    settings: Settings
    start: InitialWeights = None
    label: str = "label"
    scope: Scope | None = None
    resume: LinearModel | None = None
    after_iteration: Callable[[LinearModel], bool | None] | None = None


class LossMetrics(NamedTuple):
    """A model's mean loss and objective (mean loss plus regularization penalty) on a set of examples."""

    mean_loss: float
    objective: float


def train(
    examples: Examples, settings: Settings, start: InitialWeights = None
) -> LinearModel:
    """Fit a single model. Its ``summary`` reports the number of excluded rows and the loss per iteration.

    :raises ValueError: before training, if there are no valid examples or the initial weights are invalid.
    :raises DivergenceError: if the weights become non-finite.
    """
    fit = Fit(settings, validate_initial_weights(start, examples.space, settings))
    with training_set(examples, [settings.layout]) as data:
        return require_finite(fit_many(data, [fit])[0])


def validate_initial_weights(
    start: InitialWeights, space: FeatureSpace, settings: Settings
) -> Weights:
    """Validate a fit's initial weights. Arbitrary lengths are allowed only with a :class:`ModelLoss`."""
    return as_weights(start, space, any_length=isinstance(settings.loss, ModelLoss))


def require_finite(model: LinearModel) -> LinearModel:
    if model.summary.diverged:
        raise DivergenceError(
            f"the weights are not finite after iteration {model.summary.iterations}; "
            "lower the step size or scale the features"
        )
    return model


def fit_many(data: TrainingSet, fits: Sequence[Fit]) -> list[LinearModel]:
    """Fit multiple models with shared sweeps. A diverged model is flagged in its summary and the rest continue."""
    return run_fits(data, fits, _run_gradient_descent)


def measure(
    data: TrainingSet, fits: Sequence[Fit], models: Sequence[LinearModel]
) -> list[LossMetrics]:
    """Evaluate the models in one shared sweep, each with the loss, penalty, label and scope of its matching fit."""
    eval_fits = [
        Fit(
            replace(fit.settings, optimizer=MINIBATCH, fraction=1.0),
            label=fit.label,
            scope=fit.scope,
            resume=model,
        )
        for fit, model in zip(fits, models, strict=True)
    ]
    return run_fits(data, eval_fits, _evaluate)


def run_fits(
    data: TrainingSet,
    fits: Sequence[Fit],
    procedure: Callable[[Problem, Weights, Fit], Procedure[T]],
) -> list[T]:
    """Run ``procedure`` for each fit, batching as many fits as the broadcast limit allows.

    If any single fit exceeds the limit, the fits run sequentially. The oversized fit stores its weights in a table,
    unless a user-supplied function needs them in one array.
    """
    if not fits:
        return []
    for fit in fits:
        _validate_fit(data, fit)
    initial_weights = [
        (
            fit.resume.weights
            if fit.resume
            else validate_initial_weights(fit.start, data.space, fit.settings)
        )
        for fit in fits
    ]
    sizes = [
        _broadcast_size(data, fit.settings, start)
        for fit, start in zip(fits, initial_weights, strict=True)
    ]
    limit = BROADCAST_VALUES.of(data.spark)
    use_table = [
        size > limit and not fit.settings.needs_whole_model
        for fit, size in zip(fits, sizes, strict=True)
    ]
    has_tiny_batch = any(fit.settings.optimizer == TINY_BATCH for fit in fits)
    needs_block_join = any(use_table) or (
        has_tiny_batch and not can_broadcast_offsets(data)
    )

    results: list[T] = []
    with (
        data.keyed_copy() if needs_block_join and not data.keyed else nullcontext(data)
    ) as prepared:
        problems = [
            Problem(
                prepared,
                fit.settings,
                fit.scope or data.scope,
                data.labels.index(fit.label),
            )
            for fit in fits
        ]
        collect_moments(
            prepared,
            [
                (p.scope.condition, p.target)
                for p in problems
                if can_use_moments(prepared, p.settings)
            ],
        )
        for group in batched(
            zip(problems, initial_weights, fits, use_table, strict=True),
            max(int(limit / max(*sizes, 1)), 1),
        ):
            results += run(
                prepared,
                combine_procedures(
                    [procedure(*_prepare_fit(*fit_args)) for fit_args in group]
                ),
            )
    return results


def build_model(
    problem: Problem,
    weights: Weights,
    history: Sequence[IterationMetrics],
    **flags: bool,
) -> LinearModel:
    data, settings = problem.data, problem.settings
    counts = problem.scope.examples, data.left_out, problem.scope.shards
    summary = TrainingSummary(
        *counts, tuple(history), start_penalty=problem.start_penalty, **flags
    )
    return LinearModel(
        data.spark, settings.kind, data.space, weights, settings.describe(), summary
    )


def _broadcast_size(data: TrainingSet, settings: Settings, start: Weights) -> float:
    """Return the number of weights this fit would need to broadcast per sweep."""
    if data.features is None or isinstance(start, TableWeights):
        return math.inf
    width = len(data.features) + np.count_nonzero(
        ~np.isin(start.features, data.features)
    )
    if settings.optimizer != LOCAL_SGD or not data.split_shards:
        return width
    limit = BROADCAST_VALUES.of(data.spark)
    total_size = (
        data.split_cells
        if data.space.sparse and not settings.needs_whole_model
        else width * data.split_shards
    )
    return (
        max(width, min(total_size, limit))
        if total_size <= _MAX_WAVES * limit
        else total_size
    )


def _validate_fit(data: TrainingSet, fit: Fit) -> None:
    if not {fit.settings.optimizer, fit.settings.layout} & data.optimizers:
        raise ValueError(
            f"the training set was not laid out for {fit.settings.optimizer}"
        )
    if fit.label not in data.labels:
        raise ValueError(f"the training set has no label {fit.label!r}")


def _prepare_fit(
    problem: Problem, start: Weights, fit: Fit, as_table: bool
) -> tuple[Problem, Weights, Fit]:
    """Pad the initial weights to the full model size and record the initial penalty."""
    data, settings = problem.data, fit.settings
    if isinstance(settings.loss, ModelLoss) and not data.space.sparse:
        start = as_array(start, data.spark)
        indices = np.arange(
            start.features.max(initial=-1) + 1 or data.space.dimension, dtype=np.int32
        )
        weights = ArrayWeights(indices, start.at(indices))
    else:
        weights = pad_weights(start, data, as_table=as_table)
    if settings.optimizer == MINIBATCH:
        return problem, weights, fit
    penalty = (
        fit.resume.summary.start_penalty
        if fit.resume
        else weights.total(settings.penalty)
    )
    return replace(problem, start_penalty=penalty), weights, fit


def _run_gradient_descent(
    problem: Problem, weights: Weights, fit: Fit
) -> Procedure[LinearModel]:
    settings = problem.settings
    model = fit.resume or build_model(problem, weights, [])
    history = list(model.summary.history)
    while len(history) < settings.iterations and not (
        model.summary.converged or model.summary.diverged
    ):
        iteration = len(history) + 1
        new_weights, loss, stats = yield from ITERATION_FUNCTIONS[settings.optimizer](
            problem, weights, iteration
        )
        if settings.fraction == 1.0 and stats.rows != problem.scope.examples:
            raise RuntimeError(
                f"the input changed during the fit: {stats.rows:.0f} rows, not {problem.scope.examples}"
            )
        objective = (
            stats.loss / stats.rows + weights.total(settings.penalty)
            if stats.rows
            else None
        )
        history.append(IterationMetrics(iteration, loss, objective))
        log.info("%s by %s: %s", settings.kind, settings.optimizer, history[-1])
        converged = _has_converged(weights, new_weights, settings.tolerance)
        diverged = not math.isfinite(new_weights.largest_magnitude())
        weights = new_weights
        model = build_model(
            problem, new_weights, history, converged=converged, diverged=diverged
        )
        if fit.after_iteration is not None and fit.after_iteration(model):
            break
    return model


def _has_converged(
    old_weights: Weights, new_weights: Weights, tolerance: float
) -> bool:
    if tolerance == 0.0:
        return False
    delta_norm = math.sqrt(
        new_weights.total(lambda new, old: (new - old) ** 2, old_weights)
    )
    return delta_norm < tolerance * max(1.0, math.sqrt(new_weights.total(np.square)))


def _evaluate(problem: Problem, weights: Weights, fit: Fit) -> Procedure[LossMetrics]:
    _, stats = yield from problem.gradient_sum(weights, iteration=0)
    mean_loss = stats.loss / stats.rows
    return LossMetrics(mean_loss, mean_loss + weights.total(fit.settings.penalty))
