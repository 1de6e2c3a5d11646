"""Train until the objective is provably close to its minimum, with no step size to tune.

Uses proximal gradient descent with Barzilai-Borwein step sizes and a non-monotone line search (Wright, Nowak and
Figueiredo 2009). Each trial step takes one sweep. The same sweep gives a linear lower bound on the mean loss, and
hence a lower bound on the minimum, so the stopping criterion is a certified optimality gap rather than a heuristic.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from shardfit.model import LinearModel, IterationMetrics
from shardfit.sources.examples import Examples
from shardfit.training.blocks import Block
from shardfit.training.fitting import Fit, build_model, run_fits
from shardfit.training.layout import TrainingSet, training_set
from shardfit.training.objectives import HINGE, L1, L2, Loss, soft_threshold
from shardfit.training.optimizers import Problem
from shardfit.training.settings import MINIBATCH, Settings
from shardfit.training.sweeps import Procedure, Sweep
from shardfit.training.weights import Weights

log = logging.getLogger(__name__)

# Accept a trial step if it beats the worst of this many recent objectives by this fraction of the expected decrease.
_HISTORY_SIZE = 5
_SUFFICIENT_DECREASE = 1e-4

# Initial smoothing width of the hinge loss, in margin units. It is reduced as needed to close the optimality gap.
_INITIAL_SMOOTHING = 0.5


class Solution(NamedTuple):
    """A model, its objective value and a lower bound on the minimum. ``summary.iterations`` counts the sweeps."""

    model: LinearModel
    objective: float
    lower_bound: float

    def describe(self) -> str:
        summary = f"{self.model.kind} reached objective {self.objective:.6g} in {self.model.summary.iterations} sweeps"
        return f"{summary}; the minimum is at least {self.lower_bound:.6g}"

    def reported_weights(self) -> DataFrame:
        """Log the solver metrics and return the nonzero weights, with the metrics as ``weight`` column metadata."""
        log.warning(self.describe())
        metadata = {
            "objective": self.objective,
            "lower_bound": self.lower_bound,
            "sweeps": self.model.summary.iterations,
        }
        return (
            self.model.weight_table()
            .where("weight != 0")
            .withMetadata("weight", metadata)
        )


class UnsolvedError(ArithmeticError):
    """The solver did not converge within the sweep limit. ``solution`` is the best found, usable as a warm start."""

    def __init__(self, solution: Solution):
        super().__init__(
            f"{solution.describe()}; allow more iterations or a larger tolerance"
        )
        self.solution = solution


@dataclass(frozen=True, eq=False)
class _Iterate:
    """The result of evaluating weights in one sweep. ``smoothed`` is the objective with the hinge loss smoothed."""

    weights: Weights
    gradient: Weights
    objective: float
    smoothed: float
    lower_bound: float
    rounding_gap: float


def solve(examples: Examples, settings: Settings) -> Solution:
    """Minimize one objective; see :func:`solve_many`."""
    _validate_settings(settings)
    with training_set(examples, [MINIBATCH]) as data:
        return solve_many(data, [Fit(settings)])[0]


def solve_many(data: TrainingSet, fits: Sequence[Fit]) -> list[Solution]:
    """Minimize several objectives with shared sweeps.

    Each requires a convex, non-negative loss and an L1 or L2 penalty. A fit converges when its relative optimality
    gap is at most ``settings.tolerance``.

    :raises UnsolvedError: if a fit does not converge within ``settings.iterations`` sweeps.
    """
    for fit in fits:
        _validate_settings(fit.settings)
    return run_fits(data, fits, _minimize)


def _validate_settings(settings: Settings) -> None:
    if settings.rule not in (L1, L2) or settings.reg_param == 0.0:
        raise ValueError("solving needs an L1 or L2 penalty with a positive reg_param")
    if not isinstance(settings.loss, Loss):
        raise ValueError("solving needs a loss of the margin")
    if settings.optimizer != MINIBATCH or settings.fraction != 1.0:
        raise ValueError("solving takes synchronous steps on all rows")


def _minimize(problem: Problem, weights: Weights, fit: Fit) -> Procedure[Solution]:
    settings = fit.settings
    smoothing = _INITIAL_SMOOTHING if settings.loss.name == HINGE.name else 0.0
    best = current = trial = yield from _evaluate_objective(problem, weights, smoothing)
    rate = settings.step_size
    lower_bound = 0.0
    accepted_objectives = [current.smoothed]
    history = []
    while True:
        history.append(
            IterationMetrics(len(history) + 1, trial.objective, trial.objective)
        )
        best = min(best, trial, key=lambda candidate: candidate.objective)
        lower_bound = max(lower_bound, trial.lower_bound)
        converged = best.objective - lower_bound <= settings.tolerance * lower_bound
        if converged or len(history) == settings.iterations:
            break
        if smoothing and current.rounding_gap > 0.7 * (
            current.objective - current.lower_bound
        ):
            smoothing /= 2.0
            current = trial = yield from _evaluate_objective(
                problem, current.weights, smoothing
            )
            accepted_objectives = [current.smoothed]
            continue
        trial_weights = current.weights.apply(
            partial(_proximal_step, settings=settings, rate=rate), current.gradient
        )
        trial = yield from _evaluate_objective(problem, trial_weights, smoothing)
        squared_distance = trial_weights.total(
            lambda new, old: (new - old) ** 2, current.weights
        )
        secant_rate = _secant_rate(current, trial, squared_distance)
        if trial.smoothed <= max(
            accepted_objectives[-_HISTORY_SIZE:]
        ) - _SUFFICIENT_DECREASE * squared_distance / (2.0 * rate):
            current = trial
            rate = min(1000.0 * rate, secant_rate)
            accepted_objectives.append(trial.smoothed)
        else:
            rate = min(rate / 2.0, secant_rate)
    solution = Solution(
        build_model(problem, best.weights, history, converged=converged),
        best.objective,
        lower_bound,
    )
    if not converged:
        raise UnsolvedError(solution)
    log.info(solution.describe())
    return solution


def _proximal_step(
    weights: np.ndarray, gradient: np.ndarray, settings: Settings, rate: float
) -> np.ndarray:
    updated = weights - rate * gradient
    shrinkage = rate * settings.reg_param
    return (
        soft_threshold(updated, shrinkage)
        if settings.rule == L1
        else updated / (1.0 + shrinkage)
    )


def _secant_rate(old: _Iterate, new: _Iterate, squared_distance: float) -> float:
    """Return the Barzilai-Borwein step size: the inverse curvature of the loss between two iterates."""
    curvature = new.weights.total(
        lambda w1, w0, g1, g0: (w1 - w0) * (g1 - g0),
        old.weights,
        new.gradient,
        old.gradient,
    )
    return squared_distance / curvature if 0.0 < curvature < math.inf else math.inf


def _evaluate_objective(
    problem: Problem, weights: Weights, rounding: float
) -> Procedure[_Iterate]:
    settings = problem.settings
    num_examples = problem.scope.examples
    kernel = partial(
        _sum_tangents, loss=settings.loss, target=problem.target, rounding=rounding
    )
    [(gradient_sum, stats)] = yield [
        Sweep(kernel, weights, (problem.data.blocks,), problem.scope.condition)
    ]
    exact_loss, smoothed_loss, tangent = (value / num_examples for value in stats[:3])
    gradient = weights.apply(lambda _, total: total / num_examples, gradient_sum)
    penalty = weights.total(settings.penalty)

    # The mean loss at any v is at least offset + dot(gradient, v) and, being non-negative, at least any fraction of it.
    offset = tangent - weights.total(np.multiply, gradient)
    if settings.rule == L1:
        lower_bound = (
            offset
            * settings.reg_param
            / max(gradient.largest_magnitude(), settings.reg_param)
        )
    else:
        lower_bound = offset - gradient.total(np.square) / (2.0 * settings.reg_param)
    return _Iterate(
        weights,
        gradient,
        exact_loss + penalty,
        smoothed_loss + penalty,
        lower_bound,
        exact_loss - tangent,
    )


def _sum_tangents(
    block: Block, weights: np.ndarray, *, loss: Loss, target: int, rounding: float
) -> tuple[np.ndarray, list[float]]:
    """Sum the smoothed gradient, the exact and smoothed losses, and the linear lower bound with that gradient."""
    margins = block.matrix.margins(weights)
    labels = block.labels[target]
    losses = loss.value(margins, labels)
    slope_scale = (
        np.minimum(losses / rounding, 1.0) if rounding else np.ones(len(losses))
    )
    tangent = slope_scale @ losses
    gradient = block.matrix.gradient(slope_scale * loss.slope(margins, labels))
    return gradient, [
        losses.sum(),
        tangent - rounding * (slope_scale @ slope_scale) / 2.0,
        tangent,
        0.0,
    ]
