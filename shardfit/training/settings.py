"""Training settings, validated on construction so that invalid values fail before any Spark job starts."""

from __future__ import annotations

import math
from dataclasses import dataclass, fields
from numbers import Integral
from typing import Any

import numpy as np

from shardfit.functions.draws import DEFAULT_SEED, check_fraction
from shardfit.training.objectives import (
    MODEL_KINDS,
    L2,
    LOGISTIC,
    NO_PENALTY,
    Loss,
    ModelLoss,
    UpdateRule,
)

MINIBATCH = "minibatch"
LOCAL_SGD = "local_sgd"
TINY_BATCH = "tiny_batch"
OPTIMIZERS = (MINIBATCH, LOCAL_SGD, TINY_BATCH)

# Layout for local_sgd with one linear step, which does not require a shard's rows to be co-located.
SINGLE_LOCAL_STEP = "single_local_step"

HORIZON = "horizon"
INVERSE_SQRT = "inverse_sqrt"
SCHEDULES = (HORIZON, INVERSE_SQRT)

DEFAULT_BATCH_SIZE = 20
DEFAULT_LASSO_REG_PARAM = 1.0


@dataclass(frozen=True)
class Settings:
    """The objective and optimizer hyperparameters for one fit.

    :param optimizer: ``minibatch``, ``local_sgd`` or ``tiny_batch``; see :mod:`shardfit.training.optimizers`.
    :param iterations: the number of model synchronization rounds.
    :param fraction: the probability of sampling each example.
    :param local_steps: steps per local model in each iteration. Ignored by ``minibatch``.
    :param batch_size: examples per local model for ``tiny_batch``.
    :param schedule: the learning rate schedule for the local optimizers; see :meth:`step_count`.
    :param refresh_gradient: make ``tiny_batch`` recompute the gradient at the batch's own weights for each local
        step, instead of reusing the gradient at the iteration's weights.
    :param tolerance: stop once an iteration changes the weights by less than ``tolerance * max(1, |w|)``. Set to 0
        to run all iterations.
    """

    loss: Loss | ModelLoss = LOGISTIC
    rule: UpdateRule = NO_PENALTY
    optimizer: str = MINIBATCH
    step_size: float = 1.0
    iterations: int = 100
    reg_param: float = 0.0
    fraction: float = 1.0
    local_steps: int = 1
    batch_size: int = DEFAULT_BATCH_SIZE
    schedule: str = HORIZON
    refresh_gradient: bool = False
    tolerance: float = 0.0
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        for name, choices in (("optimizer", OPTIMIZERS), ("schedule", SCHEDULES)):
            if getattr(self, name) not in choices:
                raise ValueError(
                    f"{name} must be one of {', '.join(choices)}, got {getattr(self, name)!r}"
                )
        for name in ("iterations", "local_steps", "batch_size"):
            count = getattr(self, name)
            if not isinstance(count, Integral) or count < 1:
                raise ValueError(f"{name} must be a positive integer, got {count}")
        for name in ("reg_param", "tolerance"):
            if not 0.0 <= getattr(self, name) < math.inf:
                raise ValueError(
                    f"{name} must be finite and not negative, got {getattr(self, name)}"
                )
        if not 0.0 < self.step_size < math.inf:
            raise ValueError(
                f"step_size must be finite and positive, got {self.step_size}"
            )
        check_fraction(self.fraction)

    @classmethod
    def of(cls, kind: str, **settings: Any) -> Settings:
        """Create settings with the loss and penalty for ``logistic``, ``svm``, ``linear``, ``lasso`` or ``ridge``."""
        if kind not in MODEL_KINDS:
            raise ValueError(
                f"model kind must be one of {', '.join(MODEL_KINDS)}, got {kind!r}"
            )
        loss, rule = MODEL_KINDS[kind]
        reg_param = DEFAULT_LASSO_REG_PARAM if kind == "lasso" else 0.0
        return cls(**{"loss": loss, "rule": rule, "reg_param": reg_param, **settings})

    @property
    def kind(self) -> str:
        """The resulting model type. A custom loss predicts like ``svm`` if binary, otherwise like ``linear``."""
        if self.loss.binary:
            return "logistic" if self.loss.name == LOGISTIC.name else "svm"
        return next(
            (
                kind
                for kind, loss_and_rule in MODEL_KINDS.items()
                if loss_and_rule == (self.loss, self.rule)
            ),
            "linear",
        )

    @property
    def layout(self) -> str:
        """The training set layout that these settings require.

        If a single local step is linear in the gradient, a shard's update is the sum of its partial updates.
        """
        is_linear = self.rule.step in (NO_PENALTY.step, L2.step)
        return (
            SINGLE_LOCAL_STEP
            if self.optimizer == LOCAL_SGD and self.local_steps == 1 and is_linear
            else self.optimizer
        )

    @property
    def needs_whole_model(self) -> bool:
        """Whether a custom loss or update rule requires the full weight vector."""
        return isinstance(self.loss, ModelLoss) or not self.rule.elementwise

    def step_count(self, iteration: int, step: int) -> int:
        """Return the step count used for learning rate decay. ``iteration`` and ``step`` are 1-based.

        ``inverse_sqrt`` counts the steps taken, so a short run is a prefix of a longer one. ``horizon`` also
        includes the planned number of iterations, so a longer run takes smaller steps from the start.
        """
        if self.optimizer == MINIBATCH:
            return iteration
        if self.schedule == INVERSE_SQRT:
            return (iteration - 1) * self.local_steps + step
        if self.optimizer == LOCAL_SGD:
            return iteration - 1 + self.iterations + step
        return iteration * self.iterations

    def update(
        self, weights: np.ndarray, gradient: np.ndarray, iteration: int, step: int = 1
    ) -> np.ndarray:
        rate = self.rule.rate(self.step_size, self.step_count(iteration, step))
        return self.rule.step(weights, gradient, rate, self.reg_param)

    def idle(self, weights: np.ndarray, iteration: int, step: int) -> np.ndarray:
        """Apply a regularization-only (zero-gradient) update to the weights of absent features."""
        return self.update(weights, np.zeros_like(weights), iteration, step)

    def penalty(self, weights: np.ndarray) -> np.ndarray:
        return self.rule.penalty(weights, self.reg_param)

    def describe(self) -> dict[str, Any]:
        """Return the settings as native Python values, with the loss and update rule identified by name."""
        values = {field.name: getattr(self, field.name) for field in fields(self)}
        native_values = {
            name: value.item() if isinstance(value, np.generic) else value
            for name, value in values.items()
        }
        return {**native_values, "loss": self.loss.name, "rule": self.rule.name}
