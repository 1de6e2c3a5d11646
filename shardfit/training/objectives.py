"""Losses and update rules, the two extension points of every optimizer. Both are vectorized NumPy functions."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np

from shardfit.training.matrices import DenseMatrix, SparseMatrix

Totals = tuple[float, np.ndarray]


@dataclass(frozen=True)
class Loss:
    """A loss function of the margin ``m = dot(w, x)`` and the label ``y``.

    :param value: ``(margins, labels) -> losses``.
    :param slope: ``(margins, labels) -> derivatives w.r.t. the margin``. A row's gradient is its slope times ``x``.
    :param binary: whether labels are binary (0 or 1).
    """

    name: str
    value: Callable[[np.ndarray, np.ndarray], np.ndarray] = field(repr=False)
    slope: Callable[[np.ndarray, np.ndarray], np.ndarray] = field(repr=False)
    binary: bool = False

    def totals(
        self,
        matrix: DenseMatrix | SparseMatrix,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Totals:
        """Return the loss and gradient summed over the rows of ``matrix``."""
        margins = matrix.margins(weights)
        return self.value(margins, labels).sum(), matrix.gradient(
            self.slope(margins, labels)
        )

    def for_class(self, pos_label: float) -> Loss:
        """Return a one-vs-rest version of this binary loss, with ``pos_label`` as the positive class."""
        return Loss(
            self.name,
            lambda margins, labels: self.value(
                margins, (labels == pos_label).astype(float)
            ),
            lambda margins, labels: self.slope(
                margins, (labels == pos_label).astype(float)
            ),
            binary=True,
        )


@dataclass(frozen=True)
class ModelLoss:
    """A general loss function of a row's features, its label and the full weight vector.

    The initial weights determine the model size, so the model can hold, for example, one vector per class.

    :param sums: ``(X, labels, weights) -> (summed loss, summed gradient)`` for one or more rows. Dense features are
        passed as an array with one row per example. Sparse features are passed as a
        :class:`~shardfit.training.matrices.SparseMatrix` with one column per weight, which supports ``X @ weights``
        and ``slopes @ X`` and exposes its entries.
    :param binary: whether labels are binary (0 or 1).
    """

    name: str
    sums: Callable[[np.ndarray | SparseMatrix, np.ndarray, np.ndarray], Totals] = field(
        repr=False
    )
    binary: bool = False

    def totals(
        self,
        matrix: DenseMatrix | SparseMatrix,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> Totals:
        if not len(labels):
            return 0.0, np.zeros_like(weights)
        loss, gradient = self.sums(matrix.operand, labels, weights)
        return loss, np.reshape(gradient, weights.shape)

    def for_class(self, pos_label: float) -> ModelLoss:
        """Return a one-vs-rest version of this binary loss, with ``pos_label`` as the positive class."""
        return ModelLoss(
            self.name,
            lambda x, labels, w: self.sums(x, (labels == pos_label).astype(float), w),
            True,
        )


def _inverse_sqrt(step_size: float, count: int) -> float:
    return step_size / math.sqrt(count)


@dataclass(frozen=True)
class UpdateRule:
    """A weight update and its corresponding regularization penalty. The functions must not mutate their arguments.

    :param step: ``(weights, gradient, rate, reg_param) -> new weights``.
    :param penalty: ``(weights, reg_param) -> penalty per weight``.
    :param rate: ``(step_size, step count) -> learning rate``; defaults to ``step_size / sqrt(count)``.
    :param elementwise: whether the same update applies to each weight independently, so a task needs only the weights
        that its rows use. Otherwise the rule receives arrays whose last axis is the full model. For sparse data, that
        axis covers the features that are present or have an initial weight, in ascending order.
    """

    name: str
    step: Callable[[np.ndarray, np.ndarray, float, float], np.ndarray] = field(
        repr=False
    )
    penalty: Callable[[np.ndarray, float], np.ndarray] = field(repr=False)
    rate: Callable[[float, int], float] = field(default=_inverse_sqrt, repr=False)
    elementwise: bool = True


def _log_loss(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        np.maximum(margins, 0.0) - labels * margins + np.log1p(np.exp(-np.abs(margins)))
    )


def _hinge_slope(margins: np.ndarray, labels: np.ndarray) -> np.ndarray:
    signs = 2.0 * labels - 1.0
    return np.where(signs * margins < 1.0, -signs, 0.0)


def soft_threshold(values: np.ndarray, threshold: float) -> np.ndarray:
    """Shrink each value towards 0 by ``threshold``. Values within the threshold become exactly 0."""
    return values - np.clip(values, -threshold, threshold)


LOGISTIC = Loss(
    "logistic", _log_loss, lambda m, y: 1.0 / (1.0 + np.exp(-m)) - y, binary=True
)
HINGE = Loss(
    "hinge",
    lambda m, y: np.maximum(1.0 - (2.0 * y - 1.0) * m, 0.0),
    _hinge_slope,
    binary=True,
)
SQUARED = Loss("squared", lambda m, y: (m - y) ** 2 / 2.0, lambda m, y: m - y)

NO_PENALTY = UpdateRule(
    "none", lambda w, g, rate, reg: w - rate * g, lambda w, reg: np.zeros_like(w)
)
L2 = UpdateRule(
    "l2",
    lambda w, g, rate, reg: (1.0 - rate * reg) * w - rate * g,
    lambda w, reg: reg * w * w / 2.0,
)
L1 = UpdateRule(
    "l1",
    lambda w, g, rate, reg: soft_threshold(w - rate * g, rate * reg),
    lambda w, reg: reg * np.abs(w),
)

LOSSES = {loss.name: loss for loss in (LOGISTIC, HINGE, SQUARED)}
RULES = {rule.name: rule for rule in (NO_PENALTY, L2, L1)}

MODEL_KINDS = {
    "logistic": (LOGISTIC, NO_PENALTY),
    "svm": (HINGE, L2),
    "linear": (SQUARED, NO_PENALTY),
    "lasso": (SQUARED, L1),
    "ridge": (SQUARED, L2),
}
