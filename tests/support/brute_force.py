"""Single-machine reference implementations of the optimizers and the LIBSVM parser.

Local models use dense weights and are trained sequentially. This module does not import the library under test.
"""

from __future__ import annotations

import math
import re
import struct
from dataclasses import dataclass, field

import numpy as np
import xxhash


def sigmoid(m):
    return np.exp(-np.logaddexp(0, -m))


def soft_threshold(z, threshold):
    return np.sign(z) * np.maximum(0, np.abs(z) - threshold)


# Loss name -> (value, derivative), both functions of margins and labels.
LOSSES = {
    "logistic": (lambda m, y: np.logaddexp(0, m) - y * m, lambda m, y: sigmoid(m) - y),
    "hinge": (
        lambda m, y: np.maximum(0, 1 - (2 * y - 1) * m),
        lambda m, y: (1 - 2 * y) * ((2 * y - 1) * m < 1),
    ),
    "squared": (lambda m, y: (m - y) ** 2 / 2, lambda m, y: m - y),
    "huber": (
        lambda m, y: np.where(abs(m - y) > 1, abs(m - y) - 0.5, (m - y) ** 2 / 2),
        lambda m, y: np.maximum(-1, np.minimum(1, m - y)),
    ),
}


def softmax_row(x, y, w):
    """Return one row's softmax loss and gradient for class index ``y`` and concatenated per-class weights ``w``."""
    probabilities = np.exp(w.reshape(-1, len(x)) @ x)
    probabilities /= probabilities.sum()
    return (
        -math.log(probabilities[int(y)]),
        np.outer(probabilities - (np.arange(len(probabilities)) == y), x).ravel(),
    )


def normalized_row(x, y, w):
    return (w @ x - y) ** 2 / (1 + x @ x) / 2, (w @ x - y) / (1 + x @ x) * x


# Loss name -> function mapping one row's features, its label and the full weight vector to (loss, gradient).
ROW_LOSSES = {"softmax": softmax_row, "normalized": normalized_row}

# Update rule name -> (step function, penalty function).
PENALTIES = {
    "none": (lambda w, g, eta, reg: w - eta * g, lambda w, reg: 0.0),
    "l2": (
        lambda w, g, eta, reg: (1 - eta * reg) * w - eta * g,
        lambda w, reg: reg * (w @ w) / 2,
    ),
    "l1": (
        lambda w, g, eta, reg: soft_threshold(w - eta * g, eta * reg),
        lambda w, reg: reg * np.abs(w).sum(),
    ),
    "elastic_net": (
        lambda w, g, eta, reg: soft_threshold((1 - eta * reg) * w - eta * g, eta * reg),
        lambda w, reg: reg * (np.abs(w).sum() + (w @ w) / 2),
    ),
    "free_first": (
        lambda w, g, eta, reg: w - eta * (g + reg * np.append(0, w[1:])),
        lambda w, reg: reg * (w[1:] @ w[1:]) / 2,
    ),
    "norm_ball": (
        lambda w, g, eta, reg: (w - eta * g) / max(1, np.linalg.norm(w - eta * g) / 2),
        lambda w, reg: 0.0,
    ),
    "ball": (
        lambda w, g, eta, reg: (w - eta * g)
        / max(1, np.linalg.norm(w - eta * g) / reg),
        lambda w, reg: 0.0,
    ),
}

MODEL_KINDS = {
    "logistic": {"loss": "logistic", "rule": "none"},
    "svm": {"loss": "hinge", "rule": "l2"},
    "linear": {"loss": "squared", "rule": "none"},
    "lasso": {"loss": "squared", "rule": "l1"},
    "ridge": {"loss": "squared", "rule": "l2"},
}


class ReferenceDataset:
    """In-memory ``(row_id, shard_id, label, {feature: value})`` examples over the sorted observed features."""

    def __init__(self, examples, features=None):
        self.examples = sorted(examples, key=lambda example: (example[1], example[0]))
        self.features = (
            np.array(sorted({k for *_, x in examples for k in x}))
            if features is None
            else features
        )
        self.y = np.array([example[2] for example in self.examples], dtype=float)
        self._rows = np.array(
            [row for row, (*_, x) in enumerate(self.examples) for _ in x], dtype=int
        )
        self._slots = np.searchsorted(
            self.features, [k for *_, x in self.examples for k in x]
        )
        self._values = np.array(
            [value for *_, x in self.examples for value in x.values()], dtype=float
        )

    def __len__(self):
        return len(self.examples)

    def where(self, predicate):
        return ReferenceDataset(
            [example for example in self.examples if predicate(*example[:2])],
            self.features,
        )

    def shards(self):
        return [
            self.where(lambda _, s, shard=shard: s == shard)
            for shard in sorted({e[1] for e in self.examples})
        ]

    def batches(self, size):
        return [
            ReferenceDataset(self.examples[i : i + size], self.features)
            for i in range(0, len(self), size)
        ]

    def matrix(self):
        x = np.zeros((len(self), len(self.features)))
        x[self._rows, self._slots] = self._values
        return x

    def margins(self, w):
        return np.bincount(self._rows, w[self._slots] * self._values, len(self))

    def combine(self, coefficients):
        return np.bincount(
            self._slots, coefficients[self._rows] * self._values, len(self.features)
        )

    def loss_sum(self, loss, w):
        if loss in ROW_LOSSES:
            return float(
                sum(
                    ROW_LOSSES[loss](x, y, w)[0]
                    for x, y in zip(self.matrix(), self.y, strict=True)
                )
            )
        return float(LOSSES[loss][0](self.margins(w), self.y).sum())

    def gradient_sum(self, loss, w):
        if loss in ROW_LOSSES:
            return sum(
                (
                    ROW_LOSSES[loss](x, y, w)[1]
                    for x, y in zip(self.matrix(), self.y, strict=True)
                ),
                0 * w,
            )
        return self.combine(LOSSES[loss][1](self.margins(w), self.y))


def uniform(seed, iteration, step, row_id, shard_id):
    """Return the deterministic value in [0, 1) used to decide whether a row is sampled."""

    def chained_hash(*numbers):
        state = 42
        for number in numbers:
            state = xxhash.xxh64_intdigest(struct.pack("<Q", number % 2**64), state)
        return state

    return (
        chained_hash(seed, iteration, step, chained_hash(shard_id, row_id)) >> 11
    ) / 2**53


@dataclass
class ReferenceGradientDescent:
    """Reference optimizer that runs a full fit on construction. Parameter names match the library's."""

    data: ReferenceDataset
    loss: str = "logistic"
    rule: str = "none"
    optimizer: str = "minibatch"
    step_size: float = 1.0
    iterations: int = 10
    reg_param: float = 0.0
    fraction: float = 1.0
    local_steps: int = 1
    batch_size: int = 20
    schedule: str = "horizon"
    refresh_gradient: bool = False
    tolerance: float = 0.0
    seed: int = 42
    start: object = None
    path: list = field(default_factory=list, init=False)
    history: list = field(default_factory=list, init=False)
    converged: bool = field(default=False, init=False)

    def __post_init__(self):
        self.w = self.start = (
            np.zeros(len(self.data.features))
            if self.start is None
            else np.array(self.start, float)
        )
        self.shards = self.data.shards() if self.optimizer != "minibatch" else []
        for i in range(1, self.iterations + 1):
            sample = self._drawn(
                self.data, i, 1 if self.optimizer == "local_sgd" else 0
            )
            objective = (
                sample.loss_sum(self.loss, self.w) / len(sample) + self._penalty(self.w)
                if sample
                else None
            )
            new_w, loss = getattr(self, f"_{self.optimizer}")(i)
            self.converged = bool(
                np.linalg.norm(new_w - self.w)
                < self.tolerance * max(1, np.linalg.norm(new_w))
            )
            self.w = new_w
            self.path.append(new_w)
            self.history.append((i, loss, objective))
            if self.converged:
                break

    def weight_rows(self, *key):
        return [
            (*key, int(feature), float(weight))
            for feature, weight in zip(self.data.features, self.w, strict=True)
        ]

    def mean_loss(self):
        return self.data.loss_sum(self.loss, self.w) / len(self.data)

    def objective(self):
        return self.mean_loss() + self._penalty(self.w)

    def _penalty(self, w):
        return float(PENALTIES[self.rule][1](w, self.reg_param))

    def _step(self, w, g, t):
        return PENALTIES[self.rule][0](
            w, g, self.step_size / math.sqrt(t), self.reg_param
        )

    def _count(self, i, j, horizon_count):
        return (
            horizon_count
            if self.schedule == "horizon"
            else (i - 1) * self.local_steps + j
        )

    def _drawn(self, data, i, j):
        if self.fraction == 1:
            return data
        return data.where(
            lambda row_id, shard_id: uniform(self.seed, i, j, row_id, shard_id)
            < self.fraction
        )

    def _minibatch(self, i):
        sample = self._drawn(self.data, i, 0)
        expected_size = len(self.data) * self.fraction
        loss = sample.loss_sum(self.loss, self.w) / expected_size + self._penalty(
            self.w
        )
        return (
            self._step(
                self.w, sample.gradient_sum(self.loss, self.w) / expected_size, i
            ),
            loss,
        )

    def _local_sgd(self, i):
        expected_size = len(self.data) * self.fraction / len(self.shards)
        self.local_models, losses = [], []
        for shard in self.shards:
            local_w = self.w
            penalty = self._penalty(self.start)
            for j in range(1, self.local_steps + 1):
                sample = self._drawn(shard, i, j)
                losses.append(
                    sample.loss_sum(self.loss, local_w) / expected_size + penalty
                )
                t = self._count(i, j, i - 1 + self.iterations + j)
                local_w = self._step(
                    local_w, sample.gradient_sum(self.loss, local_w) / expected_size, t
                )
                penalty = self._penalty(local_w)
            self.local_models.append(local_w)
        return np.mean(self.local_models, axis=0), float(
            np.mean(losses[: self.local_steps])
        )

    def _tiny_batch(self, i):
        models, losses = [], []
        for shard in self.shards:
            results = [
                self._one_batch(batch, i)
                for batch in self._drawn(shard, i, 0).batches(self.batch_size)
            ]
            if results:
                models.append(np.mean([local_w for local_w, _ in results], axis=0))
                losses.append(np.mean([loss for _, loss in results]))
        return (
            (np.mean(models, axis=0), float(np.mean(losses)))
            if models
            else (self.w, None)
        )

    def _one_batch(self, batch, i):
        local_w = self.w
        penalty_sum = self._penalty(self.start)
        for j in range(1, self.local_steps + 1):
            g = batch.gradient_sum(
                self.loss, local_w if self.refresh_gradient else self.w
            ) / len(batch)
            local_w = self._step(local_w, g, self._count(i, j, i * self.iterations))
            penalty_sum += self._penalty(local_w)
        return (
            local_w,
            batch.loss_sum(self.loss, self.w) / len(batch)
            + penalty_sum / self.local_steps,
        )


def solve_logistic_regression(data, reg_param=0.0):
    """Minimize the L2-penalized log loss by Newton's method."""
    x, w = data.matrix(), np.zeros(len(data.features))
    for _ in range(30):
        p = sigmoid(x @ w)
        hessian = (x.T * (p * (1 - p))) @ x / len(data) + reg_param * np.eye(len(w))
        w -= np.linalg.lstsq(hessian, x.T @ (p - data.y) / len(data) + reg_param * w)[0]
    return w


def solve_lasso(data, reg_param):
    """Minimize the lasso objective by coordinate descent."""
    columns = np.ascontiguousarray(data.matrix().T)
    w = np.zeros(len(data.features))
    residual = data.y.copy()
    for _ in range(100):
        for k, column in enumerate(columns):
            if curvature := column @ column:
                delta = (
                    soft_threshold(
                        w[k] * curvature + column @ residual, reg_param * len(data)
                    )
                    / curvature
                    - w[k]
                )
                residual -= delta * column
                w[k] += delta
    return w


def svm_lower_bound(data, reg_param):
    """Return a lower bound on the SVM primal objective using dual coordinate ascent."""
    scale = reg_param * len(data)
    duals = np.zeros(len(data))
    w = np.zeros(len(data.features))
    rows = [
        (
            np.searchsorted(data.features, list(x)),
            (2 * label - 1) * np.array(list(x.values())),
        )
        for *_, label, x in data.examples
    ]
    for _ in range(30):
        for k, (indices, signed_x) in enumerate(rows):
            dual = np.clip(
                duals[k]
                + (1 - signed_x @ w[indices]) * scale / max(signed_x @ signed_x, 1e-12),
                0,
                1,
            )
            w[indices] += (dual - duals[k]) * signed_x / scale
            duals[k] = dual
    return duals.mean() - reg_param * (w @ w) / 2


def parse_libsvm_line(line):
    """Parse a LIBSVM line into ``(status, label, {zero-based index: value})``."""

    def parse_number(token):
        well_formed = re.fullmatch(
            r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", token
        )
        return float(token) if well_formed and math.isfinite(float(token)) else None

    text = (line or "").strip(" \t\r\n")
    if not text or text.startswith("#"):
        return "skipped", None, None
    label_token, *feature_tokens = [token for token in text.split(" ") if token]
    if parse_number(label_token) is None:
        return "bad_label", None, None
    pairs = [token.partition(":") for token in feature_tokens]
    if any(
        not re.fullmatch("[0-9]+", index) or parse_number(value) is None
        for index, _, value in pairs
    ):
        return "bad_pair", None, None
    indices = [int(index) for index, _, _ in pairs]
    if indices != sorted(set(indices)) or any(
        not 1 <= index < 2**31 for index in indices
    ):
        return "bad_index", None, None
    return (
        "example",
        parse_number(label_token),
        {int(index) - 1: parse_number(value) for index, _, value in pairs},
    )
