"""Platt scaling: convert scores to probabilities with a logistic curve fitted to held-out examples (Platt, 1999)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asinh, count_if, rint

from shardfit.functions.losses import sigmoid

# Resolution of the score histogram near 0. Bins widen in proportion to larger scores, which keeps the histogram small.
_BINS_PER_UNIT = 512
_NEWTON_STEPS = 100

# Pseudo-count of opposite-class examples in each class, which keeps the slope finite if the classes are separable.
# A value of 1 would make a highly accurate classifier overestimate its uncertainty severalfold.
_LABEL_SMOOTHING = 0.2


@dataclass(frozen=True)
class Calibration:
    """Platt scaling parameters that map a score to the log-odds ``slope * score + shift``."""

    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def of(
        cls, holdout_df: DataFrame, score: Column, is_positive: Column
    ) -> Calibration:
        """Fit the calibration on all rows, collecting only a score histogram to the driver.

        Falls back to treating raw scores as log-odds unless both classes and at least two score bins are present.
        """
        score_bin = rint(asinh(score) * _BINS_PER_UNIT)
        histogram_df = holdout_df.groupBy(score_bin).agg(
            count_if(is_positive), count_if(~is_positive)
        )
        bins, positives, negatives = (
            np.array(sorted(histogram_df.collect()), np.float64).reshape(-1, 3).T
        )
        if not (positives.any() and negatives.any() and len(bins) > 1):
            return cls()
        targets = positives + _LABEL_SMOOTHING * (
            negatives / negatives.sum() - positives / positives.sum()
        )
        return cls(
            *_fit_logistic_curve(
                np.sinh(bins / _BINS_PER_UNIT), targets, positives + negatives
            )
        )

    def probability(self, score: Column) -> Column:
        return sigmoid(self.slope * score + self.shift)


def _fit_logistic_curve(
    scores: np.ndarray, targets: np.ndarray, counts: np.ndarray
) -> list[float]:
    """Return the slope and shift that minimize log loss, using Newton's method with backtracking line search."""
    design = np.column_stack([scores, np.ones(len(scores))])
    params = np.zeros(2)

    def compute_loss(candidate: np.ndarray) -> float:
        return counts @ np.logaddexp(0, design @ candidate) - targets @ (
            design @ candidate
        )

    for _ in range(_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -design @ params))
        hessian = design.T * (counts * probabilities * (1 - probabilities)) @ design
        step = np.linalg.lstsq(hessian, design.T @ (counts * probabilities - targets))[
            0
        ]
        while compute_loss(params - step) > compute_loss(params):
            step /= 2
        params -= step
        if abs(step).max() < 1e-10:
            break
    return params.tolist()
