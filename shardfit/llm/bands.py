"""Bands of expected compression ratios, estimated from a weighted histogram of a corpus's distinct texts.

Every estimate is shrunk toward a prior: each length bin toward the other bins along the curve ``a + b / sqrt(size)``,
the curve's slope toward that of typical prose, and each band toward the global band. Estimates vary smoothly with
the sample weight, so there is no cutoff in the number of texts or lengths at which a band appears or disappears.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Sizes are below 2**31 and use 16 log-scale bins per octave (doubling). Ratios are rounded to three decimal places.
LENGTH_BINS_PER_OCTAVE = 16
NUM_LENGTH_BINS = 32 * LENGTH_BINS_PER_OCTAVE
RATIO_STEPS = 1000

_NORMAL_IQR = 1.349

# Priors for typical prose: the curve's slope, its std dev across corpora, and the std dev of ratios within a corpus.
_SLOPE = 3.0
_SLOPE_DEVIATION = 1.5
_RATIO_DEVIATION = 0.01

# Pseudo-counts for the global band when blended with a fitted one, and for the neighboring bins of each length bin.
_GLOBAL_PRIOR_WEIGHT = 2.0
_NEIGHBOR_PRIOR_WEIGHT = 24.0

# Bandwidths, in octaves, of the local and neighbor smoothing kernels. The neighbor kernel decays slowly, so that a few
# texts of a rare length cannot dominate their own band.
_OWN_OCTAVES, _BORROWED_OCTAVES = 0.4, 2.0

# Extrapolation error allowed per octave between a length bin and the bins it is estimated from.
_MARGIN_PER_OCTAVE = 0.005

_CURVE_STEPS = 30


def length_bin_centers() -> np.ndarray:
    return 2 ** ((np.arange(NUM_LENGTH_BINS) + 0.5) / LENGTH_BINS_PER_OCTAVE)


@dataclass(frozen=True)
class RatioHistogram:
    """A non-empty histogram with a weight for each (length bin, compression ratio) pair."""

    classes: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray

    def band(self, num_stds: float, global_band: tuple) -> np.ndarray:
        """Return the lower and upper ratio bounds, regardless of text length."""
        median, std = _median_and_robust_std(self.ratios, self.weights)
        return self._blended(median, num_stds * std, global_band)

    def bands_by_length(self, num_stds: float, global_band: tuple) -> np.ndarray:
        """Return the lower and upper ratio bounds per length bin, as an array of shape ``(2, NUM_LENGTH_BINS)``."""
        inv_sqrt_sizes = length_bin_centers() ** -0.5
        curve, curve_error = self._curve(inv_sqrt_sizes)
        residual_bins, bin_indices = np.unique(
            np.rint((self.ratios - curve[self.classes]) * RATIO_STEPS),
            return_inverse=True,
        )
        residual_hist = np.zeros((NUM_LENGTH_BINS, len(residual_bins)))
        np.add.at(residual_hist, (self.classes, bin_indices), self.weights)
        bin_weights = residual_hist.sum(axis=1)

        # Entry (i, j) holds how many octaves longer bin j is than bin i, and the kernel weight of bin j at bin i.
        octave_diffs = (
            np.arange(NUM_LENGTH_BINS) - np.arange(NUM_LENGTH_BINS)[:, None]
        ) / LENGTH_BINS_PER_OCTAVE
        neighbor_kernel = 1 / (1 + (octave_diffs / _BORROWED_OCTAVES) ** 2)
        kernel = (
            np.exp(-((octave_diffs / _OWN_OCTAVES) ** 2) / 2)
            + _NEIGHBOR_PRIOR_WEIGHT
            * neighbor_kernel
            / (neighbor_kernel @ bin_weights)[:, None]
        )
        bin_stats = [
            _median_and_robust_std(residual_bins / RATIO_STEPS, row)
            for row in kernel @ residual_hist
        ]
        offsets, stds = np.array(bin_stats).T
        distances = (kernel * octave_diffs) @ bin_weights / (kernel @ bin_weights)
        # Shorter texts have higher variance, so widen the bands of bins that are estimated from longer texts.
        stds *= 2 ** (np.maximum(distances, 0) / 2)
        half_widths = np.hypot(
            num_stds * np.hypot(stds, curve_error), _MARGIN_PER_OCTAVE * distances
        )
        return self._blended(curve + offsets, half_widths, global_band)

    def _curve(self, inv_sqrt_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fit an outlier-robust least absolute deviations curve. Return it and its error from slope uncertainty."""
        x = inv_sqrt_sizes - np.average(
            inv_sqrt_sizes[self.classes], weights=self.weights
        )
        design = np.column_stack([np.ones(len(self.classes)), x[self.classes]])
        prior = np.diag([0, (_RATIO_DEVIATION / _SLOPE_DEVIATION) ** 2])
        weights = self.weights
        for _ in range(_CURVE_STEPS):
            precision = design.T * weights @ design + prior
            intercept, slope = np.linalg.solve(
                precision, design.T @ (weights * self.ratios) + prior @ [0, _SLOPE]
            )
            weights = self.weights / np.maximum(
                abs(self.ratios - design @ [intercept, slope]) / _RATIO_DEVIATION, 1
            )
        return intercept + slope * x, _RATIO_DEVIATION * abs(x) / np.sqrt(
            precision[1, 1]
        )

    def _blended(
        self,
        center: np.ndarray | float,
        half_width: np.ndarray | float,
        global_band: tuple,
    ) -> np.ndarray:
        fit_weight = self.weights.sum() / (self.weights.sum() + _GLOBAL_PRIOR_WEIGHT)
        return fit_weight * np.array([center - half_width, center + 2 * half_width]) + (
            1 - fit_weight
        ) * np.array(global_band)


def _median_and_robust_std(
    values: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the weighted median and IQR-based standard deviation of rounded values sorted in ascending order."""
    edges = np.add.outer(values, [-0.5 / RATIO_STEPS, 0.5 / RATIO_STEPS]).ravel()
    cum_weights = np.repeat(np.append(0, np.cumsum(weights)), 2)[1:-1]
    q1, median, q3 = np.interp(
        cum_weights[-1] * np.array([0.25, 0.5, 0.75]), cum_weights, edges
    )
    return median, (q3 - q1) / _NORMAL_IQR
