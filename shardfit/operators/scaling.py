"""Standardization of dense features, so that a single step size works for columns of different scales."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql.functions import array, get, lit

from shardfit.sources.examples import Examples, NoExamplesError


@dataclass(frozen=True, eq=False)
class Scaler:
    """Per-feature mean and population standard deviation. A constant feature has a standard deviation of 0."""

    means: np.ndarray
    deviations: np.ndarray

    @classmethod
    def of(cls, examples: Examples) -> Scaler:
        """Fit a scaler in a single aggregation. The examples must be dense and have no intercept."""
        if examples.space.sparse or examples.space.intercept:
            raise ValueError(
                "only dense features without an intercept can be standardized"
            )
        features = [f"features[{i}]" for i in range(examples.space.size)]
        means = ", ".join(f"avg({x})" for x in features)
        stddevs = ", ".join(
            f"if(min({x}) < max({x}), stddev_pop({x}), 0)" for x in features
        )
        row_count, *stats = (
            examples.usable()
            .selectExpr("count(*)", f"array({means})", f"array({stddevs})")
            .first()
        )
        if not row_count:
            raise NoExamplesError
        return cls(*map(np.array, stats))

    def standardize(self, examples: Examples) -> Examples:
        """Centre and scale the features, and add the intercept that centring requires. Constant features become 0."""
        scaled = [
            (get("features", i) - mean) / stddev if stddev else lit(0.0)
            for i, (mean, stddev) in enumerate(
                zip(self.means.tolist(), self.deviations.tolist(), strict=True)
            )
        ]
        space = replace(examples.space, intercept=True)
        return replace(
            examples,
            rows=examples.rows.withColumn("features", space.expand(array(*scaled))),
            space=space,
        )

    def in_original_units(self, weights: np.ndarray) -> np.ndarray:
        """Convert weights for standardized features (intercept first) to equivalent weights for the raw features."""
        slopes = np.divide(
            weights[1:],
            self.deviations,
            out=np.zeros(len(self.means)),
            where=self.deviations > 0,
        )
        return np.append(weights[0] - slopes @ self.means, slopes)
