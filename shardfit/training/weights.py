"""Two weight vector representations with a common interface.

:class:`ArrayWeights` uses NumPy arrays that are broadcast on each sweep. :class:`TableWeights` uses a DataFrame, for
models that exceed the broadcast limit. The optimizers rely only on the common interface, so they work with either.

Both hold a single model or, after ``per_shard``, one local model for each split shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    when,
)

from shardfit.functions.vectors import MAX_FEATURES, FeatureSpace, is_finite
from shardfit.limits import BROADCAST_VALUES, MODEL_VALUES
from shardfit.storage import materialize_table
from shardfit.training.layout import TrainingSet

Elementwise = Callable[..., np.ndarray]


@dataclass(frozen=True, eq=False)
class ArrayWeights:
    """``values[k]`` is the weight of ``features[k]``."""

    features: np.ndarray
    values: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame, limit: int | None = None) -> ArrayWeights | None:
        """Collect ``(feature_index, weight)`` rows, or return None if over ``limit`` (default: the broadcast limit)."""
        limit = limit or BROADCAST_VALUES.of(df.sparkSession)
        rows = (
            df.select("feature_index", "weight")
            .limit(limit + 1)
            .toArrow()
            .sort_by("feature_index")
        )
        if len(rows) > limit:
            return None
        return cls(
            rows["feature_index"].to_numpy().astype(np.int32), rows["weight"].to_numpy()
        )

    def apply(self, func: Elementwise, *others: ArrayWeights) -> ArrayWeights:
        """Apply ``func`` elementwise to this vector and ``others``, treating their missing features as 0."""
        aligned = (
            other.values if other.features is self.features else other.at(self.features)
            for other in others
        )
        return replace(self, values=func(self.values, *aligned))

    def total(self, func: Elementwise, *others: ArrayWeights) -> float:
        """Sum the result of :meth:`apply`."""
        return float(np.sum(self.apply(func, *others).values))

    def largest_magnitude(self) -> float:
        return float(np.abs(self.values).max(initial=0.0))

    def per_shard(
        self, data: TrainingSet, full_width: bool
    ) -> Iterator[tuple[LocalArrays, str]]:
        """Yield a copy per split shard, in groups small enough to broadcast, each with a predicate for its blocks.

        Unless ``full_width`` is set, each copy holds only the features that its shard uses.
        """
        limit = BROADCAST_VALUES.of(data.spark)
        shards = data.split_shard_ids
        shard_features = (
            [self.features] * len(shards) if full_width else data.split_features
        )
        ends = np.cumsum([0, *map(len, shard_features)])
        start = 0
        while start < len(shards):
            stop = max(
                start + 1, int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
            )
            features = (np.stack if full_width else np.concatenate)(
                shard_features[start:stop]
            )
            copies = LocalArrays(
                features,
                self.at(features),
                shards[start:stop],
                ends[start : stop + 1] - ends[start],
            )
            yield copies, f"is_split AND shard_id BETWEEN {shards[start]}L AND {shards[stop - 1]}L"
            start = stop

    def at(self, features: np.ndarray) -> np.ndarray:
        """Look up the weights of the given features, returning 0 for unknown ones."""
        if not len(self.features):
            return np.zeros(features.shape)
        indices = np.minimum(
            np.searchsorted(self.features, features), len(self.features) - 1
        )
        return np.where(self.features[indices] == features, self.values[indices], 0.0)

    def to_arrow(self) -> pa.Table:
        # Adding zero turns -0.0 into 0.0.
        return pa.table({"feature_index": self.features, "weight": self.values + 0.0})

    def to_table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.to_arrow())


@dataclass(frozen=True, eq=False)
class LocalArrays(ArrayWeights):
    """Concatenated local models: the model for ``shards[k]`` spans ``bounds[k]`` to ``bounds[k + 1]``.

    Full-width models are stored as rows of 2-D arrays, the shape that whole-model update rules expect.
    """

    shards: np.ndarray
    bounds: np.ndarray

    def of_shard(self, shard_id: int) -> ArrayWeights:
        """Return a shard's local model, or empty weights if the shard is not in this group."""
        mask = self.shards == shard_id
        mask = mask if self.values.ndim == 2 else np.repeat(mask, np.diff(self.bounds))
        return ArrayWeights(self.features[mask], self.values[mask])

    def sum_over_shards(self) -> ArrayWeights:
        if self.values.ndim == 2:
            return ArrayWeights(self.features[0], self.values.sum(axis=0))
        features, inverse = np.unique(self.features, return_inverse=True)
        return ArrayWeights(features, np.bincount(inverse, self.values, len(features)))


class TableWeights:
    """Weights as a column expression (``weight`` by default) over a DataFrame with one row per feature.

    Local models are also keyed by ``shard_id`` and cover only their shard's features. A sweep stores its aggregates
    alongside its input weights, so the next update is just a column expression and needs no extra join or write.
    """

    def __init__(
        self, source: DataFrame, value: Column | None = None, by_shard: bool = False
    ):
        self.source = source
        self.value = col("weight") if value is None else value
        self.by_shard = by_shard
        self._totals: dict[Elementwise, float] = {}

    @property
    def keys(self) -> list[str]:
        """The key columns. Until their first step, local models equal the global model and have no per-shard rows."""
        has_shard_rows = self.by_shard and "shard_id" in self.source.columns
        return ["shard_id", "feature_index"] if has_shard_rows else ["feature_index"]

    @property
    def rows(self) -> DataFrame:
        return self.source.select(*self.keys, self.value.alias("weight"))

    def rest_on(self, materialized_df: DataFrame) -> None:
        """Switch the source to a materialized table that holds the same values in its ``weight`` column."""
        self.source, self.value = materialized_df, col("weight")

    def apply(self, func: Elementwise, *others: Weights) -> TableWeights:
        """Combine elementwise with ``others``, treating missing rows as 0. Materialize a global model after a join."""
        result = self._combined(func, others)
        return (
            result
            if result.source is self.source or self.by_shard
            else TableWeights(materialize_table(result.rows))
        )

    def total(self, func: Elementwise, *others: Weights) -> float:
        """Sum the result of :meth:`apply`."""
        if others or func not in self._totals:
            self._totals[func] = (
                self._combined(func, others).rows.agg(F.sum("weight")).first()[0] or 0.0
            )
        return self._totals.pop(func) if others else self._totals[func]

    def largest_magnitude(self) -> float:
        return self.rows.agg(F.max(F.abs("weight"))).first()[0] or 0.0

    def per_shard(
        self, data: TrainingSet, full_width: bool
    ) -> Iterator[tuple[TableWeights, str]]:
        """Yield a copy per split shard, all in a single group, with a predicate for their blocks."""
        yield TableWeights(self.rows, by_shard=True), "is_split"

    def of_shard(self, shard_id: int) -> TableWeights:
        """Return a shard's local model, or empty weights if the shard is not split."""
        return TableWeights(self.source.where(col("shard_id") == shard_id), self.value)

    def sum_over_shards(self) -> TableWeights:
        return TableWeights(
            self.rows.groupBy("feature_index").agg(F.sum("weight").alias("weight"))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.rows.select("feature_index", (col("weight") + 0.0).alias("weight"))

    def _combined(self, func: Elementwise, others: Sequence[Weights]) -> TableWeights:
        @arrow_udf("double")
        def combine(*vectors: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                return pa.array(
                    np.asarray(
                        func(*(vector.to_numpy() for vector in vectors)), dtype=float
                    )
                )

        spark = self.source.sparkSession
        tables = [
            (
                other
                if isinstance(other, TableWeights)
                else TableWeights(other.to_table(spark))
            )
            for other in others
        ]
        df, operands = self.source, [self.value]
        for other in tables:
            if other.source is self.source:
                operands.append(other.value)
            else:
                col_name = f"other_{len(df.columns)}"
                df = df.join(
                    other.rows.withColumnRenamed("weight", col_name).hint("merge"),
                    other.keys,
                    "left",
                )
                operands.append(coalesce(col_name, lit(0.0)))
        return TableWeights(df, combine(*operands), self.by_shard)


Weights = ArrayWeights | TableWeights
InitialWeights = Weights | DataFrame | Sequence[float] | np.ndarray | None


def as_weights(
    weights: InitialWeights, space: FeatureSpace, any_length: bool = False
) -> Weights:
    """Validate and convert a dense vector or ``(feature_index, weight)`` rows. None means all zeros.

    :param any_length: allow the number of weights to differ from the number of features.
    """
    if any_length:
        space = FeatureSpace(MAX_FEATURES, sparse=True)
    if weights is None:
        return ArrayWeights(np.empty(0, dtype=np.int32), np.empty(0))
    if isinstance(weights, TableWeights):
        return weights
    if isinstance(weights, DataFrame):
        return _from_table(weights, space)
    if not isinstance(weights, ArrayWeights):
        values = np.asarray(weights, dtype=float)
        if values.ndim != 1 or not (space.sparse or len(values) == space.dimension):
            raise ValueError(
                f"expected {space.dimension} weights, got an array of shape {values.shape}"
            )
        weights = ArrayWeights(np.arange(len(values), dtype=np.int32), values)
    _require_valid_weights(
        np.isfinite(weights.values).all()
        and weights.features.max(initial=0) < space.dimension,
        space,
    )
    return weights


def pad_weights(weights: Weights, data: TrainingSet, *, as_table: bool) -> Weights:
    """Add a zero weight for each training set feature missing from ``weights``."""
    if as_table:
        joined_df = data.feature_table().join(
            weights.to_table(data.spark), "feature_index", "full"
        )
        return TableWeights(materialize_table(joined_df.fillna({"weight": 0.0})))
    data_features = (
        data.features
        if data.features is not None
        else _require_within_limit(data.features_up_to(MODEL_VALUES.of(data.spark)))
    )
    weights = as_array(weights, data.spark)
    features = (
        np.union1d(data_features, weights.features)
        if len(weights.features)
        else data_features
    )
    return ArrayWeights(features, weights.at(features))


def as_array(weights: Weights, spark: SparkSession) -> ArrayWeights:
    """Collect the weights into a single array, for functions that need the full vector."""
    if isinstance(weights, ArrayWeights):
        return weights
    return _require_within_limit(
        ArrayWeights.collect(weights.rows, MODEL_VALUES.of(spark))
    )


def _require_within_limit[T](collected: T | None) -> T:
    if collected is None:
        raise ValueError(
            f"the model is needed in one array, but has more weights than {MODEL_VALUES.key} allows"
        )
    return collected


def _from_table(df: DataFrame, space: FeatureSpace) -> Weights:
    is_valid = is_finite(col("weight")) & col("feature_index").between(
        0, space.dimension - 1
    )
    num_rows, num_valid_features = df.agg(
        count("*"), count_distinct(when(is_valid, col("feature_index")))
    ).first()
    _require_valid_weights(num_rows == num_valid_features, space)
    typed_df = df.select(col("feature_index").cast("int"), col("weight").cast("double"))
    return (
        ArrayWeights.collect(typed_df)
        if num_rows <= BROADCAST_VALUES.of(df.sparkSession)
        else TableWeights(typed_df)
    )


def _require_valid_weights(is_valid: bool, space: FeatureSpace) -> None:
    if not is_valid:
        raise ValueError(
            f"weights must be finite, with at most one for each feature 0..{space.dimension - 1}"
        )
