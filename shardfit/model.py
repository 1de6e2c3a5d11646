"""A fitted linear model: weights, training summary, scoring and persistence."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardfit.functions.losses import predicted_class, sigmoid
from shardfit.functions.vectors import FeatureSpace
from shardfit.limits import MODEL_VALUES
from shardfit.operators.lookups import small_table
from shardfit.operators.scoring import with_margin
from shardfit.storage import VersionedTable
from shardfit.training.weights import ArrayWeights, TableWeights, Weights, as_array


class IterationMetrics(NamedTuple):
    """Loss metrics for one training iteration.

    :param loss: the optimizer-specific running loss; see :mod:`shardfit.training.optimizers`.
    :param objective: mean loss over the sampled rows plus penalty, evaluated at the iteration's starting weights.
        Unlike ``loss``, it is comparable across optimizers. None if no rows were sampled.
    """

    iteration: int
    loss: float | None
    objective: float | None


@dataclass(frozen=True)
class TrainingSummary:
    """Row counts, loss history and convergence status of a training run.

    :param start_penalty: the penalty of the initial weights, included in the local optimizers' running losses.
    :param start_digest: digest that identifies the initial weights of a resumable fit.
    """

    examples: int
    left_out: int
    shards: int
    history: tuple[IterationMetrics, ...] = ()
    converged: bool = False
    diverged: bool = False
    start_penalty: float = 0.0
    start_digest: int = 0

    @property
    def iterations(self) -> int:
        return len(self.history)


@dataclass(frozen=True, eq=False)
class LinearModel:
    """A fitted linear model with its feature space and training metadata.

    :param kind: ``logistic``, ``svm``, ``linear``, ``lasso`` or ``ridge``. Determines how a margin is converted to a
        prediction.
    :param settings: the training settings, as plain values.
    """

    spark: SparkSession
    kind: str
    space: FeatureSpace
    weights: Weights
    settings: Mapping[str, Any]
    summary: TrainingSummary

    def weight_table(self) -> DataFrame:
        """Return ``(feature_index, weight)`` for every feature seen in training. The intercept, if any, has index 0."""
        return self.weights.to_table(self.spark)

    def coefficients(self) -> np.ndarray:
        """Return the weights as a dense vector, intercept first. Features not seen in training have weight 0."""
        if not self.space.sparse:
            return as_array(self.weights, self.spark).values
        if self.space.dimension > MODEL_VALUES.of(self.spark):
            raise ValueError(
                "this sparse model is too wide for one vector; use weight_table()"
            )
        return as_array(self.weights, self.spark).at(np.arange(self.space.dimension))

    def history_table(self) -> DataFrame:
        """Return the loss history as ``(iteration, loss, objective)``; see :class:`IterationMetrics`."""
        return small_table(
            self.spark,
            self.summary.history,
            "iteration int, loss double, objective double",
        )

    def score(
        self,
        table: DataFrame,
        features: str = "features",
        prediction: str = "prediction",
    ) -> DataFrame:
        """Add ``margin``, the prediction column and, for a logistic model, ``probability``.

        ``features`` holds the raw vectors, without the intercept term. Invalid vectors get null scores.
        """
        is_dense_array = (
            isinstance(self.weights, ArrayWeights) and not self.space.sparse
        )
        if is_dense_array and len(self.weights.values) != self.space.dimension:
            raise ValueError("only a model with one weight per feature has a margin")
        scored_df = with_margin(table, features, self.space, self.weights)
        margin = col("margin")
        if self.kind == "logistic":
            probability = sigmoid(margin)
            return scored_df.withColumns(
                {
                    "probability": probability,
                    prediction: predicted_class(probability, 0.5),
                }
            )
        return scored_df.withColumn(
            prediction, predicted_class(margin) if self.kind == "svm" else margin
        )

    def save(self, path: str, version: int | None = None) -> None:
        """Save the model to a :class:`~shardfit.storage.VersionedTable`, as the next version by default.

        Each version has one row per weight, plus one row whose ``description`` holds the model metadata as JSON.
        """
        metadata = {
            "kind": self.kind,
            "space": asdict(self.space),
            "settings": dict(self.settings),
        }
        metadata_json = json.dumps({**metadata, "summary": asdict(self.summary)})
        metadata_df = small_table(self.spark, [(metadata_json,)], "description string")
        model_df = self.weight_table().unionByName(
            metadata_df, allowMissingColumns=True
        )
        if isinstance(self.weights, ArrayWeights):
            model_df = model_df.coalesce(1)
        table = VersionedTable(self.spark, path)
        if version is None:
            table.publish(model_df)
        else:
            table.commit(version, model_df)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, version: int | None = None
    ) -> LinearModel:
        """Load a saved model, using the latest version by default."""
        model_df = VersionedTable(spark, path).read(version)
        metadata = json.loads(
            model_df.where("description IS NOT NULL").first().description
        )
        history = tuple(
            IterationMetrics(*entry) for entry in metadata["summary"].pop("history")
        )
        weights_df = model_df.where("description IS NULL").drop("description")
        weights = ArrayWeights.collect(weights_df) or TableWeights(weights_df)
        summary = TrainingSummary(**metadata["summary"], history=history)
        return cls(
            spark,
            metadata["kind"],
            FeatureSpace(**metadata["space"]),
            weights,
            metadata["settings"],
            summary,
        )


def combine_weight_tables(
    spark: SparkSession,
    keys: Sequence[tuple],
    models: Sequence[LinearModel],
    key_schema: str,
) -> DataFrame:
    """Union the models' weight tables, prefixing each row with its model's key columns, defined by ``key_schema``."""
    key_fields = StructType.fromDDL(key_schema)
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(f"{key_schema}, feature_index int, weight double")
    )
    arrow_tables = [arrow_schema.empty_table()]
    weight_dfs = []
    for key, model in zip(keys, models, strict=True):
        if isinstance(model.weights, ArrayWeights):
            weights = model.weights.to_arrow()
            arrow_tables.append(
                pa.table(
                    [
                        *(pa.repeat(value, len(weights)) for value in key),
                        *weights.columns,
                    ],
                    schema=arrow_schema,
                )
            )
        else:
            key_cols = [
                lit(value).cast(f.dataType).alias(f.name)
                for value, f in zip(key, key_fields, strict=True)
            ]
            weight_dfs.append(
                model.weight_table().select(*key_cols, "feature_index", "weight")
            )
    return reduce(
        DataFrame.union,
        weight_dfs,
        spark.createDataFrame(pa.concat_tables(arrow_tables).combine_chunks()),
    )
