"""The optimizers as ``pyspark.ml`` estimators, for use in a ``Pipeline`` or a ``CrossValidator``.

>>> model = LinearSVM(optimizer="local_sgd", shardCol="shard_id", numLocalIterations=3).setRegParam(0.01).fit(train_df)
>>> model.transform(test_df)

The features column may contain numeric arrays, ``pyspark.ml`` vectors, or the sparse structs of
:mod:`shardfit.functions.vectors`. Arrays and vectors determine the model's feature count: rows of any other length
are invalid in training and get null predictions. Vectors that are mostly zeros are kept sparse.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import replace
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasFitIntercept,
    HasHandleInvalid,
    HasLabelCol,
    HasPredictionCol,
    HasRegParam,
    HasSeed,
    HasStepSize,
    HasTol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    lit,
    nullif,
    transform,
    unwrap_udt,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from shardfit.functions.vectors import (
    MAX_FEATURES,
    FeatureSpace,
    with_column_no_inline,
    sparse_vector,
    vector_length,
)
from shardfit.model import LinearModel
from shardfit.sources.examples import Examples, NoExamplesError, labeled
from shardfit.training.fitting import (
    Fit,
    fit_many,
    require_finite,
    validate_initial_weights,
)
from shardfit.training.layout import training_set
from shardfit.training.objectives import LOSSES, RULES, Loss, ModelLoss, UpdateRule
from shardfit.training.settings import Settings

# Maps each Settings field to its estimator param name.
_PARAM_NAMES = {
    "loss": "loss",
    "rule": "penalty",
    "optimizer": "optimizer",
    "step_size": "stepSize",
    "iterations": "numIterations",
    "reg_param": "regParam",
    "fraction": "miniBatchFraction",
    "local_steps": "numLocalIterations",
    "batch_size": "tinyBatchSize",
    "schedule": "stepSchedule",
    "refresh_gradient": "refreshGradient",
    "tolerance": "tol",
    "seed": "seed",
}

# Params that control how a dataset is converted to training examples.
_INPUT_PARAMS = (
    "featuresCol",
    "labelCol",
    "idCol",
    "shardCol",
    "numShards",
    "numFeatures",
    "fitIntercept",
    "handleInvalid",
)

# Vectors with at least this fraction of stored entries are cheaper to train on in dense format.
_DENSITY_THRESHOLD = 1 / 3


def _param(name: str, doc: str, converter: Any = None) -> Param:
    return Param(Params._dummy(), name, doc, converter)


class GradientDescent(
    Estimator,
    HasFeaturesCol,
    HasLabelCol,
    HasPredictionCol,
    HasFitIntercept,
    HasHandleInvalid,
    HasStepSize,
    HasRegParam,
    HasTol,
    HasSeed,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Fit a linear model with any loss, penalty and optimizer. See :class:`~shardfit.training.settings.Settings`."""

    kind: ClassVar[str] = "logistic"

    optimizer = _param(
        "optimizer", "minibatch, local_sgd or tiny_batch", TypeConverters.toString
    )
    loss = _param("loss", "logistic, hinge, squared, a Loss or a ModelLoss")
    penalty = _param("penalty", "none, l2, l1, or an UpdateRule")
    numIterations = _param(
        "numIterations", "how often the model is synchronized", TypeConverters.toInt
    )
    miniBatchFraction = _param(
        "miniBatchFraction", "share of the rows in a draw", TypeConverters.toFloat
    )
    numLocalIterations = _param(
        "numLocalIterations", "local steps per iteration", TypeConverters.toInt
    )
    tinyBatchSize = _param(
        "tinyBatchSize", "rows per local model of tiny_batch", TypeConverters.toInt
    )
    stepSchedule = _param(
        "stepSchedule", "horizon or inverse_sqrt", TypeConverters.toString
    )
    refreshGradient = _param(
        "refreshGradient",
        "new gradient for each tiny-batch step",
        TypeConverters.toBoolean,
    )
    initialWeights = _param(
        "initialWeights",
        "weights to start from, intercept first",
        TypeConverters.toListFloat,
    )
    numFeatures = _param(
        "numFeatures",
        "vector length; by default the most common one",
        TypeConverters.toInt,
    )
    idCol = _param(
        "idCol",
        "integer column that identifies and orders the rows",
        TypeConverters.toString,
    )
    shardCol = _param(
        "shardCol",
        "integer column that names each row's shard",
        TypeConverters.toString,
    )
    numShards = _param(
        "numShards",
        "without shardCol: deal the rows into this many shards",
        TypeConverters.toInt,
    )

    def __init__(self, **params: Any):
        super().__init__()
        defaults = {
            _PARAM_NAMES[name]: value
            for name, value in Settings.of(self.kind).describe().items()
        }
        optional_params = dict.fromkeys(
            ["initialWeights", "numFeatures", "idCol", "shardCol", "numShards"]
        )
        self._setDefault(
            **defaults, **optional_params, fitIntercept=False, handleInvalid="error"
        )
        self.setParams(**params)

    def setParams(self, **params: Any) -> Self:
        return self._set(**params)

    def setStepSize(self, value: float) -> Self:
        return self._set(stepSize=value)

    def setNumIterations(self, value: int) -> Self:
        return self._set(numIterations=value)

    def setNumLocalIterations(self, value: int) -> Self:
        return self._set(numLocalIterations=value)

    def setRegParam(self, value: float) -> Self:
        return self._set(regParam=value)

    def setMiniBatchFraction(self, value: float) -> Self:
        return self._set(miniBatchFraction=value)

    def setLoss(self, value: str | Loss | ModelLoss) -> Self:
        return self._set(loss=value)

    def setPenalty(self, value: str | UpdateRule) -> Self:
        return self._set(penalty=value)

    def setInitialWeights(self, value: Sequence[float]) -> Self:
        return self._set(initialWeights=value)

    def settings(self) -> Settings:
        values = {
            field: self.getOrDefault(name) for field, name in _PARAM_NAMES.items()
        }
        for field, registry in (("loss", LOSSES), ("rule", RULES)):
            if isinstance(values[field], str):
                if values[field] not in registry:
                    raise ValueError(
                        f"{_PARAM_NAMES[field]} must be one of {', '.join(registry)}, got {values[field]!r}"
                    )
                values[field] = registry[values[field]]
        return Settings(**values)

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[dict]
    ) -> Iterator[tuple[int, GradientDescentModel]]:
        """Fit a param grid. Estimators with the same input settings share one cached dataset and each pass over it."""
        groups: dict[tuple, dict[int, GradientDescent]] = defaultdict(dict)
        for index, params in enumerate(paramMaps):
            estimator = self.copy(params)
            input_key = (
                *map(estimator.getOrDefault, _INPUT_PARAMS),
                estimator.settings().loss.binary,
            )
            groups[input_key][index] = estimator
        models: dict[int, GradientDescentModel] = {}
        for group in groups.values():
            models.update(
                zip(
                    group,
                    self._fit_together(dataset, list(group.values())),
                    strict=True,
                )
            )
        return iter(list(models.items()))

    def _fit(self, dataset: DataFrame) -> GradientDescentModel:
        return self._fit_together(dataset, [self])[0]

    @staticmethod
    def _fit_together(
        dataset: DataFrame, estimators: Sequence[GradientDescent]
    ) -> list[GradientDescentModel]:
        fits = [
            Fit(estimator.settings(), estimator.getOrDefault("initialWeights"))
            for estimator in estimators
        ]
        handle_invalid = estimators[0].getHandleInvalid()
        if handle_invalid not in ("error", "skip"):
            raise ValueError(
                f"handleInvalid must be error or skip, got {handle_invalid!r}"
            )
        examples = estimators[0]._examples(dataset, fits[0].settings.loss.binary)
        fits = [_with_dense_initial_weights(fit, examples.space) for fit in fits]
        with training_set(examples, {fit.settings.layout for fit in fits}) as data:
            if data.left_out and handle_invalid == "error":
                raise ValueError(
                    f"{data.left_out} rows have an unsound label or vector; see handleInvalid"
                )
            models = [
                GradientDescentModel(require_finite(fitted))
                for fitted in fit_many(data, fits)
            ]
        return [
            estimator._copyValues(model)
            for estimator, model in zip(estimators, models, strict=True)
        ]

    def _examples(self, dataset: DataFrame, binary: bool) -> Examples:
        """Build the training examples. Without ``shardCol`` or ``numShards``, each input partition is a shard."""
        space = _infer_feature_space(
            dataset,
            self.getFeaturesCol(),
            self.getOrDefault(self.numFeatures),
            self.getFitIntercept(),
        )
        id_cols = {
            "row_id": self.getOrDefault(self.idCol),
            "shard_id": self.getOrDefault(self.shardCol),
        }
        df = _with_features(dataset, self.getFeaturesCol(), space).select(
            *(
                dataset[source_col].cast("long").alias(name)
                for name, source_col in id_cols.items()
                if source_col
            ),
            dataset[self.getLabelCol()].alias("label"),
            col("_features").alias("features"),
        )
        examples = labeled(df, space, binary=binary)
        num_shards = self.getOrDefault(self.numShards)
        if num_shards is None or id_cols["shard_id"]:
            return examples
        return examples.dealt_into(num_shards)


class LogisticRegression(GradientDescent):
    """Log loss without a penalty."""

    kind = "logistic"


class LinearSVM(GradientDescent):
    """Hinge loss with an L2 penalty."""

    kind = "svm"


class LinearRegression(GradientDescent):
    """Squared loss without a penalty."""

    kind = "linear"


class Lasso(GradientDescent):
    """Squared loss with an L1 penalty. ``regParam`` defaults to 1."""

    kind = "lasso"


class Ridge(GradientDescent):
    """Squared loss with an L2 penalty."""

    kind = "ridge"


class GradientDescentModel(
    Model,
    HasFeaturesCol,
    HasPredictionCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Model that adds the :meth:`LinearModel.score` columns. ``fitted`` holds the weights and the loss history."""

    def __init__(self, fitted: LinearModel | None = None):
        super().__init__()
        self.fitted = fitted

    @property
    def numFeatures(self) -> int:
        return self.fitted.space.size

    @property
    def coefficients(self) -> np.ndarray:
        """One weight per feature, excluding the intercept."""
        return self.fitted.coefficients()[int(self.fitted.space.intercept) :]

    @property
    def intercept(self) -> float:
        weights_df = self.fitted.weight_table()
        return (
            weights_df.where("feature_index = 0").first().weight
            if self.fitted.space.intercept
            else 0.0
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = _with_features(dataset, self.getFeaturesCol(), self.fitted.space)
        return self.fitted.score(df, "_features", self.getPredictionCol()).drop(
            "_features"
        )

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _ModelReader(cls)


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.fitted.save(f"{path}/data")


class _ModelReader(DefaultParamsReader):
    def load(self, path: str) -> GradientDescentModel:
        model = super().load(path)
        model.fitted = LinearModel.load(self.sparkSession, f"{path}/data")
        return model


def _infer_feature_space(
    dataset: DataFrame, features_col: str, size: int | None, intercept: bool
) -> FeatureSpace:
    """Infer the feature space of a column. ``size`` defaults to the most common vector length."""
    column = dataset[features_col]
    data_type = dataset.schema[features_col].dataType
    if isinstance(data_type, VectorUDT):
        vectors_df = with_column_no_inline(dataset, "_features", column)
        vector = col("_features")
        num_entries = F.size(unwrap_udt(vector)["values"])
        lengths_df = vectors_df.select(
            vector_length(vector).alias("length"), num_entries.alias("n")
        )
        inferred_size, avg_entries = (
            lengths_df.where("length > 0")
            .agg(F.mode("length", deterministic=True), avg("n"))
            .first()
        )
        is_sparse = (
            inferred_size is not None
            and avg_entries < _DENSITY_THRESHOLD * inferred_size
        )
    elif isinstance(data_type, ArrayType):
        mode = F.mode(nullif(array_size(column), lit(0)), deterministic=True)
        inferred_size = dataset.agg(mode).first()[0] if size is None else size
        is_sparse = False
    else:
        inferred_size, is_sparse = MAX_FEATURES, True
    if inferred_size is None:
        raise NoExamplesError
    return FeatureSpace(inferred_size if size is None else size, is_sparse, intercept)


def _with_features(
    dataset: DataFrame, features_col: str, space: FeatureSpace
) -> DataFrame:
    """Add ``_features``, the features column converted to the dense or sparse format of ``space``."""
    column = dataset[features_col]
    data_type = dataset.schema[features_col].dataType
    if isinstance(data_type, VectorUDT):
        vectors_df = with_column_no_inline(dataset, "_features", column)
        return with_column_no_inline(
            vectors_df, "_features", _convert_ml_vector(col("_features"), space)
        )
    is_struct = isinstance(data_type, StructType) and {"indices", "vals"} <= set(
        data_type.names
    )
    if not is_struct and not isinstance(data_type, ArrayType):
        raise ValueError(
            f"column {features_col!r} is {data_type.simpleString()}, not a vector"
        )
    if is_struct != space.sparse:
        raise ValueError(
            "the features column must have the type that the model was trained on"
        )
    if is_struct:
        vector = sparse_vector(
            column["indices"].try_cast("array<int>"),
            column["vals"].cast("array<double>"),
        )
        return dataset.withColumn("_features", vector)
    return dataset.withColumn("_features", column.cast("array<double>"))


def _convert_ml_vector(column: Column, space: FeatureSpace) -> Column:
    """Convert a ``pyspark.ml`` vector to the format of ``space``. Vectors of the wrong length become null."""
    fields = unwrap_udt(column)
    indices = coalesce(
        fields["indices"], transform(fields["values"], lambda _, index: index)
    )
    dense = when(fields["indices"].isNull(), fields["values"]).otherwise(
        vector_to_array(column)
    )
    vector = sparse_vector(indices, fields["values"]) if space.sparse else dense
    return (
        vector
        if space.size == MAX_FEATURES
        else when(vector_length(column) == space.size, vector)
    )


def _with_dense_initial_weights(fit: Fit, space: FeatureSpace) -> Fit:
    """Apply the dense rule for initial weights (one weight per feature) to sparse vectors of known length."""
    if not space.sparse or space.size == MAX_FEATURES:
        return fit
    if fit.start is None:
        return (
            Fit(fit.settings, np.zeros(space.dimension))
            if fit.settings.needs_whole_model
            else fit
        )
    return Fit(
        fit.settings,
        validate_initial_weights(fit.start, replace(space, sparse=False), fit.settings),
    )
