"""Jobs that train regression models on dense features."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shardfit.model import LinearModel
from shardfit.operators.lookups import small_table
from shardfit.operators.scaling import Scaler
from shardfit.plans.inputs import (
    DENSE_SPACE,
    READING_PREDICTORS,
    load_machine_readings,
    load_regression_examples,
)
from shardfit.training.fitting import Fit, fit_many, measure, require_finite, train
from shardfit.training.layout import training_set
from shardfit.training.objectives import (
    L1,
    L2,
    SQUARED,
    Loss,
    UpdateRule,
    soft_threshold,
)
from shardfit.training.settings import LOCAL_SGD, MINIBATCH, TINY_BATCH, Settings
from shardfit.workflows.comparison import weights_by_optimizer

# Examples of a user-defined loss and update rule; the optimizers have no special handling for either.
HUBER = Loss(
    "huber",
    value=lambda m, y: np.where(
        np.abs(m - y) <= 1.0, (m - y) ** 2 / 2.0, np.abs(m - y) - 0.5
    ),
    slope=lambda m, y: np.clip(m - y, -1.0, 1.0),
)
ELASTIC_NET = UpdateRule(
    "elastic_net",
    step=lambda w, grad, lr, reg: soft_threshold(L2.step(w, grad, lr, reg), lr * reg),
    penalty=lambda w, reg: L1.penalty(w, reg) + L2.penalty(w, reg),
)


def lasso_minibatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a lasso regression with the default settings."""
    return train(
        load_regression_examples(spark, data_dir), Settings.of("lasso")
    ).weight_table()


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an unregularized linear regression with each of the three optimizers."""
    return _train_with_each_optimizer(spark, data_dir, Settings.of("linear"))


def ridge_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge regression with each of the three optimizers."""
    return _train_with_each_optimizer(
        spark, data_dir, Settings.of("ridge", reg_param=0.1)
    )


def minibatch_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loss per iteration of a synchronous mini-batch ridge fit."""
    return _ridge_history(spark, data_dir, MINIBATCH).drop("objective")


def local_sgd_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first shard's running loss and the overall objective per iteration of a local SGD ridge fit."""
    return _ridge_history(spark, data_dir, LOCAL_SGD)


def tiny_batch_loss_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the average batch loss and the overall objective per iteration of a tiny-batch ridge fit."""
    return _ridge_history(spark, data_dir, TINY_BATCH)


def custom_loss_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with local SGD and a custom Huber loss, which is robust to outliers."""
    settings = Settings(HUBER, optimizer=LOCAL_SGD, iterations=10, local_steps=3)
    return train(load_regression_examples(spark, data_dir), settings).weight_table()


def custom_update_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with tiny-batch SGD and a custom elastic net update rule."""
    settings = Settings(
        SQUARED,
        ELASTIC_NET,
        TINY_BATCH,
        step_size=0.5,
        iterations=10,
        reg_param=0.1,
        local_steps=2,
    )
    return train(load_regression_examples(spark, data_dir), settings).weight_table()


def fit_until_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ridge regression until its weights converge, for at most 100 iterations."""
    model = train(
        load_regression_examples(spark, data_dir),
        Settings.of("ridge", reg_param=0.1, tolerance=0.001),
    )
    summary_cols = {
        "rounds": lit(model.summary.iterations),
        "converged": lit(model.summary.converged),
    }
    return model.weight_table().withColumns(summary_cols)


def standardized_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on standardized machine readings and report the weights in both scaled and original units."""
    examples = load_machine_readings(spark, data_dir)
    scaler = Scaler.of(examples)
    return _coefficient_table(
        train(scaler.standardize(examples), Settings.of("linear", iterations=20)),
        scaler,
    )


def native_layout_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress power on machine readings with local SGD, using each input partition as a shard to avoid a shuffle.

    Returns each term's weights along with the number of ``shards`` and ``examples`` and the final ``rmse``. The
    weights vary slightly with the input partitioning.
    """
    examples = load_machine_readings(spark, data_dir)
    scaler = Scaler.of(examples)
    with training_set(scaler.standardize(examples), [LOCAL_SGD]) as data:
        # A shard's updates scale with its size relative to the mean. Reduce the step size to keep the largest stable.
        max_rows = (
            data.blocks.groupBy("shard_id")
            .agg(F.sum("rows").alias("rows"))
            .agg(F.max("rows"))
            .first()[0]
        )
        step_size = data.scope.examples / data.scope.shards / max_rows
        fits = [
            Fit(
                Settings.of(
                    "linear",
                    optimizer=LOCAL_SGD,
                    step_size=step_size,
                    iterations=10,
                    local_steps=10,
                )
            )
        ]
        model = require_finite(fit_many(data, fits)[0])
        rmse = (2.0 * measure(data, fits, [model])[0].mean_loss) ** 0.5
    count_cols = {
        "shards": lit(data.scope.shards).cast("long"),
        "examples": lit(data.scope.examples).cast("long"),
    }
    return _coefficient_table(model, scaler).withColumns(
        {**count_cols, "rmse": lit(rmse)}
    )


def _train_with_each_optimizer(
    spark: SparkSession, data_dir: str, kind: Settings
) -> DataFrame:
    settings = replace(kind, step_size=0.5, iterations=10, local_steps=2)
    return weights_by_optimizer(load_regression_examples(spark, data_dir), settings)


def _ridge_history(spark: SparkSession, data_dir: str, optimizer: str) -> DataFrame:
    settings = Settings.of(
        "ridge",
        optimizer=optimizer,
        step_size=0.5,
        iterations=10,
        reg_param=0.1,
        local_steps=2,
    )
    return train(
        load_regression_examples(spark, data_dir),
        settings,
        start=[0.5] * DENSE_SPACE.dimension,
    ).history_table()


def _coefficient_table(model: LinearModel, scaler: Scaler) -> DataFrame:
    scaled_weights = model.coefficients()
    rows = zip(
        ("intercept", *READING_PREDICTORS),
        scaled_weights,
        scaler.in_original_units(scaled_weights),
        strict=True,
    )
    return small_table(
        model.spark, list(rows), "term string, scaled_weight double, weight double"
    )
