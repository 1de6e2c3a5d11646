"""Jobs for the individual stages of a training iteration: gradients at stored models, and local model averaging."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from shardfit.functions.losses import REGRESSION_KINDS
from shardfit.operators import gradients
from shardfit.operators.averaging import (
    average_batches,
    average_shards,
    explode_weights,
    compute_shard_drift,
)
from shardfit.plans.inputs import (
    DENSE_SPACE,
    load_classification_examples,
    load_dense_models,
    load_regression_examples,
    load_sparse_model,
    sparse_points,
)
from shardfit.sources.tables import read_table
from shardfit.training.settings import DEFAULT_BATCH_SIZE


def logistic_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the log loss and its gradient for each stored logistic model."""
    return gradients.gradient_sums(
        load_classification_examples(spark, data_dir),
        load_dense_models(spark, data_dir, "logistic"),
    )


def hinge_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the hinge loss and its subgradient for each stored SVM."""
    return gradients.gradient_sums(
        load_classification_examples(spark, data_dir),
        load_dense_models(spark, data_dir, "svm"),
    )


def squared_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the squared loss and its gradient for each stored regression model."""
    return gradients.gradient_sums(
        load_regression_examples(spark, data_dir),
        load_dense_models(spark, data_dir, *REGRESSION_KINDS),
    )


def sparse_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the log-loss gradient over the sparse examples for the stored sparse model."""
    return gradients.sparse_gradient_sums(
        sparse_points(spark, data_dir), "logistic", load_sparse_model(spark, data_dir)
    )


def shard_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-shard gradient and loss used by a local SGD step, for each stored ridge model."""
    return gradients.shard_gradients(
        load_regression_examples(spark, data_dir),
        load_dense_models(spark, data_dir, "ridge"),
    )


def tiny_batch_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean gradient and loss per tiny batch for each stored linear regression model."""
    models = load_dense_models(spark, data_dir, "linear")
    return gradients.batch_gradients(
        load_regression_examples(spark, data_dir), models, DEFAULT_BATCH_SIZE
    )


def sampled_gradient_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each stored logistic model's mean gradient from a 10% sample of the rows."""
    models = load_dense_models(spark, data_dir, "logistic")
    return gradients.sampled_gradients(
        load_classification_examples(spark, data_dir), models, fraction=0.1
    )


def batch_model_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each shard's batch models into one model per shard."""
    return explode_weights(_shard_models(spark, data_dir))


def shard_model_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the shard models into one model per training run and iteration."""
    return explode_weights(
        average_shards(_shard_models(spark, data_dir), DENSE_SPACE.dimension)
    )


def local_model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five local logistic regression steps per shard and report each shard model's drift from the mean."""
    return compute_shard_drift(
        load_classification_examples(spark, data_dir),
        "logistic",
        [1 / math.sqrt(1 + step) for step in range(1, 6)],
    )


def _shard_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_batches(
        read_table(spark, data_dir, "local_models"), DENSE_SPACE.dimension
    )
