"""Jobs that train classifiers on dense features, covering the three optimizers and their options."""

from __future__ import annotations

from dataclasses import replace
from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shardfit.functions.losses import predicted_class
from shardfit.functions.vectors import all_finite, with_column_no_inline, vector_length
from shardfit.ml import LogisticRegression
from shardfit.operators.lookups import small_table
from shardfit.plans.inputs import (
    DENSE_SPACE,
    EMBEDDING_SPACE,
    load_classification_examples,
)
from shardfit.sources.examples import labeled
from shardfit.sources.tables import read_table
from shardfit.training.fitting import train
from shardfit.training.objectives import L2, LOGISTIC
from shardfit.training.settings import INVERSE_SQRT, LOCAL_SGD, TINY_BATCH, Settings
from shardfit.workflows.multiclass import one_vs_rest

MINIBATCH_SETTINGS = Settings(LOGISTIC, L2, iterations=10, reg_param=0.01)
LOCAL_SGD_SETTINGS = replace(MINIBATCH_SETTINGS, optimizer=LOCAL_SGD, local_steps=3)
TINY_BATCH_SETTINGS = replace(MINIBATCH_SETTINGS, optimizer=TINY_BATCH, local_steps=3)


def minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularized logistic model with one gradient step per iteration."""
    return _train_weights(spark, data_dir, MINIBATCH_SETTINGS)


def local_sgd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularized logistic model with local SGD, averaging the shard models every three local steps."""
    return _train_weights(spark, data_dir, LOCAL_SGD_SETTINGS)


def tiny_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularized logistic model by averaging models trained on 20-row batches."""
    return _train_weights(spark, data_dir, TINY_BATCH_SETTINGS)


def minibatch_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with synchronous mini-batch SGD, drawing a new 20% sample of the rows in each iteration."""
    return _train_weights(spark, data_dir, replace(MINIBATCH_SETTINGS, fraction=0.2))


def local_sgd_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with local SGD, drawing a new 50% sample of the shard for each local step."""
    return _train_weights(spark, data_dir, replace(LOCAL_SGD_SETTINGS, fraction=0.5))


def tiny_batch_sampled_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with tiny-batch SGD, batching a new 50% sample of each shard in each iteration."""
    return _train_weights(spark, data_dir, replace(TINY_BATCH_SETTINGS, fraction=0.5))


def local_sgd_decay_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with local SGD and inverse square root learning rate decay, starting from the full step size."""
    settings = Settings(
        optimizer=LOCAL_SGD,
        iterations=10,
        local_steps=3,
        step_size=0.5,
        schedule=INVERSE_SQRT,
    )
    return _train_weights(spark, data_dir, settings)


def tiny_batch_refreshed_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with tiny-batch SGD, recomputing the gradient at the batch's current weights for each local step."""
    settings = Settings(
        optimizer=TINY_BATCH, iterations=10, local_steps=3, refresh_gradient=True
    )
    return _train_weights(spark, data_dir, settings)


def convergence_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run tiny-batch SGD from poor initial weights and check that the loss keeps decreasing after ten iterations."""
    settings = Settings(optimizer=TINY_BATCH, iterations=50, local_steps=2)
    model = train(
        load_classification_examples(spark, data_dir),
        settings,
        start=[1.0] + [-1.0] * DENSE_SPACE.size,
    )
    losses = [entry.loss for entry in model.summary.history[10:]]
    decreased = [curr < prev for prev, curr in pairwise(losses)]
    result = (
        losses[0],
        losses[-1],
        sum(decreased),
        losses[-1] < losses[0] and sum(decreased) > 0.8 * len(decreased),
    )
    return small_table(
        spark,
        [result],
        "first_loss double, last_loss double, decreases int, passed boolean",
    )


def one_vs_rest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a one-vs-rest logistic model for each class in the embeddings table."""
    vectors = col("embedding").cast("array<double>")
    examples = labeled(
        read_table(spark, data_dir, "embeddings"),
        EMBEDDING_SPACE,
        binary=False,
        features=vectors,
    )
    return one_vs_rest(examples, Settings(iterations=10))


def unpenalized_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic estimator without regularization, as a baseline for the L1 and L2 penalties."""
    return _fit_estimator_weights(spark, data_dir, "none")


def l2_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic estimator with an L2 penalty, which shrinks every weight."""
    return _fit_estimator_weights(spark, data_dir, "l2")


def l1_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic estimator with an L1 penalty, which sets weak features' weights to exactly 0."""
    return _fit_estimator_weights(spark, data_dir, "l1")


def vector_column_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on a ``pyspark.ml`` vector column and score the holdout vectors that match the model's feature count."""
    vector = when(all_finite(col("features")), array_to_vector(col("features")))
    training, holdout = (
        with_column_no_inline(
            read_table(spark, data_dir, table_name), "features", vector
        )
        for table_name in ("dense_points", "holdout_points")
    )
    length = vector_length(col("features"))
    estimator = LogisticRegression(
        optimizer=TINY_BATCH, numIterations=50, numLocalIterations=2, fitIntercept=True
    )
    estimator.setParams(idCol="row_id", shardCol="shard_id", handleInvalid="skip")
    model = estimator.fit(
        training.withColumn(
            "features", when(length == DENSE_SPACE.size, col("features"))
        )
    )
    status = (
        when(length.isNull(), "no_vector")
        .when(length != model.numFeatures, "wrong_length")
        .otherwise("scored")
    )
    prediction = predicted_class(col("margin")).alias("prediction")
    scored = model.transform(holdout)
    return scored.select(
        "row_id",
        length.alias("vector_length"),
        status.alias("status"),
        "margin",
        prediction,
    )


def _train_weights(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    return train(load_classification_examples(spark, data_dir), settings).weight_table()


def _fit_estimator_weights(
    spark: SparkSession, data_dir: str, penalty: str
) -> DataFrame:
    estimator = LogisticRegression(
        numFeatures=DENSE_SPACE.size,
        fitIntercept=True,
        idCol="row_id",
        handleInvalid="skip",
    )
    estimator.setPenalty(penalty).setRegParam(0.05).setNumIterations(10)
    return estimator.fit(
        read_table(spark, data_dir, "dense_points")
    ).fitted.weight_table()
