"""Training jobs for sparse data with a million features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from shardfit.plans.inputs import load_sparse_model, sparse_points
from shardfit.training.fitting import train
from shardfit.training.objectives import L1, L2, LOGISTIC
from shardfit.training.settings import LOCAL_SGD, TINY_BATCH, Settings
from shardfit.training.solver import solve

_NEGLIGIBLE_WEIGHT = 1e-12


def sparse_minibatch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L1-regularized logistic model with synchronous mini-batch SGD and return its nonzero weights."""
    settings = Settings(LOGISTIC, L1, step_size=50.0, iterations=20, reg_param=0.0001)
    return (
        train(sparse_points(spark, data_dir), settings)
        .weight_table()
        .where(F.abs("weight") > _NEGLIGIBLE_WEIGHT)
    )


def sparse_local_sgd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM across many shards using local SGD with model averaging."""
    settings = Settings.of(
        "svm",
        optimizer=LOCAL_SGD,
        step_size=20.0,
        iterations=5,
        reg_param=0.001,
        local_steps=3,
    )
    return train(sparse_points(spark, data_dir), settings).weight_table()


def sparse_tiny_batch_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an L2-regularized logistic model by averaging tiny-batch models."""
    settings = Settings(
        LOGISTIC,
        L2,
        TINY_BATCH,
        step_size=50.0,
        iterations=5,
        reg_param=0.001,
        local_steps=2,
    )
    return train(sparse_points(spark, data_dir), settings).weight_table()


def sparse_warm_start_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start local SGD from the stored sparse logistic model. Weights of unused features are retained but decay."""
    settings = Settings(
        LOGISTIC,
        L2,
        LOCAL_SGD,
        step_size=20.0,
        iterations=5,
        reg_param=0.001,
        local_steps=2,
    )
    return train(
        sparse_points(spark, data_dir),
        settings,
        start=load_sparse_model(spark, data_dir),
    ).weight_table()


def sparse_svm_to_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a linear SVM until its objective is provably within 2% of the minimum."""
    settings = Settings.of(
        "svm", step_size=20.0, iterations=500, reg_param=0.001, tolerance=0.02
    )
    solution = solve(sparse_points(spark, data_dir), settings)
    return solution.reported_weights().withColumn(
        "examples", lit(solution.model.summary.examples).cast("long")
    )
