"""Jobs for LIBSVM data. Input lines come from a table by default, or from the text files in ``folder`` if given."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shardfit.operators.numbering import exclusive_running_sum
from shardfit.plans.inputs import (
    SPARSE_SPACE,
    libsvm_lines,
    load_libsvm_examples,
    sparse_features,
)
from shardfit.sources.examples import labeled
from shardfit.sources.libsvm import filter_valid_lines, parse_lines
from shardfit.sources.tables import read_table
from shardfit.storage import new_checkpoint_path
from shardfit.training.fitting import train
from shardfit.training.settings import LOCAL_SGD, TINY_BATCH, Settings
from shardfit.training.solver import solve
from shardfit.workflows.ingest import export_libsvm

_LOGISTIC_SETTINGS = Settings.of("logistic", iterations=20)
_SVM_SETTINGS = Settings.of("svm", iterations=20, step_size=4.0, reg_param=0.01)
_LASSO_SETTINGS = Settings.of("lasso", iterations=20, reg_param=0.05)


def libsvm_scan(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse LIBSVM lines into labelled sparse examples, skipping malformed lines."""
    return filter_valid_lines(
        parse_lines(libsvm_lines(spark, data_dir, folder, binary=True))
    )


def logistic_full_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train logistic regression with full-batch gradient descent."""
    return _train_weights(spark, data_dir, folder, _LOGISTIC_SETTINGS)


def logistic_tiny_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train logistic regression by averaging models trained on 20-row batches."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_LOGISTIC_SETTINGS, optimizer=TINY_BATCH, iterations=10),
    )


def logistic_local_sgd(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train logistic regression with local SGD, averaging the models after one local step per file."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_LOGISTIC_SETTINGS, optimizer=LOCAL_SGD, iterations=10),
    )


def svm_full_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a linear SVM with full-batch subgradient descent."""
    return _train_weights(spark, data_dir, folder, _SVM_SETTINGS)


def svm_tiny_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a linear SVM by averaging models trained on 20-row batches."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_SVM_SETTINGS, optimizer=TINY_BATCH, iterations=10),
    )


def svm_local_sgd(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a linear SVM with local SGD, averaging the models after one local step per file."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_SVM_SETTINGS, optimizer=LOCAL_SGD, iterations=10),
    )


def lasso_full_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a lasso regression with full-batch gradient descent."""
    return _train_weights(spark, data_dir, folder, _LASSO_SETTINGS)


def lasso_tiny_batch(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a lasso regression by averaging soft-thresholded models trained on 20-row batches."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_LASSO_SETTINGS, optimizer=TINY_BATCH, iterations=10),
    )


def lasso_local_sgd(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a lasso regression with local SGD, averaging the models after one soft-thresholded step per file."""
    return _train_weights(
        spark,
        data_dir,
        folder,
        replace(_LASSO_SETTINGS, optimizer=LOCAL_SGD, iterations=10),
    )


def lasso_feature_selection(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Solve the lasso to within 0.1% of its minimum and rank the features with nonzero weights by absolute weight."""
    examples = load_libsvm_examples(spark, data_dir, folder, binary=False)
    solution = solve(
        examples, replace(_LASSO_SETTINGS, iterations=500, tolerance=0.001)
    )
    selected = solution.reported_weights().withColumn(
        "descending_size", -F.abs("weight")
    )
    ranked = exclusive_running_sum(
        selected, group=[], order=["descending_size", "feature_index"]
    )
    return ranked.select(
        "feature_index",
        "weight",
        (col("place") + 1).cast("int").alias("importance_rank"),
    )


def libsvm_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the valid sparse examples to one LIBSVM file per shard in row order, then read them back."""
    output = output or new_checkpoint_path(spark, "libsvm")
    points = read_table(spark, data_dir, "sparse_points")
    export_libsvm(
        labeled(points, SPARSE_SPACE, binary=False, features=sparse_features()), output
    )
    lines = libsvm_scan(spark, data_dir, output)
    return lines.selectExpr(
        "file_id AS shard_id",
        "line_id AS line_number",
        "raw_label AS label",
        "indices",
        "vals",
    )


def _train_weights(
    spark: SparkSession, data_dir: str, folder: str | None, settings: Settings
) -> DataFrame:
    return train(
        load_libsvm_examples(spark, data_dir, folder, binary=settings.loss.binary),
        settings,
    ).weight_table()
