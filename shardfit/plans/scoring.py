"""Batch scoring and evaluation jobs for stored models."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if

from shardfit.functions.losses import (
    CLASSIFIER_KINDS,
    REGRESSION_KINDS,
    predicted_class,
    sigmoid,
)
from shardfit.operators import evaluation, thresholds
from shardfit.operators.scoring import (
    BAD_FEATURES,
    NO_MODEL,
    OK,
    score_requests,
    with_margin,
)
from shardfit.plans.inputs import (
    DENSE_SPACE,
    SPARSE_SPACE,
    load_classification_examples,
    load_dense_models,
    load_regression_examples,
    sparse_features,
    load_sparse_model,
)
from shardfit.sources.tables import read_table
from shardfit.storage import VersionedTable, new_checkpoint_path
from shardfit.training.weights import ArrayWeights, TableWeights

log = logging.getLogger(__name__)


def logistic_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the probability and predicted class for requests that reference a logistic model."""
    probability = sigmoid(col("margin"))
    columns = [
        probability.alias("probability"),
        predicted_class(probability, 0.5).alias("prediction"),
    ]
    return _score_valid_requests(spark, data_dir, ["logistic"], columns, output)


def svm_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the margin and predicted class for requests that reference an SVM."""
    return _score_valid_requests(
        spark, data_dir, ["svm"], ["margin", "prediction"], output
    )


def regression_predict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return predictions for requests that reference a linear, lasso or ridge model."""
    return _score_valid_requests(
        spark, data_dir, REGRESSION_KINDS, ["prediction"], output
    )


def sparse_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the valid sparse points with the logistic model stored as a weight table."""
    points = read_table(spark, data_dir, "sparse_points").select(
        "row_id", sparse_features().alias("features")
    )
    weights_df = load_sparse_model(spark, data_dir)
    weights = ArrayWeights.collect(weights_df) or TableWeights(weights_df)
    margins = with_margin(
        points.where(SPARSE_SPACE.holds(col("features"))),
        "features",
        SPARSE_SPACE,
        weights,
    ).drop("features")
    margin = col("margin")
    return margins.withColumns(
        {"probability": sigmoid(margin), "prediction": predicted_class(margin)}
    )


def holdout_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy and loss of each stored classifier on the holdout set."""
    holdout = load_classification_examples(spark, data_dir, "holdout_points")
    return evaluation.classification_report(
        holdout, load_dense_models(spark, data_dir, *CLASSIFIER_KINDS)
    )


def holdout_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each stored regression model on the holdout set."""
    holdout = load_regression_examples(spark, data_dir, "holdout_points")
    return evaluation.regression_report(
        holdout, load_dense_models(spark, data_dir, *REGRESSION_KINDS)
    )


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each stored classifier on the holdout set."""
    holdout = load_classification_examples(spark, data_dir, "holdout_points")
    return evaluation.area_under_roc(
        holdout, load_dense_models(spark, data_dir, *CLASSIFIER_KINDS)
    )


def margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate margin percentiles for each stored classifier, to help choose decision thresholds."""
    points = read_table(spark, data_dir, "dense_points")
    models = load_dense_models(spark, data_dir, *CLASSIFIER_KINDS)
    return evaluation.margin_percentiles(
        points, DENSE_SPACE, models, percents=(1, 5, 25, 50, 75, 95, 99)
    )


def decision_threshold_tuning(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save each stored classifier's F1-optimal threshold and compare it with the default of 0 on the holdout set.

    The thresholds are published to ``output`` (a new directory by default) and read back for the comparison.
    """
    models = load_dense_models(spark, data_dir, *CLASSIFIER_KINDS)
    table = VersionedTable(spark, output or new_checkpoint_path(spark, "thresholds"))
    thresholds_df = table.publish(
        thresholds.best_thresholds(
            load_classification_examples(spark, data_dir), models
        )
    )
    metrics = thresholds.evaluate_thresholds(
        load_classification_examples(spark, data_dir, "holdout_points"),
        models,
        thresholds_df,
    )
    holdout_metrics = metrics.toDF("model_id", "holdout_f1", "default_holdout_f1")
    return thresholds_df.withColumnRenamed("f_score", "train_f1").join(
        holdout_metrics, "model_id", "left"
    )


def _score_valid_requests(
    spark: SparkSession,
    data_dir: str,
    kinds: Sequence[str],
    columns: Sequence[Column | str],
    output: str | None,
) -> DataFrame:
    """Return predictions for valid requests, counting the unscored requests in the same scan.

    Without ``output``, the result is lazy and exposes the counts as the observed metrics ``unscored_<kind>_requests``.
    With ``output``, the predictions are published there and the counts are logged.
    """
    requests = read_table(spark, data_dir, "scoring_requests")
    scored_df = score_requests(
        requests, load_dense_models(spark, data_dir, *kinds), DENSE_SPACE
    )
    status = col("status")
    observation = Observation() if output else f"unscored_{kinds[0]}_requests"
    observed_df = scored_df.observe(
        observation,
        *(count_if(status == name).alias(name) for name in (NO_MODEL, BAD_FEATURES)),
    )
    predictions = observed_df.where(status == OK).select(
        "request_id", "model_id", *columns
    )
    if output:
        predictions = VersionedTable(spark, output).publish(predictions)
        log.warning(
            "requests that %s models could not score: %s",
            ", ".join(kinds),
            observation.get,
        )
    return predictions
