"""Jobs that save, resume, refresh and serve models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardfit.model import LinearModel
from shardfit.plans.classification import LOCAL_SGD_SETTINGS
from shardfit.plans.inputs import load_classification_examples, load_regression_examples
from shardfit.sources.tables import read_table
from shardfit.storage import VersionedTable, new_checkpoint_path
from shardfit.training.fitting import train
from shardfit.training.resumable import load_saved_iterations, train_resumably
from shardfit.training.settings import Settings
from shardfit.workflows.refresh import (
    continue_training,
    train_by_day,
    refresh_served_models,
)
from shardfit.workflows.requests import run_requests


def train_and_score(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with local SGD, save and reload the model, and publish its scores for all holdout rows."""
    output = output or new_checkpoint_path(spark, "train-and-score")
    train(load_classification_examples(spark, data_dir), LOCAL_SGD_SETTINGS).save(
        f"{output}/model"
    )
    scored = LinearModel.load(spark, f"{output}/model").score(
        read_table(spark, data_dir, "holdout_points")
    )
    return VersionedTable(spark, f"{output}/scores").publish(
        scored.select("row_id", "probability", "prediction")
    )


def resumable_fit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run twelve local SGD iterations, stopping and resuming after the fifth, and return the weights per iteration."""
    output = output or new_checkpoint_path(spark, "resumable-fit")
    settings = replace(LOCAL_SGD_SETTINGS, iterations=12)
    train_resumably(
        load_classification_examples(spark, data_dir), settings, output, stop_after=5
    )
    train_resumably(load_classification_examples(spark, data_dir), settings, output)
    return load_saved_iterations(spark, output)


def warm_start_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continue training each stored SVM, warm-starting from its saved weights."""
    settings = Settings.of("svm", iterations=5, reg_param=0.01)
    return continue_training(
        load_classification_examples(spark, data_dir),
        read_table(spark, data_dir, "stored_models"),
        settings,
    )


def model_refresh_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain the stored ridge models and upsert their weights into the serving table."""
    settings = Settings.of("ridge", step_size=0.5, iterations=5, reg_param=0.1)
    models = read_table(spark, data_dir, "stored_models")
    return refresh_served_models(
        load_regression_examples(spark, data_dir),
        models,
        settings,
        output or new_checkpoint_path(spark, "served"),
    )


def daily_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a logistic model incrementally by day, evaluating it on each day's data before and after the update."""
    output = output or new_checkpoint_path(spark, "daily-models")
    return train_by_day(
        load_classification_examples(spark, data_dir),
        col("observed_at"),
        Settings(iterations=3),
        output,
    )


def fit_request_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the fit requests table: apply defaults, reject invalid requests, run the rest and flag divergence."""
    examples = load_classification_examples(spark, data_dir).with_target("response")
    requests = read_table(spark, data_dir, "fit_requests")
    return run_requests(
        examples,
        requests,
        output or new_checkpoint_path(spark, "fit-requests"),
        "response",
    ).drop("reason")
