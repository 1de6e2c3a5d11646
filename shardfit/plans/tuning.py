"""Optimizer comparison and hyperparameter tuning jobs. Fits within a job share their data scans."""

from __future__ import annotations

import math
from dataclasses import replace
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shardfit.model import combine_weight_tables
from shardfit.operators.evaluation import classification_report
from shardfit.operators.lookups import small_table
from shardfit.plans.inputs import (
    DENSE_SPACE,
    load_classification_examples,
    load_regression_examples,
)
from shardfit.sources.tables import read_table
from shardfit.storage import new_checkpoint_path
from shardfit.training.fitting import Fit
from shardfit.training.objectives import L2, LOGISTIC
from shardfit.training.settings import (
    LOCAL_SGD,
    MINIBATCH,
    OPTIMIZERS,
    TINY_BATCH,
    Settings,
)
from shardfit.workflows.comparison import final_objectives, benchmark_time_to_target
from shardfit.workflows.selection import (
    cross_validate,
    regularization_path,
    solve_with_best_penalty,
)


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three model kinds with all three optimizers, twelve steps each, and compare their objectives."""
    fits = []
    for kind, optimizer in product(("logistic", "svm", "lasso"), OPTIMIZERS):
        step_params = (
            {"iterations": 12}
            if optimizer == MINIBATCH
            else {"iterations": 4, "local_steps": 3}
        )
        settings = Settings.of(
            kind, optimizer=optimizer, step_size=0.3, reg_param=0.1, **step_params
        )
        fits.append(
            Fit(settings, label="label" if settings.loss.binary else "response")
        )
    results = final_objectives(
        load_classification_examples(spark, data_dir).with_target("response"), fits
    )
    rows = [
        (m.kind, m.settings["optimizer"], m.settings["iterations"], objective)
        for m, objective in results
    ]
    return small_table(
        spark, rows, "model_kind string, optimizer string, rounds int, objective double"
    )


def step_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one logistic model per step size and flag the one with the lowest holdout loss."""
    fits = [
        Fit(Settings(step_size=step_size, iterations=10))
        for step_size in (0.1, 0.3, 1.0, 3.0, 10.0)
    ]
    results = dict(
        enumerate(
            final_objectives(load_classification_examples(spark, data_dir), fits), 1
        )
    )
    models = small_table(
        spark,
        [
            (candidate_id, model.kind, model.coefficients())
            for candidate_id, (model, _) in results.items()
        ],
        "model_id long, model_kind string, weights array<double>",
    )
    report = classification_report(
        load_classification_examples(spark, data_dir, "holdout_points"), models
    )
    holdout_losses = dict(report.select("model_id", "mean_loss").collect())
    best_id = min(
        results, key=lambda candidate_id: holdout_losses.get(candidate_id, math.inf)
    )
    rows = [
        (
            candidate_id,
            model.settings["step_size"],
            loss,
            holdout_losses.get(candidate_id),
            candidate_id == best_id,
        )
        for candidate_id, (model, loss) in results.items()
    ]
    schema = "candidate int, step_size double, train_loss double, holdout_loss double, is_best boolean"
    return small_table(spark, rows, schema)


def local_steps_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare combinations of iterations and local steps under a fixed budget of twelve passes over the data."""
    fits = [
        Fit(Settings(optimizer=LOCAL_SGD, iterations=12 // steps, local_steps=steps))
        for steps in (1, 2, 4, 12)
    ]
    results = final_objectives(load_classification_examples(spark, data_dir), fits)
    rows = [
        (model.settings["local_steps"], model.settings["iterations"], objective)
        for model, objective in results
    ]
    return small_table(spark, rows, "local_steps int, rounds int, objective double")


def shard_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshard the rows evenly at several shard counts and compare the resulting local SGD objectives."""
    examples = load_classification_examples(spark, data_dir)
    rows = []
    fit = Fit(Settings(optimizer=LOCAL_SGD, iterations=5, local_steps=3))
    for num_shards in (2, 16, 1024):
        ((model, objective),) = final_objectives(examples.dealt_into(num_shards), [fit])
        rows.append((num_shards, model.summary.shards, objective))
    return small_table(spark, rows, "splits int, shard_count int, objective double")


def tiny_batch_size_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the L1 norm and objective of a tiny-batch lasso model across batch sizes."""
    lasso = Settings.of(
        "lasso",
        optimizer=TINY_BATCH,
        step_size=0.5,
        iterations=5,
        reg_param=0.5,
        local_steps=2,
    )
    fits = [Fit(replace(lasso, batch_size=size)) for size in (5, 20, 100)]
    results = final_objectives(load_regression_examples(spark, data_dir), fits)
    rows = [
        (model.settings["batch_size"], model.weights.total(np.abs), objective)
        for model, objective in results
    ]
    return small_table(spark, rows, "batch_size int, l1_norm double, objective double")


def lasso_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lasso regularization path, showing which features become active as ``reg_param`` decreases."""
    reg_params = (3.0, 1.0, 0.3, 0.1, 0.03)
    models = regularization_path(
        load_regression_examples(spark, data_dir),
        Settings.of("lasso", iterations=10),
        reg_params,
    )
    stages = combine_weight_tables(
        spark, list(enumerate(reg_params, 1)), models, "stage int, reg_param double"
    )
    return stages.select("stage", "feature_index", "reg_param", "weight")


def ridge_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare four ridge regularization strengths by mean squared error using five-fold cross-validation."""
    ridge = Settings.of("ridge", step_size=0.5, iterations=10)
    candidates = [
        replace(ridge, reg_param=reg_param) for reg_param in (0.001, 0.01, 0.1, 1.0)
    ]
    report = cross_validate(
        load_regression_examples(spark, data_dir), candidates, folds=5
    )
    mse_columns = {"test_mse": 2.0 * col("test_loss"), "cv_mse": 2.0 * col("cv_loss")}
    return report.withColumns(mse_columns).drop("test_loss", "cv_loss")


def tuned_logistic_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tune and fit a logistic model on the training set only, save it, and score the valid holdout rows."""
    settings = Settings(LOGISTIC, L2, step_size=4.0, iterations=200, tolerance=0.002)
    model = solve_with_best_penalty(
        load_classification_examples(spark, data_dir),
        settings,
        reg_params=(0.001, 0.0001, 0.003),
    ).model
    model.save(output or new_checkpoint_path(spark, "tuned-model"))
    holdout = read_table(spark, data_dir, "holdout_points").where(
        DENSE_SPACE.holds(col("features"))
    )
    return model.score(holdout).select("row_id", "probability", "prediction")


def time_to_target_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark how long each optimizer, at its best settings, takes to get within 2% of the logistic optimum."""
    base = Settings(LOGISTIC, L2, iterations=15, reg_param=0.01)
    variants = [
        base,
        *(
            replace(base, optimizer=o, local_steps=k)
            for o, k in product((LOCAL_SGD, TINY_BATCH), (2, 8))
        ),
    ]
    candidates = [
        replace(variant, step_size=size)
        for variant, size in product(variants, (1.0, 3.0, 9.0))
    ]
    return benchmark_time_to_target(
        load_classification_examples(spark, data_dir), candidates, slack=0.02
    )
