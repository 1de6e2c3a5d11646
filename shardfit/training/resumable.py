"""Resumable training that checkpoints the model after every iteration to recover from application failures."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from shardfit.model import LinearModel
from shardfit.sources.examples import Examples
from shardfit.storage import VersionedTable
from shardfit.training.fitting import (
    Fit,
    fit_many,
    require_finite,
    validate_initial_weights,
)
from shardfit.training.layout import training_set
from shardfit.training.settings import Settings
from shardfit.training.weights import InitialWeights, Weights

log = logging.getLogger(__name__)


def train_resumably(
    examples: Examples,
    settings: Settings,
    checkpoint_dir: str,
    start: InitialWeights = None,
    stop_after: int | None = None,
) -> LinearModel:
    """Train with a checkpoint per iteration, resuming from the last complete one in ``checkpoint_dir``, if any.

    Iteration numbers, learning rates and sampling resume where they stopped, so the result matches an uninterrupted run.

    :param start: the initial weights. May be omitted when resuming.
    :param stop_after: stop once this iteration is saved.
    :raises ValueError: if the checkpoint has different settings, initial weights or number of examples.
    """
    spark = examples.rows.sparkSession
    checkpoint = (
        LinearModel.load(spark, checkpoint_dir)
        if VersionedTable(spark, checkpoint_dir).versions()
        else None
    )
    weights = validate_initial_weights(start, examples.space, settings)
    digest = (
        _hash_weights(spark, weights)
        if start is not None
        else checkpoint.summary.start_digest if checkpoint else 0
    )
    if checkpoint is not None:
        _validate_resume_settings(
            checkpoint_dir,
            {"start": checkpoint.summary.start_digest},
            {"start": digest},
        )
        _validate_resume_settings(
            checkpoint_dir, checkpoint.settings, settings.describe()
        )
        _validate_resume_settings(
            checkpoint_dir, asdict(checkpoint.space), asdict(examples.space)
        )
        log.info(
            "resuming %s after iteration %d",
            checkpoint_dir,
            checkpoint.summary.iterations,
        )

    def should_stop(model: LinearModel) -> bool:
        return stop_after is not None and model.summary.iterations >= stop_after

    def save_checkpoint(model: LinearModel) -> bool:
        summary = replace(model.summary, start_digest=digest)
        replace(require_finite(model), summary=summary).save(
            checkpoint_dir, summary.iterations
        )
        return should_stop(model)

    if checkpoint is not None and should_stop(checkpoint):
        return checkpoint
    with training_set(examples, [settings.layout]) as data:
        if checkpoint is not None:
            _validate_resume_settings(
                checkpoint_dir,
                {"examples": checkpoint.summary.examples},
                {"examples": data.scope.examples},
            )
        return fit_many(
            data,
            [
                Fit(
                    settings,
                    weights,
                    resume=checkpoint,
                    after_iteration=save_checkpoint,
                )
            ],
        )[0]


def load_saved_iterations(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Return ``(iteration, feature_index, weight)`` rows for every completed iteration in ``checkpoint_dir``."""
    weights_df = (
        VersionedTable(spark, checkpoint_dir)
        .read_all()
        .where("feature_index IS NOT NULL")
    )
    return weights_df.select(
        col("version").cast("int").alias("iteration"), "feature_index", "weight"
    )


def _hash_weights(spark: SparkSession, weights: Weights) -> int:
    """Return a hash of the nonzero weights that is independent of their representation."""
    row_hash = xxhash64(col("feature_index").cast("long"), "weight")
    return (
        weights.to_table(spark).where("weight != 0").agg(bit_xor(row_hash)).first()[0]
        or 0
    )


def _validate_resume_settings(
    checkpoint_dir: str, saved: Mapping, current: Mapping
) -> None:
    mismatches = [
        f"{name} was {saved.get(name)}, is {value}"
        for name, value in current.items()
        if saved.get(name) != value
    ]
    if mismatches:
        raise ValueError(
            f"cannot resume the fit in {checkpoint_dir}: {'; '.join(mismatches)}"
        )
