"""Model averaging over DataFrames of local models, and drift metrics for local models before averaging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_repeat,
    avg,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    zip_with,
)

from shardfit.functions.losses import loss_derivative, loss_value
from shardfit.functions.vectors import dot, is_finite, scaled_sum, vector_mean
from shardfit.operators.lookups import broadcast_if_small
from shardfit.sources.examples import Examples
from shardfit.sources.models import has_valid_weights
from shardfit.storage import checkpoint_table, materialize_table


def average_batches(reports_df: DataFrame, dimension: int) -> DataFrame:
    """Average the reported batch models by ``run_id``, ``iteration`` and ``shard_id``.

    Returns the unweighted means of ``weights``, ``loss`` and ``penalty``, and the number of ``batches``. Reports with
    non-finite values are dropped, and retried reports are deduplicated.
    """
    keys = ["run_id", "iteration", "shard_id"]
    is_valid = (
        has_valid_weights(dimension)
        & is_finite(col("loss"))
        & is_finite(col("penalty"))
    )
    # Retries are exact duplicates, so a hash aggregate over all columns removes them, starting on the map side.
    deduplicated_df = (
        reports_df.where(is_valid)
        .select("batch_id", *keys, "weights", "loss", "penalty")
        .distinct()
    )
    return deduplicated_df.groupBy(*keys).agg(
        vector_mean("weights", dimension).alias("weights"),
        avg("loss").alias("loss"),
        avg("penalty").alias("penalty"),
        count("*").alias("batches"),
    )


def average_shards(shard_models_df: DataFrame, dimension: int) -> DataFrame:
    """Average the output of :func:`average_batches` into one model per run and iteration, weighting shards equally."""
    return shard_models_df.groupBy("run_id", "iteration").agg(
        vector_mean("weights", dimension).alias("weights"),
        avg(col("loss") + col("penalty")).alias("objective"),
        count("*").alias("shard_count"),
    )


def explode_weights(models_df: DataFrame) -> DataFrame:
    """Explode the ``weights`` column into ``feature_index`` and ``weight``."""
    exploded = posexplode("weights").alias("feature_index", "weight")
    return models_df.select(
        *(exploded if name == "weights" else name for name in models_df.columns)
    )


def compute_shard_drift(
    examples: Examples, kind: str, step_sizes: Sequence[float]
) -> DataFrame:
    """Train a local model on each shard of dense examples and measure its drift from the averaged model.

    Each model starts from zero weights and takes one unregularized step per entry in ``step_sizes``.

    Returns each shard's ``examples`` count, the Euclidean distance from its model to the averaged model (``drift``),
    and its mean loss under the local model (``local_loss``) and the averaged model (``merged_loss``). The models stay
    in a DataFrame and each step is an aggregation, so there is no limit on the number or size of shards.
    """
    if not step_sizes:
        raise ValueError("at least one local step is needed")
    examples_df = examples.usable().select("shard_id", "label", "features").persist()
    try:
        return materialize_table(
            _compute_drift(examples_df, examples.space.dimension, kind, step_sizes)
        )
    finally:
        examples_df.unpersist()


def _compute_drift(
    examples_df: DataFrame, dimension: int, kind: str, step_sizes: Sequence[float]
) -> DataFrame:
    zeros = array_repeat(lit(0.0), dimension)

    def sum_gradients(df: DataFrame) -> DataFrame:
        derivative = loss_derivative(
            lit(kind), dot("weights", "features", dimension), col("label")
        )
        by_shard = df.withColumn("slope", derivative).groupBy("shard_id")
        return by_shard.agg(
            scaled_sum("slope", "features", dimension).alias("gradient"),
            count("*").alias("examples"),
        )

    def mean_loss(weights_col: str) -> Column:
        return avg(
            loss_value(lit(kind), dot(weights_col, "features", dimension), col("label"))
        )

    initial_df = checkpoint_table(
        sum_gradients(examples_df.withColumn("weights", zeros))
    ).withColumn("weights", zeros)
    num_shards, avg_shard_size = initial_df.agg(count("*"), avg("examples")).first()

    def apply_step(state_df: DataFrame, step_size: float) -> DataFrame:
        weights = zip_with(
            "weights",
            "gradient",
            lambda w, g: w - step_size * (g / lit(avg_shard_size)),
        )
        return state_df.select("shard_id", weights.alias("weights"))

    def join_weights(models_df: DataFrame) -> DataFrame:
        return examples_df.join(
            broadcast_if_small(models_df, dimension + 1, num_shards), "shard_id"
        )

    models_df = apply_step(initial_df, step_sizes[0])
    for step_size in step_sizes[1:]:
        models_df = materialize_table(
            apply_step(
                sum_gradients(join_weights(models_df)).join(models_df, "shard_id"),
                step_size,
            )
        )

    avg_weights = lit(models_df.agg(vector_mean("weights", dimension)).first()[0]).cast(
        "array<double>"
    )
    losses_df = (
        join_weights(models_df)
        .withColumn("merged", avg_weights)
        .groupBy("shard_id")
        .agg(
            count("*").alias("examples"),
            mean_loss("weights").alias("local_loss"),
            mean_loss("merged").alias("merged_loss"),
        )
    )
    deltas_df = models_df.withColumn(
        "gap", zip_with("weights", avg_weights, lambda local, mean: local - mean)
    )
    drift_df = deltas_df.select(
        "shard_id", sqrt(dot("gap", "gap", dimension)).alias("drift")
    )
    return losses_df.join(drift_df, "shard_id").select(
        "shard_id", "examples", "drift", "local_loss", "merged_loss"
    )
