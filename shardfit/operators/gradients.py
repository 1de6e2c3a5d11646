"""Unregularized losses and gradients of saved models over a DataFrame of examples.

The dense operators expect valid models (see :func:`shardfit.sources.models.filter_valid_models`) and process a page of
them in one scan. Sums are aggregated map-side, so a skewed shard shuffles no more data than a small one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    when,
)

from shardfit.functions.draws import DEFAULT_SEED, sampling_key, is_sampled
from shardfit.functions.losses import loss_derivative, loss_value
from shardfit.functions.vectors import FeatureSpace, scaled_sum
from shardfit.operators.batching import assign_batches
from shardfit.operators.scoring import summarize_by_model, with_margin
from shardfit.sources.examples import Examples
from shardfit.storage import checkpoint_table
from shardfit.training.weights import ArrayWeights, TableWeights


def gradient_sums(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Compute ``(model_id, feature_index, gradient_sum, loss_sum, examples)`` over all valid examples."""
    dimension = examples.space.dimension

    def summarize(scored_df: DataFrame) -> DataFrame:
        sums_df = _aggregate_gradients(_with_loss(scored_df), dimension, "model_id")
        return sums_df.select(
            "model_id", "feature_index", "gradient_sum", "loss_sum", "examples"
        )

    return summarize_by_model(examples.usable(), models_df, dimension, summarize)


def shard_gradients(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Compute each shard's ``gradient`` and ``loss``, normalized by the mean shard size ``n/P`` as in a local step."""
    dimension = examples.space.dimension

    def summarize(scored_df: DataFrame) -> DataFrame:
        sums_df = checkpoint_table(
            _aggregate_gradients(
                _with_loss(scored_df), dimension, "model_id", "shard_id"
            )
        )
        # Every shard has the same number of rows in sums_df, so this average equals n/P.
        avg_shard_size = sums_df.agg(avg("examples")).scalar()
        return sums_df.select(
            "model_id",
            "shard_id",
            "feature_index",
            (col("gradient_sum") / avg_shard_size).alias("gradient"),
            (col("loss_sum") / avg_shard_size).alias("loss"),
            "examples",
        )

    return summarize_by_model(examples.usable(), models_df, dimension, summarize)


def batch_gradients(
    examples: Examples, models_df: DataFrame, batch_size: int
) -> DataFrame:
    """Compute the ``gradient`` and ``loss`` of each tiny batch, averaged over its actual ``batch_size``."""
    dimension = examples.space.dimension
    batches_df = assign_batches(
        examples.usable().select("shard_id", "row_id", "label", "features"), batch_size
    )

    def summarize(scored_df: DataFrame) -> DataFrame:
        return _aggregate_gradients(
            _with_loss(scored_df), dimension, "model_id", "shard_id", "batch_no"
        ).select(
            "model_id",
            "shard_id",
            "batch_no",
            "feature_index",
            (col("gradient_sum") / col("examples")).alias("gradient"),
            (col("loss_sum") / col("examples")).alias("loss"),
            col("examples").cast("int").alias("batch_size"),
        )

    return summarize_by_model(batches_df, models_df, dimension, summarize)


def sampled_gradients(
    examples: Examples, models_df: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Estimate each model's mean ``gradient`` as in training: the sum over one sample divided by ``n * fraction``."""
    dimension = examples.space.dimension
    valid_df = examples.usable()
    in_sample = col("is_drawn")

    def summarize(scored_df: DataFrame) -> DataFrame:
        derivatives_df = _with_loss(scored_df).withColumn(
            "slope", when(in_sample, col("slope")).otherwise(0.0)
        )
        sums_df = derivatives_df.groupBy("model_id").agg(
            scaled_sum("slope", "features", dimension).alias("sums"),
            count_if(in_sample).alias("sampled"),
            count("*").alias("examples"),
        )
        return sums_df.select(
            "*", posexplode("sums").alias("feature_index", "sum")
        ).select(
            "model_id",
            "feature_index",
            (col("sum") / (col("examples") * fraction)).alias("gradient"),
            "sampled",
            "examples",
        )

    flagged_df = valid_df.withColumn(
        "is_drawn",
        is_sampled(sampling_key(valid_df.columns), fraction, seed, iteration=1),
    )
    return summarize_by_model(flagged_df, models_df, dimension, summarize)


def sparse_gradient_sums(
    examples: Examples, kind: str, weights_df: DataFrame
) -> DataFrame:
    """Compute ``(feature_index, gradient_sum, examples)`` for each feature in the data, at the given weights."""
    space = FeatureSpace(examples.space.dimension, sparse=True)
    weights = ArrayWeights.collect(weights_df) or TableWeights(weights_df)
    scored_df = with_margin(
        examples.usable().select("label", "features"), "features", space, weights
    )
    derivatives_df = scored_df.select(
        "features.*",
        loss_derivative(lit(kind), col("margin"), col("label")).alias("slope"),
    )
    return (
        derivatives_df.select("slope", inline(arrays_zip("indices", "vals")))
        .groupBy(col("indices").alias("feature_index"))
        .agg(
            F.sum(col("slope") * col("vals")).alias("gradient_sum"),
            count("*").alias("examples"),
        )
    )


def _with_loss(scored_df: DataFrame) -> DataFrame:
    loss_args = col("model_kind"), col("margin"), col("label")
    return scored_df.withColumns(
        {"loss": loss_value(*loss_args), "slope": loss_derivative(*loss_args)}
    )


def _aggregate_gradients(losses_df: DataFrame, dimension: int, *keys: str) -> DataFrame:
    sums_df = losses_df.groupBy(*keys).agg(
        scaled_sum("slope", "features", dimension).alias("sums"),
        F.sum("loss").alias("loss_sum"),
        count("*").alias("examples"),
    )
    return sums_df.select(
        *keys,
        posexplode("sums").alias("feature_index", "gradient_sum"),
        "loss_sum",
        "examples",
    )
