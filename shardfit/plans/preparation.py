"""Jobs that validate, transform, profile and sample training data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from shardfit.functions.draws import DEFAULT_SEED
from shardfit.operators.batching import assign_batches, profile_shards
from shardfit.operators.sampling import iteration_samples, local_step_samples
from shardfit.plans.inputs import (
    DENSE_SPACE,
    load_classification_examples,
    load_machine_readings,
)
from shardfit.sources.tables import read_table
from shardfit.storage import new_checkpoint_path
from shardfit.training.settings import DEFAULT_BATCH_SIZE
from shardfit.workflows.ingest import validate_points


def example_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the dense examples into training and quarantine tables, and return the invalid rows with their reasons."""
    points = read_table(spark, data_dir, "dense_points")
    quarantine = validate_points(
        points, DENSE_SPACE.size, output or new_checkpoint_path(spark, "validation")
    )
    return _count_duplicates(quarantine, "row_id", "shard_id", "reason")


def labeled_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the complete machine readings to labelled feature vectors."""
    return (
        load_machine_readings(spark, data_dir)
        .usable()
        .select("reading_id", "label", "features")
    )


def intercept_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepend a constant 1 to each valid dense example's features, so that a model's first weight is its intercept."""
    return (
        load_classification_examples(spark, data_dir)
        .usable()
        .select("row_id", "label", "features")
    )


def shard_profile(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Report each shard's size and skew, and the batch sizes that the optimizers will assume."""
    catalog = read_table(spark, data_dir, "shard_catalog")
    return profile_shards(
        load_classification_examples(spark, data_dir),
        catalog,
        fraction,
        DEFAULT_BATCH_SIZE,
    )


def tiny_batch_assign(
    spark: SparkSession, data_dir: str, batch_size: int = DEFAULT_BATCH_SIZE
) -> DataFrame:
    """Number the valid dense examples within each shard and assign them to tiny batches."""
    row_keys = (
        load_classification_examples(spark, data_dir)
        .usable()
        .select("shard_id", "row_id")
    )
    return assign_batches(row_keys, batch_size).select(
        "shard_id", "place", "row_id", "batch_no", "batch_size"
    )


def round_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """List the dense examples sampled in each of three iterations."""
    sampled = iteration_samples(
        read_table(spark, data_dir, "dense_points"), fraction, iterations=3, seed=seed
    )
    return _count_duplicates(sampled, "iteration", "row_id", "shard_id")


def local_step_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = DEFAULT_SEED
) -> DataFrame:
    """List the dense examples sampled per local step, for two iterations of two local steps each."""
    points = read_table(spark, data_dir, "dense_points")
    sampled = local_step_samples(
        points, fraction, iterations=2, local_steps=2, seed=seed
    )
    return _count_duplicates(sampled, "iteration", "local_step", "row_id", "shard_id")


def _count_duplicates(df: DataFrame, *key_cols: str) -> DataFrame:
    return df.groupBy(*key_cols).agg(count("*").alias("copies"))
