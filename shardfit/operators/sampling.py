"""The samples used by the optimizers, exposed as DataFrames for inspection."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, sequence

from shardfit.functions.draws import DEFAULT_SEED, sampling_key, is_sampled


def draw_sample(
    df: DataFrame, fraction: float, seed: int = DEFAULT_SEED, iteration: int = 1
) -> DataFrame:
    """Return the rows sampled by one iteration of ``minibatch`` or ``tiny_batch``."""
    return df.where(is_sampled(sampling_key(df.columns), fraction, seed, iteration))


def iteration_samples(
    df: DataFrame, fraction: float, iterations: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return each row once per ``iteration`` in which it is sampled."""
    exploded_df = _explode_range(
        df.withColumn("_key", sampling_key(df.columns)), "iteration", iterations
    )
    return exploded_df.where(
        is_sampled(col("_key"), fraction, seed, col("iteration"))
    ).drop("_key")


def local_step_samples(
    df: DataFrame,
    fraction: float,
    iterations: int,
    local_steps: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each row once per ``iteration`` and ``local_step`` in which ``local_sgd`` samples it."""
    keyed_df = df.withColumn("_key", sampling_key(df.columns))
    exploded_df = _explode_range(
        _explode_range(keyed_df, "iteration", iterations), "local_step", local_steps
    )
    return exploded_df.where(
        is_sampled(col("_key"), fraction, seed, col("iteration"), col("local_step"))
    ).drop("_key")


def _explode_range(df: DataFrame, col_name: str, count: int) -> DataFrame:
    if count < 1:
        raise ValueError(f"there must be at least one {col_name}, got {count}")
    return df.withColumn(col_name, explode(sequence(lit(1), lit(count))))
