"""Helpers for checkpointing intermediate results and distributing constants in multi-step jobs."""

from __future__ import annotations

import json
import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import Any

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bitwise_not,
    col,
    from_json,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from shardfit.storage import VersionedTable, new_checkpoint_path
from shardfit.training.transport import arrow_batch_limit

# Arrow batch size for a step. With Spark's default, a few batches of long texts can exhaust a worker's memory.
BATCH_BYTES = 4_000_000

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Checkpoint directories written by the currently running @self_cleaning function.
_staged_folders: ContextVar[list[str]] = ContextVar("staged_folders")


def staged(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage and read it back, so that the result survives executor loss."""
    spark = df.sparkSession
    path = new_checkpoint_path(spark, "step")
    with _step_settings(spark):
        df.write.parquet(path)
    _staged_folders.get([]).append(path)
    return spark.read.schema(df.schema).parquet(path)


def load_or_run_stage(
    spark: SparkSession, path: str, step: Callable[[], DataFrame]
) -> DataFrame:
    """Read the step's output from ``path``, running the step first if no complete output exists."""
    table = VersionedTable(spark, path)
    if not table.versions():
        df = step()
        with _step_settings(spark):
            table.publish(df)
    return table.read()


@contextmanager
def _step_settings(spark: SparkSession) -> Iterator[None]:
    """Limit Arrow batch size and delete shuffle files eagerly, so a job only needs disk space for its largest step."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with arrow_batch_limit(spark, BATCH_BYTES):
            yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def self_cleaning[**P](steps: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a function to checkpoint its result and then delete the intermediate checkpoints it created."""

    @wraps(steps)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        staged_paths: list[str] = []
        token = _staged_folders.set(staged_paths)
        try:
            result_df = steps(*args, **kwargs)
        finally:
            _staged_folders.reset(token)
        spark = result_df.sparkSession
        staged_df = staged(result_df)
        for path in map(spark._jvm.org.apache.hadoop.fs.Path, staged_paths):
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        return staged_df

    return wrapper


def skew_join(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to an aggregate on an integer ``key``, allowing skewed keys to be split across tasks.

    Adaptive query execution only splits a skewed key if both sides come directly from a shuffle, but an aggregate is
    already partitioned by its grouping key. Joining on the key's bitwise complement forces the shuffle.
    """
    rekeyed_df = agg_df.withColumn("flipped_key", bitwise_not(key)).drop(key)
    return df.join(rekeyed_df, bitwise_not(key) == col("flipped_key"), how).drop(
        "flipped_key"
    )


def broadcast_object[T](spark: SparkSession, value: T) -> Callable[[], T]:
    """Broadcast an object of bounded size and return a getter for the current Python worker's copy.

    A reused worker keeps its copy, including any cached state. The object's class need not be installed on executors.
    """
    return _BroadcastHandle(
        spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)}),
        {"value": value},
    )


class _BroadcastHandle:
    """Lazy broadcast getter. The driver gets the original, as unpickling there would overwrite its class's methods."""

    def __init__(self, broadcast: Broadcast, original: dict | None = None):
        self.parcel, self.original = broadcast, original

    def __reduce__(self) -> tuple:
        return _BroadcastHandle, (self.parcel,)

    def __call__(self) -> Any:
        state = self.original or self.parcel.value
        if "pickled" in state:
            state["value"] = pickle.loads(state.pop("pickled"))
        return state["value"]


def nested_literal(value: Any, data_type: str) -> Column:
    """Build a nested literal of bounded size. It is sent to the JVM as JSON in a single call and parsed once."""
    return from_json(lit(json.dumps(value)), data_type)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(*columns), 11) / float(1 << 53)


def require_positive(**parameters: float) -> None:
    for name, value in parameters.items():
        if not value > 0:
            raise ValueError(f"{name} must be positive, got {value}")
