"""Low-overhead transfer of code and blocks to Python workers, which an iterative job repeats hundreds of times."""

from __future__ import annotations

import base64
import os
import pickle
import sys
import tempfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import SparkSession

# Pickle task functions by value, so executors need NumPy and PyArrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules["shardfit"])

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARGUMENTS_KEY = "shardfit.arguments"

# Send about one block per batch so that buffers are reused. With 64 MB batches a sweep takes twice as long.
BLOCK_BATCH_BYTES = 1 << 20

# With this limit Spark skips the per-row batch size check, which halves the cost of converting rows.
UNMEASURED_BATCH_BYTES = 2**31 - 1

# Buffered results spill to disk above this size.
_BUFFER_BYTES = 1 << 22


def arrow_batch_limit(
    spark: SparkSession, max_bytes: int
) -> AbstractContextManager[None]:
    """Set the Arrow batch size for jobs submitted from this thread, unless the session config sets it."""
    return _job_property(spark, _BATCH_BYTES_KEY, str(max_bytes))


def job_arguments(spark: SparkSession, value: Any) -> AbstractContextManager[None]:
    """Pass a small value to the tasks of jobs submitted from this thread; see :func:`task_arguments`.

    The value is not part of the query plan, so the plan can be reused with different values.
    """
    return _job_property(
        spark, _ARGUMENTS_KEY, base64.b64encode(cloudpickle.dumps(value)).decode()
    )


def task_arguments() -> Any:
    return pickle.loads(
        base64.b64decode(TaskContext.get().getLocalProperty(_ARGUMENTS_KEY))
    )


@contextmanager
def _job_property(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    sc = spark.sparkContext
    previous_value = sc.getLocalProperty(key)
    sc.setLocalProperty(key, value)
    try:
        yield
    finally:
        sc.setLocalProperty(key, previous_value)


def buffer_results(
    batches: Iterable[pa.RecordBatch], burst_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Buffer a task's results until its input is exhausted or the buffer reaches ``burst_bytes``.

    A worker does not read while it writes. If it returns megabytes per batch, its socket's send and receive buffers
    are both full most of the time, and in that state one dropped packet can stall the connection indefinitely.

    Large buffers spill to an anonymous file in Spark's local directory, so memory does not grow with partition size.
    """
    batches = iter(batches)
    spill_dir = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    for batch in batches:
        with tempfile.SpooledTemporaryFile(
            _BUFFER_BYTES, dir=spill_dir if os.path.isdir(spill_dir) else None
        ) as buffer:
            with pa.ipc.new_stream(buffer, batch.schema) as writer:
                writer.write_batch(batch)
                while (
                    buffer.tell() < burst_bytes
                    and (batch := next(batches, None)) is not None
                ):
                    writer.write_batch(batch)
            buffer.seek(0)
            yield from pa.ipc.open_stream(buffer)


class PrepickledFunction:
    """A wrapper that pickles a function once for reuse across jobs. Tasks unpickle it as the unwrapped function."""

    def __init__(self, function: Callable):
        self.function = function
        self.pickled = cloudpickle.dumps(function)

    def __call__(self, *args: Any, **kwargs: Any) -> Any:
        return self.function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)
