"""Distributed summation of one fixed-size array per task, so that only the total is collected to the driver."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shardfit.llm.arrays import to_binary_array, release_memory, from_binary_array

_SLICE_VALUES = 1 << 14
_FAN_IN = 256
_SLICES_SCHEMA = "first long, total binary"


def sum_over_tasks(
    table: DataFrame,
    partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple[int, ...],
    tasks: int = 1,
) -> np.ndarray:
    """Sum the arrays that ``partial`` returns for each partition. They are shuffled in slices, skipping all-zero ones.

    :param tasks: the number of partitions, if it may be large. Each slice is then summed by tree aggregation.
    """

    def emit_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = partial(batches).ravel()
        release_memory()
        for offset in range(0, len(values), _SLICE_VALUES):
            if (slice_values := values[offset : offset + _SLICE_VALUES]).any():
                yield _build_slice_batch(offset, slice_values)

    def sum_slices(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        batch_sums = (
            from_binary_array(batch["total"], np.float64)[0]
            .reshape(len(batch), -1)
            .sum(axis=0)
            for batch in batches
        )
        yield _build_slice_batch(key[0].as_py(), sum(batch_sums))

    total = np.zeros(shape)
    slices_df = table.mapInArrow(emit_slices, _SLICES_SCHEMA)
    if tasks > _FAN_IN:
        salted_df = slices_df.withColumn(
            "branch", spark_partition_id() % math.isqrt(tasks)
        )
        slices_df = salted_df.groupBy("first", "branch").applyInArrow(
            sum_slices, _SLICES_SCHEMA
        )
    for offset, data in (
        slices_df.groupBy("first").applyInArrow(sum_slices, _SLICES_SCHEMA).collect()
    ):
        total.ravel()[offset : offset + _SLICE_VALUES] = np.frombuffer(data)
    return total


def _build_slice_batch(offset: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "first": [offset],
            "total": to_binary_array(
                values.astype(np.float64), np.array([0, len(values)])
            ),
        }
    )
