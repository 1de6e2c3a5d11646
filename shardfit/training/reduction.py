"""Sum one large vector per task without collecting every task's vector to the driver.

Each vector is serialized as slices, one row per slice holding its packed nonzero entries. Partitioning by slice
distributes the work for any number of tasks, and Spark shuffles thousands of rows instead of millions of entries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from shardfit.limits import BROADCAST_VALUES

SLICE_SCHEMA = "slice long, cells binary"

_SLICE_LENGTH = 1024
_CELL_DTYPE = np.dtype([("at", np.int32), ("value", np.float64)])

# Cap on collected partial sums, as a fraction of the broadcast limit. One full vector is always allowed.
_MAX_COLLECT_FRACTION = 1 / 8


def to_slices(vector: np.ndarray) -> pa.RecordBatch:
    nonzero_indices = np.flatnonzero(vector)
    cells = np.empty(len(nonzero_indices), _CELL_DTYPE)
    cells["at"], cells["value"] = nonzero_indices, vector[nonzero_indices]
    slice_ids = nonzero_indices // _SLICE_LENGTH
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
    packed = [chunk.tobytes() for chunk in np.split(cells, starts)[1:]]
    return pa.record_batch(
        {"slice": slice_ids[starts], "cells": pa.array(packed, pa.binary())}
    )


def sum_slices(slices_df: DataFrame, length: int, num_tasks: int) -> np.ndarray:
    """Sum the vectors of ``num_tasks`` tasks, pre-aggregating with a shuffle unless they are known to be small."""
    max_vectors = max(
        1,
        int(
            _MAX_COLLECT_FRACTION
            * BROADCAST_VALUES.of(slices_df.sparkSession)
            / max(length, _SLICE_LENGTH)
        ),
    )
    if num_tasks > max_vectors:
        # A short vector has few slices, so salt the key to spread each over several reducers, as in tree aggregation.
        salt = spark_partition_id() % min(max_vectors, math.isqrt(num_tasks))
        salted_df = slices_df.withColumn("branch", salt).repartition("slice", "branch")
        slices_df = salted_df.mapInArrow(
            lambda batches: iter([to_slices(_sum_batches(batches, length))]),
            SLICE_SCHEMA,
        )
    return _sum_batches(slices_df.toArrow().to_batches(), length)


def _sum_batches(batches: Iterable[pa.RecordBatch], length: int) -> np.ndarray:
    total = np.zeros(length)
    with np.errstate(all="ignore"):
        for batch in batches:
            cells = np.frombuffer(b"".join(batch["cells"].to_pylist()), _CELL_DTYPE)
            np.add.at(total, cells["at"], cells["value"].copy())
    return total
