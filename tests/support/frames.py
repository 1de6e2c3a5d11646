"""DataFrame test helpers, and Spark configs that force the large-data execution plans on small inputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shardfit import Examples, FeatureSpace, LinearModel, Settings, labeled
from shardfit.limits import BLOCK_VALUES, BROADCAST_VALUES, PAGE_ROWS, SHARD_VALUES
from shardfit.operators.lookups import small_table
from tests.support.brute_force import ReferenceDataset, ReferenceGradientDescent
from tests.support.compare import assert_same_rows

SPLIT_SHARDS = {
    BLOCK_VALUES.key: 90,
    SHARD_VALUES.key: 200,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
NO_BROADCAST = {
    BROADCAST_VALUES.key: 2,
    PAGE_ROWS.key: 2,
    "spark.sql.shuffle.partitions": 3,
}


def generate_random_data(
    *, sparse: bool, shard_sizes: dict[int, int], copies: int = 0, seed: int = 1
) -> ReferenceDataset:
    """Generate binary classification examples and append ``copies`` duplicates of one row.

    Each example has 4 dense features, or up to 4 sparse features drawn from 30 widely spaced indices.
    """
    rng = np.random.default_rng(seed)
    shard_ids = rng.permutation(
        np.repeat(list(shard_sizes), list(shard_sizes.values()))
    ).tolist()
    examples = []
    for row_id, shard_id in enumerate(shard_ids, -10):
        indices = (
            np.unique(rng.integers(30, size=rng.integers(5))) * 70_000_000
            if sparse
            else np.arange(4)
        )
        values = rng.normal(size=len(indices))
        label = float(values.sum() + rng.normal() > 0)
        examples.append(
            (
                row_id,
                shard_id,
                label,
                dict(zip(indices.tolist(), values.tolist(), strict=True)),
            )
        )
    return ReferenceDataset(examples + [examples[len(examples) // 2]] * copies)


def to_examples(
    spark: SparkSession, data: ReferenceDataset, *, sparse: bool, partitions: int = 3
) -> Examples:
    vector_type = (
        "struct<indices array<int>, vals array<double>>" if sparse else "array<double>"
    )
    rows = [
        (*fields, (list(x), list(x.values())) if sparse else list(x.values()))
        for *fields, x in data.examples
    ]
    df = small_table(
        spark, rows, f"row_id long, shard_id long, label double, features {vector_type}"
    )
    feature_space = (
        FeatureSpace(2**31 - 1, sparse=True)
        if sparse
        else FeatureSpace(len(data.features))
    )
    return labeled(df.repartition(partitions), feature_space, binary=False)


def assert_matches_reference_fit(
    model: LinearModel,
    data: ReferenceDataset,
    settings: Settings,
    initial_weights: object = None,
) -> None:
    """Assert that a model's weights and loss history match the reference implementation."""
    expected = ReferenceGradientDescent(
        data, **settings.describe(), start=initial_weights
    )
    assert_same_rows(model.weight_table(), expected.weight_rows())
    assert_same_rows(model.history_table(), expected.history)


def weight_rows(
    spark: SparkSession, feature_indices: np.ndarray, weights: np.ndarray
) -> DataFrame:
    return spark.createDataFrame(
        pa.table({"feature_index": feature_indices, "weight": weights})
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_cached_rdds(spark: SparkSession) -> list:
    return list(spark.sparkContext._jsc.getPersistentRDDs().values())


@contextmanager
def counting_jobs(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Yield a function that returns the number of Spark jobs started within the ``with`` block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield lambda: len(sc.statusTracker().getJobIdsForGroup(job_group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
