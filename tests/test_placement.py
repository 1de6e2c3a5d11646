"""Tests that local SGD balances rows across tasks regardless of shard IDs and sizes."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from shardfit.limits import PARTITION_VALUES, SHARD_VALUES
from shardfit.plans import classification, lifecycle, regression, tuning
from shardfit.plans.inputs import DENSE_SPACE, load_classification_examples
from shardfit.training import layout
from shardfit.training.blocks import ROW_OVERHEAD

NUM_TASKS = 4
SHARD_SIZES = [90, 50, 50, 40, 40, 30, 30, 20, 20, 10, 10, 10]
ROWS_PER_TASK = sum(SHARD_SIZES) // NUM_TASKS

JOBS = [
    regression.custom_loss_fit,
    regression.local_sgd_loss_history,
    classification.local_sgd_decay_fit,
    classification.local_sgd_fit,
    classification.local_sgd_sampled_fit,
    tuning.local_steps_sweep,
    lifecycle.resumable_fit,
    lifecycle.train_and_score,
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write points in skewed shards whose IDs all hash to one partition and return the directory."""
    colliding_ids = spark.range(200).where(f"pmod(hash(id), {NUM_TASKS}) = 0").collect()
    shard_ids = lit(
        [row.id for row, size in zip(colliding_ids, SHARD_SIZES) for _ in range(size)]
    )
    df = spark.range(0, sum(SHARD_SIZES), 1, 2).withColumn(
        "shard_id", shard_ids[col("id").cast("int")].cast("long")
    )
    features_expr = (
        f"transform(sequence(1, {DENSE_SPACE.size}), k -> sin(k * id) / 4) AS features"
    )
    df = df.selectExpr(
        "id AS row_id",
        "shard_id",
        "double(id % 2) AS label",
        "cos(id) AS response",
        features_expr,
    )
    path = str(tmp_path_factory.mktemp("points"))
    for name in ("dense_points", "holdout_points"):
        df.write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def one_file(spark, folder, tmp_path_factory):
    """Rewrite each table in ``folder`` as a single file so that one task reads it."""
    path = str(tmp_path_factory.mktemp("one-file"))
    for name in ("dense_points", "holdout_points"):
        spark.read.parquet(f"{folder}/{name}.parquet").coalesce(1).write.parquet(
            f"{path}/{name}.parquet"
        )
    return path


@pytest.fixture
def task_rows(configure, monkeypatch):
    """Record the number of rows each task packs into blocks."""
    configure(
        {PARTITION_VALUES.key: ROWS_PER_TASK * (DENSE_SPACE.dimension + ROW_OVERHEAD)}
    )
    row_counts, original_pack = [], layout._packed

    def count_and_pack(df):
        row_counts.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return original_pack(df)

    monkeypatch.setattr(layout, "_packed", count_and_pack)
    return row_counts


@pytest.mark.parametrize("job", JOBS)
def test_rows_are_balanced_across_tasks(spark, folder, task_rows, job):
    assert job(spark, folder).collect()
    assert set(task_rows) == {ROWS_PER_TASK}


def test_tasks_stay_balanced_when_one_shard_is_split(
    spark, configure, folder, task_rows
):
    configure({SHARD_VALUES.key: 150})
    with layout.training_set(
        load_classification_examples(spark, folder), ["local_sgd"]
    ) as train_set:
        assert (train_set.scope.shards, train_set.split_shards) == (len(SHARD_SIZES), 1)
    assert sum(task_rows) == sum(SHARD_SIZES) and max(task_rows) < 1.25 * ROWS_PER_TASK


@pytest.mark.parametrize(
    "job",
    [
        regression.local_sgd_loss_history,
        classification.local_sgd_decay_fit,
        classification.local_sgd_fit,
        classification.local_sgd_sampled_fit,
        tuning.local_steps_sweep,
        lifecycle.resumable_fit,
        lifecycle.train_and_score,
    ],
)
def test_large_shards_in_oversized_partition_are_repartitioned(
    spark, configure, one_file, task_rows, job
):
    configure({SHARD_VALUES.key: 20})
    assert job(spark, one_file).collect()
    assert (
        sum(task_rows[:NUM_TASKS]) == sum(SHARD_SIZES)
        and max(task_rows) < 1.25 * ROWS_PER_TASK
    )
