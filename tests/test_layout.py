"""Tests for the cached block layout: row counts, shuffles and skew handling."""

from __future__ import annotations

import re
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from shardfit import (
    L1,
    L2,
    FeatureSpace,
    Fit,
    Settings,
    fit_many,
    labeled,
    training_set,
)
from shardfit.limits import BLOCK_VALUES, BROADCAST_VALUES, SHARD_VALUES
from shardfit.plans.inputs import load_classification_examples
from shardfit.sources.examples import NoExamplesError
from shardfit.training.layout import build_training_set_by_part
from shardfit.training.settings import OPTIMIZERS
from tests.support import stored
from tests.support.brute_force import ReferenceDataset
from tests.support.frames import (
    assert_matches_reference_fit,
    get_cached_rdds,
    get_physical_plan,
    generate_random_data,
    to_examples,
)

NUM_ROWS = 12_000
SMALL_BLOCKS = {BLOCK_VALUES.key: 600, SHARD_VALUES.key: 1500}


def generate_labeled_data(spark, shard="0", row_id="id", partitions=12):
    columns = [
        f"bigint({row_id}) AS row_id",
        f"bigint({shard}) AS shard_id",
        "1.0 AS label",
        "array(1.0D) AS features",
    ]
    return labeled(
        spark.range(0, NUM_ROWS, 1, partitions).selectExpr(*columns),
        FeatureSpace(1),
        binary=True,
    )


def count_rows_per_partition(train_set):
    return [
        row[1]
        for row in train_set.blocks.groupBy(spark_partition_id()).sum("rows").collect()
    ]


@pytest.mark.parametrize("optimizer", OPTIMIZERS)
def test_skipped_rows_are_counted_and_logged(spark, odd_dir, caplog, optimizer):
    num_valid = len(stored.points(odd_dir))
    with training_set(
        load_classification_examples(spark, odd_dir), [optimizer]
    ) as train_set:
        assert (train_set.scope.examples, train_set.left_out) == (
            num_valid,
            len(stored.table(odd_dir, "dense_points")) - num_valid,
        )
    assert f"{train_set.left_out} left out" in caplog.text
    assert not get_cached_rdds(spark)


@pytest.mark.parametrize("optimizer", ["minibatch", "tiny_batch"])
@pytest.mark.parametrize("condition", ["false", "label = 2"])
def test_empty_training_set_raises(spark, odd_dir, optimizer, condition):
    df = spark.read.parquet(f"{odd_dir}/dense_points.parquet").where(condition)
    with pytest.raises(NoExamplesError):
        training_set(labeled(df, FeatureSpace(16), binary=True), [optimizer])
    assert not get_cached_rdds(spark)


def test_rows_with_null_shard_or_row_id_are_skipped(spark):
    with training_set(
        generate_labeled_data(spark, shard="nullif(id % 4, 0)", row_id="nullif(id, 1)")
    ) as train_set:
        assert (train_set.scope.shards, train_set.left_out) == (3, NUM_ROWS // 4 + 1)


@pytest.mark.parametrize("optimizer", ["local_sgd", "tiny_batch"])
@pytest.mark.parametrize(
    "row_id", ["id", "if(id % 3 = 0, 0, id)"], ids=["hot shard", "hot row"]
)
def test_skewed_key_is_spread_across_partitions(spark, configure, optimizer, row_id):
    configure(SMALL_BLOCKS)
    with training_set(
        generate_labeled_data(spark, "if(id % 3 = 0, 0, 1 + id % 200)", row_id),
        [optimizer],
    ) as train_set:
        assert (train_set.scope.shards, train_set.split_shards) == (201, 1)
        assert sum(count_rows_per_partition(train_set)) == NUM_ROWS
        assert max(count_rows_per_partition(train_set)) < NUM_ROWS / 5
        assert train_set.blocks.agg(F.max("rows")).first()[0] <= 250


@pytest.mark.parametrize("optimizer", ["minibatch", "local_sgd"])
def test_large_shards_need_no_shuffle(spark, configure, optimizer):
    configure(SMALL_BLOCKS)
    with training_set(generate_labeled_data(spark, "id % 4"), [optimizer]) as train_set:
        assert "Exchange" not in get_physical_plan(train_set.blocks.select("rows"))


def test_many_large_shards_are_not_fragmented_into_small_blocks(spark, configure):
    configure({SHARD_VALUES.key: 10})
    with training_set(
        generate_labeled_data(spark, "id % 300"), ["local_sgd"]
    ) as train_set:
        assert train_set.split_shards == 300
        assert train_set.blocks.count() < 320


def test_single_partition_input_is_repartitioned(spark, configure):
    configure(SMALL_BLOCKS)
    with training_set(
        generate_labeled_data(spark, partitions=1), ["minibatch"]
    ) as train_set:
        assert len(count_rows_per_partition(train_set)) >= min(
            3, spark.sparkContext.defaultParallelism - 1
        )
    assert not get_cached_rdds(spark)


@pytest.mark.parametrize("optimizer", ["local_sgd", "tiny_batch"])
def test_shards_default_to_input_partitions(spark, optimizer):
    df = spark.range(0, 90, 1, 3).selectExpr(
        "id % 2 AS label", "array(sin(id), cos(id)) AS features"
    )
    reference_data = ReferenceDataset(
        [(k, k // 30, k % 2, {0: np.sin(k), 1: np.cos(k)}) for k in range(90)]
    )
    settings = Settings(optimizer=optimizer, iterations=2, local_steps=2)
    with training_set(
        labeled(df, FeatureSpace(2), binary=True), [optimizer]
    ) as train_set:
        assert "Exchange" not in get_physical_plan(train_set.blocks.select("rows"))
        assert_matches_reference_fit(
            fit_many(train_set, [Fit(settings)])[0], reference_data, settings
        )


@pytest.mark.parametrize(("shard_values", "split"), [(1, 3), (200, 2), (10**9, 0)])
def test_partition_maps_to_one_shard_regardless_of_size(
    spark, configure, shard_values, split
):
    configure(
        {
            SHARD_VALUES.key: shard_values,
            BLOCK_VALUES.key: 60,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
    skewed_df = spark.range(0, 800, 1, 4).where(
        "id % 200 < array(170, 0, 9, 61)[int(id DIV 200)]"
    )
    df = skewed_df.selectExpr("id % 2 AS label", "array(sin(id), cos(id)) AS features")
    reference_data = ReferenceDataset(
        [
            (k, k // 200, k % 2, {0: np.sin(k), 1: np.cos(k)})
            for (k,) in skewed_df.collect()
        ]
    )
    fits = [
        Fit(Settings(optimizer=name, iterations=2, local_steps=2))
        for name in ("local_sgd", "tiny_batch")
    ]
    with training_set(labeled(df, FeatureSpace(2), binary=True)) as train_set:
        assert (train_set.scope.shards, train_set.split_shards) == (3, split)
        assert train_set.blocks.where("is_split AND numbers > 64").isEmpty()
        for fit, model in zip(fits, fit_many(train_set, fits), strict=True):
            assert_matches_reference_fit(model, reference_data, fit.settings)


@pytest.mark.parametrize(
    ("shard", "split", "sweeps"),
    [("id % 100", 0, 2), ("if(id % 3 = 0, -1, id % 100)", 1, 6)],
)
def test_shards_above_size_limit_are_split_only_when_skewed(
    spark, configure, shard, split, sweeps
):
    configure({BLOCK_VALUES.key: 600, SHARD_VALUES.key: 100})
    with training_set(generate_labeled_data(spark, shard), ["local_sgd"]) as train_set:
        fit_many(
            train_set,
            [Fit(Settings(optimizer="local_sgd", iterations=2, local_steps=3))],
        )
        assert (train_set.split_shards, train_set.work["sweeps"]) == (split, sweeps)


def test_uniform_shards_far_above_block_size_are_split(spark, configure):
    configure({BLOCK_VALUES.key: 30, SHARD_VALUES.key: 100})
    with training_set(
        generate_labeled_data(spark).dealt_into(50), ["local_sgd"]
    ) as train_set:
        assert (train_set.scope.examples, train_set.scope.shards) == (NUM_ROWS, 50)
        assert train_set.blocks.agg(F.max("numbers")).first()[0] <= 100


def test_tiny_batch_splits_all_shards_above_size_limit(spark, configure):
    configure({BLOCK_VALUES.key: 90, SHARD_VALUES.key: 200})
    with training_set(
        generate_labeled_data(spark, "id % 100"), ["tiny_batch"]
    ) as train_set:
        fit_many(
            train_set,
            [Fit(Settings(optimizer="tiny_batch", iterations=2, local_steps=3))],
        )
        assert (
            train_set.blocks.agg(F.max("numbers")).first()[0] <= 200
            and train_set.work["sweeps"] == 2
        )


@pytest.mark.parametrize("fraction", [1.0, 0.6])
def test_tiny_batch_with_many_blocks_shuffles_and_caches_once(
    spark, configure, fraction
):
    configure({BLOCK_VALUES.key: 12, SHARD_VALUES.key: 24})
    reference_data = generate_random_data(
        sparse=False, shard_sizes={0: 200, 1: 3, 2: 120}
    )
    cached_rdd_counts = []
    fit = Fit(
        Settings(optimizer="tiny_batch", iterations=2, batch_size=5, fraction=fraction),
        after_iteration=lambda model: cached_rdd_counts.append(
            len(get_cached_rdds(spark))
        ),
    )
    examples = to_examples(spark, reference_data, sparse=False)
    with training_set(examples, ["tiny_batch"]) as train_set:
        broadcast_limit = 5 * (train_set.partitions + train_set.split_shards)
        configure({BROADCAST_VALUES.key: broadcast_limit})
        assert 3 * train_set.split_blocks > broadcast_limit and not train_set.keyed
        plans = get_physical_plan(train_set.blocks.select("rows")), get_physical_plan(
            examples.rows
        )
        block_shuffles, input_shuffles = (
            set(re.findall(r"Exchange (\w+partitioning)", plan)) for plan in plans
        )
        assert block_shuffles - input_shuffles == {"rangepartitioning"}
        assert_matches_reference_fit(
            fit_many(train_set, [fit])[0], reference_data, fit.settings
        )
    assert cached_rdd_counts == [1, 1]


@pytest.mark.parametrize("sparse", [False, True], ids=["dense", "sparse"])
def test_single_linear_local_step_does_not_shuffle_by_shard(spark, configure, sparse):
    configure({BLOCK_VALUES.key: 90})
    reference_data = generate_random_data(
        sparse=sparse, shard_sizes={-3: 9, 0: 1, 4: 130, 5: 14}
    )
    settings = Settings(
        rule=L2, optimizer="local_sgd", iterations=2, reg_param=0.1, fraction=0.8
    )
    with training_set(
        to_examples(spark, reference_data, sparse=sparse), [settings.layout]
    ) as train_set:
        assert "partitioning(shard_id" not in get_physical_plan(
            train_set.blocks.select("rows")
        )
        assert_matches_reference_fit(
            fit_many(train_set, [Fit(settings)])[0], reference_data, settings
        )
        for incompatible_settings in (
            replace(settings, rule=L1),
            replace(settings, local_steps=2),
        ):
            with pytest.raises(ValueError, match="not laid out"):
                fit_many(train_set, [Fit(incompatible_settings)])


def test_block_ids_are_stable_when_recomputed_in_union(spark):
    df = spark.range(0, 30, 1, 3).selectExpr("1.0 AS label", "array(1.0D) AS features")
    with training_set(labeled(df, FeatureSpace(1), binary=True)) as train_set:
        ids_df = train_set.blocks.select("block_id", "shard_id")
        original_ids = ids_df.collect()
        for rdd in get_cached_rdds(spark):
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd.id(), True
            )
        assert (
            spark.range(0, 2, 1, 2).select("id", "id").union(ids_df).collect()[2:]
            == original_ids
        )


def test_rows_are_counted_per_part(spark):
    train_set, part_sizes = build_training_set_by_part(
        generate_labeled_data(spark), expr("nullif(row_id % 3, 2) - 1")
    )
    with train_set:
        assert part_sizes == {-1: NUM_ROWS // 3, 0: NUM_ROWS // 3}
        assert train_set.left_out == NUM_ROWS // 3


def test_fit_rejects_incompatible_layout_or_missing_label(spark):
    with training_set(generate_labeled_data(spark), ["minibatch"]) as train_set:
        with pytest.raises(ValueError, match="not laid out for tiny_batch"):
            fit_many(train_set, [Fit(Settings(optimizer="tiny_batch"))])
        with pytest.raises(ValueError, match="no label 'response'"):
            fit_many(train_set, [Fit(Settings(), label="response")])
