"""Tests for single-pass operators: edge cases and inputs above the broadcast and page size limits."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import desc, lit, sequence, spark_partition_id

from shardfit import FeatureSpace, from_columns, labeled
from shardfit.functions.draws import sampling_key, sample_mask
from shardfit.functions.vectors import dot
from shardfit.limits import PAGE_ROWS
from shardfit.operators import evaluation
from shardfit.operators.batching import assign_batches, profile_shards
from shardfit.operators.gradients import gradient_sums
from shardfit.operators.lookups import small_table
from shardfit.operators.sampling import (
    draw_sample,
    iteration_samples,
    local_step_samples,
)
from shardfit.operators.scoring import score_requests
from shardfit.plans import gradients, lifecycle, scoring
from tests.support.compare import assert_same_rows
from tests.support.expected import EXPECTED
from tests.support.frames import NO_BROADCAST, get_physical_plan

MODELS_SCHEMA = "model_id long, model_kind string, weights array<double>"
LONGS = st.integers(-(2**63), 2**63 - 1)


def create_single_feature_data(spark, label_feature_pairs):
    rows = [(0, label, [x]) for label, x in label_feature_pairs]
    df = small_table(spark, rows, "shard_id long, label double, features array<double>")
    return labeled(df, FeatureSpace(1, intercept=True), binary=False)


def test_gradients_match_known_values_including_hinge_boundary(spark):
    examples = create_single_feature_data(
        spark, [(0, 2), (1, -1), (1, 0.5), (0, 3), (1, -2)]
    )
    models_df = small_table(
        spark,
        [(k, kind, [0.5, -0.5]) for k, kind in enumerate(["logistic", "svm", "ridge"])],
        MODELS_SCHEMA,
    )
    known_values = [
        (1.877953, (-0.242708, 1.976786)),
        (1.25, (0.0, 1.5)),
        (1.03125, (-1.75, -5.375)),
    ]
    expected = [
        (k, index, value, loss, 5)
        for k, (loss, gradient) in enumerate(known_values)
        for index, value in enumerate(gradient)
    ]
    assert_same_rows(gradient_sums(examples, models_df), expected, tolerance=1e-5)


def test_model_retraining_is_paginated(spark, configure, odd_dir, caplog):
    configure({PAGE_ROWS.key: 3})
    assert_same_rows(
        lifecycle.warm_start_fit(spark, odd_dir),
        EXPECTED[lifecycle.warm_start_fit](odd_dir),
    )
    assert "[13] have unsound weights and are skipped" in caplog.text


def test_weights_above_broadcast_limit_use_sort_merge_join(spark, configure, odd_dir):
    assert "Join" not in get_physical_plan(scoring.sparse_predict(spark, odd_dir))
    configure(NO_BROADCAST)
    plan = get_physical_plan(scoring.sparse_predict(spark, odd_dir))
    assert "SortMergeJoin" in plan and "Broadcast" not in plan and "Python" not in plan


@pytest.mark.parametrize(
    "job", [gradients.hinge_gradient, scoring.holdout_classification_report]
)
def test_all_models_share_one_pruned_scan_without_a_join(spark, odd_dir, job):
    plan = get_physical_plan(job(spark, odd_dir))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "ReadSchema: struct<label:double,features:array<double>>" in plan
    assert "Join" not in plan and "Cartesian" not in plan and "Python" not in plan


def test_assign_batches_handles_skewed_shard_and_row_ids(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(0, 3000, 1, 12).selectExpr(
        "if(id % 3 = 0, id % 7, 0) AS shard_id", "id * (id % 2) AS row_id"
    )
    batches_pdf = (
        assign_batches(df, 7).withColumn("task", spark_partition_id()).toPandas()
    )
    for _, shard in batches_pdf.sort_values("place").groupby("shard_id"):
        assert (
            list(shard.place) == list(range(len(shard)))
            and shard.row_id.is_monotonic_increasing
        )
        assert list(shard.batch_size) == list(
            shard.groupby(shard.place // 7).place.transform("size")
        )
    assert batches_pdf.task.value_counts().max() < 3000 / 4


def test_profile_shards_with_no_valid_rows(spark):
    catalog_df = small_table(spark, [(1, "spare")], "shard_id long, shard_name string")
    profile_df = profile_shards(
        create_single_feature_data(spark, [(None, 1.0)]), catalog_df, 0.1, 20
    )
    assert_same_rows(
        profile_df,
        [(0, None, 1, 0, 0, None, 0.0, None), (1, "spare", 0, 0, 0, None, 0.0, None)],
    )


def test_auc_counts_pairs_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rng = np.random.default_rng(3)
    pairs = [
        (float(x + rng.normal() > 0), x)
        for x in rng.normal(size=300).round(1) * (rng.random(300) < 0.7)
    ]
    positives, negatives = (
        [x for label, x in pairs if label == target_label] for target_label in (1, 0)
    )
    auc = np.mean(
        [
            (np.sign(pos_score - neg_score) + 1) / 2
            for pos_score, neg_score in product(positives, negatives)
        ]
    )
    models_df = small_table(
        spark, [(k, "svm", [0.0, float(k)]) for k in (-1, 0, 1)], MODELS_SCHEMA
    )
    expected = [
        (k, len(positives), len(negatives), area)
        for k, area in ((-1, 1 - auc), (0, 0.5), (1, auc))
    ]
    assert_same_rows(
        evaluation.area_under_roc(create_single_feature_data(spark, pairs), models_df),
        expected,
    )


def test_auc_and_r2_are_null_for_constant_label(spark):
    examples = create_single_feature_data(spark, [(1, 0.0), (1, 2.0)])
    models_df = small_table(spark, [(0, "linear", [0, 1])], MODELS_SCHEMA)
    assert_same_rows(evaluation.area_under_roc(examples, models_df), [(0, 2, 0, None)])
    assert_same_rows(
        evaluation.regression_report(examples, models_df),
        [(0, "linear", 2, 1.0, 1.0, None)],
    )


def test_gradient_sums_are_empty_without_rows_or_models(spark):
    assert gradient_sums(
        create_single_feature_data(spark, []),
        small_table(spark, [(0, "svm", [0, 1])], MODELS_SCHEMA),
    ).isEmpty()
    assert gradient_sums(
        create_single_feature_data(spark, [(1, 1.0)]),
        small_table(spark, [], MODELS_SCHEMA),
    ).isEmpty()


def test_sample_matches_training_sample_regardless_of_partitioning(spark):
    df = spark.range(-500, 500).selectExpr("id AS row_id", "id % 3 AS shard_id")
    keys = df.select(sampling_key(df.columns)).toArrow()[0].to_numpy()
    expected = np.arange(-500, 500)[sample_mask(keys, 0.3, seed=9, iteration=2)]
    assert 250 < len(expected) < 350
    for input_df in (df, df.repartition(5).sortWithinPartitions(desc("row_id"))):
        assert sorted(
            row.row_id
            for row in draw_sample(input_df, 0.3, seed=9, iteration=2).collect()
        ) == list(expected)
    assert draw_sample(df, 1.0).count() == 1000


@given(st.lists(LONGS), LONGS, st.floats(0.01, 1), st.floats(0.01, 1))
def test_smaller_fraction_samples_a_subset(keys, seed, fraction_a, fraction_b):
    small_mask, large_mask, full_mask = (
        sample_mask(np.array(keys), f, seed, 1)
        for f in (*sorted([fraction_a, fraction_b]), 1.0)
    )
    assert (small_mask <= large_mask).all() and full_mask.all()


@pytest.mark.parametrize("fraction", [0.0, -0.5, 1.01, math.nan])
def test_sampling_rejects_invalid_fraction(spark, fraction):
    df = spark.range(1).selectExpr("id AS row_id")
    with pytest.raises(ValueError, match="fraction"):
        iteration_samples(df, fraction, 1)
    with pytest.raises(ValueError, match="fraction"):
        local_step_samples(df, fraction, 1, 1)


@pytest.mark.parametrize(
    ("features", "message"),
    [(["nope"], "no column"), (["text"], "not numeric"), ([], "features")],
)
def test_from_columns_rejects_invalid_feature_columns(spark, features, message):
    with pytest.raises(ValueError, match=message):
        from_columns(spark.range(1).withColumn("text", lit("1")), "id", features)


@pytest.mark.parametrize("length", [1, 128, 1000])
def test_dot_product_of_any_length(spark, length):
    df = spark.range(1).select(
        sequence(lit(1), lit(length)).cast("array<double>").alias("x")
    )
    assert df.select(dot("x", "x", length)).first()[0] == sum(
        k * k for k in range(1, length + 1)
    )


def test_score_requests_uses_skew_join_above_broadcast_limit(spark, configure):
    aqe_conf = {
        "skewJoin.skewedPartitionThresholdInBytes": "1k",
        "advisoryPartitionSizeInBytes": "8k",
    }
    configure({f"spark.sql.adaptive.{key}": value for key, value in aqe_conf.items()})
    configure(NO_BROADCAST | {"spark.sql.shuffle.partitions": 40})
    columns = "if(id % 3 = 0, 0, id % 1000) AS model_id", "array(sin(id)) AS features"
    models_df = spark.range(1000).selectExpr(
        "id AS model_id", "'linear' AS model_kind", "array(1.0D) AS weights"
    )
    scored_df = score_requests(
        spark.range(0, 30_000, 1, 4).selectExpr(*columns), models_df, FeatureSpace(1)
    )
    assert len(scored_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(scored_df)
