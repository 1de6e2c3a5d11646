"""Tests for decision thresholds, checked against a brute-force threshold sweep."""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pytest

from shardfit import FeatureSpace, labeled
from shardfit.operators.lookups import small_table
from shardfit.operators.scoring import score_requests
from shardfit.operators.thresholds import (
    apply_thresholds,
    best_thresholds,
    operating_points,
    evaluate_thresholds,
)
from shardfit.plans.scoring import decision_threshold_tuning
from shardfit.storage import VersionedTable
from tests.support.compare import assert_same_rows
from tests.support.frames import NO_BROADCAST


def create_examples(spark, pairs):
    df = small_table(
        spark,
        [(float(y), [float(x)]) for y, x in pairs],
        "label double, features array<double>",
    )
    return labeled(df, FeatureSpace(1, intercept=True), binary=True)


def create_models_df(spark, *slopes):
    rows = [(slope, "svm", [0.0, float(slope)]) for slope in slopes]
    return small_table(
        spark, rows, "model_id long, model_kind string, weights array<double>"
    )


def sweep_thresholds(pairs, slope):
    margins = sorted({slope * x for _, x in pairs})
    for threshold in (
        margins[0] - 1,
        *((low + high) / 2 for low, high in pairwise(margins)),
    ):
        outcomes = [(slope * x > threshold, y) for y, x in pairs]
        yield threshold, *(
            outcomes.count(outcome) for outcome in ((1, 1), (1, 0), (0, 0), (0, 1))
        )


@pytest.mark.parametrize(
    ("settings", "beta"), [({}, 1), (NO_BROADCAST, 2)], ids=["broadcast", "joined"]
)
def test_threshold_sweep_matches_brute_force_across_range_partitions(
    spark, configure, settings, beta
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False, **settings})
    rng = np.random.default_rng(3)
    pairs = [
        (int(x + rng.normal() > 0), x)
        for x in (rng.normal(size=300).round(1) * (rng.random(300) < 0.7)).tolist()
    ]
    examples = create_examples(spark, pairs)
    models_df = create_models_df(spark, -1, 0, 1)
    expected_points = {
        slope: list(sweep_thresholds(pairs, slope)) for slope in (-1, 0, 1)
    }
    assert_same_rows(
        operating_points(examples, models_df),
        [
            (slope, *point)
            for slope in expected_points
            for point in expected_points[slope]
        ],
    )

    def score_threshold(threshold, true_pos, false_pos, true_neg, false_neg):
        return (1 + beta**2) * true_pos / (
            (1 + beta**2) * true_pos + false_pos + beta**2 * false_neg
        ), threshold

    expected_best = [
        (
            slope,
            *reversed(max(score_threshold(*point) for point in expected_points[slope])),
        )
        for slope in expected_points
    ]
    assert_same_rows(best_thresholds(examples, models_df, beta), expected_best)


@pytest.mark.parametrize(
    ("pairs", "threshold", "score"),
    [
        ([(1, 1), (0, 2), (0, 3), (1, 4)], 3.5, 2 / 3),
        ([(0, 1), (0, 2), (0, 5)], 3.5, 0.0),
        ([(1, 7), (1, 7)], 6.0, 1.0),
        ([(0, math.nextafter(1, 0)), (1, 1)], math.nextafter(1, 0), 1.0),
    ],
    ids=["tie", "no positives", "one margin", "adjacent doubles"],
)
def test_best_threshold_reproduces_reported_f_score(spark, pairs, threshold, score):
    examples = create_examples(spark, pairs)
    models_df = create_models_df(spark, 1)
    thresholds_df = best_thresholds(examples, models_df)
    assert thresholds_df.collect() == [(1, threshold, score)]
    assert (
        evaluate_thresholds(examples, models_df, thresholds_df).first().f_score == score
    )


def test_predictions_use_per_model_thresholds(spark):
    rows = [(0, 1, [2.0]), (1, 1, [2.5]), (2, 2, [0.5]), (3, 1, None)]
    requests_df = small_table(
        spark, rows, "request_id long, model_id long, features array<double>"
    )
    scored_df = score_requests(
        requests_df, create_models_df(spark, 1, 2), FeatureSpace(1, intercept=True)
    )
    predictions_df = apply_thresholds(
        scored_df, small_table(spark, [(1, 2.0)], "model_id long, threshold double")
    )
    assert_same_rows(
        predictions_df.select("request_id", "prediction"),
        [(0, 0.0), (1, 1.0), (2, 1.0), (3, None)],
    )


def test_empty_input_returns_no_thresholds(spark):
    assert best_thresholds(
        create_examples(spark, []), create_models_df(spark, 1)
    ).isEmpty()


def test_job_saves_reported_thresholds(spark, odd_dir, tmp_path):
    report = decision_threshold_tuning(spark, odd_dir, str(tmp_path)).collect()
    assert_same_rows(
        VersionedTable(spark, str(tmp_path)).read(), [row[:3] for row in report]
    )
