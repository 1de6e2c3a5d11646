"""Quality checks for jobs with no exact expected output. Each takes the job's output rows and its data directory."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np

from shardfit.plans import (
    gradients,
    libsvm,
    preparation,
    regression,
    scoring,
    sparse,
    streams,
    tuning,
)
from tests.support import stored
from tests.support.brute_force import (
    solve_lasso,
    solve_logistic_regression,
    svm_lower_bound,
    uniform,
)


def _to_weight_vector(rows, data):
    weights = {row[0]: row[1] for row in rows}
    assert len(weights) == len(rows) and set(weights) <= set(data.features.tolist())
    return np.array([weights.get(feature, 0.0) for feature in data.features.tolist()])


def _check_samples(rows, folder, draws):
    key_counts = Counter(
        (row["row_id"], row["shard_id"]) for row in stored.table(folder, "dense_points")
    )
    samples = {
        draw: {key for key in key_counts if uniform(42, *draw, *key) < 0.1}
        for draw in draws
    }
    assert sorted(rows) == sorted(
        (*draw, *key, key_counts[key]) for draw in draws for key in samples[draw]
    )
    n = len(key_counts)
    for keys in samples.values():
        assert abs(len(keys) - 0.1 * n) <= 2 * math.sqrt(n)
        sampled_counts = Counter(shard_id for _, shard_id in keys)
        for shard_id, size in Counter(shard_id for _, shard_id in key_counts).items():
            assert abs(sampled_counts[shard_id] - 0.1 * size) <= 2 * math.sqrt(size) + 2
    for sample_a, sample_b in combinations(samples.values(), 2):
        assert abs(len(sample_a & sample_b) - 0.01 * n) <= 0.6 * math.sqrt(n) + 3


def check_iteration_draws(rows, folder):
    _check_samples(
        [(row[0], 0, *row[1:]) for row in rows], folder, [(1, 0), (2, 0), (3, 0)]
    )


def check_local_step_draws(rows, folder):
    _check_samples(rows, folder, [(1, 1), (1, 2), (2, 1), (2, 2)])


def check_gradient_estimate(rows, folder):
    data = stored.points(folder)
    models = stored.models(folder, "logistic")
    sample = data.where(
        lambda row_id, shard_id: uniform(42, 1, 0, row_id, shard_id) < 0.1
    )
    assert len(rows) == 17 * len(models)
    assert {row[3:] for row in rows} == {(len(sample), len(data))}
    for model in models:
        estimate = _to_weight_vector(
            [row[1:] for row in rows if row[0] == model["model_id"]], data
        )
        expected = sample.gradient_sum("logistic", np.array(model["weights"])) / (
            0.1 * len(data)
        )
        np.testing.assert_allclose(estimate, expected, atol=1e-12)


def check_percentiles(rows, folder):
    x = np.array(
        [
            [1, *row["features"]]
            for row in stored.read_valid_rows(folder, "dense_points")
        ]
    )
    scores = {
        model["model_id"]: x @ model["weights"]
        for model in stored.models(folder, "logistic", "svm")
    }
    assert sorted(row[:2] for row in rows) == [
        (k, pct) for k in sorted(scores) for pct in (1, 5, 25, 50, 75, 95, 99)
    ]
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[2], row[1]))
    for model_id, pct, margin, num_examples in rows:
        assert num_examples == len(x)
        assert (
            np.sum(scores[model_id] < margin - 1e-9) <= (pct / 100 + 0.002) * len(x) + 1
        )
        assert (
            np.sum(scores[model_id] <= margin + 1e-9)
            >= (pct / 100 - 0.002) * len(x) - 1
        )


def check_selected_features(rows, folder):
    data = stored.lines(folder, binary=False)
    weights = _to_weight_vector(rows, data)
    optimal_weights = solve_lasso(data, 0.05)
    objective, min_objective = (
        data.loss_sum("squared", w) / len(data) + 0.05 * np.abs(w).sum()
        for w in (weights, optimal_weights)
    )
    assert objective <= 1.001 * min_objective
    assert (
        np.count_nonzero(weights)
        == len(rows)
        <= 2 * np.count_nonzero(optimal_weights) + 5
    )
    assert [
        row[2] for row in sorted(rows, key=lambda row: (-abs(row[1]), row[0]))
    ] == list(range(1, len(rows) + 1))


def check_svm_optimum(rows, folder):
    data = stored.sparse_points(folder)
    w = _to_weight_vector(rows, data)
    assert (
        data.loss_sum("hinge", w) / len(data) + 0.001 * (w @ w) / 2
        <= svm_lower_bound(data, 0.001) + 0.02
    )
    assert np.count_nonzero(w) == len(rows)
    assert {row[2] for row in rows} == {len(data)}


def check_tuned_scores(rows, folder):
    holdout = {
        row["row_id"]: row for row in stored.read_valid_rows(folder, "holdout_points")
    }
    assert sorted(row[0] for row in rows) == sorted(holdout)
    assert all(prediction == (probability > 0.5) for _, probability, prediction in rows)
    labeled_scores = [
        (holdout[row_id]["label"], p)
        for row_id, p, _ in rows
        if holdout[row_id]["label"] in (0, 1)
    ]
    log_loss = np.mean(
        [-math.log(p if label else 1 - p) for label, p in labeled_scores]
    )
    test_data = stored.points(folder, name="holdout_points")
    assert (
        log_loss
        <= test_data.loss_sum(
            "logistic", solve_logistic_regression(stored.points(folder))
        )
        / len(test_data)
        + 0.02
    )


def check_online_weights(rows, folder):
    data = stored.points(folder)
    excess_loss = data.loss_sum(
        "logistic", _to_weight_vector(rows, data)
    ) - data.loss_sum("logistic", solve_logistic_regression(data))
    assert excess_loss / len(data) <= 0.05
    assert [row[2] for row in rows] == [len(data)] * 17


def check_native_fit(rows, folder):
    readings = np.array(stored.load_complete_readings(folder))
    x = np.column_stack([np.ones(len(readings)), readings[:, :5]])
    y = readings[:, 5]
    rmse, min_rmse = (
        np.sqrt(np.mean((x @ w - y) ** 2))
        for w in ([row[2] for row in rows], np.linalg.lstsq(x, y)[0])
    )
    assert rmse <= 1.02 * min_rmse
    assert all(
        row[3:5] == (1, len(y)) and math.isclose(row[5], rmse, rel_tol=1e-6)
        for row in rows
    )


def check_race(rows, folder):
    data = stored.points(folder)
    optimal_weights = solve_logistic_regression(data, 0.01)
    min_objective = (
        data.loss_sum("logistic", optimal_weights) / len(data)
        + 0.01 * (optimal_weights @ optimal_weights) / 2
    )
    assert sorted(row[0] for row in rows) == ["local_sgd", "minibatch", "tiny_batch"]
    for (
        *_,
        iterations,
        data_passes,
        sweeps,
        seconds,
        objective,
        target,
        reached_target,
    ) in rows:
        assert 1 <= iterations == sweeps <= data_passes and seconds > 0
        assert min_objective <= objective and math.isclose(
            target, 1.02 * min_objective, rel_tol=0.002
        )
        assert reached_target == (objective <= target)
    assert any(row[-1] for row in rows)


QUALITY_CHECKS = {
    preparation.round_sample: check_iteration_draws,
    preparation.local_step_sample: check_local_step_draws,
    gradients.sampled_gradient_estimate: check_gradient_estimate,
    scoring.margin_quantiles: check_percentiles,
    libsvm.lasso_feature_selection: check_selected_features,
    sparse.sparse_svm_to_optimum: check_svm_optimum,
    tuning.tuned_logistic_classifier: check_tuned_scores,
    tuning.time_to_target_report: check_race,
    regression.native_layout_fit: check_native_fit,
    streams.stream_online_fit: check_online_weights,
}
