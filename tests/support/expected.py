"""Expected output of each training job, computed from a data directory by the brute-force reference implementation."""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise, product

import numpy as np

from shardfit.plans import (
    classification,
    gradients,
    libsvm,
    lifecycle,
    regression,
    sparse,
    supplied,
    tuning,
)
from tests.support import stored
from tests.support.brute_force import (
    MODEL_KINDS,
    ReferenceDataset,
    ReferenceGradientDescent,
    sigmoid,
)

OPTIMIZERS = ("minibatch", "local_sgd", "tiny_batch")
L2_SETTINGS = {"rule": "l2", "reg_param": 0.01, "local_steps": 3}
REGRESSION_TERMS = (
    "intercept",
    "temp_c",
    "pressure_kpa",
    "speed_rpm",
    "age_hours",
    "load_pct",
)


def class_weights(folder, **settings):
    return ReferenceGradientDescent(stored.points(folder), **settings).weight_rows()


def response_weights(folder, **settings):
    return ReferenceGradientDescent(
        stored.points(folder, "response"), **settings
    ).weight_rows()


def sparse_weights(folder, **settings):
    return ReferenceGradientDescent(
        stored.sparse_points(folder), **settings
    ).weight_rows()


def line_weights(folder, kind, optimizer):
    step_size, reg_param = {"logistic": (1, 0), "svm": (4, 0.01), "lasso": (1, 0.05)}[
        kind
    ]
    iterations = 20 if optimizer == "minibatch" else 10
    settings = {
        "optimizer": optimizer,
        "step_size": step_size,
        "reg_param": reg_param,
        "iterations": iterations,
    }
    return ReferenceGradientDescent(
        stored.lines(folder, binary=kind != "lasso"), **MODEL_KINDS[kind], **settings
    ).weight_rows()


def joint_class_weights(folder):
    rows = [
        row
        for row in stored.table(folder, "embeddings")
        if stored.is_valid_vector(row["embedding"], 64)
    ]
    rows = [
        (row["vec_id"], row["label"], row["embedding"])
        for row in rows
        if row["label"] is not None
    ]
    classes = sorted({label for _, label, _ in rows})
    data = ReferenceDataset(
        [
            (vec_id, vec_id % 8, classes.index(label), stored.add_intercept(x))
            for vec_id, label, x in rows
        ]
    )
    settings = {
        "step_size": 10,
        "reg_param": 0.001,
        "local_steps": 3,
        "start": np.zeros(65 * len(classes)),
    }
    fits = {
        name: ReferenceGradientDescent(data, "softmax", "l2", name, **settings)
        for name in OPTIMIZERS
    }
    return [
        (name, classes[k // 65], k % 65, float(w))
        for name, fit in fits.items()
        for k, w in enumerate(fit.w)
    ]


def bounded_weights(folder):
    data = stored.lines(folder, binary=True)
    settings = {"step_size": 4, "local_steps": 2}
    fits = {
        name: ReferenceGradientDescent(data, "hinge", "norm_ball", name, **settings)
        for name in OPTIMIZERS
    }
    return [row for name, fit in fits.items() for row in fit.weight_rows(name)]


def vector_scores(folder):
    w = ReferenceGradientDescent(
        stored.points(folder), optimizer="tiny_batch", iterations=50, local_steps=2
    ).w

    def score_vector(vector):
        if vector is None or not stored.is_valid_vector(vector, len(vector)):
            return None, "no_vector", None, None
        if len(vector) != 16:
            return len(vector), "wrong_length", None, None
        return 16, "scored", float(w @ [1, *vector]), float(w @ [1, *vector] > 0)

    return [
        (row["row_id"], *score_vector(row["features"]))
        for row in stored.table(folder, "holdout_points")
    ]


def sparse_selection(folder):
    rows = sparse_weights(
        folder, rule="l1", step_size=50, iterations=20, reg_param=0.0001
    )
    return [row for row in rows if abs(row[1]) > 1e-12]


def sparse_warm_start(folder):
    rows = stored.table(folder, "sparse_weights")
    saved_weights = {
        row["feature_index"]: row["weight"]
        for row in rows
        if stored.finite(row["weight"])
    }
    points = stored.sparse_points(folder)
    data = ReferenceDataset(
        points.examples,
        np.union1d(
            points.features, [index for index in saved_weights if 0 <= index < 2**20]
        ),
    )
    initial_weights = [
        saved_weights.get(feature, 0.0) for feature in data.features.tolist()
    ]
    settings = {"step_size": 20, "iterations": 5, "reg_param": 0.001, "local_steps": 2}
    return ReferenceGradientDescent(
        data, "logistic", "l2", "local_sgd", start=initial_weights, **settings
    ).weight_rows()


def by_each_optimizer(folder, **settings):
    data = stored.points(folder, "response")
    fits = [
        ReferenceGradientDescent(
            data, "squared", optimizer=name, step_size=0.5, local_steps=2, **settings
        )
        for name in OPTIMIZERS
    ]
    return [row for fit in fits for row in fit.weight_rows(fit.optimizer)]


def ridge_history(folder, optimizer):
    settings = {
        "step_size": 0.5,
        "reg_param": 0.1,
        "local_steps": 2,
        "start": [0.5] * 17,
    }
    history = ReferenceGradientDescent(
        stored.points(folder, "response"), "squared", "l2", optimizer, **settings
    ).history
    return [entry[:2] for entry in history] if optimizer == "minibatch" else history


def convergence(folder):
    fit = ReferenceGradientDescent(
        stored.points(folder),
        optimizer="tiny_batch",
        iterations=50,
        local_steps=2,
        start=[1] + [-1] * 16,
    )
    losses = [loss for iteration, loss, _ in fit.history if iteration >= 11]
    num_decreases = sum(b < a for a, b in pairwise(losses))
    return [
        (
            losses[0],
            losses[-1],
            num_decreases,
            losses[-1] < losses[0] and num_decreases >= 32,
        )
    ]


def until_converged(folder):
    fit = ReferenceGradientDescent(
        stored.points(folder, "response"),
        "squared",
        "l2",
        iterations=100,
        reg_param=0.1,
        tolerance=0.001,
    )
    return [(*row, len(fit.history), fit.converged) for row in fit.weight_rows()]


def standardized(folder):
    readings = np.array(stored.load_complete_readings(folder))
    x, y = readings[:, :5], readings[:, 5]
    stddevs = np.where(np.ptp(x, axis=0) > 0, x.std(axis=0), np.inf)
    x_scaled = (x - x.mean(axis=0)) / stddevs
    data = ReferenceDataset(
        [(k, 0, y[k], stored.add_intercept(row)) for k, row in enumerate(x_scaled)]
    )
    w = ReferenceGradientDescent(data, "squared", iterations=20).w
    slopes = w[1:] / stddevs
    return list(
        zip(REGRESSION_TERMS, w, [w[0] - slopes @ x.mean(axis=0), *slopes], strict=True)
    )


def per_class(folder):
    embeddings = stored.table(folder, "embeddings")
    rows = [
        row
        for row in embeddings
        if row["label"] is not None and stored.is_valid_vector(row["embedding"], 64)
    ]
    result = []
    for label in {row["label"] for row in rows}:
        data = ReferenceDataset(
            [
                (
                    r["vec_id"],
                    0,
                    r["label"] == label,
                    stored.add_intercept(r["embedding"]),
                )
                for r in rows
            ]
        )
        result += ReferenceGradientDescent(data).weight_rows(label)
    return result


def drift(folder):
    fit = ReferenceGradientDescent(
        stored.points(folder), optimizer="local_sgd", iterations=1, local_steps=5
    )
    rows = []
    for shard, local_weights in zip(fit.shards, fit.local_models, strict=True):
        losses = [
            shard.loss_sum("logistic", weights) / len(shard)
            for weights in (local_weights, fit.w)
        ]
        rows.append(
            (
                shard.examples[0][1],
                len(shard),
                float(np.linalg.norm(local_weights - fit.w)),
                *losses,
            )
        )
    return rows


def fit_reference_model(folder, kind, **settings):
    data = stored.points(
        folder, "label" if kind in ("logistic", "svm") else "response", both=True
    )
    return ReferenceGradientDescent(data, **MODEL_KINDS[kind], **settings)


def methods(folder):
    rows = []
    for kind, optimizer in product(("logistic", "svm", "lasso"), OPTIMIZERS):
        iterations = 12 if optimizer == "minibatch" else 4
        settings = {"optimizer": optimizer, "iterations": iterations, "local_steps": 3}
        fit = fit_reference_model(
            folder, kind, step_size=0.3, reg_param=0.1, **settings
        )
        rows.append((kind, optimizer, iterations, fit.objective()))
    return rows


def compute_request_outcome(folder, request):
    defaults = {
        "step_size": 1,
        "num_iterations": 100,
        "reg_param": 0,
        "local_iterations": 1,
        "tiny_batch_size": 20,
    }
    step_size, iterations, reg_param, local_steps, batch_size = (
        default if request[name] is None else request[name]
        for name, default in defaults.items()
    )
    is_supported = (
        request["model_kind"] in MODEL_KINDS and request["optimizer"] in OPTIMIZERS
    )
    if not (
        is_supported
        and 0 < step_size < math.inf
        and 0 <= reg_param < math.inf
        and all(1 <= count <= 1000 for count in (iterations, local_steps, batch_size))
    ):
        return "rejected", None
    settings = {
        "step_size": step_size,
        "iterations": iterations,
        "reg_param": reg_param,
        "local_steps": local_steps,
        "batch_size": batch_size,
    }
    with np.errstate(all="ignore"):
        objective = fit_reference_model(
            folder, request["model_kind"], optimizer=request["optimizer"], **settings
        ).objective()
    return ("done", objective) if math.isfinite(objective) else ("diverged", None)


def request_outcomes(folder):
    return [
        (request["fit_id"], *compute_request_outcome(folder, request))
        for request in stored.table(folder, "fit_requests")
    ]


def step_sizes(folder):
    holdout = stored.points(folder, name="holdout_points")
    fits = [
        ReferenceGradientDescent(stored.points(folder), step_size=step_size)
        for step_size in (0.1, 0.3, 1.0, 3.0, 10.0)
    ]
    losses = [holdout.loss_sum("logistic", fit.w) / len(holdout) for fit in fits]
    best_index = losses.index(min(losses))
    return [
        (k + 1, fit.step_size, fit.mean_loss(), losses[k], k == best_index)
        for k, fit in enumerate(fits)
    ]


def local_step_counts(folder):
    data = stored.points(folder)
    fits = [
        ReferenceGradientDescent(
            data, optimizer="local_sgd", iterations=12 // k, local_steps=k
        )
        for k in (1, 2, 4, 12)
    ]
    return [(fit.local_steps, fit.iterations, fit.objective()) for fit in fits]


def shard_counts(folder):
    rows = []
    for num_shards in (2, 16, 1024):
        data = ReferenceDataset(
            [
                (row_id, row_id % num_shards, y, x)
                for row_id, _, y, x in stored.points(folder).examples
            ]
        )
        fit = ReferenceGradientDescent(
            data, optimizer="local_sgd", iterations=5, local_steps=3
        )
        rows.append((num_shards, len(fit.shards), fit.objective()))
    return rows


def batch_sizes(folder):
    settings = {"step_size": 0.5, "iterations": 5, "reg_param": 0.5, "local_steps": 2}
    data = stored.points(folder, "response")
    fits = [
        ReferenceGradientDescent(
            data, "squared", "l1", "tiny_batch", batch_size=size, **settings
        )
        for size in (5, 20, 100)
    ]
    return [
        (fit.batch_size, float(np.abs(fit.w).sum()), fit.objective()) for fit in fits
    ]


def path(folder):
    rows, w = [], None
    for stage, reg_param in enumerate((3.0, 1.0, 0.3, 0.1, 0.03), 1):
        w = ReferenceGradientDescent(
            stored.points(folder, "response"),
            "squared",
            "l1",
            reg_param=reg_param,
            start=w,
        ).w
        rows += [(stage, k, reg_param, weight) for k, weight in enumerate(w)]
    return rows


def cross_validation(folder):
    data, rows = stored.points(folder, "response"), []
    validation_sets = [
        data.where(lambda row_id, _, fold=fold: row_id % 5 == fold) for fold in range(5)
    ]
    train_sets = [
        data.where(lambda row_id, _, fold=fold: row_id % 5 != fold) for fold in range(5)
    ]
    folds = [fold for fold in range(5) if validation_sets[fold] and train_sets[fold]]
    for candidate, reg_param in enumerate((0.001, 0.01, 0.1, 1.0), 1):
        mse_by_fold = {}
        for fold in folds:
            w = ReferenceGradientDescent(
                train_sets[fold], "squared", "l2", step_size=0.5, reg_param=reg_param
            ).w
            mse_by_fold[fold] = float(
                np.mean(
                    (validation_sets[fold].margins(w) - validation_sets[fold].y) ** 2
                )
            )
        mean_mse = float(np.mean(list(mse_by_fold.values())))
        rows += [
            (
                candidate,
                fold,
                reg_param,
                len(validation_sets[fold]),
                mse_by_fold[fold],
                mean_mse,
            )
            for fold in folds
        ]
    return rows


def holdout_scores(folder):
    w = ReferenceGradientDescent(
        stored.points(folder), optimizer="local_sgd", **L2_SETTINGS
    ).w
    rows = []
    for row in stored.table(folder, "holdout_points"):
        p = (
            float(sigmoid(w @ [1, *row["features"]]))
            if stored.is_valid_vector(row["features"], 16)
            else None
        )
        rows.append((row["row_id"], p, None if p is None else float(p > 0.5)))
    return rows


def every_iteration(folder):
    fit = ReferenceGradientDescent(
        stored.points(folder), optimizer="local_sgd", iterations=12, **L2_SETTINGS
    )
    return [
        (i, k, weight) for i, w in enumerate(fit.path, 1) for k, weight in enumerate(w)
    ]


def warm_starts(folder):
    rows = []
    for model in stored.models(folder, "svm"):
        fit = ReferenceGradientDescent(
            stored.points(folder),
            "hinge",
            "l2",
            iterations=5,
            reg_param=0.01,
            start=model["weights"],
        )
        rows += fit.weight_rows(model["model_id"])
    return rows


def served_weights(folder):
    rows = []
    ridge_settings = {"step_size": 0.5, "iterations": 5, "reg_param": 0.1}
    for model in stored.table(folder, "stored_models"):
        w, revision = (
            model["weights"] if stored.is_valid_vector(model["weights"], 17) else None
        ), model["revision"]
        if model["model_kind"] == "ridge":
            w, revision = (
                ReferenceGradientDescent(
                    stored.points(folder, "response"),
                    "squared",
                    "l2",
                    start=w,
                    **ridge_settings,
                ).w,
                revision + 1,
            )
        if w is not None:
            rows += [
                (model["model_id"], k, weight, revision) for k, weight in enumerate(w)
            ]
    return rows


def days(folder):
    points = stored.table(folder, "dense_points")
    date_by_row_id = {
        row["row_id"]: row["observed_at"].date() for row in points if row["observed_at"]
    }
    rows, w = [], None
    for date in sorted(set(date_by_row_id.values())):
        if daily_data := stored.points(folder).where(
            lambda row_id, _, date=date: date_by_row_id.get(row_id) == date
        ):
            fit = ReferenceGradientDescent(daily_data, iterations=3, start=w)
            rows.append(
                (
                    date,
                    len(daily_data),
                    daily_data.loss_sum("logistic", fit.start) / len(daily_data),
                    fit.mean_loss(),
                )
            )
            w = fit.w
    return rows


EXPECTED = {
    classification.minibatch_fit: partial(class_weights, **L2_SETTINGS),
    classification.local_sgd_fit: partial(
        class_weights, optimizer="local_sgd", **L2_SETTINGS
    ),
    classification.tiny_batch_fit: partial(
        class_weights, optimizer="tiny_batch", **L2_SETTINGS
    ),
    classification.minibatch_sampled_fit: partial(
        class_weights, fraction=0.2, **L2_SETTINGS
    ),
    classification.local_sgd_sampled_fit: partial(
        class_weights, optimizer="local_sgd", fraction=0.5, **L2_SETTINGS
    ),
    classification.tiny_batch_sampled_fit: partial(
        class_weights, optimizer="tiny_batch", fraction=0.5, **L2_SETTINGS
    ),
    classification.local_sgd_decay_fit: partial(
        class_weights,
        optimizer="local_sgd",
        step_size=0.5,
        local_steps=3,
        schedule="inverse_sqrt",
    ),
    classification.tiny_batch_refreshed_fit: partial(
        class_weights, optimizer="tiny_batch", local_steps=3, refresh_gradient=True
    ),
    classification.convergence_check: convergence,
    classification.one_vs_rest_fit: per_class,
    classification.vector_column_classifier: vector_scores,
    supplied.softmax_fit: joint_class_weights,
    supplied.norm_bounded_fit: bounded_weights,
    classification.unpenalized_fit: class_weights,
    classification.l2_fit: partial(class_weights, rule="l2", reg_param=0.05),
    classification.l1_fit: partial(class_weights, rule="l1", reg_param=0.05),
    regression.lasso_minibatch: partial(
        response_weights, **MODEL_KINDS["lasso"], iterations=100, reg_param=1
    ),
    regression.linear_regression: by_each_optimizer,
    regression.ridge_regression: partial(by_each_optimizer, rule="l2", reg_param=0.1),
    regression.minibatch_loss_history: partial(ridge_history, optimizer="minibatch"),
    regression.local_sgd_loss_history: partial(ridge_history, optimizer="local_sgd"),
    regression.tiny_batch_loss_history: partial(ridge_history, optimizer="tiny_batch"),
    regression.custom_loss_fit: partial(
        response_weights, loss="huber", optimizer="local_sgd", local_steps=3
    ),
    regression.custom_update_fit: partial(
        response_weights,
        loss="squared",
        rule="elastic_net",
        optimizer="tiny_batch",
        step_size=0.5,
        reg_param=0.1,
        local_steps=2,
    ),
    regression.fit_until_converged: until_converged,
    regression.standardized_regression: standardized,
    libsvm.logistic_full_batch: partial(
        line_weights, kind="logistic", optimizer="minibatch"
    ),
    libsvm.logistic_local_sgd: partial(
        line_weights, kind="logistic", optimizer="local_sgd"
    ),
    libsvm.logistic_tiny_batch: partial(
        line_weights, kind="logistic", optimizer="tiny_batch"
    ),
    libsvm.svm_full_batch: partial(line_weights, kind="svm", optimizer="minibatch"),
    libsvm.svm_local_sgd: partial(line_weights, kind="svm", optimizer="local_sgd"),
    libsvm.svm_tiny_batch: partial(line_weights, kind="svm", optimizer="tiny_batch"),
    libsvm.lasso_full_batch: partial(line_weights, kind="lasso", optimizer="minibatch"),
    libsvm.lasso_local_sgd: partial(line_weights, kind="lasso", optimizer="local_sgd"),
    libsvm.lasso_tiny_batch: partial(
        line_weights, kind="lasso", optimizer="tiny_batch"
    ),
    sparse.sparse_minibatch_fit: sparse_selection,
    sparse.sparse_local_sgd_fit: partial(
        sparse_weights,
        **MODEL_KINDS["svm"],
        optimizer="local_sgd",
        step_size=20,
        iterations=5,
        reg_param=1e-3,
        local_steps=3,
    ),
    sparse.sparse_tiny_batch_fit: partial(
        sparse_weights,
        rule="l2",
        optimizer="tiny_batch",
        step_size=50,
        iterations=5,
        reg_param=1e-3,
        local_steps=2,
    ),
    sparse.sparse_warm_start_fit: sparse_warm_start,
    gradients.local_model_drift: drift,
    tuning.method_comparison: methods,
    tuning.step_size_sweep: step_sizes,
    tuning.local_steps_sweep: local_step_counts,
    tuning.shard_count_sweep: shard_counts,
    tuning.tiny_batch_size_sweep: batch_sizes,
    tuning.lasso_path: path,
    tuning.ridge_cross_validation: cross_validation,
    lifecycle.train_and_score: holdout_scores,
    lifecycle.resumable_fit: every_iteration,
    lifecycle.warm_start_fit: warm_starts,
    lifecycle.model_refresh_upsert: served_weights,
    lifecycle.daily_warm_start: days,
    lifecycle.fit_request_run: request_outcomes,
}
