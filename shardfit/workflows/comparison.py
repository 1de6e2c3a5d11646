"""Compare optimizers on the same training set by final objective and training time."""

from __future__ import annotations

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shardfit.model import LinearModel, combine_weight_tables
from shardfit.operators.lookups import small_table
from shardfit.sources.examples import Examples
from shardfit.sources.libsvm import libsvm_examples
from shardfit.sources.text_files import read_lines
from shardfit.training.fitting import Fit, fit_many, measure, require_finite
from shardfit.training.layout import TrainingSet, training_set
from shardfit.training.settings import (
    INVERSE_SQRT,
    LOCAL_SGD,
    MINIBATCH,
    OPTIMIZERS,
    TINY_BATCH,
    Settings,
)
from shardfit.training.solver import solve_many
from shardfit.training.weights import InitialWeights

log = logging.getLogger(__name__)

# In the benchmark, synchronous fits run this many times as many iterations as local fits.
_SYNCHRONOUS_FACTOR = 10


class Benchmark(NamedTuple):
    load_seconds: float
    fits: DataFrame


def final_objectives(
    examples: Examples, fits: Sequence[Fit]
) -> list[tuple[LinearModel, float]]:
    """Run fits with shared sweeps and pair each model with its objective over all examples."""
    with training_set(examples, {fit.settings.optimizer for fit in fits}) as data:
        models = fit_many(data, fits)
        return [
            (model, result.objective)
            for model, result in zip(models, measure(data, fits, models), strict=True)
        ]


def weights_by_optimizer(
    examples: Examples, settings: Settings, initial_weights: InitialWeights = None
) -> DataFrame:
    """Run the same fit with all three optimizers, sharing sweeps, and return ``(optimizer, feature_index, weight)``."""
    fits = [
        Fit(replace(settings, optimizer=name), initial_weights) for name in OPTIMIZERS
    ]
    with training_set(examples) as data:
        models = [require_finite(model) for model in fit_many(data, fits)]
    return combine_weight_tables(
        data.spark, [(name,) for name in OPTIMIZERS], models, "optimizer string"
    )


def run_benchmark(
    spark: SparkSession, input_dir: str, step_size: float, iterations: int
) -> Benchmark:
    """Time ten fits, one at a time, on a directory of LIBSVM files and report their final mean losses.

    Logistic regression, SVM and lasso are each fitted by a full-batch baseline and by both local optimizers; the
    tenth fit is an unpenalized synchronous lasso. Only the SVM and lasso baselines are regularized (``reg_param=1``).
    """
    sync_params = {
        "iterations": _SYNCHRONOUS_FACTOR * iterations,
        "step_size": step_size,
    }
    local_params = {"iterations": iterations, "step_size": step_size, "reg_param": 0.0}
    configs: dict[tuple[str, str], Settings] = {}
    for kind in ("logistic", "svm", "lasso"):
        configs[kind, "full_batch"] = Settings.of(
            kind, reg_param=0.0 if kind == "logistic" else 1.0, **sync_params
        )
        for optimizer in (TINY_BATCH, LOCAL_SGD):
            configs[kind, optimizer] = Settings.of(
                kind, optimizer=optimizer, **local_params
            )
    configs["lasso", MINIBATCH] = Settings.of("lasso", reg_param=0.0, **sync_params)

    start_time = time.perf_counter()
    with training_set(
        libsvm_examples(read_lines(spark, input_dir), binary=True)
    ) as data:
        dimension = data.dimension()
        load_seconds = time.perf_counter() - start_time
        log.info(
            "loaded %d examples of dimension %d in %.2f s",
            data.scope.examples,
            dimension,
            load_seconds,
        )
        fits = [Fit(settings) for settings in configs.values()]
        models, durations = zip(*(_time_fit(data, fit) for fit in fits), strict=True)
        results = measure(data, fits, models)
    rows = [
        (
            *key,
            settings.iterations,
            settings.reg_param,
            data.scope.examples,
            result.mean_loss,
            duration,
        )
        for (key, settings), result, duration in zip(
            configs.items(), results, durations, strict=True
        )
    ]
    schema = (
        "model_kind string, optimizer string, rounds int, reg_param double, examples long, mean_loss double, "
        "seconds double"
    )
    return Benchmark(load_seconds, small_table(spark, rows, schema))


def benchmark_time_to_target(
    examples: Examples, candidates: Sequence[Settings], slack: float
) -> DataFrame:
    """Time each optimizer's best candidate until its objective is within relative tolerance ``slack`` of the minimum.

    The candidates must share a loss and an L1 or L2 penalty, and use all rows. They first run together to select, per
    optimizer, the one that reaches the target in the fewest rounds (ties broken by data passes) or, failing that, comes
    closest within its iterations. Selection is independent of data layout. Each selected candidate is then timed alone.
    ``data_passes`` counts gradients per example; ``sweeps`` counts the timed run's Spark jobs over the examples.
    """
    # With this schedule, a candidate takes the same steps when it is rerun with fewer iterations.
    candidates = [replace(candidate, schedule=INVERSE_SQRT) for candidate in candidates]
    rows = []
    with training_set(
        examples, {candidate.optimizer for candidate in candidates}
    ) as data:
        solver_settings = replace(
            candidates[0], optimizer=MINIBATCH, iterations=200, tolerance=slack / 20
        )
        target = (1.0 + slack) * solve_many(data, [Fit(solver_settings)])[0].objective
        for settings in _select_fastest_candidates(data, candidates, target):
            sweeps_before = data.work["sweeps"]
            model, duration = _time_fit(data, Fit(settings))
            cost_metrics = (
                _count_data_passes(settings, settings.iterations),
                data.work["sweeps"] - sweeps_before,
            )
            objective = measure(data, [Fit(settings)], [model])[0].objective
            local_steps = 1 if settings.optimizer == MINIBATCH else settings.local_steps
            outcome = duration, objective, target, objective <= target
            rows.append(
                (
                    settings.optimizer,
                    settings.step_size,
                    local_steps,
                    settings.iterations,
                    *cost_metrics,
                    *outcome,
                )
            )
    schema = (
        "optimizer string, step_size double, local_steps int, rounds int, data_passes int, sweeps int, "
        "seconds double, objective double, target double, reached boolean"
    )
    return small_table(data.spark, rows, schema)


def _select_fastest_candidates(
    data: TrainingSet, candidates: Sequence[Settings], target: float
) -> list[Settings]:
    """Return each optimizer's best candidate, with ``iterations`` reduced to the number it needs."""
    best_by_optimizer: dict[str, tuple[tuple[float, int, int, float], Settings]] = {}

    def build_fit(candidate: Settings) -> Fit:
        def track_best(model: LinearModel) -> bool:
            # Each iteration's objective is evaluated on the weights from the previous iteration.
            iterations = model.summary.iterations - 1
            objective = model.summary.history[-1].objective
            if iterations and math.isfinite(objective):
                rank_key = (
                    max(objective, target),
                    iterations,
                    _count_data_passes(candidate, iterations),
                    objective,
                )
                best = best_by_optimizer.get(candidate.optimizer)
                if best is None or rank_key < best[0]:
                    best_by_optimizer[candidate.optimizer] = rank_key, replace(
                        candidate, iterations=iterations
                    )
            best = best_by_optimizer.get(candidate.optimizer)
            return best is not None and best[0][:2] < (target, iterations + 1)

        return Fit(
            replace(candidate, iterations=candidate.iterations + 1),
            after_iteration=track_best,
        )

    fit_many(data, [build_fit(candidate) for candidate in candidates])
    return [settings for _, settings in best_by_optimizer.values()]


def _count_data_passes(settings: Settings, iterations: int) -> int:
    recomputes_gradient = settings.optimizer == TINY_BATCH and settings.refresh_gradient
    return iterations * (
        settings.local_steps
        if settings.optimizer == LOCAL_SGD or recomputes_gradient
        else 1
    )


def _time_fit(data: TrainingSet, fit: Fit) -> tuple[LinearModel, float]:
    start_time = time.perf_counter()
    (model,) = fit_many(data, [fit])
    return model, time.perf_counter() - start_time
