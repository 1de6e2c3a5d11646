"""Tune regularization using regularization paths, cross-validation or a train/validation split."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shardfit.model import LinearModel
from shardfit.operators.lookups import small_table
from shardfit.sources.examples import Examples, NoExamplesError
from shardfit.training.fitting import Fit, fit_many, measure, require_finite
from shardfit.training.layout import Scope, build_training_set_by_part, training_set
from shardfit.training.settings import Settings
from shardfit.training.solver import Solution, solve_many

log = logging.getLogger(__name__)

_FOLD_REPORT_SCHEMA = "candidate int, fold int, reg_param double, test_examples long, test_loss double, cv_loss double"


def regularization_path(
    examples: Examples, settings: Settings, reg_params: Sequence[float]
) -> list[LinearModel]:
    """Fit one model per regularization strength, warm-starting each from the previous model."""
    candidates = [replace(settings, reg_param=reg_param) for reg_param in reg_params]
    models: list[LinearModel] = []
    with training_set(examples, [settings.optimizer]) as data:
        for candidate in candidates:
            (model,) = fit_many(
                data, [Fit(candidate, models[-1].weights if models else None)]
            )
            models.append(require_finite(model))
    return models


def cross_validate(
    examples: Examples, candidates: Sequence[Settings], folds: int
) -> DataFrame:
    """Run k-fold cross-validation for each ``minibatch`` candidate, sharing sweeps across all fits.

    Rows are assigned by ``row_id`` modulo ``folds``, so duplicates of a held-out row cannot leak into training. Returns
    one row per ``candidate`` (1-based) and ``fold`` with non-empty training and validation sets, holding the fold's
    mean ``test_loss`` and the candidate's unweighted mean across folds, ``cv_loss``.
    """
    if folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, got {folds}")
    spark = examples.rows.sparkSession
    try:
        data, sizes = build_training_set_by_part(
            examples, pmod(examples.row_id(), lit(folds))
        )
    except NoExamplesError:
        return small_table(spark, [], _FOLD_REPORT_SCHEMA)
    with data:
        fold_ids = list(sizes) if len(sizes) > 1 else []
        grid = [
            (index, settings, fold)
            for index, settings in enumerate(candidates, 1)
            for fold in fold_ids
        ]
        models = fit_many(
            data,
            [
                Fit(settings, scope=_training_scope(sizes, fold))
                for _, settings, fold in grid
            ],
        )
        results = measure(
            data,
            [
                Fit(settings, scope=_validation_scope(sizes, fold))
                for _, settings, fold in grid
            ],
            models,
        )
    losses = {
        (index, fold): result.mean_loss
        for (index, _, fold), result in zip(grid, results, strict=True)
    }
    rows = [
        (
            index,
            fold,
            settings.reg_param,
            sizes[fold],
            losses[index, fold],
            fmean(losses[index, k] for k in fold_ids),
        )
        for index, settings, fold in grid
    ]
    return small_table(spark, rows, _FOLD_REPORT_SCHEMA)


def solve_with_best_penalty(
    examples: Examples,
    settings: Settings,
    reg_params: Sequence[float],
    num_buckets: int = 5,
) -> Solution:
    """Select the regularization strength with the lowest loss on a holdout set, then refit on all examples.

    Falls back to the first strength if there are too few examples for a holdout split.
    """
    candidates = [replace(settings, reg_param=reg_param) for reg_param in reg_params]
    is_holdout = pmod(xxhash64(examples.row_id()), lit(num_buckets)) == 0
    data, sizes = build_training_set_by_part(examples, is_holdout.cast("long"))
    with data:
        final_fit = Fit(candidates[0])
        if len(sizes) == 2:
            trials = solve_many(
                data,
                [
                    Fit(candidate, scope=_training_scope(sizes, 1))
                    for candidate in candidates
                ],
            )
            models = [trial.model for trial in trials]
            results = measure(
                data,
                [
                    Fit(candidate, scope=_validation_scope(sizes, 1))
                    for candidate in candidates
                ],
                models,
            )
            best = min(range(len(candidates)), key=lambda k: results[k].mean_loss)
            log.info(
                "chose reg_param %g, with validation loss %.6g",
                reg_params[best],
                results[best].mean_loss,
            )
            final_fit = Fit(candidates[best], models[best].weights)
        return solve_many(data, [final_fit])[0]


def _validation_scope(sizes: dict[int, int], holdout_part: int) -> Scope:
    return Scope.of({holdout_part: sizes[holdout_part]})


def _training_scope(sizes: dict[int, int], holdout_part: int) -> Scope:
    return Scope.of(
        {part: size for part, size in sizes.items() if part != holdout_part}
    )
