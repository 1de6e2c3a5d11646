"""Validate and run a table of user-submitted training requests."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Row

from shardfit.model import combine_weight_tables
from shardfit.operators.lookups import map_pages, small_table
from shardfit.sources.examples import Examples
from shardfit.storage import VersionedTable
from shardfit.training.fitting import Fit, fit_many, measure
from shardfit.training.layout import TrainingSet, training_set
from shardfit.training.settings import Settings

log = logging.getLogger(__name__)

# Map numeric request columns to Settings fields.
_COUNT_PARAMS = {
    "num_iterations": "iterations",
    "local_iterations": "local_steps",
    "tiny_batch_size": "batch_size",
}
_NUMERIC_PARAMS = {"step_size": "step_size", "reg_param": "reg_param", **_COUNT_PARAMS}

MAX_COUNT = 1000


def parse_request_settings(request: Row) -> Settings:
    """Parse a request into settings. Null numeric columns use defaults; every model kind is unregularized by default.

    :raises ValueError: if the request is invalid; the message gives the reason.
    """
    for column in _COUNT_PARAMS:
        if request[column] is not None and not 1 <= request[column] <= MAX_COUNT:
            raise ValueError(
                f"{column} must be within 1..{MAX_COUNT}, got {request[column]}"
            )
    overrides = {
        setting: request[column]
        for column, setting in _NUMERIC_PARAMS.items()
        if request[column] is not None
    }
    return Settings.of(
        request.model_kind,
        **{"optimizer": request.optimizer, "reg_param": 0.0, **overrides},
    )


def run_requests(
    examples: Examples,
    requests_df: DataFrame,
    output_dir: str,
    regression_label: str = "label",
) -> DataFrame:
    """Run all valid requests and return ``(fit_id, status, objective, reason)``.

    The status is ``done``, ``diverged`` or ``rejected``; the last two do not affect other requests. This report and the
    weights of the successful fits are published as the ``outcomes`` and ``weights`` tables under ``output_dir``.

    :param regression_label: the label column for regression models; classifiers use ``label``.
    """
    spark = requests_df.sparkSession
    with training_set(examples) as data:
        results_df = map_pages(
            requests_df, lambda page: _run_page(data, page, regression_label)
        )
    weights_df = results_df.where("feature_index IS NOT NULL").select(
        "fit_id", "feature_index", "weight"
    )
    VersionedTable(spark, f"{output_dir}/weights").publish(weights_df)
    outcomes_df = results_df.select(
        "fit_id", "status", "objective", "reason"
    ).distinct()
    return VersionedTable(spark, f"{output_dir}/outcomes").publish(outcomes_df)


def _run_page(data: TrainingSet, page: list[Row], regression_label: str) -> DataFrame:
    """Return each request's outcome, joined to its weights on success. Requests with equal settings share one fit."""
    outcomes, settings_by_id = [], {}
    for request in page:
        try:
            settings_by_id[request.fit_id] = parse_request_settings(request)
        except ValueError as exc:
            log.warning("rejected fit request %d: %s", request.fit_id, exc)
            outcomes.append((request.fit_id, "rejected", None, str(exc)))

    unique_settings = list(dict.fromkeys(settings_by_id.values()))
    fits = [
        Fit(settings, label="label" if settings.loss.binary else regression_label)
        for settings in unique_settings
    ]
    models = fit_many(data, fits)
    results = dict(
        zip(
            unique_settings,
            zip(models, measure(data, fits, models), strict=True),
            strict=True,
        )
    )

    trained_models = {}
    for fit_id, settings in settings_by_id.items():
        model, result = results[settings]
        if math.isfinite(result.objective) and not model.summary.diverged:
            outcomes.append((fit_id, "done", result.objective, None))
            trained_models[(fit_id,)] = model
        else:
            outcomes.append((fit_id, "diverged", None, "the objective is not finite"))
    outcomes_df = small_table(
        data.spark,
        outcomes,
        "fit_id long, status string, objective double, reason string",
    )
    weights_df = combine_weight_tables(
        data.spark, list(trained_models), list(trained_models.values()), "fit_id long"
    )
    return outcomes_df.join(weights_df, "fit_id", "left")
