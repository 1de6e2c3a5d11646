"""Model refresh workflows: warm-start retraining, updating served models, and daily incremental training."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, pmod, unix_micros, when

from shardfit.model import LinearModel, combine_weight_tables
from shardfit.operators.averaging import explode_weights
from shardfit.operators.lookups import map_pages, small_table
from shardfit.sources.examples import Examples, NoExamplesError
from shardfit.sources.models import has_valid_weights
from shardfit.storage import VersionedTable
from shardfit.training.fitting import Fit, fit_many, measure, require_finite
from shardfit.training.layout import Scope, build_training_set_by_part, training_set
from shardfit.training.settings import Settings

log = logging.getLogger(__name__)

_MICROSECONDS_PER_DAY = 86_400_000_000


def continue_training(
    examples: Examples, stored_df: DataFrame, settings: Settings
) -> DataFrame:
    """Warm-start each stored model of ``settings.kind`` from its saved weights, resetting the step count.

    Models with invalid weights are logged and skipped. Returns ``(model_id, feature_index, weight)``.
    """
    return _retrain(
        examples,
        _select_initial_models(stored_df, settings.kind, examples.space.dimension),
        settings,
        skip_unsound=True,
    )


def refresh_served_models(
    examples: Examples, stored_df: DataFrame, settings: Settings, table_dir: str
) -> DataFrame:
    """Retrain the stored models of ``settings.kind`` and upsert them into the serving table.

    The table in ``table_dir`` has schema ``(model_id, feature_index, weight, revision)`` and is initialized with all
    valid stored models. A retrained model gets its stored revision plus 1; one with invalid weights is trained from
    zero weights. Models already served at that revision are skipped, so the refresh is idempotent. Versions are
    published atomically, so an interrupted run cannot mix two revisions of a model. Returns the table as read back.
    """
    dimension = examples.space.dimension
    table = VersionedTable(stored_df.sparkSession, table_dir)
    table_exists = bool(table.versions())
    valid_df = stored_df.where(has_valid_weights(dimension)).select(
        "model_id", "weights", "revision"
    )
    served_df = table.read() if table_exists else explode_weights(valid_df)

    initial_df = _select_initial_models(stored_df, settings.kind, dimension).withColumn(
        "revision", col("revision") + 1
    )
    if table_exists:
        revisions_df = served_df.groupBy("model_id").agg(
            F.max("revision").alias("served")
        )
        initial_df = (
            initial_df.join(revisions_df, "model_id", "left")
            .where("served IS NULL OR served < revision")
            .drop("served")
        )
        if initial_df.isEmpty():
            return served_df
    retrained_df = _retrain(examples, initial_df, settings, skip_unsound=False)
    updates_df = retrained_df.join(
        initial_df.select("model_id", "revision"), "model_id"
    )
    return table.publish(
        served_df.join(
            retrained_df, ["model_id", "feature_index"], "left_anti"
        ).unionByName(updates_df)
    )


def train_by_day(
    examples: Examples, observed_at: Column, settings: Settings, output_dir: str
) -> DataFrame:
    """Train one model incrementally in UTC date order, running ``minibatch`` on one date's examples at a time.

    Returns each date's ``examples`` count and objective before and after training; the former is an out-of-sample
    evaluation of the model so far. Each date's weights are published to ``output_dir``, replacing any earlier run.
    Rows with a null timestamp are dropped. Each sweep reads only the blocks for its date.
    """
    spark = examples.rows.sparkSession
    micros = unix_micros(observed_at)
    epoch_day = (
        micros - pmod(micros, lit(_MICROSECONDS_PER_DAY))
    ) / _MICROSECONDS_PER_DAY
    models: list[LinearModel] = []
    try:
        data, sizes = build_training_set_by_part(examples, epoch_day)
    except NoExamplesError:
        sizes, results = {}, []
    else:
        with data:
            daily_fits = [
                Fit(settings, scope=Scope.of({day: size}))
                for day, size in sizes.items()
            ]
            for fit in daily_fits:
                (model,) = fit_many(
                    data,
                    [
                        Fit(
                            settings,
                            models[-1].weights if models else None,
                            scope=fit.scope,
                        )
                    ],
                )
                models.append(require_finite(model))
            results = measure(data, daily_fits, models)

    def convert_to_date(df: DataFrame) -> DataFrame:
        return df.withColumn("observed_on", date_from_unix_date("observed_on"))

    weights_df = combine_weight_tables(
        spark, [(day,) for day in sizes], models, "observed_on int"
    )
    VersionedTable(spark, output_dir).publish(convert_to_date(weights_df))
    rows = [
        (day, size, model.summary.history[0].objective, result.objective)
        for (day, size), model, result in zip(
            sizes.items(), models, results, strict=True
        )
    ]
    return convert_to_date(
        small_table(
            spark,
            rows,
            "observed_on int, examples long, loss_before double, loss_after double",
        )
    )


def _select_initial_models(
    stored_df: DataFrame, kind: str, dimension: int
) -> DataFrame:
    """Select the stored models of the given kind, replacing invalid weights with null."""
    weights = when(has_valid_weights(dimension), col("weights")).alias("weights")
    return stored_df.where(col("model_kind") == kind).select(
        "model_id", "revision", weights
    )


def _retrain(
    examples: Examples, initial_df: DataFrame, settings: Settings, *, skip_unsound: bool
) -> DataFrame:
    def fit_page(page: list[Row]) -> DataFrame:
        invalid_ids = [row.model_id for row in page if row.weights is None]
        if invalid_ids:
            log.warning(
                "models %s have unsound weights and %s",
                invalid_ids,
                "are skipped" if skip_unsound else "restart",
            )
        selected = [row for row in page if row.weights is not None or not skip_unsound]
        models = [
            require_finite(model)
            for model in fit_many(
                data, [Fit(settings, row.weights) for row in selected]
            )
        ]
        return combine_weight_tables(
            data.spark, [(row.model_id,) for row in selected], models, "model_id long"
        )

    with training_set(examples, [settings.optimizer]) as data:
        return map_pages(initial_df, fit_page)
