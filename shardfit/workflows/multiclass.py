"""One-vs-rest multiclass classification: train one binary model per class."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col

from shardfit.model import combine_weight_tables
from shardfit.operators.lookups import map_pages
from shardfit.sources.examples import Examples, NoExamplesError
from shardfit.training.fitting import Fit, fit_many, require_finite
from shardfit.training.layout import training_set
from shardfit.training.settings import Settings

_KEY_SCHEMA = "class_label int"


def one_vs_rest(examples: Examples, settings: Settings) -> DataFrame:
    """Train a one-vs-rest model for each integer label and return ``(class_label, feature_index, weight)``.

    All classes share one cached copy of the examples, and classes in the same page share each sweep.
    """
    if not settings.loss.binary:
        raise ValueError(f"one-vs-rest needs a binary loss, not {settings.loss.name}")
    spark = examples.rows.sparkSession
    try:
        data = training_set(examples, [settings.optimizer])
    except NoExamplesError:
        return combine_weight_tables(spark, [], [], _KEY_SCHEMA)

    def fit_page(classes: list[Row]) -> DataFrame:
        fits = [
            Fit(replace(settings, loss=settings.loss.for_class(row.class_label)))
            for row in classes
        ]
        return combine_weight_tables(
            spark,
            classes,
            [require_finite(model) for model in fit_many(data, fits)],
            _KEY_SCHEMA,
        )

    with data:
        return map_pages(
            examples.usable()
            .select(col("label").cast("int").alias("class_label"))
            .distinct(),
            fit_page,
        )
