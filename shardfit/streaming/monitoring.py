"""Hourly loss and error monitoring to detect when classifiers need retraining."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, max_by, struct, window
from pyspark.sql.streaming import DataStreamWriter

from shardfit.functions.losses import loss_value, predicted_class
from shardfit.operators.scoring import with_page_margins
from shardfit.sources.examples import Examples
from shardfit.streaming.changes import ChangeLog


class LossMonitor:
    """Tracks ``examples``, ``errors`` and ``mean_loss`` per model and UTC hour for a page of valid dense classifiers.

    Rows are windowed by ``observed_at`` with no watermark, so late data is always counted. The state is one small row
    per model and hour. Each micro-batch upserts its changed rows into the ``hours`` table. Each distinct set of
    models and weights has its own subdirectory and therefore its own history.
    """

    def __init__(self, spark: SparkSession, folder: str, models: Sequence[Row]):
        self.models = sorted(models, key=lambda model: model.model_id)
        self.folder = f"{folder}/models-{hashlib.sha256(repr(self.models).encode()).hexdigest()[:16]}"
        self.hours = ChangeLog(spark, f"{self.folder}/hours", _get_latest_metrics)

    def writer(self, examples: Examples) -> DataStreamWriter:
        """:param examples: binary-labeled examples backed by a streaming DataFrame with an ``observed_at`` column."""
        valid_df = examples.usable().where("observed_at IS NOT NULL")
        margin, label = col("margin"), col("label")
        hourly_df = (
            with_page_margins(valid_df, self.models, examples.space.dimension)
            .groupBy("model_id", window("observed_at", "1 hour"))
            .agg(
                count("*").alias("examples"),
                count_if(predicted_class(margin) != label).alias("errors"),
                avg(loss_value(col("model_kind"), margin, label)).alias("mean_loss"),
            )
            .select(
                "model_id",
                col("window.start").alias("hour_start"),
                "examples",
                "errors",
                "mean_loss",
            )
        )
        writer = hourly_df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{self.folder}/progress"
        )
        return writer.foreachBatch(self.hours.add)


def _get_latest_metrics(changes: DataFrame) -> DataFrame:
    latest = max_by(struct("examples", "errors", "mean_loss"), "version").alias(
        "newest"
    )
    return (
        changes.groupBy("model_id", "hour_start")
        .agg(latest)
        .select("model_id", "hour_start", "newest.*")
    )
