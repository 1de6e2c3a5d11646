"""Online training on a stream, one micro-batch at a time, without retaining earlier rows."""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from shardfit.model import LinearModel
from shardfit.sources.examples import Examples, NoExamplesError
from shardfit.storage import VersionedTable
from shardfit.training.fitting import train
from shardfit.training.settings import Settings

log = logging.getLogger(__name__)


class OnlineTraining:
    """Trains on each micro-batch, warm-starting from the current weights, and saves a model versioned by batch ID.

    The weights are interpolated towards the batch's result by a factor of ``2m / (n + m)``, where the batch holds
    ``m`` of the ``n`` examples seen so far. The factor is 1 for the first batch. After that it gives a
    recency-weighted average in which a small batch cannot override what was learned from large ones. A batch whose
    version is already committed is skipped.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: Settings,
        to_examples: Callable[[DataFrame], Examples],
    ):
        self.folder = folder
        self.settings = settings
        self.to_examples = to_examples
        self.saved = VersionedTable(spark, f"{folder}/model")
        self._current = self.model() if self.saved.versions() else None

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.learn).option(
            "checkpointLocation", f"{self.folder}/progress"
        )

    def learn(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.saved.has(batch_id):
            self._current = self.model()
            return
        previous = self._current
        try:
            trained = train(
                self.to_examples(batch_df),
                self.settings,
                previous.weights if previous else None,
            )
        except NoExamplesError:
            log.warning("portion %d has no usable row", batch_id)
            return
        updated = _blend_models(previous, trained) if previous else trained
        updated.save(self.saved.folder, batch_id)
        self._current = updated

    def model(self) -> LinearModel:
        """Load the latest saved model. Its summary has cumulative row counts and the last batch's history."""
        if not self.saved.versions():
            raise NoExamplesError
        return LinearModel.load(self.saved.spark, self.saved.folder)


def _blend_models(previous: LinearModel, trained: LinearModel) -> LinearModel:
    batch_size = trained.summary.examples
    total = previous.summary.examples + batch_size
    blend_factor = 2.0 * batch_size / (total + batch_size)
    weights = trained.weights.apply(
        lambda new, old: old + blend_factor * (new - old), previous.weights
    )
    summary = replace(
        trained.summary,
        examples=total,
        left_out=previous.summary.left_out + trained.summary.left_out,
    )
    return replace(trained, weights=weights, summary=summary)
