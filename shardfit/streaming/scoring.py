"""Exactly-once scoring of a request stream."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shardfit.functions.vectors import FeatureSpace
from shardfit.operators.scoring import score_requests

_RESPONSE_SCHEMA = (
    "request_id long, model_id long, status string, margin double, prediction double"
)

_STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class RequestScoring:
    """Writes one response per ``request_id`` to a Parquet table using Spark's exactly-once file sink.

    Duplicate requests can arrive arbitrarily late, so there is no watermark. The state holds only the ID of each
    processed request and is stored in RocksDB, so it grows on disk rather than on the executor heap.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def writer(
        self, requests_df: DataFrame, models_df: DataFrame, space: FeatureSpace
    ) -> DataStreamWriter:
        """:param requests_df: a stream of ``(request_id, model_id, features)``; see :func:`score_requests`."""
        scored_df = score_requests(requests_df, models_df, space)
        responses_df = scored_df.select(
            "request_id", "model_id", "status", "margin", "prediction"
        )
        deduped_df = responses_df.mapInArrow(
            _deduplicate_map_side, _RESPONSE_SCHEMA
        ).dropDuplicates(["request_id"])
        return (
            _RocksDbWriter(deduped_df)
            .format("parquet")
            .options(
                path=f"{self.folder}/answers",
                checkpointLocation=f"{self.folder}/progress",
            )
        )

    def answers(self) -> DataFrame:
        return self.spark.read.schema(_RESPONSE_SCHEMA).parquet(
            f"{self.folder}/answers"
        )


class _RocksDbWriter(DataStreamWriter):
    """Starts a query with the RocksDB state store without affecting other queries.

    A query reads its provider from the session config at startup and keeps it permanently.
    """

    def __init__(self, df: DataFrame):
        super().__init__(df)
        self.settings = df.sparkSession.conf

    def start(self, *args: Any, **options: Any) -> StreamingQuery:
        previous_provider = self.settings.get(_STATE_STORE_KEY)
        self.settings.set(_STATE_STORE_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(*args, **options)
        finally:
            self.settings.set(_STATE_STORE_KEY, previous_provider)


def _deduplicate_map_side(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by ``request_id`` before the shuffle.

    Stateful deduplication has no map-side step, so a retry storm would otherwise send every duplicate to one task.
    """
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)
