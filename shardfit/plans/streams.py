"""Streaming jobs that process all available input. Rerunning with the same ``output`` resumes from the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from shardfit.functions.losses import MODEL_KINDS
from shardfit.operators.lookups import map_pages
from shardfit.plans.inputs import DENSE_SPACE, load_dense_models
from shardfit.sources.examples import labeled
from shardfit.sources.tables import stream_table
from shardfit.storage import new_checkpoint_path
from shardfit.streaming import drain
from shardfit.streaming.ingest import LibsvmIngest
from shardfit.streaming.learning import OnlineTraining
from shardfit.streaming.monitoring import LossMonitor
from shardfit.streaming.scoring import RequestScoring
from shardfit.training.settings import Settings

# Limits the work lost on interruption and the data cached per micro-batch when a job starts with a large backlog.
FILES_PER_BATCH = 4096


def stream_libsvm_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Append incoming LIBSVM lines to the training or quarantine table and return the running totals per file."""
    ingest = LibsvmIngest(spark, output or new_checkpoint_path(spark, "stream-ingest"))
    drain(
        ingest.writer(
            stream_table(spark, data_dir, "libsvm_regression_lines", files_per_batch)
        )
    )
    return ingest.totals.read()


def stream_scoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Score each incoming request exactly once with the stored model it references."""
    scoring = RequestScoring(
        spark, output or new_checkpoint_path(spark, "stream-scoring")
    )
    requests = stream_table(spark, data_dir, "scoring_requests", files_per_batch)
    drain(
        scoring.writer(
            requests, load_dense_models(spark, data_dir, *MODEL_KINDS), DENSE_SPACE
        )
    )
    return scoring.answers()


def stream_loss_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Track each stored logistic model's hourly loss and errors on incoming dense points."""
    output = output or new_checkpoint_path(spark, "stream-monitor")
    examples = labeled(
        stream_table(spark, data_dir, "dense_points", files_per_batch),
        DENSE_SPACE,
        binary=True,
    )

    def monitor_page(models: list[Row]) -> DataFrame:
        monitor = LossMonitor(spark, output, models)
        drain(monitor.writer(examples))
        return monitor.hours.read()

    return map_pages(load_dense_models(spark, data_dir, "logistic"), monitor_page)


def stream_online_fit(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Train a logistic model incrementally on each micro-batch of dense points, without retaining earlier batches."""
    training = OnlineTraining(
        spark,
        output or new_checkpoint_path(spark, "stream-fit"),
        Settings(step_size=6.0, iterations=8),
        lambda batch_df: labeled(batch_df, DENSE_SPACE, binary=True),
    )
    drain(
        training.writer(stream_table(spark, data_dir, "dense_points", files_per_batch))
    )
    model = training.model()
    return model.weight_table().withColumn(
        "examples", lit(model.summary.examples).cast("long")
    )
