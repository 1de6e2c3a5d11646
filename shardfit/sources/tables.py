"""Schemas and readers for the Parquet input tables of the built-in jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_POINTS_SCHEMA = "row_id long, shard_id long, observed_at timestamp, label double, response double, features array<double>"
_LINES_SCHEMA = "line_id long, file_id long, line_text string"

SCHEMAS = {
    "dense_points": _POINTS_SCHEMA,
    "holdout_points": _POINTS_SCHEMA,
    "sparse_points": "row_id long, shard_id long, label double, indices array<int>, vals array<double>",
    "libsvm_lines": _LINES_SCHEMA,
    "libsvm_regression_lines": _LINES_SCHEMA,
    "machine_readings": (
        "reading_id long, temp_c float, pressure_kpa double, speed_rpm int, age_hours long, "
        "load_pct decimal(5,2), power_kw double"
    ),
    "embeddings": "vec_id long, embedding array<float>, label int",
    "scoring_requests": "request_id long, model_id long, requested_at timestamp, features array<double>",
    "local_models": (
        "batch_id long, run_id long, iteration int, shard_id long, weights array<double>, loss double, penalty double"
    ),
    "shard_catalog": "shard_id long, shard_name string",
    "stored_models": "model_id long, model_kind string, revision long, weights array<double>",
    "sparse_weights": "feature_index long, weight double",
    "fit_requests": (
        "fit_id long, model_kind string, optimizer string, step_size double, num_iterations int, "
        "reg_param double, local_iterations int, tiny_batch_size int"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which may be a single Parquet file or a directory of them."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with at most ``files_per_batch`` files per micro-batch."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a directory. Use a glob pattern so that a single file also works.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
