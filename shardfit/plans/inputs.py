"""Shared loaders that read the jobs' input tables as examples and models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from shardfit.functions.vectors import FeatureSpace, sparse_vector
from shardfit.sources.examples import Examples, from_columns, labeled
from shardfit.sources.libsvm import libsvm_examples
from shardfit.sources.models import filter_valid_models, filter_valid_weights
from shardfit.sources.tables import read_table
from shardfit.sources.text_files import read_lines

DENSE_SPACE = FeatureSpace(16, intercept=True)
SPARSE_SPACE = FeatureSpace(1 << 20, sparse=True)
EMBEDDING_SPACE = FeatureSpace(64, intercept=True)

READING_PREDICTORS = ("temp_c", "pressure_kpa", "speed_rpm", "age_hours", "load_pct")


def load_classification_examples(
    spark: SparkSession, data_dir: str, table_name: str = "dense_points"
) -> Examples:
    """Load dense examples with binary class labels."""
    return labeled(read_table(spark, data_dir, table_name), DENSE_SPACE, binary=True)


def load_regression_examples(
    spark: SparkSession, data_dir: str, table_name: str = "dense_points"
) -> Examples:
    """Load dense examples with the regression target as the label."""
    return labeled(
        read_table(spark, data_dir, table_name),
        DENSE_SPACE,
        binary=False,
        label="response",
    )


def sparse_features() -> Column:
    return sparse_vector(col("indices"), col("vals"))


def sparse_points(spark: SparkSession, data_dir: str) -> Examples:
    return labeled(
        read_table(spark, data_dir, "sparse_points"),
        SPARSE_SPACE,
        binary=True,
        features=sparse_features(),
    )


def libsvm_lines(
    spark: SparkSession, data_dir: str, folder: str | None, *, binary: bool
) -> DataFrame:
    """Read LIBSVM lines from text files in ``folder`` if given, else from the classification or regression table."""
    if folder is not None:
        return read_lines(spark, folder)
    return read_table(
        spark, data_dir, "libsvm_lines" if binary else "libsvm_regression_lines"
    )


def load_libsvm_examples(
    spark: SparkSession, data_dir: str, folder: str | None, *, binary: bool
) -> Examples:
    return libsvm_examples(
        libsvm_lines(spark, data_dir, folder, binary=binary), binary=binary
    )


def load_machine_readings(spark: SparkSession, data_dir: str) -> Examples:
    """Load machine readings as unscaled examples with power as the label."""
    return from_columns(
        read_table(spark, data_dir, "machine_readings"), "power_kw", READING_PREDICTORS
    )


def load_dense_models(
    spark: SparkSession, data_dir: str, *model_kinds: str
) -> DataFrame:
    """Load the valid stored models of the given kinds."""
    return filter_valid_models(
        read_table(spark, data_dir, "stored_models"), model_kinds, DENSE_SPACE.dimension
    )


def load_sparse_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_weights(
        read_table(spark, data_dir, "sparse_weights"), SPARSE_SPACE
    )
