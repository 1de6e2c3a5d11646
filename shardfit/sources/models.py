"""Validation of stored models. Dense models have the schema ``(model_id, model_kind, weights)``, intercept first."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shardfit.functions.vectors import FeatureSpace, is_finite


def has_valid_weights(dimension: int) -> Column:
    """Check that ``weights`` contains exactly ``dimension`` finite values."""
    return FeatureSpace(dimension).holds(col("weights"))


def filter_valid_models(
    models_df: DataFrame, kinds: Collection[str], dimension: int
) -> DataFrame:
    """Return the models with valid weights whose ``model_kind`` exactly matches one of ``kinds``."""
    is_valid = col("model_kind").isin(*kinds) & has_valid_weights(dimension)
    return models_df.where(is_valid).select("model_id", "model_kind", "weights")


def filter_valid_weights(weights_df: DataFrame, space: FeatureSpace) -> DataFrame:
    """Return the valid ``(feature_index, weight)`` rows of a sparse model. All other features have weight 0."""
    is_valid = is_finite(col("weight")) & col("feature_index").between(
        0, space.dimension - 1
    )
    return weights_df.where(is_valid).select(
        col("feature_index").try_cast("int").alias("feature_index"), "weight"
    )
