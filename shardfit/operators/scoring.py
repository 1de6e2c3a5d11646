"""Score DataFrames with a single fitted model, a table of dense models, or a sparse model stored as a table."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    from_json,
    inline,
    inline_outer,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from shardfit.functions.losses import CLASSIFIER_KINDS, predicted_class
from shardfit.functions.vectors import FeatureSpace, dot, sparse_vector
from shardfit.limits import BROADCAST_VALUES
from shardfit.operators.lookups import broadcast_if_small, map_pages
from shardfit.storage import checkpoint_table
from shardfit.training.weights import ArrayWeights, TableWeights, Weights

OK = "ok"
NO_MODEL = "no_model"
BAD_FEATURES = "bad_features"


def score_requests(
    requests: DataFrame, models: DataFrame, space: FeatureSpace
) -> DataFrame:
    """Score each request in a batch or streaming DataFrame with the dense model matching its ``model_id``.

    Adds ``model_kind``, ``status`` (``no_model``, ``bad_features`` or ``ok``, in order of precedence), ``margin`` and
    ``prediction``; the last two are null unless the status is ``ok``.

    :param models: valid models with unique ids; see :func:`shardfit.sources.models.filter_valid_models`.
    """
    status = when(col("weights").isNull(), NO_MODEL).when(
        space.holds(col("features")), OK
    )
    joined = requests.join(
        broadcast_if_small(models, space.dimension + 2), "model_id", "left"
    ).withColumns(
        {
            "status": status.otherwise(BAD_FEATURES),
            "vector": space.expand(col("features")),
        }
    )
    scored = joined.withColumn(
        "margin", when(col("status") == OK, dot("weights", "vector", space.dimension))
    )
    is_classifier = col("model_kind").isin(*CLASSIFIER_KINDS)
    margin = col("margin")
    prediction = when(is_classifier, predicted_class(margin)).otherwise(margin)
    return scored.select(
        *requests.columns,
        "model_kind",
        "status",
        "margin",
        prediction.alias("prediction"),
    )


def with_page_margins(
    df: DataFrame, model_page: Sequence[Row], dimension: int
) -> DataFrame:
    """Explode each example into one row per model in the page, adding ``model_id``, ``model_kind`` and ``margin``.

    The models are embedded in the query plan as a literal, which avoids joining or shuffling the examples.
    """
    schema = "array<struct<model_id long, model_kind string, weights array<double>>>"
    models = from_json(
        lit(json.dumps([model.asDict() for model in model_page])), schema
    )
    return df.select("*", inline(models)).withColumn(
        "margin", dot("weights", "features", dimension)
    )


def summarize_by_model(
    df: DataFrame,
    models: DataFrame,
    dimension: int,
    summarize: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``summarize`` to the output of :func:`with_page_margins` for each page of valid dense models."""
    return map_pages(
        models,
        lambda model_page: summarize(with_page_margins(df, model_page, dimension)),
    )


def sparse_margins(
    df: DataFrame, key_cols: Sequence[str], features: Column, weights: DataFrame
) -> DataFrame:
    """Return ``(*key_cols, margin)`` for valid sparse vectors and a model given as ``(feature_index, weight)`` rows.

    ``key_cols`` must uniquely identify a row. When the weights are broadcast, each row's entries are aggregated
    map-side, so only one value per row is shuffled.
    """
    entries = df.select(*key_cols, inline_outer(_sparse_entries(features)))
    joined = entries.join(broadcast_if_small(weights, 2), "feature_index", "left")
    margin = coalesce(F.sum(col("value") * col("weight")), lit(0.0))
    return joined.groupBy(*key_cols).agg(margin.alias("margin"))


def with_margin(
    df: DataFrame, features_col: str, space: FeatureSpace, weights: Weights
) -> DataFrame:
    """Add one model's ``margin``, null for invalid vectors. Uses a join only if the model is too large to broadcast."""
    features = col(f"`{features_col}`")
    vectors = df.withColumn(
        "_vector", when(space.holds(features), space.expand(features))
    )
    if isinstance(weights, TableWeights) or len(weights.values) > BROADCAST_VALUES.of(
        df.sparkSession
    ):
        return _with_joined_margin(
            vectors, space, weights.to_table(df.sparkSession)
        ).drop("_vector")
    if space.sparse:
        return vectors.withColumn(
            "margin", _sparse_dot(df.sparkSession, weights, col("_vector"))
        ).drop("_vector")
    dense_weights = weights.at(np.arange(space.dimension)).tolist()
    with_weights = vectors.withColumn(
        "_weights", from_json(lit(json.dumps(dense_weights)), "array<double>")
    )
    return with_weights.withColumn(
        "margin", dot("_weights", "_vector", space.dimension)
    ).drop("_vector", "_weights")


def _sparse_entries(vector: Column) -> Column:
    return arrays_zip(
        vector["indices"].alias("feature_index"), vector["vals"].alias("value")
    )


def _sparse_dot(spark: SparkSession, weights: ArrayWeights, vector: Column) -> Column:
    """Compute the dot product, looking up weights by binary search in NumPy because Spark map lookups are linear."""
    weights_bc = spark.sparkContext.broadcast((weights.features, weights.values))

    @arrow_udf("double")
    def compute_margins(indices: pa.Array, vals: pa.Array) -> pa.Array:
        products = (
            ArrayWeights(*weights_bc.value).at(indices.flatten().to_numpy())
            * vals.flatten().to_numpy()
        )
        margins = np.bincount(
            pc.list_parent_indices(indices).to_numpy(), products, len(indices)
        )
        return pa.array(
            margins, pa.float64(), mask=indices.is_null().to_numpy(zero_copy_only=False)
        )

    return compute_margins(vector["indices"], vector["vals"])


def _with_joined_margin(
    vectors: DataFrame, space: FeatureSpace, weights: DataFrame
) -> DataFrame:
    # Checkpoint the nondeterministic row ids so that both sides of the final join see the same join keys.
    with_row_ids = checkpoint_table(
        vectors.drop("margin").withColumn("_row", monotonically_increasing_id())
    )
    vector = col("_vector")
    features = (
        vector
        if space.sparse
        else sparse_vector(sequence(lit(0), array_size(vector) - 1), vector)
    )
    margins = sparse_margins(
        with_row_ids.where(vector.isNotNull()), ["_row"], features, weights
    )
    return with_row_ids.join(margins.hint("merge"), "_row", "left").drop("_row")
