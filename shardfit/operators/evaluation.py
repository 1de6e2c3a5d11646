"""Evaluation metrics for a DataFrame of valid dense models. Each report evaluates a page of models in one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shardfit.functions.losses import loss_value
from shardfit.functions.vectors import FeatureSpace
from shardfit.operators.numbering import sum_before
from shardfit.operators.scoring import summarize_by_model
from shardfit.sources.examples import Examples


def classification_report(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Compute each classifier's confusion matrix, ``accuracy`` and unregularized ``mean_loss``. Class 1 is positive."""
    predicted_positive = col("margin") > 0
    is_positive = col("label") == 1

    def summarize(scored_df: DataFrame) -> DataFrame:
        return scored_df.groupBy("model_id", "model_kind").agg(
            count("*").alias("examples"),
            count_if(predicted_positive & is_positive).alias("true_pos"),
            count_if(predicted_positive & ~is_positive).alias("false_pos"),
            count_if(~predicted_positive & ~is_positive).alias("true_neg"),
            count_if(~predicted_positive & is_positive).alias("false_neg"),
            (count_if(predicted_positive == is_positive) / count("*")).alias(
                "accuracy"
            ),
            avg(loss_value(col("model_kind"), col("margin"), col("label"))).alias(
                "mean_loss"
            ),
        )

    return summarize_by_model(
        examples.usable(), models_df, examples.space.dimension, summarize
    )


def regression_report(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Compute ``rmse``, ``mae`` and ``r2`` for each regression model; ``r2`` is null if the target is constant."""
    error = col("margin") - col("label")
    mse = avg(error * error)

    def summarize(scored_df: DataFrame) -> DataFrame:
        return scored_df.groupBy("model_id", "model_kind").agg(
            count("*").alias("examples"),
            sqrt(mse).alias("rmse"),
            avg(F.abs(error)).alias("mae"),
            when(
                F.min("label") < F.max("label"), 1.0 - try_divide(mse, var_pop("label"))
            ).alias("r2"),
        )

    return summarize_by_model(
        examples.usable(), models_df, examples.space.dimension, summarize
    )


def area_under_roc(examples: Examples, models_df: DataFrame) -> DataFrame:
    """Compute each classifier's exact ``auc``: the fraction of correctly ranked positive-negative pairs.

    Ties count as half. To avoid materializing pairs or sorting all of a model's margins in one task, rows are
    aggregated by margin and range-partitioned. Pairs are then counted within each partition, and across partitions
    from the partition totals.
    """

    def summarize(scored_df: DataFrame) -> DataFrame:
        is_positive = col("label") == 1
        counts_df = scored_df.groupBy("model_id", "margin").agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
        )
        partials_df = counts_df.repartitionByRange("model_id", "margin").withColumns(
            {
                "range": spark_partition_id(),
                "pairs": col("positives") * (col("negatives") / 2.0),
            }
        )
        totals_df = _merge_auc_partials(
            _merge_auc_partials(partials_df, ["model_id", "range"], "margin"),
            ["model_id"],
            "range",
        )
        auc = try_divide("pairs", col("positives").cast("double") * col("negatives"))
        return totals_df.select("model_id", "positives", "negatives", auc.alias("auc"))

    return summarize_by_model(
        examples.usable(), models_df, examples.space.dimension, summarize
    )


def margin_percentiles(
    df: DataFrame,
    space: FeatureSpace,
    models_df: DataFrame,
    percents: Sequence[int],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Approximate each model's margin percentiles over valid ``features``, with relative rank error ``rank_error``."""
    features_df = df.where(space.holds(col("features"))).select(
        space.expand(col("features")).alias("features")
    )
    percentiles = percentile_approx(
        "margin", [percent / 100 for percent in percents], round(1 / rank_error)
    )

    def summarize(scored_df: DataFrame) -> DataFrame:
        percentiles_df = scored_df.groupBy("model_id").agg(
            percentiles.alias("margin"), count("*").alias("examples")
        )
        zipped = arrays_zip(lit(list(percents)).alias("pct"), "margin")
        return percentiles_df.select("model_id", inline(zipped), "examples")

    return summarize_by_model(features_df, models_df, space.dimension, summarize)


def _merge_auc_partials(
    partials_df: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge partial AUC counts over disjoint margin ranges. Positives also outrank all negatives in lower ranges."""
    negatives_below = sum_before("negatives", group_cols, [order_col]).cast("double")
    counts_df = partials_df.withColumn(
        "pairs", col("pairs") + col("positives") * negatives_below
    )
    return counts_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("positives", "negatives", "pairs"))
    )
