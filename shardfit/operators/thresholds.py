"""Threshold tuning for dense classifiers: compute operating points, then select, evaluate and apply thresholds.

An example is predicted positive if its margin is strictly greater than the threshold. Class 1 is the positive class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lag,
    lit,
    spark_partition_id,
    struct,
    when,
)

from shardfit.functions.losses import predicted_class
from shardfit.operators.lookups import broadcast_if_small
from shardfit.operators.numbering import sum_before
from shardfit.operators.scoring import summarize_by_model
from shardfit.sources.examples import Examples
from shardfit.storage import checkpoint_table

_CLASS_COUNTS = ("positives", "negatives")


def f_score(
    true_pos: Column, false_pos: Column, false_neg: Column, beta: float = 1.0
) -> Column:
    """Compute the F-beta score, weighting recall ``beta`` times as much as precision; 0 with no true positives."""
    weighted_tp = (1 + beta**2) * true_pos
    return when(
        true_pos > 0, weighted_tp / (weighted_tp + false_pos + beta**2 * false_neg)
    ).otherwise(0.0)


def operating_points(examples: Examples, models: DataFrame) -> DataFrame:
    """Return each model's confusion matrix counts at every ``threshold`` that yields a distinct set of predictions.

    The thresholds are the midpoints between consecutive distinct margins, and the lowest margin minus 1. The rows
    cover the full ROC and precision-recall curves.
    """
    return summarize_by_model(
        examples.usable(), models, examples.space.dimension, _operating_points
    )


def best_thresholds(
    examples: Examples, models: DataFrame, beta: float = 1.0
) -> DataFrame:
    """Return the ``threshold`` with the highest ``f_score`` for each model, breaking ties by the largest threshold."""
    if not beta > 0:
        raise ValueError(f"beta must be positive, got {beta}")
    score = f_score(col("true_pos"), col("false_pos"), col("false_neg"), beta).alias(
        "f_score"
    )

    def select_best_threshold(scored: DataFrame) -> DataFrame:
        best = (
            _operating_points(scored)
            .groupBy("model_id")
            .agg(F.max(struct(score, "threshold")).alias("best"))
        )
        return best.select("model_id", "best.threshold", "best.f_score")

    return summarize_by_model(
        examples.usable(), models, examples.space.dimension, select_best_threshold
    )


def evaluate_thresholds(
    examples: Examples, models: DataFrame, thresholds: DataFrame, beta: float = 1.0
) -> DataFrame:
    """Compute each model's ``f_score`` using its ``(model_id, threshold)`` row, and its ``default_f_score`` at 0."""
    threshold_lookup = broadcast_if_small(thresholds.select("model_id", "threshold"), 2)

    def f_score_at(threshold: Column) -> Column:
        pred = col("margin") > threshold
        actual = col("label") == 1
        return f_score(
            count_if(pred & actual),
            count_if(pred & ~actual),
            count_if(~pred & actual),
            beta,
        )

    def compute_f_scores(scored: DataFrame) -> DataFrame:
        scores = f_score_at(col("threshold")).alias("f_score"), f_score_at(
            lit(0.0)
        ).alias("default_f_score")
        return (
            scored.join(threshold_lookup, "model_id").groupBy("model_id").agg(*scores)
        )

    return summarize_by_model(
        examples.usable(), models, examples.space.dimension, compute_f_scores
    )


def apply_thresholds(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add each request's ``threshold`` and recompute its prediction. Models without one keep their predictions."""
    threshold_lookup = broadcast_if_small(thresholds.select("model_id", "threshold"), 2)
    prediction = coalesce(
        predicted_class(col("margin"), col("threshold")), "prediction"
    )
    return (
        scored.drop("threshold")
        .join(threshold_lookup, "model_id", "left")
        .withColumn("prediction", prediction)
    )


def _operating_points(scored: DataFrame) -> DataFrame:
    """Compute operating points without sorting all of a model's margins in a single task.

    Distinct margins are range-partitioned, and only the per-partition totals are combined across partitions.
    """
    is_positive = col("label") == 1
    counts = scored.groupBy("model_id", "margin").agg(
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    )
    # Sampled range boundaries can differ between jobs. Checkpoint so the totals and rows use the same partitioning.
    binned = checkpoint_table(
        counts.repartitionByRange("model_id", "margin").withColumn(
            "range", spark_partition_id()
        )
    )
    partition_totals = binned.groupBy("model_id", "range").agg(
        F.max("margin").alias("top"),
        *(F.sum(name).alias(name) for name in _CLASS_COUNTS),
    )
    model_window = Window.partitionBy("model_id")
    offsets = partition_totals.select(
        "model_id",
        "range",
        lag("top").over(model_window.orderBy("range")).alias("top_before"),
        *(
            sum_before(name, ["model_id"], ["range"]).alias(f"{name}_before")
            for name in _CLASS_COUNTS
        ),
        *(
            F.sum(name).over(model_window).alias(f"all_{name}")
            for name in _CLASS_COUNTS
        ),
    )
    false_neg, true_neg = (
        col(f"{name}_before") + sum_before(name, ["model_id", "range"], ["margin"])
        for name in _CLASS_COUNTS
    )
    margin = col("margin")
    prev_margin = coalesce(
        lag(margin).over(Window.partitionBy("model_id", "range").orderBy(margin)),
        "top_before",
    )
    midpoint = prev_margin / 2 + margin / 2
    # The midpoint of two adjacent doubles may round up to the higher margin, which would then not exceed the threshold.
    threshold = (
        when(prev_margin.isNull(), margin - 1)
        .when(midpoint < margin, midpoint)
        .otherwise(prev_margin)
    )
    return binned.join(
        broadcast_if_small(checkpoint_table(offsets), len(offsets.columns)),
        ["model_id", "range"],
    ).select(
        "model_id",
        threshold.alias("threshold"),
        (col("all_positives") - false_neg).alias("true_pos"),
        (col("all_negatives") - true_neg).alias("false_pos"),
        true_neg.alias("true_neg"),
        false_neg.alias("false_neg"),
    )
