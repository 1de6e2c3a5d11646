"""Loss functions for linear models, as column expressions of the margin ``m = dot(w, x)`` and the label ``y``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when

CLASSIFIER_KINDS = ("logistic", "svm")
REGRESSION_KINDS = ("linear", "lasso", "ridge")
MODEL_KINDS = CLASSIFIER_KINDS + REGRESSION_KINDS


def sigmoid(margin: Column) -> Column:
    """Compute ``1 / (1 + exp(-m))``, which is in [0, 1] for any finite margin."""
    return 1.0 / (1.0 + exp(-margin))


def predicted_class(score: Column, threshold: Column | float = 0.0) -> Column:
    """Return 1.0 above the threshold, 0.0 at or below it, and null for a null score."""
    return (score > threshold).cast("double")


def log_loss(margin: Column, label: Column) -> Column:
    """Compute ``ln(1 + exp(m)) - y * m`` in a numerically stable form that cannot overflow."""
    return greatest(margin, lit(0.0)) - label * margin + log1p(exp(-F.abs(margin)))


def loss_value(kind: Column, margin: Column, label: Column) -> Column:
    """Return log loss for ``logistic``, hinge loss for ``svm``, and half the squared error for other model kinds."""
    return (
        when(kind == "logistic", log_loss(margin, label))
        .when(kind == "svm", greatest(1.0 - (2.0 * label - 1.0) * margin, lit(0.0)))
        .otherwise((margin - label) * (margin - label) / 2.0)
    )


def loss_derivative(kind: Column, margin: Column, label: Column) -> Column:
    """Return the derivative of :func:`loss_value` w.r.t. the margin. A row's gradient is this times its features."""
    sign = 2.0 * label - 1.0
    return (
        when(kind == "logistic", sigmoid(margin) - label)
        .when(kind == "svm", when(sign * margin < 1.0, -sign).otherwise(0.0))
        .otherwise(margin - label)
    )
