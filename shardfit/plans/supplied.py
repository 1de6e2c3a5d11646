"""Training jobs that run user-defined, model-level losses and update rules with each of the three optimizers."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, from_json, get, lit

from shardfit.limits import MODEL_VALUES
from shardfit.plans.inputs import EMBEDDING_SPACE, load_libsvm_examples
from shardfit.sources.examples import labeled
from shardfit.sources.tables import read_table
from shardfit.training.objectives import HINGE, L2, NO_PENALTY, ModelLoss, UpdateRule
from shardfit.training.settings import Settings
from shardfit.workflows.comparison import weights_by_optimizer


def softmax_loss(classes: np.ndarray) -> ModelLoss:
    """Build a softmax cross-entropy loss. The model concatenates one weight vector per class in sorted ``classes``."""

    def compute_loss_and_gradient(
        features: np.ndarray, labels: np.ndarray, weights: np.ndarray
    ) -> tuple[float, np.ndarray]:
        logits = features @ weights.reshape(len(classes), -1).T
        logits -= logits.max(axis=1, keepdims=True)
        log_probs = logits - np.log(np.exp(logits).sum(axis=1, keepdims=True))
        one_hot = labels[:, None] == classes
        return -log_probs[one_hot].sum(), (np.exp(log_probs) - one_hot).T @ features

    return ModelLoss("softmax", compute_loss_and_gradient)


def norm_ball(radius: float) -> UpdateRule:
    """Build an update rule that takes a gradient step, then projects the weights onto the L2 ball of ``radius``."""

    def step(
        weights: np.ndarray,
        gradient: np.ndarray,
        learning_rate: float,
        reg_param: float,
    ) -> np.ndarray:
        updated_weights = weights - learning_rate * gradient
        return updated_weights / np.maximum(
            1.0, np.linalg.norm(updated_weights, axis=-1, keepdims=True) / radius
        )

    return UpdateRule("norm_ball", step, NO_PENALTY.penalty, elementwise=False)


def softmax_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a multinomial logistic model on the embeddings, split into eight shards."""
    embeddings = read_table(spark, data_dir, "embeddings").withColumnRenamed(
        "vec_id", "row_id"
    )
    examples = labeled(
        embeddings,
        EMBEDDING_SPACE,
        binary=False,
        features=col("embedding").cast("array<double>"),
    ).dealt_into(8)
    num_features = EMBEDDING_SPACE.dimension
    max_classes = MODEL_VALUES.of(spark) // num_features
    classes = sorted(
        int(row.label)
        for row in examples.usable().select("label").distinct().take(max_classes + 1)
    )
    if len(classes) > max_classes:
        raise ValueError(
            f"a joint model of over {max_classes} classes exceeds {MODEL_VALUES.key}"
        )
    settings = Settings(
        softmax_loss(np.array(classes)),
        L2,
        step_size=10.0,
        iterations=10,
        reg_param=0.001,
    )
    weights = weights_by_optimizer(
        examples,
        replace(settings, local_steps=3),
        np.zeros(len(classes) * num_features),
    )
    label = get(
        from_json(lit(str(classes)), "array<int>"),
        expr(f"int(feature_index DIV {num_features})"),
    )
    feature_index = col("feature_index") % num_features
    return weights.select(
        "optimizer",
        label.alias("class_label"),
        feature_index.alias("feature_index"),
        "weight",
    )


def norm_bounded_fit(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train an SVM with its L2 weight norm capped at 2, on the LIBSVM table or the text files in ``folder`` if given."""
    settings = Settings(
        HINGE, norm_ball(2.0), step_size=4.0, iterations=10, local_steps=2
    )
    return weights_by_optimizer(
        load_libsvm_examples(spark, data_dir, folder, binary=True), settings
    )
