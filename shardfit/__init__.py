"""Train and apply linear models on Spark DataFrames using synchronous, local and tiny-batch gradient descent."""

from shardfit.functions.vectors import FeatureSpace, sparse_vector
from shardfit.model import LinearModel
from shardfit.sources.examples import Examples, from_columns, labeled
from shardfit.sources.libsvm import libsvm_examples
from shardfit.sources.text_files import read_lines
from shardfit.training.fitting import DivergenceError, Fit, fit_many, measure, train
from shardfit.training.layout import training_set
from shardfit.training.objectives import (
    HINGE,
    L1,
    L2,
    LOGISTIC,
    NO_PENALTY,
    SQUARED,
    Loss,
    ModelLoss,
    UpdateRule,
)
from shardfit.training.resumable import train_resumably
from shardfit.training.settings import Settings
from shardfit.training.solver import UnsolvedError, solve

__all__ = [
    "HINGE",
    "L1",
    "L2",
    "LOGISTIC",
    "NO_PENALTY",
    "SQUARED",
    "DivergenceError",
    "Examples",
    "FeatureSpace",
    "Fit",
    "LinearModel",
    "Loss",
    "ModelLoss",
    "Settings",
    "UnsolvedError",
    "UpdateRule",
    "fit_many",
    "from_columns",
    "labeled",
    "libsvm_examples",
    "measure",
    "read_lines",
    "solve",
    "sparse_vector",
    "train",
    "train_resumably",
    "training_set",
]
