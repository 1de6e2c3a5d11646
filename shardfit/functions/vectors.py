"""Column expressions for feature vectors.

A dense vector is an ``array<double>``. A sparse vector is a ``struct<indices array<int>, vals array<double>>`` with
zero-based indices.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_max,
    array_prepend,
    array_size,
    coalesce,
    explode,
    expr,
    get,
    lit,
    sort_array,
    struct,
    transform,
    unwrap_udt,
    zip_with,
)

MAX_FEATURES = 2**31 - 1

# Dot products up to this length are unrolled so that they stay in whole-stage code generation.
_UNROLLED_TERMS = 128


def is_finite(value: Column) -> Column:
    """Return true unless ``value`` is null, NaN or infinite."""
    return coalesce(F.abs(value) < math.inf, lit(False))


def is_binary_label(label: Column) -> Column:
    """Return true if ``label`` is 0 or 1."""
    return coalesce(label.isin(0.0, 1.0), lit(False))


def all_finite(values: Column) -> Column:
    """Return true if the array is non-null and no element is null, NaN or infinite."""
    # Spark orders NaN above infinity, and array_contains returns null if there is a null element and no match. Unlike
    # forall, both functions support code generation.
    is_bounded = (coalesce(array_max(values), lit(0.0)) < math.inf) & ~array_contains(
        values, -math.inf
    )
    return coalesce(is_bounded, lit(False))


def is_strictly_increasing_within(indices: Column, low: int, high: int) -> Column:
    """Return true if the array is non-null, contains no nulls and is strictly increasing within ``[low, high]``."""
    is_increasing = indices == sort_array(array_distinct(indices))
    in_range = (array_size(indices) == 0) | (
        (get(indices, 0) >= low) & (array_max(indices) <= high)
    )
    return coalesce(in_range & is_increasing, lit(False))


def sparse_vector(indices: Column, vals: Column) -> Column:
    return struct(indices.alias("indices"), vals.alias("vals"))


def vector_length(vector: Column) -> Column:
    """Return the size of a dense or sparse ``pyspark.ml`` vector, including zeros."""
    fields = unwrap_udt(vector)
    return coalesce(fields["size"], array_size(fields["values"]))


def with_column_no_inline(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like ``withColumn``, but prevent downstream filters and expressions from recomputing the value.

    Spark inlines a column's definition at every reference in a filter, and nested conditions multiply the copies. This
    is very expensive for ``pyspark.ml`` vectors, each of which is built as an object. Generator output is not inlined.
    """
    return df.withColumn(name, explode(array(value)))


def dot(left_col: str, right_col: str, length: int) -> Column:
    """Compute the dot product of two array columns of the given length, summing from left to right."""
    if length <= _UNROLLED_TERMS:
        return expr(
            " + ".join(f"`{left_col}`[{k}] * `{right_col}`[{k}]" for k in range(length))
        )
    return aggregate(
        zip_with(left_col, right_col, lambda a, b: a * b),
        lit(0.0),
        lambda acc, x: acc + x,
    )


def scaled_sum(scale_col: str, vector_col: str, length: int) -> Column:
    """Build an aggregate for the element-wise sum of a numeric column times an array column of the given length."""
    return expr(
        "array("
        + ", ".join(f"sum(`{scale_col}` * `{vector_col}`[{k}])" for k in range(length))
        + ")"
    )


def vector_mean(vector_col: str, length: int) -> Column:
    """Build an aggregate for the element-wise mean of an array column of the given length."""
    return expr(
        "array(" + ", ".join(f"avg(`{vector_col}`[{k}])" for k in range(length)) + ")"
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The size and format of stored feature vectors, and whether models trained on them have an intercept.

    :param size: the length of a dense vector, or the exclusive upper bound on a sparse vector's indices.
    :param intercept: prepend a constant 1, so that weight 0 is the intercept. It is regularized like any other weight.
    """

    size: int
    sparse: bool = False
    intercept: bool = False

    def __post_init__(self) -> None:
        if not 1 <= self.size <= MAX_FEATURES:
            raise ValueError(
                f"the number of features must be within 1..{MAX_FEATURES}, got {self.size}"
            )

    @property
    def dimension(self) -> int:
        """The number of model weights."""
        return self.size + self.intercept

    def holds(self, vector: Column) -> Column:
        """Return true if the stored vector is well formed and all its values are finite. Never returns null."""
        if self.sparse:
            indices, vals = vector["indices"], vector["vals"]
            sizes_match = array_size(indices) == array_size(vals)
            return (
                all_finite(vals)
                & is_strictly_increasing_within(indices, 0, self.size - 1)
                & sizes_match
            )
        return all_finite(vector) & (array_size(vector) == self.size)

    def expand(self, vector: Column) -> Column:
        """Prepend a constant 1 to the vector if the model has an intercept."""
        if not self.intercept:
            return vector
        if self.sparse:
            shifted_indices = transform(vector["indices"], lambda index: index + 1)
            return sparse_vector(
                array_prepend(shifted_indices, 0), array_prepend(vector["vals"], 1.0)
            )
        return array_prepend(vector, 1.0)
