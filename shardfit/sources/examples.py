"""Labeled examples: the common input schema for optimizers and operators."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    lit,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from shardfit.functions.vectors import (
    FeatureSpace,
    all_finite,
    is_binary_label,
    is_finite,
)


class NoExamplesError(ValueError):
    """Raised when the training set has no usable rows."""

    def __init__(self, message: str = "the training set is empty: no row is usable"):
        super().__init__(message)


@dataclass(frozen=True)
class Examples:
    """A DataFrame of examples with a per-row validity flag. Build it with :func:`labeled`.

    ``rows`` has these columns, in addition to any others from the source table:

    - ``features``: the model's input vector, including the constant intercept term.
    - one double column for each name in ``labels``.
    - ``usable``: false for invalid rows, which are counted and excluded from training.
    - ``shard_id`` (optional): the group of rows that one local model trains on.
    - ``row_id`` (optional): identifier and sort key within the shard. Determines sampling and tiny-batch assignment.

    ``costly`` indicates that the rows are more expensive to recompute than to cache, e.g. when parsed from text.
    """

    rows: DataFrame
    space: FeatureSpace
    labels: tuple[str, ...] = ("label",)
    costly: bool = False

    def usable(self) -> DataFrame:
        return self.rows.where("usable").drop("usable")

    def requiring(self, condition: Column) -> Examples:
        """Add a validation rule, marking rows that fail ``condition`` as unusable."""
        is_usable = col("usable") & coalesce(condition, lit(False))
        return replace(self, rows=self.rows.withColumn("usable", is_usable))

    def sharded_by(self, shard_key: Column) -> Examples:
        """Reshard the rows by ``shard_key``. Rows with a null key are marked unusable."""
        sharded = replace(
            self, rows=self.rows.withColumn("shard_id", shard_key.cast("long"))
        )
        return sharded.requiring(col("shard_id").isNotNull())

    def dealt_into(self, num_shards: int) -> Examples:
        """Reshard the rows evenly by ``row_id`` modulo ``num_shards``."""
        if num_shards < 1:
            raise ValueError(f"the number of shards must be positive, got {num_shards}")
        return self.sharded_by(pmod(self.row_id(), lit(num_shards)))

    def row_id(self) -> Column:
        """Return the ``row_id`` column, falling back to a hash of the labels and features."""
        return (
            col("row_id")
            if "row_id" in self.rows.columns
            else xxhash64(*self.labels, "features")
        )

    def with_target(self, name: str) -> Examples:
        """Add another numeric label column, so that fits on different targets can share one cached training set."""
        return replace(
            self.requiring(is_finite(col(name))), labels=(*self.labels, name)
        )


def labeled(
    df: DataFrame,
    space: FeatureSpace,
    *,
    binary: bool,
    label: Column | str = "label",
    features: Column | str = "features",
) -> Examples:
    """Convert ``df`` to labeled examples.

    A row is usable if its vector is valid for ``space`` and its label is 0 or 1 (if ``binary``) or finite (otherwise).
    """
    target = _to_column(label).cast("double")
    vector = _to_column(features)
    is_usable = (
        is_binary_label(target) if binary else is_finite(target)
    ) & space.holds(vector)
    # Only expand valid sparse vectors: shifting an out-of-range index could overflow and fail the job.
    safe_vector = (
        when(space.holds(vector), vector)
        if space.sparse and space.intercept
        else vector
    )
    return Examples(
        df.withColumns(
            {
                "usable": is_usable,
                "label": target,
                "features": space.expand(safe_vector),
            }
        ),
        space,
    )


def from_columns(
    df: DataFrame, label: str, features: Sequence[str], *, binary: bool = False
) -> Examples:
    """Assemble columns of any numeric type into dense examples, without scaling or imputation."""
    column_types = {field.name: field.dataType for field in df.schema}
    for name in (label, *features):
        if name not in column_types:
            raise ValueError(f"the table has no column {name!r}")
        if not isinstance(column_types[name], NumericType):
            raise ValueError(
                f"column {name!r} is {column_types[name].simpleString()}, not numeric"
            )
    vector = array(*(col(f"`{name}`").cast("double") for name in features))
    return labeled(
        df,
        FeatureSpace(len(features)),
        binary=binary,
        label=f"`{label}`",
        features=vector,
    )


def rejection_reason(label: Column, features: Column, num_features: int) -> Column:
    """Return the first reason a dense row is invalid for binary classification, or null if it is valid."""
    return (
        when(label.isNull(), "missing_label")
        .when(~is_binary_label(label), "bad_label")
        .when(features.isNull(), "missing_features")
        .when(array_size(features) != num_features, "wrong_length")
        .when(~all_finite(features), "bad_value")
    )


def _to_column(column: Column | str) -> Column:
    return col(column) if isinstance(column, str) else column
