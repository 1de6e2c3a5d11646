"""PCA whitening of embeddings: center them, project onto the principal components, and scale to unit variance.

Spark aggregates the mean and then the covariance over all vectors. Only that square matrix is collected to the driver,
where :mod:`~shardfit.llm.eigenvectors` decomposes it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, size, struct, when

from shardfit.functions.vectors import all_finite
from shardfit.llm.arrays import sizes_to_offsets
from shardfit.llm.eigenvectors import compute_refined_eigenpairs
from shardfit.llm.staging import require_positive, broadcast_object, staged
from shardfit.llm.sums import sum_over_tasks
from shardfit.operators.lookups import small_table

# An eigenvalue below this fraction of the largest is rounding error, or too close to it to divide by safely.
_MIN_VARIANCE = 1e-11

_DIMENSION_SCHEMA = "dimension int, origin double, offset double, covariances array<double>, loadings array<double>"


@dataclass(frozen=True)
class Moments:
    """The count, mean and population covariance (divisor ``count``) of a set of vectors.

    The mean is ``origin + offset``. Storing the two separately preserves precision for vectors far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(
        cls, vectors: DataFrame, dimension: int, origin: np.ndarray | None = None
    ) -> Moments:
        """Aggregate a single column of valid vectors. Takes two passes unless an ``origin`` near the mean is given."""
        n_tasks = vectors.rdd.getNumPartitions()

        def iter_blocks(
            batches: Iterator[pa.RecordBatch], center: np.ndarray | float
        ) -> Iterator[np.ndarray]:
            for batch in batches:
                yield np.column_stack(
                    [
                        _to_matrix(batch.column(0), dimension) - center,
                        np.ones(len(batch)),
                    ]
                )

        def sum_vectors(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (block.sum(axis=0) for block in iter_blocks(batches, 0.0)),
                np.zeros(dimension + 1),
            )

        def sum_outer_products(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            return sum(
                (block.T @ block for block in iter_blocks(batches, origin)),
                np.zeros((dimension + 1,) * 2),
            )

        if origin is None:
            total = sum_over_tasks(vectors, sum_vectors, (dimension + 1,), n_tasks)
            origin = total[:-1] / max(total[-1], 1)
        total = sum_over_tasks(
            vectors, sum_outer_products, (dimension + 1,) * 2, n_tasks
        )
        if not np.isfinite(total).all():
            raise ValueError("the vectors are so large that their covariance overflows")
        means = total / max(total[-1, -1], 1)
        offset = means[-1, :-1]
        return cls(
            int(total[-1, -1]),
            origin,
            offset,
            means[:-1, :-1] - np.outer(offset, offset),
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted PCA whitening model.

    The columns of ``components`` are unit eigenvectors of the covariance, by descending eigenvalue (``variances``).
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add ``whitened``, an array with one value per component, in a single scan without a shuffle.

        It is null if the vector is null, does not match the model's dimension, or has a null or non-finite element.
        All rows are kept, including duplicates. Other columns pass through, and empty input stays empty.
        """
        dimension, n_components = self.components.shape
        params = (
            self.moments.origin,
            self.moments.offset,
            self.components / np.sqrt(self.variances),
        )
        get_params = broadcast_object(df.sparkSession, params)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            origin, offset, projection = get_params()
            values = (
                _to_matrix(vectors.drop_null(), dimension) - origin - offset
            ) @ projection
            offsets = sizes_to_offsets(
                pc.if_else(vectors.is_valid(), n_components, 0).to_numpy()
            )
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values.ravel(), mask=vectors.is_null()
            )

        return df.withColumn(
            "whitened", whiten(when(self._fits(column), _as_double_array(column)))
        )

    def identity_error(self, df: DataFrame, column: str = "embedding") -> float:
        """Return the maximum absolute difference between the whitened vectors' covariance and the identity matrix.

        On the training vectors this validates the fit; on other vectors it measures drift.
        """
        n_components = len(self.variances)
        whitened_df = self.transform(df.where(self._fits(column)), column).select(
            "whitened"
        )
        return float(
            abs(
                Moments.of(whitened_df, n_components, np.zeros(n_components)).covariance
                - np.eye(n_components)
            ).max(initial=0)
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write Parquet tables to a new directory, so that new vectors can be projected into the same space."""
        moments = self.moments
        columns = moments.origin, moments.offset, moments.covariance, self.components
        dimension_rows = list(zip(range(len(self.components)), *columns, strict=True))
        small_table(spark, dimension_rows, _DIMENSION_SCHEMA).write.parquet(
            f"{path}/dimensions"
        )
        summary = small_table(
            spark, [(moments.count, self.variances)], "n long, variances array<double>"
        )
        summary.write.parquet(f"{path}/summary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Whitening:
        count, variances = spark.read.parquet(f"{path}/summary").first()
        rows = spark.read.parquet(f"{path}/dimensions").toArrow().sort_by("dimension")
        covariance = _to_matrix(rows["covariances"].combine_chunks(), len(rows))
        moments = Moments(
            count, rows["origin"].to_numpy(), rows["offset"].to_numpy(), covariance
        )
        return cls(
            moments,
            np.array(variances),
            _to_matrix(rows["loadings"].combine_chunks(), len(variances)),
        )

    def _fits(self, column: str) -> Column:
        return _is_valid_vector(_as_double_array(column)) & (
            size(_as_double_array(column)) == len(self.components)
        )


def deduplicate_vectors(df: DataFrame, column: str = "embedding") -> DataFrame:
    """Materialize the distinct valid vectors, so that heavily duplicated ones cannot bias the components."""
    return staged(
        df.select(f"`{column}`")
        .where(_is_valid_vector(_as_double_array(column)))
        .distinct()
    )


def fit_whitening(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    max_dimension: int = 4096,
) -> Whitening:
    """Fit the top ``components`` (default: all) on a materialized DataFrame's valid vectors, including duplicates.

    Null and empty vectors, and those with a null or non-finite element, are excluded. The most common remaining length
    is the model's dimension, with ties going to the longer, and other lengths are excluded too. Zero-variance
    directions are dropped, so empty input or a single vector gives a model with no components. Repeated eigenvalues
    get an arbitrary orthonormal basis of their eigenspace. Other columns are ignored.

    :param max_dimension: a larger dimension raises an error, because each task holds a square matrix of that size.
    """
    require_positive(components=1 if components is None else components)
    vectors = df.select(_as_double_array(column).alias("vector")).where(
        _is_valid_vector(col("vector"))
    )
    length_counts = vectors.groupBy(size("vector").alias("length")).count()
    dimension = (
        length_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )
    if dimension > max_dimension:
        raise ValueError(
            f"the vectors have {dimension} entries, but max_dimension is {max_dimension}"
        )
    moments = Moments.of(vectors.where(size("vector") == dimension), dimension)
    variances, eigenvectors = compute_refined_eigenpairs(moments.covariance)
    top_indices = np.flatnonzero(variances > _MIN_VARIANCE * variances.max(initial=0))[
        :components
    ]
    return Whitening(moments, variances[top_indices], eigenvectors[:, top_indices])


def _as_double_array(column: str) -> Column:
    return col(f"`{column}`").cast("array<double>")


def _is_valid_vector(vector: Column) -> Column:
    return all_finite(vector) & (size(vector) > 0)


def _to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimension)
