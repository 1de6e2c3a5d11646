"""Tests for embedding whitening and the underlying eigenvector refinement."""

from __future__ import annotations

import math
from dataclasses import asdict

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from shardfit.llm import eigenvectors
from shardfit.llm.eigenvectors import compute_refined_eigenpairs, refinement_step
from shardfit.llm.whitening import Whitening, deduplicate_vectors, fit_whitening
from shardfit.operators.lookups import small_table
from tests.llm.corpora import assert_preserves_input
from tests.support.frames import get_physical_plan

SPECTRA = {
    "apart": np.linspace(1, 2, 40),
    "graded": np.logspace(0, -12, 40),
    "close pairs": np.repeat(np.arange(1.0, 21), 2) + np.tile([0, 1e-9], 20),
    "one cluster": 1 + 1e-10 * np.arange(40),
    "nested clusters": np.array(
        [5, *(1 + 1e-7 * a + 1e-12 * b for a in range(4) for b in range(4))]
    ),
    "every gap": np.cumsum(np.logspace(0, -15, 60)),
    "repeated": np.repeat([0.0, 1.0, 3.0], 12),
    "beyond single precision": 1e60 * np.linspace(1, 2, 9),
    "single": np.array([2.0]),
}


def make_symmetric_matrix(spectrum):
    basis = np.linalg.qr(np.random.default_rng(0).normal(size=(len(spectrum),) * 2)).Q
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


def off_diagonal_residual(matrix, vectors):
    projected = vectors.T @ matrix @ vectors
    return abs(projected - np.diag(projected.diagonal())).max() / np.linalg.norm(
        matrix, 2
    )


def create_embeddings_df(spark, vectors):
    return small_table(
        spark, list(enumerate(vectors)), "vec_id long, embedding array<double>"
    ).repartition(3)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenvectors_reach_double_precision(name):
    matrix = make_symmetric_matrix(SPECTRA[name])
    values, vectors = compute_refined_eigenpairs(matrix)
    assert values == pytest.approx(
        np.sort(SPECTRA[name])[::-1], rel=0, abs=1e-14 * values[0]
    )
    assert (
        abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-14
        and off_diagonal_residual(matrix, vectors) < 1e-14
    )


def test_refinement_step_reduces_single_precision_error_quadratically():
    matrix = make_symmetric_matrix(SPECTRA["apart"])
    initial_vectors = np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(
        np.float64
    )
    assert (
        off_diagonal_residual(matrix, initial_vectors) > 1e-9
        and off_diagonal_residual(matrix, refinement_step(matrix, initial_vectors)[0])
        < 1e-11
    )


def test_refinement_fails_to_converge_without_cluster_solve(monkeypatch):
    monkeypatch.setattr(eigenvectors, "_resolved", lambda matrix, basis, centre: basis)
    with pytest.raises(ArithmeticError, match="did not settle"):
        compute_refined_eigenpairs(make_symmetric_matrix(SPECTRA["close pairs"]))


def test_matches_reference_whitening_with_large_mean(spark):
    rng = np.random.default_rng(1)
    unshifted = np.round(rng.normal(size=(300, 7)) @ rng.normal(size=(7, 7)) * 64)
    embeddings_df = create_embeddings_df(spark, (unshifted + 1e12).tolist())
    model = fit_whitening(embeddings_df, components=4)
    values, vectors = np.linalg.eigh(np.cov(unshifted.T, bias=True))
    expected = ((unshifted - unshifted.mean(axis=0)) @ vectors / np.sqrt(values))[
        :, :2:-1
    ]
    actual = np.array(
        [row.whitened for row in sorted(model.transform(embeddings_df).collect())]
    )
    assert actual == pytest.approx(
        expected * np.sign(actual[0] * expected[0]), abs=1e-10
    )
    assert model.explained == pytest.approx(values[:2:-1] / values.sum())
    assert (
        model.identity_error(embeddings_df)
        < 1e-12
        < 0.05
        < model.identity_error(embeddings_df.where("vec_id < 30"))
    )


def test_handles_invalid_vectors_duplicates_and_equal_eigenvalues(spark):
    valid_vectors = [
        [1.0, 0.0, 5.0],
        [-1.0, 0.0, 5.0],
        [0.0, 1.0, 5.0],
        [0.0, -1.0, 5.0],
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, None, 2.0],
        [math.nan] * 3,
        [0.0, -math.inf, 0.0],
        [1.0, 2.0],
        [0.5] * 20_000,
    ]
    embeddings_df = create_embeddings_df(
        spark, [*invalid_vectors, *valid_vectors, *valid_vectors[:1] * 50]
    ).withColumn("vec_id", nullif("vec_id", lit(9)))
    embeddings_df = embeddings_df.withColumns(
        dict.fromkeys(["vector", "whitened", "count", "odd.name"], lit("extra"))
    )
    model = fit_whitening(deduplicate_vectors(embeddings_df))
    assert (model.moments.count, model.variances.tolist()) == (4, [0.5, 0.5])
    result_df = model.transform(embeddings_df)
    rows = result_df.collect()
    assert sorted(row.vec_id for row in rows if row.whitened is None) == list(
        range(len(invalid_vectors))
    )
    assert [math.hypot(*row.whitened) for row in rows if row.whitened] == pytest.approx(
        [math.sqrt(2)] * 54
    )
    assert_preserves_input(result_df, embeddings_df, "whitened")


@pytest.mark.parametrize(
    "vectors", [[], [None], [[0.1, 0.7]] * 3], ids=["empty", "null", "constant"]
)
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings_df = create_embeddings_df(spark, vectors)
    model = fit_whitening(embeddings_df)
    assert [row.whitened for row in model.transform(embeddings_df).collect()] == [
        vector and [] for vector in vectors
    ]
    assert model.identity_error(embeddings_df) == 0


def test_transform_avoids_shuffle_and_fit_enforces_max_dimension(spark):
    embeddings_df = spark.range(9).selectExpr("array(id, id % 2, id % 3) AS embedding")
    assert "Exchange" not in get_physical_plan(
        fit_whitening(embeddings_df).transform(embeddings_df)
    )
    with pytest.raises(ValueError, match="max_dimension"):
        fit_whitening(embeddings_df, max_dimension=2)


@pytest.mark.parametrize("count", [0, 1, 40])
def test_model_save_and_load_is_lossless(spark, tmp_path, count):
    vectors = 1e6 + np.random.default_rng(0).normal(size=(count, 6))
    embeddings_df = small_table(
        spark, list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>"
    )
    fitted = fit_whitening(embeddings_df, components=4)
    fitted.save(spark, f"{tmp_path}/model")
    loaded = Whitening.load(spark, f"{tmp_path}/model")
    np.testing.assert_equal(asdict(loaded), asdict(fitted))
    assert loaded.identity_error(embeddings_df) < 1e-12
