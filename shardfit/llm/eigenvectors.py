"""Mixed-precision symmetric eigendecomposition by iterative refinement (Ogita and Aishima, 2018 and 2019).

Single-precision eigenvectors are refined in double precision by Newton steps that use only matrix multiplications.
Convergence is quadratic for eigenvectors with well-separated eigenvalues. Eigenvalues that are closer together than
the current error form a cluster, within which a step can only restore orthogonality. Shifting a cluster by its mean
gives a small subproblem with well-separated eigenvalues, which is solved recursively.
"""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 12


def compute_refined_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the eigenvalues of a symmetric matrix in descending order, and its unit eigenvectors as columns.

    Each eigenvector's largest-magnitude entry is positive. A repeated eigenvalue gets an arbitrary orthonormal basis.
    """
    if not matrix.any():
        return np.zeros(len(matrix)), np.eye(len(matrix))
    # Scale by a power of two to bring the entries into single-precision range without rounding error.
    exponent = np.frexp(abs(matrix).max())[1]
    scaled = np.ldexp(matrix, -exponent)
    vectors = np.linalg.eigh(scaled.astype(np.float32)).eigenvectors.astype(np.float64)
    tolerance = 64 * len(matrix) * np.finfo(np.float64).eps
    for _ in range(_MAX_ITERATIONS):
        vectors, values, error_bound = refinement_step(scaled, vectors)
        for cluster in _find_eigenvalue_clusters(values, error_bound):
            vectors[:, cluster] = _resolved(
                scaled, vectors[:, cluster], values[cluster].mean()
            )
        if (
            error_bound <= tolerance * abs(values).max()
            and _orthogonality_error(vectors) <= tolerance
        ):
            break
    else:
        raise ArithmeticError(
            f"the eigenvectors did not settle within {_MAX_ITERATIONS} steps"
        )
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    signs = np.sign(vectors[abs(vectors).argmax(axis=0), np.arange(len(values))])
    return np.ldexp(values[order], exponent), (vectors * signs)[:, order]


def refinement_step(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return refined eigenvectors, eigenvalue estimates for the input vectors, and an error bound.

    Eigenvalues that are closer together than the error bound cannot be distinguished.
    """
    residual = np.eye(vectors.shape[1]) - vectors.T @ vectors
    projected = _symmetrize(vectors.T @ matrix @ vectors)
    values = projected.diagonal() / (1 - residual.diagonal())
    error_bound = 2 * (
        np.linalg.norm(projected - np.diag(values))
        + abs(values).max() * np.linalg.norm(residual)
    )
    gaps = values - values[:, None]
    correction = np.divide(
        projected + values * residual,
        gaps,
        out=residual / 2,
        where=abs(gaps) > _cluster_gap_threshold(error_bound),
    )
    return vectors + vectors @ correction, values, error_bound


def _cluster_gap_threshold(error_bound: float) -> float:
    """Return the eigenvalue gap above which clusters are split.

    The threshold is at least 1e-7, because dividing rounding errors by a smaller gap would cause loss of orthogonality.
    """
    return max(error_bound, 1e-7)


def _find_eigenvalue_clusters(
    values: np.ndarray, error_bound: float
) -> list[np.ndarray]:
    order = np.argsort(values)
    clusters = np.split(
        order,
        np.flatnonzero(np.diff(values[order]) > _cluster_gap_threshold(error_bound))
        + 1,
    )
    return [cluster for cluster in clusters if len(cluster) > 1]


def _resolved(matrix: np.ndarray, basis: np.ndarray, shift: float) -> np.ndarray:
    """Rotate the basis of a cluster's subspace into eigenvectors."""
    projected = _symmetrize(basis.T @ (matrix @ basis - shift * basis))
    projected -= np.eye(len(projected)) * projected.diagonal().mean()
    if abs(projected).max() <= np.finfo(np.float64).eps:
        return basis
    return basis @ compute_refined_eigenpairs(projected)[1]


def _orthogonality_error(vectors: np.ndarray) -> float:
    return abs(vectors.T @ vectors - np.eye(len(vectors))).max()


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
