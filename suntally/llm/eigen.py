"""Mixed-precision symmetric eigendecomposition (Ogita and Aishima, 2018 and 2019).

An approximate basis is computed in single precision, then refined with double-precision matrix products, which
converges quadratically. Refinement cannot separate eigenvectors whose eigenvalues are closer than the initial error.
Each such cluster is shifted to zero, where its gaps are large relative to its values, and solved as a small subproblem.
"""

import numpy as np

_MAX_ITERATIONS = 12
# Eigenvalues are well separated if their gap exceeds this multiple of the initial error, which keeps corrections small.
_SEPARATION = 8


def compute_eigenpairs(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a symmetric matrix's eigenvalues (descending) and unit eigenvectors (as columns) in double precision.

    Signs are normalised so that each vector's largest-magnitude entry is positive.
    """
    vectors = _compute_eigenvectors(
        matrix, noise=4 * np.finfo(np.float64).eps * np.abs(matrix).sum(axis=1).max()
    )
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), range(len(vectors))])
    order = np.argsort(-values, kind="stable")
    return values[order], (vectors * signs)[:, order]


def approximate_eigenvectors(matrix: np.ndarray) -> np.ndarray:
    """Compute the eigenvectors in single precision, ordered by ascending eigenvalue."""
    return np.linalg.eigh(matrix.astype(np.float32)).eigenvectors.astype(np.float64)


def refine_eigenvectors(
    matrix: np.ndarray, vectors: np.ndarray, clusters: np.ndarray
) -> np.ndarray:
    """Apply one refinement step. Vectors with the same label in ``clusters`` are only orthogonalised."""
    residual, projected, values = _compute_error_terms(matrix, vectors)
    separated = clusters[:, None] != clusters
    correction = np.divide(
        projected + values * residual,
        values - values[:, None],
        out=residual / 2,
        where=separated,
    )
    return vectors + vectors @ correction


def _compute_error_terms(
    matrix: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the orthonormality residual, the matrix projected onto ``vectors``, and the eigenvalue estimates."""
    residual = np.eye(vectors.shape[1]) - vectors.T @ vectors
    projected = vectors.T @ matrix @ vectors
    return (
        residual,
        (projected + projected.T) / 2,
        projected.diagonal() / (1 - residual.diagonal()),
    )


def _compute_eigenvectors(matrix: np.ndarray, noise: float) -> np.ndarray:
    """Return an orthonormal basis that diagonalises the matrix to within the tolerance ``noise``."""
    if _max_off_diagonal(matrix) <= noise:
        return np.eye(len(matrix))
    scale = np.abs(matrix).max()
    matrix, noise = matrix / scale, noise / scale
    vectors = approximate_eigenvectors(matrix)
    residual, projected, values = _compute_error_terms(matrix, vectors)
    error = np.linalg.norm(projected - np.diag(values)) + np.abs(
        values
    ).max() * np.linalg.norm(residual)
    min_gap = _SEPARATION * max(error, np.finfo(np.float32).eps)
    clusters = np.cumsum(np.diff(values, prepend=values[0]) > min_gap)

    for _ in range(_MAX_ITERATIONS):
        vectors = refine_eigenvectors(matrix, vectors, clusters)
        for cluster in np.flatnonzero(np.bincount(clusters) > 1):
            basis = vectors[:, clusters == cluster]
            shift = values[clusters == cluster].mean()
            block = basis.T @ (matrix @ basis - shift * basis)
            centred = (block + block.T) / 2 - block.diagonal().mean() * np.eye(
                len(block)
            )
            vectors[:, clusters == cluster] = basis @ _compute_eigenvectors(
                centred, noise
            )
        residual, projected, values = _compute_error_terms(matrix, vectors)
        if max(_max_off_diagonal(projected), np.abs(residual).max()) <= noise:
            break
    return vectors


def _max_off_diagonal(matrix: np.ndarray) -> float:
    return np.abs(matrix - np.diag(matrix.diagonal())).max()
