"""A second-order factorisation machine (Rendle, 2010) over sparse rows."""

from typing import NamedTuple

import numpy as np

from suntally.llm.arrays import group_offsets, group_sums, group_ids, places, sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix in which row ``i`` consists of the next ``counts[i]`` entries of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    counts: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        counts = self.counts[row_indices]
        entry_indices = np.repeat(
            group_offsets(self.counts)[row_indices], counts
        ) + places(counts)
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], counts
        )


def predict_margins(parameters: np.ndarray, rows: SparseRows) -> np.ndarray:
    """Return the log-odds of each row. ``parameters`` holds each column's weight followed by its latent factors.

    Each pair of columns interacts through the inner product of their factors. The sum over all pairs is computed in
    linear time as half the difference between the square of the sum and the sum of the squares.
    """
    return _forward(parameters, rows)[0]


def fit_factorisation_machine(
    rows: SparseRows,
    labels: np.ndarray,
    width: int,
    rank: int,
    steps: int,
    learning_rate: float = 0.05,
    batch_rows: int = 16,
) -> np.ndarray:
    """Fit parameters for ``width`` columns with ``steps`` iterations of AdaGrad on the logistic loss."""
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.01, (width, 1 + rank)).astype(np.float32)
    squared_grad_sums = np.full_like(parameters, 0.1)
    for batch_indices in np.resize(np.arange(len(labels)), (steps, batch_rows)):
        batch = rows.take(batch_indices)
        margins, terms, sums = _forward(parameters, batch)
        row_ids = group_ids(batch.counts)
        entry_grads = sums.take(row_ids, axis=0) - terms
        entry_grads[:, 0] = 1
        entry_grads *= (
            (sigmoid(margins) - labels[batch_indices])[row_ids] * batch.values
        )[:, None]

        active_columns, inverse_indices = np.unique(batch.columns, return_inverse=True)
        gradient = np.column_stack(
            [np.bincount(inverse_indices, grads) for grads in entry_grads.T]
        )
        squared_grad_sums[active_columns] += gradient**2
        parameters[active_columns] -= (
            learning_rate * gradient / np.sqrt(squared_grad_sums[active_columns])
        )
    return parameters


def _forward(
    parameters: np.ndarray, rows: SparseRows
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms = parameters.take(rows.columns, axis=0) * rows.values[:, None]
    sums = group_sums(terms, rows.counts)
    sum_of_squares = group_sums(
        np.einsum("ij,ij->i", terms[:, 1:], terms[:, 1:]), rows.counts, np.float64
    )
    return (
        sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - sum_of_squares),
        terms,
        sums,
    )
