"""Test eigenvector refinement against known eigenvectors, and whitening against a NumPy reference."""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from suntally.llm import sums
from suntally.llm.eigen import (
    compute_eigenpairs,
    refine_eigenvectors,
    approximate_eigenvectors,
)
from suntally.llm.whitening import fit_whitening, identity_error, moments, whiten
from tests.llm.corpus import with_conflicting_columns

SPECTRA = {
    "apart": np.arange(40, 0, -1.0),
    "graded": 10.0 ** np.linspace(8, -8, 40),
    "closer than single precision": np.concatenate(
        [[5, 3], 1 + 1e-9 * np.arange(20, 0, -1), [0.5, 0.1]]
    ),
    "clusters within a cluster": 1
    + np.array([1, 2e-7 + 1e-13, 2e-7, 1e-7 + 2e-13, 1e-7 + 1e-13, 1e-7, -0.5]),
    "all close": 7 + 1e-10 * np.arange(30, 0, -1),
    "repeated": np.array([4.0, 4, 4, 2, 2, 1, 0, 0, 0]),
    "beyond single precision's range": 1e60 * np.arange(6, 0, -1.0),
    "one": np.array([3.0]),
    "zero": np.zeros(4),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    ).Q
    matrix = basis * eigenvalues @ basis.T
    return (matrix + matrix.T) / 2, basis


def eigenvector_errors(actual: np.ndarray, expected: np.ndarray) -> np.ndarray:
    return np.linalg.norm(
        actual - expected * np.sign((actual * expected).sum(axis=0)), axis=0
    )


def make_embeddings_df(spark, vectors, ids=None, parts: int = 3):
    ids = pa.array(range(len(vectors)) if ids is None else ids, pa.int64())
    arrow_table = pa.table(
        {"vec_id": ids, "embedding": pa.array(list(vectors), pa.list_(pa.float64()))}
    )
    return spark.createDataFrame(arrow_table).repartition(parts)


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision(name):
    matrix, _ = make_matrix_with_spectrum(SPECTRA[name])
    eigenvalues, eigenvectors = compute_eigenpairs(matrix)
    assert (
        np.abs(eigenvectors.T @ eigenvectors - np.eye(len(eigenvalues))).max() < 1e-14
    )
    assert (
        np.abs(matrix @ eigenvectors - eigenvectors * eigenvalues).max()
        <= 1e-14 * SPECTRA[name][0]
    )
    assert np.abs(eigenvalues - SPECTRA[name]).max() <= 1e-14 * SPECTRA[name][0]


def test_refinement_converges_quadratically_from_single_precision():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["apart"][::-1])
    initial_vectors = approximate_eigenvectors(matrix)
    assert eigenvector_errors(initial_vectors, basis).max() > 1e-8
    assert (
        eigenvector_errors(
            refine_eigenvectors(matrix, initial_vectors, np.arange(40)), basis
        ).max()
        < 1e-11
    )


def test_resolves_eigenvalue_cluster_indistinguishable_in_single_precision():
    matrix, basis = make_matrix_with_spectrum(SPECTRA["closer than single precision"])
    assert (
        eigenvector_errors(approximate_eigenvectors(matrix)[:, ::-1], basis).max() > 0.5
    )
    assert eigenvector_errors(compute_eigenpairs(matrix)[1], basis).max() < 1e-5


def test_sum_blocks_handles_more_sources_than_fan_in(spark):
    num_sources, size = 2100, 3
    blocks = pa.Table.from_batches(
        [
            sums.to_blocks(source, source * np.arange(size))
            for source in range(num_sources)
        ]
    )
    assert sums.sum_blocks(spark.createDataFrame(blocks), size).tolist() == [
        n * sum(range(num_sources)) for n in range(size)
    ]


@pytest.mark.parametrize("parts", [1, 7])
def test_whitening_is_numerically_stable_with_large_offset_and_uneven_scales(
    spark, parts
):
    rng = np.random.default_rng(1)
    vectors = (
        1e9
        + rng.normal(size=(1500, 100))
        * np.logspace(2, -1, 100)
        @ make_matrix_with_spectrum(np.ones(100))[1]
    )
    embeddings_df = make_embeddings_df(spark, vectors, parts=parts)
    model = fit_whitening(embeddings_df)
    column = list(map(Fraction, vectors[:, 0]))
    exact_variance = (
        sum(value**2 for value in column) / 1500 - (sum(column) / 1500) ** 2
    )
    assert model.moments.covariance[0, 0] == pytest.approx(
        float(exact_variance), rel=1e-13
    )
    assert (
        len(model.variances) == 100
        and identity_error(whiten(embeddings_df, model)) < 1e-8
    )


def test_integer_sums_are_exact_beyond_64_bits(spark):
    valid_vectors = [[2**63 - 1 - i, -(2**63) + i, i - 3] for i in range(7)]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in (*valid_vectors, [1, None, 3], None)],
        "embedding array<long>",
    )
    assert moments(embeddings_df.coalesce(1))[:2] == (
        7,
        [sum(column) for column in zip(*valid_vectors)],
    )


def test_moments_use_smaller_of_equally_common_dimensions(spark):
    assert moments(
        make_embeddings_df(spark, [[1, 2, 3], [1, 2], [4, 5, 6], [3, 5], [9]])
    )[:2] == (2, [4, 7])


def test_fit_evaluates_each_vector_twice(spark):
    evaluation_count = spark.sparkContext.accumulator(0)

    @arrow_udf("array<double>")
    def count_evaluations(vectors: pa.Array) -> pa.Array:
        evaluation_count.add(len(vectors))
        return vectors

    fit_whitening(
        make_embeddings_df(spark, np.eye(5)).select(
            count_evaluations("embedding").alias("embedding")
        )
    )
    assert evaluation_count.value == 10


def test_whitening_drops_invalid_rows_and_zero_variance_components(spark):
    valid_vectors = [[0, 0, 0.1], [2, 0, 0.1], [2, 0, 0.1], [0, 4, 0.1]]
    invalid_vectors = [
        None,
        [],
        [1, 2],
        [1, None, 3],
        [math.nan, 0, 0],
        [math.inf, 0, 0],
        [1e300, 0, 0],
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, valid_vectors + invalid_vectors, [None, 1, 1, 2, *range(3, 10)]
        )
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'x' AS whitened", "'x' AS vector", "'x' AS pos", "'x' AS col"
    )
    assert moments(embeddings_df).covariance == pytest.approx(
        np.cov(valid_vectors, rowvar=False, bias=True)
    )
    whitened_df = whiten(embeddings_df, fit_whitening(embeddings_df, components=8))
    assert whitened_df.columns == embeddings_df.columns
    actual = np.array([row.whitened for row in whitened_df.collect()])
    assert actual.shape == (4, 2) and np.cov(
        actual, rowvar=False, bias=True
    ) == pytest.approx(np.eye(2))


@pytest.mark.parametrize("vectors", [[], [None], [[0.1, 0.7]], [[0.1, 0.7]] * 49])
def test_zero_variance_input_has_no_components(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    whitened_df = whiten(embeddings_df, fit_whitening(embeddings_df))
    assert [row.whitened for row in whitened_df.collect()] == [
        [] for vector in vectors if vector
    ]
    assert identity_error(whitened_df) == 0
