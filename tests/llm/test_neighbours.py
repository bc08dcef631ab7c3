"""Tests comparing Hilbert curve nearest-neighbour search with brute force."""

import math
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from suntally.llm import neighbours
from suntally.llm.codes import PRECISIONS, decode, encode
from suntally.llm.hilbert import hilbert_keys
from suntally.llm.neighbours import nearest_neighbours


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(list(rows), "vec_id long, embedding array<double>")


def compute_recall(result_df, vectors: np.ndarray, k: int = 20) -> float:
    """Validate ranks and scores, then return mean recall@k over the queries (every 20th vector)."""
    rows_by_query = defaultdict(list)
    for row in sorted(result_df.collect()):
        rows_by_query[row.query_id].append(row)
    assert list(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    return hits / k / len(rows_by_query)


def search(spark, vectors: np.ndarray, **options):
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    return nearest_neighbours(
        embeddings_df.filter("vec_id % 20 = 0"), embeddings_df, **options
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2), (12, 1)]
)
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


def test_clustered_vectors_with_varying_norms_need_only_small_search_windows(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    search_radii = []
    original_needed_reach = neighbours._needed_reach
    vectors = rng.normal(size=(100, 32))[rng.integers(100, size=6000)] + rng.normal(
        0, 0.1, (6000, 32)
    )
    vectors *= rng.uniform(0.9, 1.1, (6000, 1)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    monkeypatch.setattr(
        neighbours,
        "_needed_reach",
        lambda *args: search_radii.append(original_needed_reach(*args))
        or search_radii[0],
    )
    assert compute_recall(search(spark, vectors, audited=50), vectors) >= 0.95
    assert search_radii[0] < len(vectors) / 100


@pytest.mark.parametrize("bits", PRECISIONS)
def test_code_size_and_quantisation_error_are_bounded_by_bit_width(bits):
    vectors = np.random.default_rng(0).uniform(-0.1, 0.1, (50, 33))
    codes = encode(vectors, bits)
    assert len(codes[0].as_py()) <= 4 + math.ceil(33 * bits / 8)
    assert np.abs(decode(codes, bits, 33) - vectors).max() <= 0.2 / 2**bits


def test_tight_cluster_uses_higher_precision_codes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=16) + rng.normal(0, 1e-3, (1000, 16))
    assert compute_recall(search(spark, vectors), vectors) >= 0.95


def test_splitting_skewed_duplicate_vectors_preserves_recall(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "_LANE_QUERIES", 8)
    vectors = np.random.default_rng(0).normal(size=(1800, 8))
    vectors[::3] = vectors[0]
    assert compute_recall(search(spark, vectors), vectors) >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1.0, 1.0]),
        (11, [0.0, 2.0]),
        (11, [0.0, 2.0]),
        (12, [2.0]),
        (13, [-1.0, 0.0]),
    ]
    embeddings_df = make_embeddings_df(
        spark, [*enumerate(invalid_vectors), *valid_rows, (None, [9.0, 9.0])]
    ).selectExpr("*", "1 id", "2 score")
    actual = nearest_neighbours(
        embeddings_df.filter("vec_id <= 10"), embeddings_df
    ).collect()
    assert sorted(actual) == [(10, 1, 11, 2), (10, 2, 12, 2), (10, 3, 13, -1)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_empty_result_without_candidates_or_queries(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert (
        nearest_neighbours(embeddings_df.filter("vec_id = 0"), embeddings_df).collect()
        == []
    )
