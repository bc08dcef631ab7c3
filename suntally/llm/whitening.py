"""PCA whitening: centre embeddings, project them onto their principal axes, and scale each axis to unit variance.

Fitting makes two distributed passes, one for the mean and one for the products of the centred values, so a large
common offset causes no loss of precision. Only the covariance matrix, whose size depends on the dimension, is
collected, and ``eigen`` decomposes it locally. Vectors are never shuffled.

A vector is valid unless it is null or empty, contains a null or a value whose square is not finite, or does not have
the most common length. Duplicate rows are counted each time, and ids are ignored.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, desc, struct
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from suntally.llm.arrays import group_offsets, group_sums
from suntally.llm.eigen import compute_eigenpairs
from suntally.llm.sums import BLOCK_SCHEMA, to_blocks, sum_blocks

_MAX_VALUE = 1e140
# Axes with less than this fraction of the largest variance contain only rounding error and are dropped.
_MIN_VARIANCE = 1e-12


class Moments(NamedTuple):
    """Vector count, per-dimension sums (exact for integers), and population covariance."""

    count: int
    sums: list[int] | list[float]
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([total / self.count for total in self.sums])


class WhiteningModel(NamedTuple):
    """Fitted moments, principal axes as unit column vectors, and their variances in descending order."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each axis."""
        return self.variances / self.moments.covariance.trace()


def moments(embeddings: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors. If there are none, the count is 0 and there are no dimensions."""
    vectors_df = embeddings.select(col(column).alias("vector"))
    stats = Moments(*_count_and_sums(vectors_df), np.zeros((0, 0)))
    return (
        stats._replace(
            covariance=_compute_covariance(vectors_df, stats.mean, stats.count)
        )
        if stats.count
        else stats
    )


def fit_whitening(
    embeddings: DataFrame, components: int | None = None, column: str = "embedding"
) -> WhiteningModel:
    """Fit a whitening model with the top ``components`` principal axes, or all axes by default.

    Zero-variance axes are dropped, so fewer than two distinct vectors yield no axes. Repeated eigenvalues get
    an arbitrary orthonormal basis of their eigenspace.
    """
    stats = moments(embeddings, column)
    if not stats.count:
        return WhiteningModel(stats, np.zeros((0, 0)), np.zeros(0))
    variances, axes = compute_eigenpairs(stats.covariance)
    noise_floor = np.square(np.spacing(stats.mean)).sum()
    component_idx = np.flatnonzero(
        variances > max(variances[0] * _MIN_VARIANCE, noise_floor)
    )[:components]
    return WhiteningModel(stats, axes[:, component_idx], variances[component_idx])


def whiten(
    embeddings: DataFrame, model: WhiteningModel, column: str = "embedding"
) -> DataFrame:
    """Add or replace the ``whitened`` array column, dropping rows with invalid vectors."""
    mean = model.moments.mean
    projection = model.axes / np.sqrt(model.variances)
    broadcast_projection = embeddings.sparkSession.sparkContext.broadcast(projection)

    @arrow_udf("array<double>")
    def whiten_udf(vectors: pa.Array) -> pa.Array:
        is_valid = _valid_lengths(vectors) == len(mean)
        values = (
            _to_matrix(vectors, is_valid, len(mean)) - mean
        ) @ broadcast_projection.value
        offsets = pa.array(group_offsets(is_valid * values.shape[1]), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, values.ravel(), mask=pa.array(~is_valid)
        )

    return embeddings.withColumn(
        "whitened", whiten_udf.asNondeterministic()(column)
    ).where("whitened IS NOT NULL")


def identity_error(whitened_df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between a column's covariance and the identity matrix, or 0 if empty."""
    covariance = moments(whitened_df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _valid_lengths(vectors: pa.Array) -> np.ndarray:
    """Return each vector's length, or -1 if it is null, is empty or contains an invalid value."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    invalid_counts = group_sums(
        ~(np.abs(values, dtype=np.float64) < _MAX_VALUE), lengths
    )
    return np.where(invalid_counts | (lengths == 0), -1, lengths)


def _to_matrix(vectors: pa.Array, mask: np.ndarray, length: int) -> np.ndarray:
    return vectors.filter(mask).flatten().to_numpy().reshape(mask.sum(), length)


def _count_and_sums(vectors_df: DataFrame) -> tuple[int, list[int] | list[float]]:
    """Return the count and sums of the vectors with the most common length. All lengths are aggregated in one pass."""
    is_integral = isinstance(
        vectors_df.schema["vector"].dataType.elementType, IntegralType
    )
    int_fields = dict.fromkeys(["length", "count", "dimension"], pa.int64())
    schema = pa.schema(
        int_fields | {"total": pa.decimal128(38) if is_integral else pa.float64()}
    )

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = _valid_lengths(batch["vector"])
            for length in np.unique(lengths[lengths > 0]).tolist():
                values = _to_matrix(batch["vector"], lengths == length, length)
                totals = (
                    _exact_sums(values)
                    if is_integral
                    else values.sum(axis=0, dtype=np.float64)
                )
                yield pa.record_batch(
                    [[length] * length, [len(values)] * length, range(length), totals],
                    schema,
                )

    partials_df = vectors_df.mapInArrow(sum_batches, from_arrow_schema(schema))
    sums_df = partials_df.groupBy("length", "dimension").agg(
        *(F.sum(name).alias(name) for name in ("count", "total"))
    )
    by_length_df = sums_df.groupBy("length", "count").agg(
        collect_list(struct("dimension", "total")).alias("totals")
    )
    most_common = by_length_df.orderBy(desc("count"), "length").first()
    if most_common is None:
        return 0, []
    return most_common["count"], [
        int(total) if is_integral else total
        for _, total in sorted(most_common["totals"])
    ]


def _exact_sums(values: np.ndarray) -> list[int]:
    """Return exact integer column sums. The upper and lower 32 bits are summed separately to avoid overflow."""
    values = values.astype(np.int64, copy=False)
    upper, lower = (
        half.sum(axis=0).astype(object) for half in (values >> 32, values & 0xFFFFFFFF)
    )
    return ((upper << 32) + lower).tolist()


def _compute_covariance(
    vectors_df: DataFrame, mean: np.ndarray, count: int
) -> np.ndarray:
    """Compute the population covariance, also summing the centred values to correct for rounding error in the mean."""
    dim = len(mean)

    def sum_products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((dim + 1, dim))
        for batch in batches:
            centred = (
                _to_matrix(batch["vector"], _valid_lengths(batch["vector"]) == dim, dim)
                - mean
            )
            sums[:-1] += centred.T @ centred
            sums[-1] += centred.sum(axis=0)
        yield to_blocks(TaskContext.get().partitionId(), sums)

    means = (
        sum_blocks(
            vectors_df.mapInArrow(sum_products, BLOCK_SCHEMA), (dim + 1) * dim
        ).reshape(-1, dim)
        / count
    )
    return means[:-1] - np.outer(means[-1], means[-1])
