"""Approximate nearest neighbour search by inner product, using windows on several shifted Hilbert curves.

An extra coordinate maps all vectors onto a sphere, where maximum inner product is equivalent to minimum distance.
For each curve, queries and candidates are ordered together in a range-partitioned sort. Each query is scored against
the candidates in a window around its position on each curve, and the top results are merged. The window search only
shuffles quantised codes. It produces a shortlist of 2k candidates per query, reranked with the original vectors.

Window size and quantisation precision depend on the data, so both are tuned to a target recall against exact results
for a bounded sample of queries. Clustered vectors only need narrow windows. As with any index, unstructured vectors
require scanning much of the table.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_max,
    array_min,
    arrays_zip,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    percentile,
    pmod,
    posexplode,
    sequence,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from suntally.llm.arrays import to_list_array
from suntally.llm.codes import LOSSLESS, PRECISIONS, decode, encode
from suntally.llm.hilbert import fit_curves
from suntally.operators.groups import aggregate_by_key
from suntally.session import (
    NARROW_ROW_BYTES,
    broadcast_if_small,
    create_local_dataframe,
    materialize,
)

# Number of vectors sampled to centre and scale the curves. All vectors are still indexed.
FIT_SAMPLE_SIZE = 2048
# A task scores one candidate block, sized to the window within these limits, against one query shard (``lane``).
_SMALLEST_BLOCK = 32
_LARGEST_BLOCK = 16_384
_LANE_QUERIES = 8192
# Number of scores computed per batch, and the fixed-point scale used to round them.
_SCORES_AT_ONCE, _SCORE_STEPS = 1 << 20, 1 << 37
# Minimum shortlist recall that the quantised codes must achieve.
_SHORTLIST_RECALL = 0.99
_SEARCH_RESULT_SCHEMA = "query_id long, vec_ids array<long>, scores array<long>"


class _VectorSpace(NamedTuple):
    """Encoding parameters: maximum ``dimensions``, maximum candidate norm and candidate precision in ``bits``."""

    dimensions: int
    radius: float
    bits: int = LOSSLESS

    def scaled(self, vectors: pa.Array | pa.ChunkedArray, asks: bool) -> np.ndarray:
        """Scale queries (``asks``) to unit norm, or candidates to a norm of at most 1. Rankings are unchanged."""
        vectors = (
            vectors.combine_chunks()
            if isinstance(vectors, pa.ChunkedArray)
            else vectors
        )
        matrix = np.zeros((len(vectors), self.dimensions))
        matrix[
            np.arange(self.dimensions) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten().to_numpy()
        return matrix / np.maximum(
            np.linalg.norm(matrix, axis=1, keepdims=True) if asks else self.radius,
            1e-150,
        )

    def bits_of(self, asks: bool) -> int:
        """Return the code precision. Queries (``asks``) are few, so they use the next higher precision."""
        return next(
            (bits for bits in PRECISIONS if asks and bits > self.bits), self.bits
        )

    def coded(self, points: pa.Table | pa.RecordBatch, asks: bool) -> pa.Table:
        return pa.table(
            {
                "id": points["id"],
                "code": encode(self.scaled(points["vector"], asks), self.bits_of(asks)),
            }
        )


def nearest_neighbours(
    queries_df: DataFrame,
    vectors_df: DataFrame,
    k: int = 20,
    curves: int = 8,
    recall: float = 0.97,
    audited: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's approximate top ``k`` neighbours.

    Both inputs need ``vec_id`` and ``embedding``, and a query never matches its own id. The score is the exact inner
    product in double precision, with ties broken by the smaller id. Rows are dropped if the id or vector is null, or
    the vector is empty, zero or contains a null or non-finite value. Duplicate rows count once, shorter vectors are
    zero-padded, and other columns are ignored. Windows are tuned to ``recall`` on a sample of ``audited`` queries.
    """
    valid_queries_df = _select_valid_vectors(queries_df)
    candidates_df = _select_valid_vectors(vectors_df)
    squared_norm = when(~col("asks"), _inner_product("vector", "vector"))
    points_df = valid_queries_df.withColumn("asks", lit(True)).union(
        candidates_df.withColumn("asks", lit(False))
    )
    space = _VectorSpace(
        *points_df.agg(F.max(F.size("vector")), sqrt(F.max(squared_norm))).first()
    )
    query_sample = _sample_points(valid_queries_df, audited)
    if space.radius is None or not len(query_sample):
        return create_local_dataframe(
            vectors_df.sparkSession,
            [],
            "query_id long, rank int, vec_id long, score double",
        )

    ground_truth_df = materialize(
        _brute_force_search(query_sample, candidates_df, space, k)
    )
    space = space._replace(
        bits=_choose_code_bits(
            query_sample, candidates_df, space, ground_truth_df, 2 * k
        )
    )
    encoded_df = materialize(
        _encode_points(valid_queries_df, candidates_df, space, curves)
    )
    num_candidates = encoded_df.filter("NOT asks").count()
    positions_df = _compute_curve_positions(
        encoded_df.select("id", "asks", posexplode("keys").alias("curve", "key")),
        num_candidates,
    )
    window_radius = max(_needed_reach(ground_truth_df, positions_df, recall), k + 1)
    shortlist_df = _merge_top_k(
        _search_windows(
            encoded_df.drop("keys"),
            positions_df,
            num_candidates,
            window_radius,
            space,
            2 * k,
        ),
        2 * k,
    )
    return _merge_top_k(
        _rescore_shortlist(shortlist_df, valid_queries_df, candidates_df), k
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    # The NaN check also drops arrays with a null element, for which array_contains returns null.
    max_abs = greatest(array_max("embedding"), -array_min("embedding"))
    is_finite = ~array_contains("embedding", math.nan) & (max_abs < math.inf)
    valid_df = df.filter(col("vec_id").isNotNull() & is_finite & (max_abs > 0))
    return valid_df.select(
        col("vec_id").cast("long").alias("id"), col("embedding").alias("vector")
    )


def _inner_product(one: str, other: str) -> Column:
    products = zip_with(one, other, lambda left, right: left.cast("double") * right)
    return aggregate(
        products, lit(0.0), lambda acc, product: acc + coalesce(product, lit(0.0))
    )


def _sample_points(points_df: DataFrame, sample_size: int) -> pa.Table:
    """Collect the ``sample_size`` points with the smallest id hashes. Only ids pass through the selecting task."""
    ids_df = points_df.select("id").orderBy(xxhash64("id")).limit(sample_size)
    return (
        points_df.join(broadcast(ids_df), "id", "left_semi")
        .dropDuplicates(["id"])
        .toArrow()
        .sort_by("id")
    )


def _encode_points(
    queries_df: DataFrame,
    candidates_df: DataFrame,
    space: _VectorSpace,
    num_curves: int,
) -> DataFrame:
    """Compute the quantised ``code`` and Hilbert ``keys`` (one per curve) for each query and candidate."""

    def project_to_sphere(vectors: pa.Array, asks: bool) -> np.ndarray:
        matrix = space.scaled(vectors, asks)
        return np.column_stack(
            [matrix, np.sqrt(np.maximum(1 - (matrix**2).sum(axis=1), 0))]
        )

    def encode_batches(
        asks: bool, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = to_list_array(
                curves.keys(project_to_sphere(batch["vector"], asks)).ravel(),
                np.full(len(batch), num_curves),
            )
            yield from space.coded(batch, asks).append_column("keys", keys).to_batches()

    curves = fit_curves(
        project_to_sphere(
            _sample_points(candidates_df, FIT_SAMPLE_SIZE)["vector"], False
        ),
        num_curves,
    )
    encoded_queries_df, encoded_candidates_df = (
        df.mapInArrow(
            partial(encode_batches, asks), "id long, code binary, keys array<long>"
        ).withColumn("asks", lit(asks))
        for df, asks in (
            (queries_df.dropDuplicates(["id"]), True),
            (candidates_df, False),
        )
    )
    return encoded_queries_df.union(encoded_candidates_df)


def _compute_curve_positions(keys: DataFrame, size: int) -> DataFrame:
    """Compute each point's ``position``: the number of candidates before it on the curve. Ties are broken by id."""

    def add_local_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            is_candidate = ~batch["asks"].to_numpy(zero_copy_only=False)
            partition_ids = np.full(len(batch), TaskContext.get().partitionId())
            yield batch.append_column("part", partition_ids).append_column(
                "within", offset + is_candidate.cumsum() - is_candidate
            )
            offset += is_candidate.sum()

    sort_cols = ["curve", "key", desc("asks"), "id"]
    sorted_df = (
        keys.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols).drop("key")
    )
    numbered_df = materialize(
        sorted_df.mapInArrow(
            add_local_positions,
            "id long, asks boolean, curve int, part long, within long",
        )
    )

    # Collects only one row per range partition.
    partitions = (
        numbered_df.groupBy("part")
        .agg(count_if(~col("asks")).alias("count"))
        .toArrow()
        .sort_by("part")
    )
    counts = partitions["count"].to_numpy()
    offsets_df = keys.sparkSession.createDataFrame(
        pa.table({"part": partitions["part"], "start": counts.cumsum() - counts})
    )
    position = col("start") + col("within") - col("curve").cast("long") * size
    return numbered_df.join(broadcast(offsets_df), "part").select(
        "id", "asks", "curve", position.alias("position")
    )


def _brute_force_search(
    audit: pa.Table, candidates_df: DataFrame, space: _VectorSpace, k: int
) -> DataFrame:
    """Score all candidates by their codes and return the top ``k`` for each sampled query."""
    encoded_queries = space.coded(audit, True)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _LARGEST_BLOCK):
                yield _top_k_in_block(
                    encoded_queries,
                    space.coded(batch[start : start + _LARGEST_BLOCK], False),
                    space,
                    k,
                )

    return _merge_top_k(
        _explode_results(candidates_df.mapInArrow(search, _SEARCH_RESULT_SCHEMA)), k
    )


def _choose_code_bits(
    audit: pa.Table,
    candidates_df: DataFrame,
    space: _VectorSpace,
    truth: DataFrame,
    shortlist_size: int,
) -> int:
    """Return the lowest precision that meets the shortlist recall target. Tight clusters need more bits."""
    min_hits = _SHORTLIST_RECALL * truth.count()
    for bits in PRECISIONS[:-1]:
        shortlist_df = _brute_force_search(
            audit, candidates_df, space._replace(bits=bits), shortlist_size
        )
        if (
            truth.join(shortlist_df, ["query_id", "vec_id"], "left_semi").count()
            >= min_hits
        ):
            return bits
    return LOSSLESS


def _needed_reach(truth: DataFrame, positions: DataFrame, recall: float) -> int:
    """Return the window radius that covers a ``recall`` fraction of the true neighbours on at least one curve."""
    queries_df = positions.filter("asks").select(
        col("id").alias("query_id"), "curve", col("position").alias("origin")
    )
    candidates_df = positions.filter("not asks").select(
        col("id").alias("vec_id"), "curve", "position"
    )
    pairs_df = candidates_df.join(
        broadcast(queries_df.join(broadcast(truth), "query_id")), ["vec_id", "curve"]
    )
    gaps_df = pairs_df.groupBy("query_id", "vec_id").agg(
        F.min(F.abs(col("position") - col("origin"))).alias("gap")
    )
    return math.ceil(gaps_df.agg(percentile("gap", recall)).first()[0] or 0)


def _search_windows(
    points_df: DataFrame,
    positions: DataFrame,
    size: int,
    window_radius: int,
    space: _VectorSpace,
    k: int,
) -> DataFrame:
    """Return each query's top ``k`` per block that its windows overlap. Hot blocks are salted to limit skew."""
    block_size = min(max(window_radius, _SMALLEST_BLOCK), _LARGEST_BLOCK)
    extent = when(col("asks"), window_radius).otherwise(0)
    first_block = floor(greatest(col("position") - extent, lit(0)) / block_size)
    last_block = floor(least(col("position") + extent, lit(size - 1)) / block_size)
    curve_offset = col("curve").cast("long") * (size // block_size + 1)
    block = explode(sequence(curve_offset + first_block, curve_offset + last_block))
    assignments_df = positions.select("id", "asks", block.alias("block"))

    salt_counts_df = aggregate_by_key(
        assignments_df.filter("asks"), "block", lanes=ceil(count("*") / _LANE_QUERIES)
    )
    query_salt = array(pmod(xxhash64("id"), "lanes"))
    all_salts = sequence(lit(0), col("lanes") - 1)
    salt = explode(when(col("asks"), query_salt).otherwise(all_salts))
    salted_df = (
        assignments_df.join(salt_counts_df, "block")
        .select("id", "asks", "block", salt.alias("lane"))
        .join(points_df, ["id", "asks"])
    )

    def search(group: pa.Table) -> pa.Table:
        is_query = group["asks"].to_numpy()
        return pa.table(
            _top_k_in_block(group.filter(is_query), group.filter(~is_query), space, k)
        )

    return _explode_results(
        salted_df.groupBy("block", "lane").applyInArrow(search, _SEARCH_RESULT_SCHEMA)
    )


def _top_k_in_block(
    encoded_queries: pa.Table, block: pa.Table, space: _VectorSpace, k: int
) -> pa.RecordBatch:
    """Return the top ``k`` candidates in a block for each query, scored by their codes.

    Floating-point error in a matrix product depends on row position, so scores are rounded to fixed point. This gives
    duplicates equal scores and leaves the low digits free for the candidate index, so ties go to the smaller id.
    """
    query_ids, (ids, unique_indices) = encoded_queries["id"].to_numpy(), np.unique(
        block["id"], return_index=True
    )
    queries = (
        decode(encoded_queries["code"], space.bits_of(asks=True), space.dimensions)
        * _SCORE_STEPS
    )
    vectors = decode(block["code"], space.bits, space.dimensions)[unique_indices]
    top_keys = []
    for batch_indices in np.array_split(
        np.arange(len(queries)), 1 + len(queries) * len(ids) // _SCORES_AT_ONCE
    ):
        sort_keys = np.rint(queries[batch_indices] @ vectors.T) * -len(ids) + np.arange(
            len(ids)
        )
        # Take k + 1 in case the query matches itself.
        top_keys.append(
            np.sort(np.partition(sort_keys, min(k, len(ids) - 1))[:, : k + 1])
        )
    neg_scores, indices = np.divmod(np.concatenate(top_keys).astype(np.int64), len(ids))
    keep_mask = ids[indices] != query_ids[:, None]
    keep_mask &= keep_mask.cumsum(axis=1) <= k
    list_columns = (
        to_list_array(values[keep_mask], keep_mask.sum(axis=1))
        for values in (ids[indices], -neg_scores)
    )
    return pa.record_batch(
        [pa.array(query_ids), *list_columns], ["query_id", "vec_ids", "scores"]
    )


def _explode_results(results_df: DataFrame) -> DataFrame:
    return results_df.select(
        "query_id", inline(arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )


def _rescore_shortlist(
    shortlist_df: DataFrame, queries_df: DataFrame, candidates_df: DataFrame
) -> DataFrame:
    """Score shortlisted pairs exactly. Pairs and queries are broadcast if small, to avoid shuffling candidates."""
    pairs_df = broadcast_if_small(shortlist_df.select("query_id", "vec_id"))
    query_vectors_df = broadcast_if_small(
        queries_df.toDF("query_id", "query"),
        weight=1 + 8 * F.size("query") / NARROW_ROW_BYTES,
    )
    joined_df = (
        candidates_df.toDF("vec_id", "vector")
        .join(pairs_df, "vec_id")
        .join(query_vectors_df, "query_id")
    )
    return joined_df.groupBy("query_id", "vec_id").agg(
        F.max(_inner_product("query", "vector")).alias("score")
    )


def _merge_top_k(pairs_df: DataFrame, k: int) -> DataFrame:
    rank = dense_rank().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
        .distinct()
    )
