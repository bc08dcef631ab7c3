"""Approximate nearest neighbour search over household load profiles, avoiding an all-pairs comparison.

Randomly sampled profiles serve as pivots, and each profile is assigned to the Voronoi cell of its nearest pivot.
Pivots follow the data density, so cells stay balanced. Each query probes the cells of its nearest pivots. The
number of probes is calibrated against an exact search on a small sample.
"""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    expr,
    pandas_udf,
    percentile,
    row_number,
    xxhash64,
)

from suntally.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)

# Limits on the data sent to each task (at most 6 MB of pivots) and on how much a task compares at once.
MAX_PIVOTS = 32_768
AUDIT_SAMPLE_SIZE = 256
QUERIES_PER_PARTITION = 50_000
DISTANCE_BATCH_SIZE = 2_000_000


def find_similar_sites(
    profiles: DataFrame, num_neighbours: int = 5, recall: float = 0.99
) -> DataFrame:
    """Return the ``num_neighbours`` nearest other sites per site, ranked by ``place``, at roughly the given ``recall``.

    Identical profiles are deduplicated and queried once. Each keeps only as many candidate sites as can appear
    in a result.
    """
    k = num_neighbours + 1
    profiles = checkpoint(profiles.select("site_id", "profile"))
    distinct_profiles = checkpoint(
        _top_k_per_key(profiles, "profile", ["site_id"], k)
        .groupBy("profile")
        .agg(
            F.min("site_id").alias("shape_id"),
            collect_list("site_id").alias("site_ids"),
        )
    )
    candidates = _search_cells(distinct_profiles, k, recall).withColumn(
        "neighbour_id", explode("site_ids")
    )
    neighbours = (
        _top_k_per_key(candidates, "shape_id", ["distance", "neighbour_id"], k)
        .groupBy("shape_id")
        .agg(
            expr("sort_array(collect_list(struct(distance, neighbour_id))) AS nearest")
        )
        .join(distinct_profiles, "shape_id")
    )
    other_sites_sql = f"slice(filter(nearest, other -> other.neighbour_id <> site_id), 1, {num_neighbours})"
    return (
        profiles.join(neighbours, "profile")
        .selectExpr("site_id", f"posexplode({other_sites_sql}) AS (position, other)")
        .selectExpr(
            "site_id", "position + 1 AS place", "other.neighbour_id", "other.distance"
        )
    )


def _top_k_per_key(df: DataFrame, key: str, order: list[str], k: int) -> DataFrame:
    rank = row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", rank).where(col("place") <= k)


def _search_cells(profiles: DataFrame, k: int, recall: float) -> DataFrame:
    """Return each distinct profile's ``k`` nearest neighbours in every cell it probes."""
    num_profiles = profiles.count()
    num_cells = min(math.ceil(math.sqrt(num_profiles)), MAX_PIVOTS)
    sampled_rows = (
        profiles.orderBy(xxhash64("shape_id"))
        .select("profile")
        .take(num_cells + AUDIT_SAMPLE_SIZE)
    )
    sample = np.array([row.profile for row in sampled_rows])
    pivots = sample[:num_cells]
    # Every cell contains its own pivot, so probing k cells always yields enough candidates.
    num_probes = k
    if num_cells > k:
        num_probes = max(
            k, _estimate_probe_count(profiles, pivots, sample[num_cells:], k, recall)
        )
    num_salts = max(
        1,
        math.ceil(
            num_probes * num_profiles / max(num_cells, 1) / QUERIES_PER_PARTITION
        ),
    )

    @pandas_udf("array<int>")
    def find_nearest_cells(profile: pd.Series) -> pd.Series:
        return pd.Series(list(_nearest_indices(np.stack(profile), pivots, num_probes)))

    def search_cell(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or candidates.empty:
            return pd.DataFrame()
        points = np.stack(queries["profile"])
        targets = np.stack(candidates["profile"])
        return pd.concat(
            pd.DataFrame(
                {
                    "shape_id": queries["shape_id"],
                    "site_ids": candidates["site_ids"].to_numpy()[indices],
                    "distance": np.linalg.norm(points - targets[indices], axis=1),
                }
            )
            for indices in _nearest_indices(points, targets, k).T
        )

    indexed_df = checkpoint(profiles.withColumn("cells", find_nearest_cells("profile")))
    salt = f"pmod(hash(shape_id), {num_salts}) AS part"
    all_salts = f"explode(sequence(0, {num_salts - 1})) AS part"
    queries = indexed_df.selectExpr(
        "explode(cells) AS cell", salt, "shape_id", "profile"
    )
    candidates = indexed_df.selectExpr(
        "cells[0] AS cell", all_salts, "site_ids", "profile"
    )
    return (
        queries.groupBy("cell", "part")
        .cogroup(candidates.groupBy("cell", "part"))
        .applyInPandas(
            search_cell, "shape_id bigint, site_ids array<bigint>, distance double"
        )
    )


def _estimate_probe_count(
    profiles: DataFrame, pivots: np.ndarray, queries: np.ndarray, k: int, recall: float
) -> int:
    """Return the number of cells the sample ``queries`` must probe to reach the target ``recall``."""
    cell_ranks = (
        _nearest_indices(queries, pivots, len(pivots)).argsort(axis=1).astype(np.int32)
    )

    def find_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids = np.arange(len(queries))
        for batch in batches:
            targets = np.stack(batch["profile"])
            for indices in _nearest_indices(queries, targets, k).T:
                cells = _nearest_indices(targets[indices], pivots, 1)[:, 0]
                distances = np.linalg.norm(queries - targets[indices], axis=1)
                probe_counts = cell_ranks[query_ids, cells] + 1
                yield pd.DataFrame(
                    {
                        "auditee": query_ids,
                        "distance": distances,
                        "probes": probe_counts,
                    }
                )

    candidates = profiles.select("profile").mapInPandas(
        find_candidates, "auditee int, distance double, probes int"
    )
    (num_probes,) = (
        _top_k_per_key(candidates, "auditee", ["distance"], k)
        .select(ceil(percentile("probes", recall)))
        .first()
    )
    return num_probes


def _nearest_indices(points: np.ndarray, targets: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of up to ``k`` nearest targets for each point, ordered by distance."""
    k = min(k, len(targets))
    batch_size = max(1, DISTANCE_BATCH_SIZE // len(targets))
    centroid = targets.mean(axis=0)
    points = points - centroid
    targets = targets - centroid
    squared_norms = (targets**2).sum(axis=1)
    results = []
    for start in range(0, len(points), batch_size):
        # Squared distances minus a per-point constant, which does not affect the ranking.
        scores = squared_norms - 2 * points[start : start + batch_size] @ targets.T
        indices = scores.argpartition(k - 1, axis=1)[:, :k]
        results.append(
            np.take_along_axis(
                indices, np.take_along_axis(scores, indices, 1).argsort(axis=1), 1
            )
        )
    return np.concatenate(results).astype(np.int32)
