"""Simplification of daily power curves with the Douglas-Peucker algorithm (Douglas and Peucker, 1973).

Each segment is split at the point farthest from the line between its endpoints (the earliest on a tie) until all
points are within tolerance. The result is exact regardless of input size.

On a periodic curve each split separates only a few points, so rescanning all points for every split would take
quadratic time. However, the point in a chunk farthest from a line is a vertex of the chunk's convex hull. A chunk
that has not been split yet is therefore represented by a few points, both within a task and across the cluster.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    struct,
)

from suntally.functions.clock import from_micros, to_micros
from suntally.operators.ordering import with_blocks, with_running_aggregates
from suntally.operators.ranges import with_day
from suntally.operators.shuffles import estimate_num_partitions
from suntally.schemas import SITE_DAY
from suntally.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# "stretch" identifies a segment by the position of its first point on the curve. Segments include both endpoints.
SEGMENT_KEY = [*SITE_DAY, "stretch"]
# Chunk size and number of convex hull pruning passes within a task. Neither affects the result.
_RUN_POINTS, _HULL_SWEEPS = 256, 8


def compress_power_curves(
    inverter: DataFrame, tolerance_w: int = 100, task_rows: int = 200_000
) -> DataFrame:
    """Return the readings needed to linearly interpolate each site's daily curve to within ``tolerance_w``.

    The first and last readings of each day are always kept. A task holds at most ``task_rows`` readings of one
    segment, plus two per distinct power value.
    """
    curves = (
        with_day(inverter)
        .filter("power_ac IS NOT NULL")
        .select(*SITE_DAY, "sample", "power_ac")
    )
    points = curves.withColumns(
        {"at": to_micros("sample"), "stretch": lit(0).cast("long")}
    )
    boundary_rows = max(task_rows // 2, 1)
    oversized = _find_oversized_segments(points, 2 * boundary_rows)
    if oversized.isEmpty():
        simplified = _simplify_single_pass(points, tolerance_w)
    else:
        simplified = _simplify_single_pass(
            points.join(oversized, SEGMENT_KEY, "left_anti"), tolerance_w
        )
        simplified = simplified.union(
            _simplify_multi_pass(
                points.join(oversized, SEGMENT_KEY, "left_semi"),
                oversized,
                boundary_rows,
                tolerance_w,
            )
        )
    return simplified.select("site_id", from_micros("at").alias("sample"), "power_ac")


def _find_oversized_segments(points: DataFrame, task_rows: int) -> DataFrame:
    return materialize(
        points.groupBy(*SEGMENT_KEY)
        .agg(count("*").alias("size"))
        .filter(col("size") > task_rows)
    )


def _simplify_single_pass(points: DataFrame, tolerance_w: int) -> DataFrame:
    return _simplify_segments(
        points.withColumn("sealed", lit(False)), tolerance_w, "site_id"
    ).drop("sealed")


def _simplify_multi_pass(
    curves: DataFrame, oversized: DataFrame, boundary_rows: int, tolerance_w: int
) -> DataFrame:
    """Simplify in passes, each splitting within ``boundary_rows`` of a segment's ends until it splits the interior."""
    position_agg = {"place": (F.sum, lit(1))}
    indexed = with_running_aggregates(
        with_blocks(curves),
        SITE_DAY,
        "block",
        "at",
        earlier=position_agg,
        tasks=estimate_num_partitions(curves),
    )
    points = materialize(indexed.select(*SEGMENT_KEY, "place", "at", "power_ac"))
    results = []
    while not oversized.isEmpty():
        simplified = materialize(
            _simplify_segments(
                _downsample_segment_interiors(
                    points.join(oversized, SEGMENT_KEY), boundary_rows
                ),
                tolerance_w,
                *SEGMENT_KEY,
                "place",
            )
        )
        points = materialize(_split_unresolved_segments(points, simplified))
        oversized = _find_oversized_segments(points, 2 * boundary_rows)
        results.append((simplified, points.join(oversized, SEGMENT_KEY, "left_anti")))
    resolved, remaining = (
        reduce(DataFrame.unionByName, dfs) for dfs in zip(*results, strict=True)
    )
    return (
        resolved.select("site_id", "at", "power_ac")
        .union(_simplify_single_pass(remaining, tolerance_w))
        .distinct()
    )


def _downsample_segment_interiors(points: DataFrame, boundary_rows: int) -> DataFrame:
    """Keep boundary points and reduce each ``sealed`` segment interior to the first and last point per power value."""
    is_interior = (col("place") - col("stretch")).between(
        boundary_rows, col("size") - boundary_rows - 1
    )
    endpoints = array(
        *(
            struct(agg("place").alias("place"), agg("at").alias("at"))
            for agg in (F.min, F.max)
        )
    )
    per_power = (
        points.filter(is_interior)
        .groupBy(*SEGMENT_KEY, "power_ac")
        .agg(array_distinct(endpoints).alias("ends"))
    )
    downsampled = per_power.select(
        *SEGMENT_KEY, "power_ac", inline("ends"), lit(True).alias("sealed")
    )
    return downsampled.union(
        points.filter(~is_interior).select(
            *SEGMENT_KEY, "power_ac", "place", "at", lit(False)
        )
    )


def _split_unresolved_segments(points: DataFrame, kept: DataFrame) -> DataFrame:
    """Return the two unresolved segments between each ``sealed`` point in ``kept`` and its adjacent kept points."""
    window = Window.partitionBy(*SEGMENT_KEY).orderBy("place")
    bounds = lag("place").over(window).alias("first"), lead("place").over(window).alias(
        "last"
    )
    splits = kept.select(
        *SEGMENT_KEY, "sealed", col("place").alias("cut"), *bounds
    ).filter("sealed")
    segment_sql = "explode(array_compact(array(IF(place <= cut, first, NULL), IF(place >= cut, cut, NULL)))) AS stretch"
    unresolved = points.join(materialize(splits), SEGMENT_KEY).filter(
        "place BETWEEN first AND last"
    )
    return unresolved.selectExpr(*SITE_DAY, segment_sql, "place", "at", "power_ac")


def _simplify_segments(
    points: DataFrame, tolerance_w: int, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols``, ``at``, ``power_ac`` and ``sealed`` for points kept by ``_compute_keep_mask``."""
    window = Window.partitionBy(*SEGMENT_KEY).orderBy("at")
    sorted_points = (
        points.withColumn(
            "end", lag("at").over(window).isNull() | lead("at").over(window).isNull()
        )
        .sortWithinPartitions(*SEGMENT_KEY, "at")
        .select(*passthrough_cols, "at", "power_ac", "sealed", "end")
    )
    return sorted_points.mapInArrow(
        partial(_simplify_batches, tolerance_w), sorted_points.schema
    ).drop("end")


def _simplify_batches(
    tolerance_w: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Simplify each batch up to its last segment endpoint, buffering the remainder for the next batch."""
    pending = []
    for batch in batches:
        points = pa.concat_batches([*pending, batch])
        last_endpoint = np.flatnonzero(points["end"])[-1]
        ready, pending = points[: last_endpoint + 1], [points[last_endpoint:]]
        time, power, is_endpoint, is_sealed = (
            np.asarray(ready[name]) for name in ("at", "power_ac", "end", "sealed")
        )
        yield ready.filter(
            _compute_keep_mask(
                time, power.astype(np.int64), is_endpoint, is_sealed, tolerance_w
            )
        )[:-1]
    yield from pending


def _compute_keep_mask(
    time: np.ndarray,
    power: np.ndarray,
    is_endpoint: np.ndarray,
    is_sealed: np.ndarray,
    tolerance_w: int,
) -> np.ndarray:
    """Return a boolean mask of the points Douglas-Peucker keeps, vectorized across all segments.

    A sealed point represents others removed by downsampling, so the two halves of a split there are not split further.
    """
    keep_mask = is_endpoint.copy()
    anchors = np.flatnonzero(is_endpoint)
    chunk_ids = np.arange(len(is_endpoint)) // _RUN_POINTS
    is_expanded = np.bincount(chunk_ids[anchors]) > 0
    candidates = np.union1d(
        np.flatnonzero(is_expanded[chunk_ids] & ~keep_mask),
        _find_hull_candidates(time, power, np.flatnonzero(~is_expanded[chunk_ids])),
    )
    while len(candidates):
        segment_ids = anchors.searchsorted(candidates)
        left = anchors[segment_ids - 1]
        right = anchors[segment_ids]
        error = np.abs(_height(time, power, left, candidates, right))
        max_error = np.zeros(len(anchors), np.int64)
        np.maximum.at(max_error, segment_ids, error)
        farthest = np.flatnonzero(
            (error == max_error[segment_ids])
            & (error > tolerance_w * (time[right] - time[left]))
        )
        selected = farthest[np.diff(segment_ids[farthest], prepend=0) > 0]
        keep_mask[candidates[selected]] = True

        selected = selected[~is_sealed[candidates[selected]]]
        splits = candidates[selected]
        is_active = np.bincount(segment_ids[selected], minlength=len(anchors)) > 0
        anchors = np.unique([left[selected], splits, right[selected]])
        candidates = candidates[is_active[segment_ids]]
        if len(new_chunks := chunk_ids[splits][~is_expanded[chunk_ids[splits]]]):
            is_expanded[new_chunks] = True
            candidates = np.union1d(
                candidates, new_chunks[:, None] * _RUN_POINTS + np.arange(_RUN_POINTS)
            )
        candidates = candidates[~keep_mask[candidates]]
    return keep_mask


def _find_hull_candidates(
    time: np.ndarray, power: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Return a superset of each chunk's convex hull vertices. ``indices`` must cover whole chunks."""
    half_hulls = []
    for sign in (1, -1):
        hull = indices
        for _ in range(_HULL_SWEEPS):
            is_convex = (
                sign * _height(time, power, np.roll(hull, 1), hull, np.roll(hull, -1))
                > 0
            )
            hull = hull[is_convex | ((hull + 1) % _RUN_POINTS < 2)]
        half_hulls.append(hull)
    return np.union1d(*half_hulls)


def _height(
    time: np.ndarray,
    power: np.ndarray,
    left: np.ndarray,
    at: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Return a point's signed height above the line between two others, scaled by its duration to stay an integer."""
    duration = time[right] - time[left]
    elapsed = time[at] - time[left]
    return (power[at] - power[left]) * duration - (power[right] - power[left]) * elapsed
