"""A learned index that maps the rank of a line or word within a text to its end byte offset.

A piecewise linear model is fitted to all of a text's boundaries with a maximum error of ``ERROR_BOUND``, and a one-byte
residual per boundary makes lookups exact (Boffa, Ferragina and Vinciguerra, 2021). The index is a regular column that
can be stored alongside the text. Lookups use only built-in functions and never scan the text.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    conv,
    floor,
    get,
    lit,
    log2,
    octet_length,
    sequence,
    size,
    substring,
    when,
)

from suntally.llm.arrays import group_offsets, to_binary_array, to_list_array, places
from suntally.llm.text import SLICE_BYTES, map_texts, utf8_bytes

INDEX_TYPE = "struct<segments: array<struct<rank: int, offset: int, slope: double>>, residuals: binary>"
# Predictions are rounded down, so residuals lie in [-ERROR_BOUND, ERROR_BOUND + 1] and fit in one byte.
ERROR_BOUND = 127
# Maximum number of boundaries per run. Fitting is vectorised across runs.
_RUN = 256

_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\r\f\v"))
# Predicates for a unit boundary between two bytes. Lines include their line feed, and words their trailing whitespace.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "line": lambda before, after: before == ord("\n"),
    "word": lambda before, after: _IS_WHITESPACE[before] & ~_IS_WHITESPACE[after],
}


def build_boundary_index(column: str = "text", unit: str = "line") -> Column:
    """Index each text's unit boundaries. The last unit ends where the text ends; null and empty texts have no units."""
    if unit not in UNITS:
        raise ValueError(f"the unit must be one of {sorted(UNITS)}")
    return map_texts(partial(_build_index, unit=unit), INDEX_TYPE, column)


def unit_count(index: Column) -> Column:
    return octet_length(index["residuals"]).cast("long")


def unit_end_offset(index: Column, rank: Column) -> Column:
    """Return the UTF-8 byte length of the first ``rank`` units, for a rank from 0 to ``unit_count``.

    The rank's segment is found by binary search, resolving one bit of the segment index per step.
    """
    segments = index["segments"]

    def advance_search(segment_index: Column, bit: Column) -> Column:
        candidate = segment_index + call_function("shiftleft", lit(1), bit)
        return when(get(segments, candidate)["rank"] <= rank, candidate).otherwise(
            segment_index
        )

    def predict_offset(segment_index: Column) -> Column:
        segment = get(segments, segment_index)
        return segment["offset"] + floor(segment["slope"] * (rank - segment["rank"]))

    bits = sequence(log2(size(segments)).cast("int"), lit(0), lit(-1))
    predicted = aggregate(bits, lit(0), advance_search, predict_offset)
    residual = (
        conv(F.hex(substring(index["residuals"], rank.cast("int"), 1)), 16, 10).cast(
            "long"
        )
        - ERROR_BOUND
    )
    return when(rank > 0, predicted + residual).otherwise(0).cast("int")


def fit_segments(
    offsets: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit linear segments to ``offsets`` and return each segment's start index and slope.

    ``is_start`` marks points that must start a segment, and must be true for the first point. A segment passes through
    its start point and is extended while some slope keeps all of its points within the error bound (the shrinking cone
    algorithm of Galakatos et al., 2019).
    """
    is_start, slopes, is_run_boundary = (
        is_start.copy(),
        np.zeros(len(offsets)),
        np.append(is_start, True),
    )
    start = point = np.flatnonzero(is_start)
    min_slope = np.full(len(start), -np.inf)
    max_slope = np.full(len(start), np.inf)
    while (active := ~is_run_boundary[point + 1]).any():
        start, point = start[active], point[active] + 1
        offset_delta = offsets[point] - offsets[start]
        rank_delta = point - start
        min_slope = np.maximum(
            min_slope[active], (offset_delta - ERROR_BOUND) / rank_delta
        )
        max_slope = np.minimum(
            max_slope[active], (offset_delta + ERROR_BOUND) / rank_delta
        )
        fits = min_slope <= max_slope
        slopes[start[fits]] = (min_slope[fits] + max_slope[fits]) / 2
        is_start[point[~fits]] = True
        start[~fits], min_slope[~fits], max_slope[~fits] = point[~fits], -np.inf, np.inf
    return np.flatnonzero(is_start), slopes[is_start]


def _build_index(texts: pa.Array, unit: str) -> pa.StructArray:
    segments, residuals = [], []
    unit_counts = np.zeros(len(texts), np.int64)
    segment_counts = np.zeros(len(texts), np.int64)
    for rows, offsets in _find_boundaries(texts, unit):
        boundary_counts = np.bincount(rows, minlength=len(texts))
        ranks = unit_counts[rows] + places(boundary_counts) + 1
        starts, slopes = fit_segments(offsets, places(boundary_counts) % _RUN == 0)
        lengths = np.diff(starts, append=len(offsets))
        predicted = np.repeat(offsets[starts], lengths) + np.floor(
            np.repeat(slopes, lengths) * places(lengths)
        )
        residuals.append((offsets - predicted + ERROR_BOUND).astype(np.uint8))
        fields = [
            ranks[starts].astype(np.int32),
            offsets[starts].astype(np.int32),
            slopes,
        ]
        segments.append(pa.StructArray.from_arrays(fields, ["rank", "offset", "slope"]))
        unit_counts += boundary_counts
        segment_counts += np.bincount(rows[starts], minlength=len(texts))

    fields = [
        to_list_array(pa.concat_arrays(segments), segment_counts),
        to_binary_array(np.concatenate(residuals), unit_counts),
    ]
    return pa.StructArray.from_arrays(fields, ["segments", "residuals"])


def _find_boundaries(
    texts: pa.Array, unit: str
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each boundary's row index and byte offset within its text, scanning ``SLICE_BYTES`` at a time."""
    data = np.frombuffer(utf8_bytes(texts), np.uint8)
    bounds = group_offsets(pc.binary_length(texts).to_numpy())
    for start in range(0, max(len(data), 1), SLICE_BYTES):
        chunk = data[start : start + SLICE_BYTES + 1]
        unit_ends = np.flatnonzero(UNITS[unit](chunk[:-1], chunk[1:])) + start + 1
        ends = np.union1d(
            unit_ends, bounds[(bounds > start) & (bounds <= start + SLICE_BYTES)]
        )
        rows = bounds.searchsorted(ends) - 1
        yield rows, ends - bounds[rows]
