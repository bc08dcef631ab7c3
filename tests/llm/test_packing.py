"""Tests that sequence packing preserves every document, leaves no gaps and uses a near-minimal number of sequences."""

import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from suntally.llm.packing import pack_chunks
from suntally.llm.patterns import (
    best_fit_decreasing,
    enumerate_patterns,
    fit_repeats,
    plan_layouts,
)


def validate_and_count_sequences(packed_rows: list, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, then return the sequence count."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 10**9]), min_size=1, max_size=24))
def test_plan_allocates_exactly_one_slot_per_chunk(counts):
    slot_counts = np.zeros(len(counts) + 1, np.int64)
    for layout in plan_layouts(np.array([0, *counts])):
        assert layout.repeats > 0 and layout.room >= 0
        assert sum(
            length * chunk_count for length, chunk_count in layout.runs
        ) + layout.room == len(counts)
        for length, chunk_count in layout.runs:
            slot_counts[length] += chunk_count * layout.repeats
    assert slot_counts.tolist() == [0, *counts]


def test_least_squares_finds_optimal_packing_that_best_fit_misses():
    histogram = np.bincount([51, 27, 26, 23], [600, 600, 600, 1200], 101).astype(
        np.int64
    )
    patterns = enumerate_patterns(histogram)
    repeats = fit_repeats(patterns, histogram)
    assert dict(zip(map(tuple, patterns.tolist()), repeats.round())) == {
        (51, 26, 23, 0, 0): 600,
        (27, 27, 23, 23, 0): 300,
    }
    assert sum(layout.repeats for layout in plan_layouts(histogram)) == 900
    assert (
        sum(layout.repeats for layout in best_fit_decreasing(histogram.tolist()))
        == 1100
    )


def test_handles_skewed_lengths_and_conflicting_columns(spark):
    chunks_df = spark.range(9000).selectExpr(
        "id AS doc_id", "0 AS piece", "IF(id < 6000, 30, 40) AS length"
    )
    packed_rows = pack_chunks(
        chunks_df.selectExpr("*", "'kept' AS rank", "'kept' AS row", "-1 AS offset"),
        100,
    ).collect()
    assert (
        len(packed_rows) == 9000
        and validate_and_count_sequences(packed_rows, 100) == 3000
    )
    assert {(row.rank, row.row) for row in packed_rows} == {("kept", "kept")}


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_chunks(
            spark.range(1).selectExpr("id AS doc_id", "0 AS piece", "101 AS length"),
            100,
        )
