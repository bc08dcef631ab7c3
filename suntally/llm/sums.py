"""Distributed element-wise sum of large arrays, one per task, aggregated in blocks."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

BLOCK_SCHEMA = "source long, block long, values binary"
# Maximum blocks per aggregation step and values per block, for a total of 64 MB.
_FAN_IN, _BLOCK_VALUES = 1024, 8192


def to_blocks(source_id: int, values: np.ndarray) -> pa.RecordBatch:
    """Split an array into ``BLOCK_SCHEMA`` rows. ``source_id`` identifies the array and fixes the summation order."""
    flat = values.astype(np.float64).ravel()
    blocks = [
        flat[start : start + _BLOCK_VALUES].tobytes()
        for start in range(0, len(flat), _BLOCK_VALUES)
    ]
    return pa.record_batch(
        {
            "source": [source_id] * len(blocks),
            "block": range(len(blocks)),
            "values": blocks,
        }
    )


def sum_blocks(blocks_df: DataFrame, size: int) -> np.ndarray:
    """Return the flattened sum of the arrays in ``blocks_df``, each of length ``size``, or zeros if it is empty."""
    partial_sums_df = blocks_df.groupBy(
        "block", floor(col("source") / _FAN_IN)
    ).applyInArrow(_add, BLOCK_SCHEMA)
    totals = (
        partial_sums_df.groupBy("block")
        .applyInArrow(_add, BLOCK_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    return (
        np.frombuffer(b"".join(totals["values"].to_pylist()))
        if len(totals)
        else np.zeros(size)
    )


def _add(group: pa.Table) -> pa.Table:
    order = group["source"].to_numpy().argsort()
    total = sum(np.frombuffer(group["values"][row].as_buffer()) for row in order)
    return group.take(order[:1]).set_column(2, "values", pa.array([total.tobytes()]))
