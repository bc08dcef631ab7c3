"""Run a finite-state machine over each key's ordered rows without processing a whole key in one task.

The ``moves`` column encodes a row's transitions as one digit per state: ``'120'`` maps state 0 to 1, 1 to 2, and
2 to 0. Transitions compose, so each block reduces to a single transition covering all entry states. A scan over
those transitions then gives each block's actual entry state.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import max_by, row_number

from suntally.session import checkpoint, register_pickle_by_value

register_pickle_by_value(__name__)


def with_state(df: DataFrame, key: Sequence[str], block: str, order: str) -> DataFrame:
    """Add the ``state`` before each row's transition is applied. Every key starts in state 0."""
    composed_df = checkpoint(_compose_in_order(df, [*key, block], order))
    block_transitions = composed_df.groupBy(*key, block).agg(
        max_by("moves_through", order).alias("moves")
    )
    entry_states = _compose_in_order(block_transitions, key, block).selectExpr(
        *key, block, "int(left(moves_before, 1)) AS entry_state"
    )
    return composed_df.join(entry_states, [*key, block]).selectExpr(
        *df.columns, "int(substring(moves_before, entry_state + 1, 1)) AS state"
    )


def _compose_in_order(
    df: DataFrame, group_cols: Sequence[str], order: str
) -> DataFrame:
    """Add cumulative transitions per group, excluding (``moves_before``) and including (``moves_through``) each row."""
    is_group_start = (
        row_number().over(Window.partitionBy(*group_cols).orderBy(order)) == 1
    )
    sorted_df = df.withColumn("opens_group", is_group_start).sortWithinPartitions(
        *group_cols, order
    )
    schema = sorted_df.selectExpr(
        "*", "moves AS moves_before", "moves AS moves_through"
    ).schema
    return sorted_df.mapInArrow(_compose_batches, schema)


def _compose_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compose transitions with a segmented prefix scan, doubling the number of rows covered on each pass."""
    carry = None
    for batch in batches:
        encoded = batch["moves"].to_numpy(zero_copy_only=False).astype(bytes)
        transitions = encoded.view(np.uint8).reshape(len(encoded), -1) - ord("0")
        is_group_start = batch["opens_group"].to_numpy(zero_copy_only=False)
        identity = np.arange(transitions.shape[1], dtype=np.uint8)

        inclusive = np.vstack([identity if carry is None else carry, transitions])
        positions = np.arange(len(inclusive))
        offset_in_group = positions - np.maximum.accumulate(
            positions * np.insert(is_group_start, 0, True)
        )
        for stride in 2 ** np.arange(int(offset_in_group.max()).bit_length()):
            indices = np.flatnonzero(offset_in_group >= stride)
            inclusive[indices] = np.take_along_axis(
                inclusive[indices], inclusive[indices - stride], axis=1
            )

        exclusive = np.where(is_group_start[:, None], identity, inclusive[:-1])
        carry = inclusive[-1]
        output_batch = batch.append_column(
            "moves_before", _encode_transitions(exclusive)
        )
        yield output_batch.append_column(
            "moves_through", _encode_transitions(inclusive[1:])
        )


def _encode_transitions(transitions: np.ndarray) -> pa.Array:
    return pa.array(
        (transitions + ord("0")).view(f"S{transitions.shape[1]}").ravel(), pa.string()
    )
