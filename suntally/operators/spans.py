"""Gaps-and-islands and sessionization: merge consecutive rows into spans from ``started_at`` through ``ended_at``.

``measures`` maps input columns to aggregate functions. Spans are built from partial aggregates, so each function
must support re-aggregation, as ``F.sum``, ``F.min`` and ``F.max`` do.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, pmod, when

from suntally.functions.clock import MICROSECOND, interval, to_micros
from suntally.operators.ordering import Aggregate
from suntally.session import checkpoint

Measures = Mapping[str, Aggregate]


def runs(
    rows: DataFrame,
    key: Sequence[str],
    state_col: str,
    max_gap: timedelta,
    measures: Measures,
    block_col: str = "day",
) -> DataFrame:
    """Return maximal runs of consecutive rows that share a non-null ``state_col`` and are at most ``max_gap`` apart.

    ``rows`` must have a ``sample`` column. Runs are computed within each block, as identified by ``block_col``.
    Only a block's first and last runs are candidates for merging across blocks.
    """
    block_window = Window.partitionBy(*key, block_col).orderBy("started_at")
    key_window = Window.partitionBy(*key).orderBy("started_at")

    def continues_run(window) -> Column:
        return (lag(state_col).over(window) == col(state_col)) & _is_within_gap(
            window, max_gap
        )

    point_spans = rows.withColumns(
        {"started_at": col("sample"), "ended_at": col("sample")}
    )
    block_runs = _merge(
        _number(point_spans, block_window, continues_run(block_window)),
        [*key, block_col, state_col, "span_no"],
        measures,
    )
    is_boundary = (col("span_no") == 1) | lead("span_no").over(block_window).isNull()
    block_runs = checkpoint(block_runs.withColumn("outer", is_boundary))

    continues_across_blocks = continues_run(key_window) & (
        lag(block_col).over(key_window) < col(block_col)
    )
    boundary_runs = _number(
        block_runs.filter(col("outer")), key_window, continues_across_blocks
    )
    merged_runs = _merge(boundary_runs, [*key, state_col, "span_no"], measures).drop(
        "span_no"
    )
    return merged_runs.union(
        block_runs.filter(~col("outer")).select(merged_runs.columns)
    )


def session_pieces(
    rows: DataFrame,
    key: Sequence[str],
    time: str,
    max_gap: timedelta,
    measures: Measures,
) -> DataFrame:
    """Pre-aggregate rows into one span per key and time ``bucket``. Buckets are too short to contain a session gap."""
    micros = to_micros(time)
    bucket = micros - pmod(micros, lit(max_gap // MICROSECOND))
    point_spans = rows.withColumns(
        {"started_at": col(time), "ended_at": col(time), "bucket": bucket}
    )
    return _merge(point_spans, [*key, "bucket"], measures)


def assign_session_ids(
    spans: DataFrame, key: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Assign the same ``span_no`` to consecutive spans at most ``max_gap`` apart. Spans must not overlap."""
    key_window = Window.partitionBy(*key).orderBy("started_at", "ended_at")
    return _number(spans, key_window, _is_within_gap(key_window, max_gap))


def sessionise(
    spans: DataFrame, key: Sequence[str], max_gap: timedelta, measures: Measures
) -> DataFrame:
    """Merge pre-aggregated spans into sessions. Each key has at most one span per bucket, regardless of row count."""
    return _merge(
        assign_session_ids(spans, key, max_gap), [*key, "span_no"], measures
    ).drop("span_no")


def _is_within_gap(window, max_gap: timedelta) -> Column:
    return col("started_at") - lag("ended_at").over(window) <= interval(max_gap)


def _number(spans: DataFrame, window, is_continuation: Column) -> DataFrame:
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_start_flags = spans.withColumn(
        "span_no", when(is_continuation, 0).otherwise(1)
    )
    return with_start_flags.withColumn(
        "span_no", F.sum("span_no").over(cumulative_window)
    )


def _merge(
    spans: DataFrame, group_cols: Sequence[str], measures: Measures
) -> DataFrame:
    aggregates = {"started_at": F.min, "ended_at": F.max, **measures}
    return spans.groupBy(*group_cols).agg(
        *(aggregate(name).alias(name) for name, aggregate in aggregates.items())
    )
