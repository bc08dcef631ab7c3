"""Order-dependent operators that never sort all rows of a key in one task.

``block`` must be a column that is non-decreasing in ``order``, such as a timestamp's date. Meters produce at most
one row per second, so daily blocks are small enough. For other series, use ``with_blocks``.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    nvl2,
    struct,
    zeroifnull,
)

from suntally.functions import ColumnOrName
from suntally.functions.clock import DAY, MINUTE, floor_time, to_micros
from suntally.operators.ranges import with_day
from suntally.operators.shuffles import spread
from suntally.schemas import SITE_DAY
from suntally.session import broadcast_if_small

Aggregate = Callable[[ColumnOrName], Column]

BLOCK_ROWS = 200_000


def nearest(value: ColumnOrName) -> Column:
    """Return the nearest non-null value, for use as an aggregate in ``with_running_aggregates``."""
    return last(value, ignorenulls=True)


# Maps each supported aggregate to a function that merges its within-block and cross-block results.
_COMBINERS = {
    F.max: greatest,
    F.min: least,
    F.sum: lambda within_block, cross_block: zeroifnull(within_block)
    + zeroifnull(cross_block),
    nearest: coalesce,
}


def first_row_per_key(
    df: DataFrame, key: Sequence[str], order: ColumnOrName, *totals: Column
) -> DataFrame:
    """Return the row with the lowest ``order`` per key, plus any ``totals`` aggregated over all the key's rows.

    Implemented as an aggregation so that duplicates are reduced before the shuffle.
    """
    non_key_cols = [name for name in df.columns if name not in key]
    first_rows = df.groupBy(*key).agg(
        min_by(struct(*non_key_cols), order).alias("_first"), *totals
    )
    return first_rows.select(
        *(name if name in key else f"_first.{name}" for name in df.columns),
        *first_rows.columns[len(key) + 1 :],
    )


def with_blocks(readings: DataFrame) -> DataFrame:
    """Add a ``block`` per site and date, splitting oversized dates into blocks of about ``BLOCK_ROWS`` readings.

    Boundaries are based on per-minute row counts, so bursts are split even when the rest of the day is sparse.
    """
    df = with_day(readings)
    sample_micros = to_micros("sample")
    midnight_micros = to_micros(floor_time("sample", DAY))
    oversized_days = broadcast_if_small(
        df.groupBy(*SITE_DAY).count().filter(col("count") > BLOCK_ROWS)
    )
    if oversized_days.isEmpty():
        return df.withColumn("block", midnight_micros)

    binned_df = df.withColumn("_minute", floor_time("sample", MINUTE))
    minute_key = [*SITE_DAY, "_minute"]
    minute_stats = (
        binned_df.join(oversized_days, SITE_DAY, "left_semi")
        .groupBy(*minute_key)
        .agg(
            count("*").alias("_rows"),
            F.min(sample_micros).alias("_first"),
            (F.max(sample_micros) - F.min(sample_micros) + 1).alias("_span"),
        )
        .withColumn(
            "_before",
            F.sum("_rows").over(Window.partitionBy(*SITE_DAY).orderBy("_minute"))
            - col("_rows"),
        )
    )
    approx_rank = col("_before") + (sample_micros - col("_first")) / col("_span") * col(
        "_rows"
    )
    block = midnight_micros + zeroifnull(floor(approx_rank / BLOCK_ROWS))
    return binned_df.join(broadcast_if_small(minute_stats), minute_key, "left").select(
        *df.columns, block.alias("block")
    )


def with_lead_lag(
    df: DataFrame,
    key: Sequence[str],
    block: ColumnOrName,
    order: str,
    value: Column,
    **offsets: int,
) -> DataFrame:
    """Add a lead (positive offset) or lag (negative offset) of ``value`` for each entry in ``offsets``.

    Equivalent to ``lead`` and ``lag`` partitioned by key. Most rows are resolved within their own block; only
    rows near a block boundary are shuffled by key.
    """
    max_lag = max(0, -min(offsets.values()))
    max_lead = max(0, max(offsets.values()))
    block_window = Window.partitionBy(*key, block).orderBy(order)
    key_window = Window.partitionBy(*key).orderBy(order)

    def is_near_boundary(head_rows: int, tail_rows: int) -> Column:
        return (
            lag(order, head_rows).over(block_window).isNull()
            | lead(order, tail_rows).over(block_window).isNull()
        )

    def build_offset_columns(window) -> list[Column]:
        return [
            lead(value, offset).over(window).alias(name)
            for name, offset in offsets.items()
        ]

    flagged_df = df.select(
        "*",
        *build_offset_columns(block_window),
        is_near_boundary(max_lag, max_lead).alias("_reaches_out"),
        is_near_boundary(max_lag + max_lead, max_lag + max_lead).alias("_reached"),
    )
    boundary_df = flagged_df.filter("_reached").select(
        *df.columns, *build_offset_columns(key_window), "_reaches_out"
    )
    columns = [*df.columns, *offsets]
    return (
        flagged_df.filter("NOT _reaches_out")
        .select(columns)
        .union(boundary_df.filter("_reaches_out").select(columns))
    )


def with_running_aggregates(
    df: DataFrame,
    key: Sequence[str],
    block: str,
    order: str,
    *,
    earlier: dict[str, tuple[Aggregate, ColumnOrName]] | None = None,
    later: dict[str, tuple[Aggregate, ColumnOrName]] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add running aggregates over each row's strictly ``earlier`` or strictly ``later`` rows with the same key.

    Both map an output column name to an aggregate (``F.max``, ``F.min``, ``F.sum`` or ``nearest``) and its input.
    An empty frame gives 0 for sums and null otherwise. Results propagate across blocks through one summary row per
    block. Pass ``estimate_num_partitions(df)`` as ``tasks`` to keep each task's sort bounded as the table grows.
    """
    block_aggs = []
    cross_block_cols = {}
    output_cols = {}
    for agg_specs, direction, nearest_by in (
        (earlier, asc, max_by),
        (later, desc, min_by),
    ):
        if not agg_specs:
            continue
        preceding_frame = Window.rowsBetween(Window.unboundedPreceding, -1)
        key_window = preceding_frame.partitionBy(*key).orderBy(direction(block))
        block_window = preceding_frame.partitionBy(*key, block).orderBy(
            direction(order)
        )
        for name, (aggregate, value) in agg_specs.items():
            summary = (
                nearest_by(value, nvl2(value, order, lit(None)))
                if aggregate is nearest
                else aggregate(value)
            )
            block_aggs.append(summary.alias(name))
            cross_block_cols[name] = aggregate(name).over(key_window)
            output_cols[name] = _COMBINERS[aggregate](
                aggregate(value).over(block_window), name
            )

    # The join implies this null filter. Applying it up front keeps it identical on both sides, so they can share a scan.
    df = df.filter(" AND ".join(f"{name} IS NOT NULL" for name in (*key, block)))
    summaries = spread(
        df.groupBy(*key, block).agg(*block_aggs), tasks, *key
    ).withColumns(cross_block_cols)
    df, summaries = (spread(side, tasks, *key, block) for side in (df, summaries))
    # A shuffle hash join preserves the partitioning the windows need and avoids an extra sort.
    return df.join(summaries.hint("shuffle_hash"), [*key, block]).withColumns(
        output_cols
    )
