"""Replay historical data through a streaming job for backfills or testing."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from suntally.functions.numbers import sum_columns
from suntally.schemas import Layout
from suntally.session import settings_applied, create_work_dir
from suntally.sources import folders
from suntally.streaming.runner import Schedule, read_stream

ROWS_PER_PARTITION = 5_000_000


class Recording(NamedTuple):
    """Historical rows with a non-null integer expression that defines their replay order."""

    rows: DataFrame
    layout: Layout
    order: Column


def replay(
    start_query: Callable[..., StreamingQuery], *recordings: Recording, batches: int = 3
) -> None:
    """Run a streaming job over ``recordings``. ``start_query`` receives one stream per recording, plus ``schedule``.

    Each recording is split into ``batches`` consecutive batches, keeping rows with the same order value together.
    The job is restarted for each batch, so it never reads a partially delivered one.
    """
    spark = recordings[0].rows.sparkSession
    work_dir = create_work_dir(spark, "replay")
    recordings_by_dir = {
        f"{work_dir}/feed-{index}": recording
        for index, recording in enumerate(recordings)
    }
    total_rows = sum(
        _write_replay_batches(recording, f"{feed_dir}/parts", batches)
        for feed_dir, recording in recordings_by_dir.items()
    )
    # Scale shuffle partitions with the batch size, unless the session already configures them.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        total_rows // batches // ROWS_PER_PARTITION,
    )
    for batch_index in range(batches):
        for feed_dir in recordings_by_dir:
            folders.move(
                spark, f"{feed_dir}/parts/part={batch_index}", f"{feed_dir}/inbox"
            )
        streams = [
            read_stream(spark, f"{feed_dir}/inbox", recording.layout)
            for feed_dir, recording in recordings_by_dir.items()
        ]
        with settings_applied(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            start_query(
                *streams, schedule=Schedule(f"{work_dir}/progress", every=None)
            ).awaitTermination()


def _write_replay_batches(
    recording: Recording, output_dir: str, num_batches: int
) -> int:
    """Write a recording as ``num_batches`` roughly equal partitions in one pass, and return its row count."""
    df, layout, order_col = recording
    quantiles = percentile_approx(
        order_col, [index / num_batches for index in range(num_batches)], 100
    )
    row_count, lower_bounds = df.select(count("*"), quantiles).first()
    if row_count == 0:
        df.select(layout.names).write.parquet(f"{output_dir}/part=0")
        return row_count
    batch_index = sum_columns(
        [lit(0), *((order_col >= bound).cast("int") for bound in lower_bounds[1:])]
    )
    df.select(*layout.names, batch_index.alias("part")).write.partitionBy(
        "part"
    ).parquet(output_dir)
    return row_count
