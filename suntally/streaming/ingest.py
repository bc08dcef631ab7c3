"""Streaming ingestion of raw captures.

Rows are deduplicated against the target table, so there is no watermark and no growing state. Replayed rows
are ignored, and late captures are never dropped.
"""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from suntally.jobs.ingest import FRAME_FEED, TELEGRAM_FEED, RawFeed
from suntally.sources.store import Store
from suntally.sources.tables import InsertResult
from suntally.streaming.runner import Schedule


def stream_inverter_ingest(
    frames: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Ingest a stream of captured response frames into the store's inverter table."""
    return stream_ingest({FRAME_FEED: frames}, store, schedule)


def stream_meter_ingest(
    lines: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Ingest a stream of serial captures into the store's meter table. A capture must not span batches."""
    return stream_ingest({TELEGRAM_FEED: lines}, store, schedule)


def stream_ingest(
    streams: Mapping[RawFeed, DataFrame],
    store: Store,
    schedule: Schedule,
    then: Callable[[Mapping[RawFeed, InsertResult], int], None] | None = None,
) -> StreamingQuery:
    """Ingest several feeds in one query so that the store has a single writer.

    ``then`` is called after each batch with the insert results for its readings, in write order, and the batch id.
    """
    if not streams:
        raise ValueError("there is no feed to ingest")

    def write_batch(batch_df: DataFrame, batch_id: int) -> list[InsertResult]:
        results_by_feed = {
            feed: feed.ingest(
                batch_df.filter(col("feed") == feed.name).select(stream_df.columns),
                store,
            )
            for feed, stream_df in streams.items()
        }
        if then:
            then(
                {feed: results.readings for feed, results in results_by_feed.items()},
                batch_id,
            )
        return [
            insert_result
            for results in results_by_feed.values()
            for insert_result in results
        ]

    labelled_streams = (
        stream_df.withColumn("feed", lit(feed.name))
        for feed, stream_df in streams.items()
    )
    return schedule.start(
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            labelled_streams,
        ),
        write_batch,
    )
