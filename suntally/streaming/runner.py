"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from suntally.schemas import Layout
from suntally.sources.marks import DateVersionFile
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.tables import InsertResult, PartitionGranularity, Table

# By default Spark ignores files over a week older than the newest one, which could skip part of a backlog.
MAX_FILE_AGE = "36500d"

# Tolerate some extra files so that a few late rows do not trigger compaction of a whole partition.
SPARE_FILES = 16


@dataclass(frozen=True)
class Schedule:
    """A stream's checkpoint location (``progress``) and trigger interval (``every``).

    If ``every`` is ``None``, the query processes all available data and stops. Each batch reads at most
    ``max_files`` files, and small files are compacted every ``compact_every`` batches.
    """

    progress: str
    every: str | None = "1 minute"
    max_files: int | None = 1000
    compact_every: int = 360

    def read(self, spark: SparkSession, source: str, layout: Layout) -> DataFrame:
        return read_stream(spark, source, layout, self.max_files)

    def start(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[DataFrame, int], Sequence[InsertResult] | None],
    ) -> StreamingQuery:
        """Start a query that passes each batch and its id to ``write_batch``, which returns any inserts to compact."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            for insert_result in write_batch(batch_df, batch_id) or ():
                self._merge_files(insert_result, batch_id)

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return (
            stream_df.writeStream.foreachBatch(process_batch)
            .trigger(**trigger)
            .start(checkpointLocation=self.progress)
        )

    def memory(
        self,
        spark: SparkSession,
        layout: Layout,
        name: str = "memory",
        split: PartitionGranularity = "day",
    ) -> MergeOnReadTable:
        """Return a table for state carried between batches. It must be written last within each batch."""
        return MergeOnReadTable(spark, f"{self.progress}/{name}", layout, split)

    def _merge_files(self, insert_result: InsertResult, batch_id: int) -> None:
        """Track the dates that received inserts, and periodically compact those before the latest partition."""
        table = insert_result.table
        pending_file = DateVersionFile(
            table.spark,
            f"{self.progress}/grown/{table.location.rpartition('/')[2]}.json",
        )
        recorded_days = pending_file.read()
        pending_days = (
            dict.fromkeys(filter(None, insert_result.days or ()), batch_id)
            | recorded_days
        )
        if (batch_id + 1) % self.compact_every == 0:
            latest_date = _get_latest_partition_date(table)
            table.compact(
                latest_date,
                spare_files=SPARE_FILES,
                days=pending_days if table.layout.dated_by else None,
            )
            pending_days = {
                day: first_batch_id
                for day, first_batch_id in pending_days.items()
                if day >= latest_date
            }
        if pending_days != recorded_days:
            pending_file.write(pending_days)


def read_stream(
    spark: SparkSession, source: str, layout: Layout, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet files of any age from ``source``, oldest first, with at most ``max_files`` per batch."""
    reader = spark.readStream.schema(layout.ddl).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    return (
        reader.option("maxFilesPerTrigger", max_files) if max_files else reader
    ).parquet(source)


def _get_latest_partition_date(table: Table) -> date:
    return max(
        table.subfolder_days() if table.layout.dated_by else (), default=date.min
    )
