"""Merge-on-read tables that a streaming query upserts into after each micro-batch."""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from suntally.operators.ordering import first_row_per_key
from suntally.operators.ranges import Days, DailyTimeRanges
from suntally.schemas import Layout
from suntally.sources.marks import DateVersionFile
from suntally.sources.tables import PARTITION_EXPRESSIONS, PartitionGranularity, Table

# Sentinel revision assigned to compacted rows.
COMPACTED_REVISION = -1


class MergeOnReadTable:
    """A keyed table whose upsert cost scales with the changed rows rather than the size of their partitions.

    An upsert appends its rows with a revision number, and ``read`` returns the latest revision of each key. With
    the batch ID as the revision, a retried batch supersedes the rows of its previous attempt, and
    ``read(before=batch_id)`` excludes rows written by a failed attempt. Each table is therefore tied to a single
    streaming checkpoint location.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        split: PartitionGranularity = "day",
        compact_every: int = 16,
    ) -> None:
        self.layout = layout
        self._compact_every = compact_every
        log_layout = layout.adding(
            revision="bigint", attempt="bigint", withdrawn="boolean"
        )
        self._log = Table(spark, location, log_layout, split)
        self._revised_lately = DateVersionFile(spark, f"{location}/_revised.json")

    def read(
        self,
        days: Days | DailyTimeRanges | None = None,
        before: int | None = None,
        matching: DataFrame | None = None,
        only: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the current snapshot or, for the table's writer only, the snapshot ``before`` its current revision.

        ``matching`` holds a subset of the key columns; the log is semi-joined with it before deduplication.
        ``only`` is an additional filter applied before deduplication. It must keep all revisions of a key or none.
        """
        if before is None:
            log_df = self._log.read(days)
        else:
            self._log.recover()
            log_df = self._log.read(days).filter(col("revision") < before)
        if matching is not None:
            log_df = log_df.join(matching, matching.columns, "left_semi")
        return (
            self._latest(only(log_df) if only else log_df)
            .filter("NOT withdrawn")
            .selectExpr(*self.layout.names)
        )

    def days_of(self, df: DataFrame) -> DailyTimeRanges | None:
        return self._log.days_of(df)

    def upsert(self, df: DataFrame, revision: int, days: Days | None = None) -> None:
        """Upsert ``df``. Rows whose optional ``withdrawn`` column is true are tombstones that delete their key.

        Passing ``days``, which must cover every date in ``df``, avoids an extra scan.
        """
        if "withdrawn" not in df.columns:
            df = df.withColumn("withdrawn", lit(False))
        if self.layout.dated_by:
            self._note(self.days_of(df) if days is None else days, revision)
        self._log.append(
            df.withColumns({"revision": lit(revision), "attempt": lit(time.time_ns())})
        )
        if revision > 0 and revision % self._compact_every == 0:
            self._compact(revision)

    def _note(self, days: Days, revision: int) -> None:
        """Record ``days`` as candidates for the next compaction."""
        min_revision = revision - self._compact_every
        recent_revisions = {
            day: rev
            for day, rev in self._revised_lately.read().items()
            if rev >= min_revision
        }
        self._revised_lately.write(
            recent_revisions | dict.fromkeys(filter(None, days), revision)
        )

    def _latest(self, log_df: DataFrame) -> DataFrame:
        return first_row_per_key(
            log_df, self.layout.key, struct(-col("revision"), -col("attempt"))
        )

    def _compact(self, revision: int) -> None:
        """Drop superseded rows, except those that a retry of ``revision`` would read."""
        is_committed = col("revision") < revision

        def compact_log(log_df: DataFrame) -> DataFrame:
            return (
                self._latest(log_df.filter(is_committed))
                .withColumn("revision", lit(COMPACTED_REVISION))
                .union(log_df.filter(~is_committed))
            )

        self._log.rewrite(
            compact_log, self._doubled_subfolders() if self.layout.dated_by else None
        )

    def _doubled_subfolders(self) -> Days:
        """Return recently updated partitions whose row count has at least doubled since their last compaction.

        Compacting only these partitions bounds write amplification.
        """
        partition_expr = expr(PARTITION_EXPRESSIONS[self._log.split])
        has_doubled = expr(
            f"count(*) >= 2 * count_if(revision = {COMPACTED_REVISION}) AS doubled"
        )
        partitions_df = (
            self._log.read_subfolders(self._revised_lately.read())
            .groupBy(partition_expr)
            .agg(has_doubled)
        )
        return [day for day, _ in partitions_df.filter("doubled").collect()]
