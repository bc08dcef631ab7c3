"""Keyed Parquet tables with idempotent writes.

Plain Parquet has no transactions, so each table supports only one writer at a time.
"""

from __future__ import annotations

import math
import secrets
from calendar import monthrange
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    broadcast,
    col,
    count,
    expr,
    pmod,
    substring_index,
    to_date,
    xxhash64,
)

from suntally.operators.ranges import (
    Days,
    DailyTimeRanges,
    collect_time_ranges,
    prefilter_by_time_ranges,
    filter_by_dates,
)
from suntally.schemas import FEEDS, Layout
from suntally.session import create_local_dataframe, settings_applied
from suntally.sources import folders
from suntally.sources.marks import DateVersionFile

PartitionGranularity = Literal["day", "month"]

# Supported partition columns and the SQL expressions that derive them. An undated table has a single partition.
PARTITION_EXPRESSIONS = {"day": "day", "month": "trunc(day, 'month')", "part": "'all'"}
UNPARTITIONED = "unsplit"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

STAGING = "_staging"
STAGED = "_STAGED"
APPLIED = "_APPLIED"
VERSIONS_FILE = "_versions.json"

# Per-file overhead dominates when writing small partitions, so keep AQE from coalescing them into a single task.
WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4k"}
# Keep input partitions small: without a shuffle, each task sorts everything it scans.
LOAD_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m"}
LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

COMPACT_FILE_BYTES = 128 << 20


class PartitionFiles(NamedTuple):
    """File statistics for a partition. Every write uses new file names, so ``digest`` changes with the content."""

    number: int
    size: int
    digest: int


class InsertResult(NamedTuple):
    """Result of ``insert_absent``: the input dates, their new ``version``, and the prior versions (``replaced``)."""

    table: Table
    days: Days | None
    version: int
    replaced: Mapping[date, int]

    def added(self) -> DataFrame:
        """Read the inserted rows back from this write's files. The result is valid until the next rewrite."""
        return self.table.read_subfolders(self.days, f"{_file_prefix(self.version)}-*")


class Table:
    """A directory of Parquet files with a declared schema. A table that does not exist yet reads as empty.

    A dated table has an extra ``day`` column and is partitioned by day or month. Daily partitions suit partial
    rewrites. Monthly partitions produce fewer files for append-heavy tables; files are sorted by ``day``, so scans
    still skip other dates. ``split`` only applies to new tables: existing ones keep their partitioning. Unpartitioned
    tables are read-only. Readings tables also track ``versions`` for downstream jobs.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        layout: Layout,
        split: PartitionGranularity = "day",
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.layout = layout
        self._stored = layout.adding(day="date") if layout.dated_by else layout
        self._split_if_new = split if layout.dated_by else "part"
        self._versions = (
            DateVersionFile(spark, f"{self.location}/{VERSIONS_FILE}")
            if layout in FEEDS.values()
            else None
        )

    @property
    def split(self) -> str:
        return self._stored_split() or self._split_if_new

    def read(self, days: Days | DailyTimeRanges | None = None) -> DataFrame:
        """Read all rows, or only the given dates without listing other partitions.

        If ``days`` includes time ranges, rows outside them may be omitted so that the scan can skip their files.
        """
        df = self.read_subfolders(days)
        if isinstance(days, Mapping):
            df = prefilter_by_time_ranges(df, self.layout.dated_by, days)
        return df if days is None else filter_by_dates(df, days)

    def read_subfolders(self, days: Days | None, file_glob: str = "*") -> DataFrame:
        """Read the files matching ``file_glob`` in the partitions containing ``days``, or in all partitions."""
        partition_col = self._stored_split()
        if partition_col == UNPARTITIONED:
            df = self.spark.read.schema(self.layout.ddl).parquet(self.location)
            return self._with_day(df).selectExpr(*self._stored.names)
        if not (paths := self._paths(partition_col, days)):
            return _create_empty_dataframe(self.spark, self._stored)
        with self._listing():
            reader = self.spark.read.schema(self._stored.ddl).options(
                basePath=self.location, pathGlobFilter=file_glob
            )
            return reader.parquet(*paths).selectExpr(*self._stored.names)

    def inventory(self, days: Days | None = None) -> dict[date | None, PartitionFiles]:
        """Return file statistics by partition start date, for ``days`` or the whole table, without opening files."""
        self.recover()
        partition_col = self._stored_split()
        if partition_col not in PARTITION_EXPRESSIONS or not (
            paths := self._paths(partition_col, days)
        ):
            return {}
        with self._listing():
            files_df = (
                self.spark.read.format("binaryFile")
                .option("basePath", self.location)
                .load(paths)
            )
        aggregates = (
            count("*"),
            F.sum("length"),
            bit_xor(xxhash64(substring_index("path", "/", -1))),
        )
        return {
            start: PartitionFiles(*stats)
            for start, *stats in files_df.groupBy(_partition_date_column(partition_col))
            .agg(*aggregates)
            .collect()
        }

    def versions(self) -> dict[date, int]:
        """Return the version of each date in a readings table. It changes whenever that date's rows may have changed.

        Compaction preserves versions. In an externally written table, all dates start at version 0.
        """
        if versions := self._versions.read():
            return versions
        is_unpartitioned = self._stored_split() == UNPARTITIONED
        return dict.fromkeys(
            (
                self.days_of(self.read())
                if is_unpartitioned
                else self.days_in(self.subfolder_days())
            ),
            0,
        )

    def days_of(self, df: DataFrame) -> DailyTimeRanges | None:
        """Return the dates and time ranges covered by ``df``, or ``None`` for an undated table."""
        return (
            collect_time_ranges(df, self.layout.dated_by)
            if self.layout.dated_by
            else None
        )

    def days_in(self, partition_dates: Iterable[date]) -> list[date]:
        """Expand partition start dates into all the dates those partitions cover."""
        if self.split != "month":
            return list(partition_dates)
        month_lengths = {
            start: monthrange(start.year, start.month)[1] for start in partition_dates
        }
        return [
            start.replace(day=day + 1)
            for start, length in month_lengths.items()
            for day in range(length)
        ]

    def subfolder_days(self) -> list[date]:
        """Return the sorted start dates of the non-null partitions."""
        values = (name.partition("=")[2] for name in self._entries())
        return sorted(
            date.fromisoformat(value) for value in values if value != NULL_PARTITION
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without checking for existing keys."""
        self.recover()
        with self._changing(self.days_of(df) if self._versions else None):
            self._write(df, "append")

    def load(self, df: DataFrame) -> None:
        """Append scanned files without a shuffle. Suits monthly partitions, as each task writes a file to each."""
        self.recover()
        days = self.days_of(df) if self._versions else None
        with self._changing(days), settings_applied(self.spark, LOAD_SETTINGS):
            self._write_files(self._as_stored(df), "append")

    def insert_absent(
        self, df: DataFrame, days: Days | None = None, keys: DataFrame | None = None
    ) -> InsertResult:
        """Insert the rows whose key is not in the table yet. Keys must be unique within ``df``.

        Only the dates and time ranges covered by ``df`` are scanned. If ``df`` is expensive to compute, pass those
        as ``days``, and pass a cheaper DataFrame containing all of its keys as ``keys``.
        """
        self.recover()
        existing_partitioning = self._stored_split()
        if days is None and (existing_partitioning or self._versions):
            days = self.days_of(df)
        if existing_partitioning:
            key_cols = list(self.layout.key)
            # Semi-join first so that Spark can broadcast a small batch instead of shuffling the stored partitions.
            existing_df = self.read(days).join(
                (df if keys is None else keys).select(key_cols).distinct(),
                key_cols,
                "left_semi",
            )
            df = df.join(existing_df, key_cols, "left_anti")
        with self._changing(days) as insert_result:
            if days or days is None or not existing_partitioning:
                self._write(df, "append", None, _file_prefix(insert_result.version))
        return insert_result

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving the others unchanged."""
        self.recover()
        with self._changing(
            self._days_beside(self.days_of(df)) if self._versions else None
        ):
            self._write(df, "overwrite")

    def upsert(self, df: DataFrame, days: Days | None = None) -> None:
        """Replace existing rows that match ``df`` by key, and insert the rest of ``df``."""
        key_cols = list(self.layout.key)
        columns = self.layout.names
        self.rewrite(
            lambda existing_df: existing_df.join(df, key_cols, "left_anti")
            .select(columns)
            .union(df.select(columns)),
            self.days_of(df) if days is None else days,
        )

    def compact(
        self,
        today: date,
        file_bytes: int = COMPACT_FILE_BYTES,
        spare_files: int = 0,
        days: Days | None = None,
    ) -> None:
        """Compact each partition that ended before ``today`` into ``ceil(size / file_bytes)`` files.

        Partitions that exceed this target by at most ``spare_files`` are skipped. If ``days`` is given, only the
        partitions containing those dates are considered. An undated table is eligible regardless of ``today``.
        """
        current_partition = today.replace(day=1) if self.split == "month" else today
        file_counts = {}
        for start, stats in self.inventory(days).items():
            target_count = math.ceil(stats.size / file_bytes)
            if (
                start is None or start < current_partition
            ) and stats.number > target_count + spare_files:
                file_counts[start] = target_count
        if file_counts:
            self._replace(
                self.read_subfolders(
                    list(file_counts) if self.layout.dated_by else None
                ),
                file_counts,
            )

    def rewrite(
        self, transform: Callable[[DataFrame], DataFrame], days: Days | None = None
    ) -> None:
        """Rewrite the partitions containing ``days`` using ``transform``, which must not leave any of them empty.

        The output is fully staged before any partition is modified, so an interruption cannot lose data.
        """
        self.recover()
        if days is not None and not days:
            return
        transformed_df = transform(self.read_subfolders(days))
        with self._changing(self._days_beside(days) if self._versions else None):
            if self._stored_split():
                self._replace(transformed_df)
            else:
                self._write(transformed_df, "overwrite")

    def rewrite_as_empty(self, days: Days | None = None) -> None:
        """Truncate the partitions containing ``days``, or all partitions. No rows remain, so no staging is needed."""
        self.recover()
        partition_col = self._writable_split()
        paths = (
            [f"{self.location}/{name}" for name in self._entries()]
            if days is None
            else self._paths(partition_col, days)
        )
        with self._changing(self._days_beside(days) if self._versions else None):
            for path in paths:
                _create_empty_dataframe(self.spark, self._stored).drop(
                    partition_col
                ).write.mode("overwrite").parquet(path)

    def recover(self) -> None:
        """Complete any rewrite that was interrupted after staging. Runs before every write."""
        for name in folders.list_dir(self.spark, f"{self.location}/{STAGING}"):
            staging_dir = f"{self.location}/{STAGING}/{name}"
            is_staged, is_applied = (
                folders.exists(self.spark, f"{staging_dir}/{marker}")
                for marker in (STAGED, APPLIED)
            )
            if is_staged and not is_applied:
                with self._changing(()):
                    self._apply(staging_dir)

    @contextmanager
    def _changing(self, days: Days | None) -> Iterator[InsertResult]:
        """Assign ``days`` a new version both before and after a write.

        The first is negative and marks the write as pending. It survives an interruption, and the next write replaces
        it. The second tells any reader that ran during the write to read again.
        """
        version = 1 + secrets.randbits(62)
        if not self._versions:
            yield InsertResult(self, days, version, {})
            return
        previous_versions = self.versions()
        interim_versions = previous_versions | dict.fromkeys(
            filter(None, days), -version
        )
        pending_days = [
            day for day, day_version in interim_versions.items() if day_version < 0
        ]
        if pending_days:
            self._writable_split()
            self._versions.write(interim_versions)
        yield InsertResult(self, days, version, previous_versions)
        if pending_days:
            self._versions.write(
                interim_versions | dict.fromkeys(pending_days, version)
            )

    def _days_beside(self, days: Days | None) -> Days:
        """Return all dates in the partitions containing ``days``, or in the whole table."""
        return (
            self.versions()
            if days is None
            else self.days_in(filter(None, _get_partition_dates(self.split, days)))
        )

    def _paths(self, split: str | None, days: Days | None) -> list[str]:
        if not split or days is None:
            return [self.location] if split else []
        partition_names = sorted(
            f"{split}={start or NULL_PARTITION}"
            for start in _get_partition_dates(split, days)
        )
        return folders.find_existing_paths(self.spark, self.location, partition_names)

    def _replace(
        self, df: DataFrame, file_counts: Mapping[date | None, int] | None = None
    ) -> None:
        self._writable_split()
        with folders.staging_folder(
            self.spark, f"{self.location}/{STAGING}"
        ) as staging_dir:
            df.selectExpr(*self.layout.casts).write.mode("append").parquet(staging_dir)
            folders.write_marker_file(self.spark, staging_dir, STAGED)
            self._apply(staging_dir, file_counts)

    def _listing(self) -> AbstractContextManager:
        """Limit file listing parallelism, since by default Spark starts one task per directory."""
        return settings_applied(
            self.spark,
            {LISTING_PARALLELISM_KEY: self.spark.sparkContext.defaultParallelism},
        )

    def _apply(
        self, staging_dir: str, file_counts: Mapping[date | None, int] | None = None
    ) -> None:
        self._write(
            self.spark.read.schema(self.layout.ddl).parquet(staging_dir),
            "overwrite",
            file_counts,
        )
        folders.write_marker_file(self.spark, staging_dir, APPLIED)

    def _entries(self) -> Iterator[str]:
        return (
            name
            for name in folders.list_dir(self.spark, self.location)
            if name[0] not in "_."
        )

    def _stored_split(self) -> str | None:
        """Return the existing partition column, ``UNPARTITIONED`` for plain files, or ``None`` if there is no data."""
        name = next(self._entries(), None)
        if name is None:
            return None
        column = name.partition("=")[0]
        return column if column in PARTITION_EXPRESSIONS else UNPARTITIONED

    def _with_day(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("day", to_date(self.layout.dated_by))
            if self.layout.dated_by
            else df
        )

    def _writable_split(self) -> str:
        if (partition_col := self.split) == UNPARTITIONED:
            raise ValueError(
                f"{self.location} holds other files; load them into a new table first"
            )
        return partition_col

    def _write(
        self,
        df: DataFrame,
        mode: str,
        file_counts: Mapping[date | None, int] | None = None,
        prefix: str = "part",
    ) -> None:
        df = self._as_stored(df)
        # Unlike a plain repartition, a rebalance splits a skewed partition across several tasks.
        repartitioned_df = (
            self._dealt_into_files(df, file_counts)
            if file_counts
            else df.hint("rebalance", self.split)
        )
        self._write_files(repartitioned_df, mode, prefix)

    def _as_stored(self, df: DataFrame) -> DataFrame:
        partition_col = self._writable_split()
        return self._with_day(df.selectExpr(*self.layout.casts)).withColumn(
            partition_col, expr(PARTITION_EXPRESSIONS[partition_col])
        )

    def _write_files(self, df: DataFrame, mode: str, prefix: str = "part") -> None:
        partition_col = self._writable_split()
        sort_cols = dict.fromkeys(
            [
                partition_col,
                *(["day"] if self.layout.dated_by else []),
                *self.layout.key,
            ]
        )
        writer = (
            df.sortWithinPartitions(*sort_cols)
            .write.partitionBy(partition_col)
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.output.basename", prefix)
            # With the default attempt id, this commit would also publish leftover task output from a killed job.
            .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
        )
        with settings_applied(df.sparkSession, WRITE_SETTINGS):
            writer.mode(mode).parquet(self.location)

    def _dealt_into_files(
        self, df: DataFrame, file_counts: Mapping[date | None, int]
    ) -> DataFrame:
        file_counts_df = create_local_dataframe(
            self.spark, list(file_counts.items()), "_start date, _files int"
        )
        joined_df = df.join(
            broadcast(file_counts_df),
            _partition_date_column(self.split).eqNullSafe(col("_start")),
        )
        file_number = pmod(xxhash64(*self.layout.key), col("_files"))
        num_partitions = (
            sum(file_counts.values())
            - len(file_counts)
            + self.spark.sparkContext.defaultParallelism
        )
        return joined_df.repartition(num_partitions, "_start", file_number).select(
            df.columns
        )


def open_table(spark: SparkSession, location: str, layouts: Iterable[Layout]) -> Table:
    """Open the existing table at ``location`` using the first of ``layouts`` that matches its schema."""
    # After an interrupted rewrite, the staged copy may be the only data left.
    staging_dirs = [
        f"{location}/{STAGING}/{name}"
        for name in folders.list_dir(spark, f"{location}/{STAGING}")
    ]
    actual_dtypes = set(
        spark.read.option("recursiveFileLookup", True)
        .parquet(location, *staging_dirs)
        .dtypes
    ) | {("day", "date")}
    for layout in layouts:
        if actual_dtypes == set(layout.adding(day="date").columns.items()):
            return Table(spark, location, layout)
    raise ValueError(f"{location} has the columns of none of the expected tables")


def _file_prefix(version: int) -> str:
    return f"part-{version:x}"


def _get_partition_dates(split: str, days: Days) -> set[date | None]:
    return {day.replace(day=1) if day and split == "month" else day for day in days}


def _partition_date_column(split: str) -> Column:
    return col(split).try_cast("date")


def _create_empty_dataframe(spark: SparkSession, layout: Layout) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    columns = (
        f"CAST(NULL AS {data_type}) AS {name}"
        for name, data_type in layout.columns.items()
    )
    return spark.range(1).selectExpr(*columns).limit(0)
