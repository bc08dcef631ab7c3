"""Date and time range filters for readings."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from suntally.functions.clock import MICROSECOND, timestamp_lit

# Calendar dates, where None matches rows with a null date.
Days = Collection[date | None]

# Maximum number of time ranges pushed down to a scan. Beyond this, the closest ranges are merged.
MAX_RANGES = 8


@dataclass(frozen=True)
class TimeRange:
    """A wall-clock time range from ``start`` to ``end``, inclusive."""

    start: datetime
    end: datetime

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the range starts at {self.start}, after its end at {self.end}"
            )

    @classmethod
    def dates(cls, start_date: date, end_date: date | None = None) -> TimeRange:
        """Create a range of full days from ``start_date`` through ``end_date``, which defaults to ``start_date``."""
        return cls(
            datetime.combine(start_date, time.min),
            datetime.combine(end_date or start_date, time.max),
        )

    @classmethod
    def trailing(cls, end: datetime, duration: timedelta) -> TimeRange:
        """Create a range from ``end - duration`` (exclusive) to ``end`` (inclusive)."""
        return cls(end - duration + MICROSECOND, end)

    def from_midnight(self, days_before: int = 0) -> TimeRange:
        """Return the range extended back to midnight, ``days_before`` days before its start date."""
        return TimeRange(
            datetime.combine(self.start.date() - timedelta(days_before), time.min),
            self.end,
        )


# Maps each date to its relevant time range. A value of None means the full day.
DailyTimeRanges = Mapping[date | None, TimeRange | None]


def with_day(readings: DataFrame) -> DataFrame:
    """Add ``day``, the calendar date of ``sample``, if it is missing. Stored tables already have it."""
    return (
        readings
        if "day" in readings.columns
        else readings.withColumn("day", to_date("sample"))
    )


def filter_by_time_range(readings: DataFrame, time_range: TimeRange) -> DataFrame:
    """Return the readings within ``time_range``. The predicate on ``day`` enables partition pruning."""
    return with_day(readings).filter(
        col("day").between(
            time_range.start.date().isoformat(), time_range.end.date().isoformat()
        )
        & col("sample").between(
            timestamp_lit(time_range.start), timestamp_lit(time_range.end)
        )
    )


def filter_by_dates(df: DataFrame, days: Days) -> DataFrame:
    """Return the rows whose ``day`` is in ``days``."""
    date_literals = ", ".join(sorted(f"DATE'{day}'" for day in set(days) if day))
    condition = f"day IN ({date_literals})" if date_literals else "false"
    return df.filter(f"{condition} OR day IS NULL" if None in days else condition)


def collect_time_ranges(df: DataFrame, column: str) -> DailyTimeRanges:
    """Collect the dates in ``column`` with their min and max timestamps, if any. Only one row per date is collected."""
    daily_bounds = (
        df.groupBy(to_date(column)).agg(F.min(column), F.max(column)).collect()
    )
    return {
        day: TimeRange(start, end) if isinstance(start, datetime) else None
        for day, start, end in daily_bounds
    }


def prefilter_by_time_ranges(
    df: DataFrame, column: str, daily_ranges: DailyTimeRanges
) -> DataFrame:
    """Return a superset of the rows with ``column`` in ``daily_ranges``, using a filter that enables file skipping."""
    ranges = sorted(
        filter(None, daily_ranges.values()), key=lambda time_range: time_range.start
    )
    if not ranges:
        return df
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1].end - ranges[i].start
    )
    split_indices = sorted(indices_by_gap[: MAX_RANGES - 1])
    conditions = [
        col(column).between(
            timestamp_lit(ranges[start].start), timestamp_lit(ranges[stop - 1].end)
        )
        for start, stop in zip(
            [0, *split_indices], [*split_indices, len(ranges)], strict=True
        )
    ]
    return df.filter(
        reduce(
            operator.or_, conditions, col(column).isNull() & lit(None in daily_ranges)
        )
    )


def expand_dates(days: Iterable[date], days_before: int, days_after: int) -> set[date]:
    """Return ``days`` plus the given number of days before and after each, limited to the supported date range."""
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(-days_before, days_after + 1)
    }
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
