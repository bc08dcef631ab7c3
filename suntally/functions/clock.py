"""Wall-clock arithmetic that is independent of the session time zone.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert a ``timestamp_ntz`` using the session time
zone, which shifts timestamps near DST transitions. Subtraction and ``timestampadd`` do not.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    format_string,
    lit,
    pmod,
    timestamp_add,
    try_make_timestamp_ntz,
    when,
)

from suntally.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def timestamp_lit(time: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal for a naive datetime."""
    if time.tzinfo is not None:
        raise ValueError(f"expected a wall-clock time without a zone, got {time}")
    return expr(f"TIMESTAMP_NTZ'{time.isoformat(sep=' ')}'")


def interval(duration: timedelta) -> Column:
    return expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return call_function(
        "div", as_column(end) - as_column(start), interval(MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def to_micros(time: ColumnOrName) -> Column:
    return micros_between(timestamp_lit(EPOCH), time)


def from_micros(micros: ColumnOrName) -> Column:
    return timestamp_add("MICROSECOND", micros, timestamp_lit(EPOCH))


def floor_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round ``time`` down to a multiple of ``step`` since the epoch."""
    return timestamp_add(
        "MICROSECOND", -pmod(to_micros(time), lit(step // MICROSECOND)), time
    )


def nearest_time(time: ColumnOrName, step: timedelta) -> Column:
    """Round ``time`` to the nearest multiple of ``step`` since the epoch. Ties round up."""
    return floor_time(as_column(time) + interval(step / 2), step)


def format_hour_minute(time: ColumnOrName) -> Column:
    return format_string("%02d:%02d", F.hour(time), F.minute(time))


def time_from_parts(
    year: Column,
    month: Column,
    day: Column,
    hour: Column,
    minute: Column,
    second: Column,
) -> Column:
    """Build a timestamp from its parts, or null if they are invalid. Also rejects second 60, which Spark accepts."""
    return when(
        second < 60, try_make_timestamp_ntz(year, month, day, hour, minute, second)
    )
