"""Jobs that ingest raw captures into the store.

Ingestion is insert-only and idempotent: the first accepted reading for a site and timestamp is stored, however late it
arrives, and is never updated. Rejected input is written to a quarantine table with its verdict. Each job returns both
insert results, from which the newly inserted rows can be read back.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from suntally.ingest import ACCEPTED_SQL, REJECTED_SQL
from suntally.ingest.arrivals import validate_arrivals
from suntally.ingest.dumps import parse_dumps
from suntally.ingest.frames import parse_frames
from suntally.ingest.telegrams import (
    HEADER,
    TELEGRAM_KEY,
    conform_meter,
    extract_telegram_lines,
)
from suntally.operators.ordering import first_row_per_key
from suntally.schemas import ARRIVALS, DUMPS, FRAMES, LINES, READING_KEY, Layout
from suntally.session import cached
from suntally.sources.store import Store
from suntally.sources.tables import InsertResult, Table

TELEGRAM_LINES = LINES.adding(header_line_no="bigint")


class IngestResult(NamedTuple):
    readings: InsertResult
    rejected: InsertResult


@dataclass(frozen=True, eq=False)
class RawFeed:
    """A raw input feed: its target ``readings`` table, its quarantine table layout, and its ingest job."""

    name: str
    readings: str
    rejected: Layout
    ingest: Callable[[DataFrame, Store], IngestResult]

    def quarantine(self, store: Store) -> Table:
        return store.quarantine(self.name, self.rejected)


def ingest_frames(
    frames: DataFrame, store: Store, signed_temperature: bool = False
) -> IngestResult:
    """Ingest captured inverter response frames."""
    return _route_by_verdict(
        parse_frames(frames, signed_temperature), FRAME_FEED, store
    )


def ingest_telegrams(
    lines: DataFrame, store: Store, header: str = HEADER
) -> IngestResult:
    """Ingest telegrams from complete serial captures. All lines of a rejected telegram are quarantined."""
    with cached(
        extract_telegram_lines(lines, header).drop("trailer_line_no")
    ) as telegram_lines, cached(conform_meter(telegram_lines)) as parsed:
        rejected = telegram_lines.join(
            parsed.filter(REJECTED_SQL).select(*TELEGRAM_KEY, "verdict"), TELEGRAM_KEY
        )
        quarantine_result = TELEGRAM_FEED.quarantine(store).insert_absent(rejected)
        return IngestResult(
            _deduplicate_and_insert(
                parsed.filter(ACCEPTED_SQL),
                ["capture_id", "header_line_no"],
                store.meter,
            ),
            quarantine_result,
        )


def ingest_dumps(dumps: DataFrame, store: Store) -> IngestResult:
    """Ingest lines from inverter exports supplied by households."""
    return _route_by_verdict(parse_dumps(dumps), DUMP_FEED, store)


def ingest_arrivals(arrivals: DataFrame, store: Store) -> IngestResult:
    """Ingest meter rows that were parsed upstream."""
    return _route_by_verdict(validate_arrivals(arrivals), ARRIVAL_FEED, store)


FRAME_FEED = RawFeed("frames", "inverter", FRAMES, ingest_frames)
TELEGRAM_FEED = RawFeed("telegrams", "meter", TELEGRAM_LINES, ingest_telegrams)
DUMP_FEED = RawFeed("dumps", "inverter", DUMPS, ingest_dumps)
ARRIVAL_FEED = RawFeed("arrivals", "meter", ARRIVALS, ingest_arrivals)


def ingest_and_get_new_readings(
    feed: RawFeed, raw: DataFrame, store: Store
) -> DataFrame:
    """Ingest ``raw`` and return the inserted readings, scanning only the newly written files."""
    return feed.ingest(raw, store).readings.added().drop("day")


def _route_by_verdict(
    validated: DataFrame, feed: RawFeed, store: Store
) -> IngestResult:
    """Insert accepted rows and quarantine rejected ones. Expects one reading per row, keyed by arrival order."""
    with cached(validated):
        quarantine = feed.quarantine(store)
        readings = store.readings(feed.readings)
        quarantine_result = quarantine.insert_absent(
            validated.filter(REJECTED_SQL)
            .selectExpr(*quarantine.layout.names)
            .distinct()
        )
        return IngestResult(
            _deduplicate_and_insert(
                validated.filter(ACCEPTED_SQL), feed.rejected.key, readings
            ),
            quarantine_result,
        )


def _deduplicate_and_insert(
    accepted: DataFrame, order_cols: Sequence[str], readings: Table
) -> InsertResult:
    candidates = accepted.selectExpr(*readings.layout.names, *order_cols)
    return readings.insert_absent(
        first_row_per_key(candidates, READING_KEY, struct(*order_cols)),
        readings.days_of(accepted),
    )
