"""Commands for ingesting and exporting readings and maintaining the store."""

from datetime import date, datetime, timedelta
from pathlib import PurePosixPath

from pyspark.sql import SparkSession

from suntally.analytics.sharing import SETTLEMENT, build_monthly_statements
from suntally.cli.reports import deliver
from suntally.energy.days import DAILY_OUTPUT
from suntally.energy.status import STATUS
from suntally.ingest.telegrams import HEADER
from suntally.jobs import daily, databases, erasure, history, ingest, settlement
from suntally.operators.ranges import TimeRange
from suntally.schemas import (
    ARRIVALS,
    DUMPS,
    FEEDS,
    FRAMES,
    HOUSEHOLD_TABLES,
    LINES,
    METER,
    SITES,
)
from suntally.sources.database import JdbcTable, load_household_tables
from suntally.sources.exports import export_csv
from suntally.sources.fleet import Fleet, read_files
from suntally.sources.serial_logs import SITE_ID_PATTERN, read_serial_logs
from suntally.sources.store import Store
from suntally.sources.tables import COMPACT_FILE_BYTES, Table, open_table
from suntally.streaming.arrivals import ARRIVAL_AUDIT

DATED_LAYOUTS = (
    *FEEDS.values(),
    *(layout.adding(verdict="string") for layout in (FRAMES, ARRIVALS)),
    ARRIVAL_AUDIT,
    DAILY_OUTPUT,
    STATUS,
    SETTLEMENT,
)
SITE_LAYOUTS = (
    *HOUSEHOLD_TABLES.values(),
    *DATED_LAYOUTS,
    *(layout.adding(verdict="string") for layout in (ingest.TELEGRAM_LINES, DUMPS)),
)


def load_store(
    spark: SparkSession,
    meter: str,
    inverter: str,
    store: str,
    output: str | None = None,
) -> None:
    """Validate meter and inverter readings, load them into the store, and summarise each date partition."""
    history.load_store(Store(spark, store), {"meter": meter, "inverter": inverter})
    deliver(history.build_store_manifest(Store(spark, store)), output, "feed", "day")


def register_sites(
    spark: SparkSession, source: str, store: str, file_format: str = "parquet"
) -> None:
    """Upsert sites into the store's site registry."""
    Store(spark, store).table("sites", SITES).upsert(
        read_files(spark, source, SITES, file_format)
    )


def copy_database(
    spark: SparkSession, config: str, output: str, feed: str = "inverter"
) -> None:
    """Copy a table of readings from a relational database and verify that no rows were lost.

    The [database] config section sets url, table, any JDBC options, and site_id if the table has no such column.
    """
    databases.copy_database(
        JdbcTable.from_config(config), Table(spark, output, FEEDS[feed])
    )


def merge_households(
    spark: SparkSession, config: str, store: str, output: str | None = None
) -> None:
    """Merge per-household databases into the store and report a summary per site and date.

    Each household has a config section with site_id, url, meter_table, inverter_table and any JDBC options.
    """
    report = databases.merge_households(
        load_household_tables(config), Store(spark, store)
    )
    deliver(report, output, "feed", "site_id", "day")


def ingest_frames(
    spark: SparkSession,
    source: str,
    store: str,
    file_format: str = "parquet",
    signed_temperature: bool = False,
) -> None:
    """Validate and decode captured inverter frames, and store the new readings."""
    ingest.ingest_frames(
        read_files(spark, source, FRAMES, file_format),
        Store(spark, store),
        signed_temperature,
    )


def ingest_telegrams(
    spark: SparkSession,
    source: str,
    store: str,
    file_format: str = "parquet",
    header: str = HEADER,
) -> None:
    """Split serial captures into telegrams, validate them, and store the new readings."""
    ingest.ingest_telegrams(
        read_files(spark, source, LINES, file_format), Store(spark, store), header
    )


def ingest_logs(
    spark: SparkSession,
    source: str,
    store: str,
    site_pattern: str = SITE_ID_PATTERN,
    header: str = HEADER,
) -> None:
    """Read plain-text meter serial logs named by site id (e.g. 4711.log) and store the new readings."""
    ingest.ingest_telegrams(
        read_serial_logs(spark, source, site_pattern), Store(spark, store), header
    )


def ingest_dumps(
    spark: SparkSession, source: str, store: str, file_format: str = "parquet"
) -> None:
    """Parse household inverter exports and store the new readings."""
    ingest.ingest_dumps(
        read_files(spark, source, DUMPS, file_format), Store(spark, store)
    )


def ingest_arrivals(
    spark: SparkSession,
    source: str,
    store: str,
    file_format: str = "parquet",
    output: str | None = None,
) -> None:
    """Store parsed meter rows, update the daily totals, and list the days to republish."""
    arrivals = read_files(spark, source, ARRIVALS, file_format)
    daily.apply_late_arrivals(
        arrivals,
        Store(spark, store),
        lambda changes: deliver(changes, output, "site_id", "day"),
    )


def nightly(spark: SparkSession, frames: str, lines: str, store: str) -> None:
    """Ingest raw inverter frames and serial captures, then update the daily totals."""
    daily.nightly_run(
        read_files(spark, frames, FRAMES),
        read_files(spark, lines, LINES),
        Store(spark, store),
    )


def rebuild_daily(spark: SparkSession, store: str) -> None:
    """Recompute the daily totals from all stored readings."""
    daily.rebuild_daily(Store(spark, store))


def thin_meter(
    spark: SparkSession, store: str, before: date, since: date = date.min
) -> None:
    """Downsample old meter history to about one row per hour, preserving daily and monthly aggregates."""
    history.downsample_meter_history(Store(spark, store).meter, before, since)


def compact(
    spark: SparkSession,
    source: str,
    today: date,
    file_mb: int = COMPACT_FILE_BYTES >> 20,
) -> None:
    """Compact small files in the table at --source, for date partitions before --today."""
    open_table(spark, source, DATED_LAYOUTS).compact(today, file_mb << 20)


def erase_unregistered(
    spark: SparkSession,
    sites: str,
    tables: list[str],
    audit: str,
    output: str | None = None,
) -> None:
    """Delete unregistered households' data from stored tables and report what was removed.

    Supports tables of readings, raw captures, locations, quarantined rows, daily totals, status history and
    settlements.
    """
    registered_sites = read_files(spark, sites, SITES)
    if registered_sites.dropna(subset="site_id").isEmpty():
        raise SystemExit(f"{sites} registers no site, so everything would be erased")
    tables_by_name = {
        PurePosixPath(path).stem: open_table(spark, path, SITE_LAYOUTS)
        for path in tables
    }
    if len(tables_by_name) < len(tables):
        raise SystemExit("the audit needs a different name for each table")
    report = erasure.erase_unregistered(
        registered_sites, tables_by_name, Table(spark, audit, erasure.AUDIT)
    )
    deliver(report, output, "registered", "table_name", "site_id")


def settle_sharing(
    spark: SparkSession,
    store: str,
    first: date = date.min,
    last: date = date.max,
    output: str | None = None,
) -> None:
    """Store the quarter-hour solar sharing settlement and report statements for the affected months."""
    fleet = Fleet(spark, store)
    settlements = settlement.write_settlement(
        fleet.meter, fleet.sites, Store(spark, store), first, last
    ).read()
    statement_rows = settlements.filter(
        f"day BETWEEN DATE'{first.replace(day=1)}' AND last_day(DATE'{last}')"
    )
    deliver(build_monthly_statements(statement_rows), output, "site_id", "period")


def export_meter(
    spark: SparkSession,
    store: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    first: date | None = None,
    last: date | None = None,
    lookback: timedelta | None = None,
) -> None:
    """Export meter readings as CSV partitioned by date and print the export directory.

    Use --start and --end for a time range, --first and --last for a date range, --first alone for a single
    date, or --end and --lookback for a trailing window with an exclusive start.
    """
    match start, end, first, last, lookback:
        case datetime(), datetime(), None, None, None:
            time_range = TimeRange(start, end)
        case None, None, date(), _, None:
            time_range = TimeRange.dates(first, last)
        case None, datetime(), None, None, timedelta():
            time_range = TimeRange.trailing(end, lookback)
        case _:
            raise SystemExit(
                "give --start and --end, --first with or without --last, or --end and --lookback"
            )
    print(export_csv(Store(spark, store).meter.read(), METER, time_range, output))


COMMANDS = (
    load_store,
    register_sites,
    copy_database,
    merge_households,
    ingest_frames,
    ingest_telegrams,
    ingest_logs,
    ingest_dumps,
    ingest_arrivals,
    nightly,
    rebuild_daily,
    thin_meter,
    compact,
    erase_unregistered,
    settle_sharing,
    export_meter,
)
