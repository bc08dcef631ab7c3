"""Commands that stream from Parquet directories and incrementally update tables in the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from suntally.schemas import ARRIVALS, FRAMES, INVERTER, LINES, METER
from suntally.sources.store import Store
from suntally.streaming import arrivals, balances, ingest, sessions, snapshot, status
from suntally.streaming.runner import Schedule


def stream_frames(
    spark: SparkSession, source: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Ingest captured inverter frames as they arrive."""
    return ingest.stream_inverter_ingest(
        schedule.read(spark, source, FRAMES), Store(spark, store), schedule
    )


def stream_telegrams(
    spark: SparkSession, source: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Ingest serial captures as they arrive."""
    return ingest.stream_meter_ingest(
        schedule.read(spark, source, LINES), Store(spark, store), schedule
    )


def stream_status(
    spark: SparkSession,
    store: str,
    schedule: Schedule,
    source: str | None = None,
    frames: str | None = None,
    lines: str | None = None,
) -> StreamingQuery:
    """Store incoming readings and update the affected five-minute status rows.

    Pass any combination of --source (parsed meter rows), --frames (inverter frames) and --lines (serial captures).
    """
    arrival_stream, frame_stream, line_stream = (
        path and schedule.read(spark, path, layout)
        for path, layout in ((source, ARRIVALS), (frames, FRAMES), (lines, LINES))
    )
    return status.stream_status(
        arrival_stream, Store(spark, store), schedule, frame_stream, line_stream
    )


def stream_daily(
    spark: SparkSession, meter: str, inverter: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update daily totals from the meter and inverter feeds."""
    return balances.stream_daily_output(
        *_read_feeds(spark, meter, inverter, schedule), Store(spark, store), schedule
    )


def stream_snapshot(
    spark: SparkSession, meter: str, inverter: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Incrementally update each site's twelve dashboard metrics from the meter and inverter feeds."""
    return snapshot.stream_energy_snapshot(
        *_read_feeds(spark, meter, inverter, schedule), Store(spark, store), schedule
    )


def stream_consumption(
    spark: SparkSession, meter: str, inverter: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Join the meter and inverter feeds by minute to compute instantaneous consumption."""
    return balances.stream_live_consumption(
        *_read_feeds(spark, meter, inverter, schedule), Store(spark, store), schedule
    )


def stream_sessions(
    spark: SparkSession, inverter: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Track each inverter's production sessions."""
    return sessions.stream_production_sessions(
        schedule.read(spark, inverter, INVERTER), Store(spark, store), schedule
    )


def stream_silences(
    spark: SparkSession, source: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Raise an alert when a site's meter rows stop arriving, and close it when they resume."""
    return sessions.stream_silent_sites(
        schedule.read(spark, source, ARRIVALS), Store(spark, store), schedule
    )


def stream_areas(
    spark: SparkSession, source: str, sites: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Aggregate incoming meter rows into five-minute import and export per grid area."""
    return arrivals.stream_area_power(
        schedule.read(spark, source, ARRIVALS), sites, Store(spark, store), schedule
    )


def stream_audit(
    spark: SparkSession, source: str, store: str, schedule: Schedule
) -> StreamingQuery:
    """Classify each incoming meter row as fresh, out of order, replayed or conflicting."""
    return arrivals.stream_arrival_audit(
        schedule.read(spark, source, ARRIVALS), Store(spark, store), schedule
    )


def _read_feeds(
    spark: SparkSession, meter: str, inverter: str, schedule: Schedule
) -> tuple[DataFrame, DataFrame]:
    return schedule.read(spark, meter, METER), schedule.read(spark, inverter, INVERTER)


COMMANDS = (
    stream_frames,
    stream_telegrams,
    stream_status,
    stream_daily,
    stream_snapshot,
    stream_consumption,
    stream_sessions,
    stream_silences,
    stream_areas,
    stream_audit,
)
