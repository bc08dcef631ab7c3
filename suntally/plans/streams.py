"""Plans that replay the fleet's history through a streaming job and return the final output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from suntally.energy.status import TRACKER_COLUMNS
from suntally.functions.clock import to_micros
from suntally.plans import create_scratch_store
from suntally.schemas import ARRIVALS, FEEDS, FRAMES, LINES, METER_COUNTERS
from suntally.sources.fleet import Fleet
from suntally.sources.store import Store
from suntally.streaming import arrivals, balances, ingest, sessions, snapshot, status
from suntally.streaming.replay import Recording, replay


def stream_inverter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of captured frames into the inverter table."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    replay(
        partial(ingest.stream_inverter_ingest, store=store), _frames_recording(fleet)
    )
    return store.inverter.read().drop("day")


def stream_meter_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of serial captures into the meter table."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    replay(partial(ingest.stream_meter_ingest, store=store), _captures_recording(fleet))
    return store.meter.read().drop("day")


def stream_interval_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-minute status table as meter rows arrive."""
    fleet = Fleet(spark, data_dir)
    store = _create_store_with_history(fleet)
    replay(partial(status.stream_status, store=store), _arrivals_recording(fleet))
    return (
        status.status_table(store)
        .read()
        .drop("temperature", "voltage_ac", *TRACKER_COLUMNS)
    )


def stream_raw_to_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the five-minute status table from raw inverter and meter captures."""
    fleet = Fleet(spark, data_dir)
    store = _create_store_with_history(fleet)
    replay(
        partial(status.stream_raw_to_status, store=store),
        _frames_recording(fleet),
        _captures_recording(fleet),
    )
    return status.status_table(store).read()


def stream_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each site's daily totals from the meter and inverter feeds."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    feeds = _feed_recording(fleet, "meter", *METER_COUNTERS), _feed_recording(
        fleet, "inverter", "power_ac", "yield_total"
    )
    replay(partial(balances.stream_daily_output, store=store), *feeds)
    return balances.current_daily(store)


def stream_energy_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's twelve dashboard metrics as of its latest reading."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    feeds = _feed_recording(fleet, "meter", *METER_COUNTERS), _feed_recording(
        fleet, "inverter", "yield_today", "yield_total"
    )
    replay(partial(snapshot.stream_energy_snapshot, store=store), *feeds)
    return snapshot.current_snapshot(store)


def stream_live_consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's instantaneous consumption by matching the meter and inverter feeds per minute."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    feeds = _feed_recording(fleet, "meter", "power_in", "power_out"), _feed_recording(
        fleet, "inverter", "power_ac"
    )
    replay(partial(balances.stream_live_consumption, store=store), *feeds)
    return balances.current_consumption(store)


def stream_production_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each inverter's readings into continuous production sessions, including open sessions."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    inverter_recording = _feed_recording(fleet, "inverter", "power_ac", "yield_total")
    replay(
        partial(sessions.stream_production_sessions, store=store), inverter_recording
    )
    return sessions.sessions_table(store).read()


def stream_silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a site sends no data for over an hour, and record when it resumes."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    arrivals_by_time = Recording(fleet.arrivals, ARRIVALS, to_micros("arrived_at"))
    replay(partial(sessions.stream_silent_sites, store=store), arrivals_by_time)
    return sessions.silences_table(store).read()


def stream_area_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate incoming meter rows into five-minute import and export per grid area."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    replay(
        partial(arrivals.stream_area_power, sites=fleet.location("sites"), store=store),
        _arrivals_recording(fleet),
    )
    return arrivals.areas_table(store).read()


def stream_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming meter row as fresh, out of order, replayed or conflicting."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    replay(
        partial(arrivals.stream_arrival_audit, store=store), _arrivals_recording(fleet)
    )
    return (
        arrivals.audit_table(store)
        .read()
        .select("arrival_id", "site_id", "sample", "verdict", "too_late")
    )


def _create_store_with_history(fleet: Fleet) -> Store:
    store = create_scratch_store(fleet)
    for feed in FEEDS:
        store.readings(feed).load(fleet.readings(feed))
    return store


def _feed_recording(fleet: Fleet, feed: str, *columns: str) -> Recording:
    return Recording(
        fleet.readings(feed), FEEDS[feed].only(*columns), to_micros("sample")
    )


def _arrivals_recording(fleet: Fleet) -> Recording:
    return Recording(fleet.arrivals, ARRIVALS, col("arrival_id"))


def _frames_recording(fleet: Fleet) -> Recording:
    return Recording(fleet.frames, FRAMES, col("frame_id"))


def _captures_recording(fleet: Fleet) -> Recording:
    return Recording(fleet.lines, LINES, col("capture_id"))
