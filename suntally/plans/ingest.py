"""Plans that validate, decode and store raw captures."""

from pyspark.sql import DataFrame, SparkSession

from suntally.analytics import captures, submeters
from suntally.ingest import frames, telegrams
from suntally.jobs import daily, ingest
from suntally.plans import create_scratch_store
from suntally.sources.fleet import Fleet


def ingest_inverter_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest captured frames into the inverter table and return the newly inserted readings."""
    fleet = Fleet(spark, data_dir)
    return ingest.ingest_and_get_new_readings(
        ingest.FRAME_FEED, fleet.frames, create_scratch_store(fleet, "inverter")
    )


def ingest_meter_telegrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest serial captures into the meter table and return the newly inserted readings."""
    fleet = Fleet(spark, data_dir)
    return ingest.ingest_and_get_new_readings(
        ingest.TELEGRAM_FEED, fleet.lines, create_scratch_store(fleet, "meter")
    )


def import_inverter_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import household-supplied dumps into the inverter table and return the newly inserted readings."""
    fleet = Fleet(spark, data_dir)
    return ingest.ingest_and_get_new_readings(
        ingest.DUMP_FEED, fleet.dumps, create_scratch_store(fleet, "inverter")
    )


def append_new_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parsed arrivals into the meter table, keeping the first row per key, and return the table."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet, "meter")
    ingest.ingest_arrivals(fleet.arrivals, store)
    return store.meter.read().drop("day")


def raw_to_daily_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job on raw inverter and meter captures and return the daily totals."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet, "meter", "inverter")
    daily.nightly_run(fleet.frames, fleet.lines, store)
    return daily.get_daily_table(store).read()


def late_daily_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late-arriving meter rows and return the new or changed daily totals that must be republished."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet, "meter", "inverter")
    daily.rebuild_daily(store)
    return daily.apply_late_arrivals(fleet.arrivals, store)


def decode_inverter_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode inverter frames into full readings, including all four trackers, status and operating hours."""
    return frames.parse_full_readings(Fleet(spark, data_dir).frames)


def frame_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each inverter frame and report the first failed check, if any."""
    return frames.get_frame_verdicts(Fleet(spark, data_dir).frames)


def assemble_telegrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble complete meter telegrams from serial captures."""
    return telegrams.assemble_telegrams(Fleet(spark, data_dir).lines)


def meter_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every code, value and unit in the telegrams, including codes that are not stored."""
    return telegrams.parse_meter_observations(Fleet(spark, data_dir).lines)


def telegram_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each telegram, including incomplete ones, and report the rejection reason, if any."""
    return telegrams.get_telegram_verdicts(Fleet(spark, data_dir).lines)


def unmapped_meter_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meter codes that are not mapped to a stored column and report their prevalence."""
    return captures.find_unmapped_codes(meter_observations(spark, data_dir))


def telegram_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each telegram's checksum to detect readings corrupted in transit."""
    return captures.compute_telegram_checksums(Fleet(spark, data_dir).lines)


def meter_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert telegram timestamps to UTC, flagging local times that collide at the autumn DST transition."""
    return captures.convert_meter_time_to_utc(meter_observations(spark, data_dir))


def capture_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute frame and telegram rejection rates per site to identify collectors that need maintenance."""
    fleet = Fleet(spark, data_dir)
    return captures.capture_health(fleet.frames, fleet.lines)


def submeter_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily gas and water usage from the sub-meter readings in intact telegrams."""
    return submeters.compute_daily_usage(
        submeters.parse_submeter_readings(Fleet(spark, data_dir).lines)
    )
