"""Plans for the energy reports and their underlying time series."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from suntally.energy import comparison, days, repair, slots, snapshot, status, usage
from suntally.functions.clock import HOUR
from suntally.functions.periods import Grain
from suntally.ingest.frames import parse_full_readings
from suntally.jobs import daily, history, publish
from suntally.plans import AS_OF, REPORTING_START, TODAY, create_scratch_store
from suntally.schemas import METER_COUNTERS, READING_KEY
from suntally.session import create_work_dir
from suntally.sources.fleet import Fleet

ZEROED_YIELD_COLUMNS = ("yield_today_raw", "yield_today", "changed")


def interval_status(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    lookback: timedelta = HOUR,
) -> DataFrame:
    """Compute each site's recent five-minute generation and consumption, with inverter diagnostics."""
    fleet = Fleet(spark, data_dir)
    return status.compute_interval_status(fleet.meter, fleet.inverter, as_of, lookback)


def interval_status_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the full five-minute status history, one row per slot, partitioned by date."""
    fleet = Fleet(spark, data_dir)
    return (
        history.backfill_status(
            fleet.meter, fleet.inverter, create_scratch_store(fleet, split="day")
        )
        .read()
        .drop("day")
    )


def publish_status_batches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Write the trailing hour's status to an outbox as request bodies of at most 30 records."""
    fleet = Fleet(spark, data_dir)
    return publish.publish_status(
        fleet.meter, fleet.inverter, create_work_dir(spark, "outbox"), as_of
    )


def export_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each site's full status history to an outbox in batches of at most 30 records."""
    fleet = Fleet(spark, data_dir)
    export_dir = create_work_dir(spark, "export")
    return publish.export_status_history(
        fleet.meter, fleet.inverter, f"{export_dir}/records", f"{export_dir}/outbox"
    )


def daily_output_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each site's daily generation, export, peak power and consumption to a table and return it."""
    fleet = Fleet(spark, data_dir)
    return daily.write_daily(
        fleet.meter, fleet.inverter, create_scratch_store(fleet)
    ).read()


def publish_daily_output(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Write yesterday's and today's totals to an outbox as one request body per site and date."""
    fleet = Fleet(spark, data_dir)
    return publish.publish_daily(
        fleet.meter, fleet.inverter, create_work_dir(spark, "outbox"), today
    )


def usage_report(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORTING_START,
    last: date = TODAY,
    grain: Grain = "month",
) -> DataFrame:
    """Report import, export, generation, consumption, self-consumption and self-sufficiency per site and period."""
    return _build_usage_report(Fleet(spark, data_dir), first, last, grain).drop("grain")


def usage_totals(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORTING_START,
    last: date = TODAY,
    grain: Grain = "month",
) -> DataFrame:
    """Aggregate the usage report into one row of totals per site."""
    fleet = Fleet(spark, data_dir)
    return usage.compute_usage_totals(
        _build_usage_report(fleet, first, last, grain), fleet.sites
    ).drop("grain")


def usage_by_grain(
    spark: SparkSession,
    data_dir: str,
    first: date = REPORTING_START,
    last: date = TODAY,
) -> DataFrame:
    """Build the usage report by day, ISO week, quarter and year in a single scan."""
    report = _build_usage_report(
        Fleet(spark, data_dir), first, last, "day", "week", "quarter", "year"
    )
    return report.drop("period_start", "period_end", "net_usage")


def period_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's monthly and yearly yield from the lifetime counter."""
    return usage.period_yield(Fleet(spark, data_dir).inverter, "month", "year")


def year_over_year_yield(
    spark: SparkSession,
    data_dir: str,
    base_year: int = TODAY.year - 1,
    other_year: int = TODAY.year,
) -> DataFrame:
    """Compare monthly and yearly yield, both absolute and per kWp, between two years."""
    fleet = Fleet(spark, data_dir)
    return comparison.compare_year_over_year(
        fleet.inverter, fleet.sites, base_year, other_year
    )


def energy_sensors(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the twelve daily and lifetime sensor values for each site's dashboard."""
    fleet = Fleet(spark, data_dir)
    return snapshot.unpivot_sensors(
        snapshot.build_energy_snapshot(fleet.meter, fleet.inverter, as_of)
    )


def repair_daily_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the daily yield counter in the inverter readings and register the ``inverter_repaired`` SQL view."""
    return repair.create_repaired_view(Fleet(spark, data_dir).inverter)


def zero_yield_while_waiting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode frames and zero out the stale previous-day yield reported by inverters in the waiting state."""
    zeroed = repair.zero_stale_yield(
        parse_full_readings(Fleet(spark, data_dir).frames), repair.waiting_status_rule()
    )
    return zeroed.select("frame_id", *READING_KEY, "status", *ZEROED_YIELD_COLUMNS)


def zero_yield_before_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out the daily yield counter before each day's minimum reading."""
    inverter = Fleet(spark, data_dir).inverter
    return repair.zero_stale_yield(inverter, repair.before_minimum()).select(
        *READING_KEY, *ZEROED_YIELD_COLUMNS
    )


def zero_yield_before_last_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero out the daily yield counter before each day's last zero reading."""
    inverter = Fleet(spark, data_dir).inverter
    return repair.zero_stale_yield(inverter, repair.before_last_zero()).select(
        *READING_KEY, *ZEROED_YIELD_COLUMNS
    )


def inverter_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the repaired inverter history to five-minute slots."""
    value_cols = ("power_ac", "temperature", "yield_total", "yield_today")
    repaired = repair.repair_daily_yield(Fleet(spark, data_dir).inverter).select(
        *READING_KEY, *value_cols
    )
    return slots.inverter_slots(repaired).select(
        "site_id", "slot", "sample", "reading_count", *value_cols
    )


def meter_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meter readings that align with five-minute slots."""
    slotted = slots.meter_slots(Fleet(spark, data_dir).meter)
    return slotted.select(
        *READING_KEY, "slot", "is_first", *METER_COUNTERS, "power_in", "power_out"
    )


def day_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter counter's opening value per site and day from the previous day's readings."""
    return days.compute_daily_baselines(Fleet(spark, data_dir).meter)


def daily_inverter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each inverter's yield, peak power and reporting hours per day."""
    return days.daily_inverter_summary(Fleet(spark, data_dir).inverter)


def energy_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative import and export since midnight, per tariff, for each meter reading."""
    counters = Fleet(spark, data_dir).meter.select(*READING_KEY, *METER_COUNTERS)
    return days.with_energy_since_midnight(
        counters, days.compute_daily_baselines(counters)
    ).drop(*METER_COUNTERS)


def nearest_power_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute instantaneous consumption by joining each meter reading to the inverter reading nearest in time."""
    fleet = Fleet(spark, data_dir)
    return slots.nearest_power_balance(fleet.meter, fleet.inverter)


def quarter_hour_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import and export per 15-minute interval by interpolating irregular counter readings."""
    return slots.compute_quarter_hour_energy(Fleet(spark, data_dir).meter)


def _build_usage_report(
    fleet: Fleet, first: date, last: date, *grains: Grain
) -> DataFrame:
    return usage.build_usage_report(
        fleet.meter, fleet.inverter, fleet.sites, first, last, grains
    )
