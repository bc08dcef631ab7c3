"""Plans for fleet analytics: balances, data quality, demand, the grid and solar performance."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from suntally.analytics import (
    activity,
    balances,
    batteries,
    counters,
    curves,
    demand,
    grid,
    inverters,
    quality,
    yields,
)
from suntally.analytics.sharing import build_monthly_statements
from suntally.energy.days import compute_daily_balance, get_valid_daily_balances
from suntally.energy.slots import compute_quarter_hour_energy
from suntally.jobs.settlement import write_settlement
from suntally.plans import REPORTING_START, create_scratch_store
from suntally.session import create_work_dir
from suntally.sources.fleet import Fleet
from suntally.sources.tables import Table


def fleet_daily_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the daily energy balance and self-sufficiency per grid area and for the whole fleet."""
    fleet = Fleet(spark, data_dir)
    return balances.fleet_daily_balance(
        get_valid_daily_balances(fleet.meter, fleet.inverter), fleet.sites
    )


def rolling_self_sufficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute self-consumption and self-sufficiency per site and day over a trailing 30-day window."""
    fleet = Fleet(spark, data_dir)
    return balances.rolling_self_sufficiency(
        get_valid_daily_balances(fleet.meter, fleet.inverter)
    )


def seasonal_energy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's typical daily energy balance by calendar month and by day of week."""
    fleet = Fleet(spark, data_dir)
    return balances.seasonal_energy_profile(
        get_valid_daily_balances(fleet.meter, fleet.inverter)
    )


def contract_year_netting(
    spark: SparkSession, data_dir: str, default_start: date = REPORTING_START
) -> DataFrame:
    """Compute import net of export per site, tariff and contract year."""
    fleet = Fleet(spark, data_dir)
    return balances.contract_year_netting(fleet.meter, fleet.sites, default_start)


def measure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly totals across the calculation methods used by the reports."""
    fleet = Fleet(spark, data_dir)
    return balances.measure_reconciliation(fleet.meter, fleet.inverter)


def home_battery_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate each site's monthly reduction in grid import and export with a 5, 10 or 15 kWh battery."""
    return batteries.simulate_battery_savings(
        compute_quarter_hour_energy(Fleet(spark, data_dir).meter)
    )


def area_energy_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly statements of the solar energy each site received from and supplied to its neighbours."""
    fleet = Fleet(spark, data_dir)
    return build_monthly_statements(
        write_settlement(fleet.meter, fleet.sites, create_scratch_store(fleet)).read()
    )


def reset_safe_monthly_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly energy per counter, accounting for meter replacements and glitches."""
    fleet = Fleet(spark, data_dir)
    return counters.reset_safe_monthly_energy(fleet.meter, fleet.inverter)


def counter_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect decreases in lifetime counters, distinguishing transient glitches from resets."""
    fleet = Fleet(spark, data_dir)
    return counters.counter_drops(fleet.meter, fleet.inverter)


def clean_yield_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a monotonic lifetime yield counter that ignores glitches and continues across inverter replacements."""
    return counters.clean_yield_counter(Fleet(spark, data_dir).inverter)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each feed relative to the site's polling interval."""
    fleet = Fleet(spark, data_dir)
    return quality.reading_gaps(fleet.meter, fleet.inverter)


def daily_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness per site and calendar day, showing where missing data prevents daily totals."""
    fleet = Fleet(spark, data_dir)
    return quality.daily_completeness(fleet.meter, fleet.inverter)


def implausible_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find negative or implausible daily totals that should not be published, with their likely cause."""
    fleet = Fleet(spark, data_dir)
    return quality.find_implausible_days(
        compute_daily_balance(fleet.meter, fleet.inverter)
    )


def counter_power_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each meter's counters with its power readings, per month."""
    return quality.counter_power_agreement(Fleet(spark, data_dir).meter)


def reading_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a monthly data-quality profile for every value column in both feeds."""
    fleet = Fleet(spark, data_dir)
    return quality.profile_columns(fleet.meter, fleet.inverter)


def capacity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each site's declared capacity against its panels and observed peak power."""
    fleet = Fleet(spark, data_dir)
    return quality.capacity_audit(fleet.sites, fleet.inverter)


def approx_active_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active site counts over trailing 1-, 7- and 30-day windows from stored daily sketches."""
    fleet = Fleet(spark, data_dir)
    activity_table = Table(
        spark,
        create_work_dir(spark, "activity"),
        activity.DAILY_ACTIVITY,
        split="month",
    )
    activity_table.overwrite(
        activity.aggregate_daily_activity(fleet.meter, fleet.inverter)
    )
    return activity.estimate_active_sites(activity_table.read())


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's typical hourly grid import and export for weekdays and weekends."""
    return demand.hourly_load_profile(Fleet(spark, data_dir).meter)


def peak_demand_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top three days by peak grid demand per site and month."""
    return demand.peak_demand_days(Fleet(spark, data_dir).meter)


def approx_load_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's load duration curve, for sizing connections and storage."""
    return demand.compute_load_duration_curve(Fleet(spark, data_dir).meter)


def clipped_baseload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's baseload from night-time readings, excluding outliers."""
    return demand.clipped_baseload(Fleet(spark, data_dir).meter)


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect intervals in which a phase's voltage deviates from 230 V by more than 10%."""
    return grid.voltage_excursions(Fleet(spark, data_dir).meter)


def area_voltage_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concurrent overvoltage at multiple sites in a grid area."""
    fleet = Fleet(spark, data_dir)
    return grid.area_voltage_incidents(fleet.meter, fleet.sites)


def approx_voltage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate voltage quantiles per grid area and month."""
    fleet = Fleet(spark, data_dir)
    return grid.compute_voltage_quantiles(fleet.meter, fleet.sites)


def phase_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly load imbalance between phases for each three-phase site."""
    return grid.phase_imbalance(Fleet(spark, data_dir).meter)


def inverter_state_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each inverter's statuses into waiting, running, error and checking episodes."""
    return inverters.sessionize_statuses(Fleet(spark, data_dir).frames)


def device_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each inverter's clock offset and drift rate relative to the collector."""
    return inverters.estimate_clock_drift(Fleet(spark, data_dir).frames)


def inverter_efficiency_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each inverter's conversion efficiency and temperature by input power level."""
    return inverters.compute_efficiency_curve(Fleet(spark, data_dir).inverter)


def inverter_heating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit temperature as a function of output power per inverter and month."""
    return inverters.fit_heating_model(Fleet(spark, data_dir).inverter)


def tracker_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each PV string's daily share of the input and flag strings far below their baseline."""
    return inverters.tracker_mismatch(Fleet(spark, data_dir).inverter)


def compress_power_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the inverter readings needed to reconstruct each daily power curve to within 100 W."""
    return curves.compress_power_curves(Fleet(spark, data_dir).inverter)


def peer_underperformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each site's daily yield per kWp with that of neighbouring sites."""
    fleet = Fleet(spark, data_dir)
    return yields.peer_underperformance(
        yields.compute_specific_yields(fleet.inverter, fleet.sites)
    )


def yield_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sites by yield per kWp for each grid area and month."""
    fleet = Fleet(spark, data_dir)
    return yields.yield_leaderboard(fleet.inverter, fleet.sites)


def yield_degradation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's annual change in yield, with and without adjusting for shared weather effects."""
    fleet = Fleet(spark, data_dir)
    return yields.yield_degradation(
        yields.compute_specific_yields(fleet.inverter, fleet.sites)
    )
