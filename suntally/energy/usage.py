"""The usage report: import, export, generation, consumption and self-sufficiency per period."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from suntally.energy.days import compute_daily_generation, aggregate_meter_daily
from suntally.energy.sites import with_capacity
from suntally.functions.numbers import percent, ratio, truncated_percent
from suntally.functions.periods import Grain, explode_periods
from suntally.operators.ranges import TimeRange, filter_by_time_range

SITE_PERIOD_KEY = ["site_id", "grain", "period"]
MEASURE_COLUMNS = ("import_kwh", "export_kwh", "generation")


def counter_delta_sql(name: str) -> str:
    """Return SQL for a counter's maximum minus its minimum over a group of daily aggregates."""
    return f"(max(max_{name}) - min(min_{name}))"


def compute_period_meter_deltas(meter: DataFrame, *grains: Grain) -> DataFrame:
    """Return the first and last sample and the import and export counter deltas per site and period."""
    return _group_by_period(aggregate_meter_daily(meter), grains).agg(
        F.min("first_sample").alias("period_start"),
        F.max("last_sample").alias("period_end"),
        expr(
            f"{counter_delta_sql('kwh_in_1')} + {counter_delta_sql('kwh_in_2')} AS import_kwh"
        ),
        expr(
            f"{counter_delta_sql('kwh_out_1')} + {counter_delta_sql('kwh_out_2')} AS export_kwh"
        ),
    )


def compute_period_generation(inverter: DataFrame, *grains: Grain) -> DataFrame:
    """Sum daily generation per site and period."""
    return _group_by_period(compute_daily_generation(inverter), grains).agg(
        F.sum("generation").alias("generation")
    )


def period_yield(inverter: DataFrame, *grains: Grain) -> DataFrame:
    """Compute the lifetime yield delta per site and period. Monthly deltas need not sum to the yearly delta."""
    return _group_by_period(compute_daily_generation(inverter), grains).agg(
        expr(f"CAST({counter_delta_sql('yield_total')} AS decimal(18,1)) AS yield_kwh"),
        expr("int(count(*)) AS reporting_days"),
    )


def build_usage_report(
    meter: DataFrame,
    inverter: DataFrame,
    sites: DataFrame,
    start: date,
    end: date,
    grains: Sequence[Grain] = ("month",),
) -> DataFrame:
    """Return one row per site, grain and period with meter readings dated ``start`` through ``end``.

    ``own_usage`` is self-consumption as a percentage of generation and ``self_suff`` as a percentage of
    consumption. ``r_prod`` is the yield per kWp per day, and ``r_usage`` the consumption per day.
    """
    time_range = TimeRange.dates(start, end)
    measures_df = (
        compute_period_meter_deltas(filter_by_time_range(meter, time_range), *grains)
        .join(
            compute_period_generation(
                filter_by_time_range(inverter, time_range), *grains
            ),
            SITE_PERIOD_KEY,
            "left",
        )
        .withColumn(
            "day_count", expr("extract(DAY FROM period_end - period_start) + 1")
        )
    )
    return _with_ratios(
        with_capacity(measures_df, sites), SITE_PERIOD_KEY, truncated_percent
    )


def compute_usage_totals(report: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum the report's periods per site and grain, and recompute the ratios from the totals.

    A total is null if any period's value is null, so that no total is silently partial.
    """
    totals_df = report.groupBy("site_id", "grain").agg(
        F.min("period_start").alias("period_start"),
        F.max("period_end").alias("period_end"),
        expr("int(sum(day_count)) AS day_count"),
        *(
            expr(f"IF(count({name}) = count(*), sum({name}), NULL) AS {name}")
            for name in MEASURE_COLUMNS
        ),
    )
    return _with_ratios(with_capacity(totals_df, sites), ["site_id", "grain"], percent)


def _group_by_period(days: DataFrame, grains: Sequence[Grain]):
    return days.select("*", explode_periods("day", *grains)).groupBy(*SITE_PERIOD_KEY)


def _with_ratios(
    measures: DataFrame,
    key_cols: list[str],
    as_percent: Callable[[Column, Column], Column],
) -> DataFrame:
    generation = col("generation")
    net_usage = expr("import_kwh - export_kwh")
    consumption = net_usage + generation
    self_consumption = expr("generation - export_kwh")
    return measures.select(
        *key_cols,
        "period_start",
        "period_end",
        "day_count",
        col("import_kwh").cast("decimal(18,3)"),
        col("export_kwh").cast("decimal(18,3)"),
        net_usage.cast("decimal(18,3)").alias("net_usage"),
        consumption.cast("decimal(18,3)").alias("consumption"),
        generation.cast("decimal(18,1)"),
        as_percent(self_consumption, generation).alias("own_usage"),
        as_percent(self_consumption, consumption).alias("self_suff"),
        ratio(ratio(generation, "day_count"), "capacity_kwp").alias("r_prod"),
        ratio(consumption, "day_count").alias("r_usage"),
    )
