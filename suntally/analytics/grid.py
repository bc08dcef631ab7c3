"""Voltage quality and phase imbalance metrics from meter readings."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    expr,
    greatest,
    least,
    lit,
)

from suntally.energy.sites import with_area
from suntally.functions.periods import label_months, month_start
from suntally.operators.quantiles import percentile, with_cumulative_counts
from suntally.operators.ranges import with_day
from suntally.operators.spans import assign_session_ids, runs, session_pieces
from suntally.schemas import PHASES, SITE_DAY
from suntally.session import checkpoint

# Nominal 230 V, plus or minus 10%.
LOWEST_VOLTAGE, HIGHEST_VOLTAGE = 207, 253

VOLTAGE_COLUMNS = [f"voltage_l{phase}" for phase in PHASES]


def voltage_excursions(
    meter: DataFrame, max_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find intervals where a phase stays ``over`` or ``under`` its limits. Missing voltages do not end an interval."""
    stack_args = ", ".join(
        f"{phase}, {name}, {_kind(name)}"
        for phase, name in zip(PHASES, VOLTAGE_COLUMNS)
    )
    # Filter to the few site-days with an abnormal reading: only there can a normal reading end an excursion.
    abnormal = with_day(meter).filter(
        " OR ".join(f"{_kind(name)} <> 'normal'" for name in VOLTAGE_COLUMNS)
    )
    readings = (
        with_day(meter)
        .join(abnormal.select(*SITE_DAY).distinct(), SITE_DAY, "left_semi")
        .selectExpr(
            *SITE_DAY,
            "sample",
            f"stack({len(PHASES)}, {stack_args}) AS (phase, volts, kind)",
        )
        .filter("kind IS NOT NULL")
        .selectExpr("*", "1L AS reading_count", "volts AS lowest", "volts AS highest")
    )
    aggregations = {"reading_count": F.sum, "lowest": F.min, "highest": F.max}
    return (
        runs(readings, ["site_id", "phase"], "kind", max_gap, aggregations)
        .filter("kind <> 'normal'")
        .selectExpr(
            "site_id",
            "phase",
            "started_at",
            "ended_at",
            "kind",
            "reading_count",
            "IF(kind = 'over', highest, lowest) AS extreme_voltage",
        )
    )


def area_voltage_incidents(
    meter: DataFrame,
    sites: DataFrame,
    max_gap: timedelta = timedelta(minutes=10),
    min_sites: int = 2,
) -> DataFrame:
    """Detect concurrent overvoltage at multiple sites in an area, which indicates a grid issue rather than a local one.

    Incidents are sessionized over each area's time buckets to avoid sorting all of its readings together.
    """
    area_bucket_key = ["grid_area", "bucket"]
    overvoltage = (
        meter.select(
            "site_id",
            "sample",
            greatest(*VOLTAGE_COLUMNS).alias("max_voltage"),
            lit(1).alias("reading_count"),
        )
        .filter(col("max_voltage") > HIGHEST_VOLTAGE)
        .transform(
            session_pieces,
            ["site_id"],
            "sample",
            max_gap,
            {"reading_count": F.sum, "max_voltage": F.max},
        )
        .join(sites.select("site_id", "grid_area").dropna(), "site_id")
        .transform(checkpoint)
    )
    bounds = F.min("started_at").alias("started_at"), F.max("ended_at").alias(
        "ended_at"
    )
    incidents = assign_session_ids(
        overvoltage.groupBy(*area_bucket_key).agg(*bounds), ["grid_area"], max_gap
    )
    return (
        overvoltage.join(incidents.select(*area_bucket_key, "span_no"), area_bucket_key)
        .groupBy("grid_area", "span_no")
        .agg(
            *bounds,
            count_distinct("site_id").alias("site_count"),
            F.sum("reading_count").alias("reading_count"),
            F.max("max_voltage").alias("max_voltage"),
            expr("min_by(site_id, struct(-max_voltage, site_id)) AS worst_site_id"),
        )
        .filter(col("site_count") >= min_sites)
        .drop("span_no")
    )


def compute_voltage_quantiles(
    meter: DataFrame, sites: DataFrame, percentiles: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Compute voltage percentiles per grid area and month across all phases.

    Voltage has low cardinality, so a histogram is as compact as a sketch and gives exact results.
    """
    group_keys = ["grid_area", "month"]
    per_site = (
        meter.select(
            "site_id",
            month_start("sample"),
            explode(array(*VOLTAGE_COLUMNS)).alias("volts"),
        )
        .filter("volts > 0")
        .groupBy("site_id", "month", "volts")
        .count()
    )
    histogram = (
        with_area(per_site, sites)
        .groupBy(*group_keys, "volts")
        .agg(F.sum("count").alias("count"))
    )
    return (
        with_cumulative_counts(histogram, group_keys, "volts")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("value_count"),
            F.min("volts").alias("min_voltage"),
            F.max("volts").alias("max_voltage"),
            *(percentile("volts", pct).alias(f"p{pct:02d}") for pct in percentiles),
        )
        .transform(label_months)
    )


def phase_imbalance(meter: DataFrame) -> DataFrame:
    """Compute the spread in watts between the most and least loaded phases, per three-phase site and month."""
    group_keys = ["site_id", "month"]
    net_cols = [f"net_{phase}" for phase in PHASES]
    histogram = (
        meter.selectExpr(
            "site_id",
            "sample",
            *(
                f"int((power_in_l{n} - power_out_l{n}) * 1000) AS net_{n}"
                for n in PHASES
            ),
        )
        .dropna()
        .groupBy(
            "site_id",
            month_start("sample"),
            (greatest(*net_cols) - least(*net_cols)).alias("spread"),
        )
        .agg(count("*").alias("count"), *(F.sum(name).alias(name) for name in net_cols))
    )
    phase_loads = array(*map(F.sum, net_cols))
    return (
        with_cumulative_counts(histogram, group_keys, "spread")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("reading_count"),
            expr("sum(spread * count) / sum(count) AS mean_spread_w"),
            F.max("spread").alias("max_spread_w"),
            percentile("spread", 95).alias("p95_spread_w"),
            array_position(phase_loads, array_max(phase_loads))
            .cast("int")
            .alias("heaviest_phase"),
        )
        .transform(label_months)
    )


def _kind(voltage_col: str) -> str:
    return (
        f"CASE WHEN {voltage_col} > {HIGHEST_VOLTAGE} THEN 'over' WHEN {voltage_col} >= {LOWEST_VOLTAGE} THEN 'normal'"
        f" WHEN {voltage_col} > 0 THEN 'under' END"
    )
