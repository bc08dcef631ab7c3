"""The twelve daily and lifetime metrics shown on a home dashboard."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from suntally.energy.days import aggregate_meter_daily
from suntally.functions.clock import DAY, timestamp_lit
from suntally.operators.ranges import TimeRange, filter_by_time_range
from suntally.schemas import METER_COUNTERS, Layout

COUNTER_SENSORS = dict(zip(("in1", "in2", "out1", "out2"), METER_COUNTERS))

# The state class tells the dashboard how to interpret each kind of sensor.
STATE_CLASSES = {"daily": "measurement", "total": "total_increasing"}

SENSORS = {
    f"{kind}_{name}": state_class
    for kind, state_class in STATE_CLASSES.items()
    for name in (*COUNTER_SENSORS, "generation", "consumption")
}

SNAPSHOT = Layout(
    {
        "site_id": "bigint",
        "as_of": "timestamp_ntz",
        **dict.fromkeys(SENSORS, "decimal(18,3)"),
    },
    ("site_id",),
)


def build_energy_snapshot(
    meter: DataFrame, inverter: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the dashboard metrics at ``as_of`` for each site with meter readings that day.

    Daily generation is the raw value reported by the inverter. The lifetime yield uses a 24-hour lookback
    because inverters do not report at night.
    """
    today_df = filter_by_time_range(meter, TimeRange(as_of, as_of).from_midnight())
    yields_df = (
        filter_by_time_range(inverter, TimeRange.trailing(as_of, DAY))
        .groupBy("site_id")
        .agg(
            F.expr(
                f"max(yield_today) FILTER (WHERE day = DATE'{as_of.date()}') AS yield_today"
            ),
            F.max("yield_total").alias("yield_total"),
        )
    )
    daily_df = (
        aggregate_meter_daily(today_df)
        .join(yields_df, "site_id", "left")
        .withColumn("as_of", timestamp_lit(as_of))
    )
    return snapshot_figures(daily_df).selectExpr(*SNAPSHOT.casts)


def snapshot_figures(extremes: DataFrame) -> DataFrame:
    """Add the dashboard metrics, derived from each site's daily min/max counter values and maximum yields."""
    metric_exprs = {
        **{
            f"daily_{sensor}": f"max_{name} - min_{name}"
            for sensor, name in COUNTER_SENSORS.items()
        },
        **{
            f"total_{sensor}": f"max_{name}" for sensor, name in COUNTER_SENSORS.items()
        },
        "daily_generation": "zeroifnull(yield_today)",
        "total_generation": "yield_total",
    }
    consumption_exprs = (
        f"{kind}_in1 + {kind}_in2 + {kind}_generation - {kind}_out1 - {kind}_out2 AS {kind}_consumption"
        for kind in STATE_CLASSES
    )
    metrics_df = extremes.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in metric_exprs.items())
    )
    return metrics_df.selectExpr("*", *consumption_exprs)


def unpivot_sensors(snapshot: DataFrame) -> DataFrame:
    """Unpivot to one row per site and sensor. Zero becomes null so a dashboard cannot mistake it for a reset."""
    stack_args = ", ".join(
        f"'{name}', {name}, '{state_class}'" for name, state_class in SENSORS.items()
    )
    return snapshot.selectExpr(
        "site_id",
        f"stack({len(SENSORS)}, {stack_args}) AS (sensor, value, state_class)",
    ).selectExpr(
        "site_id",
        "sensor",
        "nullifzero(value) AS value",
        "'kWh' AS unit",
        "state_class",
    )
