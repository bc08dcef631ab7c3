"""Disaggregate household consumption into recurring loads based on time of day and usage pattern."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    percentile,
    to_date,
    when,
)

from suntally.energy.surroundings import SITE_LOCATION, SiteEnvironment
from suntally.functions.clock import HOUR, floor_time
from suntally.functions.periods import label_months, month_start

LOADS = ("standby", "heating", "vehicle", "cooking", "other")

STANDBY_QUANTILE = 0.1

# EV charging draws a sustained 6 A or more (about 1.4 kW).
CHARGING_W = 1300
CHARGING_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
COOKING_HOURS = (17, 18, 19)

# Heating demand index: about 1 on a winter day and 0 at 15 C or above. Falls back to a seasonal curve when the
# temperature is missing. A site's history must span enough of this range to separate heating from other loads.
SEASONAL_COLDNESS_SQL = "(cos(2 * pi() * (dayofyear(day) - 15) / 365) + 0.5) / 1.5"
COLDNESS_SQL = (
    f"greatest(0, coalesce((15 - mean_celsius) / 12, {SEASONAL_COLDNESS_SQL}))"
)
MIN_COLDNESS_RANGE = 0.3


def hourly_consumption(
    meter: DataFrame, inverter: DataFrame, environment: SiteEnvironment
) -> DataFrame:
    """Return mean consumption (``watts``), sustained load (``steadily``) and ``coldness`` per site and clock hour.

    Missing inverter output is treated as zero at night. In daylight it is unknown, so the hour is dropped
    unless the site shows no evidence of having panels.
    """
    key = ["site_id", "hour"]
    hour = floor_time("sample", HOUR).alias("hour")
    grid = (
        meter.select(
            "site_id", hour, expr("double(power_in - power_out) * 1000 AS grid_w")
        )
        .dropna()
        .groupBy(*key)
        .agg(avg("grid_w").alias("grid_w"), F.min("grid_w").alias("lowest_grid_w"))
    )
    solar = inverter.groupBy("site_id", hour).agg(avg("power_ac").alias("solar_w"))
    has_panels = expr("bool_or(solar_w IS NOT NULL OR lowest_grid_w < 0)").over(
        Window.partitionBy("site_id")
    )
    hourly_df = (
        environment.located(grid.join(solar, key, "left"))
        .withColumns(
            {
                "has_panels": has_panels,
                "sun": SITE_LOCATION.sun_direction("hour + INTERVAL 30 MINUTES")["up"],
            }
        )
        .filter("solar_w IS NOT NULL OR sun <= 0 OR NOT has_panels")
    )
    return environment.with_temperature(
        hourly_df.withColumn("day", to_date("hour"))
    ).selectExpr(
        *key,
        "greatest(grid_w + zeroifnull(solar_w), 0) AS watts",
        "lowest_grid_w + zeroifnull(solar_w) AS steadily",
        f"{COLDNESS_SQL} AS coldness",
    )


def disaggregate(hourly_df: DataFrame, daily_df: DataFrame) -> DataFrame:
    """Return mean power, typical daily energy and share of consumption per site, month and load.

    ``standby`` is the base load, ``heating`` the temperature-dependent load, ``vehicle`` a high sustained draw at
    night, ``cooking`` the excess at dinner time, and ``other`` the remainder. Shares come from ``hourly_df``, and
    ``hours_covered`` is the number of distinct hours of the day observed. Loads sum to the metered consumption on
    the month's valid days in ``daily_df``. If ``metered_days`` is 0, the total falls back to the hourly data.
    """
    monthly_metered = daily_df.groupBy("site_id", month_start("day")).agg(
        count("*").alias("metered_days"),
        expr("avg(double(consumption)) AS metered_kwh"),
    )
    return (
        _observed_loads(hourly_df)
        .join(monthly_metered, ["site_id", "month"], "full")
        .fillna(0, ["observed_hours", "hours_covered", "metered_days", "watts", *LOADS])
        .select(
            "*",
            explode(map_from_arrays(lit(list(LOADS)), array(*LOADS))).alias(
                "load", "load_w"
            ),
        )
        .withColumn(
            "share", expr("coalesce(try_divide(load_w, watts), double(load = 'other'))")
        )
        .withColumn(
            "kwh_per_day", expr("share * coalesce(metered_kwh, watts * 24 / 1000)")
        )
        .selectExpr(
            "site_id",
            "month",
            "load",
            "observed_hours",
            "hours_covered",
            "metered_days",
            "kwh_per_day * 1000 / 24 AS mean_w",
            "kwh_per_day",
            "share",
        )
        .transform(label_months)
    )


def _observed_loads(hourly_df: DataFrame) -> DataFrame:
    """Return each load's mean power per site and month, weighting every hour of the day equally."""
    site_window = Window.partitionBy("site_id")
    site_month_window = Window.partitionBy("site_id", "month")
    is_charging_sql = (
        f"hour(hour) IN {CHARGING_HOURS} AND steadily - night_floor >= {CHARGING_W}"
    )
    spans_seasons = (
        F.max("coldness").over(site_window) - F.min("coldness").over(site_window)
        >= MIN_COLDNESS_RANGE
    )
    heating_slope = expr("regr_slope(IF(charging, NULL, watts), coldness)").over(
        site_window
    )
    baseline = expr(
        f"avg(IF(charging OR hour(hour) IN {COOKING_HOURS}, NULL, rest))"
    ).over(site_month_window)
    hourly_loads = (
        hourly_df.select("*", month_start("hour"))
        .withColumn(
            "standby",
            least("watts", percentile("watts", STANDBY_QUANTILE).over(site_window)),
        )
        .withColumn(
            "night_floor", percentile("watts", STANDBY_QUANTILE).over(site_month_window)
        )
        .withColumn("charging", expr(is_charging_sql))
        .withColumn(
            "heating",
            greatest(when(spans_seasons, heating_slope), lit(0.0)) * col("coldness"),
        )
        .withColumn("heating", expr("least(heating, watts - standby)"))
        .withColumn("rest", expr("watts - standby - heating"))
        .withColumns({"vehicle": expr("IF(charging, rest, 0)"), "ordinary": baseline})
        .withColumn(
            "cooking",
            expr(f"IF(hour(hour) IN {COOKING_HOURS}, greatest(rest - ordinary, 0), 0)"),
        )
        .withColumn("other", expr("rest - vehicle - cooking"))
    )
    mean_exprs = [avg(name).alias(name) for name in ("watts", *LOADS)]
    return (
        hourly_loads.groupBy("site_id", "month", F.hour("hour"))
        .agg(count("*").alias("observed_hours"), *mean_exprs)
        .groupBy("site_id", "month")
        .agg(
            F.sum("observed_hours").alias("observed_hours"),
            count("*").alias("hours_covered"),
            *mean_exprs,
        )
    )
