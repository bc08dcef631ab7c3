"""Model daily specific yield as the product of a site factor and a weather factor per area and date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, expr, lit, when

from suntally.analytics.yields import (
    AREA_DAY_KEY,
    MAX_DAILY_YIELD,
    compute_specific_yields,
)
from suntally.energy.days import (
    compute_daily_generation,
    aggregate_meter_daily,
    previous_day_value,
)
from suntally.energy.sites import UNKNOWN_AREA
from suntally.functions.numbers import clamp
from suntally.functions.sun import Location
from suntally.schemas import SITE_DAY
from suntally.session import checkpoint, materialize

# Weight of the coarser prior weather estimate, as an equivalent number of reporting sites.
PRIOR_SITES = 0.1


def site_weather_factors(yields: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Fit ``site_factor``, the weather-adjusted performance, for each site with a grid area.

    Site factors start at 1. Each iteration updates the weather factors and then the site factors.
    """
    yields = checkpoint(
        yields.filter("grid_area IS NOT NULL").select(
            "site_id", *AREA_DAY_KEY, "specific_yield"
        )
    )
    factors = _fit_site_factors(yields, yields.withColumn("site_factor", lit(1.0)))
    for _ in range(num_iterations - 1):
        factors = _fit_site_factors(
            yields,
            yields.join(
                materialize(factors.select("site_id", "site_factor")), "site_id"
            ),
        )
    return factors


def missing_generation_estimate(
    inverter: DataFrame,
    meter: DataFrame,
    sites: DataFrame,
    hold_out_every: int = 10,
    location: Location = Location(),
) -> DataFrame:
    """Impute generation for dates with meter data but no inverter data (``missing``).

    Weather is estimated from other sites in the area, falling back to the fleet and then to a seasonal estimate.
    Metered export is a lower bound. To evaluate accuracy, every ``hold_out_every``-th valid day of a site is
    excluded from training and also estimated (``held_out``). Sites with fewer valid days than that are omitted
    from the result.
    """
    row_number = F.row_number().over(Window.partitionBy("site_id").orderBy("day"))
    yields = checkpoint(
        compute_specific_yields(inverter, sites)
        .withColumn("held_out", row_number % hold_out_every == 0)
        .withColumn("sunlight", location.daily_sunlight("day"))
    )
    train_df = yields.filter("NOT held_out")
    holdout_df = yields.filter("held_out")
    # Sites without an area are pooled to fit their site factors, but use fleet-wide weather for estimation.
    pooled_df = train_df.fillna(UNKNOWN_AREA, "grid_area")
    factors = _fit_site_factors(
        pooled_df, pooled_df.withColumn("site_factor", lit(1.0))
    ).select("site_id", "site_factor")
    site_features = checkpoint(
        train_df.groupBy("site_id", "grid_area", "capacity_kwp")
        .agg(expr("zeroifnull(avg(try_divide(specific_yield, sunlight))) AS clearness"))
        .join(factors, "site_id")
    )
    target_days = (
        _days_to_estimate(holdout_df, inverter, meter)
        .join(site_features, "site_id")
        .withColumn(
            "weather",
            col("clearness") * location.daily_sunlight("day") / col("site_factor"),
        )
    )
    reports = train_df.join(site_features.select("site_id", "site_factor"), "site_id")
    upper_bound = col("capacity_kwp") * MAX_DAILY_YIELD
    lower_bound = when(
        col("export_kwh").between(0, upper_bound), col("export_kwh")
    ).otherwise(0)
    return (
        target_days.transform(_refine_weather, reports, ["day"])
        .transform(_refine_weather, reports, AREA_DAY_KEY)
        .select(
            *SITE_DAY,
            expr("IF(actual_kwh IS NULL, 'missing', 'held_out') AS kind"),
            "actual_kwh",
            clamp(
                expr("capacity_kwp * site_factor * weather"), lower_bound, upper_bound
            ).alias("estimate_kwh"),
        )
    )


def _refine_weather(rows: DataFrame, reports: DataFrame, scope: list[str]) -> DataFrame:
    """Blend each row's prior ``weather`` estimate with any reported yields matching on the ``scope`` columns."""
    reported_totals = reports.groupBy(*scope).agg(
        F.sum("specific_yield").alias("seen"), F.sum("site_factor").alias("seen_by")
    )
    blend_sql = f"(zeroifnull(seen) + {PRIOR_SITES} * weather) / (zeroifnull(seen_by) + {PRIOR_SITES})"
    return (
        rows.join(reported_totals, scope, "left")
        .withColumn("weather", expr(blend_sql))
        .drop("seen", "seen_by")
    )


def _fit_site_factors(yields: DataFrame, yields_with_factors: DataFrame) -> DataFrame:
    weather = yields_with_factors.groupBy(*AREA_DAY_KEY).agg(
        expr("sum(specific_yield) / sum(site_factor) AS weather")
    )
    return (
        yields.join(weather, AREA_DAY_KEY)
        .groupBy("site_id")
        .agg(
            any_value("grid_area").alias("grid_area"),
            expr("int(count(*)) AS usable_days"),
            expr("sum(specific_yield) / sum(weather) AS site_factor"),
        )
    )


def _days_to_estimate(
    holdout_df: DataFrame, inverter: DataFrame, meter: DataFrame
) -> DataFrame:
    """Return holdout days and metered days missing generation, with their export, for sites with holdout data."""
    cumulative_export = expr("max_kwh_out_1 + max_kwh_out_2")
    return (
        aggregate_meter_daily(meter)
        .join(compute_daily_generation(inverter), SITE_DAY, "left")
        .join(
            holdout_df.selectExpr(
                *SITE_DAY, "CAST(generation AS decimal(18,1)) AS actual_kwh"
            ),
            SITE_DAY,
            "full",
        )
        .withColumn(
            "export_kwh", cumulative_export - previous_day_value(cumulative_export)
        )
        .withColumn(
            "tested", count("actual_kwh").over(Window.partitionBy("site_id")) > 0
        )
        .filter("tested AND (generation IS NULL OR actual_kwh IS NOT NULL)")
        .select(*SITE_DAY, "actual_kwh", "export_kwh")
    )
