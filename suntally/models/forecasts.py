"""Day-ahead forecasts, returned with the actual value and the previous day's value as a naive baseline.

One model is shared across the fleet, so a new site is covered from its second day. It is trained on dates before
``first``, and each day's features use only earlier dates.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, greatest, lit, percentile, zeroifnull

from suntally.analytics.yields import AREA_DAY_KEY, MAX_DAILY_YIELD
from suntally.energy.days import previous_day_value, trailing_days_window
from suntally.energy.sites import UNKNOWN_AREA
from suntally.functions.numbers import clamp
from suntally.functions.sun import Location
from suntally.models.regression import fit_huber, fit_linear
from suntally.schemas import SITE_DAY
from suntally.session import checkpoint


def consumption_forecast(days: DataFrame, first: date, last: date) -> DataFrame:
    """Forecast consumption for each usable day from ``first`` through ``last`` that follows a usable day.

    The forecast is the trailing four-week mean, adjusted by a learned weighting of how far the previous day, the
    previous week, and recent days of the same type (weekday or weekend) deviated from it. Medians and a robust fit
    limit the influence of a single outlier day.
    """

    def rolling_mean(num_days: int, *partition_cols: str) -> Column:
        return avg("kwh").over(trailing_days_window(num_days, 1, *partition_cols))

    # Normalise deviations by each home's consumption level so that the largest homes do not dominate the fit.
    level = rolling_mean(28)
    scale = level + 1
    deviations = {
        "yesterday": (rolling_mean(1) - level) / scale,
        "last_week": (rolling_mean(7) - level) / scale,
        "same_day_type": zeroifnull(
            (rolling_mean(28, "site_id", "weekend") - level) / scale
        ),
        **{
            f"median_{n}": (
                percentile("kwh", 0.5).over(trailing_days_window(n, 1)) - level
            )
            / scale
            for n in (7, 28)
        },
    }
    examples_df = checkpoint(
        days.filter(col("day") <= last.isoformat())
        .selectExpr(
            *SITE_DAY,
            "consumption",
            "double(consumption) AS kwh",
            "weekday(day) >= 5 AS weekend",
        )
        .withColumns(
            {
                "previous": previous_day_value("consumption"),
                "level": level,
                "scale": scale,
                **deviations,
            }
        )
        .filter("previous IS NOT NULL")
        .withColumn("departure", expr("(kwh - level) / scale"))
    )
    is_train = col("day") < first.isoformat()
    deviation = fit_huber(
        examples_df.filter(is_train),
        list(deviations),
        "departure",
        prior=lit(0.0),
        noise=0.02,
    )
    return examples_df.filter(~is_train).select(
        *SITE_DAY,
        col("consumption").cast("decimal(18,3)").alias("actual_kwh"),
        col("previous").cast("decimal(18,3)").alias("previous_kwh"),
        greatest(col("level") + col("scale") * deviation, lit(0.0)).alias(
            "forecast_kwh"
        ),
    )


def generation_forecast(
    days: DataFrame, first: date, last: date, place: Location = Location()
) -> DataFrame:
    """Forecast generation for each day from ``first`` through ``last`` whose previous day is also in ``days``.

    ``days`` is the output of ``compute_specific_yields``. Season and capacity determine a day's potential yield.
    Clearness, the fraction of that potential achieved, is predicted from the previous day's clearness at the site
    and in its area, and from the site's trailing two-month mean.
    """
    days = checkpoint(
        days.filter(col("day") <= last.isoformat())
        .fillna(UNKNOWN_AREA, "grid_area")
        .withColumn("sunlight", place.daily_sunlight("day"))
        .withColumn(
            "clearness", expr("zeroifnull(try_divide(specific_yield, sunlight))")
        )
    )
    area_clearness_df = days.groupBy(*AREA_DAY_KEY).agg(
        avg("clearness").alias("area_clearness")
    )
    potential = expr("capacity_kwp * sunlight")
    features = {
        "size": col("capacity_kwp").cast("double"),
        "potential": potential,
        "as_yesterday": potential * previous_day_value("clearness"),
        "as_area_yesterday": potential * previous_day_value("area_clearness"),
        "as_lately": potential * avg("clearness").over(trailing_days_window(60, 1)),
    }
    examples_df = checkpoint(
        days.join(area_clearness_df, AREA_DAY_KEY)
        .withColumns({"previous": previous_day_value("generation"), **features})
        .filter("previous IS NOT NULL")
    )
    is_train = col("day") < first.isoformat()
    forecast = fit_linear(
        examples_df.filter(is_train),
        list(features),
        "generation",
        prior=col("as_lately"),
    )
    return examples_df.filter(~is_train).select(
        *SITE_DAY,
        col("generation").cast("decimal(18,1)").alias("actual_kwh"),
        col("previous").cast("decimal(18,1)").alias("previous_kwh"),
        clamp(forecast, 0.0, col("capacity_kwp") * MAX_DAILY_YIELD).alias(
            "forecast_kwh"
        ),
    )
