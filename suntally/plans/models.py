"""Plans that fit a model to the fleet's readings and apply it."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from suntally.analytics.yields import compute_specific_yields
from suntally.energy.days import get_valid_daily_balances
from suntally.energy.surroundings import SiteEnvironment
from suntally.functions.clock import DAY
from suntally.models import (
    anomalies,
    conversion,
    faults,
    forecasts,
    loads,
    neighbours,
    orientation,
    profiles,
    weather,
)
from suntally.plans import TODAY
from suntally.session import create_work_dir
from suntally.sources.fleet import Fleet
from suntally.sources.tables import Table


def consumption_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 8, 1),
    last: date = TODAY - DAY,
) -> DataFrame:
    """Forecast each site's day-ahead consumption with a model trained on dates before ``first``."""
    fleet = Fleet(spark, data_dir)
    return forecasts.consumption_forecast(
        get_valid_daily_balances(fleet.meter, fleet.inverter), first, last
    )


def generation_forecast(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2022, 1, 1),
    last: date = TODAY - DAY,
) -> DataFrame:
    """Forecast each site's day-ahead generation with a model trained on dates before ``first``."""
    fleet = Fleet(spark, data_dir)
    return forecasts.generation_forecast(
        compute_specific_yields(fleet.inverter, fleet.sites), first, last
    )


def missing_generation_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute generation for days when an inverter was offline, and for held-out days to evaluate accuracy."""
    fleet = Fleet(spark, data_dir)
    return weather.missing_generation_estimate(fleet.inverter, fleet.meter, fleet.sites)


def site_weather_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each site's performance factor, controlling for weather."""
    fleet = Fleet(spark, data_dir)
    return weather.site_weather_factors(
        compute_specific_yields(fleet.inverter, fleet.sites)
    )


def robust_conversion_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each inverter's gain and idle loss with a regression that is robust to trips and power dips."""
    return conversion.robust_conversion_line(Fleet(spark, data_dir).inverter)


def inverter_fault_risk(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2022, 10, 1)
) -> DataFrame:
    """Predict a running inverter's risk of reporting an error within ten minutes, training on data before ``cutoff``."""
    return faults.predict_fault_risk(Fleet(spark, data_dir).frames, cutoff)


def inverter_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each inverter reading, relative to its site."""
    fleet = Fleet(spark, data_dir)
    return anomalies.score_anomalies(fleet.inverter, fleet.sites)


def panel_orientation_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each PV string's azimuth and tilt from its power on clear days."""
    fleet = Fleet(spark, data_dir)
    return orientation.estimate_panel_orientation(
        fleet.inverter, _load_site_context(fleet)
    )


def appliance_disaggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Disaggregate each site's monthly consumption into standby, heating, EV charging, cooking and other loads."""
    fleet = Fleet(spark, data_dir)
    hourly_consumption = loads.hourly_consumption(
        fleet.meter, fleet.inverter, _load_site_context(fleet)
    )
    return loads.disaggregate(
        hourly_consumption, get_valid_daily_balances(fleet.meter, fleet.inverter)
    )


def similar_load_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each site's five nearest neighbours by daily grid import profile."""
    return neighbours.find_similar_sites(
        profiles.load_profiles(Fleet(spark, data_dir).meter)
    )


def load_profile_segments(
    spark: SparkSession, data_dir: str, segments: str | None = None
) -> DataFrame:
    """Cluster sites into four segments by import profile. Write each segment's centroid and size to ``segments``."""
    segmentation = profiles.segment_profiles(
        profiles.load_profiles(Fleet(spark, data_dir).meter)
    )
    Table(
        spark, segments or create_work_dir(spark, "segments"), profiles.SEGMENTS_LAYOUT
    ).overwrite(segmentation.segments)
    return segmentation.members


def _load_site_context(fleet: Fleet) -> SiteEnvironment:
    return SiteEnvironment(fleet.sites, fleet.locations, fleet.temperatures)
