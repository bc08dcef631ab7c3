"""Site location and temperature enrichment, from lookups and weather reports that may be missing or invalid."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce

from suntally.functions.sun import Location

# The coordinate columns added by ``SiteEnvironment.located``.
SITE_LOCATION = Location("latitude", "longitude")

# A failed lookup returns (0, 0), and a faulty sensor reports a temperature far out of range.
VALID_LOCATION_SQL = "abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)"
VALID_TEMPERATURE_SQL = "mean_celsius BETWEEN -70 AND 60"


class SiteEnvironment(NamedTuple):
    sites: DataFrame
    locations: DataFrame
    temperatures: DataFrame

    def located(self, df: DataFrame, default: Location = Location()) -> DataFrame:
        """Add the site's ``latitude`` and ``longitude``, falling back to its grid area's mean, then to ``default``."""
        site_locations_df = self.sites.select("site_id", "grid_area").join(
            self.locations.filter(VALID_LOCATION_SQL), "site_id", "full"
        )
        default_coords = {"latitude": default.latitude, "longitude": default.longitude}
        area_means_df = site_locations_df.groupBy("grid_area").agg(
            *(avg(axis).alias(f"area_{axis}") for axis in default_coords)
        )
        coord_exprs = (
            coalesce(axis, f"area_{axis}").alias(axis) for axis in default_coords
        )
        coords_df = site_locations_df.join(area_means_df, "grid_area", "left").select(
            "site_id", *coord_exprs
        )
        return df.join(coords_df, "site_id", "left").fillna(default_coords)

    def with_temperature(self, df: DataFrame) -> DataFrame:
        """Add ``mean_celsius`` for each row's ``day``, averaged over the site's grid area; null without valid reports."""
        reports_df = self.temperatures.filter(VALID_TEMPERATURE_SQL).distinct()
        daily_df = reports_df.groupBy("grid_area", "day").agg(
            avg("mean_celsius").alias("mean_celsius")
        )
        with_area_df = df.join(
            self.sites.select("site_id", "grid_area"), "site_id", "left"
        )
        return with_area_df.join(daily_df, ["grid_area", "day"], "left").drop(
            "grid_area"
        )
