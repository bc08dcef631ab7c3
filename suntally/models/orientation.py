"""Estimate each PV string's orientation from its power output and the sun's position on clear days."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    col,
    collect_list,
    count,
    expr,
    floor,
    pandas_udf,
    percent_rank,
    sort_array,
    try_divide,
    when,
)

from suntally.energy.days import MAX_DAILY_KWH
from suntally.energy.surroundings import SITE_LOCATION, SiteEnvironment
from suntally.operators.ranges import with_day
from suntally.schemas import SITE_DAY
from suntally.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Treat the clearest third of a site's days as clear-sky days.
CLEAR_SKY_FRACTION = 1 / 3

# Sine of a 10 degree solar elevation. Below this, trees and roofs shade the panels.
MIN_SUN_HEIGHT = 0.17

# Readings are binned into sky patches about six degrees wide, giving up to about 300 per string.
PATCHES_PER_UNIT = 10

# The fit solves for azimuth, tilt and scale, so it is underdetermined with fewer patches than this.
NUM_FIT_PARAMS = 3

# Clear-sky diffuse irradiance as a fraction of the direct beam.
DIFFUSE_FRACTION = 0.15

PV_STRING_KEY = ["site_id", "tracker"]


def estimate_panel_orientation(
    inverter: DataFrame, environment: SiteEnvironment
) -> DataFrame:
    """For each PV string with any output, find the orientation whose clear-sky irradiance best fits its power.

    ``azimuth_deg`` is measured clockwise from north and ``tilt_deg`` from horizontal. ``r_squared`` and
    ``sun_positions`` indicate reliability. If the fit is underdetermined, the angles are null and ``reason`` is set.
    """
    daily_df = materialize(
        with_day(inverter)
        .groupBy(*SITE_DAY)
        .agg(
            expr("max(yield_total) - min(yield_total) AS generation"),
            *(F.max(name).alias(name) for name in ("power_dc_1", "power_dc_2")),
        )
    )
    valid_generation = expr(f"IF(generation <= {MAX_DAILY_KWH}, generation, NULL)")
    clearness = try_divide(valid_generation, SITE_LOCATION.daily_sunlight("day"))
    clear_days = (
        environment.located(daily_df)
        .withColumn(
            "standing",
            percent_rank().over(
                Window.partitionBy("site_id").orderBy(clearness.desc())
            ),
        )
        .where(col("standing") <= CLEAR_SKY_FRACTION)
    )
    unpivot_sql = "stack(2, 1, power_dc_1, 2, power_dc_2) AS (tracker, watts)"
    sky_patches = (
        with_day(inverter)
        .join(clear_days.select(*SITE_DAY, "latitude", "longitude"), SITE_DAY)
        .withColumns(SITE_LOCATION.sun_direction("sample"))
        .selectExpr("*", unpivot_sql)
        .where(f"watts > 0 AND up > {MIN_SUN_HEIGHT}")
        .groupBy(
            *PV_STRING_KEY,
            *(floor(col(axis) * PATCHES_PER_UNIT) for axis in ("east", "north")),
        )
        .agg(
            count("*").alias("count"),
            array(*map(avg, ("east", "north", "up", "watts"))).alias("patch"),
        )
        .groupBy(*PV_STRING_KEY)
        .agg(
            F.sum("count").alias("reading_count"),
            sort_array(collect_list("patch")).alias("patches"),
        )
    )

    @pandas_udf("azimuth_deg int, tilt_deg int, r_squared double")
    def fit_orientation(batch: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (
                    (None,) * 3
                    if patches is None
                    else _grid_search_plane(np.stack(patches))
                )
                for patches in batch
            ]
        )

    num_patches = col("sun_positions")
    reason = when(num_patches == 0, "no_clear_sun").when(
        num_patches < NUM_FIT_PARAMS, "too_few_sun_positions"
    )
    return (
        daily_df.selectExpr("site_id", unpivot_sql)
        .where("watts > 0")
        .select(PV_STRING_KEY)
        .distinct()
        .join(sky_patches, PV_STRING_KEY, "left")
        .withColumn("sun_positions", array_size("patches"))
        .fillna(0, ["reading_count", "sun_positions"])
        .withColumn(
            "plane",
            fit_orientation(when(num_patches >= NUM_FIT_PARAMS, col("patches"))),
        )
        .select(
            *PV_STRING_KEY,
            "reading_count",
            "sun_positions",
            "plane.*",
            reason.alias("reason"),
        )
    )


def _grid_search_plane(patches: np.ndarray) -> tuple[int, int, float]:
    """Grid-search azimuth and tilt in five-degree steps, scaling each candidate to observed power by least squares."""
    sun_vectors = patches[:, :3]
    sun_height = patches[:, 2]
    watts = patches[:, 3]
    azimuths, tilts = (
        angles.ravel()
        for angles in np.meshgrid(np.arange(0, 360, 5), np.arange(0, 91, 5))
    )
    az_rad = np.radians(azimuths)
    tilt_rad = np.radians(tilts)
    normals = np.column_stack(
        [
            np.sin(tilt_rad) * np.sin(az_rad),
            np.sin(tilt_rad) * np.cos(az_rad),
            np.cos(tilt_rad),
        ]
    )
    # Atmospheric transmittance of the direct beam, from Meinel and Meinel (1976).
    beam = 0.7 ** (sun_height**-0.678)
    irradiance = beam * (
        np.maximum(normals @ sun_vectors.T, 0)
        + DIFFUSE_FRACTION * (1 + normals[:, 2:]) / 2
    )

    ss_res = watts @ watts - (irradiance @ watts) ** 2 / (irradiance**2).sum(axis=1)
    best_index = ss_res.argmin()
    ss_tot = len(watts) * watts.var()
    return (
        azimuths[best_index],
        tilts[best_index],
        max(0.0, 1 - ss_res[best_index] / ss_tot) if ss_tot else 0.0,
    )
