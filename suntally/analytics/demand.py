"""Household grid demand: load profiles, peak demand, load duration curves and baseload."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    hour,
    lit,
    map_from_arrays,
    pandas_udf,
    percentile_approx,
    row_number,
    struct,
)

from suntally.functions.periods import month_label
from suntally.operators.ranges import with_day
from suntally.schemas import SITE_DAY
from suntally.session import register_pickle_by_value

register_pickle_by_value(__name__)

# The relative rank error of Spark's quantile sketch is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 1000

NIGHT_HOURS = (1, 2, 3, 4)


def compute_grid_watts(meter: DataFrame) -> DataFrame:
    """Convert each reading's grid import and export power to integer watts."""
    return with_day(meter).selectExpr(
        *SITE_DAY,
        "sample",
        "int(power_in * 1000) AS import_w",
        "int(power_out * 1000) AS export_w"
    )


def hourly_load_profile(meter: DataFrame) -> DataFrame:
    """Compute each site's mean import and export by hour for weekdays and weekends, weighting dates equally."""
    hourly_stats = (
        compute_grid_watts(meter)
        .dropna()
        .groupBy(*SITE_DAY, hour("sample").alias("hour_of_day"))
        .agg(
            F.count("*").alias("reading_count"),
            avg("import_w").alias("import_w"),
            avg("export_w").alias("export_w"),
            F.max("import_w").alias("peak_import_w"),
        )
    )
    day_type = expr("IF(weekday(day) >= 5, 'weekend', 'weekday') AS day_type")
    return hourly_stats.groupBy("site_id", day_type, "hour_of_day").agg(
        expr("int(count(*)) AS day_count"),
        F.sum("reading_count").alias("reading_count"),
        avg("import_w").alias("import_w"),
        avg("export_w").alias("export_w"),
        F.max("peak_import_w").alias("peak_import_w"),
    )


def peak_demand_days(meter: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` days by peak import for each site and month, breaking ties by earliest timestamp."""
    daily_peaks = (
        compute_grid_watts(meter)
        .where("import_w > 0")
        .groupBy(*SITE_DAY)
        .agg(
            expr("min_by(sample, struct(-import_w, sample)) AS peak_at"),
            F.max("import_w").alias("peak_w"),
        )
        .withColumn("period", month_label("day"))
    )
    rank_window = Window.partitionBy("site_id", "period").orderBy(
        desc("peak_w"), "peak_at"
    )
    return daily_peaks.select(
        "site_id",
        "period",
        row_number().over(rank_window).alias("peak_rank"),
        "peak_at",
        "peak_w",
    ).where(col("peak_rank") <= top_n)


def compute_load_duration_curve(
    meter: DataFrame, percentiles: Sequence[int] = range(5, 100, 5)
) -> DataFrame:
    """Estimate each site's net grid power at the given percentiles, using a bounded-size quantile sketch."""
    curves = (
        compute_grid_watts(meter)
        .dropna()
        .groupBy("site_id")
        .agg(
            F.count("*").alias("reading_count"),
            percentile_approx(
                expr("import_w - export_w"),
                [pct / 100 for pct in percentiles],
                SKETCH_ACCURACY,
            ).alias("curve"),
        )
    )
    points = explode(map_from_arrays(lit(list(percentiles)), "curve")).alias(
        "pct", "net_w"
    )
    return curves.select("*", points).select("site_id", "pct", "reading_count", "net_w")


def clipped_baseload(
    meter: DataFrame,
    num_stddevs: float = 2.5,
    max_passes: int = 20,
    min_readings: int = 10,
) -> DataFrame:
    """Estimate standby power as the mean night-time import after iterative sigma clipping.

    Clipping runs on each site's histogram of integer watts, whose size is bounded by the column type, so the readings
    are scanned only once. ``rounds`` counts the passes that removed outliers.
    """
    histograms = (
        compute_grid_watts(meter)
        .where(hour("sample").isin(*NIGHT_HOURS) & col("import_w").isNotNull())
        .groupBy("site_id", col("import_w").cast("bigint").alias("watts"))
        .count()
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("reading_count"),
            collect_list(struct("watts", "count")).alias("bins"),
        )
        .where(col("reading_count") >= min_readings)
    )

    @pandas_udf("kept_count bigint, rounds int, baseload_w double")
    def sigma_clip_udf(watts: pd.Series, counts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [
                _sigma_clip(*histogram, num_stddevs, max_passes)
                for histogram in zip(watts, counts)
            ]
        )

    results = histograms.withColumn(
        "clipped", sigma_clip_udf("bins.watts", "bins.count")
    )
    return results.select("site_id", "reading_count", "clipped.*")


def _sigma_clip(
    watts: np.ndarray, counts: np.ndarray, num_stddevs: float, max_passes: int
) -> tuple[int, int, float]:
    for passes in range(max_passes + 1):
        count = int(counts.sum())
        total = int(counts @ watts)
        sum_squares = int(counts @ watts**2)
        # Scale by the count so that a value exactly at the threshold is compared without rounding error.
        is_inlier = np.abs(count * watts - total) <= num_stddevs * math.sqrt(
            count * sum_squares - total**2
        )
        if passes == max_passes or is_inlier.all():
            break
        watts = watts[is_inlier]
        counts = counts[is_inlier]
    return count, passes, total / count
