"""Linear regression of each inverter's AC output on its DC input, robust to outliers from trips and power dips."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from suntally.analytics.inverters import filter_active_readings
from suntally.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

LINE_SCHEMA = pa.schema(
    {
        "site_id": pa.int64(),
        "reading_count": pa.int64(),
        "gain": pa.float64(),
        "offset_w": pa.float64(),
        "mean_abs_error_w": pa.float64(),
    }
)


def robust_conversion_line(
    inverter: DataFrame,
    delta_w: int = 25,
    num_iterations: int = 10,
    min_readings: int = 20,
    task_points: int = 200_000,
) -> DataFrame:
    """Fit ``power_ac = offset_w + gain * power_dc`` per site using Huber loss.

    Starting from least squares, each iteration downweights readings whose absolute residual exceeds ``delta_w``.
    Identical readings are first aggregated into one point with a count. Sites with at most ``task_points``
    points are fitted within a single task; larger sites use a distributed fit with one job per iteration.
    """
    points_df = materialize(
        filter_active_readings(inverter)
        .groupBy("site_id", expr("power_dc AS x"), expr("power_ac AS y"))
        .count()
    )
    large_sites_df = materialize(
        points_df.groupBy("site_id")
        .count()
        .where(col("count") > task_points)
        .select("site_id")
    )

    def fit_site(site_points: pa.Table) -> pa.Table:
        x, y, counts = (site_points[name].to_numpy() for name in ("x", "y", "count"))
        if counts.sum() < min_readings or x.min() == x.max():
            return LINE_SCHEMA.empty_table()
        row = (
            site_points["site_id"][0],
            counts.sum(),
            *_fit_in_task(x, y, counts, delta_w, num_iterations),
        )
        return pa.table([[value] for value in row], schema=LINE_SCHEMA)

    small_site_points_df = points_df.join(large_sites_df, "site_id", "left_anti")
    fits_df = small_site_points_df.groupBy("site_id").applyInArrow(
        fit_site, from_arrow_schema(LINE_SCHEMA)
    )
    if large_sites_df.isEmpty():
        return fits_df
    large_site_points_df = materialize(
        points_df.join(large_sites_df, "site_id", "left_semi")
    )
    return fits_df.union(
        _fit_distributed(large_site_points_df, delta_w, num_iterations, min_readings)
    )


def _fit_in_task(
    x: np.ndarray, y: np.ndarray, counts: np.ndarray, delta_w: int, num_iterations: int
) -> tuple[float, float, float]:
    weights = counts
    for _ in range(num_iterations + 1):
        mean_x = np.average(x, weights=weights)
        mean_y = np.average(y, weights=weights)
        gain = (weights * (x - mean_x) * (y - mean_y)).sum() / (
            weights * (x - mean_x) ** 2
        ).sum()
        residuals = np.abs(y - mean_y - gain * (x - mean_x))
        weights = counts * delta_w / np.maximum(residuals, delta_w)
    return gain, mean_y - gain * mean_x, np.average(residuals, weights=counts)


def _fit_distributed(
    points_df: DataFrame, delta_w: int, num_iterations: int, min_readings: int
) -> DataFrame:
    """Run a distributed version of ``_fit_in_task``. Sums are centred on the previous mean for numerical stability."""
    residual = "abs(y - mean_y - gain * (x - mean_x))"
    covariance = "sum(w * dx * y) - sum(w * dx) * sum(w * y) / sum(w)"
    variance = "sum(w * dx * dx) - sum(w * dx) * sum(w * dx) / sum(w)"
    fits_df = (
        points_df.groupBy("site_id")
        .agg(
            expr("sum(count * x) / sum(count) AS mean_x"),
            expr(f"sum(count) >= {min_readings} AND min(x) < max(x) AS fits"),
        )
        .where("fits")
    )
    for weight in [
        "count",
        *[f"count * {delta_w} / greatest({residual}, {delta_w})"] * num_iterations,
    ]:
        fits_df = (
            points_df.join(materialize(fits_df), "site_id")
            .selectExpr(
                "site_id", "x", "y", "x - mean_x AS dx", f"double({weight}) AS w"
            )
            .groupBy("site_id")
            .agg(
                expr("sum(w * x) / sum(w) AS mean_x"),
                expr("sum(w * y) / sum(w) AS mean_y"),
                expr(f"({covariance}) / ({variance}) AS gain"),
            )
        )
    return (
        points_df.join(materialize(fits_df), "site_id")
        .groupBy("site_id")
        .agg(
            F.sum("count").alias("reading_count"),
            any_value("gain").alias("gain"),
            expr("any_value(mean_y - gain * mean_x) AS offset_w"),
            expr(f"sum(count * {residual}) / sum(count) AS mean_abs_error_w"),
        )
    )
