"""Inverter health metrics: status episodes, clock drift, efficiency, temperature and tracker mismatch."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, regr_intercept, struct, when

from suntally.energy.days import trailing_days_window
from suntally.functions.clock import (
    DAY,
    EPOCH,
    SECOND,
    interval,
    timestamp_lit,
    seconds_between,
)
from suntally.functions.numbers import integer_regr_slope
from suntally.functions.periods import label_months, month_start
from suntally.ingest.frames import extract_frame_series
from suntally.operators.ordering import with_blocks, with_lead_lag
from suntally.operators.quantiles import exact_medians
from suntally.operators.ranges import with_day
from suntally.operators.spans import runs
from suntally.schemas import SITE_DAY
from suntally.session import checkpoint, materialize


def sessionize_statuses(
    frames: DataFrame, max_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Group consecutive frames with the same status into episodes.

    ``next_status`` is set only if the next episode starts within ``max_gap``.
    """
    series = with_blocks(
        materialize(extract_frame_series(frames, "status", "1L AS frame_count"))
    )
    series = series.withColumn("first_block", col("block"))
    episodes = runs(
        series,
        ["site_id"],
        "status",
        max_gap,
        {"frame_count": F.sum, "first_block": F.min},
        "block",
    )
    episode_start = struct("started_at", "status")
    with_next = with_lead_lag(
        episodes, ["site_id"], "first_block", "started_at", episode_start, next=1
    )
    within_max_gap = expr("next.started_at - ended_at") <= interval(max_gap)
    return with_next.select(
        "site_id",
        col("started_at").alias("episode_start"),
        col("ended_at").alias("episode_end"),
        "status",
        "frame_count",
        when(within_max_gap, col("next.status")).alias("next_status"),
    )


def estimate_clock_drift(frames: DataFrame) -> DataFrame:
    """Estimate each inverter's clock offset (seconds ahead of the collector) and drift per day."""
    collector_s, device_s = (
        seconds_between(timestamp_lit(EPOCH), name)
        for name in ("sample", "device_time")
    )
    offsets = checkpoint(
        extract_frame_series(frames, "device_time").select(
            "site_id", collector_s.alias("at"), (device_s - collector_s).alias("ahead")
        )
    )
    return (
        offsets.groupBy("site_id")
        .agg(
            F.min("ahead").alias("min_offset_s"),
            F.max("ahead").alias("max_offset_s"),
            (integer_regr_slope("ahead", "at") * (DAY // SECOND)).alias(
                "drift_s_per_day"
            ),
        )
        .join(exact_medians(offsets, ["site_id"], "ahead"), "site_id")
        .selectExpr(
            "site_id",
            "value_count AS frame_count",
            "min_offset_s",
            "max_offset_s",
            "median AS median_offset_s",
            "drift_s_per_day",
        )
    )


def filter_active_readings(inverter: DataFrame) -> DataFrame:
    """Keep readings with positive DC and AC power, adding ``power_dc`` as the sum of both trackers."""
    return inverter.withColumn("power_dc", expr("int(power_dc_1) + power_dc_2")).filter(
        "power_dc > 0 AND power_ac > 0"
    )


def compute_efficiency_curve(inverter: DataFrame, band_w: int = 500) -> DataFrame:
    """Compute each inverter's efficiency (AC / DC) and mean temperature per DC power band."""
    return (
        filter_active_readings(inverter)
        .groupBy("site_id", expr(f"int(power_dc div {band_w} * {band_w}) AS band_w"))
        .agg(
            count("*").alias("reading_count"),
            expr("sum(power_ac) / sum(power_dc) AS efficiency"),
            expr("avg(double(temperature)) AS mean_temperature"),
        )
    )


def fit_heating_model(inverter: DataFrame, min_readings: int = 20) -> DataFrame:
    """Fit a linear regression of temperature on AC power per site and month. A steep slope indicates poor cooling."""
    return (
        inverter.filter("power_ac > 0 AND temperature <> 0")
        .selectExpr(
            "site_id",
            "sample",
            "double(temperature) AS degrees",
            "power_ac / 1000 AS kw",
        )
        .groupBy("site_id", month_start("sample"))
        .agg(
            count("*").alias("reading_count"),
            regr_intercept("degrees", "kw").alias("idle_temperature"),
            expr(
                "IF(min(degrees) < max(degrees), regr_slope(degrees, kw), 0) AS degrees_per_kw"
            ),
            expr(
                "IF(min(degrees) < max(degrees), regr_r2(degrees, kw), NULL) AS r_squared"
            ),
            expr("min(kw) < max(kw) AS power_varies"),
        )
        .filter(f"reading_count >= {min_readings} AND power_varies")
        .drop("power_varies")
        .transform(label_months)
    )


def tracker_mismatch(
    inverter: DataFrame, lookback_days: int = 60, min_history_days: int = 5
) -> DataFrame:
    """Compare tracker 1's daily share of DC input with its share over the preceding ``lookback_days``.

    ``weak_tracker`` identifies a tracker whose panel string delivers less than half of its baseline share.
    """
    baseline_window = trailing_days_window(lookback_days, 1)
    daily_totals = (
        with_day(inverter)
        .filter("power_dc_1 >= 0 AND power_dc_2 >= 0")
        .groupBy(*SITE_DAY)
        .agg(F.sum("power_dc_1").alias("today_1"), F.sum("power_dc_2").alias("today_2"))
        .filter("today_1 + today_2 > 0")
        .withColumns(
            {
                "usual_1": F.sum("today_1").over(baseline_window),
                "usual_2": F.sum("today_2").over(baseline_window),
                "history_days": count("*").over(baseline_window).cast("int"),
            }
        )
    )

    def is_weak(tracker: int) -> str:
        current, baseline = (
            f"CAST({prefix}_{tracker} AS decimal(17,0))"
            for prefix in ("today", "usual")
        )
        return f"history_days >= {min_history_days} AND 2 * {current} * (usual_1 + usual_2) < {baseline} * (today_1 + today_2)"

    return daily_totals.selectExpr(
        *SITE_DAY,
        "today_1 / (today_1 + today_2) AS share_1",
        "usual_1 / (usual_1 + usual_2) AS usual_share_1",
        "history_days",
        f"CASE WHEN {is_weak(1)} THEN 1 WHEN {is_weak(2)} THEN 2 END AS weak_tracker",
    )
