"""Early warning of inverter errors, which tend to follow a rise in grid voltage or temperature."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from suntally.functions.clock import interval, timestamp_lit
from suntally.ingest.frames import extract_frame_series
from suntally.models.regression import fit_logistic
from suntally.operators.ordering import with_blocks, with_running_aggregates
from suntally.schemas import SITE_DAY
from suntally.operators.shuffles import estimate_num_partitions
from suntally.session import checkpoint

# Clamp each signal to its physical range so that one corrupt register value cannot dominate the fit.
SIGNALS = {
    "volts": "least(greatest(voltage_ac_1, voltage_ac_2, voltage_ac_3, 200), 270)",
    "degrees": "least(greatest(temperature, 0), 90)",
}

# Hinge features measure how far a signal, or its rise above its recent minimum, exceeds each of these knots.
KNOTS = {
    "volts": (245, 253),
    "degrees": (50, 65),
    "volts_rise": (5, 15),
    "degrees_rise": (10, 25),
}
LOOKBACK_MINUTES = 45


def predict_fault_risk(
    frames: DataFrame, cutoff: datetime, horizon: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Predict the ``risk`` of an error within ``horizon`` for each frame of a running inverter from ``cutoff`` on.

    ``fails_soon`` is the observed label. The model is trained only on frames before ``cutoff``, and scoring a frame
    never uses later frames. With less history, the risk stays closer to its base rate.
    """
    series_df = checkpoint(
        extract_frame_series(
            frames,
            "status",
            *(f"double({sql}) AS {name}" for name, sql in SIGNALS.items()),
        )
    )
    lookahead_aggs = {"next_error": (F.min, expr("IF(status = 'ERROR', sample, NULL)"))}
    labelled_df = with_running_aggregates(
        with_blocks(series_df),
        ["site_id"],
        "block",
        "sample",
        later=lookahead_aggs,
        tasks=estimate_num_partitions(series_df),
    )
    features = {
        f"{name}_over_{knot}": expr(f"greatest({name} - {knot}, 0)")
        for name, knots in KNOTS.items()
        for knot in knots
    }
    examples_df = checkpoint(
        _with_signal_rises(labelled_df.filter("status = 'NORMAL'"), series_df)
        .withColumns(features)
        .withColumn(
            "fails_soon",
            coalesce(expr("next_error - sample") <= interval(horizon), lit(False)),
        )
    )
    # Avoid label leakage: the outcome of a frame just before the cutoff is not yet known at the cutoff.
    train_df = examples_df.filter(col("sample") < timestamp_lit(cutoff - horizon))
    risk = fit_logistic(train_df, list(features), "fails_soon")
    return examples_df.filter(col("sample") >= timestamp_lit(cutoff)).select(
        "frame_id",
        "site_id",
        col("sample").alias("received_at"),
        "fails_soon",
        risk.alias("risk"),
    )


def _with_signal_rises(df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Add each signal's rise above its trailing minimum. Per-minute buckets decouple window cost from the poll rate."""
    minute = expr("60 * hour(sample) + minute(sample) AS minute")
    lookback_window = (
        Window.partitionBy(*SITE_DAY)
        .orderBy("minute")
        .rangeBetween(-LOOKBACK_MINUTES, -1)
    )
    rolling_min_df = (
        series_df.groupBy(*SITE_DAY, minute)
        .agg(*(F.min(name).alias(name) for name in SIGNALS))
        .select(
            *SITE_DAY,
            "minute",
            *(
                F.min(name).over(lookback_window).alias(f"{name}_low")
                for name in SIGNALS
            ),
        )
    )
    return (
        df.select("*", minute)
        .join(rolling_min_df, [*SITE_DAY, "minute"])
        .selectExpr(
            "*",
            *(f"zeroifnull({name} - {name}_low) AS {name}_rise" for name in SIGNALS),
        )
    )
