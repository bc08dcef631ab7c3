"""Time alignment of the meter and inverter feeds. They are polled independently, so their timestamps differ."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number, struct, when

from suntally.functions.clock import (
    MICROSECOND,
    MINUTE,
    floor_time,
    from_micros,
    interval,
    nearest_time,
    to_micros,
)
from suntally.functions.numbers import from_kilo
from suntally.operators.ordering import (
    first_row_per_key,
    nearest,
    with_blocks,
    with_lead_lag,
    with_running_aggregates,
)
from suntally.operators.ranges import with_day
from suntally.operators.shuffles import estimate_num_partitions
from suntally.schemas import METER_COUNTERS, SITE_DAY

SLOT = timedelta(minutes=5)
QUARTER = timedelta(minutes=15)
SITE_SLOT_KEY = ["site_id", "slot"]


def inverter_slots(inverter: DataFrame, step: timedelta = SLOT) -> DataFrame:
    """Round timestamps to the nearest ``slot`` and keep the earliest row per site and slot, with ``reading_count``."""
    slotted_df = inverter.withColumn("slot", nearest_time("sample", step))
    return first_row_per_key(
        slotted_df, SITE_SLOT_KEY, "sample", count("*").alias("reading_count")
    )


def meter_slots(meter: DataFrame, step: timedelta = SLOT) -> DataFrame:
    """Return all rows in the first minute of each ``slot``, flagging the earliest with ``is_first``."""
    return (
        meter.withColumn("slot", floor_time("sample", step))
        .filter(col("sample") < col("slot") + interval(MINUTE))
        .withColumn(
            "is_first",
            row_number().over(Window.partitionBy(*SITE_SLOT_KEY).orderBy("sample"))
            == 1,
        )
    )


def nearest_power_balance(
    meter: DataFrame, inverter: DataFrame, tolerance: timedelta = SLOT / 2
) -> DataFrame:
    """Compute instantaneous consumption per meter row from the inverter row nearest in time (the earlier on ties).

    The feeds are unioned and sorted to avoid a range join. A site's high-volume dates are split into blocks, and
    only each block's first and last inverter rows are propagated to other blocks.
    """
    # On equal timestamps, sort the inverter row first so that it counts as earlier.
    position = (2 * to_micros("sample") + col("solar").isNull().cast("int")).alias(
        "position"
    )
    grid_df = meter.select(
        "site_id", "sample", from_kilo(expr("power_in - power_out")).alias("grid_w")
    )
    solar_df = inverter.select(
        "site_id", "sample", struct("sample", "power_ac").alias("solar")
    )
    combined_df = with_blocks(
        grid_df.unionByName(solar_df, allowMissingColumns=True).select("*", position)
    )
    neighbor_aggs = {
        direction: {direction: (nearest, "solar")} for direction in ("earlier", "later")
    }

    def keep_within_tolerance(direction: str) -> Column:
        return when(
            F.abs(col(f"{direction}.sample") - col("sample")) <= interval(tolerance),
            col(direction),
        )

    return (
        with_running_aggregates(
            combined_df,
            ["site_id"],
            "block",
            "position",
            **neighbor_aggs,
            tasks=estimate_num_partitions(combined_df),
        )
        .filter("solar IS NULL")
        .withColumns(
            {direction: keep_within_tolerance(direction) for direction in neighbor_aggs}
        )
        .withColumn(
            "solar",
            expr(
                "IF(later.sample - sample < sample - earlier.sample, later, coalesce(earlier, later))"
            ),
        )
        .selectExpr(
            "site_id",
            "sample",
            "solar.sample AS inverter_sample",
            "bigint(solar.power_ac) AS generated_w",
            "grid_w",
            "solar.power_ac + grid_w AS consumed_w",
        )
    )


def compute_quarter_hour_energy(
    meter: DataFrame, step: timedelta = QUARTER, max_gap: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Compute import and export in Wh per 15-minute settlement interval.

    Counters are interpolated exactly at each boundary and rounded down, so adjacent intervals sum without drift.
    Boundaries between readings more than ``max_gap`` apart, or across a counter decrease, are skipped.
    """
    step_us = step // MICROSECOND
    gap_us = max_gap // MICROSECOND
    totals_df = (
        with_day(meter)
        .dropna(subset=METER_COUNTERS)
        .select(
            *SITE_DAY,
            to_micros("sample").alias("at"),
            from_kilo(expr("kwh_in_1 + kwh_in_2")).alias("imported"),
            from_kilo(expr("kwh_out_1 + kwh_out_2")).alias("exported"),
        )
    )
    reading = expr(
        "struct(at AS next_at, imported AS next_imported, exported AS next_exported)"
    )
    pairs_df = with_lead_lag(
        totals_df, ["site_id"], "day", "at", reading, next=1
    ).select(*totals_df.columns, "next.*")

    def build_interpolation_sql(name: str) -> str:
        increment_sql = (
            f"(decimal(next_{name} - {name}) * (mark - at)) div (next_at - at)"
        )
        return f"{name} + IF(mark = at, 0, {increment_sql}) AS {name}"

    can_interpolate = f"next_at - at <= {gap_us} AND next_imported >= imported AND next_exported >= exported"
    boundaries_df = (
        pairs_df.selectExpr(
            "*",
            f"at + pmod(-at, {step_us}) AS first_mark",
            f"IF({can_interpolate}, next_at - 1, at) AS reach",
        )
        .filter("first_mark <= reach")
        .selectExpr("*", f"explode(sequence(first_mark, reach, {step_us}L)) AS mark")
        .selectExpr(
            "site_id",
            "mark",
            build_interpolation_sql("imported"),
            build_interpolation_sql("exported"),
        )
    )
    # Each boundary is the start of one interval and the end of the previous one.
    endpoints_df = boundaries_df.selectExpr(
        "*", f"stack(2, mark, -1, mark - {step_us}, 1) AS (opening_mark, sign)"
    )
    return (
        endpoints_df.groupBy("site_id", "opening_mark")
        .agg(
            count("*").alias("marks"),
            expr("sum(sign * imported) AS import_wh"),
            expr("sum(sign * exported) AS export_wh"),
        )
        .filter("marks = 2")
        .select(
            "site_id",
            from_micros("opening_mark").alias("quarter_start"),
            "import_wh",
            "export_wh",
        )
    )
