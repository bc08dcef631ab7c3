"""Five-minute status: energy generated and consumed since midnight, instantaneous power, inverter diagnostics."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    minute,
    sort_array,
    struct,
    to_date,
    window,
)

from suntally.energy.days import (
    DayJoin,
    compute_daily_generation,
    compute_daily_baselines,
    with_energy_since_midnight,
    join_days,
)
from suntally.energy.slots import SITE_SLOT_KEY, SLOT
from suntally.functions.clock import HOUR, MINUTE, interval, timestamp_lit, nearest_time
from suntally.operators.ranges import TimeRange, filter_by_time_range, with_day
from suntally.schemas import INVERTER_VALUES, METER_COUNTERS, Layout

TRACKER_COLUMNS = [
    "power_dc_1",
    "power_dc_2",
    "current_dc_1",
    "current_dc_2",
    "voltage_dc_1",
    "voltage_dc_2",
]
DIAGNOSTIC_COLUMNS = ["power_ac", "temperature", "voltage_ac", *TRACKER_COLUMNS]

SITE_SLOT_DAY_KEY = ["site_id", "slot_day"]

STATUS = Layout(
    {
        "site_id": "bigint",
        **dict.fromkeys(("slot", "meter_sample", "inverter_sample"), "timestamp_ntz"),
        **dict.fromkeys(("generated_wh", "consumed_wh", "consumed_w"), "bigint"),
        **{
            name: {**INVERTER_VALUES, "voltage_ac": "decimal(5,2)"}[name]
            for name in DIAGNOSTIC_COLUMNS
        },
    },
    ("site_id", "slot"),
    "slot",
)

# Net power from the grid in W, for balances that treat null power as zero.
GRID_WATTS_SQL = "bigint((zeroifnull(power_in) - zeroifnull(power_out)) * 1000)"

# Always divides by three, even for a single-phase inverter.
MEAN_VOLTAGE_SQL = (
    "CAST((voltage_ac_1 + voltage_ac_2 + voltage_ac_3) / 3 AS decimal(5,2))"
)


def compute_interval_status(
    meter: DataFrame,
    inverter: DataFrame,
    as_of: datetime,
    lookback: timedelta = HOUR,
    one_per_slot: bool = False,
) -> DataFrame:
    """Compute status over the ``lookback`` up to ``as_of``. Later rows are ignored, so a replay matches the live run.

    A slot has one row per pair of meter reading in its first minute (``grid_sample``) and substitute reading
    (``meter_sample``). For meters polled every few seconds, ``one_per_slot`` keeps only the earliest.
    """
    time_range = TimeRange(as_of - lookback, as_of)
    meter = filter_by_time_range(meter, time_range.from_midnight(days_before=1))
    inverter = filter_by_time_range(inverter, time_range.from_midnight())
    meter_range = TimeRange(time_range.start.replace(second=0, microsecond=0), as_of)
    aligned_df = align_readings(
        filter_by_time_range(meter, meter_range),
        filter_by_time_range(inverter, time_range),
        one_per_slot,
        time_range.start,
    )
    return _compute_status(aligned_df, meter, inverter)


def compute_status_history(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute one status row for every slot that has a meter reading."""
    return _compute_status(
        align_readings(meter, inverter, one_per_slot=True), meter, inverter
    ).drop("grid_sample")


def align_readings(
    meter: DataFrame,
    inverter: DataFrame,
    one_per_slot: bool,
    since: datetime = datetime.min,
    tasks: int | None = None,
) -> DataFrame:
    """Match each meter row in the first minute of a slot, from ``since`` onward, to the slot's inverter row.

    Power changes within seconds, so meter rows from the same minute as the inverter row are substituted when
    available. The entire meter row is replaced, never individual columns.

    If ``tasks`` is set, adds the slot's date as ``slot_day`` and repartitions on site and date into that many partitions.
    """
    # A slot's inverter row is within 150 seconds of it, so this six-minute window covers all candidate meter rows.
    slot_window = window("sample", "6 minutes", "5 minutes", "2 minutes")
    reading = struct("sample", *METER_COUNTERS, expr(GRID_WATTS_SQL).alias("grid_w"))
    candidates_df = meter.select(
        "site_id",
        (slot_window["start"] + interval(3 * MINUTE)).alias("slot"),
        reading.alias("reading"),
    )
    solar_df = inverter.withColumn("voltage_ac", expr(MEAN_VOLTAGE_SQL)).select(
        "site_id",
        nearest_time("sample", SLOT).alias("slot"),
        struct(
            col("sample").alias("inverter_sample"), "yield_total", *DIAGNOSTIC_COLUMNS
        ).alias("solar"),
    )

    def filter_readings(condition: Callable[[Column], Column]) -> Column:
        matches = F.filter("readings", lambda row: condition(row["sample"]))
        return F.slice(matches, 1, 1) if one_per_slot else matches

    grid_rows = filter_readings(
        lambda ts: (minute(ts) == minute("slot")) & (ts >= timestamp_lit(since))
    )
    substitute_rows = filter_readings(
        lambda ts: minute(ts) == minute("solar.inverter_sample")
    )
    combined_df = candidates_df.unionByName(solar_df, allowMissingColumns=True)
    group_keys = SITE_SLOT_KEY
    if tasks:
        combined_df = combined_df.withColumn("slot_day", to_date("slot")).repartition(
            tasks, *SITE_SLOT_DAY_KEY
        )
        group_keys = [*SITE_SLOT_DAY_KEY, "slot"]
    return (
        combined_df.groupBy(*group_keys)
        .agg(
            F.min("solar").alias("solar"),
            sort_array(collect_list("reading")).alias("readings"),
        )
        .select(
            *group_keys,
            "solar.*",
            grid_rows.alias("grid_rows"),
            substitute_rows.alias("stand_ins"),
        )
        .withColumn("grid_row", explode("grid_rows"))
        .withColumn("grid_sample", col("grid_row.sample"))
        .selectExpr("*", "inline(IF(size(stand_ins) > 0, stand_ins, array(grid_row)))")
        .drop("grid_rows", "grid_row", "stand_ins")
    )


def join_days_in_place(
    tasks: int, slots: DataFrame, days: DataFrame, how: str
) -> DataFrame:
    """Join like ``join_days``, reusing the ``tasks`` partitions from ``align_readings`` so only ``days`` is shuffled.

    A date's last readings can belong to the next date's first slot, so its row is replicated to both dates' partitions.
    """
    renamed_df = days.withColumnsRenamed({"site_id": "_site_id", "day": "_day"})
    replicated_df = renamed_df.selectExpr(
        "*", "explode(array(_day, _day + 1)) AS _for"
    ).repartition(tasks, "_site_id", "_for")
    # Use datediff because a plain equality would make day a join key and reshuffle the slots.
    join_condition = expr(
        "site_id = _site_id AND slot_day = _for AND datediff(day, _day) = 0"
    )
    return slots.join(replicated_df.hint("merge"), join_condition, how).drop(
        "_site_id", "_day", "_for"
    )


def fill_yield(
    aligned: DataFrame, generation: DataFrame, join: DayJoin = join_days
) -> DataFrame:
    """Add ``generated_wh`` using the output of ``compute_daily_generation``.

    The value is the inverter row's repaired yield. If missing, it falls back to the daily total after the inverter's
    last reading of the day, and to 0 otherwise. At midnight the inverter row can be dated a day before the meter row.
    """
    stack_dates_sql = "stack(2, day, true, date_add(day, 1), false) AS (date, own)"
    daily_totals_df = (
        generation.selectExpr("*", stack_dates_sql)
        .groupBy("site_id", col("date").alias("day"))
        .agg(
            *(
                expr(f"max({name}) FILTER (WHERE own) AS {name}")
                for name in ("generation", "last_sample")
            ),
            expr("max(min_yield_total) FILTER (WHERE own) AS opening"),
            expr("max(min_yield_total) FILTER (WHERE NOT own) AS opening_before"),
        )
    )
    repaired_yield_sql = (
        "yield_total - IF(to_date(inverter_sample) < day, opening_before, opening)"
    )
    filled_yield_sql = (
        f"coalesce({repaired_yield_sql}, IF(last_sample < sample, generation, 0))"
    )
    joined_df = join(with_day(aligned), daily_totals_df, "left")
    return joined_df.selectExpr(
        *aligned.columns, f"bigint({filled_yield_sql} * 1000) AS generated_wh"
    )


def compute_slot_balances(
    aligned: DataFrame,
    baselines: DataFrame,
    generation: DataFrame,
    join: DayJoin = join_days,
) -> DataFrame:
    """Compute status from the output of ``align_readings`` and the daily baselines and generation for its dates."""
    return fill_yield(
        with_energy_since_midnight(with_day(aligned), baselines, join), generation, join
    ).selectExpr(
        *SITE_SLOT_KEY,
        *(["slot_day"] if "slot_day" in aligned.columns else []),
        "grid_sample",
        "sample AS meter_sample",
        "inverter_sample",
        "generated_wh",
        "generated_wh + net_wh AS consumed_wh",
        "zeroifnull(power_ac) + grid_w AS consumed_w",
        *DIAGNOSTIC_COLUMNS,
    )


def _compute_status(
    aligned: DataFrame, meter: DataFrame, inverter: DataFrame
) -> DataFrame:
    return compute_slot_balances(
        aligned, compute_daily_baselines(meter), compute_daily_generation(inverter)
    )
