"""Daily totals and instantaneous consumption from the meter and inverter streams.

Both jobs compute partial aggregates per key and merge them into a date-partitioned table, reading only the keys in
the batch. There is no state store, so late rows are never dropped, any site or feed may lag indefinitely, and
old dates add no overhead. The tables also contain incomplete results, which the ``current_*`` functions filter out.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by
from pyspark.sql.streaming import StreamingQuery

from suntally.energy.days import DAILY_OUTPUT, daily_metric_columns
from suntally.energy.status import GRID_WATTS_SQL
from suntally.functions.clock import MINUTE, floor_time
from suntally.operators.ranges import with_day
from suntally.schemas import (
    INVERTER_VALUES,
    METER_COUNTERS,
    METER_VALUES,
    SITE_DAY,
    Layout,
)
from suntally.session import cached
from suntally.sources.revisions import MergeOnReadTable
from suntally.sources.store import Store
from suntally.streaming.runner import Schedule

LIVE_CONSUMPTION = Layout(
    {
        "site_id": "bigint",
        **dict.fromkeys(
            ("minute_start", "meter_sample", "inverter_sample"), "timestamp_ntz"
        ),
        **dict.fromkeys(("generated_w", "grid_w", "consumed_w"), "bigint"),
    },
    ("site_id", "minute_start"),
    "minute_start",
)

# Besides its totals, each daily row stores the min/max values needed to merge later readings. ``closed`` and
# ``opened`` indicate whether there are meter readings for that date and the previous date, respectively.
DAY_EXTREMES = {
    **dict.fromkeys(("closed", "opened"), "boolean"),
    **{
        f"{boundary}_{name}": METER_VALUES[name]
        for boundary in ("closing", "opening")
        for name in METER_COUNTERS
    },
    **dict.fromkeys(
        ("min_yield_total", "max_yield_total"), INVERTER_VALUES["yield_total"]
    ),
}


def daily_table(store: Store) -> MergeOnReadTable:
    return store.live_table("daily", DAILY_OUTPUT.adding(**DAY_EXTREMES))


def current_daily(store: Store) -> DataFrame:
    """Return totals for the days with meter readings on both that date and the previous date."""
    return (
        daily_table(store).read().filter("closed AND opened").select(DAILY_OUTPUT.names)
    )


def consumption_table(store: Store) -> MergeOnReadTable:
    return store.live_table("consumption", LIVE_CONSUMPTION)


def current_consumption(store: Store) -> DataFrame:
    """Return consumption for the minutes with readings from both feeds."""
    return consumption_table(store).read().filter("consumed_w IS NOT NULL")


def stream_daily_output(
    meter: DataFrame, inverter: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Upsert daily totals into ``daily_table``. Readings may arrive in any order.

    Each meter reading contributes to both its own date's closing counters and the next date's opening counters.
    """
    day_stack_sql = (
        "stack(2, to_date(sample), true, date_add(sample, 1), false) AS (day, closed)"
    )
    counters_df = meter.selectExpr("site_id", day_stack_sql, *METER_COUNTERS).filter(
        f"day <= DATE'{date.max}'"
    )
    solar_exprs = (
        "yield_total AS min_yield_total",
        "yield_total AS max_yield_total",
        "int(power_ac) AS peak_w",
    )
    readings_df = counters_df.selectExpr(
        *SITE_DAY,
        "closed",
        "NOT closed AS opened",
        *(f"IF(closed, {name}, NULL) AS closing_{name}" for name in METER_COUNTERS),
        *(f"IF(closed, NULL, {name}) AS opening_{name}" for name in METER_COUNTERS),
    ).unionByName(
        with_day(inverter).selectExpr(*SITE_DAY, *solar_exprs), allowMissingColumns=True
    )

    def with_totals(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            "closing_kwh_in_1 + closing_kwh_in_2 - opening_kwh_in_1 - opening_kwh_in_2 AS import_kwh",
            "closing_kwh_out_1 + closing_kwh_out_2 - opening_kwh_out_1 - opening_kwh_out_2 AS export_kwh",
            "max_yield_total - min_yield_total AS generation",
        ).withColumns(daily_metric_columns())

    aggregates = {name: F.max(name) for name in (*DAY_EXTREMES, "peak_w")} | {
        "min_yield_total": F.min("min_yield_total")
    }
    return schedule.start(
        readings_df, _make_merge_writer(daily_table(store), aggregates, with_totals)
    )


def stream_live_consumption(
    meter: DataFrame, inverter: DataFrame, store: Store, schedule: Schedule
) -> StreamingQuery:
    """Pair each feed's earliest reading per site and minute in ``consumption_table``, regardless of arrival order."""
    grid_df = meter.selectExpr(
        "site_id", "sample", "sample AS meter_sample", f"{GRID_WATTS_SQL} AS grid_w"
    )
    solar_df = inverter.selectExpr(
        "site_id",
        "sample",
        "sample AS inverter_sample",
        "zeroifnull(power_ac) AS generated_w",
    )
    readings_df = grid_df.unionByName(solar_df, allowMissingColumns=True)
    aggregates = {
        "meter_sample": F.min("meter_sample"),
        "inverter_sample": F.min("inverter_sample"),
        "generated_w": min_by("generated_w", "inverter_sample"),
        "grid_w": min_by("grid_w", "meter_sample"),
    }

    def with_consumption(df: DataFrame) -> DataFrame:
        return df.withColumn("consumed_w", F.expr("generated_w + grid_w"))

    minute_readings_df = readings_df.withColumn(
        "minute_start", floor_time("sample", MINUTE)
    )
    return schedule.start(
        minute_readings_df,
        _make_merge_writer(consumption_table(store), aggregates, with_consumption),
    )


def _make_merge_writer(
    table: MergeOnReadTable,
    aggregates: dict[str, Column],
    finalise: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """Create a batch writer that merges ``aggregates`` into ``table``. They must support re-aggregation."""

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        return df.groupBy(*table.layout.key).agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_key(batch_df)) as partial_df:
            time_ranges = table.days_of(partial_df)
            existing_df = table.read(
                time_ranges,
                before=batch_id,
                matching=partial_df.select(*table.layout.key),
            )
            table.upsert(
                finalise(
                    aggregate_by_key(
                        partial_df.union(existing_df.select(partial_df.columns))
                    )
                ),
                batch_id,
                time_ranges,
            )

    return write_batch
