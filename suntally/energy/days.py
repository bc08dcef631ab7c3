"""Meter and inverter aggregates per site and date, and the daily energy balance.

Most reports build on these. Partial aggregation runs before the shuffle, and the result has at most one row
per site and date, so window partitions by site stay small regardless of polling frequency.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, date_sub, expr, lag, unix_date, when

from suntally.functions import ColumnOrName
from suntally.functions.numbers import from_kilo
from suntally.operators.ranges import TimeRange, filter_by_time_range, with_day
from suntally.schemas import METER_COUNTERS, SITE_DAY, Layout

DAILY_OUTPUT = Layout(
    {
        "site_id": "bigint",
        "day": "date",
        "generated_wh": "bigint",
        "exported_wh": "bigint",
        "peak_w": "int",
        "consumed_wh": "bigint",
    },
    ("site_id", "day"),
    "day",
)

BALANCE_COLUMNS = ("import_kwh", "export_kwh", "generation", "consumption")
CONSUMPTION_SQL = "import_kwh - export_kwh + generation"

# Higher daily values are implausible for a household and suggest a counter reset or glitch.
MAX_DAILY_KWH = 300

DayJoin = Callable[[DataFrame, DataFrame, str], DataFrame]


def join_days(rows: DataFrame, days: DataFrame, how: str) -> DataFrame:
    """Join ``rows`` to ``days`` on site and date."""
    return rows.join(days, SITE_DAY, how)


def aggregate_meter_daily(meter: DataFrame) -> DataFrame:
    """Return the first and last sample, row count, and each counter's ``min_`` and ``max_`` per site and date."""
    min_max_exprs = [
        f"{func}({name}) AS {func}_{name}"
        for name in METER_COUNTERS
        for func in ("min", "max")
    ]
    return _aggregate_by_site_day(meter, min_max_exprs)


def compute_daily_generation(inverter: DataFrame) -> DataFrame:
    """Return the first and last sample, row count, peak power and yield per site and date.

    ``generation`` is the maximum repaired daily yield and ``raw_generation`` the maximum reported one.
    """
    return _aggregate_by_site_day(
        inverter,
        [
            "min(yield_total) AS min_yield_total",
            "max(yield_total) AS max_yield_total",
            "max(yield_total) - min(yield_total) AS generation",
            "max(yield_today) AS raw_generation",
            "int(max(power_ac)) AS peak_w",
            "min_by(sample, IF(power_ac IS NULL, NULL, struct(-int(power_ac), sample))) AS peak_at",
        ],
    )


def daily_inverter_summary(inverter: DataFrame) -> DataFrame:
    """Summarize each inverter's daily yield, peak power and reporting hours. Requires no meter data."""
    return compute_daily_generation(inverter).selectExpr(
        *SITE_DAY,
        "CAST(generation AS decimal(18,1)) AS generation",
        "CAST(raw_generation AS decimal(18,1)) AS raw_generation",
        "peak_w",
        "peak_at",
        "first_sample",
        "last_sample",
        "reading_count",
    )


def compute_daily_baselines(meter: DataFrame) -> DataFrame:
    """Return each counter's baseline: its maximum on the date before ``day``. Gaps are not forward-filled."""
    return aggregate_meter_daily(meter).selectExpr(
        "site_id",
        "date_add(day, 1) AS day",
        *(f"max_{name} AS {name}" for name in METER_COUNTERS),
        "max_kwh_in_1 + max_kwh_in_2 AS kwh_in",
        "max_kwh_out_1 + max_kwh_out_2 AS kwh_out",
    )


def with_energy_since_midnight(
    readings: DataFrame, baselines: DataFrame, join: DayJoin = join_days
) -> DataFrame:
    """Add each counter's delta from its baseline in Wh, and ``net_wh``. Days without a baseline are dropped."""
    opening_df = baselines.selectExpr(
        *SITE_DAY, *(f"{name} AS opening_{name}" for name in METER_COUNTERS)
    )
    delta_exprs = (
        f"bigint(({name} - opening_{name}) * 1000) AS {name.removeprefix('k')}"
        for name in METER_COUNTERS
    )
    return (
        join(with_day(readings), opening_df, "inner")
        .selectExpr(*readings.columns, *delta_exprs)
        .withColumn("net_wh", expr("wh_in_1 + wh_in_2 - wh_out_1 - wh_out_2"))
    )


def previous_day_value(value: ColumnOrName) -> Column:
    """Return the site's ``value`` on the previous calendar date, or null if that date has no row."""
    site_window = Window.partitionBy("site_id").orderBy("day")
    return when(
        lag("day").over(site_window) == date_sub("day", 1), lag(value).over(site_window)
    )


def trailing_days_window(start: int, end: int, *partition_cols: str):
    """Return a range window from ``start`` through ``end`` days before ``day``, partitioned by site by default."""
    return (
        Window.partitionBy(*partition_cols or ["site_id"])
        .orderBy(unix_date("day"))
        .rangeBetween(-start, -end)
    )


def compute_daily_balance(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute daily import, export, generation and consumption in kWh, and peak power.

    Returns one row per site and date that has meter readings on both that date and the previous one.
    """
    closing_df = aggregate_meter_daily(meter).selectExpr(
        *SITE_DAY,
        "max_kwh_in_1 + max_kwh_in_2 AS kwh_in",
        "max_kwh_out_1 + max_kwh_out_2 AS kwh_out",
    )
    generation_df = compute_daily_generation(inverter).select(
        *SITE_DAY, "generation", "peak_w"
    )
    return (
        closing_df.join(generation_df, SITE_DAY, "left")
        .withColumns(
            {
                "opened_on": previous_day_value("day"),
                "import_kwh": col("kwh_in") - previous_day_value("kwh_in"),
                "export_kwh": col("kwh_out") - previous_day_value("kwh_out"),
            }
        )
        .filter("opened_on IS NOT NULL")
        .selectExpr(
            *SITE_DAY,
            "import_kwh",
            "export_kwh",
            "generation",
            f"{CONSUMPTION_SQL} AS consumption",
            "peak_w",
        )
    )


def get_valid_daily_balances(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Return the daily balances whose four energy columns are all non-null and within the valid range."""
    is_valid = " AND ".join(
        f"{name} BETWEEN 0 AND {MAX_DAILY_KWH}" for name in BALANCE_COLUMNS
    )
    return compute_daily_balance(meter, inverter).filter(is_valid)


def daily_metric_columns() -> dict[str, Column]:
    """Return expressions for a daily balance's energy metrics in Wh, the published unit."""
    return {
        "generated_wh": from_kilo("generation"),
        "exported_wh": from_kilo("export_kwh"),
        "consumed_wh": from_kilo(expr(CONSUMPTION_SQL)),
    }


def compute_daily_output(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute daily generation, export, peak power and consumption. Without inverter rows only export is non-null."""
    return (
        compute_daily_balance(meter, inverter)
        .withColumns(daily_metric_columns())
        .select(DAILY_OUTPUT.names)
    )


def compute_daily_output_between(
    meter: DataFrame, inverter: DataFrame, start: date, end: date
) -> DataFrame:
    """Run ``compute_daily_output`` for ``start`` through ``end``, reading only those dates and the day before."""
    time_range = TimeRange.dates(start, end)
    return compute_daily_output(
        filter_by_time_range(meter, time_range.from_midnight(days_before=1)),
        filter_by_time_range(inverter, time_range),
    )


def _aggregate_by_site_day(readings: DataFrame, agg_exprs: list[str]) -> DataFrame:
    coverage_exprs = [
        "min(sample) AS first_sample",
        "max(sample) AS last_sample",
        "count(*) AS reading_count",
    ]
    return (
        with_day(readings)
        .groupBy(*SITE_DAY)
        .agg(*map(expr, coverage_exprs + agg_exprs))
    )
