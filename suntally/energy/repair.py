"""Repairs for the inverter's daily counter, which still reports the previous day's value in the morning.

Daily aggregates are computed separately and joined back, so a site's readings for a date need not fit in one task.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, struct, when

from suntally.operators.groups import aggregate_by_key
from suntally.operators.ranges import with_day
from suntally.schemas import SITE_DAY

REPAIRED_VIEW = "inverter_repaired"


class StaleRule(NamedTuple):
    """A rule for detecting stale readings. ``stale`` may reference ``reset_at``, an aggregate per site and date."""

    stale: Column
    reset_at: Column | None = None


def repair_daily_yield(inverter: DataFrame) -> DataFrame:
    """Recompute ``yield_today`` as ``yield_total`` minus its minimum on that date.

    The reported value is kept as ``yield_today_broken``. Pass complete days, as a partial day can shift the minimum.
    """
    columns = list(inverter.columns)
    index = columns.index("yield_today")
    columns[index : index + 1] = [
        "yield_total - opening AS yield_today",
        "yield_today AS yield_today_broken",
    ]
    return _with_daily_aggregates(inverter, opening=F.min("yield_total")).selectExpr(
        *columns
    )


def create_repaired_view(inverter: DataFrame, name: str = REPAIRED_VIEW) -> DataFrame:
    """Register the repaired readings as the temporary view ``name``. Stored readings are not modified."""
    repaired_df = repair_daily_yield(inverter).drop("day")
    repaired_df.createOrReplaceTempView(name)
    return repaired_df


def before_minimum() -> StaleRule:
    """Return a rule that marks readings before the first occurrence of the daily minimum as stale."""
    sort_key = when(col("yield_today").isNotNull(), struct("yield_today", "sample"))
    return StaleRule(expr("sample < reset_at"), min_by("sample", sort_key))


def before_last_zero() -> StaleRule:
    """Return a rule that marks readings before the day's last zero as stale."""
    return StaleRule(
        expr("sample < reset_at"), expr("max(sample) FILTER (WHERE yield_today = 0)")
    )


def waiting_status_rule() -> StaleRule:
    """Return a rule that marks ``WAITING`` readings as stale. Only decoded frames have a ``status`` column."""
    return StaleRule(col("status") == "WAITING")


def zero_stale_yield(readings: DataFrame, rule: StaleRule) -> DataFrame:
    """Set ``yield_today`` to 0 where it is stale, for users who prefer to keep the reported counter.

    Adds the reported value as ``yield_today_raw``, and a ``changed`` flag.
    """
    return (
        (
            with_day(readings)
            if rule.reset_at is None
            else _with_daily_aggregates(readings, reset_at=rule.reset_at)
        )
        .withColumns({"yield_today_raw": col("yield_today"), "stale": rule.stale})
        .withColumn("yield_today", expr("IF(stale, 0.0, yield_today)"))
        .withColumn("changed", expr("yield_today IS DISTINCT FROM yield_today_raw"))
        .drop("stale", "reset_at")
    )


def _with_daily_aggregates(readings: DataFrame, **aggregates: Column) -> DataFrame:
    dated_df = with_day(readings)
    return dated_df.join(
        aggregate_by_key(dated_df, *SITE_DAY, **aggregates), SITE_DAY, "left"
    )
