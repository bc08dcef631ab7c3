"""Labels of the calendar periods by which reports are grouped."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    date_format,
    extract,
    format_string,
    inline,
    lit,
    struct,
    to_date,
    trunc,
    weekofyear,
)

from suntally.functions import ColumnOrName


def day_label(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy-MM-dd")


def week_label(day: ColumnOrName) -> Column:
    """ISO year and week, such as ``2020-W53``."""
    return format_string("%04d-W%02d", extract(lit("YEAROFWEEK"), day), weekofyear(day))


def month_label(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy-MM")


def quarter_label(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy-'Q'Q")


def year_label(day: ColumnOrName) -> Column:
    return date_format(day, "yyyy")


GRAINS = {
    "day": day_label,
    "week": week_label,
    "month": month_label,
    "quarter": quarter_label,
    "year": year_label,
}

# A name from GRAINS, or any function from a date to a label, such as ``F.month`` to pool all Januaries.
Grain = str | Callable[[Column], Column]


def explode_periods(day: str, *grains: Grain) -> Column:
    """A generator of one ``(grain, period)`` row per grain, so that one scan serves them all."""

    def labelled(grain: Grain) -> Column:
        if isinstance(grain, str) and grain not in GRAINS:
            raise ValueError(
                f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}"
            )
        name, label = (
            (grain, GRAINS[grain])
            if isinstance(grain, str)
            else (grain.__name__, grain)
        )
        return struct(
            lit(name).alias("grain"), label(col(day)).cast("string").alias("period")
        )

    return inline(array(*map(labelled, grains)))


def month_start(time: str) -> Column:
    """The month's first date: a cheaper grouping key for single readings than its label."""
    return trunc(to_date(time), "month").alias("month")


def label_months(rows: DataFrame) -> DataFrame:
    """Replace the key made by ``month_of`` with its label, ``period``."""
    return rows.select(
        *(
            month_label(name).alias("period") if name == "month" else name
            for name in rows.columns
        )
    )
