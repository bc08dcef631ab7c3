"""Unit conversions and ratios. Division by zero returns null, so one site cannot fail a fleet-wide job."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    expr,
    greatest,
    least,
    lit,
    nullifzero,
    try_divide,
)

from suntally.functions import ColumnOrName, as_column


def from_kilo(value: ColumnOrName) -> Column:
    """Convert kWh to integer Wh, or kW to integer W."""
    return (as_column(value) * 1000).cast("bigint")


def to_kilo(value: ColumnOrName, sql_type: str) -> Column:
    """Convert integer Wh to kWh, cast to the given decimal type."""
    return (as_column(value) * expr("0.001")).cast(sql_type)


def sum_columns(columns: Iterable[ColumnOrName]) -> Column:
    """Return the row-wise sum of the columns, or null if any of them is null."""
    return reduce(operator.add, map(as_column, columns))


def ratio(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return try_divide(as_column(part).cast("double"), as_column(whole).cast("double"))


def percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    return ratio(as_column(part) * 100, whole)


def truncated_percent(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return a percentage truncated to two decimals. Avoids decimal division, which would round first."""
    basis_points = call_function("div", as_column(part) * 10000, nullifzero(whole))
    return (basis_points * expr("0.01")).cast("decimal(18,2)")


def rounded_ratio(part: ColumnOrName, whole: ColumnOrName, scale: int) -> Column:
    """Return a decimal ratio rounded half away from zero, using extra precision to avoid double rounding."""
    return F.round(try_divide(as_column(part).cast("decimal(24,10)"), whole), scale)


def integer_regr_slope(y: str, x: str) -> Column:
    """Return a numerically stable ``regr_slope`` aggregate for large, closely spaced integers such as epoch seconds.

    The sums are exact and are centered on integer means before any rounding occurs.
    """

    def sum_centered_products(left: str, right: str) -> Column:
        left, right = (f"CAST({name} AS decimal(12,0))" for name in (left, right))
        left_mean, right_mean = (
            f"(sum({value}) div count(*))" for value in (left, right)
        )
        left_remainder, right_remainder = (
            f"(sum({value}) % count(*))" for value in (left, right)
        )
        integer_term = f"sum({left} * {right}) - {left_mean} * sum({right}) - {right_mean} * {left_remainder}"
        return expr(
            f"double({integer_term}) - double({left_remainder}) * double({right_remainder}) / count(*)"
        )

    return try_divide(sum_centered_products(x, y), sum_centered_products(x, x))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
