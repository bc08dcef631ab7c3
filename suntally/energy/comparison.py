"""Year-over-year yield comparison."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, expr, lit, trunc, when

from suntally.energy.sites import with_capacity
from suntally.functions.numbers import rounded_ratio
from suntally.operators.ranges import with_day

SIDES = ("base", "other")


def compare_year_over_year(
    inverter: DataFrame, sites: DataFrame, base_year: int, other_year: int
) -> DataFrame:
    """Compare yield and yield per kWp with ``other_year`` for each month of ``base_year`` that has readings.

    A site with readings in both years also gets an annual total row with a null ``month``. Labels are
    formatted like ``412.6(51.6)``, with nulls rendered as empty strings.
    """
    year_filters = {
        side: f"day BETWEEN DATE'{date(year, 1, 1)}' AND DATE'{date(year, 12, 31)}'"
        for side, year in zip(SIDES, (base_year, other_year))
    }
    monthly_df = (
        with_day(inverter)
        .filter(" OR ".join(year_filters.values()))
        .groupBy("site_id", trunc("day", "month").alias("day"))
        .agg(
            F.min("yield_total").alias("lowest"), F.max("yield_total").alias("highest")
        )
    )
    agg_exprs = []
    for side, predicate in year_filters.items():
        delta_sql = f"max(highest) FILTER (WHERE {predicate}) - min(lowest) FILTER (WHERE {predicate})"
        agg_exprs += [
            f"CAST({delta_sql} AS decimal(18,1)) AS {side}_yield",
            f"bool_or({predicate}) AS has_{side}",
        ]
    comparison_df = (
        monthly_df.selectExpr("*", "explode(array(month(day), NULL)) AS month")
        .groupBy("site_id", "month")
        .agg(*map(expr, agg_exprs))
        .filter("has_base AND (month IS NOT NULL OR has_other)")
    )

    def compute_yield_per_kwp(side: str, sql_type: str) -> Column:
        monthly, yearly = (
            rounded_ratio(f"{side}_yield", "capacity_kwp", scale) for scale in (1, 2)
        )
        return when(col("month").isNull(), yearly.cast(sql_type)).otherwise(
            monthly.cast(sql_type)
        )

    def format_label(side: str) -> Column:
        return concat_ws(
            "",
            f"{side}_yield",
            lit("("),
            compute_yield_per_kwp(side, "string"),
            lit(")"),
        )

    return with_capacity(comparison_df, sites).select(
        "site_id",
        "month",
        *(f"{side}_yield" for side in SIDES),
        *(
            compute_yield_per_kwp(side, "decimal(18,2)").alias(f"{side}_per_kwp")
            for side in SIDES
        ),
        *(format_label(side).alias(f"{side}_label") for side in SIDES),
    )
