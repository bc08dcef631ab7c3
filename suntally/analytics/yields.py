"""Specific yield (kWh per installed kWp), with peer and year-over-year comparisons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    dayofmonth,
    desc,
    expr,
    lag,
    month,
    row_number,
    when,
    year,
)

from suntally.energy.days import compute_daily_generation
from suntally.energy.usage import period_yield
from suntally.functions.numbers import ratio, rounded_ratio
from suntally.operators.quantiles import exact_medians
from suntally.schemas import SITE_DAY
from suntally.session import checkpoint

AREA_DAY_KEY = ["grid_area", "day"]

# Maximum plausible yields in kWh per kWp. Higher values indicate a counter reset.
MAX_DAILY_YIELD = 10
MAX_MONTHLY_YIELD = 300


def compute_specific_yields(inverter: DataFrame, sites: DataFrame) -> DataFrame:
    """Return daily ``specific_yield`` (generation per kWp) with site capacity and area, dropping implausible days."""
    return (
        compute_daily_generation(inverter)
        .join(sites.filter("capacity_kwp > 0"), "site_id")
        .filter(f"generation > 0 AND generation <= {MAX_DAILY_YIELD} * capacity_kwp")
        .select(
            *SITE_DAY,
            "grid_area",
            "capacity_kwp",
            "generation",
            ratio("generation", "capacity_kwp").alias("specific_yield"),
        )
    )


def peer_underperformance(
    daily_yields: DataFrame, threshold: float = 0.7, min_peers: int = 3
) -> DataFrame:
    """Compare each site's daily specific yield with its area's median, which controls for weather."""
    area_yields = checkpoint(
        daily_yields.filter("grid_area IS NOT NULL").select(
            "site_id", *AREA_DAY_KEY, "specific_yield"
        )
    )
    peer_medians = exact_medians(area_yields, AREA_DAY_KEY, "specific_yield").filter(
        col("value_count") >= min_peers
    )
    return area_yields.join(peer_medians, AREA_DAY_KEY).selectExpr(
        *SITE_DAY,
        "grid_area",
        "value_count AS peer_count",
        "specific_yield",
        "median AS peer_median",
        "specific_yield / median AS ratio",
        f"specific_yield / median < {threshold} AS underperforms",
    )


def yield_leaderboard(
    inverter: DataFrame, sites: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` sites by yield per kWp for each area and month.

    Eligible sites are counted in a separate aggregation so that each task shuffles only its top rows for the ranking.
    """
    ranking_key = ["grid_area", "period"]
    monthly_yields = checkpoint(
        period_yield(inverter, "month")
        .join(sites.filter("grid_area IS NOT NULL AND capacity_kwp > 0"), "site_id")
        .withColumn(
            "per_kwp",
            rounded_ratio("yield_kwh", "capacity_kwp", 1).cast("decimal(18,1)"),
        )
        .filter(f"per_kwp > 0 AND per_kwp <= {MAX_MONTHLY_YIELD}")
        .select(*ranking_key, "site_id", "yield_kwh", "per_kwp")
    )
    rank = row_number().over(
        Window.partitionBy(*ranking_key).orderBy(desc("per_kwp"), "site_id")
    )
    return (
        monthly_yields.withColumn("place", rank)
        .filter(col("place") <= top_n)
        .join(
            monthly_yields.groupBy(*ranking_key).agg(count("*").alias("contenders")),
            ranking_key,
        )
        .select(*ranking_key, "place", "site_id", "yield_kwh", "per_kwp", "contenders")
    )


def yield_degradation(daily_yields: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Estimate each site's annual change in output from the median year-over-year ratio of daily generation.

    ``relative_index`` first normalises each ratio by the fleet median for that date to control for weather.
    """
    date_window = Window.partitionBy(
        "site_id", month("day"), dayofmonth("day")
    ).orderBy("day")
    prior_year_kwh = when(
        year(lag("day").over(date_window)) == year("day") - 1,
        lag("generation").over(date_window),
    )
    yoy_ratios = checkpoint(
        daily_yields.select(
            *SITE_DAY, ratio("generation", prior_year_kwh).alias("change")
        ).dropna()
    )
    return (
        yoy_ratios.join(exact_medians(yoy_ratios, ["day"], "change"), "day")
        .groupBy("site_id")
        .agg(
            count("*").alias("pair_count"),
            expr("100 * (median(change) - 1) AS change_pct"),
            expr("median(change / median) AS relative_index"),
        )
        .filter(col("pair_count") >= min_pairs)
    )
