"""Daily energy balances aggregated by grid area, rolling window, season and contract year."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count

from suntally.energy.days import (
    compute_daily_generation,
    aggregate_meter_daily,
    previous_day_value,
    trailing_days_window,
)
from suntally.energy.sites import with_area
from suntally.energy.usage import counter_delta_sql
from suntally.functions.numbers import percent, ratio
from suntally.functions.periods import month_label
from suntally.schemas import METER_COUNTERS, SITE_DAY

SUM_TYPES = {
    "import_kwh": "decimal(18,3)",
    "export_kwh": "decimal(18,3)",
    "generation": "decimal(18,1)",
    "consumption": "decimal(18,3)",
}

# A reported daily yield more than this many kWh above the repaired one is a stale value from the previous day.
STALE_MARGIN_KWH = 0.5


def fleet_daily_balance(daily_balances: DataFrame, sites: DataFrame) -> DataFrame:
    """Sum valid daily balances per date for each grid area (scope ``area``) and for all sites (scope ``fleet``)."""
    scopes_sql = "stack(2, 'area', grid_area, 'fleet', 'all') AS (scope, grid_area)"
    return (
        with_area(daily_balances, sites)
        .selectExpr("day", *SUM_TYPES, scopes_sql)
        .groupBy("scope", "grid_area", "day")
        .agg(
            count("*").alias("site_count"),
            *(F.sum(name).cast(dtype).alias(name) for name, dtype in SUM_TYPES.items()),
        )
        .withColumn(
            "self_suff", percent(F.expr("generation - export_kwh"), "consumption")
        )
    )


def rolling_self_sufficiency(
    daily_balances: DataFrame, window_days: int = 30
) -> DataFrame:
    """Compute self-consumption and self-sufficiency over ``window_days`` calendar days ending on each valid day."""
    window = trailing_days_window(window_days - 1, 0)
    self_consumption = F.expr("generation - export_kwh")
    return daily_balances.select(
        *SITE_DAY,
        count("*").over(window).cast("int").alias("usable_days"),
        *(
            F.sum(name).over(window).cast(SUM_TYPES[name]).alias(name)
            for name in ("generation", "export_kwh", "consumption")
        ),
    ).withColumns(
        {
            "own_usage": percent(self_consumption, "generation"),
            "self_suff": percent(self_consumption, "consumption"),
        }
    )


def seasonal_energy_profile(daily_balances: DataFrame) -> DataFrame:
    """Average each site's valid daily balances by month of year and by weekday (1 is Monday), across all years."""
    cycles_sql = "stack(2, 'month', month(day), 'weekday', weekday(day) + 1) AS (cycle, position)"
    return (
        daily_balances.selectExpr("*", cycles_sql)
        .groupBy("site_id", "cycle", "position")
        .agg(
            F.expr("int(count(*)) AS usable_days"),
            *(
                ratio(F.sum(name), count("*")).alias(
                    f"mean_{name.removesuffix('_kwh')}"
                )
                for name in SUM_TYPES
            ),
            F.expr("int(count_if(export_kwh > import_kwh)) AS surplus_days"),
        )
    )


def contract_year_netting(
    meter: DataFrame, sites: DataFrame, default_start: date
) -> DataFrame:
    """Net import against export per tariff for each year of a site's energy contract.

    Contract years begin on ``contract_start`` (``default_start`` if missing) and its anniversaries.
    """
    counter_deltas = (
        F.expr(
            f"CAST({counter_delta_sql(name)} AS decimal(18,3)) AS {name.removeprefix('kwh_')}"
        )
        for name in METER_COUNTERS
    )
    net_exprs = {
        "net_1": "in_1 - out_1",
        "net_2": "in_2 - out_2",
        "net_usage": "in_1 + in_2 - out_1 - out_2",
    }
    return (
        aggregate_meter_daily(meter)
        .join(sites.select("site_id", "contract_start"), "site_id", "left")
        .withColumn(
            "contract_start",
            coalesce("contract_start", F.expr(f"DATE'{default_start}'")),
        )
        .filter("day >= contract_start")
        .withColumn("years", F.expr("year(day) - year(contract_start)"))
        .withColumn(
            "years", F.expr("years - int(day < add_months(contract_start, 12 * years))")
        )
        .groupBy(
            "site_id",
            F.expr("years + 1 AS contract_year"),
            F.expr("add_months(contract_start, 12 * years) AS year_start"),
        )
        .agg(F.expr("int(count(*)) AS reporting_days"), *counter_deltas)
        .selectExpr(
            "*",
            *(
                f"CAST({expr} AS decimal(18,3)) AS {name}"
                for name, expr in net_exprs.items()
            ),
        )
    )


def measure_reconciliation(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Compute each site's monthly totals with every method the reports use, to explain their discrepancies.

    Yield is derived from the lifetime counter, the repaired daily values and the raw daily values. Import is
    computed as the counter delta within the month and as the sum of day-over-day deltas between closing values.
    """
    closing_import = F.expr("max_kwh_in_1 + max_kwh_in_2")
    agg_exprs = [
        f"CAST({counter_delta_sql('yield_total')} AS decimal(18,1)) AS counter_yield",
        "CAST(sum(generation) AS decimal(18,1)) AS repaired_yield",
        "CAST(sum(raw_generation) AS decimal(18,1)) AS raw_yield",
        f"int(count_if(raw_generation - generation > {STALE_MARGIN_KWH})) AS stale_days",
        f"CAST({counter_delta_sql('kwh_in_1')} + {counter_delta_sql('kwh_in_2')} AS decimal(18,3)) AS import_within",
        "CAST(sum(import_kwh) AS decimal(18,3)) AS import_chained",
    ]
    return (
        aggregate_meter_daily(meter)
        .join(compute_daily_generation(inverter), SITE_DAY, "full")
        .withColumn("import_kwh", closing_import - previous_day_value(closing_import))
        .groupBy("site_id", month_label("day").alias("period"))
        .agg(*map(F.expr, agg_exprs))
    )
