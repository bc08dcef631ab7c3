"""Home battery savings, simulated over each site's 15-minute intervals.

The state of charge carries over between intervals, but months can still be processed in parallel. Each interval
adds to the charge and clamps it, and any sequence of intervals composes into an operation of the same form. A month
is therefore fully described by its net change and its closing charge when starting empty and when starting full.
Folding over these summaries gives each month's opening charge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
)

from suntally.functions.numbers import clamp
from suntally.functions.periods import label_months, month_start

# Maximum charge or discharge per 15-minute interval, in Wh per kWh of capacity.
LIMIT_WH_PER_KWH = 125


def simulate_battery_savings(
    intervals: DataFrame, sizes_kwh: Sequence[int] = (5, 10, 15)
) -> DataFrame:
    """Return avoided export, avoided import and closing charge per site, battery size and month.

    ``intervals`` is the output of ``compute_quarter_hour_energy``. The battery starts empty and is lossless. In each
    interval it charges from export, then discharges to offset import. Intervals with a negative value are skipped.
    """
    capacity = col("battery_kwh").cast("long") * 1000
    rate_limit = col("battery_kwh") * LIMIT_WH_PER_KWH

    def simulate_month(opening_charge: Column) -> Column:
        def apply_interval(state: Column, interval: Column) -> Column:
            charged_wh = least(interval.export_wh, rate_limit, capacity - state.charge)
            remaining_wh = greatest(
                state.charge + charged_wh - least(interval.import_wh, rate_limit),
                lit(0),
            )
            return struct(
                remaining_wh.alias("charge"),
                (state.charged + charged_wh).alias("charged"),
            )

        return aggregate(
            "quarters",
            struct(opening_charge.alias("charge"), zero.alias("charged")),
            apply_interval,
        )

    def accumulate_net(acc: Column, interval: Column) -> Column:
        return (
            acc
            + least(interval.export_wh, rate_limit)
            - least(interval.import_wh, rate_limit)
        )

    def apply_month_effect(charge: Column, effect: Column) -> Column:
        return clamp(charge + effect.net, effect.from_empty, effect.from_full)

    zero = lit(0).cast("long")
    month_effect = struct(
        aggregate("quarters", zero, accumulate_net).alias("net"),
        simulate_month(zero).charge.alias("from_empty"),
        simulate_month(capacity).charge.alias("from_full"),
    )
    window = (
        Window.partitionBy("site_id", "battery_kwh")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.filter("import_wh >= 0 AND export_wh >= 0")
        .groupBy("site_id", month_start("quarter_start"))
        .agg(
            count("*").alias("quarter_count"),
            F.sum("import_wh").alias("import_wh"),
            F.sum("export_wh").alias("export_wh"),
            sort_array(
                collect_list(struct("quarter_start", "import_wh", "export_wh"))
            ).alias("quarters"),
        )
        .withColumn("battery_kwh", explode(lit(list(sizes_kwh))))
        .withColumn("effect", month_effect)
        .withColumn("earlier_effects", collect_list("effect").over(window))
        .withColumn("opening", aggregate("earlier_effects", zero, apply_month_effect))
        .withColumn("outcome", simulate_month(col("opening")))
        .selectExpr(
            "site_id",
            "battery_kwh",
            "month",
            "quarter_count",
            "import_wh",
            "export_wh",
            "outcome.charged AS charged_wh",
            "opening + outcome.charged - outcome.charge AS discharged_wh",
            "outcome.charge AS closing_wh",
        )
        .transform(label_months)
    )
