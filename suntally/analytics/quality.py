"""Data quality checks for the completeness and plausibility of stored data."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    expr,
    lead,
    least,
    sequence,
    when,
)

from suntally.energy.days import BALANCE_COLUMNS, MAX_DAILY_KWH, previous_day_value
from suntally.functions.clock import DAY, HOUR, MICROSECOND, interval, micros_between
from suntally.functions.numbers import from_kilo, ratio, sum_columns
from suntally.functions.periods import label_months, month_start
from suntally.operators.ordering import nearest, with_blocks, with_running_aggregates
from suntally.operators.quantiles import with_cumulative_counts
from suntally.operators.ranges import with_day
from suntally.operators.shuffles import spread, estimate_num_partitions
from suntally.schemas import INVERTER_VALUES, METER_COUNTERS, METER_VALUES, SITE_DAY


def union_feeds(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Union the site, date and timestamp of all meter and inverter readings, tagged with their ``feed``."""
    return (
        with_day(meter)
        .selectExpr(*SITE_DAY, "sample", "'meter' AS feed")
        .union(with_day(inverter).selectExpr(*SITE_DAY, "sample", "'inverter' AS feed"))
    )


def reading_gaps(
    meter: DataFrame,
    inverter: DataFrame,
    shortest: timedelta = timedelta(minutes=5),
    factor: int = 3,
) -> DataFrame:
    """Detect gaps in each feed relative to the site's polling interval on that date.

    An interval is a gap if it exceeds ``shortest`` and also exceeds either one day or ``factor`` times the date's
    median interval. Inverter intervals that end on the next date are treated as overnight downtime and excluded.
    """
    series_key = ["site_id", "feed"]
    readings = with_blocks(union_feeds(meter, inverter))
    duration = expr("gap_end - sample")
    num_partitions = estimate_num_partitions(union_feeds(meter, inverter))
    # Pre-aggregate each block's short intervals by length. Lengths sum to a day, so their cardinality is low.
    interval_counts = (
        with_running_aggregates(
            readings,
            series_key,
            "block",
            "sample",
            later={"gap_end": (F.min, "sample")},
            tasks=num_partitions,
        )
        .filter(
            "gap_end IS NOT NULL AND NOT (feed = 'inverter' AND to_date(gap_end) = date_add(day, 1))"
        )
        .withColumns(
            {
                "length": duration,
                "gap_start": when(duration > interval(shortest), col("sample")),
            }
        )
        .groupBy(*series_key, "block", "day", "length", "gap_start")
        .count()
    )
    lower_median = F.min(expr("IF(2 * reached >= total, length, NULL)")).over(
        Window.partitionBy(*series_key, "day")
    )
    return (
        with_cumulative_counts(
            spread(interval_counts, num_partitions, *series_key, "day"),
            [*series_key, "day"],
            "length",
        )
        .withColumn("usual", lower_median)
        .filter(
            col("gap_start").isNotNull()
            & (col("length") > least(col("usual") * factor, interval(DAY)))
        )
        .selectExpr(
            *series_key,
            "gap_start",
            "gap_start + length AS gap_end",
            "bigint(length) AS gap_seconds",
            "bigint(usual) AS usual_seconds",
        )
    )


def daily_completeness(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Return row counts for every date from a site's first reading to its last.

    ``verdict`` explains why a daily total may be missing.
    """
    grid_minute = "IF(feed = 'meter' AND minute(sample) % 5 = 0, 60 * hour(sample) + minute(sample), NULL)"
    daily_counts = (
        union_feeds(meter, inverter)
        .groupBy(*SITE_DAY)
        .agg(
            expr("count_if(feed = 'meter') AS meter_rows"),
            expr("count_if(feed = 'inverter') AS inverter_rows"),
            expr(f"size(collect_set({grid_minute})) AS grid_slots"),
        )
    )
    next_reported_day = lead("day").over(Window.partitionBy("site_id").orderBy("day"))
    verdict_sql = """
        CASE WHEN date > day THEN 'offline'
             WHEN meter_rows = 0 THEN 'no_meter'
             WHEN zeroifnull(baseline_rows) = 0 THEN 'no_baseline'
             WHEN inverter_rows = 0 THEN 'no_inverter'
             ELSE 'complete' END
    """
    return (
        daily_counts.withColumns(
            {
                "baseline_rows": previous_day_value("meter_rows"),
                "until": coalesce(date_sub(next_reported_day, 1), "day"),
            }
        )
        .withColumn("date", explode(sequence("day", "until")))
        .selectExpr(
            "site_id",
            "date AS day",
            *(
                f"IF(date = day, {name}, 0) AS {name}"
                for name in ("meter_rows", "inverter_rows", "grid_slots")
            ),
            f"{verdict_sql} AS verdict",
        )
    )


def find_implausible_days(balance: DataFrame) -> DataFrame:
    """Return the ``compute_daily_balance`` rows that should not be published, with the first matching ``cause``.

    Negative consumption means that more was exported than the inverter data accounts for: either part of the day is
    missing or the site has a second inverter.
    """
    cause_sql = f"""
        CASE WHEN least(import_kwh, export_kwh) < 0 THEN 'meter_fell'
             WHEN greatest(import_kwh, export_kwh) > {MAX_DAILY_KWH} THEN 'meter_jumped'
             WHEN generation > {MAX_DAILY_KWH} THEN 'yield_jumped'
             WHEN consumption < 0 THEN 'unexplained_export'
             WHEN consumption > {MAX_DAILY_KWH} THEN 'excessive_use' END
    """
    balance_exprs = (
        f"CAST({name} AS decimal(18,3)) AS {name}" for name in BALANCE_COLUMNS
    )
    return balance.selectExpr(
        *SITE_DAY, *balance_exprs, f"{cause_sql} AS cause"
    ).filter("cause IS NOT NULL")


def counter_power_agreement(
    meter: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Compare the energy from meter counter deltas with integrated power readings, per site and month.

    Only intervals of at most ``max_gap`` with no counter decrease are compared. A ``ratio`` far from 1 indicates
    a counter jump or a meter that reports in a different unit, which ingestion does not validate.
    """
    readings = (
        with_day(meter)
        .select(
            *SITE_DAY,
            "sample",
            from_kilo(sum_columns(METER_COUNTERS)).alias("wh"),
            from_kilo(sum_columns(["power_in", "power_out"])).alias("watts"),
        )
        .dropna()
    )
    lag_aggs = {f"last_{name}": (nearest, name) for name in ("sample", "wh", "watts")}
    return (
        with_running_aggregates(
            readings,
            ["site_id"],
            "day",
            "sample",
            earlier=lag_aggs,
            tasks=estimate_num_partitions(meter),
        )
        .filter(
            (expr("sample - last_sample") <= interval(max_gap)) & expr("wh >= last_wh")
        )
        .withColumn(
            "hours", micros_between("last_sample", "sample") / (HOUR / MICROSECOND)
        )
        .groupBy("site_id", month_start("day"))
        .agg(
            F.sum("hours").alias("hours"),
            expr("sum(wh - last_wh) AS counted_wh"),
            expr("sum(hours * (watts + last_watts) / 2) AS integrated_wh"),
        )
        .withColumn("ratio", ratio("counted_wh", "integrated_wh"))
        .transform(label_months)
    )


def profile_columns(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Profile each value column per feed and month: row, null, zero and reporting-site counts, plus min and max."""
    feeds = (
        ("meter", meter, list(METER_VALUES)),
        ("inverter", inverter, list(INVERTER_VALUES)),
    )
    return (
        reduce(DataFrame.union, (_profile_site_months(*feed) for feed in feeds))
        .groupBy("feed", "month", "column_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            expr("sum(row_count - value_count) AS null_count"),
            F.sum("zero_count").alias("zero_count"),
            expr("count_if(value_count > 0) AS site_count"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .transform(label_months)
    )


def capacity_audit(sites: DataFrame, inverter: DataFrame) -> DataFrame:
    """Validate each site's declared capacity against its total panel rating and peak output."""
    panel_watts_sql = """
        aggregate(panels, CAST(0 AS decimal(28,0)),
                  (watts, group) -> CAST(watts + bigint(group.panel_count) * group.panel_wp AS decimal(28,0)))
    """
    capacities = sites.selectExpr(
        "site_id",
        "capacity_kwp",
        f"IF(size(panels) > 0, CAST({panel_watts_sql} * 0.001 AS decimal(28,3)), NULL) AS panel_kwp",
        "true AS registered",
    )
    peaks = inverter.groupBy("site_id").agg(expr("int(max(power_ac)) AS peak_w"))
    verdict_sql = """
        CASE WHEN registered IS NULL THEN 'unregistered'
             WHEN zeroifnull(capacity_kwp) <= 0 THEN 'no_capacity'
             WHEN 100 * abs(panel_kwp - capacity_kwp) > capacity_kwp THEN 'panel_mismatch'
             WHEN zeroifnull(peak_w) <= 0 THEN 'no_output'
             WHEN peak_w > 1000 * capacity_kwp THEN 'over_capacity'
             ELSE 'ok' END
    """
    return capacities.join(peaks, "site_id", "full").selectExpr(
        "site_id", "capacity_kwp", "panel_kwp", "peak_w", f"{verdict_sql} AS verdict"
    )


def _profile_site_months(
    feed: str, readings: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute column statistics per site and month, aggregating before unpivoting to avoid exploding raw readings."""
    stats_sql = ", ".join(
        f"struct('{name}' AS column_name, count({name}) AS value_count, count_if({name} = 0) AS zero_count,"
        f" CAST(min({name}) AS decimal(9,3)) AS min_value, CAST(max({name}) AS decimal(9,3)) AS max_value)"
        for name in columns
    )
    return (
        readings.groupBy("site_id", month_start("sample"))
        .agg(count("*").alias("row_count"), expr(f"array({stats_sql}) AS summaries"))
        .selectExpr(f"'{feed}' AS feed", "month", "row_count", "inline(summaries)")
    )
