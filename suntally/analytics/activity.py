"""Active site counts, estimated from compact daily sketches instead of the raw readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, expr, hll_sketch_agg, lit, sequence

from suntally.analytics.quality import union_feeds
from suntally.schemas import Layout

DAILY_ACTIVITY = Layout(
    {"day": "date", "reading_count": "bigint", "sites": "binary"}, ("day",), "day"
)

# 2^14 HyperLogLog buckets take at most 16 kB and have a standard error under 1%.
HLL_LG_CONFIG_K = 14


def aggregate_daily_activity(meter: DataFrame, inverter: DataFrame) -> DataFrame:
    """Return the reading count and a mergeable HyperLogLog sketch of reporting sites for each date."""
    return (
        union_feeds(meter, inverter)
        .groupBy("day", "site_id")
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("reading_count"),
            hll_sketch_agg("site_id", HLL_LG_CONFIG_K).alias("sites"),
        )
    )


def estimate_active_sites(
    activity: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate the distinct site count over each trailing window, for every date in ``activity``."""
    estimates = (
        expr(
            f"hll_sketch_estimate(hll_union_agg(sites) FILTER (WHERE age < {num_days})) AS sites_{num_days}d"
        )
        for num_days in window_days
    )
    return (
        activity.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("day", "age").alias("day"))
        .agg(
            expr("sum(reading_count) FILTER (WHERE age = 0) AS reading_count"),
            *estimates,
        )
        .filter("reading_count IS NOT NULL")
    )
