"""Exact quantiles for groups too large for one task. Spark's built-in exact quantiles hold each group in memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asinh, col, expr, floor, zeroifnull

# Bins of asinh(value) are about 0.002 wide near zero and 0.2% wide at large magnitudes, regardless of the unit.
BINS_PER_UNIT = 512


def with_cumulative_counts(
    histogram: DataFrame, key: Sequence[str], value: str
) -> DataFrame:
    """Add the cumulative count (``reached``) and per-key ``total`` to a histogram with a ``count`` per key and value.

    A key's distinct values are sorted in one task, so their cardinality must be bounded.
    """
    running_window = Window.partitionBy(*key).orderBy(value)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "reached": F.sum("count").over(running_window),
            "total": F.sum("count").over(full_window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Return the nearest-rank percentile of ``value`` as an aggregate over ``with_cumulative_counts`` output."""
    return expr(f"min({value}) FILTER (WHERE 100 * reached >= {percent} * total)")


def exact_medians(df: DataFrame, key: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` and ``value_count`` per key at any cardinality, ignoring null keys and values.

    For an even count, the median is the mean of the two middle values. A coarse histogram locates the one or two
    bins containing the middle values, and only those bins are sorted.
    """
    counts = df.dropna(subset=[*key, value]).groupBy(*key, value).count()
    counts = counts.withColumn("bin", zeroifnull(floor(asinh(value) * BINS_PER_UNIT)))
    median_bins = (
        with_cumulative_counts(
            counts.groupBy(*key, "bin").agg(F.sum("count").alias("count")), key, "bin"
        )
        .selectExpr(*key, "bin", "reached - count AS below", "reached", "total")
        .filter("2 * below <= total AND 2 * reached >= total")
    )
    bin_window = Window.partitionBy(*key, "bin").orderBy(value)
    upper_median = expr(f"double(min({value}) FILTER (WHERE 2 * reached > total))")
    return (
        counts.join(median_bins, [*key, "bin"])
        .withColumn("reached", col("below") + F.sum("count").over(bin_window))
        .groupBy(*key)
        .agg(
            F.max("total").alias("value_count"),
            ((percentile(value, 50) + upper_median) / 2).alias("median"),
        )
    )
