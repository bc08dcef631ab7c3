"""Per-key aggregates to join back to the source rows, replacing window functions, which cannot split a hot key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_by_key(df: DataFrame, *key: str, **aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` per ``key`` so that joining back to ``df`` is eligible for skew join optimisation.

    Spark only splits a skewed join when both sides come directly from a shuffle. Also grouping by the key's hash
    leaves the groups unchanged, but forces Spark to shuffle the small result instead of reusing its partitioning.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(*key, F.hash(*key)).agg(*agg_exprs).select(*key, *aggregates)
