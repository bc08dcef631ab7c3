"""Lookups against the sites table. It grows with the fleet, so Spark decides by size whether to broadcast it."""

from pyspark.sql import DataFrame

UNKNOWN_AREA = "unknown"


def with_capacity(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``capacity_kwp``, which is null for unregistered sites."""
    return df.join(sites.select("site_id", "capacity_kwp"), "site_id", "left")


def with_area(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Add ``grid_area``, defaulting to ``'unknown'`` for sites that are unregistered or have no area."""
    return df.join(sites.select("site_id", "grid_area"), "site_id", "left").fillna(
        UNKNOWN_AREA, "grid_area"
    )
