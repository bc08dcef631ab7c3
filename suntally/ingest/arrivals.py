"""Validate and deduplicate parsed meter rows before they are stored."""

from pyspark.sql import DataFrame

from suntally.ingest import first_failure_sql
from suntally.operators.ordering import first_row_per_key
from suntally.schemas import READING_KEY


def validate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Add a verdict to each arrival. Only rows with a null timestamp are rejected."""
    return arrivals.selectExpr(
        "*", f"{first_failure_sql({'no_time': 'sample IS NULL'})} AS verdict"
    )


def deduplicate_arrivals(arrivals: DataFrame) -> DataFrame:
    """Keep the earliest arrival for each site and timestamp, dropping rows with a null timestamp."""
    return first_row_per_key(
        arrivals.filter("sample IS NOT NULL"), READING_KEY, "arrival_id"
    )
