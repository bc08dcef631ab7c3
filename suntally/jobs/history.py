"""Load, compact and downsample historical readings, and backfill the status table."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, hour, lag, lit

from suntally.energy.status import STATUS, compute_status_history
from suntally.operators.ranges import with_day
from suntally.schemas import FEEDS, METER_COUNTERS, READING_KEY, SITE_DAY, Layout
from suntally.session import create_local_dataframe
from suntally.sources.store import Store
from suntally.sources.tables import COMPACT_FILE_BYTES, Table

# The counter column summed to fingerprint each feed in the manifest.
FINGERPRINT_COLUMNS = {"meter": "kwh_in_1", "inverter": "yield_total"}


class InvalidReadingsError(ValueError):
    """Raised when readings violate the store's schema or key constraints."""


def validate_readings(readings: DataFrame, layout: Layout) -> None:
    """Raise ``InvalidReadingsError`` if the schema differs from ``layout``, or if any key is null or duplicated."""
    actual = set(readings.dtypes) - {("day", "date"), ("month", "date")}
    expected = set(layout.columns.items())
    if actual != expected:
        raise InvalidReadingsError(
            f"expected columns {sorted(expected - actual)}, found {sorted(actual - expected)}"
        )
    invalid_keys = (
        readings.groupBy(*READING_KEY)
        .count()
        .filter("count > 1 OR site_id IS NULL OR sample IS NULL")
    )
    if example := invalid_keys.first():
        raise InvalidReadingsError(
            f"the key must be filled and unique, but found {example.asDict()}"
        )


def load_store(store: Store, source_paths: dict[str, str]) -> None:
    """Load each feed's Parquet files from ``source_paths`` into the store, leaving existing readings unchanged.

    Nothing is written unless every feed passes ``validate_readings``.
    """
    for feed, path in source_paths.items():
        validate_readings(
            store.spark.read.option("mergeSchema", True).parquet(path), FEEDS[feed]
        )
    for feed, path in source_paths.items():
        store.readings(feed).insert_absent(Table(store.spark, path, FEEDS[feed]).read())


def build_store_manifest(store: Store) -> DataFrame:
    """Summarize the store by feed and date, for reconciling a load against its source."""
    meter, inverter = (
        _build_feed_manifest(store, feed).select(lit(feed).alias("feed"), "*")
        for feed in FINGERPRINT_COLUMNS
    )
    return meter.union(inverter)


def compact_readings(
    store: Store, feed: str, today: date, file_bytes: int = COMPACT_FILE_BYTES
) -> DataFrame:
    """Compact small files for dates before ``today``, and return a per-date manifest with old and new file counts."""
    table = store.readings(feed)
    before = table.inventory()
    table.compact(today, file_bytes)
    after = table.inventory()
    file_counts = [
        (day, before[start].number, after[start].number)
        for start in before
        for day in table.days_in([start])
    ]
    file_counts_df = create_local_dataframe(
        store.spark, file_counts, "day date, files_before bigint, files_after bigint"
    )
    manifest = _build_feed_manifest(store, feed).join(file_counts_df, "day")
    return manifest.select(
        "day", (col("day") < today.isoformat()).alias("closed"), *manifest.columns[1:]
    )


def _build_feed_manifest(store: Store, feed: str) -> DataFrame:
    return (
        store.readings(feed)
        .read()
        .groupBy("day")
        .agg(
            count("*").alias("row_count"),
            count_distinct("site_id").alias("site_count"),
            F.min("sample").alias("first_sample"),
            F.max("sample").alias("last_sample"),
            F.sum(FINGERPRINT_COLUMNS[feed]).cast("decimal(28,3)").alias("counter_sum"),
        )
    )


def backfill_status(meter: DataFrame, inverter: DataFrame, store: Store) -> Table:
    """Overwrite the five-minute status table from the full history, and return the table."""
    table = store.table("status", STATUS)
    table.overwrite(compute_status_history(meter, inverter))
    return table


def downsample_readings(meter: DataFrame, cutoff: date) -> DataFrame:
    """Downsample readings dated before ``cutoff`` to roughly one per hour, leaving the rest unchanged.

    Keeps each hour's first row, each day's last row, and the earliest rows with each counter's daily minimum and
    maximum. This preserves daily and monthly energy totals and makes the operation idempotent.
    """
    day_window = Window.partitionBy(*SITE_DAY)
    ordered_window = day_window.orderBy("sample")
    extrema_times = [
        expr(
            f"min_by(sample, IF({name} IS NULL, NULL, struct({sign}{name}, sample)))"
        ).over(day_window)
        for name in METER_COUNTERS
        for sign in "+-"
    ]
    should_keep = (
        (col("day") >= cutoff.isoformat())
        | ~hour("sample").eqNullSafe(hour(lag("sample").over(ordered_window)))
        | col("sample").isin(F.max("sample").over(day_window), *extrema_times)
    )
    return (
        with_day(meter)
        .withColumn("keep", should_keep)
        .filter("keep")
        .selectExpr(*meter.columns)
    )


def downsample_meter_history(
    meter_table: Table, cutoff: date, since: date = date.min
) -> None:
    """Downsample stored readings dated before ``cutoff``, skipping months before the one containing ``since``."""
    partition_days = [
        day
        for day in meter_table.subfolder_days()
        if since.replace(day=1) <= day < cutoff
    ]
    meter_table.rewrite(lambda df: downsample_readings(df, cutoff), partition_days)
