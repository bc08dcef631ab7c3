"""Plans that load, export, downsample and erase stored readings."""

from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from suntally.jobs import erasure, history
from suntally.operators.ranges import TimeRange
from suntally.plans import LAST_MONTH, TODAY, create_scratch_store
from suntally.schemas import FEEDS, HOUSEHOLD_TABLES, METER
from suntally.session import create_work_dir
from suntally.sources.exports import export_csv, read_csv_export
from suntally.sources.fleet import Fleet
from suntally.sources.tables import Table

EXPORT_RANGE = TimeRange(
    datetime.combine(LAST_MONTH, time.min), datetime.combine(TODAY, time.min)
)


def load_reading_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and load both reading tables into a date-partitioned store and return its per-date manifest."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet, split="day")
    history.load_store(
        store, {feed: fleet.location(f"{feed}_readings") for feed in FEEDS}
    )
    return history.build_store_manifest(store)


def export_meter_range(
    spark: SparkSession, data_dir: str, span: TimeRange = EXPORT_RANGE
) -> DataFrame:
    """Export a time range of meter readings to CSV and read it back, preserving types and values."""
    export_dir = export_csv(
        Fleet(spark, data_dir).meter, METER, span, create_work_dir(spark, "export")
    )
    return read_csv_export(spark, export_dir, METER)


def thin_meter_history(
    spark: SparkSession, data_dir: str, before: date = LAST_MONTH
) -> DataFrame:
    """Downsample meter readings older than ``before`` to roughly hourly resolution and return the table."""
    meter_table = create_scratch_store(Fleet(spark, data_dir), "meter").meter
    history.downsample_meter_history(meter_table, before)
    return meter_table.read().drop("day")


def erase_unregistered_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase data for unregistered sites and return before and after row counts per site and table."""
    fleet = Fleet(spark, data_dir)
    store = create_scratch_store(fleet)
    tables = {
        name: store.table(name, layout) for name, layout in HOUSEHOLD_TABLES.items()
    }
    for name, table in tables.items():
        table.append(Table(spark, fleet.location(name), table.layout).read())
    return erasure.erase_unregistered(
        fleet.sites, tables, store.table("erasure_audit", erasure.AUDIT)
    )
