"""Commands that report on the store and prepare uploads."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last

from suntally.energy.repair import create_repaired_view
from suntally.energy.status import compute_interval_status
from suntally.functions.clock import HOUR
from suntally.jobs import history, publish
from suntally.plans import REPORTING_START, reports
from suntally.plans.catalogue import PLANS
from suntally.schemas import FEEDS
from suntally.sources.fleet import Fleet
from suntally.sources.store import Store
from suntally.streaming.results import LIVE_TABLES

MAX_DISPLAY_ROWS = 50


def deliver(df: DataFrame, output: str | None, *order: str) -> None:
    """Write ``df`` to a new Parquet directory, or print its first rows if ``output`` is not set."""
    if output:
        df.write.parquet(output)
    else:
        ordered = df.orderBy(*map(asc_nulls_last, order)) if order else df
        ordered.show(MAX_DISPLAY_ROWS, truncate=False)


def status(
    spark: SparkSession,
    store: str,
    as_of: datetime,
    lookback: timedelta = HOUR,
    one_per_slot: bool = False,
    output: str | None = None,
) -> None:
    """Report five-minute generation and consumption up to a given time."""
    fleet = Fleet(spark, store)
    deliver(
        compute_interval_status(
            fleet.meter, fleet.inverter, as_of, lookback, one_per_slot
        ),
        output,
        "site_id",
        "slot",
    )


def backfill_status(spark: SparkSession, store: str) -> None:
    """Rebuild the store's five-minute status table for all history."""
    fleet = Fleet(spark, store)
    history.backfill_status(fleet.meter, fleet.inverter, Store(spark, store))


def usage(
    spark: SparkSession,
    store: str,
    first: date = REPORTING_START,
    last: date = date.max,
    grain: str = "month",
    totals: bool = False,
    output: str | None = None,
) -> None:
    """Report import, export, generation, consumption and self-sufficiency, per period or in total."""
    plan = reports.usage_totals if totals else reports.usage_report
    deliver(plan(spark, store, first, last, grain), output, "site_id", "period_start")


def year_over_year(
    spark: SparkSession,
    store: str,
    base_year: int,
    other_year: int,
    output: str | None = None,
) -> None:
    """Compare monthly and annual yield between two years."""
    deliver(
        reports.year_over_year_yield(spark, store, base_year, other_year),
        output,
        "site_id",
        "month",
    )


def sensors(
    spark: SparkSession, store: str, as_of: datetime, output: str | None = None
) -> None:
    """Report each site's twelve dashboard sensor values as of a given time."""
    deliver(reports.energy_sensors(spark, store, as_of), output, "site_id", "sensor")


def publish_status(
    spark: SparkSession,
    store: str,
    outbox: str,
    as_of: datetime,
    lookback: timedelta = HOUR,
    one_per_slot: bool = False,
) -> None:
    """Write the recent five-minute status to an outbox as upload requests."""
    fleet = Fleet(spark, store)
    publish.publish_status(
        fleet.meter, fleet.inverter, outbox, as_of, lookback, one_per_slot
    )


def publish_daily(spark: SparkSession, store: str, outbox: str, today: date) -> None:
    """Write yesterday's and today's totals to an outbox as upload requests."""
    fleet = Fleet(spark, store)
    publish.publish_daily(fleet.meter, fleet.inverter, outbox, today)


def export_status(spark: SparkSession, store: str, output: str, outbox: str) -> None:
    """Export the full status history as text lines and write it to an outbox as upload batches."""
    fleet = Fleet(spark, store)
    publish.export_status_history(fleet.meter, fleet.inverter, output, outbox)


def live(
    spark: SparkSession, store: str, table: str, output: str | None = None
) -> None:
    """Read the current contents of a streaming output table."""
    deliver(LIVE_TABLES[table](Store(spark, store)), output)


def run(spark: SparkSession, store: str, plan: str, output: str | None = None) -> None:
    """Run a predefined plan with its default settings."""
    deliver(PLANS[plan](spark, store), output)


def sql(spark: SparkSession, store: str, query: str, output: str | None = None) -> None:
    """Query the stored readings and the repaired inverter series with Spark SQL."""
    fleet = Fleet(spark, store)
    for feed in FEEDS:
        fleet.readings(feed).createOrReplaceTempView(f"{feed}_readings")
    create_repaired_view(fleet.inverter)
    deliver(spark.sql(query), output)


COMMANDS = (
    status,
    backfill_status,
    usage,
    year_over_year,
    sensors,
    publish_status,
    publish_daily,
    export_status,
    live,
    run,
    sql,
)
