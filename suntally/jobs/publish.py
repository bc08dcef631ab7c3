"""Jobs that write status and daily totals to outboxes for a sender to upload."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame

from suntally.energy.days import compute_daily_output_between
from suntally.energy.status import compute_interval_status, compute_status_history
from suntally.energy.uploads import (
    DAILY_OUTBOX,
    build_daily_requests,
    status_batches,
    format_status_lines,
    build_status_requests,
)
from suntally.functions.clock import DAY, HOUR
from suntally.session import materialize
from suntally.sources.exports import write_outbox, write_site_lines
from suntally.sources.tables import Table

HISTORY_RUN = "history"


def publish_status(
    meter: DataFrame,
    inverter: DataFrame,
    outbox_path: str,
    as_of: datetime,
    lookback: timedelta = HOUR,
    one_per_slot: bool = False,
) -> DataFrame:
    """Write request bodies for the recent status and return them. Each ``as_of`` gets its own subdirectory."""
    status = compute_interval_status(meter, inverter, as_of, lookback, one_per_slot)
    tiebreak_cols = ["grid_sample", "meter_sample"]
    lines = materialize(
        format_status_lines(status).select("site_id", "slot", *tiebreak_cols, "record")
    )
    return write_outbox(
        build_status_requests(status_batches(lines, tiebreak_cols)),
        outbox_path,
        f"{as_of:%Y%m%dT%H%M%S}",
    )


def publish_daily(
    meter: DataFrame, inverter: DataFrame, outbox_path: str, today: date
) -> DataFrame:
    """Upsert yesterday's and today's totals as request bodies and return the records for both dates.

    Yesterday is reprocessed because its last readings arrived after that day's final run.
    """
    table = Table(meter.sparkSession, outbox_path, DAILY_OUTBOX)
    days = [today - DAY, today]
    table.upsert(
        build_daily_requests(compute_daily_output_between(meter, inverter, *days)), days
    )
    return table.read(days).drop("day")


def export_status_history(
    meter: DataFrame, inverter: DataFrame, records_path: str, outbox_path: str
) -> DataFrame:
    """Export each site's full status history as text lines and upload batches, and return the batches."""
    lines = materialize(
        format_status_lines(compute_status_history(meter, inverter)).select(
            "site_id", "slot", "record"
        )
    )
    write_site_lines(lines, records_path, HISTORY_RUN)
    return write_outbox(status_batches(lines), outbox_path, HISTORY_RUN)
