"""Keep the stored daily totals in sync with the readings, regardless of how they were ingested.

Each run ends by recording the readings' version for every date. The next run recomputes the dates whose versions
changed, so ingest jobs need not notify this one, compaction triggers no work, and an interrupted run can be retried.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from suntally.energy.days import DAILY_OUTPUT, compute_daily_output
from suntally.jobs.ingest import ingest_arrivals, ingest_frames, ingest_telegrams
from suntally.operators.ordering import first_row_per_key
from suntally.operators.ranges import expand_dates, filter_by_dates
from suntally.schemas import FEEDS, SITE_DAY, Layout
from suntally.session import create_local_dataframe, materialize
from suntally.sources.store import VERSIONS, Store, Versions, changed_versions
from suntally.sources.tables import Table

METRIC_COLUMNS = [name for name in DAILY_OUTPUT.names if name not in SITE_DAY]

CHANGES = Layout(
    {
        **DAILY_OUTPUT.columns,
        "change": "string",
        "old_exported_wh": "bigint",
        "old_consumed_wh": "bigint",
    },
    DAILY_OUTPUT.key,
)
PROCESSED_VERSIONS = VERSIONS.adding(run="bigint")


def get_daily_table(store: Store) -> Table:
    return store.table("daily_output", DAILY_OUTPUT)


def get_changes_table(store: Store, run_id: int) -> Table:
    """Return the table of daily rows that the given run inserted or updated."""
    return store.table(f"daily_changes/{run_id}", CHANGES)


def write_daily(meter: DataFrame, inverter: DataFrame, store: Store) -> Table:
    """Overwrite the daily table with the totals of the given readings, and return the table."""
    table = get_daily_table(store)
    table.overwrite(compute_daily_output(meter, inverter))
    return table


def rebuild_daily(store: Store) -> None:
    """Rebuild the daily table from all stored readings."""
    run_id, pending_versions = _get_pending_versions(store)
    write_daily(store.meter.read(), store.inverter.read(), store)
    _record_processed_versions(store, run_id, pending_versions)


def revise_daily(
    store: Store, report_fn: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Incrementally update the daily table, and return the changed rows that must be republished.

    The changes are persisted before the table is modified, and passed to ``report_fn`` before the run is marked
    complete. If the run is interrupted, the next run therefore reports them again.
    """
    run_id, pending_versions = _get_pending_versions(store)
    daily_table = get_daily_table(store)
    changes_table = get_changes_table(store, run_id)
    daily_table.recover()
    if pending_versions:
        changes = materialize(
            _compute_changes(store, {day for _, day in pending_versions})
        )
        changes_table.upsert(changes)
        daily_table.upsert(changes)
    if report_fn:
        report_fn(changes_table.read())
    _record_processed_versions(store, run_id, pending_versions)
    return changes_table.read()


def apply_late_arrivals(
    arrivals: DataFrame,
    store: Store,
    report_fn: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Ingest late-arriving meter rows, then run ``revise_daily``."""
    ingest_arrivals(arrivals, store)
    return revise_daily(store, report_fn)


def nightly_run(frames: DataFrame, lines: DataFrame, store: Store) -> None:
    """Ingest frames and telegrams, then refresh the daily totals: fully on the first run, incrementally afterwards."""
    ingest_frames(frames, store)
    ingest_telegrams(lines, store)
    if _get_versions_table(store).read().isEmpty():
        rebuild_daily(store)
    else:
        revise_daily(store)


def _compute_changes(store: Store, changed_days: set[date]) -> DataFrame:
    """Return new and updated daily rows.

    A reading affects its own date and, as a baseline, the next one, so only those dates are recomputed.
    """
    affected_days = expand_dates(changed_days, 0, 1)
    recomputed = compute_daily_output(
        store.meter.read(expand_dates(affected_days, 1, 0)),
        store.inverter.read(affected_days),
    )
    existing = (
        get_daily_table(store)
        .read(affected_days)
        .select(*SITE_DAY, struct(*METRIC_COLUMNS).alias("old"))
    )
    return (
        filter_by_dates(recomputed, affected_days)
        .join(existing, SITE_DAY, "left")
        .filter(~struct(*METRIC_COLUMNS).eqNullSafe(col("old")))
        .selectExpr(
            *DAILY_OUTPUT.names,
            "IF(old IS NULL, 'insert', 'update') AS change",
            "old.exported_wh AS old_exported_wh",
            "old.consumed_wh AS old_consumed_wh",
        )
    )


def _get_versions_table(store: Store) -> Table:
    return store.table("daily_versions", PROCESSED_VERSIONS)


def _get_pending_versions(store: Store) -> tuple[int, Versions]:
    """Return the next run ID and the versions that have not been processed yet."""
    for feed in FEEDS:
        store.readings(feed).recover()
    latest_rows = first_row_per_key(
        _get_versions_table(store).read(), VERSIONS.key, -col("run")
    ).collect()
    processed = {(row.feed, row.date): row.version for row in latest_rows}
    return 1 + max((row.run for row in latest_rows), default=0), changed_versions(
        store.versions(), processed
    )


def _record_processed_versions(store: Store, run_id: int, versions: Versions) -> None:
    rows = [(*key, version, run_id) for key, version in versions.items()]
    _get_versions_table(store).append(
        create_local_dataframe(store.spark, rows, PROCESSED_VERSIONS.ddl)
    )
